"""Graph operators against brute force on small hand-built graphs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from quayside.operators import graph


def edge_df(spark, edges, closed="none"):
    return spark.createDataFrame(
        [(closed, s, d, c) for s, d, c in edges], "closed string, src string, dst string, cost long"
    )


def simple_paths(edges, a, b):
    adj = {}
    for s, d, c in edges:
        adj.setdefault(s, []).append((d, c))
    out = []

    def walk(path, cost):
        if path[-1] == b:
            out.append((cost, len(path) - 1, path))
            return
        for d, c in adj.get(path[-1], []):
            if d not in path:
                walk(path + [d], cost + c)

    walk([a], 0)
    return sorted(out)


EDGES = [
    ("A", "B", 100), ("B", "C", 100), ("A", "C", 250), ("C", "D", 50), ("B", "D", 200),
    ("D", "A", 10), ("A", "D", 250), ("C", "A", 5), ("D", "E", 0), ("E", "B", 70),
]


def test_shortest_path_matches_brute_force(spark):
    req = spark.createDataFrame([("none", o, d) for o in "ABCDE" for d in "ABCDE" if o != d], "closed string, origin string, dest string")
    got = {(r.origin, r.dest): (r.cost, r.hops, list(r.path)) for r in graph.shortest_paths(edge_df(spark, EDGES), req).collect()}
    for o, d in itertools.permutations("ABCDE", 2):
        best = simple_paths(EDGES, o, d)
        if best:
            assert got[(o, d)] == best[0]
        else:
            assert (o, d) not in got


def test_k_shortest_paths_match_brute_force(spark):
    req = spark.createDataFrame([("none", "A", "E")], "closed string, origin string, dest string")
    for k in (1, 3, 50):
        got = [(r.cost, r.hops, list(r.path)) for r in graph.k_shortest_paths(edge_df(spark, EDGES), req, k).orderBy("rank").collect()]
        assert got == simple_paths(EDGES, "A", "E")[:k]


def k_best(spark, edges, a, b, k):
    req = spark.createDataFrame([("none", a, b)], "closed string, origin string, dest string")
    paths = graph.k_shortest_paths(edge_df(spark, edges), req, k).orderBy("rank").collect()
    assert [r["rank"] for r in paths] == list(range(1, len(paths) + 1))
    assert all(sum(r.legs) == r.cost and len(r.legs) == len(r.path) for r in paths)
    return [(r.cost, r.hops, list(r.path)) for r in paths]


def test_k_shortest_paths_with_many_equal_routes(spark):
    # Eight layers of four ports, all hops equal: 65,536 routes of one cost.
    layers = [["S"], *[[f"{n}{c}" for c in "abcd"] for n in range(8)], ["T"]]
    edges = [(u, v, 10) for one, two in itertools.pairwise(layers) for u in one for v in two]
    tails = itertools.islice(itertools.product("abcd", repeat=8), 5)
    want = [(90, 9, ["S", *[f"{n}{c}" for n, c in enumerate(t)], "T"]) for t in tails]
    assert k_best(spark, edges, "S", "T", 5) == want


def test_k_shortest_paths_past_dead_ends(spark):
    # Free hops inside a cluster whose only way out is the origin: most beginnings lead nowhere.
    cluster = ["A", "B", "C", "D", "E", "F"]
    edges = [(u, v, 0) for u in cluster for v in cluster if u != v] + [("A", "X", 7), ("X", "Z", 1), ("A", "Z", 9)]
    for k in (1, 2, 10):
        assert k_best(spark, edges, "A", "Z", k) == simple_paths(edges, "A", "Z")[:k]
    assert k_best(spark, edges, "Z", "A", 3) == []


def test_reachability_and_cut_off_origin(spark):
    edges = spark.createDataFrame(
        [("none", "A", "B"), ("none", "B", "C"), ("x", "A", "B")], "closed string, src string, dst string"
    )
    origins = spark.createDataFrame(
        [(c, p) for c in ("none", "x") for p in "ABCZ"], "closed string, origin string"
    )
    got = {(r.closed, r.origin): (r.reachable_count, list(r.reachable)) for r in graph.reachability(edges, origins).collect()}
    assert got[("none", "A")] == (2, ["B", "C"])
    assert got[("x", "A")] == (1, ["B"])
    assert got[("none", "Z")] == (0, [])
    assert got[("x", "C")] == (0, [])


def ports_reached(edges, origin):
    seen, todo = set(), [origin]
    while todo:
        at = todo.pop()
        for s, d in edges:
            if s == at and d not in seen:
                seen.add(d)
                todo.append(d)
    return seen - {origin}


# Two cycles joined one way, a port between them, a chain behind, a self-loop and a cycle whose least port comes last.
DIRECTED = [
    ("F", "G"), ("G", "F"), ("F", "D"), ("D", "A"), ("A", "B"), ("B", "C"), ("C", "A"), ("C", "H"), ("H", "I"),
    ("J", "J"), ("M", "L"), ("L", "K"), ("K", "M"), ("K", "G"),
]


def random_edges(seed):
    rng = random.Random(seed)
    return [(f"p{rng.randrange(14)}", f"p{rng.randrange(14)}") for _ in range(17)]


@pytest.mark.parametrize("drawn, held_pairs", [(DIRECTED, 0), (random_edges(1), 0), (DIRECTED, 1_000_000)])
def test_components_lists_and_totals_match_a_search_from_every_port(spark, drawn, held_pairs):
    scenarios = {"none": drawn, "x": drawn[::2], "y": []}
    edges = spark.createDataFrame(
        [(c, s, d) for c, es in scenarios.items() for s, d in es], "closed string, src string, dst string"
    )
    ports = sorted({p for e in drawn for p in e}) + ["alone"]
    origins = spark.createDataFrame([(c, p) for c in scenarios for p in ports], "closed string, origin string")
    reached = {(c, p): ports_reached(es, p) for c, es in scenarios.items() for p in ports}

    strong = {(r.closed, r.vertex): r.component for r in graph.strong_components(edges).collect()}
    assert strong == {
        (c, p): min([p] + [q for q in reached[c, p] if p in reached[c, q]])
        for c, es in scenarios.items() for p in {q for e in es for q in e}
    }
    lists = {(r.closed, r.origin): (r.reachable_count, list(r.reachable)) for r in graph.reachability(edges, origins, held_pairs).collect()}
    assert lists == {k: (len(v), sorted(v)) for k, v in reached.items()}
    totals = {r.closed: (r.total, r.origins) for r in graph.reach_totals(edges, origins, held_pairs).collect()}
    for c in scenarios:
        sizes = [len(reached[c, p]) for p in ports]
        assert totals.get(c, (0, 0)) == (sum(sizes), sum(n > 0 for n in sizes))


def brute_betweenness(pairs):
    nodes = sorted({v for p in pairs for v in p})
    adj = {v: set() for v in nodes}
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)

    def all_shortest(s, t):
        frontier = [[s]]
        seen = {s}
        while frontier:
            done = [p for p in frontier if p[-1] == t]
            if done:
                return done
            nxt = []
            level = set()
            for p in frontier:
                for w in adj[p[-1]]:
                    if w not in seen:
                        nxt.append(p + [w])
                        level.add(w)
            seen |= level
            frontier = nxt
        return []

    n = len(nodes)
    score = {v: 0.0 for v in nodes}
    for s, t in itertools.permutations(nodes, 2):
        paths = all_shortest(s, t)
        for v in nodes:
            if v not in (s, t) and paths:
                score[v] += sum(v in p for p in paths) / len(paths)
    norm = (n - 1) * (n - 2)
    return {v: (score[v] / norm if n > 2 else 0.0) for v in nodes}


@pytest.mark.parametrize("held_pairs", [100_000_000, 20])
def test_betweenness_matches_brute_force(spark, held_pairs):
    pairs = [("A", "B"), ("B", "C"), ("C", "D"), ("B", "E"), ("E", "D"), ("D", "F"), ("F", "G"), ("C", "B")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.port: r.score for r in graph.betweenness(df, held_pairs).collect()}
    want = brute_betweenness(pairs)
    assert set(got) == set(want)
    for v in want:
        assert abs(got[v] - want[v]) < 1e-12


def test_betweenness_of_a_path(spark):
    df = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "D")], "src string, dst string")
    got = {r.port: r.score for r in graph.betweenness(df).collect()}
    assert abs(got["B"] - 2 / 3) < 1e-12 and abs(got["C"] - 2 / 3) < 1e-12
    assert got["A"] == 0.0 and got["D"] == 0.0


def test_connected_components_per_scenario(spark):
    edges = spark.createDataFrame(
        [("none", "A", "B"), ("none", "C", "D"), ("none", "B", "C"), ("x", "A", "B"), ("x", "C", "D")],
        "closed string, src string, dst string",
    )
    labels = graph.connected_components(edges)
    got = {r.closed: r.n for r in labels.groupBy("closed").agg(F.count_distinct("component").alias("n")).collect()}
    assert got == {"none": 1, "x": 2}
