"""Graph analytics on edge tables, written as iterated joins.

Every algorithm keeps its state as a distributed table keyed by
``(scenario, source, vertex)`` and expands only the rows that changed in the
last round; the driver only asks whether another round is needed. State is
checkpointed to the shared folder as it grows, so lineage stays short and a
lost executor recomputes at most a few rounds.

Edge tables have ``closed`` (scenario), ``src``, ``dst`` and, for weighted
algorithms, ``cost`` as an exact long (hundredths of an hour).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.sources.store import checkpoint, scratch_tables

CHECKPOINT_EVERY = 4
# (origin, port) rows that a search may store at once.
HELD_PAIRS = 1_000_000
Keep = Callable[[DataFrame], DataFrame]


class _Rounds:
    """Keeps the growing state of an iteration persisted and cuts its lineage every few rounds.

    What a single round finds is checkpointed at once instead: the next round
    reads it several times, so its plan would double with each round.
    """

    def __init__(self):
        self.round = 0
        self._held: list[DataFrame] = []

    def grown(self, df: DataFrame) -> DataFrame:
        self.round += 1
        if self.round % CHECKPOINT_EVERY == 0:
            return checkpoint(df)
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(df)
        return df

    def release(self):
        for df in self._held:
            df.unpersist()
        self._held.clear()


def _better(a: F.Column, b: F.Column) -> F.Column:
    return b.isNull() | (a < b)


def _best_labels(edges: DataFrame, start: DataFrame, backwards: bool = False) -> DataFrame:
    """Cheapest way from each start label to every vertex (distributed Bellman-Ford).

    ``edges``: ``closed, vertex, next, cost``. ``start``: ``closed, seed,
    vertex, best``, where ``best`` holds ``cost, hops, path, legs``. Ports
    already in a start label's path are not entered again, so a start label
    may be the beginning of a longer path. Labels are compared by (cost, hops,
    port sequence) and only improved ones are expanded. ``backwards`` grows
    paths at their front, for edges that are given against their direction.
    """

    def grown(items: str, item: str) -> F.Column:
        parts = [F.col(f"best.{items}"), F.array(item)]
        return F.concat(*(reversed(parts) if backwards else parts)).alias(items)

    key = ["closed", "seed", "vertex"]
    rounds = _Rounds()
    best = frontier = checkpoint(start.select(*key, "best"))
    while True:
        candidates = (
            frontier.join(edges, ["closed", "vertex"])
            .where(~F.array_contains("best.path", F.col("next")))
            .select(
                "closed",
                "seed",
                F.col("next").alias("vertex"),
                F.struct(
                    (F.col("best.cost") + F.col("cost")).alias("cost"),
                    (F.col("best.hops") + 1).alias("hops"),
                    grown("path", "next"),
                    grown("legs", "cost"),
                ).alias("best"),
            )
            .groupBy(*key)
            .agg(F.min("best").alias("cand"))
        )
        improved = checkpoint(
            candidates.join(best, key, "left")
            .where(_better(F.col("cand"), F.col("best")))
            .select(*key, F.col("cand").alias("best"))
        )
        if improved.isEmpty():
            break
        best = rounds.grown(best.join(improved.select(*key), key, "left_anti").unionByName(improved))
        frontier = improved
    best = checkpoint(best)
    rounds.release()
    return best


def _label(port: str, *legs: F.Column) -> F.Column:
    """Label of a path that has only reached ``port``."""
    return F.struct(
        F.lit(0).cast("long").alias("cost"),
        F.lit(0).alias("hops"),
        F.array(port).alias("path"),
        F.array(*legs).cast("array<bigint>").alias("legs"),
    )


def _path_inputs(edges: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    edges = checkpoint(edges.select("closed", "src", "dst", "cost"))
    if not edges.where(F.col("cost") < 0).isEmpty():
        raise ValueError("negative edge weights are not supported")
    return edges, checkpoint(requests.select("closed", "origin", "dest").distinct())


def shortest_paths(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Cheapest loop-free path per request, by (cost, hops, port sequence).

    ``edges``: ``closed, src, dst, cost``. ``requests``: ``closed, origin, dest``.
    All requests are searched together, once per (scenario, origin). Returns
    ``closed, origin, dest, cost, hops, path, legs`` where ``path`` lists
    ports and ``legs`` the cost of each hop (0 first); requests without a path
    are absent.
    """
    edges, requests = _path_inputs(edges, requests)
    start = requests.select("closed", F.col("origin").alias("seed")).distinct()
    best = _best_labels(
        edges.select("closed", F.col("src").alias("vertex"), F.col("dst").alias("next"), "cost"),
        start.select("closed", "seed", F.col("seed").alias("vertex"), _label("seed", F.lit(0)).alias("best")),
    )
    return requests.join(
        best.select("closed", F.col("seed").alias("origin"), F.col("vertex").alias("dest"), "best"),
        ["closed", "origin", "dest"],
    ).select("closed", "origin", "dest", "best.*")


def reached_ports(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """One row per port that an origin reaches over directed edges, per scenario.

    ``edges``: ``closed, src, dst``; ``origins``: ``closed, origin``. Breadth
    first from all origins at once; each round expands only newly reached
    (scenario, origin, vertex) rows. Returns ``closed, origin, vertex`` without
    the origins themselves.
    """
    with scratch_tables(edges.sparkSession) as keep:
        e = keep(edges.select("closed", F.col("src").alias("vertex"), "dst").distinct())
        reached = keep(origins.select("closed", "origin", F.col("origin").alias("vertex")))
        visited = [reached]
        while True:
            reached = keep(
                reached.join(e, ["closed", "vertex"])
                .select("closed", "origin", F.col("dst").alias("vertex"))
                .distinct()
                .join(reduce(DataFrame.unionByName, visited), ["closed", "origin", "vertex"], "left_anti")
            )
            if reached.isEmpty():
                break
            visited.append(reached)
        return checkpoint(reduce(DataFrame.unionByName, visited).where(F.col("vertex") != F.col("origin")))


def _cyclic_part(edges: DataFrame, keep: Keep) -> DataFrame:
    """Edges that may lie on a cycle: ports without a way in or a way out are taken off until none is left."""
    edges = keep(edges)
    n = edges.count()
    while n:
        entered = edges.select("closed", F.col("dst").alias("src")).distinct()
        left_again = edges.select("closed", F.col("src").alias("dst")).distinct()
        edges = keep(
            edges.join(entered, ["closed", "src"], "left_semi")
            .join(left_again, ["closed", "dst"], "left_semi")
            .select("closed", "src", "dst")
        )
        before, n = n, edges.count()
        if n == before:
            break
    return edges


def strong_components(edges: DataFrame) -> DataFrame:
    """Strongly connected components of the directed graph per scenario.

    ``edges``: ``closed, src, dst``. One propagation finds the least port that
    reaches each port and the least port it reaches. Where both are the same
    port, they lie in one component; the least port of a connected graph always
    gives one. These are taken off with all edges whose ends differ in either
    port, and the rest is searched again. Returns ``closed, vertex, component``
    for every port with an edge; a component is named after its least port.
    """
    ends = edges.select("closed", F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    live = edges.where(F.col("src") != F.col("dst")).select("closed", "src", "dst").distinct()
    found = []
    with scratch_tables(edges.sparkSession) as keep:
        while True:
            live = _cyclic_part(live, keep)
            if live.isEmpty():
                break
            onwards = F.struct("closed", F.lit(True).alias("onwards")).alias("closed")
            back = F.struct("closed", F.lit(False).alias("onwards")).alias("closed")
            both_ways = live.select(onwards, "src", "dst").unionByName(
                live.select(back, F.col("dst").alias("src"), F.col("src").alias("dst"))
            )
            labels = keep(
                _least_labels(keep(both_ways), keep)
                .groupBy("closed.closed", "vertex")
                .agg(
                    F.max(F.when(F.col("closed.onwards"), F.col("component"))).alias("above"),
                    F.max(F.when(~F.col("closed.onwards"), F.col("component"))).alias("below"),
                )
            )
            found.append(
                labels.where(F.col("above") == F.col("below")).select("closed", "vertex", F.col("above").alias("component"))
            )
            rest = labels.where(F.col("above") != F.col("below"))
            live = (
                live.join(rest.withColumnRenamed("vertex", "src"), ["closed", "src"])
                .join(rest.withColumnRenamed("vertex", "dst"), ["closed", "dst", "above", "below"])
                .select("closed", "src", "dst")
            )
        if not found:
            return checkpoint(ends.withColumn("component", F.col("vertex")))
        return checkpoint(
            ends.join(reduce(DataFrame.unionByName, found), ["closed", "vertex"], "left").select(
                "closed", "vertex", F.coalesce("component", "vertex").alias("component")
            )
        )


def _component_reach(edges: DataFrame, origins: DataFrame, held_pairs: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What origins reach, told by strongly connected components.

    Ports of a component reach the same ports, so only components are
    followed. Finding them costs more than it saves where origins and ports
    make at most ``held_pairs`` pairs; there each port stands for itself. Returns the ``members`` (``closed, vertex, component``), the
    ``starts`` (``closed, origin, component``; origins without edges are
    absent) and the ``reach`` of each component with an origin (``closed,
    component, other``, itself included).
    """
    ports = edges.select("closed", F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    few = origins.count() * ports.select("vertex").distinct().count() <= held_pairs
    members = checkpoint(ports.withColumn("component", F.col("vertex"))) if few else strong_components(edges)
    of_src = members.select("closed", F.col("vertex").alias("src"), F.col("component").alias("_from"))
    of_dst = members.select("closed", F.col("vertex").alias("dst"), F.col("component").alias("_to"))
    links = (
        edges.select("closed", "src", "dst")
        .join(of_src, ["closed", "src"])
        .join(of_dst, ["closed", "dst"])
        .where(F.col("_from") != F.col("_to"))
        .select("closed", F.col("_from").alias("src"), F.col("_to").alias("dst"))
    )
    starts = checkpoint(origins.join(members.withColumnRenamed("vertex", "origin"), ["closed", "origin"]))
    sources = starts.select("closed", F.col("component").alias("origin")).distinct()
    reach = reached_ports(links, sources).unionByName(sources.withColumn("vertex", F.col("origin")))
    return members, starts, reach.select("closed", F.col("origin").alias("component"), F.col("vertex").alias("other"))


def reachability(edges: DataFrame, origins: DataFrame, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Sorted list and number of the ports each origin reaches, per scenario.

    Takes the inputs of ``reached_ports``. Returns ``closed, origin,
    reachable, reachable_count``; origins reaching nothing get an empty list.
    Beyond ``held_pairs`` pairs of ports, each list is gathered once for all
    ports of a strongly connected component.
    """
    origins = checkpoint(origins.select("closed", "origin"))
    members, starts, reach = _component_reach(edges, origins, held_pairs)
    lists = (
        reach.join(members.withColumnRenamed("component", "other"), ["closed", "other"])
        .groupBy("closed", "component")
        .agg(F.array_sort(F.collect_list("vertex")).alias("ports"))
    )
    reachable = F.coalesce(
        F.filter("ports", lambda port: port != F.col("origin")), F.array().cast("array<string>")
    )
    return (
        origins.join(starts.distinct(), ["closed", "origin"], "left")
        .join(lists, ["closed", "component"], "left")
        .select("origin", "closed", reachable.alias("reachable"))
        .select("origin", "closed", F.size("reachable").cast("long").alias("reachable_count"), "reachable")
    )


def reach_totals(edges: DataFrame, origins: DataFrame, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """How many ports the origins of a scenario reach in all, and how many origins reach any.

    Takes the inputs of ``reached_ports``. Beyond ``held_pairs`` pairs of ports,
    counts by strongly connected component, without a row per pair. Returns
    ``closed, total, origins``; scenarios in which no origin has an edge are absent.
    """
    members, starts, reach = _component_reach(edges, origins, held_pairs)
    sizes = members.groupBy("closed", F.col("component").alias("other")).agg(F.count("*").alias("size"))
    reached = (
        reach.join(sizes, ["closed", "other"]).groupBy("closed", "component").agg((F.sum("size") - 1).alias("reached"))
    )
    return (
        starts.groupBy("closed", "component")
        .agg(F.count("*").alias("starts"))
        .join(reached, ["closed", "component"])
        .groupBy("closed")
        .agg(
            F.sum(F.col("starts") * F.col("reached")).alias("total"),
            F.sum(F.when(F.col("reached") > 0, F.col("starts")).otherwise(0)).alias("origins"),
        )
    )


REQUEST = ["closed", "origin", "dest"]


def _first_k(options: DataFrame, k: int) -> DataFrame:
    """Options that can still be among the first ``k``: fewer than ``k`` certain ones come before them."""
    before = Window.partitionBy(*REQUEST).orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum(F.col("certain").cast("int")).over(before), F.lit(0))
    return options.withColumn("_ahead", ahead).where(F.col("_ahead") < k).drop("_ahead")


def k_shortest_paths(edges: DataFrame, requests: DataFrame, k: int = 200) -> DataFrame:
    """Up to ``k`` loop-free paths per request in increasing (cost, hops, sequence).

    The search keeps a set of options: beginnings of paths, no one the
    beginning of another, each with its cheapest way on to the destination
    (``whole``). A way on that visits no port twice makes a real path, so the
    option is certain; otherwise ``whole`` is a lower bound. An option with
    ``k`` certain ones before it can't contribute and is dropped, the others
    are extended by one port each round. If a request has more than ``k``
    uncertain options, their true ways on are searched. So at most ``2 * k``
    options per request go on, also where very many routes cost the same.
    Returns ``closed, origin, dest, rank, cost, hops, path, legs``.
    """
    edges, requests = _path_inputs(edges, requests)
    forward = edges.select("closed", F.col("src").alias("vertex"), F.col("dst").alias("next"), "cost")
    targets = requests.select("closed", F.col("dest").alias("seed")).distinct()
    ways = _best_labels(
        edges.select("closed", F.col("dst").alias("vertex"), F.col("src").alias("next"), "cost"),
        targets.select("closed", "seed", F.col("seed").alias("vertex"), _label("seed").alias("best")),
        backwards=True,
    )
    steps = checkpoint(
        forward.join(ways.select("closed", F.col("seed").alias("dest"), F.col("vertex").alias("next"), "best"), ["closed", "next"])
        .withColumnRenamed("best", "way")
    )
    begun, way = F.col("begun"), F.col("way")
    extended = F.struct(
        (begun["cost"] + F.col("cost")).alias("cost"),
        (begun["hops"] + 1).alias("hops"),
        F.concat(begun["path"], F.array("next")).alias("path"),
        F.concat(begun["legs"], F.array("cost")).alias("legs"),
    )
    whole = F.struct(
        (begun["cost"] + way["cost"]).alias("cost"),
        (begun["hops"] + way["hops"]).alias("hops"),
        F.concat(begun["path"], F.slice(way["path"], F.lit(2), F.size(way["path"]))).alias("path"),
        F.concat(begun["legs"], way["legs"]).alias("legs"),
    )
    columns = [*REQUEST, "vertex", "begun", "whole", "certain"]
    unfinished = F.col("vertex") != F.col("dest")

    options = checkpoint(
        requests.withColumn("vertex", F.col("origin"))
        .withColumn("begun", _label("origin", F.lit(0)))
        .select("*", begun.alias("whole"), F.lit(True).alias("certain"))
    )
    while True:
        # One number reaches the driver: the most uncertain options of a request, null if all paths are complete.
        uncertain = (
            options.where(unfinished).groupBy(*REQUEST).agg(F.count_if(~F.col("certain")).alias("n")).agg(F.max("n")).first()[0]
        )
        if uncertain is None:
            break
        if uncertain > k:
            options = checkpoint(_first_k(_with_true_ways(forward, options), k))
        longer = (
            options.where(unfinished)
            .select(*REQUEST, "vertex", "begun")
            .join(steps, ["closed", "dest", "vertex"])
            .where(~F.array_contains("begun.path", F.col("next")))
            .select(*REQUEST, F.col("next").alias("vertex"), extended.alias("begun"), "way")
            .withColumn("whole", whole)
            .withColumn("certain", F.size(F.array_distinct("whole.path")) == F.size("whole.path"))
            .select(*columns)
        )
        options = checkpoint(_first_k(options.where(~unfinished).select(*columns).unionByName(longer), k))
    rank = F.row_number().over(Window.partitionBy(*REQUEST).orderBy("whole"))
    return options.select(*REQUEST, rank.alias("rank"), "whole.*")


def _with_true_ways(forward: DataFrame, options: DataFrame) -> DataFrame:
    """Replace the lower bound of uncertain options by their cheapest loop-free path; drop dead ends."""
    unsure = options.where(~F.col("certain"))
    start = unsure.select("closed", F.col("begun.path").alias("seed"), "vertex", F.col("begun").alias("best")).distinct()
    found = _best_labels(forward, start).select(
        "closed", F.col("seed").alias("_seed"), F.col("vertex").alias("dest"), F.col("best").alias("_found")
    )
    true_ways = (
        unsure.withColumn("_seed", F.col("begun.path"))
        .join(found, ["closed", "_seed", "dest"])
        .withColumn("whole", F.col("_found"))
        .withColumn("certain", F.lit(True))
        .select(*options.columns)
    )
    return options.where("certain").unionByName(true_ways)


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Both directions of every distinct unordered pair ``{src, dst}`` (no self-loops)."""
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    cols = [c for c in ("closed",) if c in edges.columns]
    pairs = edges.where(F.col("src") != F.col("dst")).select(*cols, a.alias("u"), b.alias("v")).distinct()
    return pairs.select(*cols, F.col("u").alias("src"), F.col("v").alias("dst")).unionByName(
        pairs.select(*cols, F.col("v").alias("src"), F.col("u").alias("dst"))
    )


def _dependencies(adj: DataFrame, sources: DataFrame, keep: Keep) -> DataFrame:
    """Share of the shortest paths from ``sources`` that pass each port: ``v, raw`` rows to be summed.

    A forward breadth-first pass counts shortest paths per (source, vertex)
    level by level; a backward pass accumulates dependencies from the deepest
    level up. Each level is stored with ``keep``.
    """
    levels = [keep(sources.select(F.col("v").alias("s"), "v", F.lit(1.0).alias("sigma")))]
    while True:
        step = levels[-1].join(adj, F.col("v") == F.col("src")).select("s", F.col("dst").alias("v"), "sigma")
        # A neighbour of a level lies in it, in the one before or in the next.
        for known in levels[-2:]:
            step = step.join(known.select("s", "v"), ["s", "v"], "left_anti")
        level = keep(step.groupBy("s", "v").agg(F.sum("sigma").alias("sigma")))
        if level.isEmpty():
            break
        levels.append(level)
    # delta(s, v) = sigma(s, v) * sum over successors w of (1 + delta(s, w)) / sigma(s, w).
    deltas = [keep(levels[-1].select("s", "v", F.lit(0.0).alias("delta")))]
    for level, above in zip(levels[:1:-1], levels[-2:0:-1]):
        shares = (
            level.join(deltas[-1], ["s", "v"], "left")
            .select("s", F.col("v").alias("w"), ((1.0 + F.coalesce("delta", F.lit(0.0))) / F.col("sigma")).alias("c"))
            .join(adj, F.col("w") == F.col("src"))
            .select("s", F.col("dst").alias("v"), "c")
        )
        deltas.append(
            keep(above.join(shares, ["s", "v"]).groupBy("s", "v").agg((F.first("sigma") * F.sum("c")).alias("delta")))
        )
    return reduce(DataFrame.unionByName, deltas).groupBy("v").agg(F.sum("delta").alias("raw"))


def betweenness(edges: DataFrame, held_pairs: int = 100_000_000) -> DataFrame:
    """Exact normalized betweenness on the undirected, unweighted graph (Brandes).

    Sources are taken in batches of about ``held_pairs`` (source, port) pairs.
    What a batch stores is removed once its part is added to the scores, so
    storage does not grow with the square of the ports. Scores sum over ordered
    pairs and are divided by (n-1)(n-2) over the n vertices that have an edge.
    Returns ``port, score``.
    """
    adj = checkpoint(undirected_pairs(edges.select("src", "dst")))
    vertices = checkpoint(adj.select(F.col("src").alias("v")).distinct())
    n = vertices.count()
    batches = -(-n * n // held_pairs)
    scores = vertices.withColumn("raw", F.lit(0.0))
    for batch in range(batches):
        sources = vertices.where(F.pmod(F.xxhash64("v"), F.lit(batches)) == batch)
        with scratch_tables(edges.sparkSession) as keep:
            part = _dependencies(adj, sources, keep)
            scores = checkpoint(scores.unionByName(part).groupBy("v").agg(F.sum("raw").alias("raw")))
    norm = float((n - 1) * (n - 2))
    return scores.select(F.col("v").alias("port"), (F.col("raw") / norm if n > 2 else F.lit(0.0)).alias("score"))


def _least_labels(adj: DataFrame, keep: Keep) -> DataFrame:
    """The least port that reaches each port along ``adj`` (``closed, src, dst``), itself included.

    Every port of ``adj`` must be a ``src``. Returns ``closed, vertex, component``, stored with ``keep``.
    """
    labels = changed = keep(
        adj.select("closed", F.col("src").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    )
    while True:
        proposals = (
            changed.withColumnRenamed("vertex", "src")
            .join(adj, ["closed", "src"])
            .groupBy("closed", F.col("dst").alias("vertex"))
            .agg(F.min("component").alias("least"))
        )
        changed = keep(
            proposals.join(labels, ["closed", "vertex"])
            .where(F.col("least") < F.col("component"))
            .select("closed", "vertex", F.col("least").alias("component"))
        )
        if changed.isEmpty():
            return labels
        labels = keep(labels.unionByName(changed).groupBy("closed", "vertex").agg(F.min("component").alias("component")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph per scenario.

    ``edges``: ``closed, src, dst``. Minimum-label propagation: every vertex
    takes the least label among itself and its neighbours until nothing
    changes. Returns ``closed, vertex, component``.
    """
    with scratch_tables(edges.sparkSession) as keep:
        return checkpoint(_least_labels(keep(undirected_pairs(edges.select("closed", "src", "dst"))), keep))
