"""Mixing overlapping sources to target weights as a minimum-cost flow.

A document may belong to several sources. Documents are counted by membership
pattern, and a flow routes the patterns' words to the sources' quotas. Passing
a pattern's words again costs more each time, so repetition is spread as
evenly as the quotas allow. The flow has a node per pattern and per source,
however many documents there are; documents are then picked by a seeded hash.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import BROADCAST_ROWS, stored
from quayside.llm.words import WHITE_SPACE

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
SEED = 20_401
# Bins per step of the search for the hash below which documents are taken.
BIN_BITS = 12
# Documents looked for to fill what the search leaves open.
FILLERS = 4


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MAX_PASSES) -> list[float]:
    """Split ``total`` by weight, no share above ``most`` times its size; excess is shared again by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= most * sizes[i]} if weight else open_
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def route_words(
    capacity: dict[int, int], members: dict[int, Sequence[int]], quota: dict[int, int], passes: int = MAX_PASSES
) -> dict[tuple[int, int], int]:
    """Words routed from each pattern to each source, at the least cost of repetition.

    ``capacity`` has the words of each pattern, ``members`` its sources and
    ``quota`` the words each source wants. A pattern offers its words up to
    ``passes`` times and pass k costs k - 1 a word. Quotas that the patterns
    can't fill are filled as far as possible. Each source in turn is filled
    along cheapest residual paths, which keeps the flow optimal throughout.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    used: dict[int, int] = defaultdict(int)
    patterns_of = defaultdict(list)
    for p, sources in members.items():
        for s in sources:
            patterns_of[s].append(p)

    def offer(p: int) -> tuple[int, int]:
        """Cost and words left of the pattern's current pass."""
        if not capacity[p] or used[p] >= passes * capacity[p]:
            return 0, 0
        done = used[p] // capacity[p]
        return done, (done + 1) * capacity[p] - used[p]

    for start in sorted(quota):
        need = quota[start]
        while need > 0:
            # Moving words between sources is free, so a path costs what its last pattern's pass costs.
            came: dict[int, tuple[int, int] | None] = {start: None}
            queue, best = [start], []
            seen = set()
            while queue:
                s = queue.pop()
                for p in patterns_of[s]:
                    if p in seen:
                        continue
                    seen.add(p)
                    cost, room = offer(p)
                    if room:
                        heapq.heappush(best, (cost, p, s))
                    for other in members[p]:
                        if other not in came and flow[p, other] > 0:
                            came[other] = (p, s)
                            queue.append(other)
            if not best:
                break
            _, p, s = best[0]
            amount, path = min(need, offer(p)[1]), [(p, s)]
            at = s
            while came[at] is not None:
                through, before = came[at]
                amount = min(amount, flow[through, at])
                path.append((through, before))
                at = before
            at = s
            while came[at] is not None:
                through, before = came[at]
                flow[through, at] -= amount
                flow[through, before] += amount
                at = before
            flow[p, s] += amount
            used[p] += amount
            need -= amount
    return {k: v for k, v in flow.items() if v}


def _thresholds(sizes: DataFrame, parts: dict[int, int]) -> tuple[dict[int, int], dict[int, int]]:
    """Per pattern, the draw below which documents add up to at most ``parts`` words, and the words still missing.

    Draws are 2 * BIN_BITS bits wide. Words are summed by the upper half, then
    within the one bin in which the sum passes the wanted number.
    """
    spark, bins = sizes.sparkSession, 1 << BIN_BITS
    base, left = dict.fromkeys(parts, 0), dict(parts)
    for step in (bins, 1):
        wanted = spark.createDataFrame([(p, base[p], left[p]) for p in parts], "pattern long, base long, wanted long")
        offset = F.col("draw") - F.col("base")
        summed = (
            sizes.join(F.broadcast(wanted) if len(parts) <= BROADCAST_ROWS else wanted, "pattern")
            .where((offset >= 0) & (offset < step * bins))
            .groupBy("pattern", "wanted", F.floor(offset / step).alias("bin"))
            .agg(F.sum("size").alias("words"))
        )
        up_to = F.sum("words").over(Window.partitionBy("pattern").orderBy("bin"))
        crossing = (
            summed.withColumn("before", up_to - F.col("words"))
            .where(F.col("before") + F.col("words") > F.col("wanted"))
            .groupBy("pattern")
            .agg(F.min(F.struct("bin", "before", "words")).alias("at"))
        )
        at = {row["pattern"]: row["at"] for row in crossing.collect()}
        for p in parts:
            if p not in at:
                base[p] += step * bins
                continue
            base[p] += at[p]["bin"] * step
            left[p] -= at[p]["before"]
    return base, left


def _fillers(sizes: DataFrame, below: dict[int, int], missing: dict[int, int]) -> dict[int, list[tuple[int, int]]]:
    """Later documents that fill what is missing below the threshold: per pattern, their draws and sizes.

    The document at the threshold was too long. The longest later one that
    fits is taken instead, then the longest that fits into the rest, and so on.
    """
    spark, chosen = sizes.sparkSession, {p: [] for p in missing}
    left, last = dict(missing), {p: (n + 1, 0, 0) for p, n in missing.items()}
    for _ in range(FILLERS):
        open_ = [(p, below[p], left[p], last[p]) for p in left if left[p] > 0]
        if not open_:
            break
        wanted = spark.createDataFrame(
            open_, "pattern long, below long, missing long, last struct<words: long, draw: long, size: long>"
        )
        found = (
            sizes.join(F.broadcast(wanted) if len(open_) <= BROADCAST_ROWS else wanted, "pattern")
            .where((F.col("draw") >= F.col("below")) & (F.col("size") > 0) & (F.col("size") <= F.col("missing")))
            .groupBy("pattern", "missing", "last", "draw", "size")
            .agg(F.sum("size").alias("words"))
            .withColumn("next", F.struct("words", "draw", "size"))
            .where((F.col("words") <= F.col("missing")) & (F.col("next") < F.col("last")))
            .groupBy("pattern")
            .agg(F.max("next").alias("next"))
            .collect()
        )
        left = {p: left[p] for p in (row["pattern"] for row in found)}
        for pattern, best in found:
            last[pattern] = tuple(best)
            left[pattern] -= best["words"]
            chosen[pattern].append((best["draw"], best["size"]))
    return chosen


def _members(docs: DataFrame, sources: str) -> Column:
    """The sources of a document, sorted and without repeats; a single null if it has none."""
    raw = F.col(sources)
    is_list = dict(docs.dtypes)[sources].startswith("array")
    member = F.array_sort(F.array_distinct(raw)) if is_list else F.array(raw)
    return F.when(raw.isNull() | (F.size(member) == 0), F.array(F.lit(None).cast("string"))).otherwise(member)


def _size() -> Column:
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.size(F.array_remove(F.split(text, WHITE_SPACE), "")).cast("long")


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - 2 * BIN_BITS)


def _shares(sizes: DataFrame, weights: Sequence[float], total_share: float, passes: int, seed: int) -> DataFrame:
    """What the mix takes of each membership pattern: ``_members, copies, below, fillers, source_size, target``.

    Documents are taken ``copies`` times, and once more if their draw is under
    ``below`` or they are among the ``fillers``.
    """
    spark = sizes.sparkSession
    patterns = sizes.groupBy("members").agg(F.sum("size").alias("words")).collect()
    patterns.sort(key=lambda r: [(m is None, m or "") for m in r["members"]])
    names = sorted({m for r in patterns for m in r["members"]}, key=lambda m: (m is None, m or ""))
    number = {m: i for i, m in enumerate(names)}
    members = {i: [number[m] for m in r["members"]] for i, r in enumerate(patterns)}
    capacity = {i: r["words"] for i, r in enumerate(patterns)}
    own = [0] * len(names)
    for i, sources_of in members.items():
        for s in sources_of:
            own[s] += capacity[i]
    share = [weights[i % len(weights)] for i in range(len(names))]
    targets = capped_targets(own, share, total_share * sum(capacity.values()), passes)
    flow = route_words(capacity, members, {i: round(t) for i, t in enumerate(targets)}, passes)

    routed = dict.fromkeys(members, 0)
    for (p, _), n in flow.items():
        routed[p] += n
    copies = {p: routed[p] // capacity[p] if capacity[p] else 0 for p in members}
    parts = {p: n for p in members if (n := routed[p] - copies[p] * capacity[p])}

    def by_pattern(rows: list[tuple], columns: str) -> DataFrame:
        # One row per membership pattern: this side has been counted on the way here.
        table = spark.createDataFrame(rows, f"_members array<string>, {columns}")
        return F.broadcast(table) if len(patterns) <= BROADCAST_ROWS else table

    numbered = by_pattern([(r["members"], i) for i, r in enumerate(patterns)], "pattern long")
    drawn = sizes.withColumn("draw", _draw(seed)).join(numbered, F.col("members").eqNullSafe(F.col("_members")))
    below, missing = _thresholds(drawn, parts) if parts else ({}, {})
    fillers = _fillers(drawn, below, missing)
    return by_pattern(
        [
            (r["members"], copies[i], below.get(i, 0), fillers.get(i, []), own[members[i][0]], targets[members[i][0]])
            for i, r in enumerate(patterns)
        ],
        "copies long, below long, fillers array<struct<draw: long, size: long>>, source_size long, target double",
    )


def _times(seed: int) -> Column:
    fills = F.array_contains("fillers", F.struct(_draw(seed).alias("draw"), F.col("size")))
    return F.col("copies") + ((_draw(seed) < F.col("below")) | fills).cast("long")


def _free_name(name: str, columns: Sequence[str]) -> str:
    """``name``, or with ``mix_`` before it while a column of that name exists."""
    while name.lower() in {c.lower() for c in columns}:
        name = f"mix_{name}"
    return name


def mix_sources(
    docs: DataFrame,
    sources: str = "source",
    weights: Sequence[float] = WEIGHTS,
    total_share: float = 1.0,
    passes: int = MAX_PASSES,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``sources`` names a string column or, for overlapping sources, an array of
    strings. ``size`` is the document's number of words. Sources in code-point
    order (null last) take ``weights`` in turn and share ``total_share`` of all
    words, at most ``passes`` times their own size each. ``source_size`` and
    ``target`` are those of the document's (first) source. ``taken`` is the
    number of words the mix takes from it, whole texts up to ``passes`` times.

    Null or empty texts have size 0. A null or empty membership is a source of
    its own. The draw depends on ``doc_id`` and ``seed`` only, so reruns agree
    and repeated rows are taken together. An empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", _members(docs, sources).alias("members"), _size().alias("size")), "document-sizes")
    shares = _shares(sizes, weights, total_share, passes, seed)
    return sizes.join(shares, F.col("members").eqNullSafe(F.col("_members"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times(seed)).alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    sources: str = "source",
    weights: Sequence[float] = WEIGHTS,
    total_share: float = 1.0,
    passes: int = MAX_PASSES,
    seed: int = SEED,
) -> DataFrame:
    """The rows of ``docs`` that :func:`mix_sources` takes words from, with the columns of both.

    Each row is judged by itself, so rows without a ``doc_id`` or with the same one are kept as they are.
    All columns of ``docs`` stay; where one is named like a column of the mix, the latter gets ``mix_`` before its name.
    """
    members, size = _members(docs, sources), _size()
    sizes = stored(docs.select("doc_id", members.alias("members"), size.alias("size")), "document-sizes")
    shares = _shares(sizes, weights, total_share, passes, seed).select(F.struct("*").alias("_share"))
    row = docs.select(F.struct("*").alias("_row"), "doc_id", members.alias("_of"), size.alias("size"))
    return (
        row.join(shares, F.col("_of").eqNullSafe(F.col("_share._members")))
        .select("_row", "doc_id", "size", "_share.*")
        .withColumn("taken", F.col("size") * _times(seed))
        .where(F.col("taken") > 0)
        .select("_row.*", *[F.col(c).alias(_free_name(c, docs.columns)) for c in ("size", "source_size", "target", "taken")])
    )
