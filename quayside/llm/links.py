"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import stored


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest node among them and itself.

    Upward, only larger neighbours are relinked and every edge counts both
    ways; otherwise a node looks at its smaller neighbours and links itself too.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    kept = both.join(least, "a")
    if upward:
        out = kept.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        out = kept.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))
        )
    return out.where(F.col("a") != F.col("b")).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` that can reach a smaller one.

    ``edges`` has long columns ``a`` and ``b``. Edges are rewired until each
    component is a star around its smallest node, in a number of rounds that
    grows with the logarithm of its size; each round's edges are stored, so a
    lost executor never restarts the search.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = state(now)
    while before[0]:
        now = stored(_to_smallest(_to_smallest(now, upward=True), upward=False), "links")
        after = state(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
