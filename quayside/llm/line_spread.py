"""Cross-site line deduplication by the number of distinct sites that carry a line.

Navigation texts, legal notices and slogans recur on many sites. Every line's
sites are counted with a HyperLogLog sketch per line hash; the partial
sketches merge on the way to the result, so a line on a third of all pages
costs no more than any other. Lines whose estimate lies near the threshold
are counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import small_side, stored

MIN_SITES = 10
SKETCH_BITS = 12
# Relative distance from the threshold within which sites are counted exactly; the
# sketch's standard error at 12 bits is under 2%.
MARGIN = 0.1


def _line_key(line: Column) -> Column:
    """A hash of a line without its outer white space; null for a line without a word."""
    bare = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of lines found on at least ``min_sites`` sites, with the line's first place.

    ``lines`` has ``key, site, doc_id, place``. Returns ``key, first_doc, first_place``.
    """
    spread = lines.groupBy("key").agg(
        F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"),
        F.min(F.struct("doc_id", "place")).alias("first"),
    )
    near = max(1.0, MARGIN * min_sites)
    candidates = stored(
        spread.select(
            "key",
            F.hll_sketch_estimate("sketch").alias("sites"),
            F.col("first.doc_id").alias("first_doc"),
            F.col("first.place").alias("first_place"),
        ).where(F.col("sites") >= min_sites - near),
        "line-spread",
    )
    unsure = candidates.where(F.col("sites") <= min_sites + near)
    exact = (
        lines.join(small_side(unsure.select("key")), "key")
        .groupBy("key")
        .agg(F.count_distinct("site").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    sure = candidates.where(F.col("sites") > min_sites + near)
    return sure.unionByName(unsure.join(exact.select("key"), "key", "left_semi")).drop("sites")


def remove_widespread_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source", counted_as: str | None = "n_lines_removed"
) -> DataFrame:
    """``docs`` with lines that stand on ``min_sites`` or more distinct sites removed.

    The first occurrence of such a line (smallest ``doc_id``, then first in
    its text) stays, so of a document copied to many sites one copy remains
    whole. Lines are compared without outer white space; lines without a word
    are never removed. Adds the number of removed lines as ``counted_as``, unless
    that is None.

    Null texts stay null; a null site counts as one more site; a row without
    ``doc_id`` keeps its text. Equal rows get equal results. Other columns
    pass through, and an existing column ``counted_as`` is replaced.
    """
    docs = docs.drop(counted_as) if counted_as else docs
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64(F.col(site)).alias("site"), F.posexplode(F.transform(F.split(F.col("text"), "\n"), _line_key)).alias("place", "key"))
        .where(F.col("key").isNotNull())
    )
    common = stored(widespread_lines(lines, min_sites), "widespread-lines")
    marks = (
        lines.select("doc_id", "key")
        .join(small_side(common), "key")
        .distinct()
        .groupBy("doc_id")
        .agg(
            F.collect_list("key").alias("_common"),
            F.collect_list(F.when(F.col("first_doc") == F.col("doc_id"), F.col("first_place"))).alias("_first_places"),
        )
        .withColumnRenamed("doc_id", "_marked_doc")
    )
    joined = docs.join(marks, F.col("doc_id") == F.col("_marked_doc"), "left")
    kept = F.filter(
        F.split(F.col("text"), "\n"),
        lambda line, i: ~F.coalesce(F.array_contains("_common", _line_key(line)), F.lit(False))
        | F.array_contains("_first_places", i),
    )
    cleaned = joined.withColumn("_kept", F.when(F.col("_common").isNotNull(), kept))
    n_removed = F.size(F.split(F.col("text"), "\n")) - F.size("_kept")
    out = {c: F.col(f"`{c}`") for c in docs.columns}
    out["text"] = F.when(F.col("_kept").isNotNull(), F.array_join("_kept", "\n")).otherwise(F.col("text"))
    if counted_as:
        out[counted_as] = F.when(F.col("_kept").isNotNull(), n_removed).otherwise(F.lit(0))
    return cleaned.select(*[c.alias(name) for name, c in out.items()])
