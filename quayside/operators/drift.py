"""Where two versions of a large table differ: a tree of digests by day, group and row.

``store_digests`` keeps three small tables beside a version: a digest per day,
per group of rows (such as a booking) and day, and per row. ``locate_drift``
compares the days of two versions first, then the groups of days that differ,
then the rows of groups that differ. The versions themselves are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.dimensions import assign_surrogate
from quayside.operators.sizing import broadcast_if_small
from quayside.sources import store

DIGEST = ["rows", "sum_a", "sum_b"]
DAY_SCHEMA = "dt date, rows bigint, sum_a decimal(38,0), sum_b decimal(38,0)"
GROUP_SCHEMA = "group string, rows bigint, sum_a decimal(38,0), sum_b decimal(38,0), dt date"
ROW_SCHEMA = "group string, id string, a bigint, b bigint, dt date"


def store_digests(version: DataFrame, path: str, group: str, key: str, day: str = "dt") -> None:
    """Write the digests of ``version`` to the new folder ``path``.

    ``key`` names a row within its day and ``group``; both are text. Two hashes
    with null flags stand for a row, so a null never equals a value, and sums of
    them for a group or a day, whatever the order of rows.
    """
    spark = version.sparkSession
    columns = [F.col(f"`{c}`") for c in sorted(version.columns)]
    flags = [F.isnull(c) for c in columns]
    rows = version.select(
        F.col(group).alias("group"),
        F.col(key).alias("id"),
        F.xxhash64(F.lit("a"), *columns, *flags).alias("a"),
        F.xxhash64(F.lit("b"), *flags, *columns).alias("b"),
        F.col(day).alias("dt"),
    )
    store.overwrite_days(rows, f"{path}/rows", ["group", "id"])
    groups = (
        store.read_landed(spark, f"{path}/rows", ROW_SCHEMA)
        .groupBy("group", "dt")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("a").cast("decimal(28,0)")).alias("sum_a"),
            F.sum(F.col("b").cast("decimal(28,0)")).alias("sum_b"),
        )
    )
    store.overwrite_days(groups, f"{path}/groups", ["group"])
    days = store.read_landed(spark, f"{path}/groups", GROUP_SCHEMA).groupBy("dt").agg(*[F.sum(c).alias(c) for c in DIGEST])
    days.select(F.col("dt"), *[F.col(c).cast("decimal(38,0)").alias(c) for c in DIGEST]).write.parquet(f"{path}/days")


def _both(old: DataFrame, new: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Full join on ``keys``, with the values of each side as the structs ``old`` and ``new`` (null if absent)."""
    sides = [
        df.select(*keys, F.struct(*values).alias(name)) for df, name in ((old, "old"), (new, "new"))
    ]
    return sides[0].join(sides[1], keys, "full_outer")


def locate_drift(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Days and ranges of groups in which two versions differ, from the folders of their digests.

    One row per day and maximal run of successive groups that differ, in binary
    order of all groups that either version has on that day: ``dt, first_group,
    last_group, groups`` (their number), and the rows ``removed``, ``added`` and
    ``changed``. Equal versions give no rows.
    """
    differs = ~F.col("old").eqNullSafe(F.col("new"))
    days = _both(spark.read.parquet(f"{old}/days"), spark.read.parquet(f"{new}/days"), ["dt"], DIGEST)
    changed_days = [r.dt for r in days.where(differs).select("dt").collect()]

    def parts(table: str, schema: str) -> list[DataFrame]:
        return [
            store.read_landed(spark, f"{version}/{table}", schema).where(F.col("dt").isin(changed_days))
            for version in (old, new)
        ]

    groups = _both(*parts("groups", GROUP_SCHEMA), ["dt", "group"], DIGEST).select("dt", "group", differs.alias("differs"))
    placed = assign_surrogate(groups, ["dt", "group"], "place").where("differs").drop("differs")
    # Successive groups keep the same distance between their place among all and among those that differ.
    runs = store.checkpoint(
        assign_surrogate(placed, ["dt", "group"], "nth").select("dt", "group", (F.col("place") - F.col("nth")).alias("run"))
    )
    touched = broadcast_if_small(runs.select("dt", "group"))
    rows = [part.join(touched, ["dt", "group"], "left_semi") for part in parts("rows", ROW_SCHEMA)]
    counts = (
        _both(*rows, ["dt", "group", "id"], ["a", "b"])
        .where(differs)
        .groupBy("dt", "group")
        .agg(
            F.count_if(F.col("new").isNull()).alias("removed"),
            F.count_if(F.col("old").isNull()).alias("added"),
            F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("changed"),
        )
    )
    return (
        runs.join(counts, ["dt", "group"])
        .groupBy("dt", "run")
        .agg(
            F.min("group").alias("first_group"),
            F.max("group").alias("last_group"),
            F.count("*").alias("groups"),
            *[F.sum(c).alias(c) for c in ("removed", "added", "changed")],
        )
        .drop("run")
    )
