"""Position reports landed by day while they arrive, with bounded memory.

Between batches the job remembers one value: the latest report time received.
Reports older than that by more than the allowed lateness are put aside as late.
All others land under their day unless their message is there already; only
days within the lateness are read to find that out. So neither memory nor
reading grows with the history, and every report is landed or late.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import store
from quayside.sources.schemas import SOURCE_SCHEMAS
from quayside.streaming.files import follow_batches

REPORT_SCHEMA = SOURCE_SCHEMAS["ais_positions"]


def run_position_landing(
    spark: SparkSession,
    source: str,
    out_dir: str,
    lateness_hours: float = 48.0,
    max_files_per_trigger: int | None = None,
) -> None:
    """Land every report file now available under ``source``, then stop; running again resumes."""
    landed_dir = f"{out_dir}/reports/kind=landed"

    def latest_before(batch_id: int) -> str | None:
        if batch_id == 0:
            return None
        return spark.read.schema("latest string").json(f"{out_dir}/latest/batch={batch_id - 1:012d}").first().latest

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_before(batch_id)
        oldest = None
        if latest is not None:
            oldest = str(datetime.datetime.fromisoformat(latest) - datetime.timedelta(hours=lateness_hours))
        late = F.coalesce(F.col("base_date_time") < F.lit(oldest).cast("timestamp_ntz"), F.lit(False))
        dated = batch.withColumn("dt", F.to_date("base_date_time"))
        arrived = dated.agg(
            F.max("base_date_time").cast("string").alias("latest"), F.collect_set(F.col("dt").cast("string")).alias("days")
        ).first()

        undated = dated.where(F.col("dt").isNull())
        reports = dated.where(F.col("dt").isNotNull()).dropDuplicates(["msg_id"])
        recent = {day for day in arrived.days if oldest is None or day >= oldest[:10]}
        known = sorted(recent & set(store.existing_partitions(spark, landed_dir)))
        if known:
            landed = (
                spark.read.schema(f"{REPORT_SCHEMA}, dt date, batch bigint")
                .option("basePath", landed_dir)
                .parquet(*[f"{landed_dir}/dt={day}" for day in known])
                # A batch that comes again must not take its own first try for earlier copies.
                .where(F.col("batch") < batch_id)
            )
            reports = reports.join(landed.select("dt", "msg_id"), ["dt", "msg_id"], "left_anti")
        (
            reports.unionByName(undated)
            .withColumn("kind", F.when(late, "late").otherwise("landed"))
            .withColumn("batch", F.lit(batch_id))
            .write.partitionBy("kind", "dt", "batch")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(f"{out_dir}/reports")
        )
        newest = max((t for t in (latest, arrived.latest) if t is not None), default=None)
        spark.createDataFrame([(newest,)], "latest string").coalesce(1).write.mode("overwrite").option(
            "ignoreNullFields", False
        ).json(f"{out_dir}/latest/batch={batch_id:012d}")

    follow_batches(spark, source, REPORT_SCHEMA, f"{out_dir}/checkpoint", land_batch, max_files_per_trigger)


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """All reports taken in, with their day ``dt`` and their ``kind``: ``landed`` or ``late``."""
    schema = f"{REPORT_SCHEMA}, kind string, dt date, batch bigint"
    if not store.existing_partitions(spark, f"{out_dir}/reports", "kind"):
        return spark.createDataFrame([], schema).drop("batch")
    return spark.read.schema(schema).parquet(f"{out_dir}/reports").drop("batch")


def landing_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per day: distinct messages taken in (``reports``), and those found only among the late (``late_reports``)."""
    messages = read_reports(spark, out_dir).groupBy("dt", "msg_id").agg(F.bool_and(F.col("kind") == "late").alias("late"))
    return messages.groupBy("dt").agg(F.count("*").alias("reports"), F.count_if("late").alias("late_reports"))
