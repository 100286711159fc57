"""Position thinning as a Structured Streaming job.

Reports arrive as files. Each micro-batch is thinned on its own, to the report
with the smallest msg_id per (radio id, five-minute bucket), and written to a
folder named by the batch id, replacing it on replay; a restart from the
checkpoint neither loses nor repeats output. No state is kept between batches:
the final table is the per-key minimum over all batch outputs, so late reports
count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.positions import POSITION_COLUMNS, time_bucket
from quayside.sources.schemas import SOURCE_SCHEMAS
from quayside.streaming.files import follow_files

THINNED_COLUMNS = ["mmsi", "bucket", *[c for c in POSITION_COLUMNS if c != "mmsi"]]


def thinned_batch(batch: DataFrame, width_seconds: int = 300) -> DataFrame:
    """The report with the smallest msg_id per (mmsi, bucket), timed rows only."""
    rest = [c for c in POSITION_COLUMNS if c != "mmsi"]
    return (
        batch.where(F.col("base_date_time").isNotNull())
        .withColumn("bucket", time_bucket(F.col("base_date_time"), width_seconds))
        .groupBy("mmsi", "bucket")
        .agg(F.min_by(F.struct(*rest), F.col("msg_id")).alias("r"))
        .select("mmsi", "bucket", *[F.col(f"r.{c}").alias(c) for c in rest])
    )


def run_stream_thinning(
    spark: SparkSession,
    source: str,
    out_dir: str,
    width_seconds: int = 300,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every report file now available under ``source``, then stop.

    ``out_dir`` holds the checkpoint and the per-batch outputs; running again
    resumes from the checkpoint and only processes new files.
    """
    follow_files(
        spark,
        source,
        SOURCE_SCHEMAS["ais_positions"],
        out_dir,
        lambda batch: thinned_batch(batch, width_seconds),
        max_files_per_trigger,
    )


def read_thinned(spark: SparkSession, out_dir: str) -> DataFrame:
    """The thinned table: per key, the smallest msg_id over every batch's updates."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    rest = [c for c in THINNED_COLUMNS if c not in ("mmsi", "bucket")]
    return (
        updates.groupBy("mmsi", "bucket")
        .agg(F.min_by(F.struct(*rest), F.col("msg_id")).alias("r"))
        .select("mmsi", "bucket", *[F.col(f"r.{c}").alias(c) for c in rest])
    )
