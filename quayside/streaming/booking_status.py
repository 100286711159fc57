"""Latest known state of every booking, from container events read as a stream.

Each batch of events is cleaned on its own and kept with only the columns that
the state needs. The state is the latest event per booking over all batches,
so late, repeated and disordered events give the same result as one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.ingest import clean_container_events
from quayside.sources.schemas import SOURCE_SCHEMAS
from quayside.streaming.files import follow_files

STATE_COLUMNS = ["event_id", "container_id", "event_stage", "event_ts"]


def run_booking_status(
    spark: SparkSession, source: str, bookings: DataFrame, out_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Process every event file now available under ``source``, then stop; running again resumes."""

    def good_events(batch: DataFrame) -> DataFrame:
        good, _ = clean_container_events(batch, bookings)
        return good.select("booking_id", *STATE_COLUMNS)

    follow_files(spark, source, SOURCE_SCHEMAS["container_events"], out_dir, good_events, max_files_per_trigger)


def read_booking_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per booking: its latest event by (time, event id), and its number of distinct events."""
    events = spark.read.parquet(f"{out_dir}/updates").select("booking_id", *STATE_COLUMNS).distinct()
    return (
        events.groupBy("booking_id")
        .agg(
            F.max_by(F.struct(*STATE_COLUMNS), F.struct("event_ts", "event_id")).alias("_last"),
            F.count_distinct("event_id").alias("events"),
        )
        .select("booking_id", *[f"_last.{c}" for c in STATE_COLUMNS], "events")
    )
