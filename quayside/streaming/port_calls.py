"""Port calls kept up to date while position reports arrive.

Two tables are kept between batches, both partitioned by day:

* ``fixes``: the fence-tagged fixes, as slim rows;
* ``segments``: the stays within each vessel's day (``voyages.track_segments``),
  a few rows per vessel and day.

A batch adds its fixes and rebuilds the segments of the days it touches, from
the fixes of these days alone. A report that comes late changes its own day in
the same way, so the split and the order of the input don't matter. The port
calls follow from the segments and can be read after any batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.positions import assign_geofence, rekey_fixes
from quayside.operators.voyages import SECONDS_PER_DAY, calls_from_segments, track_segments
from quayside.sources import store
from quayside.sources.schemas import SOURCE_SCHEMAS
from quayside.streaming.files import follow_batches

SEGMENT_SCHEMA = (
    "vessel_imo string, chunk bigint, first bigint, unlocode string, arrival_ts timestamp_ntz, "
    "departure_ts timestamp_ntz, fixes bigint, after bigint, dt date"
)


def run_port_calls(
    spark: SparkSession,
    source: str,
    identity: DataFrame,
    fences: DataFrame,
    out_dir: str,
    debounce: int = 2,
    radius_nm: float = 5.0,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in every report file now available under ``source``, then stop; running again resumes.

    ``identity`` (``mmsi, imo``) and ``fences`` are fixed tables. They must stay
    the same over all runs into ``out_dir``.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = assign_geofence(rekey_fixes(batch, identity), fences, radius_nm)
        fixes = tagged.select("vessel_imo", "base_date_time", "msg_id", "unlocode")
        (
            fixes.withColumn("dt", F.to_date("base_date_time"))
            .withColumn("batch", F.lit(batch_id))
            .write.partitionBy("dt", "batch")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(f"{out_dir}/fixes")
        )
        reported = {str(r.dt) for r in batch.select(F.to_date("base_date_time").alias("dt")).distinct().collect()}
        touched = sorted(reported & set(store.existing_partitions(spark, f"{out_dir}/fixes")))
        if not touched:
            return
        # Copies of a message have the same time, so they meet within their day.
        days = (
            spark.read.schema(fixes.schema)
            .option("basePath", f"{out_dir}/fixes")
            .parquet(*[f"{out_dir}/fixes/dt={day}" for day in touched])
            .dropDuplicates(["msg_id"])
        )
        segments = track_segments(days, debounce).withColumn(
            "dt", F.date_from_unix_date(F.floor(F.col("chunk") / SECONDS_PER_DAY).cast("int"))
        )
        store.overwrite_days(segments, f"{out_dir}/segments", ["vessel_imo", "chunk"])

    follow_batches(
        spark, source, SOURCE_SCHEMAS["ais_positions"], f"{out_dir}/checkpoint", add_batch, max_files_per_trigger
    )


def read_port_calls(
    spark: SparkSession,
    out_dir: str,
    debounce: int = 2,
    min_dwell_hours: float = 1.0,
    reentry_gap_hours: float = 12.0,
) -> DataFrame:
    """All port calls after the latest batch; ``in_port`` marks vessels that may still be there."""
    segments = store.read_landed(spark, f"{out_dir}/segments", SEGMENT_SCHEMA)
    return calls_from_segments(segments, debounce, min_dwell_hours, reentry_gap_hours)
