"""Typing and validation of raw landed records, with quarantine of rejects.

Each ``clean_*`` function splits a raw table into good typed rows and
rejected rows carrying a ``reason``; the jobs land the good rows by date
partition and keep the rejects in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Container event stages, in the order a container passes them.
EVENT_STAGES = (
    "booking_confirmed",
    "gate_in_origin",
    "vessel_loaded",
    "vessel_departed",
    "vessel_arrived",
    "gate_out_dest",
)

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(\+00:00|Z)?$"


def _trim(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_iso_date(raw: F.Column) -> F.Column:
    """A calendar date written yyyy-mm-dd after trimming, else null."""
    t = _trim(raw)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_event_time(raw: F.Column) -> F.Column:
    """An ISO date-time read as its wall time, else null.

    After trimming: date, 'T' or one blank, hh:mm with optional :ss, and an
    optional '+00:00' or 'Z'.
    """
    t = _trim(raw)
    day = F.regexp_extract(t, _ISO_TIME, 1)
    hm = F.regexp_extract(t, _ISO_TIME, 2)
    sec = F.regexp_extract(t, _ISO_TIME, 3)
    text = F.concat(day, F.lit(" "), hm, F.when(sec == "", F.lit(":00")).otherwise(sec))
    return F.when(t.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def clean_bookings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good bookings (typed date, ``dt``) and rejects with a reason.

    Exact repeats count once; a booking id seen with different contents is
    rejected in all its versions; a date that does not parse is rejected.
    """
    distinct = raw.distinct()
    versions = distinct.groupBy("booking_id").agg(F.count("*").alias("_versions"))
    marked = distinct.join(versions, "booking_id").withColumn("_date", parse_iso_date(F.col("booking_date")))
    reason = F.when(F.col("_versions") > 1, F.lit("conflicting_versions")).when(
        F.col("_date").isNull(), F.lit("bad_booking_date")
    )
    marked = marked.withColumn("reason", reason)
    good = marked.where(F.col("reason").isNull()).select(
        *[F.col("_date").alias(c) if c == "booking_date" else F.col(c) for c in raw.columns],
        F.col("_date").alias("dt"),
    )
    bad = marked.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    return good, bad


def clean_container_events(raw: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good events (typed time, cleaned stage, ``dt``) and rejects with a reason."""
    distinct = raw.distinct()
    known = bookings.select("booking_id").distinct().withColumn("_known", F.lit(True))
    marked = (
        distinct.join(known, "booking_id", "left")
        .withColumn("_ts", parse_event_time(F.col("event_ts")))
        .withColumn("_stage", F.lower(_trim(F.col("event_stage"))))
    )
    reason = (
        F.when(F.col("_ts").isNull(), F.lit("bad_event_ts"))
        .when(~F.col("_stage").isin(*EVENT_STAGES) | F.col("_stage").isNull(), F.lit("bad_event_stage"))
        .when(F.col("_known").isNull(), F.lit("unknown_booking"))
    )
    marked = marked.withColumn("reason", reason)

    def typed(c: str) -> F.Column:
        if c == "event_ts":
            return F.col("_ts").alias(c)
        if c == "event_stage":
            return F.col("_stage").alias(c)
        return F.col(c)

    good = marked.where(F.col("reason").isNull()).select(
        *[typed(c) for c in raw.columns], F.to_date("_ts").alias("dt")
    )
    bad = marked.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    return good, bad


def reason_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reason").agg(F.count("*").alias("rows"))
