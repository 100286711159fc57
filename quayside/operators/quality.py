"""Data-quality checks: each returns a DataFrame of metrics or violations.

``require`` turns a check into a hard gate; everything else only reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import clean_code, clean_imo, imo_is_valid
from quayside.operators.sizing import broadcast_if_small

# Provenance values a source row may carry.
ALLOWED_PROVENANCE = ("real", "synthetic")

# A location code: two letters, then three letters or digits.
PORT_CODE_PATTERN = r"^[A-Z]{2}[A-Z0-9]{3}$"


def frame_digest(df: DataFrame) -> DataFrame:
    """Row count and an order-free content digest of ``df`` (one row).

    Each row is hashed twice (xxhash64 with two different leading salts, with
    null flags so a null never aliases a value) and the hashes are summed as
    exact decimals, so equal multisets of rows give equal digests whatever
    their order or partitioning.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    flags = [F.isnull(c) for c in cols]
    h1 = F.xxhash64(F.lit("a"), *cols, *flags).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("b"), *flags, *cols).cast("decimal(38,0)")
    return df.agg(
        F.count("*").alias("rows"),
        F.concat_ws(
            ":",
            F.coalesce(F.sum(h1), F.lit(0)).cast("string"),
            F.coalesce(F.sum(h2), F.lit(0)).cast("string"),
        ).alias("digest"),
    )


def table_fingerprint(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: row count and order-independent digest."""
    out = None
    for name, df in tables.items():
        part = frame_digest(df).select(F.lit(name).alias("table_name"), "rows", "digest")
        out = part if out is None else out.unionByName(part)
    return out


def check_provenance(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows and rows whose provenance is missing or not allowed."""
    out = None
    for name, df in tables.items():
        bad = F.count_if(F.col("provenance").isNull() | ~F.col("provenance").isin(*ALLOWED_PROVENANCE))
        part = df.agg(F.count("*").alias("rows"), bad.alias("bad")).select(
            F.lit(name).alias("table_name"), "rows", "bad", (F.col("bad") == 0).alias("passed")
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_key_coverage(
    snapshots: DataFrame, port_index: DataFrame, chokepoints: DataFrame, rules: DataFrame
) -> DataFrame:
    """Valid-key shares of vessel and port keys, and chokepoint key-set differences."""
    null_s = F.lit(None).cast("string")
    vessel = snapshots.agg(
        F.avg(imo_is_valid(clean_imo(F.col("imo"))).cast("double")).alias("value")
    ).select(F.lit("vessel_imo_valid_share").alias("check"), null_s.alias("subject"), "value")
    ports = port_index.agg(
        F.avg(F.coalesce(clean_code(F.col("unlocode")).rlike(PORT_CODE_PATTERN), F.lit(False)).cast("double")).alias("value")
    ).select(F.lit("port_code_valid_share").alias("check"), null_s.alias("subject"), "value")
    keys = chokepoints.select("chokepoint_key")
    unknown = (
        rules.join(keys, "chokepoint_key", "left_anti")
        .groupBy("chokepoint_key")
        .agg(F.count("*").cast("double").alias("value"))
        .select(F.lit("rule_key_unknown").alias("check"), F.col("chokepoint_key").alias("subject"), "value")
    )
    unused = keys.join(rules.select("chokepoint_key"), "chokepoint_key", "left_anti").distinct().select(
        F.lit("chokepoint_unused").alias("check"), F.col("chokepoint_key").alias("subject"), F.lit(0.0).alias("value")
    )
    return vessel.unionByName(ports).unionByName(unknown).unionByName(unused)


def check_orphans(
    events: DataFrame, bookings: DataFrame, schedules: DataFrame, fences: DataFrame, carriers: DataFrame
) -> DataFrame:
    """References to missing rows, one row per (kind, subject, ref)."""
    ports = broadcast_if_small(fences.select(F.col("unlocode").alias("ref")))
    event_booking = (
        events.select(F.col("event_id").alias("subject"), F.col("booking_id").alias("ref"))
        .join(bookings.select(F.col("booking_id").alias("ref")), "ref", "left_anti")
        .select(F.lit("event_booking").alias("kind"), "subject", "ref")
    )

    def port_refs(df: DataFrame, key: str, kind: str) -> DataFrame:
        ends = df.select(F.col(key).alias("subject"), F.col("origin_unlocode").alias("ref")).unionByName(
            df.select(F.col(key).alias("subject"), F.col("dest_unlocode").alias("ref"))
        )
        return ends.join(ports, "ref", "left_anti").select(F.lit(kind).alias("kind"), "subject", "ref")

    booking_carrier = (
        bookings.select(F.col("booking_id").alias("subject"), F.col("carrier_scac").alias("ref"))
        .join(broadcast_if_small(carriers.select(F.col("scac").alias("ref")).distinct()), "ref", "left_anti")
        .select(F.lit("booking_carrier").alias("kind"), "subject", "ref")
    )
    return (
        event_booking.unionByName(port_refs(bookings, "booking_id", "booking_port"))
        .unionByName(port_refs(schedules, "service_id", "schedule_port"))
        .unionByName(booking_carrier)
        .distinct()
    )


def check_results(
    reliability: DataFrame, trend: DataFrame, reroute: DataFrame, matrix: DataFrame, closed_lanes: DataFrame
) -> DataFrame:
    """Reject degenerate answers of the four use cases (one row per check)."""
    uc1 = reliability.agg(F.coalesce(F.max(F.col("avg_delay_hours").isNotNull().cast("int")) == 1, F.lit(False)).alias("passed")).select(
        F.lit("uc1_has_delay").alias("check"), "passed"
    )
    uc2 = trend.agg((F.count_distinct("call_date") >= 2).alias("passed")).select(F.lit("uc2_two_dates").alias("check"), "passed")
    on_base = (
        reroute.select("closed", F.explode(F.arrays_zip(F.slice("baseline_path", 1, F.size("baseline_path") - 1).alias("a"), F.slice("baseline_path", 2, F.size("baseline_path")).alias("b"))).alias("hop"))
        .select("closed", F.concat_ws("__", "hop.a", "hop.b").alias("lane_key"))
        .join(closed_lanes.select("closed", "lane_key"), ["closed", "lane_key"], "left_semi")
        .groupBy("closed")
        .agg(F.count("*").alias("_hit"))
    )
    costs_more = reroute.join(on_base, "closed", "left").select(
        (
            (F.col("reachable") & (F.col("baseline_path") != F.col("reroute_path")) & (F.col("reroute_hours") > F.col("baseline_hours")))
            | (F.coalesce(F.col("_hit"), F.lit(0)) == 0) & (F.col("baseline_path") == F.col("reroute_path"))
        ).alias("ok")
    )
    uc3 = costs_more.agg(F.coalesce(F.min(F.col("ok").cast("int")) == 1, F.lit(False)).alias("passed")).select(
        F.lit("reroute_costs_more").alias("check"), "passed"
    )
    uc4 = matrix.agg(
        F.coalesce(F.max((F.col("closed_reachable_total") < F.col("open_reachable_total")).cast("int")) == 1, F.lit(False)).alias("passed")
    ).select(F.lit("closure_lowers_reach").alias("check"), "passed")
    return uc1.unionByName(uc2).unionByName(uc3).unionByName(uc4)


def reconcile_counts(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per entity: dimension rows against graph vertices; match when equal."""
    out = None
    for entity, dim, vertices in pairs:
        d = dim.agg(F.count("*").alias("dimension_count"))
        v = vertices.agg(F.count("*").alias("vertex_count"))
        # Two single-row counts side by side.
        part = d.crossJoin(v).select(
            F.lit(entity).alias("entity"),
            "dimension_count",
            "vertex_count",
            (F.col("dimension_count") == F.col("vertex_count")).alias("match"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def reconcile_transits(chokepoints: DataFrame, lane_cp: DataFrame, edges: DataFrame, dim_lane: DataFrame) -> DataFrame:
    """Per chokepoint: lanes the rules assign against stored edges; overlap with the lane dimension."""
    keys = chokepoints.select(F.col("chokepoint_key").alias("chokepoint"))
    expected = lane_cp.groupBy(F.col("chokepoint_key").alias("chokepoint")).agg(F.count("*").alias("expected"))
    stored = edges.select(F.explode("chokepoints").alias("chokepoint")).groupBy("chokepoint").agg(F.count("*").alias("stored"))
    in_dim = (
        lane_cp.join(dim_lane.select("lane_key"), "lane_key", "left_semi")
        .groupBy(F.col("chokepoint_key").alias("chokepoint"))
        .agg(F.count("*").alias("in_dim_lane"))
    )
    return (
        keys.join(expected, "chokepoint", "left")
        .join(stored, "chokepoint", "left")
        .join(in_dim, "chokepoint", "left")
        .select(
            "chokepoint",
            F.coalesce(F.col("expected"), F.lit(0)).alias("expected"),
            F.coalesce(F.col("stored"), F.lit(0)).alias("stored"),
            (F.coalesce(F.col("expected"), F.lit(0)) == F.coalesce(F.col("stored"), F.lit(0))).alias("match"),
            F.coalesce(F.col("in_dim_lane"), F.lit(0)).alias("in_dim_lane"),
        )
    )


def profile(name: str, df: DataFrame, day: F.Column | None, storage: DataFrame | None = None) -> DataFrame:
    """Rows, distinct days of a time column, and storage files/bytes when known."""
    days = F.count_distinct(day) if day is not None else F.lit(None).cast("long")
    base = df.agg(F.count("*").alias("rows"), days.cast("long").alias("days"))
    if storage is not None:
        files = storage.agg(F.count("*").alias("files"), F.sum("size").cast("long").alias("bytes"))
    else:
        files = df.sparkSession.createDataFrame([(None, None)], "files bigint, bytes bigint")
    # Single-row aggregates side by side.
    return base.crossJoin(files).select(F.lit(name).alias("table_name"), "rows", "days", "files", "bytes")


def storage_files(df: DataFrame) -> DataFrame:
    """Distinct files behind a file-source DataFrame with their sizes."""
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()


def require(check: DataFrame, column: str = "passed") -> None:
    """Raise when any row of ``check`` has a false ``column``."""
    failed = check.where(~F.coalesce(F.col(column), F.lit(False))).limit(5).collect()
    if failed:
        raise AssertionError(f"check failed: {failed}")


# Reference SQL (DuckDB, source tables as views) for the provenance check.
PROVENANCE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE provenance IS NULL OR provenance NOT IN ('real', 'synthetic')) AS bad,
       count(*) FILTER (WHERE provenance IS NULL OR provenance NOT IN ('real', 'synthetic')) = 0 AS passed
FROM {t}"""
    for t in ("schedules", "bookings", "container_events", "carriers")
)


def _orphan_references_sql() -> str:
    from quayside.operators.ports import PORT_CENTRES_SQL

    def port_refs(table: str, key: str, kind: str) -> str:
        return f"""
SELECT '{kind}' AS kind, subject, ref FROM (
  SELECT {key} AS subject, origin_unlocode AS ref FROM {table}
  UNION ALL SELECT {key} AS subject, dest_unlocode AS ref FROM {table}
) x WHERE NOT EXISTS (SELECT 1 FROM ports p WHERE p.unlocode = x.ref)"""

    return f"""
WITH ports AS (SELECT unlocode FROM ({PORT_CENTRES_SQL}))
SELECT DISTINCT kind, subject, ref FROM (
  SELECT 'event_booking' AS kind, CAST(event_id AS VARCHAR) AS subject, booking_id AS ref FROM container_events e
  WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = e.booking_id)
  UNION ALL {port_refs("bookings", "booking_id", "booking_port")}
  UNION ALL {port_refs("schedules", "service_id", "schedule_port")}
  UNION ALL
  SELECT 'booking_carrier' AS kind, booking_id AS subject, carrier_scac AS ref FROM bookings b
  WHERE NOT EXISTS (SELECT 1 FROM carriers c WHERE c.scac = b.carrier_scac)
)
"""


# Reference SQL (DuckDB, source tables as views): references to missing rows.
ORPHAN_REFERENCES_SQL = _orphan_references_sql()
