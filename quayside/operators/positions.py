"""Position-report operators: decoding, filters, thinning, identity and fences.

All operators are DataFrame-in, DataFrame-out. Per-vessel work is written so
that map-side partial aggregation absorbs a radio id that carries a large
share of all rows: thinning and identity resolution use grouped ``min_by`` /
``max_by`` instead of windows, and the fence lookup is a broadcast equi-join
on grid cells that never shuffles the fixes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import (
    EARTH_RADIUS_NM,
    clean_imo,
    haversine_nm,
    imo_is_valid,
    mmsi_is_real,
    with_lon_lat,
    wkb_point_usable,
)
from quayside.operators.sizing import broadcast_if_small

# Ship type codes of cargo ships (70-79) and tankers (80-89).
CARGO_AND_TANKER_TYPES = (70, 89)


POSITION_COLUMNS = (
    "mmsi",
    "base_date_time",
    "imo",
    "vessel_type",
    "cargo",
    "sog",
    "geometry",
    "msg_id",
)


def epoch_seconds(ts: F.Column) -> F.Column:
    """Seconds since 1970-01-01 of a zone-less timestamp, independent of session zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def time_bucket(ts: F.Column, width_seconds: int = 300) -> F.Column:
    """Index of the ``width_seconds`` epoch bucket of ``ts``; -1 when ``ts`` is null."""
    return F.coalesce(F.floor(epoch_seconds(ts) / F.lit(width_seconds)), F.lit(-1)).cast("long")


def decode_positions(positions: DataFrame) -> DataFrame:
    """Add ``lon, lat`` decoded from WKB; drop rows whose geometry is unusable."""
    return with_lon_lat(positions.where(wkb_point_usable(F.col("geometry"))), screened=True)


def filter_vessel_type(positions: DataFrame, low: int = 70, high: int = 89) -> DataFrame:
    """Keep cargo ships and tankers (types ``low``..``high`` inclusive)."""
    return positions.where(F.col("vessel_type").between(low, high))


def filter_bbox(
    positions: DataFrame, lon_min: float, lon_max: float, lat_min: float, lat_max: float
) -> DataFrame:
    """Decode points and keep those inside the box, edges included.

    The box is a one-row broadcast table, so the range test runs on decoded
    values instead of being pushed below the decoding and repeated there.
    """
    spark = positions.sparkSession
    box = spark.createDataFrame(
        [(float(lon_min), float(lon_max), float(lat_min), float(lat_max))],
        "_lon_min double, _lon_max double, _lat_min double, _lat_max double",
    )
    decoded = decode_positions(positions)
    inside = F.col("lon").between(F.col("_lon_min"), F.col("_lon_max")) & F.col("lat").between(
        F.col("_lat_min"), F.col("_lat_max")
    )
    return decoded.join(F.broadcast(box), inside, "inner").select(*decoded.columns)


def thin_positions(positions: DataFrame, width_seconds: int = 300) -> DataFrame:
    """First report (smallest ``msg_id``) per radio id and time bucket.

    A grouped ``min_by`` is combined map-side, so a radio id holding a large
    share of all rows is reduced before the shuffle.
    """
    cols = [c for c in positions.columns if c != "mmsi"]
    return (
        positions.withColumn("bucket", time_bucket(F.col("base_date_time"), width_seconds))
        .groupBy("mmsi", "bucket")
        .agg(F.min_by(F.struct(*cols), F.col("msg_id")).alias("r"))
        .select("mmsi", *[F.col(f"r.{c}").alias(c) for c in cols], "bucket")
    )


def clean_vessel_ids(positions: DataFrame) -> DataFrame:
    """Cleaned hull id, IMO validity and radio-id reality for every report."""
    imo_clean = clean_imo(F.col("imo"))
    return positions.select(
        "msg_id",
        "mmsi",
        "imo",
        imo_clean.alias("imo_clean"),
        imo_is_valid(imo_clean).alias("imo_valid"),
        mmsi_is_real(F.col("mmsi")).alias("mmsi_real"),
    )


def valid_identity_messages(positions: DataFrame) -> DataFrame:
    """Distinct, timed messages with a real radio id and a valid hull id: ``msg_id, mmsi, imo, base_date_time``."""
    ids = clean_imo(F.col("imo"))
    return (
        positions.where(mmsi_is_real(F.col("mmsi")) & F.col("base_date_time").isNotNull())
        .select("msg_id", "mmsi", ids.alias("imo"), "base_date_time")
        .where(imo_is_valid(F.col("imo")))
        .dropDuplicates(["msg_id"])
    )


def resolve_identity(positions: DataFrame) -> DataFrame:
    """Map each radio id to one hull id: most reports, then latest seen, then first seen.

    Only distinct messages with a real radio id, a valid IMO and a time count.
    Output: ``mmsi, imo, fixes, candidates``.
    """
    per_pair = (
        valid_identity_messages(positions)
        .groupBy("mmsi", "imo")
        .agg(
            F.count("*").alias("fixes"),
            F.max("base_date_time").alias("last_ts"),
            F.min("msg_id").alias("first_msg"),
        )
    )
    rank = F.struct(F.col("fixes"), F.col("last_ts"), (-F.col("first_msg")).alias("neg_first"))
    return (
        per_pair.groupBy("mmsi")
        .agg(
            F.max_by(F.struct("imo", "fixes"), rank).alias("best"),
            F.count("*").alias("candidates"),
        )
        .select("mmsi", "best.imo", "best.fixes", "candidates")
    )


def identity_quality(positions: DataFrame, identity: DataFrame | None = None) -> DataFrame:
    """One row of identity defect counts (collisions, dropped, resolved, invalid rows)."""
    identity = identity if identity is not None else resolve_identity(positions)
    imo_clean = clean_imo(F.col("imo"))
    valid = imo_is_valid(imo_clean)
    per_mmsi = (
        positions.where(mmsi_is_real(F.col("mmsi")))
        .groupBy("mmsi")
        .agg(F.max(valid.cast("int")).alias("any_valid"))
    )
    dropped = per_mmsi.agg(F.count_if(F.col("any_valid") == 0).alias("dropped"))
    invalid_rows = positions.agg(
        F.count_if(F.col("imo").isNotNull() & ~valid).alias("invalid_imo_rows")
    )
    ident = identity.agg(
        F.count_if(F.col("candidates") > 1).alias("collisions"),
        F.count_distinct("imo").alias("resolved_vessels"),
    )
    # Three single-row aggregates side by side.
    return (
        ident.crossJoin(dropped)
        .crossJoin(invalid_rows)
        .select("collisions", "dropped", "resolved_vessels", "invalid_imo_rows")
    )


def rekey_fixes(positions: DataFrame, identity: DataFrame | None = None) -> DataFrame:
    """Give every usable, timed, real-radio-id message its resolved hull id.

    Unresolved radio ids drop out; a report keeps the resolved IMO even if it
    broadcast another. Output: ``msg_id, vessel_imo, mmsi, base_date_time, lon, lat``.
    """
    identity = identity if identity is not None else resolve_identity(positions)
    usable = decode_positions(
        positions.where(mmsi_is_real(F.col("mmsi")) & F.col("base_date_time").isNotNull()).select(
            "msg_id", "mmsi", "base_date_time", "geometry"
        )
    ).drop("geometry")
    distinct_msgs = usable.dropDuplicates(["msg_id"])
    ids = broadcast_if_small(identity.select("mmsi", F.col("imo").alias("vessel_imo")))
    return distinct_msgs.join(ids, "mmsi").select(
        "msg_id", "vessel_imo", "mmsi", "base_date_time", "lon", "lat"
    )


def _fence_cells(fences: DataFrame, radius_nm: float, cell_deg: float) -> DataFrame:
    """Grid cells each fence circle touches, with the fences sorted by priority per cell."""
    n_lon = int(math.ceil(360.0 / cell_deg))
    theta_deg = math.degrees(radius_nm / EARTH_RADIUS_NM) + 1e-9
    lat = F.col("lat")
    polar = (F.abs(lat) + F.lit(theta_deg)) >= 90.0
    half_lon = F.degrees(
        F.asin(F.least(F.lit(1.0), F.lit(math.sin(radius_nm / EARTH_RADIUS_NM)) / F.cos(F.radians(lat))))
    ) + F.lit(1e-9)
    full = polar | (half_lon >= 180.0)
    i0 = F.floor((lat - theta_deg + 90.0) / cell_deg)
    i1 = F.floor((lat + theta_deg + 90.0) / cell_deg)
    j0 = F.when(full, F.lit(0)).otherwise(F.floor((F.col("lon") - half_lon + 180.0) / cell_deg))
    j1 = F.when(full, F.lit(n_lon - 1)).otherwise(F.floor((F.col("lon") + half_lon + 180.0) / cell_deg))
    return (
        fences.select(
            "unlocode",
            "lat",
            "lon",
            "fence_priority",
            F.explode(F.sequence(i0.cast("long"), i1.cast("long"))).alias("ci"),
            j0.cast("long").alias("j0"),
            j1.cast("long").alias("j1"),
        )
        .select("*", F.explode(F.sequence("j0", "j1")).alias("cj"))
        .select(
            (F.col("ci") * n_lon + F.pmod(F.col("cj"), F.lit(n_lon))).alias("cell"),
            F.struct(
                F.col("fence_priority").alias("priority"),
                F.col("unlocode").alias("unlocode"),
                F.col("lat").alias("lat"),
                F.col("lon").alias("lon"),
            ).alias("fence"),
        )
        .groupBy("cell")
        .agg(F.array_sort(F.collect_set("fence")).alias("fences"))
    )


def point_cell(lat: F.Column, lon: F.Column, cell_deg: float) -> F.Column:
    n_lon = int(math.ceil(360.0 / cell_deg))
    ci = F.floor((lat + 90.0) / cell_deg)
    cj = F.pmod(F.floor((lon + 180.0) / cell_deg), F.lit(n_lon))
    # Never null, so joins on the cell infer no null check that would copy
    # the coordinate decoding into pushed-down filters.
    return F.coalesce((ci * n_lon + cj).cast("long"), F.lit(-1).cast("long"))


def assign_geofence(
    fixes: DataFrame,
    fences: DataFrame,
    radius_nm: float = 5.0,
    cell_deg: float = 0.5,
) -> DataFrame:
    """Tag each fix with the fence whose centre is within ``radius_nm`` (inclusive).

    Among several fences the smallest ``fence_priority`` wins, then the
    smallest code; no fence gives null. Fences are expanded to the grid cells
    their circle touches and each cell keeps its fences in priority order, so
    the fixes meet them through one equi-join on the cell (broadcast when the
    cell table is small) and keep their row count.
    """
    cells = broadcast_if_small(_fence_cells(fences, radius_nm, cell_deg))
    tagged = fixes.withColumn("_cell", point_cell(F.col("lat"), F.col("lon"), cell_deg)).join(
        cells, F.col("_cell") == F.col("cell"), "left"
    )
    near = F.filter(
        F.coalesce(F.col("fences"), F.array().cast("array<struct<priority:int,unlocode:string,lat:double,lon:double>>")),
        lambda f: haversine_nm(F.col("lat"), F.col("lon"), f["lat"], f["lon"]) <= F.lit(radius_nm),
    )
    return tagged.withColumn("unlocode", F.get(near, 0)["unlocode"]).drop("_cell", "cell", "fences")


def run_date(positions: DataFrame) -> DataFrame:
    """Date of the latest report; the job fails when every time is null."""
    latest = F.max("base_date_time")
    return positions.agg(
        F.when(latest.isNull(), F.raise_error(F.lit("run_date: every base_date_time is null")))
        .otherwise(F.to_date(latest))
        .alias("run_date")
    )


def landing_slice(
    positions: DataFrame,
    boxes: DataFrame,
    width_seconds: int = 300,
    cell_deg: float = 1.0,
) -> DataFrame:
    """Cargo and tanker reports inside each port box, thinned per box, radio id and bucket.

    A fix inside two boxes lands under each. Boxes are expanded to grid cells
    so the range join becomes a broadcast equi-join; thinning is a grouped
    ``min_by`` combined map-side.
    """
    cell_boxes = boxes.select(
        "unlocode",
        *[F.col(c) for c in ("lon_min", "lon_max", "lat_min", "lat_max")],
        F.explode(
            F.sequence(
                F.floor((F.col("lat_min") + 90.0) / cell_deg).cast("long"),
                F.floor((F.col("lat_max") + 90.0) / cell_deg).cast("long"),
            )
        ).alias("ci"),
    ).select(
        "*",
        F.explode(
            F.sequence(
                F.floor((F.col("lon_min") + 180.0) / cell_deg).cast("long"),
                F.floor((F.col("lon_max") + 180.0) / cell_deg).cast("long"),
            )
        ).alias("cj"),
    )
    n_lon = int(math.ceil(360.0 / cell_deg))
    cell_boxes = broadcast_if_small(
        cell_boxes.select(
            (F.col("ci") * n_lon + F.pmod(F.col("cj"), F.lit(n_lon))).alias("_cell"),
            "unlocode",
            "lon_min",
            "lon_max",
            "lat_min",
            "lat_max",
        )
    )
    candidates = decode_positions(
        filter_vessel_type(positions).where(F.col("base_date_time").isNotNull())
    ).withColumn("_cell", point_cell(F.col("lat"), F.col("lon"), cell_deg))
    inside = candidates.join(cell_boxes, "_cell").where(
        F.col("lon").between(F.col("lon_min"), F.col("lon_max"))
        & F.col("lat").between(F.col("lat_min"), F.col("lat_max"))
    )
    src = [c for c in POSITION_COLUMNS if c != "mmsi"]
    return (
        inside.withColumn("bucket", time_bucket(F.col("base_date_time"), width_seconds))
        .groupBy("unlocode", "mmsi", "bucket")
        .agg(F.min_by(F.struct(*src), F.col("msg_id")).alias("r"))
        .select(
            "unlocode",
            "mmsi",
            *[F.col(f"r.{c}").alias(c) for c in src],
            "bucket",
            F.to_date("r.base_date_time").alias("dt"),
        )
    )


# Reference SQL (DuckDB, source tables as views) for the row-level operators above.
CARGO_AND_TANKER_REPORTS_SQL = """
SELECT mmsi, base_date_time, imo, vessel_type, cargo, sog, geometry, msg_id
FROM ais_positions
WHERE vessel_type BETWEEN 70 AND 89
"""

FIRST_REPORT_PER_BUCKET_SQL = """
WITH b AS (
  SELECT *, COALESCE(CAST(floor(epoch(base_date_time) / 300) AS BIGINT), -1) AS bucket
  FROM ais_positions
)
SELECT mmsi, base_date_time, imo, vessel_type, cargo, sog, geometry, msg_id, bucket
FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, bucket ORDER BY msg_id) AS rn FROM b)
WHERE rn = 1
"""

_CLEAN_IDS_SQL = """
SELECT msg_id, mmsi, imo, base_date_time, imo_clean,
  COALESCE(
    regexp_full_match(imo_clean, '[0-9]{7}') AND imo_clean <> '0000000'
    AND (TRY_CAST(substr(imo_clean, 1, 1) AS INT) * 7 + TRY_CAST(substr(imo_clean, 2, 1) AS INT) * 6
       + TRY_CAST(substr(imo_clean, 3, 1) AS INT) * 5 + TRY_CAST(substr(imo_clean, 4, 1) AS INT) * 4
       + TRY_CAST(substr(imo_clean, 5, 1) AS INT) * 3 + TRY_CAST(substr(imo_clean, 6, 1) AS INT) * 2) % 10
       = TRY_CAST(substr(imo_clean, 7, 1) AS INT),
    false) AS imo_valid,
  COALESCE(mmsi NOT IN (0, 111111111, 123456789, 999999999), false) AS mmsi_real
FROM (
  SELECT *, NULLIF(regexp_replace(regexp_replace(imo, '^\\s+|\\s+$', '', 'g'), '^[iI][mM][oO]\\s*', ''), '') AS imo_clean
  FROM ais_positions
)
"""

CLEANED_VESSEL_IDS_SQL = f"""
SELECT msg_id, mmsi, imo, imo_clean, imo_valid, mmsi_real FROM ({_CLEAN_IDS_SQL})
"""

RESOLVED_IDENTITY_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (msg_id) msg_id, mmsi, imo_clean AS imo, base_date_time
  FROM ({_CLEAN_IDS_SQL})
  WHERE mmsi_real AND imo_valid AND base_date_time IS NOT NULL
),
per AS (
  SELECT mmsi, imo, count(*) AS fixes, max(base_date_time) AS last_ts, min(msg_id) AS first_msg
  FROM d GROUP BY mmsi, imo
)
SELECT mmsi, imo, fixes, candidates FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY fixes DESC, last_ts DESC, first_msg ASC) AS rn,
         count(*) OVER (PARTITION BY mmsi) AS candidates
  FROM per
) WHERE rn = 1
"""

IDENTITY_DEFECT_COUNTS_SQL = f"""
WITH ids AS ({_CLEAN_IDS_SQL}),
ident AS ({RESOLVED_IDENTITY_SQL})
SELECT
  (SELECT count(*) FROM ident WHERE candidates > 1) AS collisions,
  (SELECT count(*) FROM (SELECT mmsi FROM ids WHERE mmsi_real GROUP BY mmsi HAVING NOT bool_or(imo_valid))) AS dropped,
  (SELECT count(DISTINCT imo) FROM ident) AS resolved_vessels,
  (SELECT count(*) FROM ids WHERE imo IS NOT NULL AND NOT imo_valid) AS invalid_imo_rows
"""

LATEST_REPORT_DATE_SQL = """
SELECT CAST(max(base_date_time) AS DATE) AS run_date FROM ais_positions
"""
