"""Port gazetteer operators: fences, centres and box checks."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import clean_code

_BOX = ("lon_min", "lon_max", "lat_min", "lat_max")


def _box_present() -> F.Column:
    cond = F.lit(True)
    for c in _BOX:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def _parse_coordinate(raw: F.Column, limit: float) -> F.Column:
    value = F.regexp_replace(raw, r"^\s+|\s+$", "").try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) <= limit), value)


def latest_port_records(port_index: DataFrame) -> DataFrame:
    """One gazetteer row per cleaned code: the one with the greatest record_no."""
    cols = [c for c in port_index.columns if c not in ("unlocode",)]
    return (
        port_index.withColumn("unlocode", clean_code("unlocode"))
        .groupBy("unlocode")
        .agg(F.max_by(F.struct(*cols), F.col("record_no")).alias("r"))
        .select("unlocode", "r.*")
    )


def port_fences(port_index: DataFrame) -> DataFrame:
    """One centre per port: box midpoint where a box exists, else listed coordinates.

    Listed coordinates are trimmed, read as numbers and kept only if finite
    and within +-90 / +-180. Ports with no usable centre are omitted.
    """
    latest = latest_port_records(port_index)
    has_box = _box_present()
    lat = F.when(has_box, (F.col("lat_min") + F.col("lat_max")) / 2).otherwise(
        _parse_coordinate(F.col("latitude"), 90.0)
    )
    lon = F.when(has_box, (F.col("lon_min") + F.col("lon_max")) / 2).otherwise(
        _parse_coordinate(F.col("longitude"), 180.0)
    )
    return (
        latest.select(
            "unlocode",
            "country_iso2",
            lat.alias("lat"),
            lon.alias("lon"),
            "fence_priority",
            has_box.alias("has_box"),
        )
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )


def port_boxes(port_index: DataFrame) -> DataFrame:
    """Monitoring boxes: rows with all four box values, latest record per code."""
    boxed = port_index.where(_box_present()).withColumn("unlocode", clean_code("unlocode"))
    return (
        boxed.groupBy("unlocode")
        .agg(F.max_by(F.struct(*_BOX), F.col("record_no")).alias("b"))
        .select("unlocode", "b.*")
    )


def check_centroids(port_index: DataFrame) -> DataFrame:
    """Ports whose listed coordinates fall outside their own monitoring box."""
    latest = latest_port_records(port_index).where(_box_present())
    lat = _parse_coordinate(F.col("latitude"), sys.float_info.max)
    lon = _parse_coordinate(F.col("longitude"), sys.float_info.max)
    return (
        latest.select("unlocode", lat.alias("lat"), lon.alias("lon"), *_BOX)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .where(
            ~F.col("lat").between(F.col("lat_min"), F.col("lat_max"))
            | ~F.col("lon").between(F.col("lon_min"), F.col("lon_max"))
        )
        .select("unlocode", "lat", "lon", "lon_min", "lon_max", "lat_min", "lat_max")
    )


# Reference SQL (DuckDB, source tables as views): the latest gazetteer record per code.
LATEST_PORT_RECORDS_SQL = """
SELECT * FROM (
  SELECT * EXCLUDE (unlocode), regexp_replace(unlocode, '\\s', '', 'g') AS unlocode,
         row_number() OVER (PARTITION BY regexp_replace(unlocode, '\\s', '', 'g') ORDER BY record_no DESC) AS rn
  FROM port_index
) WHERE rn = 1
"""

_BOX_PRESENT_SQL = (
    "(lon_min IS NOT NULL AND lon_max IS NOT NULL AND lat_min IS NOT NULL AND lat_max IS NOT NULL"
    " AND NOT isnan(lon_min) AND NOT isnan(lon_max) AND NOT isnan(lat_min) AND NOT isnan(lat_max))"
)

PORT_CENTRES_SQL = f"""
WITH c AS (
  SELECT unlocode, country_iso2, fence_priority, lat_min, lat_max, lon_min, lon_max,
         {_BOX_PRESENT_SQL} AS has_box,
         TRY_CAST(trim(latitude) AS DOUBLE) AS plat, TRY_CAST(trim(longitude) AS DOUBLE) AS plon
  FROM ({LATEST_PORT_RECORDS_SQL})
),
p AS (
  SELECT unlocode, country_iso2,
    CASE WHEN has_box THEN (lat_min + lat_max) / 2 WHEN NOT isnan(plat) AND abs(plat) <= 90 THEN plat END AS lat,
    CASE WHEN has_box THEN (lon_min + lon_max) / 2 WHEN NOT isnan(plon) AND abs(plon) <= 180 THEN plon END AS lon,
    fence_priority, has_box
  FROM c
)
SELECT * FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

CENTRES_OUTSIDE_BOX_SQL = f"""
WITH c AS (
  SELECT unlocode, lat_min, lat_max, lon_min, lon_max,
         TRY_CAST(trim(latitude) AS DOUBLE) AS lat, TRY_CAST(trim(longitude) AS DOUBLE) AS lon
  FROM ({LATEST_PORT_RECORDS_SQL})
  WHERE {_BOX_PRESENT_SQL}
)
SELECT unlocode, lat, lon, lon_min, lon_max, lat_min, lat_max FROM c
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND (lat NOT BETWEEN lat_min AND lat_max OR lon NOT BETWEEN lon_min AND lon_max)
"""
