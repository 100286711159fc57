"""Geometry expressions: WKB point decoding and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in nautical miles used for every distance in the library.
EARTH_RADIUS_NM = 3440.065

_MANTISSA_MASK = (1 << 52) - 1


def _double_from_bits(bits: Column) -> Column:
    """Rebuild a finite IEEE-754 double from its 64 bits held in a long, bit-exact.

    With exponent e and mantissa m, the value is
    sign * (m + 2^52 if e > 0) * 2^(max(e, 1) - 1075): an integer below 2^53
    times a power of two, so every step is exact, subnormals included.
    Callers screen out exponent 2047 (NaN, infinities) beforehand.
    """
    exponent = F.shiftright(bits, 52).bitwiseAND(F.lit(0x7FF))
    mantissa = bits.bitwiseAND(F.lit(_MANTISSA_MASK))
    significand = mantissa + F.when(exponent > 0, F.lit(1 << 52)).otherwise(F.lit(0))
    scale = F.pow(F.lit(2.0), (F.greatest(exponent, F.lit(1)) - 1075).cast("double"))
    magnitude = significand.cast("double") * scale
    return F.when(bits < 0, -magnitude).otherwise(magnitude)


def _ordered_hex(h: Column, start: int, little_endian: Column) -> Column:
    """Eight bytes of a hex string starting at byte ``start``, as big-endian hex."""
    pairs = [F.substring(h, 2 * (start + i) + 1, 2) for i in range(8)]
    return F.when(little_endian, F.concat(*reversed(pairs))).otherwise(F.concat(*pairs))


def wkb_point_usable(geometry: Column) -> Column:
    """True when a WKB point decodes to finite coordinates; never null.

    Checked on the hex text alone (byte order flag, length, and the exponent
    bits of both doubles), so it is cheap enough to push into scans and
    filters ahead of the full decoding.
    """
    h = F.hex(F.substring(geometry, 1, 21))
    order = F.substring(h, 1, 2)
    le = order == "01"

    def finite(start: int) -> Column:
        # The high byte (sign + 7 exponent bits) and the next byte (4 exponent bits).
        hi = F.when(le, F.substring(h, 2 * (start + 7) + 1, 2)).otherwise(F.substring(h, 2 * start + 1, 2))
        nx = F.when(le, F.substring(h, 2 * (start + 6) + 1, 1)).otherwise(F.substring(h, 2 * start + 3, 1))
        return ~(hi.isin("7F", "FF") & (nx == "F"))

    shaped = geometry.isNotNull() & (F.length(geometry) >= 21) & order.isin("00", "01")
    return F.coalesce(shaped & finite(5) & finite(13), F.lit(False))


def with_lon_lat(df: DataFrame, geometry: str = "geometry", screened: bool = False) -> DataFrame:
    """Add ``lon, lat`` decoded from a WKB point column; null when unusable.

    Byte 0 is the byte order (1 little-endian, 0 big-endian); longitude is the
    double in bytes 5-12 and latitude in bytes 13-20. The geometry type field
    is not checked. Null, short (< 21 bytes), unknown byte order and
    non-finite coordinates all give null. The decoding runs in stages of
    narrow projections so each step stays small enough for code generation.

    With ``screened=True`` the rows are known to pass ``wkb_point_usable``;
    the coordinates are then declared non-null, so the optimizer does not
    infer null checks on them and copy the decoding into pushed-down filters.
    """
    g = F.col(geometry)
    staged = df.withColumn("_wkb_hex", F.hex(F.substring(g, 1, 21)))
    le = F.substring(F.col("_wkb_hex"), 1, 2) == "01"
    staged = staged.withColumn(
        "_wkb_lon_bits", F.conv(_ordered_hex(F.col("_wkb_hex"), 5, le), 16, -10).cast("long")
    ).withColumn("_wkb_lat_bits", F.conv(_ordered_hex(F.col("_wkb_hex"), 13, le), 16, -10).cast("long"))
    lon = _double_from_bits(F.col("_wkb_lon_bits"))
    lat = _double_from_bits(F.col("_wkb_lat_bits"))
    if screened:
        lon, lat = F.coalesce(lon, F.lit(float("nan"))), F.coalesce(lat, F.lit(float("nan")))
    else:
        ok = wkb_point_usable(g)
        lon, lat = F.when(ok, lon), F.when(ok, lat)
    return (
        staged.withColumn("lon", lon)
        .withColumn("lat", lat)
        .drop("_wkb_hex", "_wkb_lon_bits", "_wkb_lat_bits")
    )


def haversine_nm(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in nautical miles between two points in degrees; null if a coordinate is."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    # least and greatest skip nulls, so an unknown coordinate is kept apart.
    a = F.when(a.isNotNull(), F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    return F.lit(2 * EARTH_RADIUS_NM) * F.asin(F.sqrt(a))
