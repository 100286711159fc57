import math
import struct

import pytest
from pyspark.sql import functions as F

from quayside.functions import clean_imo, haversine_nm, imo_is_valid, with_lon_lat


def wkb(lon, lat, little=True):
    order = "<" if little else ">"
    return struct.pack(f"{order}bIdd", 1 if little else 0, 1, lon, lat)


def decode(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, geometry binary")
    return {r.i: (r.lon, r.lat) for r in with_lon_lat(df).collect()}


def test_wkb_both_byte_orders_exact(spark):
    points = [(-95.0, 29.0), (121.4737, 31.2304), (-0.0, 5e-324), (179.999999999, -89.5), (1e-310, -1e-308)]
    blobs = [wkb(lo, la, True) for lo, la in points] + [wkb(lo, la, False) for lo, la in points]
    out = decode(spark, blobs)
    for i, (lo, la) in enumerate(points * 2):
        got_lo, got_la = out[i]
        assert struct.pack(">d", got_lo) == struct.pack(">d", lo) or (got_lo == 0.0 and lo == 0.0)
        assert struct.pack(">d", got_la) == struct.pack(">d", la)


def test_wkb_unusable_geometry_gives_null(spark):
    bad = [None, b"\x01\x01\x00\x00\x00", wkb(float("nan"), 1.0), wkb(1.0, float("inf"), False), b"\x02" + wkb(1.0, 2.0)[1:]]
    out = decode(spark, bad)
    assert all(v == (None, None) for v in out.values())


@pytest.mark.parametrize(
    "raw,clean,valid",
    [
        # Weights 7 to 2 over the first six digits give the last one.
        ("8123456", "8123456", True),
        ("\t7654329  ", "7654329", True),
        ("IMO8123456", "8123456", True),
        ("Imo 7654329", "7654329", True),
        ("8123457", "8123457", False),
        ("81234", "81234", False),
        ("HARBOUR", "HARBOUR", False),
        ("1111111", "1111111", False),
        (" \t ", None, False),
        (None, None, False),
    ],
)
def test_imo_cleaning_and_check_digit(spark, raw, clean, valid):
    df = spark.createDataFrame([(raw,)], "imo string")
    row = df.select(clean_imo(F.col("imo")).alias("c")).select("c", imo_is_valid(F.col("c")).alias("v")).first()
    assert row.c == clean
    assert row.v is valid


def test_haversine_one_degree_of_longitude_on_equator(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    d = df.select(haversine_nm(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("nm")).first().nm
    assert abs(d - 60.0) < 0.5
    assert math.isclose(d, 3440.065 * math.radians(1.0), rel_tol=1e-12)
