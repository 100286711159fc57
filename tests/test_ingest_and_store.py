import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.operators import ingest
from quayside.sources import store


def test_event_time_forms(spark):
    values = ["2024-01-07T08:04:00", "2024-01-07 08:04", " 2024-01-07T08:04:00+00:00 ", "2024-01-07T08:04Z",
              "2024-01-07  08:04", "not-a-date", None, "2024-02-30 01:00", "2024-01-07T25:00"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(ingest.parse_event_time(F.col("t")).alias("ts")).collect()]
    want = dt.datetime(2024, 1, 7, 8, 4)
    assert got == [want, want, want, want, None, None, None, None, None]


def test_booking_dates_and_conflicting_versions(spark):
    cols = "booking_id string, shipper string, consignee string, origin_unlocode string, dest_unlocode string, carrier_scac string, teu int, commodity_hs2 string, booking_date string, provenance string"
    rows = [
        ("B1", "s", None, "AAAAA", "BBBBB", "XXXX", 1, "85", "2024-03-20", "synthetic"),
        ("B1", "s", None, "AAAAA", "BBBBB", "XXXX", 1, "85", "2024-03-20", "synthetic"),
        ("B2", "s", "c", "AAAAA", "BBBBB", "XXXX", 1, "85", "2024/03/20", "synthetic"),
        ("B3", "s", "c", "AAAAA", "BBBBB", "XXXX", 1, "85", "", "synthetic"),
        ("B4", "s", "c", "AAAAA", "BBBBB", "XXXX", 1, "85", "2024-03-01", "synthetic"),
        ("B4", "s", "c", "AAAAA", "BBBBB", "XXXX", 2, "85", "2024-03-01", "synthetic"),
    ]
    good, bad = ingest.clean_bookings(spark.createDataFrame(rows, cols))
    assert [(r.booking_id, r.dt) for r in good.collect()] == [("B1", dt.date(2024, 3, 20))]
    assert sorted((r.booking_id, r.reason) for r in bad.collect()) == [
        ("B2", "bad_booking_date"), ("B3", "bad_booking_date"), ("B4", "conflicting_versions"), ("B4", "conflicting_versions")
    ]


def test_land_once_lands_nothing_on_rerun(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "x int, dt date")
    first = store.land_once(df, f"{scratch}/t").first()
    second = store.land_once(df, f"{scratch}/t").first()
    more = store.land_once(df.unionByName(spark.createDataFrame([(3, dt.date(2024, 1, 3))], "x int, dt date")), f"{scratch}/t").first()
    assert (first.landed, first.skipped) == (2, 0)
    assert (second.landed, second.skipped) == (0, 2)
    assert (more.landed, more.skipped) == (1, 2)
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_landing_nothing_gives_an_empty_table(spark, scratch):
    none = spark.createDataFrame([], "x int, dt date")
    assert tuple(store.land_once(none, f"{scratch}/none").first()) == (0, 0)
    landed = store.read_landed(spark, f"{scratch}/none", none.schema)
    assert landed.count() == 0 and landed.columns == ["x", "dt"]


def test_a_failed_landing_leaves_no_day_behind(spark, scratch):
    df = spark.range(100).select(
        F.when(F.col("id") == 99, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).cast("int").alias("x"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int")).alias("dt"),
    )
    with pytest.raises(Exception, match="broken row"):
        store.land_once(df, f"{scratch}/t")
    assert store.existing_partitions(spark, f"{scratch}/t") == []
    assert store.land_once(df.where("dt < '2024-01-03'").select(F.lit(1).alias("x"), "dt"), f"{scratch}/t").first().landed == 2


def test_named_table_folder_outlives_the_application(spark, scratch):
    assert spark.sparkContext.applicationId in store.job_folder(spark, "/in", "t")
    spark.conf.set("spark.quayside.tables", scratch)
    try:
        assert store.job_folder(spark, "/in/", "t") == store.job_folder(spark, "/in", "t")
        assert store.job_folder(spark, "/in", "t").startswith(scratch)
        assert spark.sparkContext.applicationId not in store.job_folder(spark, "/in", "t")
    finally:
        spark.conf.unset("spark.quayside.tables")


def test_write_version_is_idempotent(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "x int, y string")
    v1 = store.write_version(df, f"{scratch}/v")
    v2 = store.write_version(df.repartition(3), f"{scratch}/v")
    v3 = store.write_version(df.where("x = 1"), f"{scratch}/v")
    assert (v1, v2, v3) == (1, 1, 2)
    assert store.read_current(spark, f"{scratch}/v").count() == 1


def test_upsert_keeps_unsupplied_columns_and_supplied_nulls(spark):
    current = spark.createDataFrame([("A", "x", 1.0), ("B", "y", 2.0)], "k string, name string, score double")
    updates = spark.createDataFrame([("A", None), ("C", 3.0)], "k string, score double")
    merged = {r.k: (r.name, r.score) for r in store.upsert_by_key(current, updates, "k").collect()}
    assert merged == {"A": ("x", None), "B": ("y", 2.0), "C": (None, 3.0)}
    only = {r.k for r in store.upsert_by_key(current, updates, "k", update_only=True).collect()}
    assert only == {"A", "B"}


def test_typed_parquet_rejects_missing_columns(spark, scratch):
    df = spark.createDataFrame([(1, "2")], "a int, b string")
    store.write_typed_parquet(df, "b int, a long", f"{scratch}/ok")
    assert spark.read.parquet(f"{scratch}/ok").dtypes == [("b", "int"), ("a", "bigint")]
    with pytest.raises(ValueError):
        store.write_typed_parquet(df, "a int, c int", f"{scratch}/bad")
