"""Tables that later runs continue: the merged vessel dimension, the named star and the booking stream."""

import datetime as dt

from quayside.plans import warehouse
from quayside.sources import store
from quayside.sources.schemas import SOURCE_SCHEMAS
from quayside.streaming import booking_status


def extract(spark, day, *rows):
    return spark.createDataFrame(
        [(imo, name, dt.date(2024, day, 1)) for imo, name in rows], "imo string, vessel_name string, snapshot_date date"
    )


def test_newest_extract_is_merged_and_reported(spark, scratch):
    # Hull ids with matching check digits, made up for the test.
    a, b, c, d, e = "9000003", "9000015", "9000027", "9000039", "9000041"
    older = extract(spark, 1, (a, "Alpha"), (b, "Beta"), (c, "Gamma"), (d, "Delta"))
    newest = extract(spark, 2, (a, "Alpha"), (f"IMO {b}", "Beta II"), (d, "Delta"), (d, "Other"), (e, "New"), ("1234560", "No hull"))
    want = {
        (a, "unchanged", "Alpha", "Alpha"), (b, "renamed", "Beta", "Beta II"), (c, "absent", "Gamma", "Gamma"),
        (d, "rejected", "Delta", "Delta"), (e, "new", None, "New"),
    }
    assert {tuple(r) for r in warehouse.merge_vessel_snapshot(older.union(newest), scratch).collect()} == want
    stored = store.read_current(spark, scratch)
    assert sorted(r.surrogate_key for r in stored.collect()) == [1, 2, 3, 4, 5, 6]
    # The older extracts are gone from the input: nothing changes, and the report stays the same.
    assert {tuple(r) for r in warehouse.merge_vessel_snapshot(newest, scratch).collect()} == want
    assert store.versions(spark, scratch) == [1, 2]


def test_late_extract_is_spliced_into_the_stored_history(spark, scratch):
    # Hull ids with matching check digits, made up for the test.
    a, b, c, d, e = "9000003", "9000015", "9000027", "9000039", "9000041"
    first = extract(spark, 1, (a, "Alpha"), (b, "Beta"), (c, "Gamma"), (d, "Delta"))
    late = extract(spark, 2, (a, "Alpha"), (b, "Beta II"), (c, "Gamma II"), (d, "Delta"), (d, "Other"), (e, "New"))
    last = extract(spark, 3, (a, "Alpha"), (b, "Beta"), (c, "Gamma II"), (d, "Delta"), (e, "New"))
    d1, d2, d3, end = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(9999, 12, 31)
    want = {
        (b, d1, "changed", "Beta", end, d2), (b, d2, "added", "Beta II", None, d3), (b, d3, "added", "Beta", None, end),
        (c, d1, "changed", "Gamma", d3, d2), (c, d2, "added", "Gamma II", None, end), (c, d3, "removed", "Gamma II", end, None),
        (e, d2, "added", "New", None, end), (e, d3, "removed", "New", end, None),
    }
    everything = first.union(late).union(last)
    for _ in range(2):
        assert {tuple(r) for r in warehouse.merge_late_snapshot(everything, scratch).collect()} == want
    assert store.versions(spark, scratch) == [1, 2]
    assert warehouse.merge_late_snapshot(first, f"{scratch}/single").collect() == []


def test_star_names_lead_to_the_newest_complete_version(spark, scratch):
    def publish(rows):
        for name in warehouse.STAR_TABLES:
            day = dt.date(2024, 2, 1)
            table = spark.createDataFrame([(n, True, day) for n in rows], "id int, is_current boolean, dt date")
            store.write_version(table.drop("is_current") if name == "dim_port" else table, f"{scratch}/{name}", day_keys=["id"] if name in warehouse.FACT_KEYS else None)

    publish([1, 2])
    warehouse.register_star(spark, scratch, "star_test")
    first = {tuple(r) for r in warehouse.star_counts(spark, "star_test").collect()}
    assert first == {(n, 2, None if n == "dim_port" else 2) for n in warehouse.STAR_TABLES}
    assert [p.split("=")[1] for p in store.list_children(spark, f"{scratch}/fact_port_call/version-000001") if p.startswith("dt=")] == ["2024-02-01"]
    publish([1, 2])
    assert store.versions(spark, f"{scratch}/dim_vessel") == store.versions(spark, f"{scratch}/fact_port_call") == [1]
    publish([1, 2, 3])
    # Until the name moves on, it leads to the complete older version.
    assert spark.table("star_test.dim_vessel").count() == 2
    spark.sql("DROP DATABASE star_test CASCADE")
    warehouse.register_star(spark, scratch, "star_test")
    assert spark.table("star_test.dim_vessel").count() == 3
    spark.sql("DROP DATABASE star_test CASCADE")


def test_booking_status_continues_after_a_restart(spark, scratch):
    schema = SOURCE_SCHEMAS["container_events"]
    names = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    bookings = spark.createDataFrame([("B1",), ("B2",)], "booking_id string")

    def land(*rows):
        full = [tuple({"event_id": e, "booking_id": b, "event_stage": s, "event_ts": t}.get(n) for n in names) for e, b, s, t in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    first = ("e1", "B1", " GATE_IN_ORIGIN", "2024-02-01T08:00:00")
    land(first, ("e4", "B1", "vessel_loaded", "2024-02-02 08:00"), ("e5", "B2", "vessel_loaded", "junk"), ("e6", "B9", "vessel_loaded", "2024-02-02T08:00"))
    booking_status.run_booking_status(spark, f"{scratch}/in", bookings, f"{scratch}/out")
    # A repeat of the first event, a late one, and one at the time of the latest.
    land(first, ("e0", "B1", "booking_confirmed", "2024-01-30T08:00"), ("e3", "B1", "vessel_loaded", "2024-02-02T08:00"))
    booking_status.run_booking_status(spark, f"{scratch}/in", bookings, f"{scratch}/out")
    (row,) = booking_status.read_booking_status(spark, f"{scratch}/out").collect()
    assert tuple(row) == ("B1", "e4", None, "vessel_loaded", dt.datetime(2024, 2, 2, 8), 4)
