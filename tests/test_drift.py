"""Locating the days and key ranges in which two versions of a table differ."""

import datetime as dt

from quayside.operators.drift import locate_drift, store_digests

SCHEMA = "booking string, event string, hours double, note string, dt date"


def version(spark, path, rows):
    table = [(b, e, h, n, dt.date(2024, 1, day)) for day, b, e, h, n in rows]
    store_digests(spark.createDataFrame(table, SCHEMA), path, "booking", "event")


def found(spark, old, new):
    return sorted((r.dt.day, *tuple(r)[1:]) for r in locate_drift(spark, old, new).collect())


def test_runs_of_bookings_that_differ(spark, scratch):
    same = [(1, "a", "1", 1.0, None), (1, "d", "5", 1.0, "x"), (1, "d", "6", None, "x"), (2, "a", "7", 1.0, "x")]
    old = same + [
        (1, "b", "2", 1.0, None), (1, "c", "3", None, "x"), (1, "c", "4", 2.0, "x"), (1, "e", "8", 1.0, "x"),
        (3, "a", "9", 1.0, "x"),
    ]
    # b: a null moves to the other column's place; c: one row removed; bb, only here, lies between them.
    new = same + [
        (1, "b", "2", None, "1.0"), (1, "bb", "10", 1.0, "x"), (1, "c", "3", None, "x"), (1, "e", "8", 1.5, "x"),
        (4, "a", "9", 1.0, "x"),
    ]
    version(spark, f"{scratch}/old", old)
    version(spark, f"{scratch}/new", new)
    assert found(spark, f"{scratch}/old", f"{scratch}/new") == [
        (1, "b", "c", 3, 1, 1, 1), (1, "e", "e", 1, 0, 0, 1), (3, "a", "a", 1, 1, 0, 0), (4, "a", "a", 1, 0, 1, 0)
    ]
    assert found(spark, f"{scratch}/new", f"{scratch}/old") == [
        (1, "b", "c", 3, 1, 1, 1), (1, "e", "e", 1, 0, 0, 1), (3, "a", "a", 1, 0, 1, 0), (4, "a", "a", 1, 1, 0, 0)
    ]
    assert found(spark, f"{scratch}/old", f"{scratch}/old") == []
