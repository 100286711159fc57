"""Streams give the batch result however the input is split, ordered and restarted."""

import datetime as dt
import random
import struct

import pytest

from quayside.operators.positions import assign_geofence, rekey_fixes
from quayside.operators.voyages import detect_port_calls
from quayside.sources.schemas import SOURCE_SCHEMAS
from quayside.streaming import port_calls, position_landing

T0 = dt.datetime(2024, 3, 1, 18)
PORTS = {"A": (10.0, 50.0), "B": (20.0, 40.0), None: (0.0, 0.0)}


def report(number, mmsi, hours, port):
    lon, lat = PORTS[port]
    time = None if hours is None else T0 + dt.timedelta(hours=hours)
    return (mmsi, time, None, 70, None, 0.0, bytearray(struct.pack("<BIdd", 1, 1, lon, lat)), number)


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS["ais_positions"]).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def fences(spark):
    rows = [(code, lat, lon, 1) for code, (lon, lat) in PORTS.items() if code]
    return spark.createDataFrame(rows, "unlocode string, lat double, lon double, fence_priority int")


def test_port_calls_follow_late_and_repeated_reports(spark, scratch, fences):
    # Made-up tracks of six vessels over several days, in random order and with copies.
    rng = random.Random(5)
    rows = []
    for vessel in range(6):
        hours = 0.0
        for _ in range(40):
            hours += rng.choice([0.5, 1.0, 4.0, 13.0])
            rows.append(report(len(rows) + 1, 300000001 + vessel, hours, rng.choice(["A", "A", "B", None, None])))
    identity = spark.createDataFrame([(300000001 + v, f"hull {v}") for v in range(6)], "mmsi bigint, imo string")
    arriving = rows + rng.sample(rows, 30)
    rng.shuffle(arriving)
    source, out = f"{scratch}/in", f"{scratch}/out"
    for i in range(3):
        # Each run is a restart: it must go on from where the last one ended.
        add_file(spark, source, arriving[i * 90 : (i + 1) * 90])
        port_calls.run_port_calls(spark, source, identity, fences, out)
        so_far = spark.createDataFrame(arriving[: (i + 1) * 90], SOURCE_SCHEMAS["ais_positions"])
        want = detect_port_calls(assign_geofence(rekey_fixes(so_far, identity), fences)).collect()
        got = port_calls.read_port_calls(spark, out)
        assert want and sorted(map(tuple, got.drop("in_port").collect())) == sorted(map(tuple, want))


@pytest.mark.parametrize(
    "track, in_port",
    [
        ([(0, "A"), (2, "A")], [True]),
        ([(0, "A"), (2, "A"), (3, None)], [True]),
        ([(0, "A"), (2, "A"), (3, None), (4, None)], [False]),
        ([(0, "A"), (2, "A"), (3, "B")], [False]),
        ([(0, "A"), (2, "A"), (3, "B"), (30, "B"), (60, None)], [False, True]),
    ],
)
def test_vessels_in_port(spark, scratch, fences, track, in_port):
    source, out = f"{scratch}/in", f"{scratch}/out"
    add_file(spark, source, [report(i, 300000001, hours, port) for i, (hours, port) in enumerate(track)])
    identity = spark.createDataFrame([(300000001, "hull")], "mmsi bigint, imo string")
    port_calls.run_port_calls(spark, source, identity, fences, out)
    assert [r.in_port for r in port_calls.read_port_calls(spark, out).orderBy("arrival_ts").collect()] == in_port


def test_landing_sets_late_reports_aside_and_loses_none(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    files = [
        [report(1, 7, 0, None), report(1, 7, 0, None), report(2, 7, 100, None), report(3, 7, None, None)],
        # The latest report so far is of hour 100: hour 52 is just within the limit, hour 51 is not.
        [report(2, 7, 100, None), report(4, 7, 90, None), report(5, 7, 51, None), report(6, 7, 52, None)],
        [report(1, 7, 0, None), report(7, 7, 101, None)],
    ]
    for rows in files:
        add_file(spark, source, rows)
        position_landing.run_position_landing(spark, source, out, lateness_hours=48)
    kept = position_landing.read_reports(spark, out)
    assert sorted((r.msg_id, r.kind) for r in kept.collect()) == [
        (1, "landed"), (1, "late"), (2, "landed"), (3, "landed"), (4, "landed"), (5, "late"), (6, "landed"), (7, "landed"),
    ]
    counts = {str(r.dt): (r.reports, r.late_reports) for r in position_landing.landing_counts(spark, out).collect()}
    assert counts == {"None": (1, 0), "2024-03-01": (1, 0), "2024-03-03": (2, 1), "2024-03-05": (3, 0)}
