"""Reports and route answers on small inputs, with results worked out by hand."""

import datetime as dt

import pytest

from quayside.operators import reports, voyages
from quayside.plans.routes import Routes
from quayside.streaming import thinning

DAY = dt.datetime(2024, 2, 10)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


@pytest.fixture
def calls(spark):
    rows = [
        ("V1", "QAAAA", 0, 10), ("V1", "QBBBB", 34, 40), ("V1", "QBBBB", 60, 61), ("V1", "QAAAA", 109, 112),
        ("V2", "QAAAA", 5, 6), ("V2", "QCCCC", 3, 20),
    ]
    return spark.createDataFrame(
        [(v, p, at(a), at(d)) for v, p, a, d in rows],
        "vessel_imo string, unlocode string, arrival_ts timestamp_ntz, departure_ts timestamp_ntz",
    )


@pytest.fixture
def fences(spark):
    return spark.createDataFrame([("QAAAA", 0.0, 0.0), ("QBBBB", 0.0, 1.0)], "unlocode string, lat double, lon double")


@pytest.fixture
def legs(spark, calls, fences):
    days = spark.createDataFrame(
        [("QAAAA", "QBBBB", 1), ("QBBBB", "QAAAA", None)], "origin_unlocode string, dest_unlocode string, transit_days int"
    )
    return voyages.voyage_legs(calls, fences, days)


def test_legs_join_consecutive_calls_at_different_ports(legs):
    got = {(r.vessel_imo, r.origin_unlocode, r.dest_unlocode): r for r in legs.collect()}
    assert set(got) == {("V1", "QAAAA", "QBBBB"), ("V1", "QBBBB", "QAAAA"), ("V2", "QCCCC", "QAAAA")}
    out, back, early = got["V1", "QAAAA", "QBBBB"], got["V1", "QBBBB", "QAAAA"], got["V2", "QCCCC", "QAAAA"]
    assert (out.transit_hours, out.schedule_delta, out.dt) == (24.0, 0.0, dt.date(2024, 2, 10))
    assert out.distance_nm == pytest.approx(60.04, abs=0.01)
    assert (back.transit_hours, back.schedule_delta) == (48.0, None)
    # V2 reached its next port before it left the last one.
    assert (early.transit_hours, early.distance_nm) == (-15.0, None)


def test_dwell_trend_averages_stays_by_arrival_day(calls, fences):
    got = {(r.unlocode, r.call_date.day): (r.calls, r.avg_turnaround_hours, r.max_turnaround_hours) for r in reports.dwell_trend(calls, fences).collect()}
    assert got == {("QAAAA", 10): (2, 5.5, 10.0), ("QBBBB", 11): (1, 6.0, 6.0), ("QBBBB", 12): (1, 1.0, 1.0), ("QAAAA", 14): (1, 3.0, 3.0)}


def test_reliability_counts_both_bounds_as_on_time(spark):
    lane = ("QAAAA", "QBBBB")
    legs = spark.createDataFrame(
        [("V1", *lane, 9.0, d) for d in (0.0, 24.0, 24.5)] + [("V1", *lane, -1.0, 5.0), ("V1", *lane, 9.0, None), ("V9", *lane, 9.0, 1.0)],
        "vessel_imo string, origin_unlocode string, dest_unlocode string, transit_hours double, schedule_delta double",
    )
    vessels = spark.createDataFrame([("V1", True), ("V1", False), ("V9", False)], "imo string, is_current boolean")
    operators = spark.createDataFrame([("V1", "QQQQ"), ("V9", "QQQQ")], "vessel_imo string, carrier_scac string")
    carriers = spark.createDataFrame([("QQQQ", "New name", True), ("QQQQ", "Old name", False)], "scac string, carrier_name string, is_current boolean")
    (row,) = reports.eta_reliability(legs, vessels, operators, carriers).collect()
    assert (row.carrier_name, row.lane_key, row.legs, row.avg_delay_hours, row.on_time_pct) == ("New name", "QAAAA__QBBBB", 3, 16.17, 66.7)


@pytest.fixture
def routes(spark):
    """A square of ports: A-B-D is short, A-C-D is long and avoids the strait."""
    r = Routes(spark, "/unused")
    hours = {("A", "B"): 10.0, ("B", "D"): 10.0, ("A", "C"): 20.0, ("C", "D"): 20.0, ("D", "A"): 5.0}
    edges = spark.createDataFrame([(f"{o}__{d}", o, d, h) for (o, d), h in hours.items()], "lane_key string, src string, dst string, transit_time_hours double")
    strait = spark.createDataFrame([("B__D", "strait", "B", "D")], "lane_key string, chokepoint_key string, origin_unlocode string, dest_unlocode string")
    for name, value in (("edges", edges), ("lane_cp", strait)):
        r.__dict__[name] = value
    return r


def test_unknown_closures_close_nothing(routes):
    path = lambda closed: [x.port for x in routes.shortest_path("A", "D", closed).orderBy("hop").collect()]
    assert path("none") == path("no such strait") == ["A", "B", "D"]
    assert path("strait") == ["A", "C", "D"]
    ranked = lambda closed: {(x["rank"], x.port, x.total_hours) for x in routes.k_shortest_paths("A", "D", closed).collect()}
    assert ranked("none") == ranked("no such strait") and len({r for r, *_ in ranked("none")}) == 2
    impact = routes.reroute_impact("A", "D", "no such strait").first()
    assert impact.baseline_hours == impact.reroute_hours == 20.0


def test_default_ends_are_never_the_same_port(routes):
    ends = lambda *given: tuple(routes.endpoints(*given).first())
    assert ends() == ("A", "D")
    assert ends("D") == ("D", "A")
    assert ends(None, "A") == ("B", "A")
    assert ends("A", "C") == ("A", "C")


def test_thinning_continues_after_a_restart(spark, scratch):
    from quayside.sources.schemas import SOURCE_SCHEMAS

    schema = SOURCE_SCHEMAS["ais_positions"]
    names = [f.name for f in spark.createDataFrame([], schema).schema.fields]

    def land(rows):
        full = [tuple({"mmsi": m, "base_date_time": at(h), "msg_id": i}.get(n) for n in names) for m, h, i in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    land([(1, 0, 5), (1, 0.01, 4), (2, 0, 9)])
    thinning.run_stream_thinning(spark, f"{scratch}/in", f"{scratch}/out")
    land([(1, 0.02, 2), (1, 1, 7), (2, 0.01, 10)])
    thinning.run_stream_thinning(spark, f"{scratch}/in", f"{scratch}/out")
    thinning.run_stream_thinning(spark, f"{scratch}/in", f"{scratch}/once")
    got, once = ({(r.mmsi, r.bucket, r.msg_id) for r in thinning.read_thinned(spark, f"{scratch}/{d}").collect()} for d in ("out", "once"))
    assert got == once and sorted(m for *_, m in got) == [2, 7, 9]
