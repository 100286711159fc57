"""Shipment facts, operator periods and port crowding on small inputs, with results worked out by hand."""

import datetime as dt

import pytest

from quayside.operators import shipments
from quayside.plans.routes import Routes

CALLS = "vessel_imo string, unlocode string, arrival_ts timestamp_ntz, departure_ts timestamp_ntz"
OPEN_END = dt.date(9999, 12, 31)


def day(n):
    return dt.date(2024, 2, n)


def at(n, hour):
    return dt.datetime(2024, 2, n, hour)


def test_bookings_carry_the_carrier_name_of_their_day(spark):
    bookings = spark.createDataFrame(
        [(f"B{n}", " qqqq ", "QA AAA", "QBBBB", h, t, day(n), "synthetic") for n, h, t in ((1, "8", 0), (5, " 84", 3), (9, "08", 2))],
        "booking_id string, carrier_scac string, origin_unlocode string, dest_unlocode string, commodity_hs2 string, teu int, dt date, provenance string",
    )
    carriers = spark.createDataFrame(
        [("QQQQ", "Old", day(5), day(9)), ("QQQQ", "New", day(9), OPEN_END), ("ZZZZ", "Other", day(1), OPEN_END)],
        "scac string, carrier_name string, effective_from date, effective_to date",
    )
    got = {r.booking_id: r for r in shipments.fact_booking(bookings, carriers).collect()}
    assert {k: (r.carrier_name, r.commodity_hs2, r.booked_teu) for k, r in got.items()} == {
        "B1": (None, "08", 0), "B5": ("Old", "84", 3), "B9": ("New", "08", 2)
    }
    assert {(r.carrier_scac, r.lane_key) for r in got.values()} == {("QQQQ", "QAAAA__QBBBB")}


def test_events_are_numbered_by_time_then_id(spark):
    rows = [("e3", "vessel_arrived", at(3, 0)), ("e2", "gate_in_origin", at(1, 6)), ("e1", "vessel_loaded", at(1, 6)), ("e9", "booking_confirmed", at(1, 0))]
    events = spark.createDataFrame(
        [(e, "B1", "QA AAA", "QBBBB", s, t, t.date(), "real") for e, s, t in rows],
        "event_id string, booking_id string, origin_unlocode string, dest_unlocode string, event_stage string, event_ts timestamp_ntz, dt date, provenance string",
    )
    got = [(r.event_id, r.unlocode, r.hours_since_prior_event) for r in shipments.fact_container_event(events).orderBy("event_sequence").collect()]
    assert got == [("e9", "QAAAA", None), ("e1", "QAAAA", 6.0), ("e2", "QAAAA", 0.0), ("e3", "QBBBB", 42.0)]


def test_operator_periods(spark):
    # 8765436 and 9000003 have matching check digits, 8765431 has not.
    notices = spark.createDataFrame(
        [
            (1, "IMO 8765436", "aaaa", day(1)), (2, "8765436", "AAAA ", day(3)), (4, "8765436", "BBBB", day(5)),
            (3, "8765436", "CCCC", day(5)), (5, "8765436", "AAAA", day(8)), (6, "9000003", "DDDD", day(2)),
            (7, "8765431", "AAAA", day(1)), (8, "8765436", " ", day(9)), (9, "8765436", None, day(9)), (10, "8765436", "AAAA", None),
        ],
        "notice_no long, imo string, carrier_scac string, reported_on date",
    )
    usable, rejected = shipments.clean_operator_notices(notices)
    assert {r.notice_no: r.reason for r in rejected.collect()} == {7: "invalid_imo", 8: "no_carrier", 9: "no_carrier", 10: "no_date"}
    assert sorted(tuple(r) for r in shipments.observed_operators(usable).collect()) == [
        ("8765436", "AAAA", day(1), day(5), False),
        ("8765436", "AAAA", day(8), OPEN_END, True),
        ("8765436", "BBBB", day(5), day(8), False),
        ("9000003", "DDDD", day(2), OPEN_END, True),
    ]


def test_port_occupancy_spans_days_and_ignores_handovers(spark):
    calls = spark.createDataFrame(
        [
            ("V1", "QAAAA", at(1, 20), at(3, 0)), ("V2", "QAAAA", at(2, 4), at(2, 10)), ("V3", "QAAAA", at(2, 10), at(2, 12)),
            ("V4", "QZZZZ", at(1, 0), at(1, 5)),
        ],
        CALLS,
    )
    fences = spark.createDataFrame([("QAAAA",)], "unlocode string")
    got = {r.day.day: (r.peak_vessels, r.vessel_hours) for r in shipments.port_occupancy(calls, fences).collect()}
    assert got == {1: (1, 4.0), 2: (2, 32.0)}


def test_observed_weights_replace_estimates(spark):
    edges = spark.createDataFrame(
        [("A__B", "A", "B", 9.0, 90.0), ("B__A", "B", "A", 9.0, 90.0)],
        "lane_key string, src string, dst string, transit_time_hours double, distance_nm double",
    )
    legs = spark.createDataFrame(
        [("A", "B", 10.0, 91.0), ("A", "B", 15.0, 91.0), ("B", "A", -2.0, 91.0), ("A", "C", 5.0, 50.0)],
        "origin_unlocode string, dest_unlocode string, transit_hours double, distance_nm double",
    )
    delays = spark.createDataFrame([("A__B", 7.0)], "lane_key string, expected_delay double")
    got = sorted(tuple(r) for r in shipments.observed_route_weights(edges, legs, delays).collect())
    assert got == [("A__B", "A", "B", 2, 12.5, 91.0, 7.0, "real"), ("B__A", "B", "A", 0, 9.0, 90.0, None, "estimated")]


@pytest.fixture
def routes(spark):
    """A chain A-B-C whose last link passes the strait."""
    r = Routes(spark, "/unused")
    r.__dict__["open_edges"] = spark.createDataFrame(
        [("none", "A", "B"), ("none", "C", "B"), ("strait", "A", "B")], "closed string, src string, dst string"
    )
    r.__dict__["scenarios"] = spark.createDataFrame([("none",), ("strait",)], "closed string")
    return r


def test_ports_cut_off_by_a_closure_form_their_own_group(routes):
    got = {(r.closed, r.port): (r.component, r.component_size) for r in routes.closure_components().collect()}
    assert got == {
        ("none", "A"): ("A", 3), ("none", "B"): ("A", 3), ("none", "C"): ("A", 3),
        ("strait", "A"): ("A", 2), ("strait", "B"): ("A", 2), ("strait", "C"): ("C", 1),
    }


def test_closure_matrix_counts_match_the_reachability_lists(spark):
    r = Routes(spark, "/unused")
    edges = [("none", "A", "B"), ("none", "B", "C"), ("strait", "A", "B")]
    ports = [(c, p) for c in ("none", "strait") for p in "ABC"]
    r.__dict__["open_edges"] = spark.createDataFrame(edges, "closed string, src string, dst string")
    r.__dict__["origins"] = spark.createDataFrame(ports, "closed string, origin string")
    r.__dict__["edges"] = spark.createDataFrame(
        [("A__B", "A", "B", 1.0), ("B__C", "B", "C", 2.0)], "lane_key string, src string, dst string, transit_time_hours double"
    )
    r.__dict__["lane_cp"] = spark.createDataFrame(
        [("B__C", "strait", "B", "C")], "lane_key string, chokepoint_key string, origin_unlocode string, dest_unlocode string"
    )
    (row,) = r.closure_matrix().collect()
    assert (row.chokepoint, row.open_reachable_total, row.closed_reachable_total, row.open_origins, row.closed_origins) == ("strait", 3, 1, 2, 1)
    assert {x.origin: x.reachable for x in r.reachability().where("closed = 'none'").collect()} == {"A": ["B", "C"], "B": ["C"], "C": []}
