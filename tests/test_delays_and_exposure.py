"""Delay drivers, congestion and shipment exposure on small inputs, with results worked out by hand."""

import datetime as dt

import pytest

from quayside.operators import reports, shipments

LEGS = (
    "vessel_imo string, origin_unlocode string, dest_unlocode string, transit_hours double, schedule_delta double, dt date"
)
PERIODS = "imo string, carrier_scac string, effective_from date, effective_to date"


def day(n):
    return dt.date(2024, 2, n)


def test_delay_is_shared_out_by_driver(spark):
    legs = spark.createDataFrame(
        [
            ("V1", "A", "B", 9.0, 0.0, day(5)), ("V1", "A", "C", 9.0, 4.0, day(6)),
            ("V2", "A", "B", 9.0, 0.0, day(5)), ("V2", "A", "C", 9.0, 4.0, day(6)),
            ("V2", "A", "C", -1.0, 99.0, day(6)), ("V2", "A", "C", 9.0, None, day(6)),
        ],
        LEGS,
    )
    periods = spark.createDataFrame([("V1", "QQQQ", day(1), day(6)), ("V1", "ZZZZ", day(6), day(9))], PERIODS)
    got = {r.driver: (r.legs, r.groups, r.explained_pct) for r in reports.delay_drivers(legs, periods).collect()}
    assert got == {
        "carrier": (2, 2, 100.0), "vessel": (4, 2, 0.0), "lane": (4, 2, 100.0),
        "origin": (4, 1, 0.0), "destination": (4, 2, 100.0), "weekday": (4, 2, 100.0),
    }


def test_delay_without_legs_or_spread_explains_nothing(spark):
    periods = spark.createDataFrame([], PERIODS)
    none = reports.delay_drivers(spark.createDataFrame([], LEGS), periods).collect()
    assert len(none) == 6 and {(r.legs, r.groups, r.explained_pct) for r in none} == {(0, 0, None)}
    level = spark.createDataFrame([("V1", "A", "B", 9.0, 3.0, day(5)), ("V2", "A", "C", 9.0, 3.0, day(6))], LEGS)
    assert {r.explained_pct for r in reports.delay_drivers(level, periods).collect()} == {None}


def test_long_stays_ripple_to_the_next_port(spark):
    start = dt.datetime(2024, 2, 1)
    rows = []
    # The longer a vessel stays at A, the longer it stays at B; V4 calls twice at A in a row.
    for n, (first, second) in enumerate([(2, 10), (4, 20), (6, 30)]):
        rows += [(f"V{n}", "A", 0, first), (f"V{n}", "B", 50, 50 + second)]
    rows += [("V4", "A", 0, 4), ("V4", "A", 90, 94)]
    calls = spark.createDataFrame(
        [(v, p, start + dt.timedelta(hours=a), start + dt.timedelta(hours=d)) for v, p, a, d in rows],
        "vessel_imo string, unlocode string, arrival_ts timestamp_ntz, departure_ts timestamp_ntz",
    )
    (row,) = reports.congestion_ripple(calls).collect()
    assert (row.unlocode, row.legs, row.next_ports) == ("A", 3, 1) and row.ripple == pytest.approx(1.0)
    (few,) = reports.congestion_ripple(calls.where("vessel_imo != 'V0'")).collect()
    assert (few.legs, few.ripple) == (2, None)


def test_shipments_exposed_to_a_closure(spark):
    bookings = spark.createDataFrame(
        [("A A", "B", 5), ("AA", "B", 1), ("AA", "C", 2), ("C", "C", 7), ("AA", "unknown", 9)],
        "origin_unlocode string, dest_unlocode string, teu int",
    )
    fences = spark.createDataFrame([("AA", "XA"), ("B", "XB"), ("C", "XA")], "unlocode string, country_iso2 string")
    countries = spark.createDataFrame([("XA", "west"), ("XB", "east")], "iso2 string, region string")
    lanes = shipments.shipment_lanes(bookings, fences, countries)
    rules = spark.createDataFrame(
        [("east", "west", "strait")] * 2 + [("east", "west", "no such key")], "region_a string, region_b string, chokepoint_key string"
    )
    chokepoints = spark.createDataFrame([("strait",), ("canal",)], "chokepoint_key string")
    reached = spark.createDataFrame(
        [("none", "AA", "B"), ("none", "AA", "C"), ("strait", "AA", "C"), ("canal", "AA", "B"), ("canal", "AA", "C")],
        "closed string, origin string, vertex string",
    )
    got = {r.chokepoint_key: tuple(r)[1:] for r in shipments.shipment_exposure(lanes, rules, chokepoints, reached).collect()}
    assert got == {"strait": (4, 2, 50.0, 6, 2, 6), "canal": (4, 0, 0.0, 0, 0, 0)}
    nothing = shipments.shipment_exposure(lanes.limit(0), rules, chokepoints, reached).collect()
    assert {tuple(r)[1:] for r in nothing} == {(0, 0, None, 0, 0, 0)}
