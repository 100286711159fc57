"""Graph tables, chokepoint reports, rollups and data checks on small inputs, with results worked out by hand."""

import datetime as dt
import struct

import pytest

from quayside.operators import dimensions, network, positions, quality, reports
from quayside.plans import warehouse
from quayside.sources import store


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(n):
    return dt.date(2024, 2, n)


@pytest.fixture(scope="module")
def fences(spark):
    return spark.createDataFrame(
        [("QAAAA", 1.0, 2.0, "XA", True), ("QBBBB", 3.0, 4.0, "XB", False)],
        "unlocode string, lat double, lon double, country_iso2 string, has_box boolean",
    )


@pytest.fixture(scope="module")
def chokepoints(spark):
    return spark.createDataFrame(
        [("strait", "The Strait", 5.0, 6.0), ("canal", "The Canal", 7.0, 8.0), ("sound", "The Sound", float("nan"), 0.0)],
        "chokepoint_key string, chokepoint_name string, lat double, lon double",
    )


@pytest.fixture(scope="module")
def lane_cp(spark):
    return spark.createDataFrame(
        [("QAAAA__QBBBB", "QAAAA", "QBBBB", "strait")],
        "lane_key string, origin_unlocode string, dest_unlocode string, chokepoint_key string",
    )


@pytest.fixture(scope="module")
def reliability(spark):
    return spark.createDataFrame(
        [
            ("QQQQ", "Quay Lines", "A", "B", "A__B", 1, 10.0, 50.0),
            ("QQQQ", "Quay Lines", "A", "C", "A__C", 3, 2.0, 100.0),
            ("ZZZZ", "Zed", "A", "B", "A__B", 1, 20.0, 50.0),
        ],
        "carrier_scac string, carrier_name string, origin_unlocode string, dest_unlocode string, "
        "lane_key string, legs bigint, avg_delay_hours double, on_time_pct double",
    )


def test_vertices_hold_current_versions_and_international_lanes(spark, fences, chokepoints):
    vessels = spark.createDataFrame([("V1", "New", True), ("V1", "Old", False)], "imo string, vessel_name string, is_current boolean")
    carriers = spark.createDataFrame([("QQQQ", "Quay", True), ("GONE", "Gone", False)], "scac string, carrier_name string, is_current boolean")
    lanes = spark.createDataFrame(
        [("QAAAA__QBBBB", "XA", "XB"), ("QAAAA__QCCCC", "XA", "XA")], "lane_key string, o_country_iso2 string, d_country_iso2 string"
    )
    got = {(r.kind, r.id, r.name) for r in network.graph_vertices(fences, vessels, carriers, lanes, chokepoints).collect()}
    assert got == {
        ("port", "QAAAA", None), ("port", "QBBBB", None), ("vessel", "V1", "New"), ("carrier", "QQQQ", "Quay"),
        ("lane", "QAAAA__QBBBB", "QAAAA__QBBBB"), ("chokepoint", "strait", "The Strait"),
        ("chokepoint", "canal", "The Canal"), ("chokepoint", "sound", "The Sound"),
    }


def test_edges_from_calls_and_operators(spark):
    calls = spark.createDataFrame([("V1", "A"), ("V1", "A"), ("V1", "B")], "vessel_imo string, unlocode string")
    assert bag(network.calls_at_edges(calls)) == [("V1__A", "V1", "A", 2), ("V1__B", "V1", "B", 1)]
    operators = spark.createDataFrame([("V1", "QQQQ")], "vessel_imo string, carrier_scac string")
    assert bag(network.operates_edges(operators)) == [("QQQQ__V1", "QQQQ", "V1")]


def test_chokepoints_ranked_by_share_with_their_criticality(spark):
    share = spark.createDataFrame([("a", 10.0), ("c", 40.0), ("b", 40.0)], "chokepoint string, transit_share_pct double")
    scores = spark.createDataFrame([("a", 0.5), ("b", 0.1), ("d", 0.0), ("e", 0.5)], "chokepoint string, criticality double")
    assert bag(network.rank_chokepoints(share, scores)) == [(1, "b", 40.0, 0.1), (2, "c", 40.0, None), (3, "a", 10.0, 0.5)]
    assert bag(network.most_critical(scores, 0.25)) == [("a", 0.5, 0.25, 0.75, 4, 3)]
    assert bag(network.most_critical(scores.where("criticality = 0"))) == [(None, None, None, None, 1, 0)]


def test_result_keys_get_names_and_finite_coordinates(spark, fences, chokepoints):
    keys = spark.createDataFrame([("chokepoints/strait",), ("ports/QAAAA",), ("QAAAA",), ("sound",), ("nowhere",)], "key string")
    assert bag(network.enrich_coordinates(keys, chokepoints, fences)) == [
        ("QAAAA", "port", "QAAAA", 1.0, 2.0), ("strait", "chokepoint", "The Strait", 5.0, 6.0)
    ]


def test_closures_affect_lane_ends_and_the_default_route(spark, fences):
    closed = spark.createDataFrame([("strait", "QAAAA__QBBBB")], "closed string, lane_key string")
    edges = spark.createDataFrame([("QAAAA__QBBBB", "QAAAA", "QBBBB")], "lane_key string, src string, dst string")
    ends = spark.createDataFrame([("QAAAA", "QZZZZ")], "origin string, dest string")
    assert bag(network.affected_ports(closed, edges, ends, fences)) == [
        ("strait", "QAAAA", True), ("strait", "QBBBB", True), ("strait", "QZZZZ", False)
    ]


def test_scores_are_written_to_known_chokepoints_only(spark, chokepoints, scratch):
    scores = spark.createDataFrame([("strait", 0.75), ("unknown", 1.0)], "chokepoint string, criticality double")
    known = chokepoints.where("chokepoint_key <> 'sound'")
    for _ in range(2):
        written = network.write_criticality_scores(known, scores, scratch)
        assert {(r.chokepoint_key, r.chokepoint_name, r.criticality) for r in written.collect()} == {
            ("strait", "The Strait", 0.75), ("canal", "The Canal", None)
        }
    assert store.versions(spark, scratch) == [1]


def test_rollup_weighs_means_by_legs(reliability):
    got = {(r.dim, r.group_value): (r.legs, r.avg_delay_hours, r.on_time_pct) for r in reports.reliability_rollup(reliability).collect()}
    assert got == {
        ("carrier", "QQQQ"): (4, 4.0, 87.5), ("carrier", "ZZZZ"): (1, 20.0, 50.0), ("lane", "A__B"): (2, 15.0, 50.0),
        ("lane", "A__C"): (3, 2.0, 100.0), ("origin", "A"): (5, 7.2, 80.0), ("dest", "B"): (2, 15.0, 50.0), ("dest", "C"): (3, 2.0, 100.0),
    }


def test_least_reliable_and_text_search(reliability):
    assert [tuple(r)[:3] for r in reports.least_reliable(reliability, 2).collect()] == [(1, "ZZZZ", "A__B"), (2, "QQQQ", "A__B")]
    found = lambda term: reports.search_rows(reliability, term).count()
    assert (found("LINES"), found("20.00"), found("20.000"), found(""), found("a__c")) == (2, 1, 0, 3, 1)


def test_dwell_summary_and_series(spark):
    trend = spark.createDataFrame(
        [("A", day(2), 1, 4.0, 4.0), ("A", day(1), 3, 1.0, 2.0), ("B", day(1), 4, 9.0, 9.5)],
        "unlocode string, call_date date, calls bigint, avg_turnaround_hours double, max_turnaround_hours double",
    )
    assert bag(reports.port_dwell_summary(trend)) == [("A", 2, 4, 2.5, 4.0), ("B", 1, 4, 9.0, 9.5)]
    # Both ports have four calls: the smaller code is shown.
    assert [(r.unlocode, r.call_date) for r in reports.port_series(trend).collect()] == [("A", day(1)), ("A", day(2))]
    assert [r.unlocode for r in reports.port_series(trend, "B").collect()] == ["B"]


def test_carrier_renamed_and_back(spark):
    rows = [(" qqqq ", "Quay", 1), ("QQQQ", "Quay", 1), ("QQQQ", "Kai", 2), ("QQQQ", "Quay ", 3), ("LEFT", "Left", 1), (" ", "No code", 1)]
    carriers = spark.createDataFrame(
        [(s, n, dt.date(2024, m, 1), "real") for s, n, m in rows], "scac string, carrier_name string, snapshot_date date, provenance string"
    )
    got = [(r.surrogate_key, r.scac, r.carrier_name, r.effective_from.month, r.is_current) for r in dimensions.carrier_dimension(carriers).orderBy("surrogate_key").collect()]
    assert got == [(1, "LEFT", "Left", 1, True), (2, "QQQQ", "Quay", 1, False), (3, "QQQQ", "Kai", 2, False), (4, "QQQQ", "Quay", 3, True)]


def test_fixes_take_the_resolved_hull(spark):
    point = lambda lon, lat: struct.pack("<BIdd", 1, 1, lon, lat)
    at = dt.datetime(2024, 2, 1)
    fixes = spark.createDataFrame(
        [
            (1, 345678901, at, point(1.5, 2.5)), (1, 345678901, at, point(1.5, 2.5)), (2, 345678901, None, point(1, 2)),
            (3, 345678901, at, b"\x01"), (4, 345678902, at, point(9, 2)), (5, 0, at, point(1, 2)),
        ],
        "msg_id long, mmsi long, base_date_time timestamp_ntz, geometry binary",
    )
    identity = spark.createDataFrame([(345678901, "V1"), (0, "V9")], "mmsi long, imo string")
    assert bag(positions.rekey_fixes(fixes, identity)) == [(1, "V1", 345678901, at, 1.5, 2.5)]
    # The edges of the box count as inside.
    assert {r.msg_id for r in positions.filter_bbox(fixes, 1.5, 8.0, 2.0, 2.5).collect()} == {1}


def test_counts_and_transits_are_reconciled(spark, chokepoints, lane_cp):
    two, one = spark.range(2), spark.range(1)
    assert bag(quality.reconcile_counts([("port", two, two), ("vessel", two, one)])) == [("port", 2, 2, True), ("vessel", 2, 1, False)]
    edges = spark.createDataFrame([(["strait", "canal"],)], "chokepoints array<string>")
    lanes = spark.createDataFrame([("QAAAA__QBBBB",)], "lane_key string")
    assert bag(quality.reconcile_transits(chokepoints, lane_cp, edges, lanes)) == [
        ("canal", 0, 1, False, 0), ("sound", 0, 0, True, 0), ("strait", 1, 1, True, 1)
    ]


def test_key_coverage(spark, chokepoints):
    # The first hull id has a matching check digit, the second has not.
    hulls = spark.createDataFrame([("IMO 9000003",), ("9000004",)], "imo string")
    ports = spark.createDataFrame([("QA AAA",), ("QBBBB",), ("?",), ("Q",)], "unlocode string")
    rules = spark.createDataFrame([("strait",), ("ghost",), ("ghost",), ("sound",)], "chokepoint_key string")
    assert bag(quality.check_key_coverage(hulls, ports, chokepoints, rules)) == [
        ("chokepoint_unused", "canal", 0.0), ("port_code_valid_share", None, 0.5),
        ("rule_key_unknown", "ghost", 2.0), ("vessel_imo_valid_share", None, 0.5),
    ]


def test_layout_of_stored_facts(spark, scratch):
    fact = spark.createDataFrame([("b", day(1)), ("a", day(1)), ("c", day(2))], "id string, dt date")
    store.overwrite_days(fact, f"{scratch}/sorted", ["id"])
    checked = warehouse.check_layout(spark, f"{scratch}/sorted", ["id"]).first()
    assert (checked.rows, checked.partitioned_by_day, checked.sorted_within_files) == (3, True, True)
    fact.coalesce(1).write.partitionBy("dt").parquet(f"{scratch}/unsorted")
    assert not warehouse.check_layout(spark, f"{scratch}/unsorted", ["id"]).first().sorted_within_files


def test_unchanged_results_keep_their_publication_time(spark, scratch):
    result = spark.createDataFrame([("b", 0.1 + 0.2), ("a", 1.0)], "id string, x double")
    passed = lambda ok: spark.createDataFrame([(ok,)], "passed boolean")
    first = [tuple(r) for r in warehouse.publish_snapshot(result, passed(True), scratch, ["id"]).collect()]
    assert [r[:2] for r in first] == [("a", 1.0), ("b", 0.3)]
    assert [tuple(r) for r in warehouse.publish_snapshot(result, passed(True), scratch, ["id"]).collect()] == first
    with pytest.raises(AssertionError):
        warehouse.publish_snapshot(result.limit(1), passed(False), scratch, ["id"])
    assert store.versions(spark, f"{scratch}/content") == [1]
