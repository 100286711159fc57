"""What the route plans add to the graph operators, on small tables worked out by hand."""

from types import SimpleNamespace

import pytest

from quayside.plans.routes import Routes


@pytest.fixture
def routes(spark):
    return Routes(spark, "unused")


def test_path_timeline_sums_hours_along_each_route(spark, routes):
    hops = [(1, 0, "A", 0.0), (1, 1, "B", 10.25), (1, 2, "C", 0.5), (2, 0, "A", 0.0), (2, 1, "C", 12.0)]
    table = spark.createDataFrame(hops, "rank int, hop int, port string, leg_hours double")
    routes.k_shortest_paths = lambda *request: table
    segments = routes.path_timeline("A", "C").select("rank", "hop", "from_port", "to_port", "leg_hours", "cum_hours")
    assert sorted(map(tuple, segments.collect())) == [
        (1, 1, "A", "B", 10.25, 10.25), (1, 2, "B", "C", 0.5, 10.75), (2, 1, "A", "C", 12.0, 12.0)
    ]


def test_criticality_adds_the_scores_of_both_ends_of_each_lane(spark, routes):
    routes.betweenness = spark.createDataFrame([("A", 0.5), ("B", 0.25), ("C", 0.0)], "port string, score double")
    lanes = [("A", "B", "canal"), ("B", "A", "canal"), ("A", "C", "strait"), ("A", "Z", "strait")]
    routes.lane_cp = spark.createDataFrame(lanes, "origin_unlocode string, dest_unlocode string, chokepoint_key string")
    keys = spark.createDataFrame([("canal",), ("strait",), ("cape",)], "chokepoint_key string")
    routes.src = SimpleNamespace(chokepoints=keys)
    # canal: twice 0.5 + 0.25; strait: 0.5 + 0 and 0.5 with an unscored port; no lane passes the cape.
    assert {r.chokepoint: r.criticality for r in routes.chokepoint_criticality().collect()} == {
        "canal": 1.5, "strait": 1.0, "cape": 0.0
    }
