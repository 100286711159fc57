"""Route-network jobs: edges, closures, paths, reachability and criticality.

``Routes(spark, root)`` derives the route graph from the schedules and the
port gazetteer and answers the network questions over it. Closure scenarios
run together: each edge carries the scenarios it stays open in, so one
iterated job serves the open network and every chokepoint closure.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import round_half_up, to_cents
from quayside.operators import graph, network, priors, shipments
from quayside.plans.conformed import Conformed
from quayside.sources import store

OPEN = network.OPEN_SCENARIO


def _hours(cents: F.Column) -> F.Column:
    return cents.cast("double") / F.lit(100.0)


class Routes:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.conformed = Conformed(spark, root)
        self.src = self.conformed.src

    @cached_property
    def lanes(self) -> DataFrame:
        c = self.conformed
        return store.checkpoint(network.route_lanes(c.proforma, c.fences, self.src.countries))

    @cached_property
    def lane_cp(self) -> DataFrame:
        return store.checkpoint(
            network.lane_chokepoints(self.lanes, self.src.chokepoint_rules, self.src.chokepoints)
        )

    @cached_property
    def edges(self) -> DataFrame:
        return store.checkpoint(network.route_edges(self.lanes, self.lane_cp))

    @cached_property
    def scenarios(self) -> DataFrame:
        return store.checkpoint(network.scenarios(self.src.chokepoints))

    @cached_property
    def weighted_edges(self) -> DataFrame:
        return self.edges.select("lane_key", "src", "dst", to_cents(F.col("transit_time_hours")).alias("cost"))

    @cached_property
    def open_edges(self) -> DataFrame:
        """Weighted open edges per scenario: ``closed, lane_key, src, dst, cost``."""
        return store.checkpoint(network.scenario_edges(self.weighted_edges, self.lane_cp, self.scenarios))

    def edges_for(self, closed: DataFrame) -> DataFrame:
        """Open edges under each requested closure; an unknown key closes nothing."""
        return network.scenario_edges(self.weighted_edges, self.lane_cp, closed.select("closed").distinct())

    def busiest_port(self, side: str, other: str | None = None) -> str | None:
        """The port with most edges at ``side`` (``src`` or ``dst``), ties to the smallest code, never ``other``."""
        ends = self.edges if other is None else self.edges.where(F.col(side) != F.lit(other))
        row = ends.groupBy(side).count().orderBy(F.col("count").desc(), side).first()
        return row[side] if row else None

    def endpoints(self, origin: str | None = None, dest: str | None = None) -> DataFrame:
        """One row ``origin, dest``. Defaults: most outgoing edges, then another port with most incoming."""
        origin = self.busiest_port("src", dest) if origin is None else origin
        dest = self.busiest_port("dst", origin) if dest is None else dest
        ends = [] if origin is None or dest is None else [(origin, dest)]
        return self.spark.createDataFrame(ends, "origin string, dest string")

    def requests(self, closed: DataFrame, origin: str | None = None, dest: str | None = None) -> DataFrame:
        """Path requests: every scenario in ``closed`` with the chosen endpoints."""
        # ``closed`` holds a handful of scenarios and the endpoints a single row.
        return closed.select("closed").distinct().crossJoin(F.broadcast(self.endpoints(origin, dest)))

    def closed_frame(self, *keys: str) -> DataFrame:
        return self.spark.createDataFrame([(k,) for k in keys], "closed string")

    @cached_property
    def most_disabling(self) -> DataFrame:
        """The chokepoint that disables most lanes, ties to the smallest key (one row)."""
        return store.checkpoint(
            self.lane_cp.join(self.edges.select("lane_key"), "lane_key", "left_semi")
            .groupBy(F.col("chokepoint_key").alias("closed"))
            .agg(F.count("*").alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("closed").asc())
            .limit(1)
            .select("closed")
        )

    @cached_property
    def closed_lanes(self) -> DataFrame:
        return store.checkpoint(network.closed_lanes(self.edges, self.lane_cp))

    # Answers ---------------------------------------------------------------
    def shortest_path(self, origin=None, dest=None, closed: str = OPEN) -> DataFrame:
        cl = self.closed_frame(closed)
        paths = graph.shortest_paths(self.edges_for(cl), self.requests(cl, origin, dest))
        return paths.select(F.posexplode(F.arrays_zip("path", "legs")).alias("hop", "h")).select(
            F.col("hop").cast("int").alias("hop"),
            F.col("h.path").alias("port"),
            _hours(F.col("h.legs")).alias("leg_hours"),
        )

    def k_paths(self, origin=None, dest=None, closed: str = OPEN, k: int = 200) -> DataFrame:
        cl = self.closed_frame(closed)
        return graph.k_shortest_paths(self.edges_for(cl), self.requests(cl, origin, dest), k)

    def k_shortest_paths(self, origin=None, dest=None, closed: str = OPEN, k: int = 200) -> DataFrame:
        paths = self.k_paths(origin, dest, closed, k)
        return paths.select(
            "rank", "cost", F.posexplode(F.arrays_zip("path", "legs")).alias("hop", "h")
        ).select(
            "rank",
            F.col("hop").cast("int").alias("hop"),
            F.col("h.path").alias("port"),
            _hours(F.col("h.legs")).alias("leg_hours"),
            _hours(F.col("cost")).alias("total_hours"),
        )

    def path_timeline(self, origin=None, dest=None, closed: str = OPEN, k: int = 200) -> DataFrame:
        hops = self.k_shortest_paths(origin, dest, closed, k)
        w = Window.partitionBy("rank").orderBy("hop")
        cents = to_cents(F.col("leg_hours"))
        return (
            hops.select(
                "rank",
                "hop",
                F.lag("port").over(w).alias("from_port"),
                F.col("port").alias("to_port"),
                "leg_hours",
                _hours(F.sum(cents).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("cum_hours"),
            )
            .where(F.col("hop") >= 1)
        )

    @cached_property
    def origins(self) -> DataFrame:
        """Every port under every scenario."""
        ports = self.conformed.fences.select(F.col("unlocode").alias("origin"))
        # The scenarios are a handful: the open network and one closure per chokepoint.
        return ports.crossJoin(F.broadcast(self.scenarios))

    def reachability(self) -> DataFrame:
        return graph.reachability(self.open_edges.select("closed", "src", "dst"), self.origins)

    def reroute_impact(self, origin=None, dest=None, closed: str | None = None) -> DataFrame:
        chosen = self.closed_frame(closed) if closed is not None else self.most_disabling
        return self._reroutes(chosen, origin, dest)

    def _reroutes(self, chosen: DataFrame, origin=None, dest=None) -> DataFrame:
        scen = chosen.unionByName(self.closed_frame(OPEN)).distinct()
        reqs = self.requests(scen, origin, dest)
        paths = graph.shortest_paths(self.edges_for(scen), reqs)
        base = paths.where(F.col("closed") == OPEN).select(
            "origin", "dest", F.col("cost").alias("b_cost"), F.col("path").alias("baseline_path")
        )
        alt = paths.where(F.col("closed") != OPEN).select(
            "closed", "origin", "dest", F.col("cost").alias("r_cost"), F.col("path").alias("reroute_path")
        )
        disabled = (
            self.closed_lanes.groupBy("closed").agg(F.first("disabled_count").alias("disabled_lanes"))
        )
        return (
            reqs.join(chosen, "closed", "left_semi")
            .join(base, ["origin", "dest"], "left")
            .join(alt, ["closed", "origin", "dest"], "left")
            .join(disabled, "closed", "left")
            .select(
                "closed",
                "origin",
                "dest",
                _hours(F.col("b_cost")).alias("baseline_hours"),
                _hours(F.col("r_cost")).alias("reroute_hours"),
                _hours(F.col("r_cost") - F.col("b_cost")).alias("delta_hours"),
                F.col("r_cost").isNotNull().alias("reachable"),
                "baseline_path",
                "reroute_path",
                F.coalesce(F.col("disabled_lanes"), F.lit(0)).cast("long").alias("disabled_lanes"),
            )
        )

    def closure_matrix(self) -> DataFrame:
        used = self.lane_cp.select(F.col("chokepoint_key").alias("closed")).distinct()
        totals = store.checkpoint(graph.reach_totals(self.open_edges.select("closed", "src", "dst"), self.origins))
        open_t = totals.where(F.col("closed") == OPEN).agg(
            F.coalesce(F.sum("total"), F.lit(0)).alias("open_reachable_total"),
            F.coalesce(F.sum("origins"), F.lit(0)).alias("open_origins"),
        )
        reroutes = self._reroutes(used)
        # ``open_t`` is a single row (the open network's totals).
        return (
            used.join(totals, "closed", "left")
            .crossJoin(open_t)
            .join(reroutes, "closed", "left")
            .select(
                F.col("closed").alias("chokepoint"),
                "open_reachable_total",
                F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("closed_reachable_total"),
                "open_origins",
                F.coalesce(F.col("origins"), F.lit(0)).cast("long").alias("closed_origins"),
                F.col("baseline_hours").alias("reroute_baseline_hours"),
                F.col("reroute_hours").alias("reroute_reroute_hours"),
                F.col("delta_hours").alias("reroute_delta_hours"),
                F.col("disabled_lanes").alias("disabled_lane_count"),
            )
        )

    def shipment_exposure(self, bookings: DataFrame) -> DataFrame:
        """Shipments in cleaned ``bookings`` that pass each chokepoint or lose every route when it closes."""
        lanes = store.checkpoint(shipments.shipment_lanes(bookings, self.conformed.fences, self.src.countries))
        # A handful of scenarios beside every port that ships.
        origins = lanes.select(F.col("origin_unlocode").alias("origin")).distinct().crossJoin(F.broadcast(self.scenarios))
        reached = graph.reached_ports(self.open_edges, origins)
        return shipments.shipment_exposure(lanes, self.src.chokepoint_rules, self.src.chokepoints, reached)

    @cached_property
    def betweenness(self) -> DataFrame:
        return graph.betweenness(self.edges.select("src", "dst"))

    def chokepoint_criticality(self) -> DataFrame:
        s = self.betweenness
        o = s.select(F.col("port").alias("origin_unlocode"), F.col("score").alias("_so"))
        d = s.select(F.col("port").alias("dest_unlocode"), F.col("score").alias("_sd"))
        lane_scores = (
            self.lane_cp.join(o, "origin_unlocode", "left")
            .join(d, "dest_unlocode", "left")
            .groupBy("chokepoint_key")
            .agg(F.sum(F.coalesce(F.col("_so"), F.lit(0.0)) + F.coalesce(F.col("_sd"), F.lit(0.0))).alias("_c"))
        )
        return self.src.chokepoints.select("chokepoint_key").join(lane_scores, "chokepoint_key", "left").select(
            F.col("chokepoint_key").alias("chokepoint"),
            round_half_up(F.coalesce(F.col("_c"), F.lit(0.0)), 12).alias("criticality"),
        )

    @cached_property
    def component_labels(self) -> DataFrame:
        return graph.connected_components(self.open_edges.select("closed", "src", "dst"))

    def closure_components(self) -> DataFrame:
        """The group of connected ports each port belongs to, per closure; a port cut off is its own group."""
        labels = self.component_labels
        ports = labels.where(F.col("closed") == OPEN).select("vertex")
        # The scenarios are a handful: the open network and one closure per chokepoint.
        grouped = (
            ports.crossJoin(F.broadcast(self.scenarios))
            .join(labels, ["closed", "vertex"], "left")
            .select("closed", F.col("vertex").alias("port"), F.coalesce("component", "vertex").alias("component"))
        )
        sizes = grouped.groupBy("closed", "component").agg(F.count("*").alias("component_size"))
        return grouped.join(sizes, ["closed", "component"]).select("closed", "port", "component", "component_size")

    def observed_weights(self) -> DataFrame:
        """Route edges with observed hours and distances where voyages were seen."""
        delays = priors.delay_baseline(priors.country_scores(self.src.prior_payloads))
        dest_delays = self.lanes.join(F.broadcast(delays), F.col("d_iso3") == F.col("iso3")).select(
            "lane_key", F.col("median_delay_hours").alias("expected_delay")
        )
        return shipments.observed_route_weights(self.edges, self.conformed.legs, dest_delays)

    def connected_components(self) -> DataFrame:
        labels = self.component_labels
        counts = labels.groupBy("closed").agg(
            F.count_distinct("component").alias("components"), F.count("*").alias("vertices")
        )
        return self.scenarios.join(counts, "closed", "left").select(
            "closed",
            F.coalesce(F.col("components"), F.lit(0)).cast("long").alias("components"),
            F.coalesce(F.col("vertices"), F.lit(0)).cast("long").alias("vertices"),
        )
