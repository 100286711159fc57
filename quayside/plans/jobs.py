"""Runnable jobs: each takes a Spark session and the folder of landed tables.

These are the entry points a scheduler or a notebook calls. Each returns a
DataFrame with a fixed column order; jobs that store tables write them under
the session's shared folder (see ``quayside.sources.store``) and return what
they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import (
    dimensions,
    identity_periods,
    ingest,
    network,
    ports,
    positions,
    priors,
    quality,
    reports,
    shipments,
    voyages,
)
from quayside.plans.conformed import Conformed
from quayside.plans import warehouse
from quayside.plans.routes import Routes
from quayside.sources import Tables, scan_positions, store, table_path
from quayside.sources.file_days import days_by_file
from quayside.streaming import booking_status, port_calls, position_landing, thinning

POSITION_COLUMNS = list(positions.POSITION_COLUMNS)


# Positions -----------------------------------------------------------------
def decode_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return positions.decode_positions(Tables(spark, root).ais_positions)


def filter_vessel_type_job(spark: SparkSession, root: str) -> DataFrame:
    return positions.filter_vessel_type(Tables(spark, root).ais_positions)


def default_box(spark: SparkSession, root: str) -> tuple[float, float, float, float]:
    """Box of the first gazetteer record (by record_no) that has all four edges."""
    idx = Tables(spark, root).port_index
    row = (
        idx.where(
            F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull()
            & F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
        )
        .orderBy("record_no")
        .select("lon_min", "lon_max", "lat_min", "lat_max")
        .first()
    )
    if row is None:
        raise ValueError("no port has a monitoring box")
    return tuple(row)


def filter_bbox_job(spark: SparkSession, root: str, box: tuple[float, float, float, float] | None = None) -> DataFrame:
    lon_min, lon_max, lat_min, lat_max = box if box is not None else default_box(spark, root)
    return positions.filter_bbox(Tables(spark, root).ais_positions, lon_min, lon_max, lat_min, lat_max)


def thin_positions_job(spark: SparkSession, root: str, width_seconds: int = 300) -> DataFrame:
    return positions.thin_positions(Tables(spark, root).ais_positions, width_seconds).select(
        *POSITION_COLUMNS, "bucket"
    )


def clean_vessel_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return positions.clean_vessel_ids(Tables(spark, root).ais_positions)


def resolve_identity_job(spark: SparkSession, root: str) -> DataFrame:
    return Conformed(spark, root).identity


def identity_quality_job(spark: SparkSession, root: str) -> DataFrame:
    c = Conformed(spark, root)
    return positions.identity_quality(c.positions, c.identity)


def rekey_fixes_job(spark: SparkSession, root: str) -> DataFrame:
    return Conformed(spark, root).rekeyed


def identity_periods_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Find when radio ids passed between hulls, and store every position report under the hull of its own day."""
    target = target or store.job_folder(spark, root, "identity_periods")
    raw = Tables(spark, root).ais_positions
    periods = store.checkpoint(identity_periods.identity_periods(raw))
    fixes = identity_periods.fixes_by_period(raw, periods).withColumn("dt", F.to_date("base_date_time"))
    store.overwrite_days(fixes, f"{target}/fixes", ["vessel_imo", "base_date_time"])
    return identity_periods.with_report_counts(periods, store.read_landed(spark, f"{target}/fixes", fixes.schema))


def port_fences_job(spark: SparkSession, root: str) -> DataFrame:
    return Conformed(spark, root).fences


def check_centroids_job(spark: SparkSession, root: str) -> DataFrame:
    return ports.check_centroids(Tables(spark, root).port_index)


def run_date_job(spark: SparkSession, root: str) -> DataFrame:
    return positions.run_date(Tables(spark, root).ais_positions)


def assign_geofence_job(spark: SparkSession, root: str) -> DataFrame:
    return Conformed(spark, root).tagged.select("msg_id", "vessel_imo", "base_date_time", "unlocode")


# Calls and legs ------------------------------------------------------------
def detect_port_calls_job(spark: SparkSession, root: str) -> DataFrame:
    return Conformed(spark, root).calls


FACT_PORT_CALL_COLUMNS = ["vessel_imo", "unlocode", "arrival_ts", "departure_ts", "lat", "lon", "dt", "provenance"]
VOYAGE_LEG_COLUMNS = [
    "vessel_imo", "origin_unlocode", "dest_unlocode", "departure_ts", "transit_hours",
    "distance_nm", "schedule_delta", "dt", "provenance",
]


def fact_port_call_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the port-call fact by arrival day, sorted by port and vessel; replace only new days."""
    target = target or store.job_folder(spark, root, "fact_port_call")
    store.overwrite_days(Conformed(spark, root).fact_port_call, target, ["unlocode", "vessel_imo"])
    return spark.read.parquet(target).select(*FACT_PORT_CALL_COLUMNS)


def lane_proforma_job(spark: SparkSession, root: str) -> DataFrame:
    return Conformed(spark, root).proforma.select(
        "lane_key", "origin_unlocode", "dest_unlocode", "transit_days", "service_frequency"
    )


def lane_distances_job(spark: SparkSession, root: str) -> DataFrame:
    c = Conformed(spark, root)
    return voyages.lane_distances(c.proforma, c.fences)


def voyage_legs_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the voyage-leg fact by departure day, sorted by lane and vessel; replace only new days."""
    target = target or store.job_folder(spark, root, "fact_voyage_leg")
    store.overwrite_days(Conformed(spark, root).legs, target, ["origin_unlocode", "dest_unlocode", "vessel_imo"])
    return spark.read.parquet(target).select(*VOYAGE_LEG_COLUMNS)


# Dimensions ----------------------------------------------------------------
def _overwrite(df: DataFrame, target: str) -> DataFrame:
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target).select(*df.columns)


def dim_port_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Overwrite the stored port dimension."""
    return _overwrite(Conformed(spark, root).dim_port, target or store.job_folder(spark, root, "dim_port"))


def dim_lane_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Overwrite the stored lane dimension."""
    return _overwrite(Conformed(spark, root).dim_lane, target or store.job_folder(spark, root, "dim_lane"))


def vessel_dimension_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply every registry snapshot, write a new version if anything changed, switch to it."""
    target = target or store.job_folder(spark, root, "dim_vessel")
    snaps = Tables(spark, root).vessel_snapshots
    existing = store.read_current(spark, f"{target}/table")
    _, rejected = dimensions.clean_vessel_snapshots(snaps)
    version = store.write_version(dimensions.vessel_dimension(snaps, existing), f"{target}/table")
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")
    return spark.read.parquet(f"{target}/table/version-{version:06d}").select(*dimensions.VESSEL_COLUMNS)


def carrier_dimension_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply every carrier-list snapshot, write a new version if anything changed, switch to it."""
    target = target or store.job_folder(spark, root, "dim_carrier")
    carriers = Tables(spark, root).carriers
    existing = store.read_current(spark, f"{target}/table")
    _, rejected = dimensions.clean_carrier_snapshots(carriers)
    version = store.write_version(dimensions.carrier_dimension(carriers, existing), f"{target}/table")
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")
    return spark.read.parquet(f"{target}/table/version-{version:06d}").select(*dimensions.CARRIER_COLUMNS)


def assign_operators_job(spark: SparkSession, root: str) -> DataFrame:
    return Conformed(spark, root).operators


# Reports -------------------------------------------------------------------
def eta_reliability_job(spark: SparkSession, root: str) -> DataFrame:
    return Conformed(spark, root).eta_reliability.select(*reports.RELIABILITY_COLUMNS)


def reliability_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.reliability_rollup(Conformed(spark, root).eta_reliability)


def least_reliable_job(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    return reports.least_reliable(Conformed(spark, root).eta_reliability, k)


def search_rows_job(spark: SparkSession, root: str, term: str = "lines") -> DataFrame:
    rows = Conformed(spark, root).eta_reliability.select(*reports.RELIABILITY_COLUMNS)
    return reports.search_rows(rows, term)


def dwell_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return Conformed(spark, root).dwell_trend


def port_dwell_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.port_dwell_summary(Conformed(spark, root).dwell_trend)


def port_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    """How crowded each port was each day."""
    c = Conformed(spark, root)
    return shipments.port_occupancy(c.calls, c.fences)


def port_series_job(spark: SparkSession, root: str, unlocode: str | None = None) -> DataFrame:
    return reports.port_series(Conformed(spark, root).dwell_trend, unlocode)


# Route network -------------------------------------------------------------
def lane_network_job(spark: SparkSession, root: str) -> DataFrame:
    return network.lane_network(Conformed(spark, root).fences)


def lane_chokepoints_job(spark: SparkSession, root: str) -> DataFrame:
    return Routes(spark, root).lane_cp


def route_edges_job(spark: SparkSession, root: str) -> DataFrame:
    return Routes(spark, root).edges


def graph_vertices_job(spark: SparkSession, root: str) -> DataFrame:
    r = Routes(spark, root)
    c = r.conformed
    return network.graph_vertices(c.fences, c.vessel_dimension, c.carrier_dimension, r.lanes, r.src.chokepoints)


def calls_at_edges_job(spark: SparkSession, root: str) -> DataFrame:
    return network.calls_at_edges(Conformed(spark, root).calls)


def operates_edges_job(spark: SparkSession, root: str) -> DataFrame:
    return network.operates_edges(Conformed(spark, root).operators)


def chokepoint_share_job(spark: SparkSession, root: str) -> DataFrame:
    r = Routes(spark, root)
    return network.chokepoint_share(r.lanes, r.lane_cp)


def closed_lanes_job(spark: SparkSession, root: str) -> DataFrame:
    return Routes(spark, root).closed_lanes


def shortest_path_job(spark: SparkSession, root: str, origin=None, dest=None, closed: str = "none") -> DataFrame:
    return Routes(spark, root).shortest_path(origin, dest, closed)


def k_shortest_paths_job(spark: SparkSession, root: str, origin=None, dest=None, closed: str = "none", k: int = 200) -> DataFrame:
    return Routes(spark, root).k_shortest_paths(origin, dest, closed, k)


def path_timeline_job(spark: SparkSession, root: str, origin=None, dest=None, closed: str = "none", k: int = 200) -> DataFrame:
    return Routes(spark, root).path_timeline(origin, dest, closed, k)


def reachability_job(spark: SparkSession, root: str) -> DataFrame:
    return Routes(spark, root).reachability()


def reroute_impact_job(spark: SparkSession, root: str, origin=None, dest=None, closed: str | None = None) -> DataFrame:
    return Routes(spark, root).reroute_impact(origin, dest, closed)


def closure_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return Routes(spark, root).closure_matrix()


def betweenness_job(spark: SparkSession, root: str) -> DataFrame:
    return Routes(spark, root).betweenness


def chokepoint_criticality_job(spark: SparkSession, root: str) -> DataFrame:
    return Routes(spark, root).chokepoint_criticality()


def connected_components_job(spark: SparkSession, root: str) -> DataFrame:
    return Routes(spark, root).connected_components()


def most_critical_job(spark: SparkSession, root: str, band: float = 0.15) -> DataFrame:
    return network.most_critical(Routes(spark, root).chokepoint_criticality(), band)


def rank_chokepoints_job(spark: SparkSession, root: str) -> DataFrame:
    r = Routes(spark, root)
    return network.rank_chokepoints(network.chokepoint_share(r.lanes, r.lane_cp), r.chokepoint_criticality())


def enrich_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    r = Routes(spark, root)
    # Every port is an origin of the open network, so no graph search is needed to list them.
    keys = r.lane_cp.select(F.col("chokepoint_key").alias("key")).unionByName(
        r.conformed.fences.select(F.col("unlocode").alias("key"))
    ).distinct()
    return network.enrich_coordinates(keys, r.src.chokepoints, r.conformed.fences)


def affected_ports_job(spark: SparkSession, root: str) -> DataFrame:
    r = Routes(spark, root)
    return network.affected_ports(r.closed_lanes, r.edges, r.endpoints(), r.conformed.fences)


def write_criticality_scores_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    r = Routes(spark, root)
    target = target or store.job_folder(spark, root, "chokepoint_vertices")
    return network.write_criticality_scores(r.src.chokepoints, r.chokepoint_criticality(), target)


def chokepoint_closure_components_job(spark: SparkSession, root: str) -> DataFrame:
    """The groups of connected ports that remain when a chokepoint closes."""
    return Routes(spark, root).closure_components()


def observed_route_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Route edges weighted by real voyages where there are any."""
    return Routes(spark, root).observed_weights()


# Country priors ------------------------------------------------------------
def country_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return priors.country_scores(Tables(spark, root).prior_payloads)


def latest_connectivity_job(spark: SparkSession, root: str) -> DataFrame:
    return priors.latest_connectivity(Tables(spark, root).prior_payloads)


def trade_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return priors.trade_matrix(t.prior_payloads, t.countries)


def lane_weights_job(spark: SparkSession, root: str) -> DataFrame:
    r = Routes(spark, root)
    t = r.src
    return priors.lane_weights(
        r.lanes, priors.latest_connectivity(t.prior_payloads), priors.trade_matrix(t.prior_payloads, t.countries)
    )


def delay_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    return priors.delay_baseline(priors.country_scores(Tables(spark, root).prior_payloads))


def check_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return priors.check_payloads(Tables(spark, root).prior_payloads)


# Landing and ingestion -----------------------------------------------------
def missing_position_days(
    spark: SparkSession, root: str, target: str, start: str | None = None, end: str | None = None
) -> tuple[DataFrame, int]:
    """Position reports of the days that ``target`` lacks, and how many days in the range it has.

    Only files that hold such a day are read.
    """
    source = table_path(root, "ais_positions")
    scan_positions(spark, source, start, end)  # Refuses a reversed range and missing columns before anything is read.
    present = store.existing_partitions(spark, target)
    days = days_by_file(spark, source, f"{target}/_files", "base_date_time").where(F.col("dt").isNotNull())
    if start is not None:
        days = days.where(F.col("dt") >= F.lit(start).cast("date"))
    if end is not None:
        days = days.where(F.col("dt") <= F.lit(end).cast("date"))
    landed = F.col("dt").cast("string").isin(present)
    files = [r.path for r in days.where(~landed).select("path").distinct().collect()]
    fixes = scan_positions(spark, source, start, end, files=files)
    fixes = fixes.where(~F.to_date("base_date_time").cast("string").isin(present))
    return fixes, days.where(landed).select("dt").distinct().count()


def land_position_slice_report(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None, target: str | None = None
) -> DataFrame:
    """Land the monitored-port slice by day and return the counts of landed and skipped days.

    A rerun lands no day already present, and reads only files with days that are not.
    """
    target = target or store.job_folder(spark, root, "position_slice")
    fixes, skipped = missing_position_days(spark, root, target, start, end)
    landed = store.land_days(positions.landing_slice(fixes, ports.port_boxes(Tables(spark, root).port_index)), target)
    return spark.createDataFrame([(landed, skipped)], "landed bigint, skipped bigint")


def land_position_slice_job(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None, target: str | None = None
) -> DataFrame:
    """Like ``land_position_slice_report`` but returns all landed reports."""
    target = target or store.job_folder(spark, root, "position_slice")
    land_position_slice_report(spark, root, start, end, target)
    tables = Tables(spark, root)
    empty = positions.landing_slice(tables.ais_positions, ports.port_boxes(tables.port_index)).schema
    return store.read_landed(spark, target, empty)


def ingest_bookings_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land typed bookings by booking date; rejects go to a quarantine table."""
    target = target or store.job_folder(spark, root, "bookings")
    good, bad = ingest.clean_bookings(Tables(spark, root).bookings)
    store.land_once(good, f"{target}/landed")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    return store.read_landed(spark, f"{target}/landed", good.schema)


def ingest_container_events_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land typed container events by event date; rejects and reason counts are kept."""
    target = target or store.job_folder(spark, root, "container_events")
    t = Tables(spark, root)
    good, bad = ingest.clean_container_events(t.container_events, t.bookings)
    store.land_once(good, f"{target}/landed")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    ingest.reason_counts(spark.read.parquet(f"{target}/quarantine")).write.mode("overwrite").parquet(
        f"{target}/reasons"
    )
    return store.read_landed(spark, f"{target}/landed", good.schema)


def fact_booking_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the booking fact by booking date; a rerun replaces the same days."""
    target = target or store.job_folder(spark, root, "fact_booking")
    c = Conformed(spark, root)
    good, _ = ingest.clean_bookings(c.src.bookings)
    fact = shipments.fact_booking(good, c.carrier_dimension)
    store.overwrite_days(fact, target, ["booking_id"])
    return store.read_landed(spark, target, fact.schema).select(*fact.columns)


def fact_container_event_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the container-event fact by event date; a rerun replaces the same days."""
    target = target or store.job_folder(spark, root, "fact_container_event")
    t = Tables(spark, root)
    good, _ = ingest.clean_container_events(t.container_events, t.bookings)
    fact = shipments.fact_container_event(good)
    store.overwrite_days(fact, target, ["booking_id", "event_sequence"])
    return store.read_landed(spark, target, fact.schema).select(*fact.columns)


def observed_operators_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Periods in which each carrier operated each hull; rejected notices are kept with a reason."""
    target = target or store.job_folder(spark, root, "observed_operators")
    usable, rejected = shipments.clean_operator_notices(Tables(spark, root).vessel_operators)
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")
    return shipments.observed_operators(usable)


def stream_thin_positions_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Thin position reports read as a stream; resumable from its checkpoint."""
    target = target or store.job_folder(spark, root, "stream_thin_positions")
    thinning.run_stream_thinning(spark, table_path(root, "ais_positions"), target)
    return thinning.read_thinned(spark, target)


def stream_booking_status_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Latest known state of every booking, from container events read as a stream."""
    target = target or store.job_folder(spark, root, "stream_booking_status")
    booking_status.run_booking_status(
        spark, table_path(root, "container_events"), Tables(spark, root).bookings, target
    )
    return booking_status.read_booking_status(spark, target)


def stream_port_calls_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All port calls, and the vessels still in port, from position reports read as a stream."""
    target = target or store.job_folder(spark, root, "stream_port_calls")
    c = Conformed(spark, root)
    port_calls.run_port_calls(spark, table_path(root, "ais_positions"), c.identity, c.fences, target)
    return port_calls.read_port_calls(spark, target)


def stream_land_positions_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land position reports by day from a stream; reports taken in per day, and those that came too late."""
    target = target or store.job_folder(spark, root, "stream_land_positions")
    position_landing.run_position_landing(spark, table_path(root, "ais_positions"), target)
    return position_landing.landing_counts(spark, target)


def shipment_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    """Shipments that pass each chokepoint, and those left without a route when it closes."""
    r = Routes(spark, root)
    good, _ = ingest.clean_bookings(r.src.bookings)
    return r.shipment_exposure(good)


# Delays and congestion -----------------------------------------------------
def delay_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of the delay goes with carrier, vessel, lane, port or weekday."""
    c = Conformed(spark, root)
    notices, _ = shipments.clean_operator_notices(c.src.vessel_operators)
    return reports.delay_drivers(c.legs, shipments.observed_operators(notices))


def congestion_ripple_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether long stays at a port go on into long stays at the next ports."""
    return reports.congestion_ripple(Conformed(spark, root).calls)


# Quality -------------------------------------------------------------------
def check_provenance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.check_provenance(
        {"schedules": t.schedules, "bookings": t.bookings, "container_events": t.container_events, "carriers": t.carriers}
    )


def check_key_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.check_key_coverage(t.vessel_snapshots, t.port_index, t.chokepoints, t.chokepoint_rules)


def check_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    c = Conformed(spark, root)
    t = c.src
    return quality.check_orphans(t.container_events, t.bookings, t.schedules, c.fences, t.carriers)


def table_fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = ["ais_positions", "vessel_snapshots", "port_index", "schedules", "bookings", "container_events"]
    return quality.table_fingerprint({n: getattr(t, n) for n in names})


def reconcile_counts_job(spark: SparkSession, root: str) -> DataFrame:
    r = Routes(spark, root)
    c = r.conformed
    vertices = network.graph_vertices(c.fences, c.vessel_dimension, c.carrier_dimension, r.lanes, r.src.chokepoints)
    boxed = c.fences.where("has_box").select(F.col("unlocode").alias("id"))
    return quality.reconcile_counts(
        [
            ("vessel", c.vessel_dimension.where("is_current"), vertices.where(F.col("kind") == "vessel")),
            ("carrier", c.carrier_dimension.where("is_current"), vertices.where(F.col("kind") == "carrier")),
            ("port", c.dim_port.where(F.col("provenance") == "real"),
             vertices.where(F.col("kind") == "port").join(boxed, "id", "left_semi")),
            ("chokepoint", r.src.chokepoints, vertices.where(F.col("kind") == "chokepoint")),
        ]
    )


def reconcile_transits_job(spark: SparkSession, root: str) -> DataFrame:
    r = Routes(spark, root)
    return quality.reconcile_transits(r.src.chokepoints, r.lane_cp, r.edges, r.conformed.dim_lane)


def check_results_job(spark: SparkSession, root: str) -> DataFrame:
    r = Routes(spark, root)
    c = r.conformed
    return quality.check_results(
        c.eta_reliability, c.dwell_trend, r.reroute_impact(), r.closure_matrix(), r.closed_lanes
    )


def profile_tables_job(spark: SparkSession, root: str) -> DataFrame:
    r = Routes(spark, root)
    c = r.conformed
    t = c.src
    events_ts = ingest.parse_event_time(F.col("event_ts"))
    parts = [
        quality.profile("ais_positions", t.ais_positions, F.to_date("base_date_time"), quality.storage_files(t.ais_positions)),
        quality.profile("container_events", t.container_events, F.to_date(events_ts), quality.storage_files(t.container_events)),
        quality.profile("bookings", t.bookings, ingest.parse_iso_date(F.col("booking_date")), quality.storage_files(t.bookings)),
        quality.profile("port_index", t.port_index, None, quality.storage_files(t.port_index)),
        quality.profile("schedules", t.schedules, None, quality.storage_files(t.schedules)),
        quality.profile("fact_port_call", c.fact_port_call, F.col("dt")),
        quality.profile("voyage_legs", c.legs, F.col("dt")),
        quality.profile("route_edges", r.edges, None),
    ]
    legs = c.legs.agg(
        F.lit("voyage_legs").alias("table_name"),
        F.count_if(F.col("distance_nm") == 0).alias("zero_distance"),
        F.count_if(F.col("schedule_delta").isNotNull()).alias("with_delta"),
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(legs, "table_name", "left").select(
        "table_name", "rows", "days", "files", "bytes", "zero_distance", "with_delta", (F.col("rows") > 0).alias("ok")
    )


# Warehouse loads -----------------------------------------------------------
def build_conformed_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return warehouse.build_conformed(spark, root, target or store.job_folder(spark, root, "conformed"))


def publish_star_schema_job(
    spark: SparkSession, root: str, target: str | None = None, database: str = "shipping_star"
) -> DataFrame:
    """Publish the star as named tables and count their rows."""
    return warehouse.publish_star(spark, root, target or store.job_folder(spark, root, "published_star"), database)


def merge_vessel_snapshot_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the newest registry extract into the stored vessel dimension and report its changes."""
    target = target or store.job_folder(spark, root, "merged_vessels")
    return warehouse.merge_vessel_snapshot(Tables(spark, root).vessel_snapshots, target)


def merge_late_snapshot_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge a registry extract that arrives late into the stored vessel history and report the versions it changed."""
    target = target or store.job_folder(spark, root, "late_merged_vessels")
    return warehouse.merge_late_snapshot(Tables(spark, root).vessel_snapshots, target)


def load_star_and_graph_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return warehouse.load_star_and_graph(spark, root, target or store.job_folder(spark, root, "warehouse"))


def check_layout_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store both facts, then confirm their day partitioning and in-file key order."""
    target = target or store.job_folder(spark, root, "layout")
    c = Conformed(spark, root)
    calls = c.calls
    facts = {
        "fact_port_call": (voyages.fact_port_call(calls, c.fences), ["unlocode", "vessel_imo"]),
        "fact_voyage_leg": (voyages.voyage_legs(calls, c.fences, c.proforma), ["origin_unlocode", "dest_unlocode", "vessel_imo"]),
    }
    out = None
    for name, (df, keys) in facts.items():
        store.overwrite_days(df, f"{target}/{name}", keys)
        part = warehouse.check_layout(spark, f"{target}/{name}", keys).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def publish_snapshot_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the port dwell trend once its checks pass; unchanged content keeps its time."""
    target = target or store.job_folder(spark, root, "published_dwell_trend")
    trend = Conformed(spark, root).dwell_trend
    checks = trend.agg((F.count_distinct("call_date") >= 2).alias("passed"))
    return warehouse.publish_snapshot(trend, checks, target, ["unlocode", "call_date"])
