"""Spark jobs against plain SQL over the same tables (DuckDB), on the
regular tables and on the small copy with nulls, repeats and repeated keys."""

import collections
import datetime as dt
import math

import pytest

from conftest import duck_views
from quayside.operators import dimensions, network, ports, positions, priors, quality, voyages
from quayside.plans import jobs

CASES = {
    "filter_vessel_type": (jobs.filter_vessel_type_job, positions.CARGO_AND_TANKER_REPORTS_SQL),
    "thin_positions": (jobs.thin_positions_job, positions.FIRST_REPORT_PER_BUCKET_SQL),
    "clean_vessel_ids": (jobs.clean_vessel_ids_job, positions.CLEANED_VESSEL_IDS_SQL),
    "resolve_identity": (jobs.resolve_identity_job, positions.RESOLVED_IDENTITY_SQL),
    "identity_quality": (jobs.identity_quality_job, positions.IDENTITY_DEFECT_COUNTS_SQL),
    "run_date": (jobs.run_date_job, positions.LATEST_REPORT_DATE_SQL),
    "port_fences": (jobs.port_fences_job, ports.PORT_CENTRES_SQL),
    "check_centroids": (jobs.check_centroids_job, ports.CENTRES_OUTSIDE_BOX_SQL),
    "lane_proforma": (jobs.lane_proforma_job, voyages.LANE_PROFORMA_SQL),
    "lane_distances": (jobs.lane_distances_job, voyages.LANE_DISTANCES_SQL),
    "dim_port": (jobs.dim_port_job, dimensions.PORT_DIMENSION_SQL),
    "dim_lane": (jobs.dim_lane_job, dimensions.LANE_DIMENSION_SQL),
    "check_provenance": (jobs.check_provenance_job, quality.PROVENANCE_COUNTS_SQL),
    "check_orphans": (jobs.check_orphans_job, quality.ORPHAN_REFERENCES_SQL),
    "lane_chokepoints": (jobs.lane_chokepoints_job, network.LANE_CHOKEPOINTS_SQL),
    "chokepoint_share": (jobs.chokepoint_share_job, network.CHOKEPOINT_SHARE_SQL),
    "closed_lanes": (jobs.closed_lanes_job, network.CLOSED_LANES_SQL),
    "route_edges": (jobs.route_edges_job, network.ROUTE_EDGES_SQL),
    "lane_network": (jobs.lane_network_job, network.LANE_NETWORK_SQL),
    "country_scores": (jobs.country_scores_job, priors.COUNTRY_SCORES_SQL),
    "latest_connectivity": (jobs.latest_connectivity_job, priors.LATEST_CONNECTIVITY_SQL),
    "trade_matrix": (jobs.trade_matrix_job, priors.TRADE_MATRIX_SQL),
    "delay_baseline": (jobs.delay_baseline_job, priors.DELAY_BASELINE_SQL),
    "lane_weights": (jobs.lane_weights_job, priors.LANE_WEIGHTS_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    job, sql = CASES[name]
    got = job(spark, root)
    want = duck_views(root).execute(sql).fetchall()
    assert bag(got.collect()) == bag(want)
