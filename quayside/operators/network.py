"""Route network: lanes, chokepoint assignment, route edges and graph tables.

The route graph is held as tables: vertices keyed by natural key and
directed edges ``src -> dst`` keyed by ``lane_key``. Chokepoint rules are a
table of region pairs, matched in either direction, so the same operators
serve any number of ports, regions and chokepoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import haversine_nm, round_half_up
from quayside.operators.sizing import broadcast_if_small
from quayside.operators.sizing import broadcast_if_small as _small

# Speed used to turn great-circle distance into estimated transit hours.
SERVICE_SPEED_KNOTS = 18.0

# Scenario key of the open network, beside one scenario per chokepoint.
OPEN_SCENARIO = "none"



def lane_network(fences: DataFrame) -> DataFrame:
    """Candidate lanes: every ordered pair of distinct ports with a monitored end.

    Monitored ports (``has_box``) are the broadcast side; its size is checked
    before the pairing, which emits exactly the lanes requested.
    """
    monitored = _small(fences.where("has_box").select(F.col("unlocode").alias("m")))
    ports = fences.select(F.col("unlocode").alias("p"), F.col("has_box").alias("p_box"))
    outbound = ports.join(monitored, F.col("p") != F.col("m")).select(
        F.col("m").alias("origin_unlocode"), F.col("p").alias("dest_unlocode"), F.col("p_box").alias("domestic")
    )
    inbound = ports.where(~F.col("p_box")).join(monitored, F.col("p") != F.col("m")).select(
        F.col("p").alias("origin_unlocode"), F.col("m").alias("dest_unlocode"), F.lit(False).alias("domestic")
    )
    return outbound.unionByName(inbound).select(
        F.concat_ws("__", "origin_unlocode", "dest_unlocode").alias("lane_key"),
        "origin_unlocode",
        "dest_unlocode",
        "domestic",
    )


def route_lanes(proforma: DataFrame, fences: DataFrame, countries: DataFrame) -> DataFrame:
    """Scheduled lanes whose two ports have centres, with each end's country and region."""
    geo = fences.join(
        F.broadcast(countries.select(F.col("iso2").alias("country_iso2"), "iso3", "region")),
        "country_iso2",
        "left",
    )
    ends = _small(geo.select("unlocode", "lat", "lon", "country_iso2", "iso3", "region"))
    o = ends.select(*[F.col(c).alias(f"o_{c}") for c in ends.columns])
    d = ends.select(*[F.col(c).alias(f"d_{c}") for c in ends.columns])
    return (
        proforma.join(o, F.col("origin_unlocode") == F.col("o_unlocode"))
        .join(d, F.col("dest_unlocode") == F.col("d_unlocode"))
        .drop("o_unlocode", "d_unlocode")
    )


def lane_chokepoints(lanes: DataFrame, rules: DataFrame, chokepoints: DataFrame) -> DataFrame:
    """Chokepoints each route lane passes, by the region pair of its ends (either order).

    Rules naming unknown chokepoints and repeated rules add nothing.
    """
    known = rules.join(
        F.broadcast(chokepoints.select("chokepoint_key")), "chokepoint_key", "left_semi"
    ).distinct()
    both_ways = known.select("region_a", "region_b", "chokepoint_key").unionByName(
        known.select(
            F.col("region_b").alias("region_a"), F.col("region_a").alias("region_b"), "chokepoint_key"
        )
    ).distinct()
    rule_side = _small(both_ways)
    return (
        lanes.join(
            rule_side,
            (F.col("o_region") == F.col("region_a")) & (F.col("d_region") == F.col("region_b")),
        )
        .select("lane_key", "origin_unlocode", "dest_unlocode", "chokepoint_key")
        .distinct()
    )


def route_edges(lanes: DataFrame, lane_cp: DataFrame) -> DataFrame:
    """Weighted port-to-port edges with distance, estimated hours, frequency and chokepoints."""
    cps = lane_cp.groupBy("lane_key").agg(F.array_sort(F.collect_set("chokepoint_key")).alias("_cps"))
    distance = round_half_up(
        haversine_nm(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon")), 2
    )
    return (
        lanes.join(cps, "lane_key", "left")
        .withColumn("distance_nm", distance)
        .select(
            "lane_key",
            F.col("origin_unlocode").alias("src"),
            F.col("dest_unlocode").alias("dst"),
            F.coalesce(F.col("_cps"), F.array().cast("array<string>")).alias("chokepoints"),
            round_half_up(F.col("distance_nm") / F.lit(SERVICE_SPEED_KNOTS), 2).alias("transit_time_hours"),
            "distance_nm",
            F.col("service_frequency").cast("double").alias("service_frequency"),
            F.lit(None).cast("double").alias("reliability_score"),
            F.lit(None).cast("double").alias("expected_delay"),
            F.lit("estimated").alias("weight_provenance"),
        )
    )


def international_lanes(lanes: DataFrame) -> DataFrame:
    return lanes.where(F.col("o_country_iso2") != F.col("d_country_iso2"))


def chokepoint_share(lanes: DataFrame, lane_cp: DataFrame) -> DataFrame:
    """Per chokepoint: international lanes passing it and their share of all of them."""
    intl = international_lanes(lanes).select("lane_key")
    total = intl.agg(F.count("*").alias("total_lanes"))
    per_cp = lane_cp.join(intl, "lane_key", "left_semi").groupBy(F.col("chokepoint_key").alias("chokepoint")).agg(
        F.count("*").alias("transiting_lanes")
    )
    # ``total`` is a single-row aggregate placed beside every chokepoint row.
    return per_cp.crossJoin(total).select(
        "chokepoint",
        "transiting_lanes",
        "total_lanes",
        (round_half_up(F.lit(1000.0) * F.col("transiting_lanes") / F.col("total_lanes"), 0) / 10).alias(
            "transit_share_pct"
        ),
    )


def closed_lanes(edges: DataFrame, lane_cp: DataFrame) -> DataFrame:
    """Per closure scenario: the lanes it disables, their count and the lanes left open."""
    total = edges.agg(F.count("*").alias("_total"))
    disabled = lane_cp.join(edges.select("lane_key"), "lane_key", "left_semi").select(
        F.col("chokepoint_key").alias("closed"), "lane_key"
    )
    counts = disabled.groupBy("closed").agg(F.count("*").alias("disabled_count"))
    # ``total`` is a single-row aggregate placed beside every scenario.
    return disabled.join(counts, "closed").crossJoin(total).select(
        "closed", "lane_key", "disabled_count", (F.col("_total") - F.col("disabled_count")).alias("open_count")
    )


def scenarios(chokepoints: DataFrame) -> DataFrame:
    """The open network plus one closure per chokepoint key."""
    spark = chokepoints.sparkSession
    open_net = spark.createDataFrame([(OPEN_SCENARIO,)], "closed string")
    return open_net.unionByName(chokepoints.select(F.col("chokepoint_key").alias("closed"))).distinct()


def scenario_edges(edges: DataFrame, lane_cp: DataFrame, scenario_keys: DataFrame) -> DataFrame:
    """Open edges per scenario: every edge except those its closure disables.

    Each edge is repeated once per scenario. A key that no lane passes, known
    or not, disables nothing.
    """
    disabled = lane_cp.select(F.col("chokepoint_key").alias("closed"), "lane_key")
    return (
        edges.crossJoin(broadcast_if_small(scenario_keys))
        .join(disabled, ["closed", "lane_key"], "left_anti")
    )


def graph_vertices(
    fences: DataFrame,
    vessels: DataFrame,
    carriers: DataFrame,
    lanes: DataFrame,
    chokepoints: DataFrame,
) -> DataFrame:
    """Ports, current vessels, current carriers, international lanes and chokepoints as one table."""
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    parts = [
        fences.select(F.lit("port").alias("kind"), F.col("unlocode").alias("id"), null_s.alias("name"), "lat", "lon"),
        vessels.where("is_current").select(
            F.lit("vessel").alias("kind"), F.col("imo").alias("id"), F.col("vessel_name").alias("name"),
            null_d.alias("lat"), null_d.alias("lon"),
        ),
        carriers.where("is_current").select(
            F.lit("carrier").alias("kind"), F.col("scac").alias("id"), F.col("carrier_name").alias("name"),
            null_d.alias("lat"), null_d.alias("lon"),
        ),
        international_lanes(lanes).select(
            F.lit("lane").alias("kind"), F.col("lane_key").alias("id"), F.col("lane_key").alias("name"),
            null_d.alias("lat"), null_d.alias("lon"),
        ),
        chokepoints.select(
            F.lit("chokepoint").alias("kind"), F.col("chokepoint_key").alias("id"),
            F.col("chokepoint_name").alias("name"), "lat", "lon",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calls_at_edges(calls: DataFrame) -> DataFrame:
    """Vessel-to-port edges with the number of observed calls."""
    return calls.groupBy("vessel_imo", "unlocode").agg(F.count("*").alias("calls")).select(
        F.concat_ws("__", "vessel_imo", "unlocode").alias("edge_key"),
        F.col("vessel_imo").alias("src"),
        F.col("unlocode").alias("dst"),
        "calls",
    )


def operates_edges(operators: DataFrame) -> DataFrame:
    """Carrier-to-vessel edges from the operator bridge."""
    return operators.select(
        F.concat_ws("__", "carrier_scac", "vessel_imo").alias("edge_key"),
        F.col("carrier_scac").alias("src"),
        F.col("vessel_imo").alias("dst"),
    )


def rank_chokepoints(share: DataFrame, criticality: DataFrame) -> DataFrame:
    """Share rows with criticality attached, ranked by share then key."""
    from pyspark.sql import Window

    joined = share.join(criticality, "chokepoint", "left")
    w = Window.orderBy(F.col("transit_share_pct").desc(), F.col("chokepoint").asc())
    return joined.select(
        F.row_number().over(w).cast("int").alias("rank"), "chokepoint", "transit_share_pct", "criticality"
    )


def most_critical(criticality: DataFrame, band: float = 0.15) -> DataFrame:
    """The top-scoring chokepoint with a tolerance band, and how many exist and score."""
    scored = F.col("criticality") > 0
    top = F.min_by(
        F.when(scored, F.struct("chokepoint", "criticality")),
        F.when(scored, F.struct((-F.col("criticality")).alias("neg"), F.col("chokepoint"))),
    )
    return criticality.agg(
        top.alias("top"), F.count("*").alias("total"), F.count_if(scored).alias("scored")
    ).select(
        F.col("top.chokepoint").alias("top_chokepoint"),
        F.col("top.criticality").alias("criticality"),
        # ``greatest`` skips nulls, and there is no band when nothing scored.
        F.when(
            F.col("top.criticality").isNotNull(), F.greatest(F.lit(0.0), F.col("top.criticality") - F.lit(band))
        ).alias("band_low"),
        (F.col("top.criticality") + F.lit(band)).alias("band_high"),
        "total",
        "scored",
    )


def _strip_prefix(key: F.Column) -> F.Column:
    return F.regexp_replace(key, r"^(ports|chokepoints)/", "")


def enrich_coordinates(keys: DataFrame, chokepoints: DataFrame, fences: DataFrame) -> DataFrame:
    """Names and coordinates for result keys naming a chokepoint or a port.

    A chokepoint key wins over a port code; keys without finite coordinates
    are dropped.
    """
    k = keys.select(_strip_prefix(F.col("key")).alias("key")).distinct()
    cp = F.broadcast(
        chokepoints.select(
            F.col("chokepoint_key").alias("key"),
            F.struct(F.lit("chokepoint").alias("kind"), F.col("chokepoint_name").alias("name"), "lat", "lon").alias("c"),
        )
    )
    pt = fences.select(
        F.col("unlocode").alias("key"),
        F.struct(F.lit("port").alias("kind"), F.col("unlocode").alias("name"), "lat", "lon").alias("p"),
    )
    out = k.join(cp, "key", "left").join(pt, "key", "left").select(
        "key", F.coalesce(F.col("c"), F.col("p")).alias("m")
    )
    finite = F.col("m.lat").isNotNull() & F.col("m.lon").isNotNull() & ~F.isnan("m.lat") & ~F.isnan("m.lon")
    return out.where(finite).select("key", "m.kind", "m.name", "m.lat", "m.lon")


def affected_ports(closed: DataFrame, edges: DataFrame, endpoints: DataFrame, fences: DataFrame) -> DataFrame:
    """Per closure: distinct ends of disabled lanes plus the default route's endpoints."""
    ends = closed.join(edges.select("lane_key", "src", "dst"), "lane_key")
    scen = closed.select("closed").distinct()
    # ``endpoints`` is the single default (origin, dest) row.
    route_ends = scen.crossJoin(F.broadcast(endpoints))
    ports = (
        ends.select("closed", F.col("src").alias("port"))
        .unionByName(ends.select("closed", F.col("dst").alias("port")))
        .unionByName(route_ends.select("closed", F.col("origin").alias("port")))
        .unionByName(route_ends.select("closed", F.col("dest").alias("port")))
        .distinct()
    )
    known = fences.select(F.col("unlocode").alias("port"), F.lit(True).alias("_k"))
    return ports.join(known, "port", "left").select(
        "closed", "port", F.coalesce(F.col("_k"), F.lit(False)).alias("has_coords")
    )


def write_criticality_scores(chokepoints: DataFrame, criticality: DataFrame, target: str) -> DataFrame:
    """Update chokepoint vertices with their criticality, matched keys only.

    The stored vertex table is read if present (otherwise built from
    ``chokepoints``), scores are attached by key (unknown keys ignored, no
    vertex added or removed, other attributes kept) and a new version is
    written only when the content changes.
    """
    from quayside.sources import store

    spark = chokepoints.sparkSession
    current = store.read_current(spark, target)
    if current is None:
        current = chokepoints.select(
            "chokepoint_key", "chokepoint_name", "lat", "lon", F.lit(None).cast("double").alias("criticality")
        )
    scores = criticality.select(F.col("chokepoint").alias("chokepoint_key"), "criticality")
    updated = store.upsert_by_key(current, scores, "chokepoint_key", update_only=True)
    version = store.write_version(updated, target)
    return spark.read.parquet(f"{target}/version-{version:06d}")


def _lane_chokepoints_sql() -> str:
    from quayside.operators.ports import PORT_CENTRES_SQL
    from quayside.operators.voyages import LANE_PROFORMA_ROWS_SQL

    return f"""
WITH ends AS (
  SELECT p.unlocode, c.region FROM ({PORT_CENTRES_SQL}) p LEFT JOIN countries c ON c.iso2 = p.country_iso2
),
lanes AS (
  SELECT l.lane_key, l.origin_unlocode, l.dest_unlocode, o.region AS o_region, d.region AS d_region
  FROM ({LANE_PROFORMA_ROWS_SQL}) l
  JOIN ends o ON o.unlocode = l.origin_unlocode
  JOIN ends d ON d.unlocode = l.dest_unlocode
),
rules AS (
  SELECT DISTINCT region_a, region_b, chokepoint_key FROM chokepoint_rules
  WHERE chokepoint_key IN (SELECT chokepoint_key FROM chokepoints)
)
SELECT DISTINCT l.lane_key, l.origin_unlocode, l.dest_unlocode, r.chokepoint_key
FROM lanes l JOIN rules r
  ON (l.o_region = r.region_a AND l.d_region = r.region_b) OR (l.o_region = r.region_b AND l.d_region = r.region_a)
"""


# Reference SQL (DuckDB, source tables as views) for chokepoint assignment.
LANE_CHOKEPOINTS_SQL = _lane_chokepoints_sql()


def _network_sql() -> dict[str, str]:
    from quayside.operators.ports import PORT_CENTRES_SQL
    from quayside.operators.voyages import LANE_PROFORMA_ROWS_SQL, _haversine_sql

    lanes = f"""
SELECT l.*, o.country_iso2 AS o_country, d.country_iso2 AS d_country,
       o.lat AS o_lat, o.lon AS o_lon, d.lat AS d_lat, d.lon AS d_lon
FROM ({LANE_PROFORMA_ROWS_SQL}) l
JOIN ({PORT_CENTRES_SQL}) o ON o.unlocode = l.origin_unlocode
JOIN ({PORT_CENTRES_SQL}) d ON d.unlocode = l.dest_unlocode
"""
    share = f"""
WITH intl AS (SELECT lane_key FROM ({lanes}) WHERE o_country <> d_country),
cp AS ({LANE_CHOKEPOINTS_SQL}),
total AS (SELECT count(*) AS total_lanes FROM intl)
SELECT chokepoint_key AS chokepoint, count(*) AS transiting_lanes, any_value(total_lanes) AS total_lanes,
       round(1000.0 * count(*) / any_value(total_lanes)) / 10 AS transit_share_pct
FROM cp JOIN intl USING (lane_key), total
GROUP BY chokepoint_key
"""
    closed = f"""
WITH cp AS ({LANE_CHOKEPOINTS_SQL}), total AS (SELECT count(*) AS n FROM ({lanes}))
SELECT chokepoint_key AS closed, lane_key,
       count(*) OVER (PARTITION BY chokepoint_key) AS disabled_count,
       (SELECT n FROM total) - count(*) OVER (PARTITION BY chokepoint_key) AS open_count
FROM cp
"""
    distance = f"round({_haversine_sql('o_lat', 'o_lon', 'd_lat', 'd_lon')}, 2)"
    edges = f"""
WITH cp AS ({LANE_CHOKEPOINTS_SQL}),
cps AS (SELECT lane_key, list_sort(list(DISTINCT chokepoint_key)) AS chokepoints FROM cp GROUP BY lane_key)
SELECT l.lane_key, l.origin_unlocode AS src, l.dest_unlocode AS dst,
       COALESCE(cps.chokepoints, []::VARCHAR[]) AS chokepoints,
       round({distance} / 18.0, 2) AS transit_time_hours, {distance} AS distance_nm,
       CAST(l.service_frequency AS DOUBLE) AS service_frequency,
       CAST(NULL AS DOUBLE) AS reliability_score, CAST(NULL AS DOUBLE) AS expected_delay,
       'estimated' AS weight_provenance
FROM ({lanes}) l LEFT JOIN cps USING (lane_key)
"""
    candidates = f"""
WITH p AS ({PORT_CENTRES_SQL})
SELECT a.unlocode || '__' || b.unlocode AS lane_key, a.unlocode AS origin_unlocode, b.unlocode AS dest_unlocode,
       a.has_box AND b.has_box AS domestic
FROM p a JOIN p b ON a.unlocode <> b.unlocode AND (a.has_box OR b.has_box)
"""
    return {"share": share, "closed": closed, "edges": edges, "candidates": candidates}


_NETWORK_SQL = _network_sql()
# Reference SQL (DuckDB, source tables as views) for the route network.
CHOKEPOINT_SHARE_SQL = _NETWORK_SQL["share"]
CLOSED_LANES_SQL = _NETWORK_SQL["closed"]
ROUTE_EDGES_SQL = _NETWORK_SQL["edges"]
LANE_NETWORK_SQL = _NETWORK_SQL["candidates"]
