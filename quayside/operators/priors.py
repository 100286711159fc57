"""Country priors from landed JSON pages: logistics scores, connectivity and trade.

Pages are parsed with Spark's VARIANT type (``try_parse_json``), so a
malformed page yields null instead of failing the job, and list items are
exploded with their position to keep "the later record wins" rules exact.
Items are ordered by (page, pulled_at, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hours of baseline delay spread across the logistics-score range, and its spread.
DELAY_RANGE_HOURS = 72.0
DELAY_SIGMA = 0.5


def _pages(payloads: DataFrame, source: str) -> DataFrame:
    return (
        payloads.where(F.col("source") == source)
        .withColumn("v", F.try_parse_json("payload"))
        .where(F.col("v").isNotNull())
    )


def _items(pages: DataFrame, path: str) -> DataFrame:
    return pages.select(
        "page",
        "pulled_at",
        F.posexplode(F.try_variant_get("v", path, "array<variant>")).alias("pos", "item"),
    )


def _order() -> F.Column:
    return F.struct("page", "pulled_at", "pos")


def _trim(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _finite(x: F.Column) -> F.Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def country_scores(payloads: DataFrame) -> DataFrame:
    """One logistics score per country; for a repeated code the last record wins."""
    items = _items(_pages(payloads, "lpi"), "$[1]").select(
        "page",
        "pulled_at",
        "pos",
        _trim(F.try_variant_get("item", "$.countryiso3code", "string")).alias("iso3"),
        F.try_variant_get("item", "$.country.value", "string").alias("country_name"),
        F.try_variant_get("item", "$.value", "double").alias("lpi"),
        F.try_variant_get("item", "$.date", "string").alias("year"),
    )
    kept = items.where((F.col("iso3") != "") & _finite(F.col("lpi")))
    return (
        kept.groupBy("iso3")
        .agg(F.max_by(F.struct("country_name", "lpi", "year"), _order()).alias("r"))
        .select("iso3", "r.country_name", "r.lpi", "r.year")
    )


def latest_connectivity(payloads: DataFrame) -> DataFrame:
    """Each country's latest connectivity observation; a later item wins a tie."""
    items = _items(_pages(payloads, "lsci"), "$.value").select(
        "page",
        "pulled_at",
        "pos",
        F.try_variant_get("item", "$.REF_AREA", "string").alias("iso3"),
        F.try_variant_get("item", "$.TIME_PERIOD", "string").alias("period"),
        _trim(F.try_variant_get("item", "$.OBS_VALUE", "string")).try_cast("double").alias("lsci"),
    )
    kept = items.where(F.col("iso3").isNotNull() & _finite(F.col("lsci")))
    return (
        kept.groupBy("iso3")
        .agg(F.max_by(F.struct("period", "lsci"), F.struct(F.col("period"), _order())).alias("r"))
        .select("iso3", "r.period", "r.lsci")
    )


def trade_matrix(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """Symmetric country-pair trade: the largest value over both directions of a pair."""
    items = _items(_pages(payloads, "trade"), "$.data").select(
        F.try_variant_get("item", "$.reporterCode", "int").alias("a"),
        F.try_variant_get("item", "$.partnerCode", "int").alias("b"),
        F.try_variant_get("item", "$.primaryValue", "double").alias("value"),
    )
    codes = F.broadcast(countries.select("m49", "iso3"))
    named = (
        items.join(codes.withColumnRenamed("m49", "a").withColumnRenamed("iso3", "ia"), "a")
        .join(codes.withColumnRenamed("m49", "b").withColumnRenamed("iso3", "ib"), "b")
        .where((F.col("ia") != F.col("ib")) & (F.col("value") > 0) & ~F.isnan("value"))
    )
    pairs = named.groupBy(F.least("ia", "ib").alias("x"), F.greatest("ia", "ib").alias("y")).agg(
        F.max("value").alias("trade_value")
    )
    return pairs.select(
        F.col("x").alias("origin_iso3"), F.col("y").alias("dest_iso3"), "trade_value"
    ).unionByName(pairs.select(F.col("y").alias("origin_iso3"), F.col("x").alias("dest_iso3"), "trade_value"))


def lane_weights(lanes: DataFrame, connectivity: DataFrame, trade: DataFrame) -> DataFrame:
    """Lane weight = normalized origin connectivity x destination connectivity x trade.

    Missing connectivity takes the mean over countries that have one; missing
    trade is 0. Each factor is floored at 0 and divided by its maximum (0 when
    that maximum is not positive). Fails if no lane country has connectivity.
    """
    stats = connectivity.agg(F.max("lsci").alias("_cmax"), F.avg("lsci").alias("_cmean"))
    tmax = trade.agg(F.max("trade_value").alias("_tmax"))
    conn = F.broadcast(connectivity.select("iso3", "lsci"))
    base = lanes.select("lane_key", F.col("o_iso3").alias("origin_iso3"), F.col("d_iso3").alias("dest_iso3"))
    looked_up = (
        base.join(conn.select(F.col("iso3").alias("origin_iso3"), F.col("lsci").alias("_co")), "origin_iso3", "left")
        .join(conn.select(F.col("iso3").alias("dest_iso3"), F.col("lsci").alias("_cd")), "dest_iso3", "left")
        .join(trade, ["origin_iso3", "dest_iso3"], "left")
    )
    coverage = looked_up.agg(
        F.max((F.col("_co").isNotNull() | F.col("_cd").isNotNull()).cast("int")).alias("_covered")
    )
    # Three single-row aggregates: connectivity and trade maxima, and coverage.
    joined = looked_up.crossJoin(stats).crossJoin(tmax).crossJoin(coverage)
    covered = F.col("_covered")

    def norm(x: F.Column, top: F.Column) -> F.Column:
        return F.when(top > 0, F.greatest(x, F.lit(0.0)) / top).otherwise(F.lit(0.0))

    co = norm(F.coalesce(F.col("_co"), F.col("_cmean")), F.col("_cmax"))
    cd = norm(F.coalesce(F.col("_cd"), F.col("_cmean")), F.col("_cmax"))
    tv = norm(F.coalesce(F.col("trade_value"), F.lit(0.0)), F.col("_tmax"))
    weight = F.when(covered == 0, F.raise_error(F.lit("lane_weights: no lane country has connectivity"))).otherwise(
        co * cd * tv
    )
    return joined.select("lane_key", "origin_iso3", "dest_iso3", weight.cast("double").alias("weight"))


def delay_baseline(scores: DataFrame) -> DataFrame:
    """Per country: 72 * (max - lpi) / (max - min) hours, or 36 when all scores are equal."""
    stats = scores.agg(F.max("lpi").alias("_max"), F.min("lpi").alias("_min"))
    # ``stats`` is a single-row aggregate.
    return scores.crossJoin(stats).select(
        "iso3",
        F.when(
            F.col("_max") == F.col("_min"), F.lit(DELAY_RANGE_HOURS / 2)
        ).otherwise(F.lit(DELAY_RANGE_HOURS) * (F.col("_max") - F.col("lpi")) / (F.col("_max") - F.col("_min"))).alias(
            "median_delay_hours"
        ),
        F.lit(DELAY_SIGMA).alias("sigma"),
    )


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Flag each landed page: malformed, wrong shape, empty, or short of its declared total."""
    v = F.try_parse_json("payload")
    parsed = payloads.withColumn("v", v)

    def as_list(path: str) -> F.Column:
        return F.try_variant_get("v", path, "array<variant>")

    is_obj = F.try_variant_get("v", "$", "map<string,variant>").isNotNull()
    lpi_ok = as_list("$").isNotNull() & (F.size(as_list("$")) == 2) & as_list("$[1]").isNotNull()
    lsci_ok = is_obj & F.try_variant_get("v", "$.count", "variant").isNotNull() & as_list("$.value").isNotNull()
    trade_ok = is_obj & as_list("$.data").isNotNull()
    shaped = (
        F.when(F.col("source") == "lpi", lpi_ok)
        .when(F.col("source") == "lsci", lsci_ok)
        .when(F.col("source") == "trade", trade_ok)
        .otherwise(F.lit(False))
    )
    items = (
        F.when(F.col("source") == "lpi", F.size(as_list("$[1]")))
        .when(F.col("source") == "lsci", F.size(as_list("$.value")))
        .when(F.col("source") == "trade", F.size(as_list("$.data")))
    )
    rows = parsed.select(
        "source",
        "page",
        "pulled_at",
        F.col("v").isNotNull().alias("_json"),
        F.coalesce(shaped, F.lit(False)).alias("_shaped"),
        F.when(F.coalesce(shaped, F.lit(False)), items).cast("long").alias("items"),
        F.when(F.col("source") == "lsci", F.try_variant_get("v", "$.count", "long")).alias("_count"),
    )
    lsci_total = rows.where((F.col("source") == "lsci") & F.col("_shaped")).agg(
        F.sum("items").alias("_lsci_items")
    )
    # ``lsci_total`` is a single-row aggregate over all parseable connectivity pages.
    flagged = rows.crossJoin(lsci_total)
    problem = (
        F.when(~F.col("_json"), F.lit("malformed"))
        .when(~F.col("_shaped"), F.lit("wrong_shape"))
        .when(F.col("items") == 0, F.lit("empty"))
        .when(
            (F.col("source") == "lsci") & (F.coalesce(F.col("_lsci_items"), F.lit(0)) < F.col("_count")),
            F.lit("short"),
        )
    )
    return flagged.select("source", "page", "pulled_at", "items", problem.alias("problem"))


# Reference SQL (DuckDB, source tables as views) for the payload flatteners.
def _items_sql(source: str, path: str) -> str:
    return f"""
SELECT page, pulled_at, i AS pos, json_extract(payload, '{path}[' || i || ']') AS item
FROM (SELECT * FROM prior_payloads WHERE source = '{source}' AND json_valid(payload)) p,
     range(CAST(COALESCE(json_array_length(json_extract(payload, '{path}')), 0) AS BIGINT)) t(i)
"""


COUNTRY_SCORES_SQL = f"""
WITH items AS (
  SELECT page, pulled_at, pos,
         trim(json_extract_string(item, '$.countryiso3code')) AS iso3,
         json_extract_string(item, '$.country.value') AS country_name,
         TRY_CAST(json_extract(item, '$.value') AS DOUBLE) AS lpi,
         json_extract_string(item, '$.date') AS year
  FROM ({_items_sql("lpi", "$[1]")})
)
SELECT iso3, country_name, lpi, year FROM (
  SELECT *, row_number() OVER (PARTITION BY iso3 ORDER BY page DESC, pulled_at DESC, pos DESC) AS rn
  FROM items WHERE iso3 <> '' AND lpi IS NOT NULL AND isfinite(lpi)
) WHERE rn = 1
"""

LATEST_CONNECTIVITY_SQL = f"""
WITH items AS (
  SELECT page, pulled_at, pos,
         json_extract_string(item, '$.REF_AREA') AS iso3,
         json_extract_string(item, '$.TIME_PERIOD') AS period,
         TRY_CAST(trim(json_extract_string(item, '$.OBS_VALUE')) AS DOUBLE) AS lsci
  FROM ({_items_sql("lsci", "$.value")})
)
SELECT iso3, period, lsci FROM (
  SELECT *, row_number() OVER (PARTITION BY iso3 ORDER BY period DESC, page DESC, pulled_at DESC, pos DESC) AS rn
  FROM items WHERE iso3 IS NOT NULL AND lsci IS NOT NULL AND isfinite(lsci)
) WHERE rn = 1
"""

TRADE_MATRIX_SQL = f"""
WITH items AS (
  SELECT TRY_CAST(json_extract(item, '$.reporterCode') AS INT) AS a,
         TRY_CAST(json_extract(item, '$.partnerCode') AS INT) AS b,
         TRY_CAST(json_extract(item, '$.primaryValue') AS DOUBLE) AS value
  FROM ({_items_sql("trade", "$.data")})
),
named AS (
  SELECT ca.iso3 AS ia, cb.iso3 AS ib, value FROM items
  JOIN countries ca ON ca.m49 = items.a JOIN countries cb ON cb.m49 = items.b
  WHERE ca.iso3 <> cb.iso3 AND value > 0 AND NOT isnan(value)
),
pairs AS (SELECT least(ia, ib) AS x, greatest(ia, ib) AS y, max(value) AS v FROM named GROUP BY 1, 2)
SELECT x AS origin_iso3, y AS dest_iso3, v AS trade_value FROM pairs
UNION ALL
SELECT y, x, v FROM pairs
"""

DELAY_BASELINE_SQL = f"""
WITH s AS ({COUNTRY_SCORES_SQL}), m AS (SELECT max(lpi) AS hi, min(lpi) AS lo FROM s)
SELECT iso3, CASE WHEN hi = lo THEN 36.0 ELSE 72.0 * (hi - lpi) / (hi - lo) END AS median_delay_hours, CAST(0.5 AS DOUBLE) AS sigma
FROM s, m
"""


def _lane_weights_sql() -> str:
    from quayside.operators.ports import PORT_CENTRES_SQL
    from quayside.operators.voyages import LANE_PROFORMA_ROWS_SQL

    return f"""
WITH ends AS (
  SELECT p.unlocode, c.iso3 FROM ({PORT_CENTRES_SQL}) p LEFT JOIN countries c ON c.iso2 = p.country_iso2
),
lanes AS (
  SELECT l.lane_key, o.iso3 AS origin_iso3, d.iso3 AS dest_iso3
  FROM ({LANE_PROFORMA_ROWS_SQL}) l
  JOIN ends o ON o.unlocode = l.origin_unlocode
  JOIN ends d ON d.unlocode = l.dest_unlocode
),
conn AS ({LATEST_CONNECTIVITY_SQL}),
trade AS ({TRADE_MATRIX_SQL}),
cstats AS (SELECT max(lsci) AS cmax, avg(lsci) AS cmean FROM conn),
tstats AS (SELECT max(trade_value) AS tmax FROM trade),
j AS (
  SELECT l.lane_key, l.origin_iso3, l.dest_iso3, co.lsci AS co, cd.lsci AS cd, t.trade_value
  FROM lanes l
  LEFT JOIN conn co ON co.iso3 = l.origin_iso3
  LEFT JOIN conn cd ON cd.iso3 = l.dest_iso3
  LEFT JOIN trade t ON t.origin_iso3 = l.origin_iso3 AND t.dest_iso3 = l.dest_iso3
)
SELECT lane_key, origin_iso3, dest_iso3,
  (CASE WHEN cmax > 0 THEN greatest(coalesce(co, cmean), 0) / cmax ELSE 0 END)
  * (CASE WHEN cmax > 0 THEN greatest(coalesce(cd, cmean), 0) / cmax ELSE 0 END)
  * (CASE WHEN tmax > 0 THEN greatest(coalesce(trade_value, 0), 0) / tmax ELSE 0 END) AS weight
FROM j, cstats, tstats
"""


# Reference SQL (DuckDB, source tables as views): lane weights from connectivity and trade.
LANE_WEIGHTS_SQL = _lane_weights_sql()
