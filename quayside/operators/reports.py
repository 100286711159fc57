"""Analytical reports: schedule reliability and port dwell with rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType

from quayside.functions import round_half_up
from quayside.operators.sizing import broadcast_if_small

RELIABILITY_COLUMNS = [
    "carrier_scac",
    "carrier_name",
    "origin_unlocode",
    "dest_unlocode",
    "lane_key",
    "legs",
    "avg_delay_hours",
    "on_time_pct",
]


def eta_reliability(
    legs: DataFrame,
    vessels: DataFrame,
    operators: DataFrame,
    carriers: DataFrame,
    on_time_low: float = 0.0,
    on_time_high: float = 24.0,
) -> DataFrame:
    """Per carrier and lane: legs, mean delay against the proforma, on-time share.

    Legs need a schedule delta and positive transit hours, a current vessel
    version, an operator and a current carrier version. A leg is on time when
    ``on_time_low <= delta <= on_time_high``.
    """
    current_vessels = vessels.where("is_current").select(F.col("imo").alias("vessel_imo"))
    current_carriers = broadcast_if_small(
        carriers.where("is_current").select(F.col("scac").alias("carrier_scac"), "carrier_name")
    )
    scored = (
        legs.where(F.col("schedule_delta").isNotNull() & (F.col("transit_hours") > 0))
        .select("vessel_imo", "origin_unlocode", "dest_unlocode", "schedule_delta")
        .join(current_vessels, "vessel_imo")
        .join(operators.select("vessel_imo", "carrier_scac"), "vessel_imo")
        .join(current_carriers, "carrier_scac")
    )
    on_time = F.col("schedule_delta").between(on_time_low, on_time_high)
    return (
        scored.groupBy("carrier_scac", "carrier_name", "origin_unlocode", "dest_unlocode")
        .agg(
            F.count("*").alias("legs"),
            F.avg("schedule_delta").alias("_avg"),
            F.count_if(on_time).alias("_on_time"),
        )
        .select(
            "carrier_scac",
            "carrier_name",
            "origin_unlocode",
            "dest_unlocode",
            F.concat_ws("__", "origin_unlocode", "dest_unlocode").alias("lane_key"),
            "legs",
            round_half_up(F.col("_avg"), 2).alias("avg_delay_hours"),
            round_half_up(F.lit(100.0) * F.col("_on_time") / F.col("legs"), 1).alias("on_time_pct"),
        )
    )


def reliability_rollup(reliability: DataFrame) -> DataFrame:
    """Regroup reliability rows by carrier, lane, origin and destination at once.

    Each row is expanded to its four (dim, value) pairs and grouped once, so
    all four rollups share one scan and one shuffle. Means are leg-weighted,
    or plain when the legs total 0.
    """
    dims = F.array(
        F.struct(F.lit("carrier").alias("dim"), F.col("carrier_scac").alias("group_value")),
        F.struct(F.lit("lane").alias("dim"), F.col("lane_key").alias("group_value")),
        F.struct(F.lit("origin").alias("dim"), F.col("origin_unlocode").alias("group_value")),
        F.struct(F.lit("dest").alias("dim"), F.col("dest_unlocode").alias("group_value")),
    )
    exploded = reliability.select(F.explode(dims).alias("d"), "legs", "avg_delay_hours", "on_time_pct")
    total = F.sum("legs")

    def weighted(c: str) -> F.Column:
        return F.when(total > 0, F.sum(F.col(c) * F.col("legs")) / total).otherwise(F.avg(c))

    return exploded.groupBy("d.dim", "d.group_value").agg(
        total.alias("legs"),
        round_half_up(weighted("avg_delay_hours"), 2).alias("avg_delay_hours"),
        round_half_up(weighted("on_time_pct"), 2).alias("on_time_pct"),
    )


def least_reliable(reliability: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` worst carrier-lane pairs: on-time ascending, then delay descending."""
    order = [
        F.col("on_time_pct").asc(),
        F.col("avg_delay_hours").desc(),
        F.col("carrier_scac").asc(),
        F.col("lane_key").asc(),
    ]
    top = reliability.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "carrier_scac",
        "lane_key",
        "legs",
        "avg_delay_hours",
        "on_time_pct",
    )


def _as_text(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (IntegerType, LongType, ShortType)):
        return c.cast("string")
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.format_string("%.2f", c)
    return c.cast("string")


def search_rows(df: DataFrame, term: str = "lines") -> DataFrame:
    """Rows where ``term`` is a case-insensitive substring of any column's text.

    Integers are written as such and other numbers with exactly two decimals.
    An empty term matches every row.
    """
    if term == "":
        return df
    needle = F.lit(term.lower())
    texts = [F.coalesce(F.lower(_as_text(df, c)), F.lit("")) for c in df.columns]
    hit = F.exists(F.array(*texts), lambda t: F.contains(t, needle))
    return df.where(hit)


def dwell_trend(calls: DataFrame, fences: DataFrame) -> DataFrame:
    """Per port and arrival day: calls, mean and maximum turnaround hours (2 dp)."""
    known = broadcast_if_small(fences.select("unlocode").distinct())
    turnaround = F.timestamp_diff("SECOND", F.col("arrival_ts"), F.col("departure_ts")) / F.lit(3600.0)
    return (
        calls.join(known, "unlocode", "left_semi")
        .where(F.col("departure_ts") >= F.col("arrival_ts"))
        .select("unlocode", F.to_date("arrival_ts").alias("call_date"), turnaround.alias("_h"))
        .groupBy("unlocode", "call_date")
        .agg(
            F.count("*").alias("calls"),
            round_half_up(F.avg("_h"), 2).alias("avg_turnaround_hours"),
            round_half_up(F.max("_h"), 2).alias("max_turnaround_hours"),
        )
    )


def port_dwell_summary(trend: DataFrame) -> DataFrame:
    """Per port: days with calls, calls, plain mean of daily means, and the peak."""
    return trend.groupBy("unlocode").agg(
        F.count("*").alias("days"),
        F.sum("calls").alias("calls"),
        round_half_up(F.avg("avg_turnaround_hours"), 2).alias("mean_daily_avg_hours"),
        F.max("max_turnaround_hours").alias("peak_hours"),
    )


def port_series(trend: DataFrame, unlocode: str | None = None) -> DataFrame:
    """One port's daily dwell series in date order; default the busiest port."""
    if unlocode is not None:
        chosen = trend.where(F.col("unlocode") == unlocode)
    else:
        busiest = (
            trend.groupBy("unlocode")
            .agg(F.sum("calls").alias("_calls"))
            .orderBy(F.col("_calls").desc(), F.col("unlocode").asc())
            .limit(1)
            .select("unlocode")
        )
        chosen = trend.join(F.broadcast(busiest), "unlocode", "left_semi")
    return chosen.select(
        "unlocode", "call_date", "calls", "avg_turnaround_hours", "max_turnaround_hours"
    ).orderBy("call_date")


# Spreads below this many hours count as no variation.
NO_SPREAD_HOURS = 1e-6


def _spread(c: str) -> Column:
    return F.max(c) - F.min(c)


def delay_drivers(legs: DataFrame, operators: DataFrame) -> DataFrame:
    """Share of the variation in schedule delay that goes with each driver.

    Per driver, legs are grouped by its value; ``explained_pct`` is the
    variation between group means over all variation. ``operators`` holds the
    periods in which carriers operated hulls; legs outside of any period are
    left out for the carrier only. Each leg is counted into its groups before
    anything is shuffled, so a lane or hull with very many legs is no burden.
    """
    timed = legs.where((F.col("transit_hours") > 0) & F.col("schedule_delta").isNotNull())
    periods = operators.select("imo", "carrier_scac", "effective_from", "effective_to")
    operated = timed.join(
        periods,
        (F.col("vessel_imo") == F.col("imo")) & (F.col("effective_from") <= F.col("dt")) & (F.col("dt") < F.col("effective_to")),
        "left",
    )
    drivers = {
        "carrier": F.col("carrier_scac"),
        "vessel": F.col("vessel_imo"),
        "lane": F.concat_ws("__", "origin_unlocode", "dest_unlocode"),
        "origin": F.col("origin_unlocode"),
        "destination": F.col("dest_unlocode"),
        "weekday": F.dayofweek("dt").cast("string"),
    }
    groups = (
        operated.select(
            F.col("schedule_delta").alias("_delay"),
            F.inline(F.array(*[F.struct(F.lit(d).alias("driver"), v.alias("_group")) for d, v in drivers.items()])),
        )
        .where(F.col("_group").isNotNull())
        .groupBy("driver", "_group")
        .agg(
            F.count("*").alias("_n"),
            F.avg("_delay").alias("_mean"),
            F.var_pop("_delay").alias("_var"),
            F.min("_delay").alias("_low"),
            F.max("_delay").alias("_high"),
        )
    )
    overall = groups.groupBy("driver").agg((F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("_overall"))
    between = F.sum(F.col("_n") * F.pow(F.col("_mean") - F.col("_overall"), F.lit(2.0)))
    within = F.sum(F.col("_n") * F.col("_var"))
    # One row per driver: six rows.
    shares = groups.join(F.broadcast(overall), "driver").groupBy("driver").agg(
        F.sum("_n").alias("legs"),
        F.count("*").alias("groups"),
        F.when(F.max("_high") - F.min("_low") >= NO_SPREAD_HOURS, 100.0 * between / (between + within)).alias("explained_pct"),
    )
    names = legs.sparkSession.createDataFrame([(d,) for d in drivers], "driver string")
    return names.join(shares, "driver", "left").select(
        "driver", F.coalesce("legs", F.lit(0)).alias("legs"), F.coalesce("groups", F.lit(0)).alias("groups"), "explained_pct"
    )


def congestion_ripple(calls: DataFrame) -> DataFrame:
    """Per port: whether long stays there go with long stays at the vessels' next ports.

    A call's excess is its turnaround less the mean turnaround at its port.
    ``ripple`` is the correlation of the excess at both ends of the legs that
    leave the port.
    """
    turnaround = F.timestamp_diff("SECOND", F.col("arrival_ts"), F.col("departure_ts")) / F.lit(3600.0)
    timed = calls.select("vessel_imo", "unlocode", "arrival_ts", turnaround.alias("_h"))
    usual = broadcast_if_small(timed.groupBy("unlocode").agg(F.avg("_h").alias("_usual")))
    excess = timed.join(usual, "unlocode").withColumn("_excess", F.col("_h") - F.col("_usual"))
    voyage = Window.partitionBy("vessel_imo").orderBy("arrival_ts")
    legs = excess.select(
        "unlocode", "_excess", F.lead("unlocode").over(voyage).alias("_next"), F.lead("_excess").over(voyage).alias("_next_excess")
    ).where(F.col("_next") != F.col("unlocode"))
    varied = (F.count("*") >= 3) & (_spread("_excess") >= NO_SPREAD_HOURS) & (_spread("_next_excess") >= NO_SPREAD_HOURS)
    return legs.groupBy("unlocode").agg(
        F.count("*").alias("legs"),
        F.count_distinct("_next").alias("next_ports"),
        F.when(varied, F.corr("_excess", "_next_excess")).alias("ripple"),
    )
