"""Which hull a radio id belonged to at each time.

Radio ids pass from one hull to another, and reports name their hull rarely
and not always rightly. Each day with named reports gets one hull, so that few
reports contradict their day and the hull changes seldom. A radio id's days
are solved backwards: for each hull a day might have, the least cost from that
day to the last. Reading the costs forwards then gives the cheapest sequence.
Only daily counts take part, never the reports themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.dimensions import OPEN_END
from quayside.operators.positions import rekey_fixes, valid_identity_messages

# Cost of a report that names another hull than its day's, measured against one change of hull, which costs as much as
# the radio id has named reports. So a change pays if it explains more than a tenth of them.
MISNAMED_COST = 10

# For each day, the least cost from it to the last day, given the day's hull (in the order of ``hulls``).
_COSTS = f"""
aggregate(reverse(days), cast(array() AS array<array<bigint>>), (later, d) -> array_prepend(later,
  transform(hulls, (hull, i) -> {MISNAMED_COST}L * (d.total - coalesce(try_element_at(d.named, hull), 0L))
    + coalesce(least(get(get(later, 0), i), array_min(get(later, 0)) + total), 0L))))
"""
# The first of the cheapest hulls day by day: ``hulls`` is sorted, so ties go to the smaller one.
_CHOICE = """
aggregate(costs, cast(array() AS array<int>), (chosen, cost) -> array_append(chosen,
  transform(array(transform(cost, (c, i) -> c + if(i = coalesce(get(chosen, size(chosen) - 1), i), 0L, total))),
    c -> cast(array_position(c, array_min(c)) - 1 AS int))[0]))
"""


def identity_periods(positions: DataFrame) -> DataFrame:
    """Unbroken periods of one hull per radio id: ``mmsi, imo, effective_from, effective_to, named_reports``.

    ``effective_to`` is exclusive, 9999-12-31 for the last period;
    ``named_reports`` counts the reports of the period that name its hull. Only
    distinct, timed reports with a real radio id and a valid hull id count.
    """
    daily = (
        valid_identity_messages(positions)
        .groupBy("mmsi", F.to_date("base_date_time").alias("day"), "imo")
        .agg(F.count("*").alias("n"))
        .groupBy("mmsi", "day")
        .agg(F.map_from_entries(F.collect_list(F.struct("imo", "n"))).alias("named"), F.sum("n").alias("total"))
    )
    tracks = (
        daily.groupBy("mmsi")
        .agg(
            # Structs with maps can't be sorted, but the days that lead to them can.
            F.map_from_entries(F.collect_list(F.struct("day", F.struct("day", "total", "named")))).alias("by_day"),
            F.sum("total").alias("total"),
        )
        .withColumn("days", F.transform(F.array_sort(F.map_keys("by_day")), lambda day: F.col("by_day")[day]))
        .withColumn("hulls", F.expr("array_sort(array_distinct(flatten(transform(days, d -> map_keys(d.named)))))"))
        .withColumn("costs", F.expr(_COSTS))
        .withColumn("choice", F.expr(_CHOICE))
    )
    by_time = Window.partitionBy("mmsi").orderBy("day")
    chosen = tracks.select("mmsi", "hulls", "choice", F.posexplode("days").alias("at", "d")).select(
        "mmsi", F.col("d.day").alias("day"), F.expr("hulls[choice[at]]").alias("imo"), F.col("d.named").alias("named")
    )
    return (
        chosen.withColumn("starts", F.when(F.lag("imo").over(by_time) == F.col("imo"), 0).otherwise(1))
        .withColumn("period", F.sum("starts").over(by_time))
        .groupBy("mmsi", "period", "imo")
        .agg(
            F.min("day").alias("effective_from"),
            F.sum(F.coalesce(F.try_element_at("named", "imo"), F.lit(0))).alias("named_reports"),
        )
        .withColumn("next", F.lead("effective_from").over(Window.partitionBy("mmsi").orderBy("period")))
        .select("mmsi", "imo", "effective_from", F.coalesce("next", F.lit(OPEN_END)).alias("effective_to"), "named_reports")
    )


def fixes_by_period(positions: DataFrame, periods: DataFrame) -> DataFrame:
    """The messages of :func:`rekey_fixes`, each with the hull of its own day and the day since which it was that hull.

    A radio id's few periods travel as one list to each of its reports, so this
    join as of a date multiplies no rows. Reports before the first period belong to it.
    """
    lists = periods.groupBy("mmsi").agg(F.array_sort(F.collect_list(F.struct("effective_from", "imo"))).alias("imo"))
    begun = F.filter("vessel_imo", lambda period: period["effective_from"] <= F.to_date("base_date_time"))
    return (
        rekey_fixes(positions, lists)
        .withColumn("period", F.coalesce(F.array_max(begun), F.col("vessel_imo")[0]))
        .withColumn("vessel_imo", F.col("period.imo"))
        .withColumn("hull_since", F.col("period.effective_from"))
        .drop("period")
    )


def with_report_counts(periods: DataFrame, fixes: DataFrame) -> DataFrame:
    """``periods`` with ``reports``, the number of messages of ``fixes`` in each."""
    counts = fixes.groupBy("mmsi", F.col("hull_since").alias("effective_from")).agg(F.count("*").alias("reports"))
    return periods.join(counts, ["mmsi", "effective_from"], "left").select(*periods.columns, F.coalesce("reports", F.lit(0)).alias("reports"))
