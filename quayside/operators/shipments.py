"""Shipment facts and observed operations: bookings, container events, operator periods, port crowding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import clean_code, clean_imo, imo_is_valid, round_half_up
from quayside.operators.dimensions import OPEN_END
from quayside.operators.network import OPEN_SCENARIO, lane_chokepoints
from quayside.operators.sizing import broadcast_if_small

# Stages that take place at the destination port; all others happen at the origin.
DESTINATION_STAGES = ("vessel_arrived", "gate_out_dest")


def _trim(c: str) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fact_booking(bookings: DataFrame, carriers: DataFrame) -> DataFrame:
    """Booking fact from cleaned bookings, with the carrier's name on the booking date.

    ``carriers`` is the versioned carrier dimension. A booking whose carrier
    had no version on that day keeps a null name.
    """
    names = broadcast_if_small(
        carriers.select(F.col("scac").alias("carrier_scac"), "carrier_name", "effective_from", "effective_to")
    )
    chapter = _trim("commodity_hs2")
    booked = bookings.select(
        "booking_id",
        F.upper(_trim("carrier_scac")).alias("carrier_scac"),
        F.concat_ws("__", clean_code("origin_unlocode"), clean_code("dest_unlocode")).alias("lane_key"),
        F.when(chapter.rlike("^[0-9]$"), F.concat(F.lit("0"), chapter)).otherwise(chapter).alias("commodity_hs2"),
        F.col("teu").alias("booked_teu"),
        "dt",
        "provenance",
    )
    valid = (F.col("effective_from") <= F.col("dt")) & (F.col("dt") < F.col("effective_to"))
    return booked.alias("b").join(
        names.alias("c"), (F.col("b.carrier_scac") == F.col("c.carrier_scac")) & valid, "left"
    ).select(
        "booking_id", "b.carrier_scac", "carrier_name", "lane_key", "commodity_hs2", "booked_teu", "dt", "provenance"
    )


def fact_container_event(events: DataFrame) -> DataFrame:
    """Container-event fact from cleaned events: port, place in the booking, hours since the event before."""
    in_booking = Window.partitionBy("booking_id").orderBy("event_ts", "event_id")
    port = F.when(F.col("event_stage").isin(*DESTINATION_STAGES), F.col("dest_unlocode")).otherwise(F.col("origin_unlocode"))
    return events.select(
        "event_id",
        "booking_id",
        clean_code(port).alias("unlocode"),
        "event_stage",
        "event_ts",
        F.row_number().over(in_booking).cast("long").alias("event_sequence"),
        (F.timestamp_diff("SECOND", F.lag("event_ts").over(in_booking), F.col("event_ts")) / F.lit(3600.0)).alias(
            "hours_since_prior_event"
        ),
        "dt",
        "provenance",
    )


def clean_operator_notices(notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable operator notices, and the rejected ones with a reason."""
    cleaned = notices.select(
        "notice_no", clean_imo(F.col("imo")).alias("imo"), F.upper(_trim("carrier_scac")).alias("carrier_scac"), "reported_on"
    )
    reason = (
        F.when(~imo_is_valid(F.col("imo")), F.lit("invalid_imo"))
        .when(F.coalesce(F.col("carrier_scac"), F.lit("")) == "", F.lit("no_carrier"))
        .when(F.col("reported_on").isNull(), F.lit("no_date"))
    )
    marked = cleaned.withColumn("reason", reason)
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def observed_operators(notices: DataFrame) -> DataFrame:
    """Periods in which one carrier operated a hull, from usable notices.

    The last notice received for a day counts. Notices in a row that name the
    same carrier are one period; a return to an earlier carrier opens another.
    """
    by_day = Window.partitionBy("imo").orderBy("reported_on")
    by_period = Window.partitionBy("imo").orderBy("effective_from")
    daily = notices.groupBy("imo", "reported_on").agg(F.max_by("carrier_scac", "notice_no").alias("carrier_scac"))
    opened = (
        daily.withColumn("_before", F.lag("carrier_scac").over(by_day))
        .where(~F.col("carrier_scac").eqNullSafe(F.col("_before")))
        .select("imo", "carrier_scac", F.col("reported_on").alias("effective_from"))
        .withColumn("_next", F.lead("effective_from").over(by_period))
    )
    return opened.select(
        "imo",
        "carrier_scac",
        "effective_from",
        F.coalesce("_next", F.lit(OPEN_END)).alias("effective_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def port_occupancy(calls: DataFrame, fences: DataFrame) -> DataFrame:
    """Per port and day: most vessels in port at one moment, and vessel hours.

    A call counts on each day it touches, from its arrival up to, but without,
    its departure, so a vessel leaving as another arrives doesn't overlap it.
    """
    known = broadcast_if_small(fences.select("unlocode").distinct())
    last_day = F.to_date(F.col("departure_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    midnight = F.col("day").cast("timestamp_ntz")
    present = (
        calls.join(known, "unlocode", "left_semi")
        .where(F.col("departure_ts") > F.col("arrival_ts"))
        .withColumn("day", F.explode(F.sequence(F.to_date("arrival_ts"), last_day)))
        .select(
            "unlocode",
            "day",
            F.greatest(F.col("arrival_ts"), midnight).alias("since"),
            F.least(F.col("departure_ts"), midnight + F.expr("INTERVAL 1 DAY")).alias("until"),
        )
    )
    seconds = F.timestamp_diff("SECOND", F.col("since"), F.col("until"))
    # Arrivals and departures of one moment are summed first, so they cancel out.
    changes = (
        present.select(
            "unlocode",
            "day",
            F.inline(
                F.array(
                    F.struct(F.col("since").alias("moment"), F.lit(1).alias("change"), seconds.alias("seconds")),
                    F.struct(F.col("until").alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("seconds")),
                )
            ),
        )
        .groupBy("unlocode", "day", "moment")
        .agg(F.sum("change").alias("change"), F.sum("seconds").alias("seconds"))
    )
    so_far = Window.partitionBy("unlocode", "day").orderBy("moment")
    return (
        changes.withColumn("_in_port", F.sum("change").over(so_far))
        .groupBy("unlocode", "day")
        .agg(F.max("_in_port").alias("peak_vessels"), (F.sum("seconds") / F.lit(3600.0)).alias("vessel_hours"))
    )


def observed_route_weights(edges: DataFrame, legs: DataFrame, dest_delays: DataFrame) -> DataFrame:
    """Route edges weighted by the voyages seen on them; edges without any keep their estimates.

    ``dest_delays`` has ``lane_key, expected_delay``. Legs that took no time
    or less are left out.
    """
    seen = (
        legs.where(F.col("transit_hours") > 0)
        .groupBy(F.col("origin_unlocode").alias("src"), F.col("dest_unlocode").alias("dst"))
        .agg(F.count("*").alias("_legs"), F.avg("transit_hours").alias("_hours"), F.avg("distance_nm").alias("_nm"))
    )
    observed = F.col("_legs").isNotNull()
    return (
        edges.select("lane_key", "src", "dst", "transit_time_hours", "distance_nm")
        .join(seen, ["src", "dst"], "left")
        .join(dest_delays, "lane_key", "left")
        .select(
            "lane_key",
            "src",
            "dst",
            F.coalesce("_legs", F.lit(0)).cast("long").alias("observed_legs"),
            F.when(observed, F.col("_hours")).otherwise(F.col("transit_time_hours")).alias("transit_time_hours"),
            F.when(observed, F.col("_nm")).otherwise(F.col("distance_nm")).alias("distance_nm"),
            "expected_delay",
            F.when(observed, F.lit("real")).otherwise(F.lit("estimated")).alias("weight_provenance"),
        )
    )


def shipment_lanes(bookings: DataFrame, fences: DataFrame, countries: DataFrame) -> DataFrame:
    """Shipments and TEU per pair of known ports, with the region of each end."""
    regions = F.broadcast(countries.select(F.col("iso2").alias("country_iso2"), "region"))
    ends = broadcast_if_small(fences.join(regions, "country_iso2", "left").select("unlocode", "region"))
    origins = ends.select(F.col("unlocode").alias("origin_unlocode"), F.col("region").alias("o_region"))
    dests = ends.select(F.col("unlocode").alias("dest_unlocode"), F.col("region").alias("d_region"))
    return (
        bookings.groupBy(
            clean_code("origin_unlocode").alias("origin_unlocode"), clean_code("dest_unlocode").alias("dest_unlocode")
        )
        .agg(F.count("*").alias("shipments"), F.coalesce(F.sum("teu"), F.lit(0)).alias("teu"))
        .join(origins, "origin_unlocode")
        .join(dests, "dest_unlocode")
        .withColumn("lane_key", F.concat_ws("__", "origin_unlocode", "dest_unlocode"))
    )


def shipment_exposure(lanes: DataFrame, rules: DataFrame, chokepoints: DataFrame, reached: DataFrame) -> DataFrame:
    """Per chokepoint: shipments that pass it, and shipments left without any route when it closes.

    ``lanes`` comes from ``shipment_lanes``. ``reached`` has one row per
    scenario, origin and port reached from it (``closed, origin, vertex``).
    """
    keys = chokepoints.select("chokepoint_key").distinct()
    amounts = lanes.select("lane_key", "shipments", "teu")
    passing = (
        lane_chokepoints(lanes, rules, chokepoints)
        .join(amounts, "lane_key")
        .groupBy("chokepoint_key")
        .agg(F.sum("shipments").alias("_passing"), F.sum("teu").alias("_teu"))
    )
    ways = reached.select(
        F.col("closed").alias("chokepoint_key"), F.col("origin").alias("origin_unlocode"), F.col("vertex").alias("dest_unlocode")
    )
    pair = ["origin_unlocode", "dest_unlocode"]
    connected = lanes.join(ways.where(F.col("chokepoint_key") == OPEN_SCENARIO).select(*pair), pair, "left_semi")
    # Lanes are repeated once per chokepoint, a short fixed list.
    stranded = (
        connected.crossJoin(broadcast_if_small(keys))
        .join(ways, ["chokepoint_key", *pair], "left_anti")
        .groupBy("chokepoint_key")
        .agg(F.sum("shipments").alias("_stranded"), F.sum("teu").alias("_stranded_teu"))
    )
    total = lanes.agg(F.coalesce(F.sum("shipments"), F.lit(0)).alias("total_shipments"))

    def whole(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    # ``total`` is a single row.
    return (
        keys.join(passing, "chokepoint_key", "left")
        .join(stranded, "chokepoint_key", "left")
        .crossJoin(total)
        .select(
            "chokepoint_key",
            "total_shipments",
            whole("_passing").alias("shipments"),
            F.when(F.col("total_shipments") > 0, round_half_up(100.0 * whole("_passing") / F.col("total_shipments"), 1)).alias(
                "share_pct"
            ),
            whole("_teu").alias("teu"),
            whole("_stranded").alias("stranded_shipments"),
            whole("_stranded_teu").alias("stranded_teu"),
        )
    )
