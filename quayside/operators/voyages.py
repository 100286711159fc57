"""Port calls and voyage legs derived from fence-tagged position reports.

Port-call detection is a sequential state machine per vessel (exit
debounce, minimum dwell, re-entry merging). It is expressed here with window
functions: one pass reduces the fixes of each day to *segments*, segments are
joined across days to *stays* and stays to *chains*, and each chain with a long
enough stay is one call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import clean_code, haversine_nm
from quayside.operators.sizing import broadcast_if_small as _small
from quayside.sources.store import checkpoint


def _seconds_between(start: F.Column, end: F.Column) -> F.Column:
    return F.timestamp_diff("SECOND", start, end)


SECONDS_PER_DAY = 86_400
# Widest time chunk of a vessel's track for the chunked scans below.
DEFAULT_CHUNK_SECONDS = SECONDS_PER_DAY
# Rows one chunk should hold at most on average; busier tracks get narrower chunks.
DEFAULT_CHUNK_ROWS = 1_000_000
# Narrowest chunk: report times have minute resolution.
MIN_CHUNK_SECONDS = 60


def _epoch_seconds(ts: F.Column) -> F.Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def busy_track_widths(
    df: DataFrame, ts: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Chunk width in seconds (``vessel_imo, _width``) of each vessel with over ``chunk_rows`` rows.

    A busy vessel's chunks are narrowed (down to one minute) so that they
    average at most ``chunk_rows`` rows. A vessel holding a large share of all
    rows is then spread over many window partitions. The scans carry their
    state across chunk boundaries, so the width changes the partitioning
    only, never the result.
    """
    epoch = _epoch_seconds(F.col(ts))
    stats = df.groupBy("vessel_imo").agg(
        F.count("*").alias("_rows"), (F.max(epoch) - F.min(epoch)).alias("_span")
    )
    width = F.least(
        F.lit(chunk_seconds),
        F.greatest(
            F.lit(MIN_CHUNK_SECONDS),
            F.floor(F.lit(float(chunk_rows)) * (F.col("_span") + F.lit(MIN_CHUNK_SECONDS)) / F.col("_rows")),
        ),
    ).cast("long")
    return stats.where(F.col("_rows") > chunk_rows).select("vessel_imo", width.alias("_width"))


def with_track_chunks(df: DataFrame, ts: str, widths: DataFrame, chunk_seconds: int) -> DataFrame:
    """Add ``chunk``, the start (epoch second) of each row's time chunk within its vessel's track.

    Chunks begin anew at midnight, so none reaches over two days.
    ``widths`` lists busy vessels only. Each has over ``chunk_rows`` rows, so
    there are at most (all rows / ``chunk_rows``) of them: one for every
    million rows by default. That is safe to broadcast, and no row is shuffled
    on its vessel alone.
    """
    second = _epoch_seconds(F.col(ts))
    width = F.coalesce(F.col("_width"), F.lit(chunk_seconds))
    return (
        df.join(F.broadcast(widths), "vessel_imo", "left")
        .withColumn("chunk", (second - F.pmod(F.pmod(second, F.lit(SECONDS_PER_DAY)), width)).cast("long"))
        .drop("_width")
    )


def track_segments(
    tagged: DataFrame,
    debounce: int = 2,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    widths: DataFrame | None = None,
) -> DataFrame:
    """Fence-tagged fixes reduced to the stays within each (vessel, time chunk).

    One shuffle and one sort of the fixes, in order of (time, msg_id). A segment
    starts at an inside fix whose fence differs from that of the previous inside
    fix, or that comes more than ``debounce`` fixes after it. It also counts the
    outside fixes that follow. Those before a chunk's first inside fix form a
    segment without a fence.

    Segments are all that ``stays_from_segments`` needs, and a chunk's segments
    depend on its own fixes only. They can be stored, and replaced day by day.
    Output: ``vessel_imo, chunk, first, unlocode, arrival_ts, departure_ts,
    fixes, after``; ``first`` is the number in the chunk of the segment's first
    inside fix, ``after`` the number of fixes since its last one.
    """
    fixes = tagged.select("vessel_imo", "base_date_time", "msg_id", "unlocode")
    if widths is None:
        widths = busy_track_widths(fixes, "base_date_time", chunk_seconds, chunk_rows)
    order = Window.partitionBy("vessel_imo", "chunk").orderBy("base_date_time", "msg_id")
    inside = F.col("unlocode").isNotNull()
    previous = F.last(F.when(inside, F.struct("_n", "unlocode")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = inside & (
        F.col("_previous").isNull()
        | (F.col("_previous.unlocode") != F.col("unlocode"))
        | (F.col("_n") - F.col("_previous._n") > debounce)
    )
    return (
        with_track_chunks(fixes, "base_date_time", widths, chunk_seconds)
        .withColumn("_n", F.row_number().over(order).cast("long"))
        .withColumn("_previous", previous)
        .withColumn(
            "first",
            F.max(F.when(starts, F.col("_n"))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .groupBy("vessel_imo", "chunk", "first")
        .agg(
            F.max("unlocode").alias("unlocode"),
            F.min(F.when(inside, F.col("base_date_time"))).alias("arrival_ts"),
            F.max(F.when(inside, F.col("base_date_time"))).alias("departure_ts"),
            F.count("*").alias("fixes"),
            (F.max("_n") - F.coalesce(F.max(F.when(inside, F.col("_n"))), F.lit(0))).alias("after"),
        )
    )


def stays_from_segments(segments: DataFrame, debounce: int = 2) -> DataFrame:
    """Maximal runs of inside fixes in one fence, per vessel, from ``track_segments``.

    Only the first stay of a chunk can go on from an earlier chunk. Whether it
    does is settled in a table with one row per (vessel, chunk).
    Output: ``vessel_imo, chunk, stay, unlocode, arrival_ts, departure_ts,
    in_port``. ``stay`` is the number of the stay's first fix on the vessel's
    track. ``in_port`` marks a stay that a next fix could still lengthen.
    """
    key = ["vessel_imo", "chunk"]
    track = Window.partitionBy("vessel_imo").orderBy("chunk")
    before = track.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("vessel_imo")
    chunks = (
        segments.groupBy(*key)
        .agg(
            F.sum("fixes").alias("_fixes"),
            F.min_by(F.struct("first", "unlocode"), "first").alias("_head"),
            F.max_by(F.struct("first", "unlocode", "after"), "first").alias("_tail"),
        )
        .withColumn("_offset", F.coalesce(F.sum("_fixes").over(before), F.lit(0)))
        .withColumn(
            "_last",
            F.when(
                F.col("_tail").isNotNull(),
                F.struct(
                    (F.col("_offset") + F.col("_fixes") - F.col("_tail.after")).alias("n"),
                    F.col("_tail.unlocode").alias("unlocode"),
                ),
            ),
        )
        .withColumn("_carried", F.last("_last", ignorenulls=True).over(before))
        .withColumn(
            "_goes_on",
            F.coalesce(
                (F.col("_carried.unlocode") == F.col("_head.unlocode"))
                & (F.col("_offset") + F.col("_head.first") - F.col("_carried.n") <= debounce),
                F.lit(False),
            ),
        )
        .withColumn(
            "_own_start",
            F.when(~F.col("_goes_on") | (F.col("_tail.first") > F.col("_head.first")), F.col("_offset") + F.col("_tail.first")),
        )
        .withColumn("_carried_start", F.last("_own_start", ignorenulls=True).over(before))
        .withColumn("_final", F.max("_last.n").over(whole))
        .withColumn(
            "_open", (F.col("_last.n") == F.col("_final")) & (F.sum("_fixes").over(whole) - F.col("_final") < debounce)
        )
    )
    return (
        segments.where(F.col("unlocode").isNotNull())
        .join(chunks, key)
        .withColumn(
            "stay",
            F.when(F.col("_goes_on") & (F.col("first") == F.col("_head.first")), F.col("_carried_start")).otherwise(
                F.col("_offset") + F.col("first")
            ),
        )
        .groupBy("vessel_imo", "stay")
        .agg(
            F.min("chunk").alias("chunk"),
            F.max("unlocode").alias("unlocode"),
            F.min("arrival_ts").alias("arrival_ts"),
            F.max("departure_ts").alias("departure_ts"),
            F.bool_or(F.col("_open") & (F.col("first") == F.col("_tail.first"))).alias("in_port"),
        )
    )


def chain_stays(stays: DataFrame, min_dwell_hours: float = 1.0, reentry_gap_hours: float = 12.0) -> DataFrame:
    """Merge stays into calls.

    Consecutive stays in the same fence whose gap is at most
    ``reentry_gap_hours`` form a chain; short stays take part. A chain with a
    stay of at least ``min_dwell_hours`` is one call, arriving with its first
    such stay and departing with its last stay. It is ``in_port`` while its
    last stay is.

    The scan is segmented by the chunk in which a stay begins: the previous stay
    and the last chain start are carried across chunk boundaries through a small
    per-chunk table, so a vessel with very many stays is not scanned by one task.
    """
    key = ["vessel_imo", "chunk"]
    local = Window.partitionBy(*key).orderBy("stay")
    last_of_chunk = stays.groupBy(*key).agg(F.max_by(F.struct("departure_ts", "unlocode"), "stay").alias("_last"))
    previous_chunk = Window.partitionBy("vessel_imo").orderBy("chunk")
    carry = last_of_chunk.select(*key, F.lag("_last").over(previous_chunk).alias("_carry"))
    with_prev = stays.select(
        "*",
        F.lag("departure_ts").over(local).alias("_ld"),
        F.lag("unlocode").over(local).alias("_lf"),
        F.row_number().over(local).alias("_pos"),
    ).join(carry, key)
    prev_dep = F.when(F.col("_pos") > 1, F.col("_ld")).otherwise(F.col("_carry.departure_ts"))
    prev_fence = F.when(F.col("_pos") > 1, F.col("_lf")).otherwise(F.col("_carry.unlocode"))
    gap_ok = _seconds_between(prev_dep, F.col("arrival_ts")) <= F.lit(reentry_gap_hours * 3600)
    starts = with_prev.withColumn(
        "_chain_start",
        F.when(prev_dep.isNull() | (prev_fence != F.col("unlocode")) | ~gap_ok, F.col("stay")),
    )
    run = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_chain = starts.withColumn("_local_chain", F.max("_chain_start").over(run))
    before = previous_chunk.rowsBetween(Window.unboundedPreceding, -1)
    last_start = local_chain.groupBy(*key).agg(F.max("_chain_start").alias("_last_start"))
    carry_start = last_start.select(*key, F.max("_last_start").over(before).alias("_carry_start"))
    chained = local_chain.join(carry_start, key).withColumn(
        "chain", F.coalesce(F.col("_local_chain"), F.col("_carry_start"))
    )
    long_enough = _seconds_between(F.col("arrival_ts"), F.col("departure_ts")) >= F.lit(
        min_dwell_hours * 3600
    )
    return (
        chained.groupBy("vessel_imo", "chain")
        .agg(
            F.max("unlocode").alias("unlocode"),
            F.min(F.when(long_enough, F.col("arrival_ts"))).alias("arrival_ts"),
            F.max("departure_ts").alias("departure_ts"),
            F.bool_or("in_port").alias("in_port"),
        )
        .where(F.col("arrival_ts").isNotNull())
        .select("vessel_imo", "unlocode", "arrival_ts", "departure_ts", "in_port")
    )


def calls_from_segments(
    segments: DataFrame, debounce: int = 2, min_dwell_hours: float = 1.0, reentry_gap_hours: float = 12.0
) -> DataFrame:
    """Port calls, with whether the vessel is still ``in_port``, from ``track_segments``."""
    return chain_stays(stays_from_segments(segments, debounce), min_dwell_hours, reentry_gap_hours)


def detect_port_calls(
    tagged: DataFrame,
    debounce: int = 2,
    min_dwell_hours: float = 1.0,
    reentry_gap_hours: float = 12.0,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    widths: DataFrame | None = None,
) -> DataFrame:
    """Port calls from fence-tagged fixes (``vessel_imo, base_date_time, msg_id, unlocode``).

    The fixes are read once; their segments are stored, as several steps read them.
    """
    segments = checkpoint(track_segments(tagged, debounce, chunk_seconds, chunk_rows, widths))
    return calls_from_segments(segments, debounce, min_dwell_hours, reentry_gap_hours).drop("in_port")


def fact_port_call(calls: DataFrame, fences: DataFrame) -> DataFrame:
    """Calls with their port centre, arrival date and provenance; an unknown port fails."""
    centres = _small(fences.select("unlocode", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.lit(True).alias("_known")))
    joined = calls.join(centres, "unlocode", "left")
    checked = F.when(
        F.col("_known").isNull(),
        F.raise_error(F.concat(F.lit("port call at unknown port "), F.col("unlocode"))),
    )
    return joined.select(
        "vessel_imo",
        "unlocode",
        "arrival_ts",
        "departure_ts",
        F.coalesce(checked.cast("double"), F.col("_lat")).alias("lat"),
        F.col("_lon").alias("lon"),
        F.to_date("arrival_ts").alias("dt"),
        F.lit("real").alias("provenance"),
    )


def lane_proforma(schedules: DataFrame) -> DataFrame:
    """Published transit days per directed lane; the greatest record_no wins."""
    lanes = schedules.withColumn("origin_unlocode", clean_code("origin_unlocode")).withColumn(
        "dest_unlocode", clean_code("dest_unlocode")
    )
    return (
        lanes.groupBy("origin_unlocode", "dest_unlocode")
        .agg(
            F.max_by(
                F.struct("transit_days", "service_frequency", "provenance", "carrier_scac"),
                F.col("record_no"),
            ).alias("w")
        )
        .select(
            F.concat_ws("__", "origin_unlocode", "dest_unlocode").alias("lane_key"),
            "origin_unlocode",
            "dest_unlocode",
            "w.transit_days",
            "w.service_frequency",
            "w.provenance",
        )
    )


def lane_distances(lanes: DataFrame, fences: DataFrame) -> DataFrame:
    """Great-circle distance between the centres of each lane's ports; null if one is missing."""
    c = _small(fences.select("unlocode", "lat", "lon"))
    o = c.select(F.col("unlocode").alias("origin_unlocode"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    d = c.select(F.col("unlocode").alias("dest_unlocode"), F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"))
    return (
        lanes.join(o, "origin_unlocode", "left")
        .join(d, "dest_unlocode", "left")
        .select(
            "lane_key",
            "origin_unlocode",
            "dest_unlocode",
            haversine_nm(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon")).alias("distance_nm"),
        )
    )


def voyage_legs(calls: DataFrame, fences: DataFrame, proforma: DataFrame) -> DataFrame:
    """Consecutive calls of a vessel at different ports, with hours, distance and delay.

    Each call is paired with the vessel's next call by arrival, then pairs at
    the same port are dropped. ``transit_hours`` runs from departure to the
    next arrival and may be negative; ``schedule_delta`` compares it with the
    lane's published days.
    """
    w = Window.partitionBy("vessel_imo").orderBy("arrival_ts")
    paired = calls.select(
        "vessel_imo",
        F.col("unlocode").alias("origin_unlocode"),
        "departure_ts",
        F.lead("unlocode").over(w).alias("dest_unlocode"),
        F.lead("arrival_ts").over(w).alias("next_arrival_ts"),
    ).where(F.col("dest_unlocode").isNotNull() & (F.col("dest_unlocode") != F.col("origin_unlocode")))
    c = _small(fences.select("unlocode", "lat", "lon"))
    o = c.select(F.col("unlocode").alias("origin_unlocode"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    d = c.select(F.col("unlocode").alias("dest_unlocode"), F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"))
    days = _small(proforma.select("origin_unlocode", "dest_unlocode", "transit_days"))
    transit = _seconds_between(F.col("departure_ts"), F.col("next_arrival_ts")) / F.lit(3600.0)
    return (
        paired.join(o, "origin_unlocode", "left")
        .join(d, "dest_unlocode", "left")
        .join(days, ["origin_unlocode", "dest_unlocode"], "left")
        .withColumn("transit_hours", transit)
        .select(
            "vessel_imo",
            "origin_unlocode",
            "dest_unlocode",
            "departure_ts",
            "transit_hours",
            haversine_nm(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon")).alias("distance_nm"),
            (F.col("transit_hours") - F.lit(24.0) * F.col("transit_days")).alias("schedule_delta"),
            F.to_date("departure_ts").alias("dt"),
            F.lit("real").alias("provenance"),
        )
    )


# Reference SQL (DuckDB, source tables as views).
LANE_PROFORMA_ROWS_SQL = """
SELECT o || '__' || d AS lane_key, o AS origin_unlocode, d AS dest_unlocode,
       transit_days, service_frequency, provenance
FROM (
  SELECT regexp_replace(origin_unlocode, '\\s', '', 'g') AS o, regexp_replace(dest_unlocode, '\\s', '', 'g') AS d,
         transit_days, service_frequency, provenance,
         row_number() OVER (PARTITION BY regexp_replace(origin_unlocode, '\\s', '', 'g'),
                                         regexp_replace(dest_unlocode, '\\s', '', 'g')
                            ORDER BY record_no DESC) AS rn
  FROM schedules
) WHERE rn = 1
"""

LANE_PROFORMA_SQL = f"""
SELECT lane_key, origin_unlocode, dest_unlocode, transit_days, service_frequency FROM ({LANE_PROFORMA_ROWS_SQL})
"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"CASE WHEN {a} IS NOT NULL THEN 2 * 3440.065 * asin(sqrt(least(greatest({a}, 0.0), 1.0))) END"


def _lane_distances_sql() -> str:
    from quayside.operators.ports import PORT_CENTRES_SQL

    return f"""
SELECT l.lane_key, l.origin_unlocode, l.dest_unlocode,
       {_haversine_sql("o.lat", "o.lon", "d.lat", "d.lon")} AS distance_nm
FROM ({LANE_PROFORMA_ROWS_SQL}) l
LEFT JOIN ({PORT_CENTRES_SQL}) o ON o.unlocode = l.origin_unlocode
LEFT JOIN ({PORT_CENTRES_SQL}) d ON d.unlocode = l.dest_unlocode
"""


LANE_DISTANCES_SQL = _lane_distances_sql()
