"""Rerunnable loads: the conformed layer, the star schema and the route graph.

``build_conformed`` turns raw reports into dimensions, the operator bridge,
both facts and identity quality counts. ``load_star_and_graph`` stores the
star and the graph tables from the same inputs and reconciles them. Both
write with the disciplines of ``quayside.sources.store``, so a rerun over
the same inputs leaves every table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import dimensions, network, positions, quality, voyages
from quayside.plans.conformed import Conformed
from quayside.plans.routes import Routes
from quayside.sources import store


def _summary(spark: SparkSession, stored: dict[str, str]) -> DataFrame:
    """One row per stored table: its name, location and row count."""
    out = None
    for name, path in stored.items():
        part = spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("location"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _store_versioned(df: DataFrame, root: str) -> str:
    version = store.write_version(df, root)
    return f"{root}/version-{version:06d}"


def build_conformed(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Raw reports to conformed dimensions, bridge, facts and quality counts.

    Port calls are checkpointed once (by ``Conformed``) because both facts read them.
    """
    c = Conformed(spark, root)
    calls = c.calls
    vessels = dimensions.vessel_dimension(c.src.vessel_snapshots, store.read_current(spark, f"{target}/dim_vessel"))
    carriers = dimensions.carrier_dimension(c.src.carriers, store.read_current(spark, f"{target}/dim_carrier"))
    stored = {
        "dim_vessel": _store_versioned(vessels, f"{target}/dim_vessel"),
        "dim_carrier": _store_versioned(carriers, f"{target}/dim_carrier"),
        "dim_port": _store_versioned(c.dim_port, f"{target}/dim_port"),
        "dim_lane": _store_versioned(c.dim_lane, f"{target}/dim_lane"),
        "operated_by": _store_versioned(c.operators, f"{target}/operated_by"),
        "identity_quality": _store_versioned(
            positions.identity_quality(c.positions, c.identity), f"{target}/identity_quality"
        ),
    }
    store.overwrite_days(voyages.fact_port_call(calls, c.fences), f"{target}/fact_port_call", ["unlocode", "vessel_imo"])
    stored["fact_port_call"] = f"{target}/fact_port_call"
    store.overwrite_days(
        voyages.voyage_legs(calls, c.fences, c.proforma),
        f"{target}/fact_voyage_leg",
        ["origin_unlocode", "dest_unlocode", "vessel_imo"],
    )
    stored["fact_voyage_leg"] = f"{target}/fact_voyage_leg"
    return _summary(spark, stored)


# Sort keys of the star's facts within each day.
FACT_KEYS = {
    "fact_port_call": ["unlocode", "vessel_imo"],
    "fact_voyage_leg": ["origin_unlocode", "dest_unlocode", "vessel_imo"],
}
STAR_TABLES = ("dim_carrier", "dim_lane", "dim_port", "dim_vessel", "fact_port_call", "fact_voyage_leg", "operated_by")


def publish_star(spark: SparkSession, root: str, target: str, database: str) -> DataFrame:
    """Store the star below ``target`` and let users query it as ``database.<table>``.

    Each table is written as a complete new version before its name leads to
    it; unchanged tables keep their version. Returns row counts per name.
    """
    c = Conformed(spark, root)
    tables = {
        "dim_vessel": dimensions.vessel_dimension(
            c.src.vessel_snapshots, store.read_current(spark, f"{target}/dim_vessel")
        ),
        "dim_carrier": dimensions.carrier_dimension(c.src.carriers, store.read_current(spark, f"{target}/dim_carrier")),
        "dim_port": c.dim_port,
        "dim_lane": c.dim_lane,
        "operated_by": c.operators,
        "fact_port_call": c.fact_port_call,
        "fact_voyage_leg": c.legs,
    }
    for name, df in tables.items():
        store.write_version(df, f"{target}/{name}", day_keys=FACT_KEYS.get(name))
    register_star(spark, target, database)
    return star_counts(spark, database)


def register_star(spark: SparkSession, target: str, database: str) -> None:
    """Name the newest complete version of each star table stored below ``target``.

    The names are views, replaced in one step each. A session whose catalog
    does not outlive it calls this to find the stored tables again.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{target}/database'")
    for name in STAR_TABLES:
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{_current(spark, f'{target}/{name}')}`"
        )


def star_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows, and current rows where versions are kept, of each star table, read by name."""
    out = None
    for name in STAR_TABLES:
        table = spark.table(f"{database}.{name}")
        current = F.count_if("is_current") if "is_current" in table.columns else F.lit(None).cast("long")
        part = table.agg(F.count("*").alias("row_count"), current.alias("current_rows")).select(
            F.lit(name).alias("table_name"), "row_count", "current_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def merge_vessel_snapshot(snapshots: DataFrame, target: str) -> DataFrame:
    """Merge the newest registry extract into the vessel dimension stored at ``target``; report its changes.

    Only a first run, which finds no stored dimension, also reads the older
    extracts. Without any extract the report is empty.
    """
    spark = snapshots.sparkSession
    day = snapshots.agg(F.max("snapshot_date")).first()[0]
    if day is None:
        return spark.createDataFrame([], "imo string, change string, old_name string, new_name string")
    if store.read_current(spark, target) is None:
        store.write_version(dimensions.vessel_dimension(snapshots.where(F.col("snapshot_date") < F.lit(day))), target)
    extract = snapshots.where(F.col("snapshot_date") == F.lit(day))
    store.write_version(dimensions.vessel_dimension(extract, store.read_current(spark, target)), target)
    return dimensions.extract_changes(extract, store.read_current(spark, target), day)


def merge_late_snapshot(snapshots: DataFrame, target: str) -> DataFrame:
    """Merge the second newest registry extract, which arrives after the newest, and report the versions it changed.

    A first run stores the vessel dimension of all other extracts below
    ``target``; later runs only merge. With fewer than two extracts the report
    is empty.
    """
    spark = snapshots.sparkSession
    days = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(2).collect()]
    if len(days) < 2:
        return spark.createDataFrame(
            [], "imo string, effective_from date, change string, vessel_name string, old_effective_to date, new_effective_to date"
        )
    late = F.col("snapshot_date") == F.lit(days[1])
    if store.read_current(spark, target) is None:
        store.write_version(dimensions.vessel_dimension(snapshots.where(~late)), target)
    store.write_version(dimensions.vessel_dimension(snapshots.where(late), store.read_current(spark, target)), target)
    return dimensions.version_changes(store.read_current(spark, target), days[1])


def load_star_and_graph(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Store the star and the route graph, then reconcile dimension and vertex counts."""
    build_conformed(spark, root, f"{target}/star")
    r = Routes(spark, root)
    c = r.conformed
    vessels = spark.read.parquet(_current(spark, f"{target}/star/dim_vessel"))
    carriers = spark.read.parquet(_current(spark, f"{target}/star/dim_carrier"))
    dim_port = spark.read.parquet(_current(spark, f"{target}/star/dim_port"))
    dim_lane = spark.read.parquet(_current(spark, f"{target}/star/dim_lane"))
    bridge = spark.read.parquet(_current(spark, f"{target}/star/operated_by"))
    calls = spark.read.parquet(f"{target}/star/fact_port_call")
    vertices = network.graph_vertices(c.fences, vessels, carriers, r.lanes, r.src.chokepoints)
    graph_tables = {
        "vertices": vertices,
        "route": r.edges,
        "calls_at": network.calls_at_edges(calls),
        "operates": network.operates_edges(bridge),
        "transits_chokepoint": r.lane_cp,
    }
    for name, df in graph_tables.items():
        _store_versioned(df, f"{target}/graph/{name}")
    stored_vertices = spark.read.parquet(_current(spark, f"{target}/graph/vertices"))
    boxed = c.fences.where("has_box").select(F.col("unlocode").alias("id"))
    counts = quality.reconcile_counts(
        [
            ("vessel", vessels.where("is_current"), stored_vertices.where(F.col("kind") == "vessel")),
            ("carrier", carriers.where("is_current"), stored_vertices.where(F.col("kind") == "carrier")),
            ("port", dim_port.where(F.col("provenance") == "real"),
             stored_vertices.where(F.col("kind") == "port").join(boxed, "id", "left_semi")),
            ("chokepoint", r.src.chokepoints, stored_vertices.where(F.col("kind") == "chokepoint")),
        ]
    )
    transits = quality.reconcile_transits(
        r.src.chokepoints, r.lane_cp, spark.read.parquet(_current(spark, f"{target}/graph/route")), dim_lane
    )
    return counts.select(
        F.lit("count").alias("check"), F.col("entity").alias("subject"), "match"
    ).unionByName(transits.select(F.lit("transit").alias("check"), F.col("chokepoint").alias("subject"), "match"))


def _current(spark: SparkSession, root: str) -> str:
    vs = store.versions(spark, root)
    if not vs:
        raise FileNotFoundError(f"no stored version under {root}")
    return f"{root}/version-{vs[-1]:06d}"


def check_layout(spark: SparkSession, path: str, keys: list[str], column: str = "dt") -> DataFrame:
    """Confirm a stored fact is partitioned by day and sorted on its keys within each file.

    Reads the table with its file path and row index, checks that each file
    sits in the folder of the day its rows carry, and compares each row with
    the previous row of the same file on the key order.
    """
    df = spark.read.parquet(path).select(
        column, *keys, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    folder_day = F.regexp_extract("_file", rf"{column}=([0-9-]+)/", 1)
    key = F.struct(*[F.col(k) for k in keys])
    w = Window.partitionBy("_file").orderBy("_row")
    checked = df.select(
        "_file",
        (folder_day == F.col(column).cast("string")).alias("_in_folder"),
        F.coalesce(F.lag(key).over(w) <= key, F.lit(True)).alias("_sorted"),
    )
    return checked.agg(
        F.count_distinct("_file").alias("files"),
        F.count("*").alias("rows"),
        F.coalesce(F.min(F.col("_in_folder").cast("int")) == 1, F.lit(True)).alias("partitioned_by_day"),
        F.coalesce(F.min(F.col("_sorted").cast("int")) == 1, F.lit(True)).alias("sorted_within_files"),
    )


def publish_snapshot(result: DataFrame, checks: DataFrame, target: str, order: list[str]) -> DataFrame:
    """Publish ``result`` only when every check passed.

    Doubles are rounded to 12 places and rows sorted on ``order``. When the
    content equals the published version, nothing is written and the old
    publication time is kept. Returns the published table with its
    ``published_at`` time.
    """
    spark = result.sparkSession
    quality.require(checks)
    rounded = result.select(
        *[
            F.round(F.col(f.name), 12).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
            for f in result.schema.fields
        ]
    )
    version = store.write_version(rounded.orderBy(*order), f"{target}/content")
    if _version_of(spark, target) != version:
        stamp = spark.createDataFrame([(version,)], "version int").select(
            "version", F.current_timestamp().cast("timestamp_ntz").alias("published_at")
        )
        stamp.write.mode("append").parquet(f"{target}/publications")
    pubs = spark.read.parquet(f"{target}/publications")
    first = pubs.groupBy("version").agg(F.min("published_at").alias("published_at"))
    content = spark.read.parquet(f"{target}/content/version-{version:06d}")
    stamp_row = first.where(F.col("version") == version).select("published_at")
    # ``stamp_row`` is the single publication time of this version.
    return content.crossJoin(stamp_row).orderBy(*order)


def _version_of(spark: SparkSession, target: str) -> int | None:
    path = f"{target}/publications"
    if not store.path_exists(spark, path):
        return None
    row = spark.read.parquet(path).agg(F.max("version")).first()
    return row[0] if row else None
