"""Dimension maintenance: surrogate keys, overwritten (SCD1) and versioned (SCD2) dimensions.

A versioned dimension keeps one row per version of a natural key with
``effective_from``, ``effective_to`` (9999-12-31 while open), ``is_current``
and a SHA-256 ``row_hash`` of the tracked attribute. Applying snapshots in
date order is equivalent to a closed form over all snapshots at once: per
key, a version starts at every snapshot whose hash differs from the key's
previous appearance; keys absent from a snapshot stay open.

Each version also keeps the dates of the snapshots that show it (``seen_on``).
So the stored table tells everything that was ever applied to it, and a
snapshot that arrives late can be put in its place: the history of the keys it
names is built again from these dates, and no other key is touched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import clean_imo, imo_is_valid
from quayside.operators.sizing import broadcast_if_small
from quayside.sources.store import checkpoint

OPEN_END = _dt.date(9999, 12, 31)

# Seed of the operator draw: a vessel's carrier is a hash of this seed and its IMO.
OPERATOR_SEED = 7_393_913


def _trim(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def assign_surrogate(df: DataFrame, order_cols: list[str], name: str = "surrogate_key", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order, with no gaps.

    Rows are range-partitioned and sorted on the keys, and each gets its id
    within its partition. That result is stored once: partition counts and
    final numbers must come from one and the same cut of the table. The counts
    are prefix-summed in a tiny side table, so no single task sees every row.
    """
    ranged = checkpoint(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
        .withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid"), 33))
    )
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_idx") + F.lit(start)).cast("long"))
        .drop("_mid", "_pid", "_idx", "_off")
    )


def clean_vessel_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned registry rows and the rejected ones.

    IMOs are cleaned and must be valid; names are trimmed with case and inner
    blanks kept; equal cleaned rows count once; an IMO with two names in one
    snapshot is rejected for that snapshot. Returns ``(accepted, rejected)``;
    ``accepted`` has ``imo, vessel_name, snapshot_date``.
    """
    cleaned = snapshots.select(
        clean_imo(F.col("imo")).alias("imo"),
        _trim(F.col("vessel_name")).alias("vessel_name"),
        "snapshot_date",
        F.col("imo").alias("raw_imo"),
        F.col("vessel_name").alias("raw_vessel_name"),
    )
    valid = cleaned.where(imo_is_valid(F.col("imo")))
    invalid = cleaned.where(~imo_is_valid(F.col("imo"))).select(
        "raw_imo", "raw_vessel_name", "snapshot_date", F.lit("invalid_imo").alias("reason")
    )
    names = valid.groupBy("snapshot_date", "imo").agg(F.count_distinct("vessel_name").alias("_names"))
    keyed = valid.join(names, ["snapshot_date", "imo"])
    conflicting = keyed.where(F.col("_names") > 1).select(
        "raw_imo", "raw_vessel_name", "snapshot_date", F.lit("conflicting_names").alias("reason")
    )
    accepted = keyed.where(F.col("_names") == 1).select("imo", "vessel_name", "snapshot_date").distinct()
    return accepted, invalid.unionByName(conflicting)


def clean_carrier_snapshots(carriers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned carrier-list rows (upper-case trimmed scac, trimmed name) and rejects."""
    cleaned = carriers.select(
        F.upper(_trim(F.col("scac"))).alias("scac"),
        _trim(F.col("carrier_name")).alias("carrier_name"),
        "snapshot_date",
        "provenance",
        F.col("scac").alias("raw_scac"),
    )
    empty = F.coalesce(F.col("scac") == "", F.lit(True))
    rejected_empty = cleaned.where(empty).select(
        "raw_scac", "carrier_name", "snapshot_date", F.lit("empty_scac").alias("reason")
    )
    good = cleaned.where(~empty)
    names = good.groupBy("snapshot_date", "scac").agg(F.count_distinct("carrier_name").alias("_names"))
    keyed = good.join(names, ["snapshot_date", "scac"])
    conflicting = keyed.where(F.col("_names") > 1).select(
        "raw_scac", "carrier_name", "snapshot_date", F.lit("conflicting_names").alias("reason")
    )
    accepted = (
        keyed.where(F.col("_names") == 1)
        .groupBy("scac", "carrier_name", "snapshot_date")
        .agg(F.max("provenance").alias("provenance"))
    )
    return accepted, rejected_empty.unionByName(conflicting)


def scd2_history(rows: DataFrame, key: str, attr: str) -> DataFrame:
    """Closed-form versioned dimension from snapshot rows (one per key and date).

    Equivalent to applying the snapshots in date order: a key opens a version
    at its first appearance and at every appearance whose hash differs from
    its previous one; the version closes when the next one opens.
    """
    hashed = rows.withColumn("row_hash", F.sha2(F.col(attr), 256))
    w = Window.partitionBy(key).orderBy("snapshot_date")
    prev = F.lag("row_hash").over(w)
    starts = hashed.withColumn("_start", F.when(prev == F.col("row_hash"), 0).otherwise(1))
    versions = (
        starts.withColumn("_version", F.sum("_start").over(w))
        .groupBy(key, "_version")
        .agg(
            F.min_by(attr, "snapshot_date").alias(attr),
            F.min("snapshot_date").alias("effective_from"),
            F.min("row_hash").alias("row_hash"),
            F.min_by("provenance", "snapshot_date").alias("provenance"),
            F.array_sort(F.collect_list("snapshot_date")).alias("seen_on"),
        )
        .withColumn("_next", F.lead("effective_from").over(Window.partitionBy(key).orderBy("effective_from")))
    )
    return versions.select(
        key,
        attr,
        "effective_from",
        F.coalesce(F.col("_next"), F.lit(OPEN_END)).alias("effective_to"),
        F.col("_next").isNull().alias("is_current"),
        "row_hash",
        "provenance",
        "seen_on",
    )


def snapshot_rows(dimension: DataFrame, key: str, attr: str) -> DataFrame:
    """The snapshot rows behind a stored versioned dimension: ``key, attr, provenance, snapshot_date``."""
    # Tables stored before sightings were kept know each version from its first day only.
    seen = F.col("seen_on") if "seen_on" in dimension.columns else F.array("effective_from")
    return dimension.select(key, attr, "provenance", F.explode(seen).alias("snapshot_date"))


def maintained_history(
    snapshots: DataFrame, key: str, attr: str, existing: DataFrame | None
) -> DataFrame:
    """Bring a stored versioned dimension up to date with ``snapshots`` (``key, attr, snapshot_date, provenance``).

    Snapshots may arrive in any order: each takes effect from its own date, so
    the versions are those of all snapshots ever applied, whether or not they
    are still in the input. Only keys with new rows are built again. Versions
    that stay the same keep their surrogate keys, new ones are numbered above
    the stored maximum. A key's row of a date applied before is not applied again.
    """
    if existing is None:
        return assign_surrogate(scd2_history(snapshots, key, attr), [key, "effective_from"])
    applied = snapshot_rows(existing, key, attr)
    new = checkpoint(snapshots.select(*applied.columns).join(applied, [key, "snapshot_date"], "left_anti"))
    if not new.groupBy(key, "snapshot_date").count().where("count > 1").isEmpty():
        raise ValueError(f"a snapshot repeats {key} values")
    if "seen_on" not in existing.columns:
        existing = existing.withColumn("seen_on", F.array("effective_from"))
    touched = new.select(key).distinct()
    rebuilt = scd2_history(applied.join(touched, key, "left_semi").unionByName(new), key, attr)
    numbers = existing.select(key, "effective_from", "row_hash", "surrogate_key")
    rebuilt = checkpoint(rebuilt.join(numbers, [key, "effective_from", "row_hash"], "left"))
    top = existing.agg(F.max("surrogate_key")).first()[0] or 0
    opened = assign_surrogate(
        rebuilt.where("surrogate_key is null").drop("surrogate_key"), [key, "effective_from"], start=top + 1
    )
    return (
        existing.join(touched, key, "left_anti")
        .unionByName(rebuilt.where("surrogate_key is not null"))
        .unionByName(opened)
    )


VESSEL_COLUMNS = ["imo", "vessel_name", "surrogate_key", "effective_from", "effective_to", "is_current", "row_hash", "provenance"]
CARRIER_COLUMNS = ["scac", "carrier_name", "surrogate_key", "effective_from", "effective_to", "is_current", "row_hash", "provenance"]


def vessel_dimension(snapshots: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Versioned vessel dimension: registry snapshots applied to the stored table, if any, each from its own date."""
    accepted, _ = clean_vessel_snapshots(snapshots)
    registered = accepted.withColumn("provenance", F.lit("real"))
    return maintained_history(registered, "imo", "vessel_name", existing).select(*VESSEL_COLUMNS, "seen_on")


def _current_versions(rows: DataFrame, key: str, attr: str) -> DataFrame:
    newest = rows.groupBy(key).agg(F.max_by(attr, "snapshot_date").alias(attr))
    return newest.withColumn("is_current", F.lit(True))


def current_vessels(snapshots: DataFrame) -> DataFrame:
    """``imo, vessel_name, is_current`` of each vessel's current version, without building its history."""
    return _current_versions(clean_vessel_snapshots(snapshots)[0], "imo", "vessel_name")


def current_carriers(carriers: DataFrame) -> DataFrame:
    """``scac, carrier_name, is_current`` of each carrier's current version, without building its history."""
    return _current_versions(clean_carrier_snapshots(carriers)[0], "scac", "carrier_name")


def extract_changes(extract: DataFrame, dimension: DataFrame, day) -> DataFrame:
    """What the registry extract of ``day`` changed in the vessel dimension it was merged into.

    One row per hull that the extract names or that had an open version:
    ``imo, change, old_name, new_name``. The names come from the versions open
    just before and after that day, so merging again reports the same.
    """
    date = F.lit(day).cast("date")
    listed = (
        extract.select(clean_imo(F.col("imo")).alias("imo"), _trim(F.col("vessel_name")).alias("_name"))
        .where(imo_is_valid(F.col("imo")))
        .groupBy("imo")
        .agg((F.count_distinct("_name") > 1).alias("_conflict"))
    )
    around = dimension.where((F.col("effective_from") <= date) & (F.col("effective_to") >= date))
    names = around.groupBy("imo").agg(
        F.max(F.when(F.col("effective_from") < date, F.col("vessel_name"))).alias("old_name"),
        F.max(F.when(F.col("effective_to") > date, F.col("vessel_name"))).alias("new_name"),
    )
    change = (
        F.when(F.col("_conflict").isNull(), F.lit("absent"))
        .when(F.col("_conflict"), F.lit("rejected"))
        .when(F.col("old_name").isNull(), F.lit("new"))
        .when(F.col("old_name") != F.col("new_name"), F.lit("renamed"))
        .otherwise(F.lit("unchanged"))
    )
    return listed.join(names, "imo", "full_outer").select("imo", change.alias("change"), "old_name", "new_name")


def version_changes(dimension: DataFrame, day) -> DataFrame:
    """The versions that the registry extract of ``day`` added to the vessel dimension, removed or cut differently.

    Rows ``imo, effective_from, change, vessel_name, old_effective_to,
    new_effective_to``. The history without the extract follows from the dates
    on which versions were seen, so the report is the same however often and
    whenever the extract was merged.
    """
    named = dimension.where(F.array_contains("seen_on", F.lit(day).cast("date"))).select("imo")
    after = dimension.join(named, "imo", "left_semi")
    before = scd2_history(snapshot_rows(after, "imo", "vessel_name").where(F.col("snapshot_date") != F.lit(day)), "imo", "vessel_name")
    both = before.select("imo", "effective_from", F.col("vessel_name").alias("_old"), F.col("effective_to").alias("old_effective_to")).join(
        after.select("imo", "effective_from", F.col("vessel_name").alias("_new"), F.col("effective_to").alias("new_effective_to")),
        ["imo", "effective_from"],
        "full_outer",
    )
    change = (
        F.when(F.col("old_effective_to").isNull(), F.lit("added"))
        .when(F.col("new_effective_to").isNull(), F.lit("removed"))
        .when(F.col("old_effective_to") != F.col("new_effective_to"), F.lit("changed"))
    )
    return both.select(
        "imo", "effective_from", change.alias("change"), F.coalesce("_new", "_old").alias("vessel_name"),
        "old_effective_to", "new_effective_to",
    ).where("change is not null")


def carrier_dimension(carriers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Versioned carrier dimension: carrier-list snapshots applied to the stored table, if any, each from its own date."""
    accepted, _ = clean_carrier_snapshots(carriers)
    return maintained_history(accepted, "scac", "carrier_name", existing).select(*CARRIER_COLUMNS, "seen_on")


def dim_port(fences: DataFrame) -> DataFrame:
    """Overwritten port dimension: one row per fence, numbered in code order."""
    base = fences.select(
        "unlocode",
        "lat",
        "lon",
        F.when(F.col("has_box"), F.lit("real")).otherwise(F.lit("synthetic")).alias("provenance"),
    )
    return assign_surrogate(base, ["unlocode"]).select("surrogate_key", "unlocode", "lat", "lon", "provenance")


def dim_lane(proforma: DataFrame) -> DataFrame:
    """Overwritten lane dimension: one row per scheduled lane, numbered in key order."""
    base = proforma.select("lane_key", "origin_unlocode", "dest_unlocode", "provenance")
    return assign_surrogate(base, ["lane_key"]).select(
        "surrogate_key", "lane_key", "origin_unlocode", "dest_unlocode", "provenance"
    )


def assign_operators(vessels: DataFrame, carriers: DataFrame, seed: int = OPERATOR_SEED) -> DataFrame:
    """One operating carrier per vessel, drawn by a seeded hash of its IMO.

    ``vessels`` has ``imo``; ``carriers`` has ``scac`` (current ones). The draw
    depends only on the seed, the IMO and the sorted carrier list, never on
    partitioning or input order.
    """
    numbered = assign_surrogate(carriers.select("scac").distinct(), ["scac"], name="_slot", start=0)
    n = numbered.count()
    if n == 0:
        raise ValueError("no current carriers to assign")
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col("vessel_imo")), F.lit(n))
    return (
        vessels.select(F.col("imo").alias("vessel_imo"))
        .distinct()
        .withColumn("_slot", slot)
        .join(broadcast_if_small(numbered, rows=n), "_slot")
        .select("vessel_imo", F.col("scac").alias("carrier_scac"), F.lit("synthetic").alias("provenance"))
    )


def _dimension_sql() -> tuple[str, str]:
    from quayside.operators.ports import PORT_CENTRES_SQL
    from quayside.operators.voyages import LANE_PROFORMA_ROWS_SQL

    port = f"""
SELECT row_number() OVER (ORDER BY unlocode) AS surrogate_key, unlocode, lat, lon,
       CASE WHEN has_box THEN 'real' ELSE 'synthetic' END AS provenance
FROM ({PORT_CENTRES_SQL})
"""
    lane = f"""
SELECT row_number() OVER (ORDER BY lane_key) AS surrogate_key, lane_key, origin_unlocode, dest_unlocode, provenance
FROM ({LANE_PROFORMA_ROWS_SQL})
"""
    return port, lane


# Reference SQL (DuckDB, source tables as views) for the overwritten dimensions.
PORT_DIMENSION_SQL, LANE_DIMENSION_SQL = _dimension_sql()
