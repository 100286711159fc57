"""Sinks and table storage on a shared file system.

Tables are plain Parquet folders. Three write disciplines cover every job:

* ``land_once`` appends only ``dt`` partitions not yet present (raw landing);
* ``overwrite_days`` replaces exactly the days present in new data and sorts
  each file on the table's keys (facts);
* ``write_version`` writes a complete new version beside the old ones and
  readers switch to the newest complete version (dimensions, graph tables).
  Nothing is ever overwritten while it may be read.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``. Only a local session with
    no setting gets a fresh private folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, root: str, name: str) -> str:
    """Output folder of job ``name`` over input tables at ``root``.

    Below the folder named by ``spark.quayside.tables`` tables outlive the
    session, and later sessions continue them. Without that setting each
    application works in a folder of its own under the shared folder.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    lasting = spark.conf.get("spark.quayside.tables", None)
    if lasting:
        return f"{lasting.rstrip('/')}/{digest}/{name}"
    app = re.sub(r"[^A-Za-z0-9_-]", "_", spark.sparkContext.applicationId)
    return f"{shared_dir(spark)}/quayside/{app}/{digest}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def existing_partitions(spark: SparkSession, path: str, column: str = "dt") -> list[str]:
    prefix = f"{column}="
    return sorted(n[len(prefix):] for n in list_children(spark, path) if n.startswith(prefix))


def land_days(df: DataFrame, path: str, column: str = "dt") -> int:
    """Add the days of ``df`` (date column ``column``), none of which ``path`` holds yet; returns their number.

    They are written to a side folder, grouped by day, and moved in one by one
    when complete, so a failed run leaves no half-written day behind.
    """
    spark = df.sparkSession
    incoming = f"{path}/_incoming-{uuid.uuid4().hex}"
    df.where(F.col(column).isNotNull()).hint("rebalance", column).write.partitionBy(column).parquet(incoming)
    fs, side = _fs(spark, incoming)
    landed = existing_partitions(spark, incoming, column)
    for value in landed:
        moved = fs.rename(_fs(spark, f"{incoming}/{column}={value}")[1], _fs(spark, f"{path}/{column}={value}")[1])
        if not moved:
            raise OSError(f"could not move {column}={value} to {path}")
    fs.delete(side, True)
    return len(landed)


def land_once(df: DataFrame, path: str, column: str = "dt") -> DataFrame:
    """Add the days of ``df`` (date column ``column``) that ``path`` does not hold yet.

    A first landing computes the input once; a rerun also lists its days.
    Returns one row with ``landed`` and ``skipped`` day counts. A rerun lands nothing.
    """
    spark = df.sparkSession
    present = existing_partitions(spark, path, column)
    day = F.col(column).cast("string")
    landed = land_days(df.where(~day.isin(present)) if present else df, path, column)
    skipped = df.where(day.isin(present)).select(column).distinct().count() if present else 0
    return spark.createDataFrame([(landed, skipped)], "landed bigint, skipped bigint")


def read_landed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The days landed at ``path``; an empty table of ``schema`` if there are none."""
    if not existing_partitions(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def _sorted_days(df: DataFrame, sort_keys: list[str], column: str = "dt") -> DataFrameWriter:
    """A writer of ``df`` by day. Ranges of (day, keys) split a large day over many tasks, each file sorted."""
    ranged = df.repartitionByRange(column, *sort_keys).sortWithinPartitions(column, *sort_keys)
    return ranged.write.partitionBy(column)


def overwrite_days(df: DataFrame, path: str, sort_keys: list[str], column: str = "dt") -> None:
    """Replace only the ``column`` partitions present in ``df``, sorted by keys; other days stay."""
    _sorted_days(df, sort_keys, column).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


_VERSION = re.compile(r"^version-(\d{6})$")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, oldest first."""
    out = []
    for name in list_children(spark, root):
        m = _VERSION.match(name)
        if m and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None."""
    vs = versions(spark, root)
    if not vs:
        return None
    return spark.read.parquet(f"{root}/version-{vs[-1]:06d}")


def write_version(
    df: DataFrame, root: str, unchanged_if_equal: bool = True, day_keys: list[str] | None = None
) -> int:
    """Write ``df`` as a new version and switch readers to it.

    With ``day_keys`` the version is partitioned by ``dt`` and sorted on these
    keys within each file.

    When the content equals the current version (same rows as a multiset),
    nothing is written and the current version number is returned, so a
    rerun changes nothing.
    """
    from quayside.operators.quality import frame_digest

    spark = df.sparkSession
    vs = versions(spark, root)
    if vs and unchanged_if_equal:
        current = spark.read.parquet(f"{root}/version-{vs[-1]:06d}")
        if sorted(current.columns) == sorted(df.columns):
            old = frame_digest(current.select(*sorted(df.columns))).first()
            new = frame_digest(df.select(*sorted(df.columns))).first()
            if old == new:
                return vs[-1]
    nxt = (vs[-1] + 1) if vs else 1
    writer = _sorted_days(df, day_keys) if day_keys else df.write
    writer.mode("errorifexists").parquet(f"{root}/version-{nxt:06d}")
    return nxt


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    The frame is persisted while it is written: an eager checkpoint runs one
    job to compute the rows and a second to write them, and without the
    cache the second would compute them again from the source.
    """
    shared_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def write_typed_parquet(df: DataFrame, schema: str, path: str, mode: str = "errorifexists") -> None:
    """Select, order and cast ``df`` to a declared schema, then write it.

    A column missing from ``df`` is an error rather than a silent null.
    """
    struct = df.sparkSession.createDataFrame([], schema).schema
    missing = [f.name for f in struct.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for {path}: {missing}")
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields]).write.mode(mode).parquet(path)


def write_jsonl(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """UTF-8 JSON lines in a fixed column order, nulls written out."""
    out = df.select(*(columns or df.columns))
    out.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def partition_by_event_date(df: DataFrame, date_field: str, anchor=None, column: str = "dt") -> DataFrame:
    """Add the ``dt`` partition of each record from its own date field.

    Undated tables (``date_field=None``) take the ``anchor`` date; a record
    whose date is missing fails the job.
    """
    if date_field is None:
        return df.withColumn(column, F.lit(anchor).cast("date"))
    day = F.to_date(F.col(date_field))
    return df.withColumn(
        column,
        F.when(day.isNull(), F.raise_error(F.concat(F.lit("record without a date in "), F.lit(date_field)))).otherwise(day),
    )


def upsert_by_key(current: DataFrame, updates: DataFrame, key: str, update_only: bool = False) -> DataFrame:
    """Merge ``updates`` into ``current`` by ``key``.

    Matched rows take every column the update supplies, a supplied null
    included; columns the update lacks survive; nothing is deleted. Unmatched
    update rows are inserted unless ``update_only``.
    """
    supplied = [c for c in updates.columns if c != key]
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in supplied], F.lit(True).alias("_matched"))
    how = "left" if update_only else "full_outer"
    merged = current.join(u, key, how)
    cols = []
    for c in current.columns:
        if c == key:
            cols.append(F.col(key))
        elif c in supplied:
            cols.append(F.when(F.col("_matched"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a table in the shared folder and reads it back.

    The tables cut lineage like checkpoints, but are removed when the block ends.
    """
    folder = f"{shared_dir(spark)}/scratch-{uuid.uuid4().hex}"

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        fs, made = _fs(spark, folder)
        fs.delete(made, True)
