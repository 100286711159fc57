"""Readers for landed tables: Parquet, JSON lines and headed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.schemas import REQUIRED_POSITION_COLUMNS, SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the source tables under one folder.

    ``Tables(spark, root).ais_positions`` is a DataFrame; nothing is read
    until an action runs, and Catalyst prunes columns and pushes filters into
    each Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, self.root, name)


def scan_positions(
    spark: SparkSession,
    path: str,
    start: str | None = None,
    end: str | None = None,
    columns: tuple[str, ...] = (
        "mmsi",
        "base_date_time",
        "imo",
        "vessel_type",
        "cargo",
        "sog",
        "geometry",
        "msg_id",
    ),
    files: list[str] | None = None,
) -> DataFrame:
    """Position reports for an inclusive date range, projected to ``columns``.

    With ``files`` only these files of the table are read.

    Fails on a reversed range or when a required column is absent. The date
    predicate is on the report time so it reaches the Parquet scan.
    """
    if start is not None and end is not None and str(start) > str(end):
        raise ValueError(f"reversed date range: {start} > {end}")
    df = spark.read.parquet(path)
    missing = [c for c in REQUIRED_POSITION_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"position table lacks required columns: {missing}")
    if files is not None:
        df = spark.read.schema(df.schema).parquet(*files) if files else spark.createDataFrame([], df.schema)
    day = F.to_date("base_date_time")
    if start is not None:
        df = df.where(day >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(day <= F.lit(end).cast("date"))
    return df.select(*[c for c in columns if c in df.columns])


def scan_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines with a fixed schema; blank lines are skipped, a bad line fails."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def scan_reference_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Headed CSV with quoted commas and doubled quotes."""
    reader = spark.read.option("header", True).option("escape", '"').option("quote", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
