"""Which days each file of a table holds, remembered between runs.

A job that lands a table day by day asks ``days_by_file`` first and then reads
only files with days that it still lacks. Each file's days are found once, by
reading its time column alone. A file replaced under the same name counts as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.store import path_exists

_VERSION = ["url", "modified", "size"]


def _version_columns() -> list:
    return [
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_size").alias("size"),
    ]


def days_by_file(spark: SparkSession, source: str, manifest: str, time_column: str) -> DataFrame:
    """One row per file now under ``source`` and day in it: ``path, dt``. New files are added to ``manifest``."""
    # Only names, times and sizes are asked for, so no file is opened here.
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
        .select("path", *_version_columns())
    )
    new = files
    if path_exists(spark, manifest):
        new = files.join(spark.read.parquet(manifest).select(*_VERSION).distinct(), _VERSION, "left_anti")
    paths = [r.path for r in new.select("path").collect()]
    if paths:
        found = spark.read.parquet(*paths).select(*_version_columns(), F.to_date(time_column).alias("dt")).distinct()
        found.write.mode("append").parquet(manifest)
    if not path_exists(spark, manifest):
        return spark.createDataFrame([], "path string, dt date")
    return files.join(spark.read.parquet(manifest), _VERSION).select("path", "dt").distinct()
