"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources.store import shared_dir

# Largest side table sent to every executor: rows of a few numbers each, so some tens of MB at most.
BROADCAST_ROWS = 250_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps start from the files: nothing is computed twice, and a lost
    executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}/{label}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has at most ``BROADCAST_ROWS``.

    A larger one is joined by shuffle, where adaptive execution splits hot keys.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def fixed_draw(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, drawn by a hash of ``key``; the same ones in every run.

    The hash first thins the table to about twice the number wanted, so what
    partitions send for the final choice doesn't grow with the table.
    """
    total, draw = df.count(), F.shiftrightunsigned(F.xxhash64(key), 32)
    if total > 2 * rows:
        df = df.where(draw < int(2 * rows / total * 2**32))
    return df.orderBy(draw, key).limit(rows)
