"""Size-checked broadcasts.

A side table is broadcast only after counting it; beyond the limit the join
falls back to a shuffle, so a table that grows with the data never has to
fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side table (rows) this library broadcasts; bigger ones shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows (``rows`` if already counted)."""
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df
