"""Numeric helpers: explicit rounding and exact fixed-point costs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    Spark's ``round`` reads a double through its decimal text, so 1.005 rounds
    to 1.01 and 2.675 to 2.68, as a person reading the number would expect.
    """
    return F.round(x, places)


def to_cents(hours: Column, missing: float = 1e9) -> Column:
    """Hours with two decimals as an exact long count of hundredths.

    A null weight counts as ``missing`` hours, so paths through it lose to
    any real path but remain comparable.
    """
    return F.round(F.coalesce(hours, F.lit(missing)) * 100).cast("long")
