"""Identifier cleaning: hull ids (IMO), radio ids (MMSI) and location codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# IMO check digit: the first six digits are weighted 7, 6, 5, 4, 3, 2.
IMO_WEIGHTS = (7, 6, 5, 4, 3, 2)


def clean_imo(raw: Column) -> Column:
    """Trim, strip a leading ``IMO`` prefix in any case, and map empty to null."""
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    stripped = F.regexp_replace(trimmed, r"^(?i)IMO\s*", "")
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def _check_digit_matches(imo: Column) -> Column:
    digits = [F.substring(imo, i + 1, 1).cast("int") for i in range(7)]
    weighted = sum(d * w for d, w in zip(digits[:6], IMO_WEIGHTS))
    shaped = imo.rlike(r"^[0-9]{7}$") & (imo != "0000000")
    check = F.when(shaped, F.pmod(weighted, F.lit(10)) == digits[6])
    return F.coalesce(shaped & check, F.lit(False))


def imo_is_valid(imo: Column) -> Column:
    """True for seven digits, not all zero, whose check digit matches; never null.

    The check reads its argument about twenty times. When ``imo`` is a
    cleaning expression and the test sits in a filter, Catalyst inlines that
    expression at every reference (filters get no common-subexpression
    elimination), so the value is bound once as the element of a one-item
    array and the check reads the lambda variable instead.
    """
    return F.element_at(F.transform(F.array(imo), _check_digit_matches), 1)


# Radio ids that many unrelated hulls send when theirs was never set.
PLACEHOLDER_MMSIS = (0, 111111111, 123456789, 999999999)


def mmsi_is_real(mmsi: Column) -> Column:
    """A radio id is real unless it is null or a placeholder."""
    return F.coalesce(~mmsi.isin(*PLACEHOLDER_MMSIS), F.lit(False))


def clean_code(raw: Column) -> Column:
    """A location code with every blank removed (``"US HOU"`` -> ``"USHOU"``)."""
    return F.regexp_replace(raw, r"\s", "")
