"""Typed casts used by staging.

Strict casts run under ANSI mode, so an unconvertible value fails the job
instead of silently becoming NULL. Lenient casts (API counts) use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices, costs and rates are fixed-point with three decimals.
DEC3 = "decimal(18,3)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_int(col: Column | str) -> Column:
    """Integer text to int, rounding half away from zero ('12.0' -> 12, '12.5' -> 13).

    Going through ``decimal(38,0)`` accepts a fractional part and rounds it
    HALF_UP, where a direct int cast would reject it.
    """
    return _c(col).cast("decimal(38,0)").cast("int")


def to_dec3(col: Column | str) -> Column:
    """Decimal text to ``decimal(18,3)``, rounding half away from zero."""
    return _c(col).cast(DEC3)


def to_bool(col: Column | str) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0 in any case; anything else fails."""
    return _c(col).cast("boolean")


def to_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, such as a bare year, fails."""
    return F.to_date(_c(col), "yyyy-MM-dd")


def to_utc_ntz(col: Column | str) -> Column:
    """ISO-8601 UTC text (trailing ``Z``) to a zone-less timestamp holding UTC wall time.

    Casting to ``timestamp_ntz`` keeps the written wall time and ignores the
    session time zone, so the result does not depend on where the job runs.
    """
    return _c(col).cast("timestamp_ntz")


def lenient_bigint(col: Column | str) -> Column:
    """Numeric text to bigint (half away from zero); NULL for text like 'hidden'."""
    return _c(col).try_cast("decimal(38,0)").try_cast("bigint")


def is_blank(col: Column | str) -> Column:
    """True when the text is empty or made only of Unicode space separators (Zs).

    Tabs and line breaks are not space separators, so such text is not blank.
    """
    return _c(col).rlike(r"^\p{Zs}*\z")


def currency_code(col: Column | str) -> Column:
    """A currency as written by hand, without outer spaces and in upper case."""
    return F.upper(F.trim(_c(col)))
