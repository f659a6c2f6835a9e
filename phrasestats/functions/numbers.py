"""Strict number parsing and period bucketing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only: no padding, no decimal
# point, no exponent, no other scripts' digits.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def is_signed_integer(col: Column | str) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    return _col(col).rlike(SIGNED_DIGITS)


def parse_int32(col: Column | str) -> Column:
    """Parse strict signed ASCII digits into an int; null when malformed or out of range."""
    c = _col(col)
    return F.when(is_signed_integer(c), c.try_cast("int"))


def parse_int64(col: Column | str) -> Column:
    """Parse strict signed ASCII digits into a bigint; null when malformed or out of range."""
    c = _col(col)
    return F.when(is_signed_integer(c), c.try_cast("bigint"))


def truncate_to_multiple(col: Column | str, width: int) -> Column:
    """Truncate toward zero to a multiple of ``width`` (1999 -> 1990, -15 -> -10 for 10)."""
    c = _col(col).cast("int")
    # Spark's % keeps the sign of the dividend, so this truncates toward zero.
    return (c - c % width).cast("int")


def decade_of(year: Column | str) -> Column:
    """Decade of a year, truncated toward zero (-5 -> 0)."""
    return truncate_to_multiple(year, 10)


def century_of(year: Column | str) -> Column:
    """Century of a year as its first year, truncated toward zero (1999 -> 1900, -15 -> 0)."""
    return truncate_to_multiple(year, 100)


def power_of_two_band(col: Column | str) -> Column:
    """Largest b with 2**b <= x for x >= 1, and -1 for x <= 0 (exact for 64-bit x)."""
    c = _col(col).cast("bigint")
    # bin() writes x in base 2 without leading zeros, so its length is x's bit length.
    return F.when(c >= 1, (F.length(F.bin(c)) - 1).cast("int")).otherwise(F.lit(-1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
