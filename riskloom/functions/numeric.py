"""Null-preserving arithmetic.

Spark's ``least`` and ``greatest`` skip nulls, so a null input would silently be replaced by a bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide, when


def clip_lower(value: Column, low: float) -> Column:
    return when(value < low, low).otherwise(value)


def clip_upper(value: Column, high: float) -> Column:
    return when(value > high, high).otherwise(value)


def clip(value: Column, low: float, high: float) -> Column:
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is zero, regardless of ANSI mode."""
    return try_divide(numerator, denominator)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def fill_null(value: Column | str, default: float | bool | str) -> Column:
    return coalesce(value, lit(default))
