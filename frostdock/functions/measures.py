"""Column helpers for sums, ratios and hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(38,2)"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def coalesce_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(column))


def minutes_to_hours(minutes: Column | str) -> Column:
    """Convert minutes to hours. Jobs use whole minutes and divide last to avoid rounding drift."""
    return as_column(minutes) / 60


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0 (even for a null numerator)."""
    divisor = as_column(denominator)
    return F.when(divisor > 0, as_column(numerator) / divisor).otherwise(0.0)


def percent_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage if the denominator is positive, otherwise 0."""
    return ratio_or_zero(as_column(numerator) * 100.0, denominator)


def percent_or_null(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)
