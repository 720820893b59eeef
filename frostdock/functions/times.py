"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts values near
DST transitions. Subtracting ``TIMESTAMP_NTZ`` values avoids that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostdock.periods import Month, Period

MINUTE = 1
HOUR = 60
DAY = 24 * HOUR


def wall_time(value: datetime | date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def minutes_interval(minutes: int) -> Column:
    return F.expr(f"INTERVAL {minutes:d} MINUTES")


def time_bucket(timestamp_col: str, minutes: int) -> Column:
    """Return the chronological index of the ``minutes``-wide bucket containing a timestamp."""
    elapsed = f"`{timestamp_col}` - TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    return F.expr(f"({elapsed}) DIV INTERVAL {minutes:d} MINUTES")


def minutes_between(start: str, end: str) -> Column:
    """Count minute boundaries crossed: 10:00:59 to 10:01:00 is 1. Negative if going backwards."""
    return time_bucket(end, MINUTE) - time_bucket(start, MINUTE)


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as an exact decimal, so sums do not depend on row order."""
    return (end - start).cast("decimal(18,6)")


def start_of_hour(column: str) -> Column:
    parts = (F.year(column), F.month(column), F.day(column), F.hour(column))
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def year_and_month(column: str) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a date or timestamp, for use with ``withColumns``."""
    return {"year": F.year(column), "month": F.month(column)}


def in_period(column: str, period: Period) -> Column:
    """Check whether a date or timestamp falls within the period.

    Uses a range predicate because ``month(column)`` cannot be pushed down to Parquet.
    """
    predicate = F.lit(True)
    if period.first:
        predicate &= F.col(column) >= period.first.first_day
    if period.last:
        predicate &= F.col(column) < period.last.following().first_day
    return predicate


def in_months_of_any_year(
    column: str, period: Period, pushdown_years: int = 30
) -> Column:
    """Check whether a timestamp falls in one of the period's calendar months, ignoring the year.

    Redundant range predicates exclude the other months of the last ``pushdown_years`` years. They
    enable Parquet data skipping without changing the result.
    """
    months = period.calendar_months()
    month_predicate = F.month(column).isin(months)
    if len(months) == 12:
        return month_predicate
    gap_end = period.first
    gap_start = period.last.following()
    range_predicates = (
        f"(`{column}` < DATE '{Month(gap_start.year - years_back - 1, gap_start.month)}'"
        f" OR `{column}` >= DATE '{Month(gap_end.year - years_back, gap_end.month)}')"
        for years_back in range(-1, min(pushdown_years, gap_end.year - 1))
    )
    return month_predicate & F.expr(" AND ".join(range_predicates))


def before_day(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp is before the start of ``day``."""
    return F.col(timestamp_col) < wall_time(day)


def in_trailing_year(column: str, today: date) -> Column:
    """Check if a timestamp is between midnight a year ago and the start of yesterday, inclusive."""
    return F.col(column).between(
        F.add_months(F.lit(today), -12), F.date_sub(F.lit(today), 1)
    )
