"""Decoders for the source system's packed integer dates (YYMMDD) and times (HHMMSS).

Null, negative and invalid values decode to null. They never roll over into the next minute, day or
month, and never raise an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maintenance timestamps have no century field.
_MAINTENANCE_CENTURY = 20


def decode_packed_date(century_col: str, date_col: str) -> Column:
    """Decode a two-digit century and a packed date: (20, 50101) is 2005-01-01."""
    year, month, day = _split_digit_pairs(date_col)
    base_year = F.when(F.col(century_col).between(10, 99), F.col(century_col) * 100)
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        base_year + year, month, day, zero, zero, zero
    ).cast("date")


def decode_packed_timestamp(date_col: str, time_col: str) -> Column:
    """Decode a packed date and time, assuming year 20YY: (220721, 905) is 2022-07-21 00:09:05."""
    year, month, day = _split_digit_pairs(date_col)
    hour, minute, second = _split_digit_pairs(time_col)
    # Spark would treat second 60 as a leap second and roll over to the next minute.
    second = F.when(second < 60, second)
    return F.try_make_timestamp_ntz(
        year + _MAINTENANCE_CENTURY * 100, month, day, hour, minute, second
    )


def _split_digit_pairs(column: str) -> list[Column]:
    """Split an integer into three digit pairs, truncating longer values to the first six digits."""
    six_digits = f"""
        CASE WHEN `{column}` > 999999 THEN CAST(left(CAST(`{column}` AS STRING), 6) AS INT)
             WHEN `{column}` >= 0 THEN `{column}`
        END"""
    return [
        F.expr(f"CAST({six_digits} DIV {divisor} % 100 AS INT)")
        for divisor in (10000, 100, 1)
    ]
