"""Predicates and classification expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none matches."""
    (first_label, first_condition), *remaining = conditions.items()
    case_expr = F.when(first_condition, first_label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
