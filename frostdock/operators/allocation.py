"""Compute shares of a total and allocate amounts proportionally."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostdock.functions.measures import as_column


def share_of_group(weight_col: str, keys: Sequence[str]) -> Column:
    """Return each row's fraction of its group's total weight, or null if the total is not positive.

    A negative weight gives a negative share. This uses a window function, so apply it to data
    already aggregated to one row per dimension member, such as a worker's customers.
    """
    group_weight = F.sum(weight_col).over(Window.partitionBy(*keys))
    return F.when(group_weight > 0, F.col(weight_col) / group_weight)


def allocate(amount: Column | str, share_col: str) -> Column:
    """Multiply ``amount`` by the row's share. A null share gives 0, even if the amount is null."""
    return F.when(
        F.isnotnull(share_col), as_column(amount) * F.col(share_col)
    ).otherwise(0.0)


def share_of_class(
    df: DataFrame, keys: Sequence[str], value_col: str, classes: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and ``value_col`` and return each group's percentage of each class's rows.

    Each class is defined by a predicate on ``value_col``. Groups that do not match it get 0.
    """
    shares = (
        F.when(
            predicate, F.col("count") * 100.0 / df.agg(F.count_if(predicate)).scalar()
        )
        .otherwise(0.0)
        .alias(name)
        for name, predicate in classes.items()
    )
    return df.groupBy(*keys, value_col).count().select(*keys, *shares)
