"""Exact quantiles for low-cardinality columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the total ``count`` and the requested discrete percentiles for each key.

    Each percentile is the smallest value whose cumulative count reaches that percent of the total.
    ``histogram`` has a ``count`` per key and value. It is built by a plain aggregation, and the
    window has one row per distinct value, so this is both exact and cheaper than a sketch.
    """
    key_window = Window.partitionBy(*keys)
    running_counts = histogram.withColumns(
        {
            "_reached": F.sum("count").over(key_window.orderBy(value_col)),
            "_all": F.sum("count").over(key_window),
        }
    )
    quantiles = (
        F.min(
            F.when(F.col("_reached") * 100 >= F.col("_all") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return running_counts.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)
