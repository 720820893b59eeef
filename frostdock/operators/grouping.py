"""Deduplicate and aggregate rows by key.

These operators use aggregations rather than window functions, so a key's rows are partially
aggregated on the map side and are never all shuffled to a single task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock.functions.conditions import all_not_null


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_measures(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column by key across DataFrames, giving null where no input has a value.

    Equivalent to aggregating each DataFrame and outer-joining the results, but with one shuffle.
    """
    unioned = union_by_name(*dfs)
    measures = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Null keys are grouped together, and null ordering values rank lowest.
    """
    latest_row = F.max_by(_pack_non_key_columns(df, keys), F.struct(*order_by))
    return _unpack_row(df.groupBy(*keys).agg(latest_row.alias("_row")), df.columns)


def keep_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is unique and has no nulls. All rows with a duplicate key are dropped."""
    key_counts = (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("_rows"),
            F.first(_pack_non_key_columns(df, keys)).alias("_row"),
        )
    )
    return _unpack_row(key_counts.filter(F.col("_rows") == 1), df.columns)


def find_keys_with_distinct_count(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], size: int
) -> DataFrame:
    """Return keys with exactly ``size`` distinct values of ``value_cols``. Nulls compare equal."""
    distinct_values = df.select(*keys, *value_cols).distinct()
    return (
        distinct_values.groupBy(*keys)
        .count()
        .filter(F.col("count") == size)
        .drop("count")
    )


def _pack_non_key_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def _unpack_row(packed: DataFrame, columns: Sequence[str]) -> DataFrame:
    return packed.select("*", "_row.*").select(*columns)
