"""Handle null or duplicate ids without shuffling the remaining rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.operators.joins import lookup_join
from frostdock.sources.scratch import materialize


def number_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add a ``repeat`` column that distinguishes rows with the same ``key`` (0 for unique keys).

    The numbers are materialized so that they stay stable across task retries.
    """
    duplicate_keys = _find_duplicate_keys(df, key)
    with_default = df.withColumn("repeat", F.lit(0).cast("bigint"))
    if duplicate_keys.isEmpty():
        return with_default
    duplicates = lookup_join(df, duplicate_keys, [key], "left_semi", nulls_match=True)
    numbered = materialize(
        duplicates.withColumn("repeat", F.monotonically_increasing_id()), "repeats"
    )
    return lookup_join(
        with_default, duplicate_keys, [key], "left_anti", nulls_match=True
    ).unionByName(numbered)


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value for each ``key``.

    Ties are broken by the other columns. All rows with a null key are kept.
    """
    duplicate_keys = _find_duplicate_keys(df.filter(F.isnotnull(key)), key)
    if duplicate_keys.isEmpty():
        return df
    sort_struct = F.struct(F.col(order_by).alias("content"), F.struct("*").alias("row"))
    packed = df.select(key, sort_struct.alias("ranked"))
    deduplicated = (
        lookup_join(packed, duplicate_keys, [key], "left_semi")
        .groupBy(key)
        .agg(F.max("ranked"))
    )
    return (
        lookup_join(packed, duplicate_keys, [key], "left_anti")
        .union(deduplicated)
        .select("ranked.row.*")
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return materialize(
        df.groupBy(key).count().filter("count > 1").select(key), "repeated-ids"
    )
