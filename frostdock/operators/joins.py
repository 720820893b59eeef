"""Joins that preserve parallelism when join keys are skewed.

Dimension tables have no broadcast hints. Spark broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock.functions.conditions import all_not_null
from frostdock.functions.measures import coalesce_zero
from frostdock.operators.grouping import combine_measures
from frostdock.operators.skew import find_skewed_keys, max_rows_per_key, task_count


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key, preserving column order.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, and a table just grouped by ``keys`` would not be reshuffled. Null-safe equality
    partitions by different expressions than the grouping, so the split is always possible. Null
    keys still do not match unless ``nulls_match`` is set.
    """
    if not nulls_match:
        lookup = lookup.filter(all_not_null(keys))
    aliases = {key: f"_table_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other``, deduplicating its keys before the shuffle."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key does not exist in ``other``."""
    return lookup_join(
        rows, other.select(*keys).distinct(), keys, "left_anti", nulls_match
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    keep_unmatched: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the keys that are skewed in ``right``.

    Spark cannot split the right side of a left join. Right rows of a skewed key are salted by a
    hash of ``spread_by``, which should have high cardinality, and the key's few left rows are
    replicated for every salt. If both sides can have duplicate keys, use ``many_to_many_join``.
    """
    right = right.filter(all_not_null(keys))
    skewed_keys = find_skewed_keys(right, keys)
    num_salts = F.ceil(
        F.coalesce("_rows", F.lit(1)) / max_rows_per_key(right.sparkSession)
    )
    salted_right = lookup_join(right, skewed_keys, keys).withColumns(
        {"_part": F.pmod(F.xxhash64(*spread_by), num_salts), "_matched": F.lit(True)}
    )
    replicated_left = lookup_join(left, skewed_keys, keys).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    how = "left" if keep_unmatched else "inner"
    joined = lookup_join(
        replicated_left, salted_right.drop("_rows"), [*keys, "_part"], how
    )
    # A skewed key always has matches, so drop unmatched rows caused by empty salt buckets.
    is_valid = F.col("_matched").isNotNull() | F.col("_rows").isNull()
    return joined.filter(is_valid).drop("_rows", "_part", "_matched")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], keep_unmatched: bool = False
) -> DataFrame:
    """Perform an inner or left equi-join where both sides may have duplicate keys or rows.

    Spark splits work by input size, so a single task would produce all pairs for a key. A key with
    too many pairs is instead split into *tiles*, each pairing a left salt bucket with a right salt
    bucket, and the tiles are distributed across a fixed number of tasks.
    """
    max_rows = max_rows_per_key(left.sparkSession)
    count_inputs = [
        left.select(*keys, F.lit(1).alias("_left")),
        right.select(*keys, F.lit(1).alias("_right")),
    ]

    def compute_num_salts(side: str, other_side: str) -> Column:
        rows_per_salt = F.greatest(
            F.lit(math.isqrt(max_rows)), max_rows / F.coalesce(other_side, F.lit(1))
        )
        return F.ceil(F.coalesce(side, F.lit(1)) / rows_per_salt).alias(f"{side}_parts")

    skewed_keys = (
        combine_measures(count_inputs, keys)
        .filter(F.col("_left") > max_rows / F.coalesce("_right", F.lit(1)))
        .withColumn("_paired", F.isnotnull("_right") & all_not_null(keys))
        .withColumn("_right", F.when(F.col("_paired"), F.col("_right")))
        .select(
            *keys,
            "_paired",
            compute_num_salts("_left", "_right"),
            compute_num_salts("_right", "_left"),
        )
    )
    tiled_right = _replicate_to_tiles(
        right.filter(all_not_null(keys)), skewed_keys, keys, "_right", "_left"
    )
    joined = _replicate_to_tiles(left, skewed_keys, keys, "_left", "_right").join(
        tiled_right.drop("_paired", *keys).withColumn("_matched", F.lit(True)),
        "_tile",
        "left" if keep_unmatched else "inner",
    )
    # Drop unmatched rows from tiles with no right rows if the key has matches in other tiles.
    is_valid = F.col("_matched") | ~F.col("_paired").eqNullSafe(True)
    return joined.filter(is_valid).select(*left.columns, *right.drop(*keys).columns)


def count_endpoint_matches(
    rows: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    endpoint_cols: tuple[str, str],
    listed_as: str,
) -> DataFrame:
    """Add match counts for a join on ``keys`` where either endpoint equals ``listed_as``.

    ``counts`` has one row per ``keys`` and ``listed_as``, and its other columns are the counts to
    add. An OR join can only be partitioned by ``keys``, and compares every pair of rows within a
    key. Using one equi-join per endpoint avoids that and causes no fan-out.
    """
    first, second = endpoint_cols
    measure_cols = [name for name in counts.columns if name not in (*keys, listed_as)]
    second_if_distinct = F.when(~F.col(second).eqNullSafe(F.col(first)), F.col(second))
    for name, endpoint in {
        "_first": F.col(first),
        "_second": second_if_distinct,
    }.items():
        lookup = counts.select(
            *keys, F.col(listed_as).alias("_end"), F.struct(measure_cols).alias(name)
        )
        rows = lookup_join(rows.withColumn("_end", endpoint), lookup, [*keys, "_end"])
    totals = {
        name: coalesce_zero(f"_first.{name}") + coalesce_zero(f"_second.{name}")
        for name in measure_cols
    }
    return rows.withColumns(totals).drop("_end", "_first", "_second")


def flag_unlisted(
    rows: DataFrame,
    listed: DataFrame,
    scope: Sequence[str],
    keys: Sequence[str],
    flag: str,
) -> DataFrame:
    """Add a ``flag`` column that evaluates ``keys NOT IN listed`` within each row's ``scope``.

    ``listed`` must not contain nulls. As in SQL, a null in a row's keys is unknown and could match
    any listed value. Each entry is therefore expanded into every combination of nulled keys, which
    replaces the nested loop join that Spark would plan with a single equi-join.
    """
    patterns = listed.select(*scope, *keys)
    for key in keys:
        patterns = patterns.withColumn(key, F.explode(F.array(key, F.lit(None))))
    patterns = patterns.distinct().withColumn("_listed", F.lit(True))
    flagged = lookup_join(rows, patterns, [*keys, *scope], nulls_match=True)
    return flagged.withColumn(flag, F.isnull("_listed")).drop("_listed")


def flag_not_in(
    rows: DataFrame, listed: DataFrame, scope: Sequence[str], key: str, flag: str
) -> DataFrame:
    """Flag rows like ``flag_unlisted``, for a single key that may be null in ``listed``.

    A listed null makes the flag false for its whole scope. One row per ``scope`` is broadcast, so
    the scope must have bounded cardinality (e.g. calendar months).
    """
    has_null = F.bool_or(F.isnull(key)).alias("_list_holds_null")
    scopes = F.broadcast(listed.groupBy(*scope).agg(has_null))
    entries = listed.select(*scope, key).distinct().withColumn("_listed", F.lit(True))
    flagged = lookup_join(
        lookup_join(rows, entries, [key, *scope], nulls_match=True), scopes, scope
    )
    list_is_empty = F.isnull("_list_holds_null")
    not_in_list = F.isnotnull(key) & F.isnull("_listed") & ~F.col("_list_holds_null")
    return flagged.withColumn(flag, list_is_empty | not_in_list).drop(
        "_listed", "_list_holds_null"
    )


def _replicate_to_tiles(
    rows: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row a salt for ``side`` and replicate it for every salt of ``other_side``.

    Exact duplicates hash identically, so they are counted and the count is split across salts.
    """
    num_salts, num_other_salts = (
        F.coalesce(f"{name}_parts", F.lit(1)) for name in (side, other_side)
    )
    num_copies = F.col("_copies")
    salt_offset = F.col("_share")
    base_salt = F.pmod(F.xxhash64(*rows.columns), num_salts)
    # The join reshuffles unless its key is exactly the tile. Using one column of a plain type
    # prevents Spark from casting the tile or optimizing away a constant field.
    fields = [*rows.select(*keys).dtypes, ("_left", "bigint"), ("_right", "bigint")]
    tile_type = (
        f"struct<{', '.join(f'`{name}`: {sql_type}' for name, sql_type in fields)}>"
    )
    row_counts = rows.groupBy(rows.columns).agg(F.count("*").alias("_copies"))
    return (
        lookup_join(row_counts, skewed_keys, keys, nulls_match=True)
        .withColumn(
            "_share",
            F.explode(F.sequence(F.lit(0), F.least(num_copies, num_salts) - 1)),
        )
        .withColumn("_copies", F.ceil((num_copies - salt_offset) / num_salts))
        .withColumn(side, (base_salt + salt_offset) % num_salts)
        .withColumn(other_side, F.explode(F.sequence(F.lit(0), num_other_salts - 1)))
        .withColumn("_tile", F.struct(*keys, "_left", "_right").cast(tile_type))
        .repartition(task_count(rows.sparkSession), "_tile")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), num_copies)))
        .select(*rows.columns, "_tile", "_paired")
    )
