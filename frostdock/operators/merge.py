"""MERGE and DELETE as DataFrame transformations that return a table's updated rows.

Keys follow SQL equality, so a key containing a null never matches. A merge uses a left join plus
an anti join because Spark cannot split a skewed key in a full outer join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock.functions.conditions import all_not_null
from frostdock.operators.grouping import union_by_name
from frostdock.operators.joins import lookup_join, semi_join, anti_join

# Maximum 64-bit words (one per row) in a key filter, so it can be broadcast at any table size.
_FILTER_WORDS = 1 << 18


class AmbiguousMergeError(ValueError):
    """Several source rows match one target row, so the result would depend on their order."""


def require_unambiguous(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if a duplicate source key exists in the target. Duplicate new keys are allowed."""
    duplicate_keys = source.groupBy(*keys).count().filter(F.col("count") > 1)
    if duplicate_keys.isEmpty():
        return
    if example := semi_join(target.select(*keys), duplicate_keys, keys).first():
        raise AmbiguousMergeError(
            f"several rows match the stored key {example.asDict()}"
        )


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    audit_cols: Mapping[str, Column] | None = None,
    if_newer: str | None = None,
) -> DataFrame:
    """Update matched target rows with the source values (including nulls) and ``audit_cols``.

    Each target key may match at most one source row. With ``if_newer``, a row is updated only if
    that column is strictly greater in the source, so a null on either side leaves it unchanged.
    """
    update_cols = [name for name in source.columns if name not in keys]
    joined = lookup_join(
        target, source.select(*keys, F.struct(*update_cols).alias("_new")), keys
    )
    condition = (
        F.col(f"_new.{if_newer}") > F.col(if_newer) if if_newer else F.isnotnull("_new")
    )
    return overwrite_where(joined, condition, "_new", audit_cols or {})


def overwrite_where(
    df: DataFrame, condition: Column, struct_col: str, audit_cols: Mapping[str, Column]
) -> DataFrame:
    """Update columns from ``struct_col`` where the condition is true, then drop the struct."""
    update_cols = [*df.select(f"{struct_col}.*").columns, *audit_cols]
    new_values = F.struct(
        f"{struct_col}.*", *(expr.alias(name) for name, expr in audit_cols.items())
    )
    updated = df.withColumn(
        struct_col, F.when(condition, new_values).otherwise(F.struct(*update_cols))
    )
    output_cols = (name for name in df.columns if name != struct_col)
    return updated.select(
        [
            f"{struct_col}.{name}" if name in update_cols else name
            for name in output_cols
        ]
    )


def get_unmatched_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows to insert: all whose key is not in the target, with duplicates."""
    return anti_join(source, target, keys)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_audit_cols: Mapping[str, Column] | None = None,
    insert_audit_cols: Mapping[str, Column] | None = None,
    if_newer: str | None = None,
) -> DataFrame:
    """Update matched rows using ``update_matched`` and insert the unmatched source rows."""
    inserts = get_unmatched_rows(target, source, keys).withColumns(
        dict(insert_audit_cols or {})
    )
    return union_by_name(
        update_matched(target, source, keys, update_audit_cols, if_newer), inserts
    )


def build_shared_key_filter(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a single-hash Bloom filter of the keys present on both sides, for ``split_by_filter``.

    Only hashes are shuffled, so the keys must have the same types on both sides.
    """
    target_hashes, source_hashes = (
        df.filter(all_not_null(keys)).select(F.xxhash64(*keys).alias("_hash"))
        for df in (target, source)
    )
    word_index, mask = _filter_position(F.col("_hash"))
    shared_hashes = target_hashes.join(source_hashes.distinct(), "_hash", "left_semi")
    return shared_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )


def split_by_filter(
    df: DataFrame, key_filter: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible key filter matches and definite non-matches, without a shuffle.

    The false positive rate grows as the filter fills up. There are no false negatives.
    """
    word_index, mask = _filter_position(F.xxhash64(*keys))
    probed = df.join(F.broadcast(key_filter), word_index == F.col("_word"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
    return probed.filter(is_set).select(df.columns), probed.filter(~is_set).select(
        df.columns
    )


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are retained."""
    return target.filter(~condition.eqNullSafe(True))


def _filter_position(key_hash: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask for a hash in the key filter."""
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    return F.pmod(F.shiftright(key_hash, 6), _FILTER_WORDS), mask
