"""Partition rows into size-balanced shards with similar metadata, using only DataFrame functions.

A k-d tree is built level by level without shuffling the rows: each split is computed from
histograms aggregated on the map side, and only one row per node is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from frostdock.llm.identity import number_duplicates
from frostdock.llm.literals import literal_array
from frostdock.operators.joins import lookup_join
from frostdock.operators.skew import max_rows_per_key
from frostdock.sources.scratch import materialize

# A row's position along a dimension packs its coordinate into the high bits and a tie-breaking
# hash (the "lot" column) into the low bits.
_COORDINATE_BITS, _LOT_BITS = 22, 40
_LAST_POSITION = (1 << _COORDINATE_BITS + _LOT_BITS) - 1
_BINS = 4096


@dataclass(frozen=True)
class Split:
    """A node's split: rows positioned above ``cut`` along ``dimension`` go to the right child."""

    dimension: int
    cut: int


@dataclass(frozen=True)
class _SplitSearch:
    """A search for the cut in ``[low, high]`` with ``wanted`` bytes of that range to its left."""

    dimension: int
    low: int
    high: int
    wanted: float


_NO_SPLIT = Split(0, _LAST_POSITION)
_NO_SEARCH = _SplitSearch(0, 0, -1, 0.0)


def assign_shards(
    df: DataFrame,
    key: str,
    size: str,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Specify either the number of ``shards`` or the ``target_bytes`` per shard. Each node is split
    along its widest dimension at the median weighted by ``size``, or at the corresponding quantile
    if it has an odd number of leaves. The error of a split is at most half a row or ``tolerance``
    times the shard size. Numeric dimensions are min-max scaled; others are treated as categorical.
    The input is materialized once, so drop large columns first.

    A null size counts as 0 bytes, and a null dimension value as the minimum. Ties at a cut,
    including duplicate rows, are broken by a hash of ``key``. Rows with null or duplicate keys are
    assigned like any others. A row larger than a shard is never split, so other shards may be
    smaller or empty. Empty input returns an empty result. Existing ``shard`` and ``slot`` columns
    are replaced.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    points = _as_points(df.drop("shard", "slot"), key, size, dimensions)
    row_count, total_bytes = points.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    leaf_counts = [
        max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
    ]
    tolerance_bytes = tolerance * total_bytes / leaf_counts[0]

    levels: list[list[Split]] = []
    while max(leaf_counts) > 1:
        levels.append(
            _find_splits(
                points.withColumn("node", _route_to_node(levels)),
                leaf_counts,
                tolerance_bytes,
            )
        )
        leaf_counts = [
            half for count in leaf_counts for half in (count - count // 2, count // 2)
        ]

    leaf_offsets = [0, *accumulate(leaf_counts)]
    sharded = points.withColumn(
        "shard", literal_array(leaf_offsets, "int")[_route_to_node(levels)]
    )
    return _assign_slots(sharded, row_count).select("row.*", "shard", "slot")


def _as_points(
    df: DataFrame, key: str, size: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return each ``row`` with its ``size``, ``lot`` hash and scaled integer ``coordinates``."""
    values = [_to_numeric(df, name) for name in dimensions]
    packed = df.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        F.coalesce(F.col(size).cast("bigint"), F.lit(0)).alias("size"),
        F.array(values).alias("values"),
    )
    points = number_duplicates(materialize(packed, "shard-points"), "key")
    values = [F.col("values")[i] for i in range(len(dimensions))]
    bounds = points.agg(
        *(F.array(F.min(value), F.max(value)) for value in values)
    ).first()
    scale = (1 << _COORDINATE_BITS) - 1
    coordinates = [
        (
            F.lit(0)
            if low == high
            else F.coalesce((value - low) / (high - low) * scale, F.lit(0))
        )
        for value, (low, high) in zip(values, bounds)
    ]
    tiebreaker = F.shiftrightunsigned(F.xxhash64("key", "repeat"), 64 - _LOT_BITS)
    return points.withColumns(
        {"coordinates": F.array(coordinates).cast("array<bigint>"), "lot": tiebreaker}
    )


def _to_numeric(df: DataFrame, col_name: str) -> Column:
    if isinstance(df.schema[col_name].dataType, NumericType):
        value = F.col(col_name).cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.when(F.isnotnull(col_name), F.hash(col_name).cast("double"))


def _route_to_node(levels: Sequence[Sequence[Split]]) -> Column:
    """Return the left-to-right index of the node each row reaches after traversing ``levels``.

    Uses a single loop over the splits in heap order. One projection per level would reference the
    previous level three times, so a pushed-down filter would grow exponentially with tree depth.
    """
    splits = [split for level in levels for split in level]
    dimensions = literal_array([split.dimension for split in splits], "int")
    cuts = literal_array([split.cut for split in splits], "bigint")

    def select_child(node: Column, _: Column) -> Column:
        return 2 * node + 1 + (_position(dimensions[node]) > cuts[node]).cast("int")

    return F.aggregate(
        F.array_repeat(F.lit(0), len(levels)), F.lit(0), select_child
    ) - len(splits)


def _find_splits(
    points: DataFrame, leaf_counts: list[int], tolerance_bytes: float
) -> list[Split]:
    """Find the splits for one tree level. Each pass narrows every pending search to one bin."""
    splits = [_NO_SPLIT] * len(leaf_counts)
    searches = _init_searches(points, leaf_counts)
    while searches:
        narrowed = {}
        node_searches = [
            searches.get(node, _NO_SEARCH) for node in range(len(leaf_counts))
        ]
        for bin_row in _find_median_bins(points, node_searches):
            search = searches[bin_row.node]
            remaining_bytes = search.wanted - bin_row.bytes_before
            if bin_row.low == bin_row.high or bin_row.bytes <= tolerance_bytes:
                cut = (
                    bin_row.high
                    if 2 * remaining_bytes >= bin_row.bytes
                    else bin_row.low - 1
                )
                splits[bin_row.node] = Split(search.dimension, cut)
            else:
                narrowed[bin_row.node] = _SplitSearch(
                    search.dimension, bin_row.low, bin_row.high, remaining_bytes
                )
        searches = narrowed
    return splits


def _init_searches(
    points: DataFrame, leaf_counts: list[int]
) -> dict[int, _SplitSearch]:
    """Start a search over the full range of each non-empty internal node's widest dimension."""
    extents = (
        points.select(
            "node", "size", F.posexplode("coordinates").alias("dimension", "at")
        )
        .groupBy("node", "dimension")
        .agg(
            F.min("at").alias("low"),
            F.max("at").alias("high"),
            F.sum("size").alias("bytes"),
        )
    )
    by_width = sorted(
        extents.collect(), key=lambda row: (row.high - row.low, -row.dimension)
    )
    widest = {
        extent.node: extent for extent in by_width if leaf_counts[extent.node] > 1
    }
    return {
        node: _SplitSearch(
            extent.dimension,
            extent.low << _LOT_BITS,
            (extent.high + 1 << _LOT_BITS) - 1,
            extent.bytes * (1 - leaf_counts[node] // 2 / leaf_counts[node]),
        )
        for node, extent in widest.items()
    }


def _find_median_bins(points: DataFrame, searches: list[_SplitSearch]) -> list[Row]:
    """Return, for each node, the histogram bin where cumulative bytes reach the search target."""
    low = _get_search_field(searches, "low", "bigint")
    high = _get_search_field(searches, "high", "bigint")
    bin_index = F.expr(f"offset div (width div {_BINS} + 1)")
    bins = (
        points.withColumn(
            "position", _position(_get_search_field(searches, "dimension", "int"))
        )
        .withColumns({"offset": F.col("position") - low, "width": high - low})
        .withColumn(
            "bin", F.when(F.col("offset").between(0, F.col("width")), bin_index)
        )
        .groupBy("node", "bin")
        .agg(
            F.min("position").alias("low"),
            F.max("position").alias("high"),
            F.sum(F.when(F.isnotnull("bin"), F.col("size"))).alias("bytes"),
        )
    )
    running_total = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
    bytes_before = F.col("bytes_before")
    target = _get_search_field(searches, "wanted", "double")
    contains_target = (bytes_before < target) & (
        target <= bytes_before + F.col("bytes")
    )
    return (
        bins.withColumn("bytes_before", running_total - F.col("bytes"))
        .filter(contains_target)
        .collect()
    )


def _assign_slots(sharded: DataFrame, row_count: int) -> DataFrame:
    """Number rows per slice and add cumulative slice offsets, so no task sorts a whole shard."""
    num_slices = max(
        _BINS // 64, math.ceil(row_count / max_rows_per_key(sharded.sparkSession))
    )
    sliced = sharded.withColumn("slice", F.col("lot") % num_slices)
    sizes = sliced.groupBy("shard", "slice").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col(
        "count"
    )
    offsets = sizes.select("shard", "slice", offset.alias("first_slot"))
    slice_window = Window.partitionBy("shard", "slice").orderBy("key", "repeat")
    slot = F.col("first_slot") + F.row_number().over(slice_window) - 1
    return lookup_join(
        sliced, offsets, ["shard", "slice"], nulls_match=True
    ).withColumn("slot", slot)


def _position(dimension: Column) -> Column:
    return F.shiftleft(F.col("coordinates")[dimension], _LOT_BITS) + F.col("lot")


def _get_search_field(
    searches: Sequence[_SplitSearch], field: str, element_type: str
) -> Column:
    """Look up ``field`` in the split search for each row's node."""
    return literal_array([getattr(search, field) for search in searches], element_type)[
        F.col("node")
    ]
