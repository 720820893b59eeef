"""Operators on closed time intervals, each represented by start and end timestamp columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostdock.functions.conditions import all_not_null
from frostdock.functions.times import (
    HOUR,
    MINUTE,
    time_bucket,
    minutes_interval,
    seconds_between,
)
from frostdock.operators.grouping import combine_measures
from frostdock.operators.joins import lookup_join, many_to_many_join, semi_join
from frostdock.operators.ordered import SlicedWindow
from frostdock.operators.skew import find_skewed_keys, max_rows_per_key

# The names of an interval's start and end columns.
Span = tuple[str, str]


def join_containing(
    inner: DataFrame,
    outer: DataFrame,
    keys: Sequence[str],
    inner_span: Span,
    outer_span: Span,
    bucket_minutes: int = HOUR,
) -> DataFrame:
    """Join each inner interval to every outer interval with the same key that contains it.

    Outer intervals are exploded into every time bucket they overlap, and inner intervals are
    bucketed by start time. This compares only nearby intervals and matches each pair once. Skewed
    buckets are split across tasks. Outer intervals should span only a few buckets.
    """
    start, end = outer_span
    buckets = F.sequence(
        time_bucket(start, bucket_minutes), time_bucket(end, bucket_minutes)
    )
    bucketed_outer = outer.filter(F.col(start) <= F.col(end)).withColumn(
        "_tick", F.explode(buckets)
    )
    bucketed_inner = inner.withColumn(
        "_tick", time_bucket(inner_span[0], bucket_minutes)
    )
    starts_inside, ends_inside = (
        F.col(c).between(F.col(start), F.col(end)) for c in inner_span
    )
    pairs = many_to_many_join(bucketed_inner, bucketed_outer, ["_tick", *keys])
    return pairs.filter(starts_inside & ends_inside).drop("_tick")


def sum_contained(
    inner: DataFrame, outer: DataFrame, keys: Sequence[str], span: Span
) -> DataFrame:
    """Sum the inner measure columns over ``join_containing`` matches without materializing them.

    ``span`` names the interval columns on both sides. The result has ``keys``, the other columns of
    ``outer``, and partial sums that the caller must aggregate. Runs in O(n log n) for any overlap.

    Within an hourly bucket, a row's position (``_place``) is the number of inner intervals that
    precede it in descending start order. An inner interval starts at or after an outer one if its
    position is lower: at the highest differing bit, it has 0 and the outer one has 1. Inner rows
    are therefore exploded by their 0 bits and outer rows by their 1 bits, then partitioned by the
    higher bits. A running sum ordered by end time enforces the end bound.
    """
    start, end = span
    measure_cols, outer_cols = (
        side.drop(*keys, *span).columns for side in (inner, outer)
    )
    inner_df = (
        inner.filter(all_not_null([*keys, *span]))
        .withColumns({start: F.least(*span), end: F.greatest(*span)})
        .withColumn("_tick", time_bucket(start, HOUR))
        .fillna(0, measure_cols)
    )
    outer_df = outer.filter(
        all_not_null(keys) & (F.col(start) <= F.col(end))
    ).withColumn(
        "_tick", F.explode(F.sequence(time_bucket(start, HOUR), time_bucket(end, HOUR)))
    )
    bucket_keys = [*keys, "_tick"]
    is_outer = F.isnotnull("_copies") & F.coalesce(*measure_cols).isNull()
    # Skip buckets in which no inner interval starts: they add nothing and need not be sorted.
    inputs = [
        inner_df,
        semi_join(outer_df, inner_df, ["_tick", *keys]).withColumn("_copies", F.lit(1)),
    ]
    aggregated = combine_measures(inputs, [*bucket_keys, *span, *outer_cols])
    tiled = _assign_tiles(aggregated, bucket_keys, is_outer).withColumn(
        "_is_outer", is_outer
    )

    by_start = Window.partitionBy(*bucket_keys, "_tile").orderBy(
        F.desc(start), "_is_outer"
    )
    full_window = by_start.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    inner_count = F.count_if(~F.col("_is_outer"))
    ranked = tiled.select(
        "*",
        inner_count.over(by_start.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "_place"
        ),
        inner_count.over(full_window).alias("_last_place"),
    )
    exploded = (
        ranked.withColumn(
            "_bit", F.explode(F.sequence(F.lit(0), F.length(F.bin("_last_place")) - 1))
        )
        .filter(F.getbit("_place", "_bit").cast("boolean") == F.col("_is_outer"))
        .withColumn("_above", F.expr("shiftright(_place, _bit + 1)"))
    )
    by_end = Window.partitionBy(*bucket_keys, "_tile", "_bit", "_above").orderBy(
        end, "_is_outer"
    )
    sums = (
        (F.sum(name).over(by_end) * F.col("_copies")).alias(name)
        for name in measure_cols
    )
    return exploded.select(*keys, *outer_cols, *sums).filter(all_not_null(measure_cols))


def filter_after_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    within_minutes: int,
    how: str = "left_semi",
) -> DataFrame:
    """Return rows from 0 to ``within_minutes`` (inclusive) after an event with the same key.

    ``time_cols`` names the row and event timestamp columns. Pass ``how="left_anti"`` for the
    complement. Events in one bucket of ``within_minutes`` cover a contiguous interval, so each row
    is compared with at most two intervals.
    """
    row_time, event_time = time_cols
    event_ranges = (
        events.groupBy(*keys, time_bucket(event_time, within_minutes).alias("_tick"))
        .agg(F.min(event_time).alias("_first"), F.max(event_time).alias("_last"))
        .withColumn("_tick", F.explode(F.array("_tick", F.col("_tick") + 1)))
        .withColumnsRenamed({key: f"_event_{key}" for key in keys})
    )
    join_conditions = [
        time_bucket(row_time, within_minutes) == F.col("_tick"),
        *(F.col(key) == F.col(f"_event_{key}") for key in keys),
        F.col(row_time).between(
            F.col("_first"), F.col("_last") + minutes_interval(within_minutes)
        ),
    ]
    return df.join(event_ranges, join_conditions, how)


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], span: Span, gap_minutes: int
) -> DataFrame:
    """Sessionize each key's intervals at most ``gap_minutes`` apart, summing all other columns.

    The result can be merged incrementally with later intervals. Intervals that start in the same
    bucket of ``gap_minutes`` always share a session, so they are pre-aggregated before the shuffle.
    The window then sees at most one row per time bucket, even for a skewed key.
    """
    start, end = span
    sums = [
        F.sum(name).alias(name)
        for name in intervals.columns
        if name not in (*keys, *span)
    ]
    aggs = [F.min(start).alias(start), F.max(end).alias(end), *sums]
    bucketed = intervals.groupBy(
        *keys, time_bucket(start, gap_minutes).alias("_tick")
    ).agg(*aggs)

    by_bucket = Window.partitionBy(*keys).orderBy("_tick")
    prev_max_end = F.max(end).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    return (
        bucketed.withColumn(
            "_after_gap", F.col(start) > prev_max_end + minutes_interval(gap_minutes)
        )
        .withColumn("_session", F.count_if("_after_gap").over(by_bucket))
        .groupBy(*keys, "_session")
        .agg(*aggs)
        .drop("_session")
    )


def measure_coverage(
    intervals: DataFrame, keys: Sequence[str], span: Span
) -> DataFrame:
    """Measure the union of each key's intervals, which must not end before they start.

    ``stretches`` counts the contiguous ranges formed by overlapping or adjacent intervals.
    ``booked_seconds`` sums the interval durations and ``covered_seconds`` sums the range durations,
    both as exact decimals.
    """
    start, end = span
    longest_per_start = intervals.groupBy(*keys, start).agg(
        F.max(end).alias("_end"),
        F.sum(seconds_between(F.col(start), F.col(end))).alias("_booked"),
    )
    by_start = SlicedWindow(
        keys, [start], time_bucket(start, MINUTE), find_skewed_keys(intervals, keys)
    )
    with_prev_max_end = by_start.before(
        longest_per_start, "_reach", F.max, F.col("_end")
    )
    newly_covered = seconds_between(
        F.greatest(start, "_reach"), F.greatest("_end", "_reach")
    )
    return with_prev_max_end.groupBy(*keys).agg(
        F.count_if(F.isnull("_reach") | (F.col(start) > F.col("_reach"))).alias(
            "stretches"
        ),
        F.sum("_booked").alias("booked_seconds"),
        F.sum(newly_covered).alias("covered_seconds"),
    )


def _assign_tiles(df: DataFrame, keys: Sequence[str], is_outer: Column) -> DataFrame:
    """Salt and replicate skewed keys so each inner/outer row pair shares exactly one ``_tile``."""
    max_rows = max_rows_per_key(df.sparkSession)
    key_counts = df.groupBy(*keys).agg(
        F.greatest(F.count_if(is_outer), F.count_if(~is_outer)).alias("_rows")
    )
    num_salts = F.ceil(F.coalesce("_rows", F.lit(1)) / max_rows)
    salt = F.pmod(F.xxhash64(*df.columns), num_salts)
    other_salt = F.col("_other")
    return (
        lookup_join(
            df, key_counts.filter(F.col("_rows") > max_rows), keys, nulls_match=True
        )
        .withColumn("_other", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .withColumn(
            "_tile",
            F.when(is_outer, salt * num_salts + other_salt).otherwise(
                other_salt * num_salts + salt
            ),
        )
        .drop("_rows", "_other")
    )
