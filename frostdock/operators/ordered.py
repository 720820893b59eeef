"""Running aggregates, as-of joins and ranks over keys too large for one window partition."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from frostdock.functions.conditions import all_not_null
from frostdock.functions.measures import coalesce_zero
from frostdock.functions.times import HOUR, time_bucket
from frostdock.operators.grouping import union_by_name
from frostdock.operators.joins import lookup_join
from frostdock.operators.skew import find_skewed_keys

# An aggregate function that can merge its own partial results: F.min, F.max or F.sum.
Combine = Callable[[str], Column]


@dataclass(frozen=True)
class SlicedWindow:
    """Like ``Window.partitionBy(keys).orderBy(order)``, but sorts skewed keys in parallel.

    Skewed keys are split into slices. A first pass aggregates each slice and computes a running
    aggregate across slices. Each slice is then seeded with the aggregate of the preceding slices
    and sorted independently.

    Attributes:
        slice_by: Must be non-decreasing in ``order``, e.g. the hourly bucket of a timestamp.
        crowded: The skewed keys to slice, from ``find_skewed_keys``. They do not affect the result,
            so they can be computed from whichever form of the input is cheapest.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column
    crowded: DataFrame

    def before(
        self, df: DataFrame, output_col: str, agg_func: Combine, value: Column
    ) -> DataFrame:
        """Aggregate ``value`` over the key's preceding rows into ``output_col`` (null if none)."""
        return self._accumulate(df, output_col, agg_func, value, F.asc)

    def after(
        self, df: DataFrame, output_col: str, agg_func: Combine, value: Column
    ) -> DataFrame:
        """Aggregate ``value`` over the key's following rows into ``output_col`` (null if none)."""
        return self._accumulate(df, output_col, agg_func, value, F.desc)

    def _accumulate(
        self,
        df: DataFrame,
        output_col: str,
        agg_func: Combine,
        value: Column,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        keys = self.keys
        sliced = lookup_join(df, self.crowded, keys, nulls_match=True).withColumns(
            {"_slice": F.when(F.isnotnull("_rows"), self.slice_by), "_value": value}
        )
        # Spark can often push a semi join below the upstream aggregation. The first pass then
        # shuffles only skewed keys, and is eliminated when there are none.
        slice_seeds = (
            lookup_join(df, self.crowded, keys, "left_semi", nulls_match=True)
            .withColumns({"_slice": self.slice_by, "_value": value})
            .groupBy(*keys, "_slice")
            .agg(agg_func("_value").alias("_value"), F.lit(True).alias("_carried"))
            .withColumn(
                "_value",
                agg_func("_value").over(
                    _preceding_rows_window(keys, direction("_slice"))
                ),
            )
            .filter(F.isnotnull("_value"))
        )
        slice_window = _preceding_rows_window(
            [*keys, "_slice"], F.desc("_carried"), *map(direction, self.order)
        )
        return (
            union_by_name(sliced, slice_seeds)
            .withColumn(output_col, agg_func("_value").over(slice_window))
            .filter(F.isnull("_carried"))
            .drop("_rows", "_slice", "_value", "_carried")
        )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before the row's timestamp.

    Ties are broken by the highest values in the other event columns, from left to right. Rows and
    events are unioned into one timeline to avoid joining each row to all earlier events.
    """
    payload = [
        event_time,
        *(name for name in events.columns if name not in (*keys, event_time)),
    ]
    timeline = union_by_name(
        events.select(
            *keys, F.col(event_time).alias(row_time), F.struct(payload).alias("_event")
        ),
        df.select(*keys, row_time, F.lit(True).alias("_asked")),
    ).filter(all_not_null([*keys, row_time]))
    per_timestamp = timeline.groupBy(*keys, row_time).agg(
        F.max("_event").alias("_event"), F.max("_asked").alias("_asked")
    )
    by_time = SlicedWindow(
        keys, [row_time], time_bucket(row_time, HOUR), find_skewed_keys(timeline, keys)
    )
    latest_events = (
        by_time.before(per_timestamp, "_earlier", F.max, F.col("_event"))
        .filter("_asked")
        .withColumn("_latest", F.coalesce("_event", "_earlier"))
    )
    return lookup_join(
        df, latest_events.select(*keys, row_time, "_latest.*"), [*keys, row_time]
    )


def with_rank(
    df: DataFrame, output_col: str, keys: Sequence[str], score: str
) -> DataFrame:
    """Add each row's ``RANK`` within its key by descending score. Scores must be finite."""
    score_counts = df.groupBy(*keys, score).agg(F.count("*").alias("_tied"))
    # Log-scale buckets about 0.1% wide keep the slices few enough to accumulate in one task,
    # regardless of the scale of the scores.
    score_bucket = F.signum(score) * F.floor(F.log1p(F.abs(score)) * 1000)
    by_score = SlicedWindow(keys, [score], score_bucket, find_skewed_keys(df, keys))
    running_counts = by_score.after(score_counts, "_higher", F.sum, F.col("_tied"))
    ranks = running_counts.select(
        *keys, score, (coalesce_zero("_higher") + 1).cast("int").alias(output_col)
    )
    return lookup_join(df, ranks, [*keys, score], nulls_match=True)


def _preceding_rows_window(
    partition_cols: Sequence[str], *order_cols: Column
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
