"""Read-only audit reports on the effects of loads and repairs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock.functions.conditions import all_not_null, first_matching_label
from frostdock.functions.times import before_day
from frostdock.operators.grouping import combine_measures, union_by_name
from frostdock.operators.joins import lookup_join, anti_join
from frostdock.plans.loads.history import ORDER_HISTORY
from frostdock.plans.loads.repair import INVENTORY_REPAIR, DateWindow
from frostdock.sources.feeds import (
    BACKUP_EXTRACT,
    BASE_EXTRACT,
    MAINTENANCE_TIME_COLUMN,
    ORDER_FEED,
    Feed,
)


def summarize_order_row_outcomes(archive: DataFrame) -> DataFrame:
    """Count the dropped, undated, updated and inserted rows in each order landing file."""
    raw_key = ORDER_HISTORY.unique_in_file
    key_counts = (
        ORDER_FEED.decode(archive)
        .groupBy("dl_file_name", *raw_key)
        .agg(F.count("*").alias("rows_read"), F.min("ship_date").alias("ship_date"))
    )
    quality_checks = {
        "null_key_rows": ~all_not_null(raw_key),
        "repeated_key_rows": F.col("rows_read") > 1,
        "undated_rows": F.isnull("ship_date"),
    }
    key_counts = key_counts.withColumn(
        "fate", first_matching_label(quality_checks, otherwise="merged_rows")
    )
    outcome_counts = key_counts.select(
        "dl_file_name",
        "rows_read",
        *(
            F.when(F.col("fate") == outcome, F.col("rows_read")).alias(outcome)
            for outcome in (*quality_checks, "merged_rows")
        ),
    )
    # A key's rows count as inserts in the first file that contains it, and as updates afterwards.
    insert_counts = (
        key_counts.filter(F.col("fate") == "merged_rows")
        .groupBy(*ORDER_FEED.key, "dl_file_name")
        .agg(F.count("*").alias("inserted_rows"))
        .groupBy(*ORDER_FEED.key)
        .agg(F.min(F.struct("dl_file_name", "inserted_rows")).alias("first"))
        .select("first.*")
    )
    return (
        combine_measures([outcome_counts, insert_counts], ["dl_file_name"])
        .fillna(0)
        .withColumn("updated_rows", F.col("merged_rows") - F.col("inserted_rows"))
        .select(
            "dl_file_name",
            "rows_read",
            *quality_checks,
            "updated_rows",
            "inserted_rows",
        )
    )


def compare_extracts(
    feed: Feed, archive: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Compare the base and backup extracts by key, flagging changes in ``compare_columns``."""

    def build_aggregates(extract_name: str) -> list[Column]:
        in_extract = F.col("extract_name") == extract_name
        # Timestamps and values are only compared for keys with exactly one row in each extract.
        return [
            F.count_if(in_extract).alias(f"{extract_name}_rows"),
            F.min(F.when(in_extract, F.col(MAINTENANCE_TIME_COLUMN))).alias(
                f"{extract_name}_time"
            ),
            F.min(F.when(in_extract, F.struct(*compare_columns))).alias(
                f"{extract_name}_values"
            ),
        ]

    key = feed.key
    comparison = (
        feed.decode(archive)
        .groupBy(*key)
        .agg(*build_aggregates(BASE_EXTRACT), *build_aggregates(BACKUP_EXTRACT))
    )
    base_rows = F.col("base_rows")
    backup_rows = F.col("backup_rows")
    verdict_conditions = {
        "null_key": ~all_not_null(key),
        "missing": backup_rows == 0,
        "new": base_rows == 0,
        "ambiguous": (base_rows > 1) | (backup_rows > 1),
        "undated": ~all_not_null(["base_time", "backup_time"]),
        "newer": F.col("backup_time") > F.col("base_time"),
        "older": F.col("backup_time") < F.col("base_time"),
    }
    is_comparable = all_not_null(key) & (base_rows == 1) & (backup_rows == 1)
    return comparison.select(
        *key,
        base_rows,
        backup_rows,
        first_matching_label(verdict_conditions, otherwise="same_time").alias(
            "verdict"
        ),
        F.when(is_comparable, F.col("base_values") != F.col("backup_values")).alias(
            "changed"
        ),
    )


def preview_inventory_repair(
    target: DataFrame, snapshot: DataFrame, window: DateWindow, today: date
) -> DataFrame:
    """Dry-run a first repair from the decoded snapshot, counting ``rows`` per lot and ``effect``.

    Target rows are ``quarantined``, ``untouched`` or overwritten: ``overwritten_by_newer``,
    ``overwritten_by_older``, or just ``overwritten`` if the timestamps are equal or the target's is
    null. Lots missing from the target are ``inserted``. Both updates and inserts are ``held_back``
    if the lot's latest version has no timestamp or is from today.
    """
    feed = INVENTORY_REPAIR.feed
    key = INVENTORY_REPAIR.feed.key
    latest_versions = INVENTORY_REPAIR.choose_rows(snapshot).select(
        *key,
        F.col(MAINTENANCE_TIME_COLUMN).alias("offered"),
        before_day(MAINTENANCE_TIME_COLUMN, today).eqNullSafe(True).alias("applies"),
    )
    existing_row_effects = {
        "quarantined": F.isnull("applies")
        & F.col(feed.maintenance_date).between(*window),
        "untouched": F.isnull("applies"),
        "held_back": ~F.col("applies"),
        "overwritten_by_newer": F.col("offered") > F.col(MAINTENANCE_TIME_COLUMN),
        "overwritten_by_older": F.col("offered") < F.col(MAINTENANCE_TIME_COLUMN),
    }
    new_row_effect = F.when(F.col("applies"), "inserted").otherwise("held_back")
    effects = union_by_name(
        lookup_join(target, latest_versions, key).withColumn(
            "effect",
            first_matching_label(existing_row_effects, otherwise="overwritten"),
        ),
        anti_join(latest_versions, target, key).withColumn("effect", new_row_effect),
    )
    return effects.groupBy(*key, "effect").agg(F.count("*").alias("rows"))
