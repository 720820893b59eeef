"""Derive work intervals for EWM tasks, using detail timestamps where available."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostdock.functions.conditions import first_matching_label
from frostdock.functions.labour import is_person, is_valid_duration
from frostdock.functions.measures import coalesce_zero
from frostdock.functions.times import minutes_between, wall_time, year_and_month
from frostdock.operators.joins import lookup_join, salted_join
from frostdock.periods import ALL_TIME, Period
from frostdock.plans.ewm.tasks import (
    TASK_KEY,
    get_details_by_type,
    has_code,
    is_break,
    is_replenishment,
    is_work,
    resolved_tasks,
)
from frostdock.plans.grains import MONTH_KEY, WORKER_MONTH_KEY
from frostdock.sources.warehouse import Warehouse

# Task codes grouped by the detail type that their lines are built from.
_CODES_BY_DETAIL_TYPE = {
    "PICK": ("BP", "BK", "PL", "OP", "RP"),
    "PUTAWAY": ("PW",),
    "MISC": ("BL", "SP"),
}

_TASK_ATTRIBUTES = (
    "task_number",
    *WORKER_MONTH_KEY,
    "detail_code",
    "master_code_sysid",
)


def build_task_lines(
    warehouse: Warehouse, task_filter: Column, period: Period = ALL_TIME
) -> DataFrame:
    """Return one row per detail of each matching human task, or a single row if it has none.

    ``start_time`` and ``end_time`` come from the detail, each falling back to the header if
    missing. Lines with invalid ``line_minutes`` are dropped. A replenishment logically has a line
    for every combination of its RP and PICK details. This cross product is not materialized: a
    PICK detail's ``minutes`` are its ``line_minutes`` multiplied by the number of RP details.
    """
    detail_type_conditions = {
        name: has_code(*codes) for name, codes in _CODES_BY_DETAIL_TYPE.items()
    }
    tasks = _get_human_tasks(warehouse, task_filter, period).withColumn(
        "detail_type", first_matching_label(detail_type_conditions, otherwise=None)
    )
    tasks = _with_detail_count(
        tasks, get_details_by_type(warehouse, period, "RP")
    ).withColumn(
        "detail_count", F.when(has_code("RP"), F.col("detail_count")).otherwise(1)
    )
    has_timestamps = F.col("detail_type") != "MISC"
    details = get_details_by_type(warehouse, period, *_CODES_BY_DETAIL_TYPE).select(
        *TASK_KEY,
        "detail_type",
        "detail_sysid",
        "customer_sysid",
        F.when(has_timestamps, F.col("scanned_timestamp")).alias("start_time"),
        F.when(has_timestamps, F.col("completion_timestamp")).alias("end_time"),
    )
    lines = salted_join(
        tasks,
        details,
        [*TASK_KEY, "detail_type"],
        spread_by=["detail_sysid"],
        keep_unmatched=True,
    ).withColumns(
        {
            "start_time": F.coalesce("start_time", "task_lock_timestamp"),
            "end_time": F.coalesce("end_time", "task_completion_timestamp"),
        }
    )
    return (
        lines.withColumn("line_minutes", minutes_between("start_time", "end_time"))
        .filter(is_valid_duration("line_minutes"))
        .withColumn("minutes", F.col("line_minutes") * F.col("detail_count"))
    )


def build_task_intervals(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Sum the minutes of work lines by task, start time and end time.

    ``inflated_minutes`` weights linked lines by the current system-wide PICK row count.
    """
    lines = _with_total_pick_count(
        build_task_lines(warehouse, is_work(), period), warehouse
    )
    return (
        with_inflated_minutes(lines, warehouse, period)
        .groupBy("task_number_sysid", "start_time", "end_time", *_TASK_ATTRIBUTES)
        .agg(
            F.sum("minutes").alias("minutes"),
            F.sum("weighted_minutes").alias("inflated_minutes"),
        )
    )


def get_deductible_breaks(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Return the deductible breaks. ``weighted_minutes`` counts a break once per MISC detail."""
    breaks = _get_human_tasks(
        warehouse, is_break() & is_valid_duration("minutes"), period
    )
    return _with_detail_count(
        breaks, get_details_by_type(warehouse, period, "MISC")
    ).select(
        "task_number_sysid",
        "task_number",
        *WORKER_MONTH_KEY,
        "detail_code",
        F.col("task_lock_timestamp").alias("start_time"),
        F.col("task_completion_timestamp").alias("end_time"),
        "minutes",
        (F.col("minutes") * F.col("detail_count")).alias("weighted_minutes"),
    )


def with_inflated_minutes(
    lines: DataFrame, warehouse: Warehouse, period: Period
) -> DataFrame:
    """Add ``linked_lines`` and the historically published ``weighted_minutes`` to each line.

    A replenishment line is *linked* if its RP detail references its own PICK detail. Published
    hours counted such a line once per PICK row in the entire system. ``lines`` must provide that
    count in ``picks``, which is applied as a weight to avoid materializing the duplicate rows.
    """
    link_counts = (
        get_details_by_type(warehouse, period, "RP")
        .groupBy(*TASK_KEY, F.col("pick_task_detail_sysid").alias("detail_sysid"))
        .agg(F.count("*").alias("links"))
    )
    linked_line_count = coalesce_zero(F.when(has_code("RP"), F.col("links")))
    weighted_minutes = F.col("minutes") + linked_line_count * F.col("line_minutes") * (
        coalesce_zero("picks") - 1
    )
    lines_with_links = lookup_join(lines, link_counts, ["detail_sysid", *TASK_KEY])
    return lines_with_links.withColumns(
        {"linked_lines": linked_line_count, "weighted_minutes": weighted_minutes}
    )


def with_picks_at_closing(
    lines: DataFrame, warehouse: Warehouse, closed_at: datetime | None
) -> DataFrame:
    """Add ``picks``, the PICK row count of all tasks locked before the line's month was closed.

    The cutoff is ``closed_at`` if given, otherwise month end. Later tasks do not affect the count.
    """
    headers = warehouse.table("ewm_task_header").filter(
        F.isnotnull("task_lock_timestamp")
    )
    if closed_at:
        headers = headers.filter(F.col("task_lock_timestamp") < wall_time(closed_at))
    pick_counts = (
        get_details_by_type(warehouse, ALL_TIME, "PICK")
        .groupBy("task_number_sysid")
        .count()
    )
    headers_with_counts = headers.join(pick_counts, "task_number_sysid")
    if closed_at:
        return lines.withColumn(
            "picks", headers_with_counts.agg(F.sum("count")).scalar()
        )
    by_month = headers_with_counts.withColumns(
        year_and_month("task_lock_timestamp")
    ).groupBy(*MONTH_KEY)
    cumulative_picks = by_month.agg(
        F.sum(F.sum("count")).over(Window.orderBy(*MONTH_KEY)).alias("picks")
    )
    return lookup_join(lines, cumulative_picks, MONTH_KEY)


def compute_replenishment_weights(
    warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Return each replenishment's minutes alongside the historically published inflated figure."""
    lines = _with_total_pick_count(
        build_task_lines(warehouse, is_replenishment(), period), warehouse
    )
    agg_exprs = (
        F.sum(name).alias(name)
        for name in ("minutes", "linked_lines", "weighted_minutes")
    )
    inflated_lines = with_inflated_minutes(lines, warehouse, period)
    return inflated_lines.groupBy("task_number_sysid", *WORKER_MONTH_KEY).agg(
        *agg_exprs
    )


def _with_total_pick_count(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    total_pick_count = (
        get_details_by_type(warehouse, ALL_TIME, "PICK").agg(F.count("*")).scalar()
    )
    return lines.withColumn("picks", total_pick_count)


def _get_human_tasks(
    warehouse: Warehouse, task_filter: Column, period: Period
) -> DataFrame:
    return warehouse.shared(resolved_tasks, period).filter(
        is_person("user_name") & task_filter
    )


def _with_detail_count(tasks: DataFrame, details: DataFrame) -> DataFrame:
    """Add ``detail_count``, the number of ``details`` rows per task, or 1 if there are none."""
    tasks_with_counts = tasks.join(
        details.groupBy(*TASK_KEY).count(), list(TASK_KEY), "left"
    )
    return tasks_with_counts.withColumn(
        "detail_count", F.coalesce("count", F.lit(1))
    ).drop("count")
