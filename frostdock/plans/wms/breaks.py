"""Deductions for breaks taken while a pick task was open."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.operators.intervals import join_containing, sum_contained
from frostdock.plans.grains import WORKER_MONTH_KEY
from frostdock.plans.wms.tasks import has_code, get_worked_tasks

# Rows that match on these columns are duplicates of the same break or pick line.
_BREAK_DEDUP_KEY = (
    *WORKER_MONTH_KEY,
    "customer_id",
    "task_id",
    "qualifier_type",
    "lock_date",
    "lock_time",
    "lock_datetime",
    "quantity_date",
    "quantity_datetime",
)
_PICK_DETAIL_COLUMNS = ("quantity_time", "ticket_id", "license")
_PICK_LINE_DEDUP_KEY = (*_BREAK_DEDUP_KEY, *_PICK_DETAIL_COLUMNS)
_INTERVAL_COLUMNS = ("lock_datetime", "quantity_datetime")


def get_distinct_breaks(tasks: DataFrame) -> DataFrame:
    """Return the deduplicated breaks among worked tasks, including non-billable ones."""
    breaks = get_worked_tasks(tasks.filter(has_code(*rules.BREAK_CODES)))
    return breaks.select(*_BREAK_DEDUP_KEY, "minutes").distinct()


def get_distinct_pick_lines(tasks: DataFrame) -> DataFrame:
    """Return deduplicated worked tasks that can contain a break, including non-billable ones."""
    pick_lines = get_worked_tasks(tasks.filter(has_code(*rules.PICK_LINE_CODES)))
    return pick_lines.select(*_PICK_LINE_DEDUP_KEY).distinct()


def select_breaks_and_pick_lines(tasks: DataFrame) -> DataFrame:
    """Select breaks and pick lines in one scan, projected so that duplicates are identical rows."""
    breaks_and_picks = get_worked_tasks(
        tasks.filter(has_code(*rules.BREAK_CODES, *rules.PICK_LINE_CODES))
    )
    is_pick = has_code(*rules.PICK_LINE_CODES)
    detail_columns = (
        F.when(is_pick, F.col(name)).alias(name) for name in _PICK_DETAIL_COLUMNS
    )
    return breaks_and_picks.select(*_BREAK_DEDUP_KEY, *detail_columns, "minutes")


def sum_breaks(
    breaks: DataFrame, pick_lines: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return partial sums of deductible minutes as ``breaks``.

    Sums are grouped by worker, month and the ``group_by`` columns of ``pick_lines``.
    """
    return sum_contained(
        breaks.select(
            *WORKER_MONTH_KEY, *_INTERVAL_COLUMNS, F.col("minutes").alias("breaks")
        ),
        pick_lines.select(*WORKER_MONTH_KEY, *_INTERVAL_COLUMNS, *group_by),
        WORKER_MONTH_KEY,
        _INTERVAL_COLUMNS,
    )


def compute_break_deductions(tasks: DataFrame) -> DataFrame:
    """Join each break to every pick line of the same worker and month that fully contains it.

    A break inside two pick lines is deducted from both, since both include its minutes. A break
    that only partially overlaps a pick line is not deducted. Hours calculations need only the sums,
    which ``sum_breaks`` provides.
    """
    breaks = get_distinct_breaks(tasks).select(
        *WORKER_MONTH_KEY,
        F.col("task_id").alias("break_task_id"),
        F.col("lock_datetime").alias("break_start"),
        F.col("quantity_datetime").alias("break_end"),
        F.col("minutes").alias("break_minutes"),
    )
    pick_lines = get_distinct_pick_lines(tasks).select(
        *WORKER_MONTH_KEY, "task_id", "customer_id", *_INTERVAL_COLUMNS
    )
    pairs = join_containing(
        breaks,
        pick_lines,
        WORKER_MONTH_KEY,
        ("break_start", "break_end"),
        _INTERVAL_COLUMNS,
    )
    return pairs.select(
        *WORKER_MONTH_KEY,
        "task_id",
        "customer_id",
        "break_task_id",
        "break_start",
        "break_minutes",
    )
