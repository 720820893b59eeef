"""EWM labour minutes, aggregated by worker and month.

Task lines and break deductions are unioned and summed in a single aggregation. Measures are whole
minutes, and are null if the worker has no task of the corresponding type in the month.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock.functions.measures import coalesce_zero, total
from frostdock.operators.grouping import union_by_name
from frostdock.operators.intervals import sum_contained
from frostdock.operators.joins import flag_not_in
from frostdock.periods import ALL_TIME, Period
from frostdock.plans.ewm.double_stacks import double_stacks
from frostdock.plans.ewm.intervals import (
    get_deductible_breaks,
    build_task_lines,
    with_inflated_minutes,
    with_picks_at_closing,
)
from frostdock.plans.ewm.tasks import (
    TASK_TYPE_COLUMNS,
    TASK_KEY,
    is_bulk_pick,
    is_case_pick,
    is_freezer_move,
    is_freezing,
    is_pick_line,
    is_work,
)
from frostdock.plans.grains import MONTH_KEY, WORKER_MONTH_KEY
from frostdock.sources.warehouse import Warehouse

_INTERVAL_COLUMNS = ("start_time", "end_time")


def compute_net_minutes(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Compute ``gross``, weighted ``breaks`` and ``net`` minutes per worker and month worked."""
    deductions = _compute_break_deductions(
        get_deductible_breaks(warehouse, period), _get_pick_intervals(warehouse, period)
    )
    entries = union_by_name(_get_costed_lines(warehouse, is_work(), period), deductions)
    return _with_net_minutes(
        entries.groupBy(*WORKER_MONTH_KEY).agg(*_work_aggregates())
    )


def compute_case_pick_minutes(
    warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Compute ``case_pick_gross``, net ``case_pick`` and ``bulk_pick`` per worker and month.

    Only worker-months with picks are returned. All three measures exclude double stacks.
    """
    lines = _get_costed_lines(warehouse, is_case_pick() | is_bulk_pick(), period)
    entries = _build_entries_with_single_flag(lines, warehouse, period)
    bulk_pick = _sum_minutes(is_bulk_pick() & F.col("single")).alias("bulk_pick")
    totals = entries.groupBy(*WORKER_MONTH_KEY).agg(
        *_case_pick_aggregates(is_case_pick()), bulk_pick
    )
    return _with_case_pick_minutes(totals)


def compute_blast_freeze_minutes(
    warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Compute the one or two ``blast_freeze_subtotals`` per worker-month with blast-freeze work."""
    lines = _get_costed_lines(warehouse, is_freezer_move() | is_freezing(), period)
    return lines.groupBy(*WORKER_MONTH_KEY).agg(_blast_freeze_subtotals())


def activity_minutes(
    warehouse: Warehouse,
    period: Period = ALL_TIME,
    *,
    count_bulk_picks: bool = False,
    inflate_replenishments: bool = False,
    closed_at: datetime | None = None,
) -> DataFrame:
    """Compute ``net``, ``case_pick``, ``blast_freeze`` and ``handling`` per worker and month.

    Handling is the remainder of ``net``, computed once per blast-freeze subtotal and summed. With
    two subtotals, the activities therefore exceed ``net``. They can also exceed it because order
    picks and work up to go-live day count towards an activity, but not towards the total.

    ``count_bulk_picks`` and ``inflate_replenishments`` enable legacy rules, to reproduce months
    that were closed under them. Inflation depends on the closing time, ``closed_at``, which
    defaults to the end of each month.
    """
    pick_condition = (
        (is_case_pick() | is_bulk_pick()) if count_bulk_picks else is_case_pick()
    )
    lines = warehouse.shared(costed_lines, period)
    if inflate_replenishments:
        lines = with_picks_at_closing(lines, warehouse, closed_at)
        inflated_lines = with_inflated_minutes(lines, warehouse, period)
        lines = inflated_lines.withColumn("minutes", F.col("weighted_minutes"))
    totals = (
        _build_entries_with_single_flag(lines, warehouse, period)
        .groupBy(*WORKER_MONTH_KEY)
        .agg(
            *_work_aggregates(),
            *_case_pick_aggregates(pick_condition),
            _blast_freeze_subtotals(),
        )
    )
    subtotals = F.col("blast_freeze_subtotals")
    remaining_minutes = F.greatest(F.size(subtotals), F.lit(1)) * (
        F.col("net") - coalesce_zero("case_pick")
    )
    return (
        _with_case_pick_minutes(_with_net_minutes(totals))
        .withColumn(
            "blast_freeze", F.get(subtotals, 0) + coalesce_zero(F.get(subtotals, 1))
        )
        .withColumn("handling", remaining_minutes - coalesce_zero("blast_freeze"))
    )


def costed_lines(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the lines of all task types that contribute to at least one measure."""
    is_costed = is_work() | is_case_pick() | is_freezer_move() | is_freezing()
    return build_task_lines(warehouse, is_costed, period).select(
        *WORKER_MONTH_KEY,
        *TASK_KEY,
        *TASK_TYPE_COLUMNS,
        *_INTERVAL_COLUMNS,
        "task_number",
        "detail_sysid",
        "customer_sysid",
        "line_minutes",
        "minutes",
    )


def _get_costed_lines(
    warehouse: Warehouse, condition: Column, period: Period
) -> DataFrame:
    return warehouse.shared(costed_lines, period).filter(condition)


def _get_pick_intervals(warehouse: Warehouse, period: Period) -> DataFrame:
    lines = _get_costed_lines(warehouse, is_pick_line(), period)
    return lines.select(
        *WORKER_MONTH_KEY, *_INTERVAL_COLUMNS, "task_number_sysid", "task_number"
    ).distinct()


def _compute_break_deductions(
    breaks: DataFrame, pick_intervals: DataFrame
) -> DataFrame:
    """Sum the breaks contained in each distinct pick interval of the same worker and month."""
    weighted_minutes = F.col("weighted_minutes").alias("weighted_break_minutes")
    return sum_contained(
        breaks.select(
            *WORKER_MONTH_KEY,
            *_INTERVAL_COLUMNS,
            weighted_minutes,
            F.col("minutes").alias("break_minutes"),
        ),
        pick_intervals.drop("task_number_sysid"),
        WORKER_MONTH_KEY,
        _INTERVAL_COLUMNS,
    )


def _build_entries_with_single_flag(
    lines: DataFrame, warehouse: Warehouse, period: Period
) -> DataFrame:
    """Union task totals and break deductions, flagging non-double-stack tasks as ``single``.

    A break whose own task number matches a double stack has no unweighted minutes deducted.
    """
    double_stack_tasks = warehouse.shared(double_stacks, period)
    breaks = flag_not_in(
        get_deductible_breaks(warehouse, period),
        double_stack_tasks,
        MONTH_KEY,
        "task_number",
        flag="single",
    )
    breaks = breaks.withColumn("minutes", F.when(F.col("single"), F.col("minutes")))
    deductions = _compute_break_deductions(
        breaks, _get_pick_intervals(warehouse, period)
    )
    group_keys = [*WORKER_MONTH_KEY, "task_number", *TASK_TYPE_COLUMNS]
    task_totals = lines.groupBy(*group_keys).agg(F.sum("minutes").alias("minutes"))
    return flag_not_in(
        union_by_name(task_totals, deductions),
        double_stack_tasks,
        MONTH_KEY,
        "task_number",
        flag="single",
    )


def _sum_minutes(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("minutes")))


def _work_aggregates() -> list[Column]:
    return [
        _sum_minutes(is_work()).alias("gross"),
        total("weighted_break_minutes").alias("breaks"),
    ]


def _with_net_minutes(totals: DataFrame) -> DataFrame:
    return totals.withColumn("net", F.col("gross") - F.col("breaks"))


def _case_pick_aggregates(pick_condition: Column) -> list[Column]:
    unweighted_breaks = F.when(F.col("single"), F.col("break_minutes"))
    return [
        _sum_minutes(pick_condition & F.col("single")).alias("case_pick_gross"),
        total(unweighted_breaks).alias("case_pick_breaks"),
    ]


def _with_case_pick_minutes(totals: DataFrame) -> DataFrame:
    net = F.col("case_pick_gross") - F.col("case_pick_breaks")
    return totals.withColumn("case_pick", net).drop("case_pick_breaks")


def _blast_freeze_subtotals() -> Column:
    """Build an array of the freezer-move and freezing totals. Equal totals count as duplicates."""
    subtotals = F.array(_sum_minutes(is_freezer_move()), _sum_minutes(is_freezing()))
    return F.array_distinct(F.array_compact(subtotals)).alias("blast_freeze_subtotals")
