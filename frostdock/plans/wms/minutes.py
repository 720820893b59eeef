"""WMS labour in whole minutes per worker and month, optionally broken down by customer.

Every measure is additive, so tasks and break deductions are projected to narrow rows (*entries*)
and summed in a single aggregation. A measure is null for a key with no tasks of that type. This
distinguishes a worker with no case picks from one whose case picks total 0 minutes, and discards
deductions that have no matching gross minutes.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.measures import coalesce_zero
from frostdock.operators.grouping import combine_measures, union_by_name
from frostdock.operators.joins import flag_unlisted
from frostdock.periods import ALL_TIME, Period
from frostdock.plans.grains import (
    CUSTOMER_WORKER_MONTH_KEY,
    MONTH_KEY,
    WORKER_MONTH_KEY,
)
from frostdock.plans.wms.breaks import (
    get_distinct_breaks,
    get_distinct_pick_lines,
    sum_breaks,
)
from frostdock.plans.wms.double_stacks import (
    find_customer_double_stacks,
    worker_double_stacks,
)
from frostdock.plans.wms.tasks import (
    get_billable_tasks,
    get_costed_tasks,
    has_code,
    is_costed,
    read_period_tasks,
    with_location_counts,
)
from frostdock.sources.warehouse import Warehouse

_TASK_MEASURES = ("gross", "customer_gross", "at_freezers", "freezing")


def net_minutes(tasks: DataFrame) -> DataFrame:
    """Compute ``gross``, ``breaks`` and ``net`` minutes per worker and month with costed tasks."""
    deductions = sum_breaks(get_distinct_breaks(tasks), get_distinct_pick_lines(tasks))
    return with_net_minutes(
        combine_measures([build_gross_entries(tasks), deductions], WORKER_MONTH_KEY)
    )


def build_gross_entries(tasks: DataFrame) -> DataFrame:
    return get_costed_tasks(tasks).select(
        *WORKER_MONTH_KEY, F.col("minutes").alias("gross")
    )


def with_net_minutes(totals: DataFrame) -> DataFrame:
    """Drop totals with null ``gross``, default ``breaks`` to 0 and add ``net``."""
    return totals.filter(F.isnotnull("gross")).withColumns(
        {
            "breaks": coalesce_zero("breaks"),
            "net": _subtract_nullable("gross", "breaks"),
        }
    )


def compute_blast_freeze_minutes(
    warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Compute ``blast_freeze`` minutes per worker and month with billable tasks."""
    totals = combine_measures(
        [_build_task_entries(warehouse, period).drop("customer_id")], WORKER_MONTH_KEY
    )
    return totals.select(
        *WORKER_MONTH_KEY, _blast_freeze_minutes().alias("blast_freeze")
    )


def compute_case_pick_minutes(
    warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Compute case-pick minutes, gross and net of breaks, per worker and month with picks."""
    totals = _aggregate_by_worker(warehouse, period)
    return totals.select(
        *WORKER_MONTH_KEY,
        "case_pick_gross",
        _net_case_pick_minutes().alias("case_pick"),
    )


def activity_minutes(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Compute ``net`` minutes and their activity breakdown per worker and month with costed tasks.

    ``handling`` is ``net`` minus ``case_pick`` and ``blast_freeze``, and can be negative. When
    ``plant_id`` is null, all of a worker's time is handling. A worker with only uncosted tasks at
    a blast freezer still gets a row, with null ``net`` and ``handling``.
    """
    minutes = _aggregate_by_worker(warehouse, period).select(
        *WORKER_MONTH_KEY,
        "gross",
        coalesce_zero("breaks").alias("breaks"),
        _subtract_nullable("gross", "breaks").alias("net"),
        "case_pick_gross",
        _net_case_pick_minutes().alias("case_pick"),
        _blast_freeze_minutes().alias("blast_freeze"),
    )
    remainder = _subtract_nullable("net", "case_pick", "blast_freeze")
    return minutes.withColumn("handling", F.nvl2("plant_id", remainder, "net"))


def compute_customer_net_minutes(
    warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Compute ``gross``, ``breaks`` and the customer's minutes per customer, worker and month.

    ``customer_gross`` counts a costed task once per master location that matches its source or
    destination and is not a blast freezer, so it may not sum to the worker's ``gross``.
    ``customer_net`` deducts the breaks.
    """
    tasks = read_period_tasks(warehouse, period)
    deductions = sum_breaks(
        get_distinct_breaks(tasks), get_distinct_pick_lines(tasks), ["customer_id"]
    )
    totals = combine_measures(
        [_build_task_entries(warehouse, period), deductions], CUSTOMER_WORKER_MONTH_KEY
    )
    return totals.select(
        *CUSTOMER_WORKER_MONTH_KEY,
        "gross",
        "breaks",
        "customer_gross",
        _subtract_nullable("customer_gross", "breaks").alias("customer_net"),
    )


def customer_activity_minutes(
    warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Split ``customer_net`` into ``case_pick`` and ``handling`` per customer, worker and month.

    The customer double-stack rule determines which tasks are case picks, but the worker rule
    determines which pick lines have their breaks deducted.
    """
    flag_single = partial(
        flag_unlisted,
        listed=find_customer_double_stacks(warehouse, period),
        scope=["customer_id", "user_name", *MONTH_KEY],
        keys=["task_id", "plant_id"],
        flag="single",
    )
    tasks = _with_case_pick_gross(
        _compute_task_measures(warehouse, period), flag_single
    )
    entries = [tasks, warehouse.shared(_build_deduction_entries, period)]
    minutes = combine_measures(entries, CUSTOMER_WORKER_MONTH_KEY).select(
        *CUSTOMER_WORKER_MONTH_KEY,
        "customer_gross",
        _subtract_nullable("customer_gross", "breaks").alias("customer_net"),
        "case_pick_gross",
        _net_case_pick_minutes().alias("case_pick"),
    )
    return minutes.withColumn(
        "handling", _subtract_nullable("customer_net", "case_pick")
    )


def _compute_task_measures(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return each billable task with the measures that do not depend on other tasks."""
    is_freezer = F.col("qualifier") == rules.BLAST_FREEZER_QUALIFIER
    tasks = with_location_counts(
        get_billable_tasks(read_period_tasks(warehouse, period)),
        warehouse,
        freezers=is_freezer,
        others=~is_freezer,
    )
    minutes = F.col("minutes")
    freezer_count = F.col("freezers")
    non_freezer_count = F.col("others")
    return tasks.select(
        *CUSTOMER_WORKER_MONTH_KEY,
        "qualifier_type",
        "task_id",
        F.when(is_costed(), minutes).alias("gross"),
        F.when(
            is_costed() & (non_freezer_count > 0), minutes * non_freezer_count
        ).alias("customer_gross"),
        F.when(freezer_count > 0, minutes * freezer_count).alias("at_freezers"),
        F.when(has_code(rules.BLAST_FREEZE_CODE), minutes).alias("freezing"),
    )


def _build_task_entries(warehouse: Warehouse, period: Period) -> DataFrame:
    return _compute_task_measures(warehouse, period).select(
        *CUSTOMER_WORKER_MONTH_KEY, *_TASK_MEASURES
    )


def _with_case_pick_gross(
    tasks: DataFrame, flag_single: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return entries with ``case_pick_gross``. Only case picks are joined to the double stacks."""
    is_pick = has_code(*rules.CASE_PICK_CODES)
    picks = flag_single(tasks.filter(is_pick)).withColumn(
        "case_pick_gross", F.when(F.col("single"), F.col("gross"))
    )
    non_picks = tasks.filter(~is_pick.eqNullSafe(True))
    return union_by_name(picks, non_picks).select(
        *CUSTOMER_WORKER_MONTH_KEY, *_TASK_MEASURES, "case_pick_gross"
    )


def _build_deduction_entries(warehouse: Warehouse, period: Period) -> DataFrame:
    """Sum all ``breaks``, and those deducted from case picking, per customer, worker and month."""
    tasks = read_period_tasks(warehouse, period)
    pick_lines = _flag_single(get_distinct_pick_lines(tasks), warehouse, period)
    entries = sum_breaks(
        get_distinct_breaks(tasks), pick_lines, ["customer_id", "single"]
    ).select(
        *CUSTOMER_WORKER_MONTH_KEY,
        "breaks",
        F.when(F.col("single"), F.col("breaks")).alias("case_pick_breaks"),
    )
    return combine_measures([entries], CUSTOMER_WORKER_MONTH_KEY)


def _aggregate_by_worker(warehouse: Warehouse, period: Period) -> DataFrame:
    flag_single = partial(_flag_single, warehouse=warehouse, period=period)
    tasks = _with_case_pick_gross(
        _compute_task_measures(warehouse, period), flag_single
    )
    entries = [tasks, warehouse.shared(_build_deduction_entries, period)]
    return combine_measures(
        [df.drop("customer_id") for df in entries], WORKER_MONTH_KEY
    )


def _flag_single(entries: DataFrame, warehouse: Warehouse, period: Period) -> DataFrame:
    double_stacks = warehouse.shared(worker_double_stacks, period)
    return flag_unlisted(
        entries, double_stacks, scope=MONTH_KEY, keys=["task_id"], flag="single"
    )


def _net_case_pick_minutes() -> Column:
    return _subtract_nullable("case_pick_gross", "case_pick_breaks")


def _blast_freeze_minutes() -> Column:
    """Sum minutes at blast freezers and on freezing tasks, counting equal totals only once."""
    at_freezers = F.col("at_freezers")
    freezing = F.col("freezing")
    sum_if_different = F.when(at_freezers != freezing, at_freezers + freezing)
    return F.coalesce(sum_if_different, at_freezers, freezing)


def _subtract_nullable(total_column: str, *deduction_columns: str) -> Column:
    """Subtract deductions from a total, treating null deductions as 0. A null total stays null."""
    remainder = F.col(total_column)
    for column in deduction_columns:
        remainder -= coalesce_zero(column)
    return remainder
