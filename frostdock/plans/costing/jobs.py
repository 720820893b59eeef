"""Costing jobs. Each overwrites only the requested months in its tables under ``output``.

Jobs are safe to interrupt and rerun. Each table is committed atomically and the wage table is
written last, so the hours tables can be ahead of it until that commit, but never behind it.
"""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.functions.times import in_period
from frostdock.periods import ALL_TIME, Month, Period
from frostdock.plans import hours
from frostdock.plans.costing import customers, wages
from frostdock.plans.ewm import customers as ewm_customers
from frostdock.plans.ewm import minutes as ewm_minutes
from frostdock.plans.wms import minutes as wms_minutes
from frostdock.sources.tables import CommitMetadata, MonthlyTable
from frostdock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CUSTOMER_WAGE_TABLE = "wms_customer_wages"
EWM_CUSTOMER_COST_TABLE = "ewm_customer_costs"
MONTHS_PER_STEP = 12


@dataclass(frozen=True)
class System:
    """What differs between the employee costings of the two warehouse systems."""

    name: str
    task_table: str
    lock_column: str
    activity_minutes: Callable[[Warehouse, Period], DataFrame]
    blast_freeze_hours: Callable[[DataFrame], DataFrame]
    monthly_wages: Callable[[Warehouse, Period], DataFrame]


WMS = System(
    name="wms",
    task_table="task_history",
    lock_column="lock_datetime",
    activity_minutes=wms_minutes.activity_minutes,
    blast_freeze_hours=hours.blast_freeze_hours,
    monthly_wages=wages.wms_monthly_wages,
)
EWM = System(
    name="ewm",
    task_table="ewm_task_header",
    lock_column="task_lock_timestamp",
    activity_minutes=ewm_minutes.activity_minutes,
    blast_freeze_hours=hours.blast_freeze_subtotal_hours,
    monthly_wages=wages.ewm_monthly_wages,
)


def configure_ewm_rules(
    count_bulk_picks: bool,
    inflate_replenishments: bool,
    closed_at: datetime | None = None,
) -> System:
    """Return an EWM config with legacy rules toggled, to reproduce months closed under them."""
    activity_minutes_fn = partial(
        ewm_minutes.activity_minutes,
        count_bulk_picks=count_bulk_picks,
        inflate_replenishments=inflate_replenishments,
        closed_at=closed_at,
    )
    return replace(EWM, activity_minutes=activity_minutes_fn)


def get_wage_table(system: System, spark: SparkSession, output: str) -> MonthlyTable:
    return MonthlyTable(spark, f"{output}/{system.name}_employee_wages")


def employee_wages(
    system: System, warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Compute a system's employee wage table without writing any output."""
    shares = hours.activity_shares(system.activity_minutes(warehouse, period))
    return wages.allocate_to_activities(shares, system.monthly_wages(warehouse, period))


def run_employee_costing(
    system: System,
    warehouse: Warehouse,
    output: str,
    period: Period,
    marks: CommitMetadata | None = None,
) -> MonthlyTable:
    """Write a system's four hours tables, activity shares and wages, and return the wage table."""
    wage_table = get_wage_table(system, warehouse.spark, output)
    with warehouse.storing_intermediates():
        minutes = warehouse.shared(system.activity_minutes, period)
        shares = hours.activity_shares(minutes)
        hours_tables = {
            f"{system.name}_total_hours": hours.total_hours(minutes),
            f"{system.name}_case_pick_hours": hours.compute_case_pick_hours(minutes),
            f"{system.name}_blast_freeze_hours": system.blast_freeze_hours(minutes),
            f"{system.name}_handling_hours": hours.handling_hours(minutes),
            f"{system.name}_activity_shares": shares,
        }
        _overwrite_period_in_tables(warehouse, output, period, hours_tables)
        allocated_wages = wages.allocate_to_activities(
            shares, system.monthly_wages(warehouse, period)
        )
        wage_table.replace_period(allocated_wages, period, marks)
    return wage_table


def run_customer_costing(
    warehouse: Warehouse, output: str, period: Period
) -> MonthlyTable:
    """Write the three customer hours tables and the customer wages, and return the wage table.

    Reads the wages written by the WMS employee costing job under the same ``output``.
    """
    stored_wages = _read_stored_wages(WMS, warehouse, output, period)
    wage_table = MonthlyTable(warehouse.spark, f"{output}/{CUSTOMER_WAGE_TABLE}")
    with warehouse.storing_intermediates() as scratch:
        minutes = warehouse.shared(wms_minutes.customer_activity_minutes, period)
        hours_tables = {
            "wms_customer_total_hours": hours.compute_customer_total_hours(minutes),
            "wms_customer_case_pick_hours": hours.compute_customer_case_pick_hours(
                minutes
            ),
            "wms_customer_handling_hours": hours.compute_customer_handling_hours(
                minutes
            ),
        }
        _overwrite_period_in_tables(warehouse, output, period, hours_tables)
        allocated_wages = customers.build_customer_wages(
            minutes, stored_wages, scratch.store
        )
        wage_table.replace_period(allocated_wages, period)
    return wage_table


def run_ewm_customer_costing(
    warehouse: Warehouse, output: str, period: Period
) -> MonthlyTable:
    """Write EWM labour cost per worker and customer, using the wages stored under ``output``."""
    stored_wages = _read_stored_wages(EWM, warehouse, output, period)
    cost_table = MonthlyTable(warehouse.spark, f"{output}/{EWM_CUSTOMER_COST_TABLE}")
    with warehouse.storing_intermediates():
        minutes = ewm_customers.compute_customer_minutes(warehouse, period)
        cost_table.replace_period(
            customers.allocate_wages_by_minutes(minutes, stored_wages), period
        )
    return cost_table


def run_backfill(
    warehouse: Warehouse,
    output: str,
    run_id: str,
    period: Period = ALL_TIME,
    months_per_step: int = MONTHS_PER_STEP,
) -> dict[System, MonthlyTable]:
    """Run both employee costings for many months, and return their wage tables.

    The months of a step are computed together in one pass, with the same result as one run per
    month. A restart under the same ``run_id`` skips the steps already stored, so smaller steps lose
    less work, at the price of more passes.
    """
    wage_tables = {}
    for system in (WMS, EWM):
        wage_tables[system] = get_wage_table(system, warehouse.spark, output)
        for batch in _steps(system, warehouse, period, months_per_step):
            checkpoint_key = f"backfill {batch}"
            if wage_tables[system].resume().get(checkpoint_key) == run_id:
                log.info("%s costing for %s is already stored", system.name, batch)
            else:
                run_employee_costing(
                    system, warehouse, output, batch, {checkpoint_key: run_id}
                )
    return wage_tables


def _read_stored_wages(
    system: System, warehouse: Warehouse, output: str, period: Period
) -> DataFrame:
    wage_table = get_wage_table(system, warehouse.spark, output)
    if not wage_table.has_period(period):
        system_name = system.name.upper()
        raise LookupError(
            f"run the {system_name} employee costing for {period} into {output} first"
        )
    return wage_table.read_period(period)


def _steps(
    system: System, warehouse: Warehouse, period: Period, size: int
) -> list[Period]:
    """Split a period into contiguous batches, each with up to ``size`` months that have tasks."""
    if size < 1:
        raise ValueError(f"a step needs at least one month, not {size}")
    lock_column = system.lock_column
    tasks = warehouse.table(system.task_table).filter(in_period(lock_column, period))
    task_months = (
        tasks.select(F.year(lock_column), F.month(lock_column)).dropna().distinct()
    )
    months = sorted(Month(*row) for row in task_months.collect())
    return period.split_before(months[size::size])


def _overwrite_period_in_tables(
    warehouse: Warehouse,
    output: str,
    period: Period,
    dfs_by_table: Mapping[str, DataFrame],
) -> None:
    """Overwrite the period in the tables concurrently, as a single write underuses the cluster."""

    @inheritable_thread_target(warehouse.spark)
    def write_table(name: str) -> None:
        MonthlyTable(warehouse.spark, f"{output}/{name}").replace_period(
            dfs_by_table[name], period
        )
        log.info("replaced %s in %s/%s", period, output, name)

    with ThreadPoolExecutor(len(dfs_by_table)) as pool:
        list(pool.map(write_table, dfs_by_table))
