"""Detect double stacks: pick tasks that moved two stacked pallets at once.

These count as handling rather than case picking. Worker costing and customer costing use different
detection rules, and either can match a task that the other does not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.conditions import all_not_null
from frostdock.functions.labour import is_person, is_valid_duration
from frostdock.functions.times import in_months_of_any_year, in_period, year_and_month
from frostdock.operators.grouping import find_keys_with_distinct_count
from frostdock.operators.joins import semi_join
from frostdock.periods import ALL_TIME, Period
from frostdock.plans.grains import CUSTOMER_WORKER_MONTH_KEY, MONTH_KEY
from frostdock.plans.wms.tasks import has_code, read_period_tasks, with_time_columns
from frostdock.sources.warehouse import Warehouse

_TASK_KEY = ("task_id", "plant_id", "customer_id")

# An attempt is one worker's work on a task on one day. Lines are deduplicated within an attempt.
_ATTEMPT_KEY = (*_TASK_KEY, "user_id", "lock_date", *MONTH_KEY)
_LINE_DEDUP_KEY = (
    "cube_size",
    "sequence_number",
    "inbound_license",
    "rrn",
    "product_id",
    "lock_datetime",
)


def worker_double_stacks(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Return the task ids per month to exclude from workers' case picking across all plants.

    A task qualifies if it has exactly two pick lines, a full-pallet line of any code in the same
    year, and a pick header in the same calendar month of any year.
    """
    two_pick_attempts = _find_attempts_with_two_picks(
        _read_valid_lines(warehouse, period)
    )
    full_pallets = _filter_full_pallets(
        _read_valid_lines(warehouse, period.whole_years()), warehouse
    )
    pick_headers = warehouse.table("task_history").filter(
        has_code(rules.DOUBLE_STACK_CODE)
        & in_months_of_any_year("lock_datetime", period)
    )
    pick_headers = _filter_double_stack_customers(pick_headers, warehouse)
    pick_headers = pick_headers.withColumn("month", F.month("lock_datetime"))

    double_stacks = semi_join(two_pick_attempts, full_pallets, [*_TASK_KEY, "year"])
    double_stacks = semi_join(double_stacks, pick_headers, [*_TASK_KEY, "month"])
    return double_stacks.select(*MONTH_KEY, "task_id").distinct()


def find_customer_double_stacks(
    warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Return the double-stack tasks that are not charged to their customer as case picking.

    A task qualifies if it has exactly two full-pallet pick lines, regardless of its other lines,
    and a header of any code for the same worker and month.
    """
    full_pallets = _filter_full_pallets(_read_valid_lines(warehouse, period), warehouse)
    candidates = _find_attempts_with_two_picks(full_pallets).withColumn(
        "user_name", F.trim("user_id")
    )
    headers = _filter_double_stack_customers(
        read_period_tasks(warehouse, period), warehouse
    ).withColumns({"user_name": F.trim("user_name"), **year_and_month("lock_datetime")})
    join_keys = [*CUSTOMER_WORKER_MONTH_KEY, "task_id"]
    return semi_join(candidates, headers, join_keys).select(*join_keys).distinct()


def _read_valid_lines(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the period's valid task lines for customers that allow double stacking.

    Each rule needs different rows and columns, so separate scans are cheaper than a shared copy.
    """
    lines = warehouse.table("task_details").filter(
        in_period("lock_datetime", period)
        & all_not_null(_TASK_KEY)
        & is_person("user_id")
    )
    return _filter_double_stack_customers(
        with_time_columns(lines).filter(is_valid_duration("minutes")), warehouse
    )


def _filter_double_stack_customers(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    allows_double_stacks = F.trim("guideline") == rules.DOUBLE_STACK_GUIDELINE
    return df.join(
        warehouse.master("CUSTOMER").filter(allows_double_stacks),
        "customer_id",
        "left_semi",
    )


def _filter_full_pallets(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    pallet_quantities = warehouse.master("PRODUCT").withColumnRenamed(
        "pallet_factor", "quantity"
    )
    return lines.join(
        pallet_quantities, ["customer_id", "product_id", "quantity"], "left_semi"
    )


def _find_attempts_with_two_picks(lines: DataFrame) -> DataFrame:
    picks = lines.filter(F.col("qualifier_id") == rules.DOUBLE_STACK_CODE)
    return find_keys_with_distinct_count(picks, _ATTEMPT_KEY, _LINE_DEDUP_KEY, size=2)
