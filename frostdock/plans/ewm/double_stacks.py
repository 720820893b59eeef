"""Identify EWM pick tasks that moved two stacked pallets and so do not count as case picking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.labour import is_valid_duration
from frostdock.operators.joins import lookup_join
from frostdock.periods import ALL_TIME, Period
from frostdock.plans.ewm.tasks import (
    MAIN_CODE_LIST,
    TASK_KEY,
    get_details_by_type,
    dimension,
    has_code,
    in_phase,
    resolved_tasks,
)
from frostdock.plans.grains import MONTH_KEY, WORKER_MONTH_KEY
from frostdock.sources.warehouse import Warehouse


def double_stacks(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Return the task numbers, per month, whose picks match exactly two full-pallet products.

    A pick matches every product at its plant whose pallet factor equals the picked quantity,
    regardless of which product was picked. Matches are counted per customer, login and lock time.
    Machine logins are included, and a null task number is treated like any other value.
    """
    tasks = warehouse.shared(resolved_tasks, period).filter(
        has_code(rules.DOUBLE_STACK_CODE, code_list=MAIN_CODE_LIST)
        & in_phase("before", "on", "after")
        & F.isnotnull("userid")
        & is_valid_duration("minutes")
    )
    customers = dimension(warehouse, "CUSTOMER", "customer_sysid", "customer_id")
    picked_quantities = (
        get_details_by_type(warehouse, period, "PICK")
        .join(customers, "customer_sysid", "left")
        .select(
            *TASK_KEY, "customer_id", F.col("picked_quantity").alias("pallet_factor")
        )
        .distinct()
    )
    # Each product has one pallet factor, so distinct quantities match disjoint sets of products.
    # Pre-aggregate the product counts to avoid fanning out each pick to every matching product.
    product_counts = (
        warehouse.master("EWM_PRODUCT").groupBy("plant_id", "pallet_factor").count()
    )
    full_pallet_picks = lookup_join(
        picked_quantities, product_counts, ["pallet_factor"], "left_semi"
    )
    picks_with_tasks = full_pallet_picks.join(tasks, list(TASK_KEY))
    matches = lookup_join(
        picks_with_tasks, product_counts, ["plant_id", "pallet_factor"], "inner"
    )
    return (
        matches.groupBy(
            *WORKER_MONTH_KEY, "customer_id", "task_number", "task_lock_timestamp"
        )
        .agg(F.sum("count").alias("products"))
        .filter(F.col("products") == 2)
        .select(*MONTH_KEY, "task_number")
        .distinct()
    )
