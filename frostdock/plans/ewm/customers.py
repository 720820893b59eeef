"""Attribute EWM task lines to customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.operators.grouping import combine_measures, union_by_name
from frostdock.operators.joins import lookup_join
from frostdock.periods import ALL_TIME, Period
from frostdock.plans.ewm.minutes import costed_lines
from frostdock.plans.ewm.tasks import (
    TASK_KEY,
    get_details_by_type,
    dimension,
    has_code,
    is_work,
)
from frostdock.plans.grains import CUSTOMER_WORKER_MONTH_KEY, WORKER_MONTH_KEY
from frostdock.sources.warehouse import Warehouse


def compute_customer_minutes(
    warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Sum worked ``minutes`` by customer, worker and month, without deducting breaks.

    A line is attributed to the customer who owns its detail's pallet. A replenishment is counted
    once per RP detail and attributed to the customer of the pick that the detail references. The
    customer is null if any lookup has no match.
    """
    lines = warehouse.shared(costed_lines, period).filter(is_work())
    replenishments = lines.filter(has_code("RP")).groupBy(*TASK_KEY, *WORKER_MONTH_KEY)
    replenishments = replenishments.agg(F.sum("line_minutes").alias("minutes"))
    replenishments = lookup_join(
        replenishments, _count_details_by_customer(warehouse, period), TASK_KEY
    ).withColumn("minutes", F.col("minutes") * F.coalesce("count", F.lit(1)))
    customers = dimension(warehouse, "CUSTOMER", "customer_sysid", "customer_id")
    attributed_lines = lookup_join(
        union_by_name(lines.filter(~has_code("RP")), replenishments),
        customers,
        ["customer_sysid"],
    )
    customer_minutes = attributed_lines.select(*CUSTOMER_WORKER_MONTH_KEY, "minutes")
    return combine_measures([customer_minutes], CUSTOMER_WORKER_MONTH_KEY)


def _count_details_by_customer(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the ``count`` of RP details per task and ``customer_sysid`` of the referenced pick."""
    pick_id = F.col("pick_task_detail_sysid").alias("detail_sysid")
    replenishment_details = get_details_by_type(warehouse, period, "RP").select(
        *TASK_KEY, pick_id
    )
    picks = get_details_by_type(warehouse, ALL_TIME, "PICK").select(
        "detail_sysid", "customer_sysid"
    )
    # Referenced picks can be in any month. Filter on their ID range so Parquet can skip most data.
    min_id, max_id = (
        replenishment_details.agg(agg_fn("detail_sysid")).scalar()
        for agg_fn in (F.min, F.max)
    )
    picks = picks.filter(F.col("detail_sysid").between(min_id, max_id))
    return (
        lookup_join(replenishment_details, picks, ["detail_sysid"])
        .groupBy(*TASK_KEY, "customer_sysid")
        .count()
    )
