"""Build the published hours tables from either warehouse system's whole-minute totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.functions.measures import (
    percent_or_zero,
    minutes_to_hours,
    coalesce_zero,
)
from frostdock.plans.grains import CUSTOMER_WORKER_MONTH_KEY, WORKER_MONTH_KEY

ACTIVITIES = ("case_pick", "blast_freeze", "handling")


def total_hours(minutes: DataFrame) -> DataFrame:
    return _build_hours_table(
        minutes,
        WORKER_MONTH_KEY,
        gross_hours="gross",
        break_hours="breaks",
        total_hours_emp="net",
    )


def compute_case_pick_hours(minutes: DataFrame) -> DataFrame:
    return _build_hours_table(
        minutes,
        WORKER_MONTH_KEY,
        gross_hours="case_pick_gross",
        case_pick_hours_user="case_pick",
    )


def blast_freeze_hours(minutes: DataFrame) -> DataFrame:
    return _build_hours_table(
        minutes, WORKER_MONTH_KEY, blast_freeze_hours_user="blast_freeze"
    )


def blast_freeze_subtotal_hours(minutes: DataFrame) -> DataFrame:
    """Build the EWM variant of the blast-freeze hours table, with one row per subtotal."""
    subtotals = minutes.select(
        *WORKER_MONTH_KEY, F.explode("blast_freeze_subtotals").alias("minutes")
    )
    return subtotals.withColumn("blast_freeze_hours_user", minutes_to_hours("minutes"))


def handling_hours(minutes: DataFrame) -> DataFrame:
    return _build_hours_table(minutes, WORKER_MONTH_KEY, handling_hours_user="handling")


def activity_shares(minutes: DataFrame) -> DataFrame:
    """Compute each activity's hours and percentage of the total (0 if the total is not positive).

    If ``plant_id`` is null, case picks and blast freezing cannot be matched to the total and are 0.
    """
    has_plant = F.isnotnull("plant_id")
    attributed_minutes = minutes.filter(F.isnotnull("net")).withColumns(
        {
            name: coalesce_zero(F.when(has_plant, F.col(name)))
            for name in ("case_pick", "blast_freeze")
        }
    )
    return attributed_minutes.select(
        *WORKER_MONTH_KEY,
        *(minutes_to_hours(name).alias(f"{name}_hours_user") for name in ACTIVITIES),
        minutes_to_hours("net").alias("total_hours_emp"),
        *(
            percent_or_zero(name, "net").alias(f"{name}_user_hours_pct")
            for name in ACTIVITIES
        ),
    )


def compute_customer_total_hours(minutes: DataFrame) -> DataFrame:
    return _build_hours_table(
        minutes,
        CUSTOMER_WORKER_MONTH_KEY,
        gross_hours="customer_gross",
        total_hours_cust="customer_net",
    )


def compute_customer_case_pick_hours(minutes: DataFrame) -> DataFrame:
    return _build_hours_table(
        minutes,
        CUSTOMER_WORKER_MONTH_KEY,
        gross_hours="case_pick_gross",
        case_pick_hours_cust="case_pick",
    )


def compute_customer_handling_hours(minutes: DataFrame) -> DataFrame:
    return _build_hours_table(
        minutes, CUSTOMER_WORKER_MONTH_KEY, handling_hours_cust="handling"
    )


def _build_hours_table(
    minutes: DataFrame, keys: Sequence[str], **measures: str
) -> DataFrame:
    """Convert the given measures to hours, dropping rows where the first measure is null."""
    required_measure = next(iter(measures.values()))
    hour_columns = (
        minutes_to_hours(measure).alias(name) for name, measure in measures.items()
    )
    return minutes.filter(F.isnotnull(required_measure)).select(*keys, *hour_columns)
