"""Reconciliation reports for costing totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.functions.conditions import first_matching_label
from frostdock.functions.measures import (
    MONEY_TOTAL,
    percent_or_zero,
    minutes_to_hours,
    total,
)
from frostdock.operators.grouping import combine_measures
from frostdock.operators.joins import lookup_join
from frostdock.plans.grains import PLANT_MONTH_KEY, WORKER_MONTH_KEY
from frostdock.plans.hours import ACTIVITIES


def summarize_plants(employee_wages: DataFrame) -> DataFrame:
    """Aggregate employee wages by plant and month, counting each worker's hours once."""
    wage_columns = [f"{activity}_wage" for activity in ACTIVITIES]
    worker_totals = employee_wages.groupBy(*WORKER_MONTH_KEY).agg(
        F.count("*").alias("wage_rows"),
        F.max("total_hours_emp").alias("total_hours"),
        F.sum("employee_monthly_wage_amount").alias("wage_amount"),
        *(total(f"{name}_user").alias(name) for name in wage_columns),
    )
    measure_columns = ["wage_rows", "total_hours", "wage_amount", *wage_columns]
    return worker_totals.groupBy(*PLANT_MONTH_KEY).agg(
        F.count("*").alias("workers"),
        *(F.sum(name).alias(name) for name in measure_columns),
    )


def summarize_wage_allocation(
    pay_lines: DataFrame, net_minutes: DataFrame
) -> DataFrame:
    """Aggregate all payroll by plant, month and WMS outcome (allocated, or why it was not)."""
    monthly_pay = (
        pay_lines.withColumn("user_name", F.trim("rf_user"))
        .groupBy(*WORKER_MONTH_KEY, "employee_id")
        .agg(F.count("*").alias("pay_lines"), F.sum("wage_amount").alias("wage_amount"))
    )
    pay_with_minutes = lookup_join(
        monthly_pay, net_minutes.select(*WORKER_MONTH_KEY, "net"), WORKER_MONTH_KEY
    )
    unallocated_reasons = {
        "incomplete": F.isnull("plant_id") | F.isnull("year"),
        "no_wms_login": F.isnull("user_name"),
        "no_hours": F.isnull("net"),
        "hours_not_positive": F.col("net") <= 0,
    }
    outcome = first_matching_label(unallocated_reasons, otherwise="allocated").alias(
        "outcome"
    )
    return pay_with_minutes.groupBy(*PLANT_MONTH_KEY, outcome).agg(
        F.sum("pay_lines").alias("pay_lines"),
        F.count_distinct("employee_id").alias("employees"),
        total("wage_amount").cast(MONEY_TOTAL).alias("wage_amount"),
    )


def reconcile_customer_hours(customer_net_minutes: DataFrame) -> DataFrame:
    """Compare hours charged to customers with net hours worked, per worker and month."""
    worker_totals = customer_net_minutes.groupBy(*WORKER_MONTH_KEY).agg(
        F.count("customer_net").alias("customers"),
        (F.sum("gross") - total("breaks")).alias("credited"),
        total("customer_net").alias("charged"),
    )
    gap_minutes = F.col("charged") - F.col("credited")
    return worker_totals.filter(F.isnotnull("credited")).select(
        *WORKER_MONTH_KEY,
        "customers",
        minutes_to_hours("credited").alias("employee_hours"),
        minutes_to_hours("charged").alias("customer_hours"),
        minutes_to_hours(gap_minutes).alias("gap_hours"),
        percent_or_zero(gap_minutes, "credited").alias("gap_pct"),
    )


def compare_cutover_hours(
    wms_minutes: DataFrame, ewm_minutes: DataFrame, plants: DataFrame
) -> DataFrame:
    """Compare WMS and EWM worker counts and net hours per plant and month, relative to go-live."""

    def select_measures(minutes: DataFrame, system: str) -> DataFrame:
        return minutes.filter(F.isnotnull("plant_id")).select(
            *PLANT_MONTH_KEY,
            F.lit(1).alias(f"{system}_workers"),
            F.col("net").alias(system),
        )

    plant_totals = combine_measures(
        [select_measures(wms_minutes, "wms"), select_measures(ewm_minutes, "ewm")],
        PLANT_MONTH_KEY,
    )
    go_live_dates = plants.groupBy("plant_id").agg(
        F.min("ewm_go_live_date").alias("go_live")
    )
    months_since_go_live = (
        (F.col("year") - F.year("go_live")) * 12 + F.col("month") - F.month("go_live")
    )
    return lookup_join(plant_totals.fillna(0), go_live_dates, ["plant_id"]).select(
        *PLANT_MONTH_KEY,
        months_since_go_live.alias("months_since_go_live"),
        "wms_workers",
        "ewm_workers",
        minutes_to_hours("wms").alias("wms_hours"),
        minutes_to_hours("ewm").alias("ewm_hours"),
        percent_or_zero("ewm", F.col("wms") + F.col("ewm")).alias("ewm_pct"),
    )
