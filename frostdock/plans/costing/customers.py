"""Allocation of each worker's wages to the customers they worked for.

For WMS, handling and case-pick wages are allocated; blast-freeze wages are not charged. For EWM,
total pay is allocated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.functions.measures import ratio_or_zero, minutes_to_hours, total
from frostdock.functions.times import year_and_month
from frostdock.operators.allocation import allocate, share_of_group
from frostdock.operators.grouping import combine_measures
from frostdock.operators.joins import lookup_join, many_to_many_join
from frostdock.plans.grains import (
    CUSTOMER_MONTH_KEY,
    CUSTOMER_WORKER_MONTH_KEY,
    WORKER_MONTH_KEY,
)


def build_customer_wages(
    customer_minutes: DataFrame,
    employee_wages: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build the published wage table per customer, worker, month and wage row.

    Rows are driven by the handling hours, and the account comes from the handling wage. If the
    customer also has case picks, the worker's handling and case-pick wages are cross joined, so
    k wage rows fan out to k * k rows. Use ``labour_cost`` for additive amounts.

    A many-to-many join reads each side twice, so pass ``materialize`` to keep the second join from
    recomputing the first.
    """
    shares = _with_shares(customer_minutes).filter(F.isnotnull("handling"))
    handling_wages = many_to_many_join(
        shares.withColumn("picked", F.isnotnull("case_pick")),
        employee_wages.select(
            *WORKER_MONTH_KEY, "account", "subaccount", "handling_wage_user"
        ),
        WORKER_MONTH_KEY,
        keep_unmatched=True,
    )
    combined_wages = many_to_many_join(
        materialize(handling_wages),
        employee_wages.select(
            *WORKER_MONTH_KEY, F.lit(True).alias("picked"), "case_pick_wage_user"
        ),
        [*WORKER_MONTH_KEY, "picked"],
        keep_unmatched=True,
    )
    case_pick_wage = F.when(
        F.col("picked"), allocate("case_pick_wage_user", "case_pick_share")
    )
    return combined_wages.select(
        *CUSTOMER_WORKER_MONTH_KEY,
        "account",
        "subaccount",
        case_pick_wage.alias("case_pick_cust_user_wage"),
        allocate("handling_wage_user", "handling_share").alias(
            "handling_cust_user_wage"
        ),
    )


def labour_cost(customer_minutes: DataFrame, employee_wages: DataFrame) -> DataFrame:
    """Compute hours and cost per plant, customer and month, counting each wage once."""
    worker_wages = employee_wages.groupBy(*WORKER_MONTH_KEY).agg(
        F.sum("handling_wage_user").alias("handling_wage"),
        F.sum("case_pick_wage_user").alias("case_pick_wage"),
    )
    shares = _with_shares(customer_minutes.filter(F.isnotnull("plant_id")))
    costs = (
        lookup_join(shares, worker_wages, WORKER_MONTH_KEY)
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            minutes_to_hours(total("handling")).alias("handling_hours"),
            minutes_to_hours(total("case_pick")).alias("case_pick_hours"),
            total(allocate("handling_wage", "handling_share")).alias("handling_cost"),
            total(allocate("case_pick_wage", "case_pick_share")).alias(
                "case_pick_cost"
            ),
        )
    )
    return costs.withColumn(
        "labour_cost", F.col("handling_cost") + F.col("case_pick_cost")
    )


def allocate_wages_by_minutes(
    customer_minutes: DataFrame, employee_wages: DataFrame
) -> DataFrame:
    """Compute hours per customer, worker and month, and allocate the worker's pay pro rata."""
    monthly_pay = employee_wages.groupBy(*WORKER_MONTH_KEY).agg(
        F.sum("employee_monthly_wage_amount").cast("double").alias("pay")
    )
    shares = customer_minutes.withColumn(
        "share", share_of_group("minutes", WORKER_MONTH_KEY)
    )
    return lookup_join(shares, monthly_pay, WORKER_MONTH_KEY).select(
        *CUSTOMER_WORKER_MONTH_KEY,
        minutes_to_hours("minutes").alias("customer_hours"),
        allocate("pay", "share").alias("labour_cost"),
    )


def compute_cost_per_case(
    labour_costs: DataFrame, order_history: DataFrame
) -> DataFrame:
    """Compute labour cost per case for each plant, customer and month with costs or shipments."""
    shipments = (
        order_history.filter(F.isnotnull("ship_date"))
        .withColumns(year_and_month("ship_date"))
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            F.sum("quantity").alias("cases_shipped"),
            F.count_distinct("ticket_id").alias("tickets"),
        )
    )
    costs = labour_costs.select(*CUSTOMER_MONTH_KEY, "labour_cost")
    combined = combine_measures([costs, shipments], CUSTOMER_MONTH_KEY)
    return combined.fillna(0, ["labour_cost", "cases_shipped", "tickets"]).withColumn(
        "cost_per_case", ratio_or_zero("labour_cost", "cases_shipped")
    )


def _with_shares(customer_minutes: DataFrame) -> DataFrame:
    """Add each customer's share of the worker's handling minutes and of their case-pick minutes."""
    chargeable = customer_minutes.filter(
        F.isnotnull("handling") | F.isnotnull("case_pick")
    )
    return chargeable.withColumns(
        {
            f"{name}_share": share_of_group(name, WORKER_MONTH_KEY)
            for name in ("handling", "case_pick")
        }
    )
