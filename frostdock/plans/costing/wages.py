"""Match payroll to workers and allocate it to activities by hours worked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.functions.measures import MONEY_TOTAL, coalesce_zero
from frostdock.functions.times import in_period, year_and_month
from frostdock.operators.joins import lookup_join, salted_join
from frostdock.periods import ALL_TIME, Period
from frostdock.plans.ewm.tasks import resolved_tasks
from frostdock.plans.grains import PLANT_MONTH_KEY, WORKER_MONTH_KEY
from frostdock.plans.hours import ACTIVITIES
from frostdock.sources.warehouse import Warehouse

_PAY_ACCOUNT_KEY = ("employee_id", "account", "subaccount")


def read_pay_lines(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Read weekly pay lines with costing column names. A week belongs to the month it ends in."""
    return (
        warehouse.table("wages")
        .filter(in_period("person_end_date", period))
        .withColumnsRenamed(
            {
                "process_level": "plant_id",
                "dst_account": "account",
                "dst_sub_acct": "subaccount",
            }
        )
        .withColumns(year_and_month("person_end_date"))
    )


def wms_monthly_wages(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Sum wages by WMS worker, month, employee and account, using the login on each pay line."""
    pay_lines = read_pay_lines(warehouse, period).withColumn(
        "user_name", F.trim("rf_user")
    )
    return _sum_wages(pay_lines, *WORKER_MONTH_KEY)


def ewm_monthly_wages(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Sum wages by EWM worker, month, employee and account.

    A pay line is joined to every login under which its EWM user ID locked a task in the same
    month at the plant being charged.
    """
    pay_lines = read_pay_lines(warehouse, period).withColumnRenamed(
        "ewm_userid", "userid"
    )
    logins = (
        warehouse.shared(resolved_tasks, period)
        .select("userid", *WORKER_MONTH_KEY)
        .distinct()
    )
    join_keys = ["userid", *PLANT_MONTH_KEY]
    return _sum_wages(
        lookup_join(_sum_wages(pay_lines, *join_keys), logins, join_keys, "inner"),
        *WORKER_MONTH_KEY,
    )


def allocate_to_activities(shares: DataFrame, monthly_wages: DataFrame) -> DataFrame:
    """Allocate wages to activities, returning one row per worker, month, employee and account.

    A worker's hours are repeated on each of their rows. A worker with no pay lines gets a single
    row with a monthly amount of 0 and null activity wages.
    """
    shares_with_wages = salted_join(
        shares, monthly_wages, WORKER_MONTH_KEY, _PAY_ACCOUNT_KEY, keep_unmatched=True
    )
    amount = F.col("wage_amount").cast("double")
    return shares_with_wages.select(
        *WORKER_MONTH_KEY,
        *_PAY_ACCOUNT_KEY,
        *(f"{activity}_hours_user" for activity in ACTIVITIES),
        "total_hours_emp",
        *(
            (F.col(f"{activity}_user_hours_pct") * amount / 100).alias(
                f"{activity}_wage_user"
            )
            for activity in ACTIVITIES
        ),
        coalesce_zero("wage_amount")
        .cast(MONEY_TOTAL)
        .alias("employee_monthly_wage_amount"),
    )


def _sum_wages(pay_lines: DataFrame, *keys: str) -> DataFrame:
    return pay_lines.groupBy(*keys, *_PAY_ACCOUNT_KEY).agg(
        F.sum("wage_amount").alias("wage_amount")
    )
