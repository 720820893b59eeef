"""Unpivot the ledger's twelve debit and twelve credit columns into rows. Credits are negative."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostdock.functions.conditions import all_not_null, first_matching_label
from frostdock.functions.measures import MONEY_TOTAL, coalesce_zero
from frostdock.operators.grouping import combine_measures
from frostdock.operators.joins import many_to_many_join, semi_join
from frostdock.plans.grains import MONTH_KEY
from frostdock.sources.schemas import MONTH_NAMES

LEDGER_KEY = (
    "plant_id",
    "department",
    "gl_company",
    "account_unit",
    "account",
    "sub_account",
    "fiscal_year",
)

_DEBIT_COLUMNS = [f"debit_amount_{month}" for month in MONTH_NAMES]
_CREDIT_COLUMNS = [f"credit_amount_{month}" for month in MONTH_NAMES]


def unpivot_expenses_by_month(expenses: DataFrame) -> DataFrame:
    """Return one row per debit and credit pair with the same ledger key and month.

    Months with a null debit or credit and keys containing a null are dropped. A key that occurs
    n times yields up to n * n rows per month. Joining before the unpivot shuffles a twelfth as
    many keys as joining after it.
    """
    debits, credits = (
        expenses.select(*LEDGER_KEY, *columns)
        for columns in (_DEBIT_COLUMNS, _CREDIT_COLUMNS)
    )
    joined = many_to_many_join(debits, credits, LEDGER_KEY)
    unpivoted = _unpivot_months(joined, LEDGER_KEY).filter(
        all_not_null(["debit", "credit"])
    )
    padded_month = F.lpad(F.col("month").cast("string"), 2, "0")
    return unpivoted.select(
        *LEDGER_KEY,
        F.upper(F.element_at(F.lit(list(MONTH_NAMES)), F.col("month"))).alias("month"),
        F.concat(
            padded_month, F.lit("/01/"), F.col("fiscal_year").cast("string")
        ).alias("mmddyyyy"),
        F.col("debit").alias("expense_debit"),
        F.col("credit").alias("expense_credit"),
    )


def rollup_year_to_date(expenses: DataFrame) -> DataFrame:
    """Roll up monthly, year-to-date and prior-year net expense by department, plant and company."""
    org_keys = ["plant_id", "department"]
    period_keys = ["fiscal_year", "month"]
    level_conditions = {
        "total": F.grouping("plant_id") == 1,
        "plant": F.grouping("department") == 1,
    }
    monthly_totals = (
        _unpivot_net_amounts(
            expenses.filter(F.isnotnull("fiscal_year")), [*org_keys, "fiscal_year"]
        )
        .groupingSets(
            [[*org_keys, *period_keys], ["plant_id", *period_keys], period_keys],
            *org_keys,
            *period_keys,
        )
        .agg(
            first_matching_label(level_conditions, otherwise="department").alias(
                "level"
            ),
            F.sum("net").cast(MONEY_TOTAL).alias("net_expense"),
        )
    )
    month_index = F.col("fiscal_year").cast("bigint") * 12 + F.col("month")
    month_window = Window.partitionBy("level", *org_keys).orderBy(month_index)
    ytd_window = Window.partitionBy("level", *org_keys, "fiscal_year").orderBy("month")
    with_prior_year = monthly_totals.withColumn(
        "prior_year_expense",
        F.max("net_expense").over(month_window.rangeBetween(-12, -12)),
    )
    return with_prior_year.select(
        "level",
        *org_keys,
        *period_keys,
        "net_expense",
        F.sum("net_expense").over(ytd_window).alias("year_to_date"),
        "prior_year_expense",
    )


def reconcile_with_payroll(expenses: DataFrame, pay_lines: DataFrame) -> DataFrame:
    """Compare payroll with ledger expense on the wage accounts, per plant, account and month."""
    keys = ["plant_id", "account", *MONTH_KEY]
    yearly_expenses = expenses.withColumnRenamed("fiscal_year", "year")
    wage_expenses = semi_join(yearly_expenses, pay_lines, ["account"])
    sources = [
        pay_lines.select(*keys, "wage_amount"),
        _unpivot_net_amounts(wage_expenses, ["plant_id", "account", "year"]),
    ]
    payroll_amount = coalesce_zero("wage_amount")
    ledger_amount = coalesce_zero("net")
    return (
        combine_measures(sources, keys)
        .filter(all_not_null(keys))
        .select(
            *keys,
            payroll_amount.cast(MONEY_TOTAL).alias("payroll_amount"),
            ledger_amount.cast(MONEY_TOTAL).alias("ledger_amount"),
            (payroll_amount - ledger_amount).cast(MONEY_TOTAL).alias("difference"),
        )
    )


def _unpivot_months(expenses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each row into twelve rows with ``month`` (1 to 12), ``debit`` and ``credit``."""
    month_columns = enumerate(zip(_DEBIT_COLUMNS, _CREDIT_COLUMNS), start=1)
    stack_args = ", ".join(
        f"{month}, {debit}, {credit}" for month, (debit, credit) in month_columns
    )
    return expenses.selectExpr(
        *keys, f"stack(12, {stack_args}) AS (month, debit, credit)"
    )


def _unpivot_net_amounts(expenses: DataFrame, keys: Sequence[str]) -> DataFrame:
    net = coalesce_zero("debit") + coalesce_zero("credit")
    return _unpivot_months(expenses, keys).select(*keys, "month", net.alias("net"))
