"""Ledger reports over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from frostdock.plans.costing.wages import read_pay_lines
from frostdock.plans.ledger import expenses
from frostdock.sources.catalog import register_temp_view
from frostdock.sources.warehouse import Warehouse, read_table


def expense_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger by account and month, also registered as a temp view of the same name."""
    monthly_expenses = expenses.unpivot_expenses_by_month(
        read_table(spark, data_dir, "expenses")
    )
    return register_temp_view(monthly_expenses, "expense_by_month")


def expense_rollup_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, year-to-date and prior-year net expense by department, plant and company."""
    return expenses.rollup_year_to_date(read_table(spark, data_dir, "expenses"))


def wages_against_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each plant's monthly payroll with ledger expense on the wage accounts."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return expenses.reconcile_with_payroll(
        warehouse.table("expenses"), read_pay_lines(warehouse)
    )
