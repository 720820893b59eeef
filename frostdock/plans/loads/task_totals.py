"""Monthly task totals per plant, stored so that each month can be overwritten independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.functions.times import in_period, year_and_month
from frostdock.periods import Period
from frostdock.plans.grains import PLANT_MONTH_KEY
from frostdock.sources.tables import MonthlyTable


def restate_totals(table: MonthlyTable, tasks: DataFrame, period: Period) -> None:
    """Overwrite the months in ``period`` with totals from ``tasks``, preserving other months."""
    period_tasks = tasks.filter(
        F.isnotnull("lock_datetime") & in_period("lock_datetime", period)
    )
    totals = (
        period_tasks.withColumns(year_and_month("lock_datetime"))
        .groupBy(*PLANT_MONTH_KEY)
        .agg(F.count("*").alias("task_count"), F.sum("actual_quantity").alias("cases"))
    )
    table.replace_period(totals, period)
