"""Trailing-year report of pallets, cases and hours at the automated plants."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.labour import is_valid_duration
from frostdock.functions.measures import minutes_to_hours, total
from frostdock.functions.times import in_trailing_year
from frostdock.operators.grouping import union_by_name
from frostdock.plans.wms.tasks import (
    has_code,
    is_billable,
    with_time_columns,
    with_location_counts,
)
from frostdock.sources.feeds import MAINTENANCE_TIME_COLUMN
from frostdock.sources.tables import StoredTable
from frostdock.sources.warehouse import Warehouse

# Plants included in the report, and the subset that records put-aways only as pallet moves.
AUTOMATED_PLANTS = (130, 145)
TASKLESS_PUT_AWAY_PLANTS = (145,)

# Pick codes included in the report, and the substring that identifies automation logins.
_PICK_CODES = ("BK", "PL", "LP")
_AUTOMATION_LOGIN = "AUTOLOC"


def summarize_daily_activity(
    warehouse: Warehouse,
    location_history_df: DataFrame,
    today: date,
    plant_ids: Sequence[int] = AUTOMATED_PLANTS,
    put_away_plant_ids: Sequence[int] = TASKLESS_PUT_AWAY_PLANTS,
) -> DataFrame:
    """Aggregate picks, automated tasks and put-aways by customer, login, route, code and day.

    The three categories are aggregated separately, by untrimmed login. Identical result rows,
    such as those produced by an automated pick, are then deduplicated.
    """
    put_aways_df = _aggregate_put_aways(location_history_df, today, put_away_plant_ids)
    activity_df = union_by_name(
        _aggregate_tasks(warehouse, today, plant_ids), put_aways_df
    )
    return activity_df.withColumn("user_name", F.trim("user_name")).distinct()


def rebuild_report(
    warehouse: Warehouse, location_history_path: str, report_path: str, today: date
) -> StoredTable:
    """Create or fully overwrite the report table, using the loaded location history."""
    location_history_df = StoredTable(warehouse.spark, location_history_path).read()
    report_table = StoredTable(warehouse.spark, report_path)
    report_table.replace(
        summarize_daily_activity(warehouse, location_history_df, today)
    )
    return report_table


def _aggregate_tasks(
    warehouse: Warehouse, today: date, plant_ids: Sequence[int]
) -> DataFrame:
    """Aggregate tasks, weighting each by its endpoints' location master matches (minimum 1)."""
    recent_df = warehouse.table("task_history").filter(
        in_trailing_year("lock_datetime", today)
        & F.col("plant_id").isin(*plant_ids)
        & is_billable()
    )
    is_pick = has_code(*_PICK_CODES) & is_valid_duration("minutes")
    is_automated = F.col("user_name").contains(_AUTOMATION_LOGIN)
    categories = F.array_compact(
        F.array(F.when(is_pick, "picks"), F.when(is_automated, "automated"))
    )
    in_scope_df = with_time_columns(recent_df).filter(is_pick | is_automated)
    tasks_df = with_location_counts(in_scope_df, warehouse, listed=F.lit(True))

    weight = F.greatest("listed", F.lit(1))
    route_cols = (
        "plant_id",
        "customer_id",
        "user_name",
        "from_location",
        "to_location",
    )
    return (
        tasks_df.withColumns(
            {"set": F.explode(categories), "task_date": F.to_date("lock_datetime")}
        )
        .groupBy("set", *route_cols, "qualifier_type", "task_date")
        .agg(
            total(F.when(F.isnotnull("license"), weight)).alias("pallet_count"),
            F.sum(F.col("actual_quantity") * weight).alias("actual_quantity"),
            minutes_to_hours(F.sum(F.col("minutes") * weight)).alias(
                "total_hours_cust"
            ),
        )
        .select(
            *route_cols,
            "pallet_count",
            "qualifier_type",
            "actual_quantity",
            "task_date",
            "total_hours_cust",
        )
    )


def _aggregate_put_aways(
    location_history_df: DataFrame, today: date, plant_ids: Sequence[int]
) -> DataFrame:
    """Aggregate put-aways, which have no origin or hours. The maintenance program is the login."""
    moves_df = location_history_df.filter(
        in_trailing_year(MAINTENANCE_TIME_COLUMN, today)
        & F.col("plant_id").isin(*plant_ids)
        & (F.col("qualifier") == rules.PUT_AWAY_QUALIFIER)
    )
    totals_df = moves_df.groupBy(
        "plant_id",
        "customer_id",
        F.col("last_maintenance_program").alias("user_name"),
        F.col("location_id").alias("to_location"),
        F.to_date(MAINTENANCE_TIME_COLUMN).alias("task_date"),
    ).agg(
        F.count_distinct("license_id").alias("pallet_count"),
        F.sum("location_quantity").alias("actual_quantity"),
    )
    return totals_df.withColumns(
        {"from_location": F.lit("Blank"), "qualifier_type": F.lit(rules.PUT_AWAY_CODE)}
    )
