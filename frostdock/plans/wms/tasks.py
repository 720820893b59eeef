"""Filters that select the WMS tasks counted as labour. Each narrows the previous one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.labour import is_person, is_valid_duration
from frostdock.functions.times import in_period, minutes_between, year_and_month
from frostdock.operators.joins import count_endpoint_matches
from frostdock.periods import Period
from frostdock.sources.warehouse import Warehouse


def read_period_tasks(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the period's tasks by human users. Each task is attributed fully to its start month."""
    return warehouse.shared(_read_tasks_by_lock_period, period)


def with_time_columns(tasks_df: DataFrame) -> DataFrame:
    """Add ``minutes``, ``year`` and ``month`` to tasks or task lines."""
    minutes = minutes_between("lock_datetime", "quantity_datetime")
    return tasks_df.withColumns({"minutes": minutes, **year_and_month("lock_datetime")})


def get_worked_tasks(tasks_df: DataFrame) -> DataFrame:
    """Return human users' tasks and breaks that have a valid duration, with logins trimmed."""
    worked_df = with_time_columns(tasks_df).filter(
        is_person("user_name") & is_valid_duration("minutes")
    )
    return worked_df.withColumn("user_name", F.trim("user_name"))


def get_billable_tasks(tasks_df: DataFrame) -> DataFrame:
    """Return the worked tasks that are billable to a customer."""
    return get_worked_tasks(tasks_df.filter(is_billable()))


def get_costed_tasks(tasks_df: DataFrame) -> DataFrame:
    """Return the billable tasks counted in a worker's gross hours, including billable breaks."""
    return get_billable_tasks(tasks_df.filter(is_costed()))


def get_case_pick_tasks(tasks_df: DataFrame) -> DataFrame:
    """Return the costed case-pick tasks, including double stacks."""
    return get_billable_tasks(tasks_df.filter(has_code(*rules.CASE_PICK_CODES)))


def has_code(*codes: str) -> Column:
    return F.col("qualifier_type").isin(*codes)


def is_billable() -> Column:
    return F.col("customer_id") != rules.HOUSE_CUSTOMER


def is_costed() -> Column:
    return ~has_code(*rules.UNCOSTED_CODES)


def with_location_counts(
    tasks_df: DataFrame, warehouse: Warehouse, **conditions: Column
) -> DataFrame:
    """For each condition, count the matching master rows for a task's from and to locations.

    Two distinct matching locations count as 2, and the same location at both ends counts as 1.
    A location with two master rows is counted twice.
    """
    counts_df = (
        warehouse.master("LOCATION")
        .groupBy("plant_id", "location_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    endpoint_cols = ("from_location", "to_location")
    return count_endpoint_matches(
        tasks_df, counts_df, ["plant_id"], endpoint_cols, listed_as="location_id"
    )


def _read_tasks_by_lock_period(warehouse: Warehouse, period: Period) -> DataFrame:
    in_scope = in_period("lock_datetime", period) & is_person("user_name")
    return warehouse.table("task_history").filter(in_scope).drop("actual_quantity")
