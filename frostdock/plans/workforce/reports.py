"""Reports on time booked by WMS workers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.conditions import first_matching_label
from frostdock.functions.labour import is_machine
from frostdock.functions.measures import total
from frostdock.operators.intervals import measure_coverage
from frostdock.operators.joins import lookup_join
from frostdock.operators.ordered import with_rank
from frostdock.plans.grains import PLANT_MONTH_KEY, WORKER_MONTH_KEY
from frostdock.plans.wms.tasks import (
    get_case_pick_tasks,
    is_billable,
    is_costed,
    with_time_columns,
    get_worked_tasks,
)


def summarize_exclusions(tasks_df: DataFrame) -> DataFrame:
    """Aggregate all tasks by plant, month and first matching reason for exclusion from costing."""
    minutes = F.col("minutes")
    exclusion_rules = {
        "missing_time": minutes.isNull(),
        "negative": minutes < 0,
        "too_long": minutes > rules.MAX_TASK_MINUTES,
        "no_login": F.isnull("user_name"),
        "machine": is_machine("user_name"),
        "not_billable": ~is_billable().eqNullSafe(True),
        "excluded_code": ~is_costed().eqNullSafe(True),
    }
    return (
        with_time_columns(tasks_df)
        .groupBy(
            *PLANT_MONTH_KEY,
            first_matching_label(exclusion_rules, otherwise="counted").alias("reason"),
        )
        .agg(F.count("*").alias("task_count"), F.sum(minutes).alias("minutes"))
    )


def compute_daily_overlap(tasks_df: DataFrame) -> DataFrame:
    """Compute booked, covered and double-counted seconds per worker and day."""
    intervals_df = (
        get_worked_tasks(tasks_df)
        .filter(F.col("quantity_datetime") > F.col("lock_datetime"))
        .withColumn("work_date", F.to_date("lock_datetime"))
    )
    group_cols = ("plant_id", "user_name", "work_date")
    booked_seconds = F.col("booked_seconds")
    covered_seconds = F.col("covered_seconds")
    return measure_coverage(
        intervals_df, group_cols, ("lock_datetime", "quantity_datetime")
    ).select(
        *group_cols,
        "stretches",
        booked_seconds.cast("double"),
        covered_seconds.cast("double"),
        (booked_seconds - covered_seconds).cast("double").alias("overlap_seconds"),
    )


def rank_pickers(tasks_df: DataFrame) -> DataFrame:
    """Rank case pickers by monthly cases per hour, and add the plant-wide rate for comparison."""
    picker_rates_df = (
        get_case_pick_tasks(tasks_df)
        .groupBy(*WORKER_MONTH_KEY)
        .agg(total("actual_quantity").alias("cases"), F.sum("minutes").alias("minutes"))
        .filter(F.col("minutes") > 0)
        .withColumn("cases_per_hour", F.col("cases") * 60 / F.col("minutes"))
    )
    plant_rates_df = picker_rates_df.groupBy(*PLANT_MONTH_KEY).agg(
        (F.sum("cases") * 60 / F.sum("minutes")).alias("plant_cases_per_hour")
    )
    ranked_df = with_rank(
        picker_rates_df, "productivity_rank", PLANT_MONTH_KEY, "cases_per_hour"
    )
    return lookup_join(
        ranked_df, plant_rates_df, PLANT_MONTH_KEY, nulls_match=True
    ).select(*picker_rates_df.columns, "plant_cases_per_hour", "productivity_rank")
