"""Workforce reports over the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from frostdock.functions.times import before_day
from frostdock.periods import DEFAULT_CLOCK, RunClock
from frostdock.plans.loads.history import LOCATION_HISTORY
from frostdock.plans.loads.rebuild import rebuild_table
from frostdock.plans.wms.tasks import get_worked_tasks
from frostdock.plans.workforce import durations, plant_activity, profiles, reports
from frostdock.sources.scratch import new_scratch_path
from frostdock.sources.tables import StoredTable
from frostdock.sources.warehouse import Warehouse, read_table


def plant_daily_activity(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Load the pallet moves and rebuild the trailing-year report for the automated plants."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "activity")
    moves_table = rebuild_table(
        LOCATION_HISTORY, warehouse.table("move_feed"), f"{scratch_dir}/moves", clock
    )
    report_table = plant_activity.rebuild_report(
        warehouse, moves_table.path, f"{scratch_dir}/report", clock.today
    )
    return report_table.read()


def task_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks by plant, month and reason for exclusion from costing."""
    return reports.summarize_exclusions(read_table(spark, data_dir, "task_history"))


def worked_time_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each worker's booked time is double-counted by overlapping tasks."""
    return reports.compute_daily_overlap(read_table(spark, data_dir, "task_history"))


def picker_productivity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank case pickers by cases per hour within each plant and month."""
    return reports.rank_pickers(read_table(spark, data_dir, "task_history"))


def approx_task_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail task durations per plant and task code."""
    return durations.compute_duration_quantiles(
        read_table(spark, data_dir, "task_history")
    )


def labour_standards_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a labour standard per plant and code: fixed minutes per task plus minutes per case."""
    return durations.fit_labour_standards(read_table(spark, data_dir, "task_history"))


def task_duration_model(
    spark: SparkSession, data_dir: str, predict_from: date = date(2022, 9, 1)
) -> DataFrame:
    """Train a duration model on tasks before ``predict_from`` and score tasks from that date on."""
    tasks_df = read_table(spark, data_dir, "task_history")
    in_training_set = before_day("lock_datetime", predict_from)
    model_table = StoredTable(spark, new_scratch_path(spark, "duration-model"))
    durations.train_duration_model(tasks_df.filter(in_training_set), model_table)
    return durations.predict_durations(
        get_worked_tasks(tasks_df.filter(~in_training_set)), model_table
    ).select(
        "task_id",
        "plant_id",
        "qualifier_type",
        "lock_datetime",
        "actual_quantity",
        "minutes",
        "predicted_minutes",
    )


def worker_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster workers into four job profiles by their time allocation across task codes."""
    shares_df = profiles.compute_time_shares(
        read_table(spark, data_dir, "task_history")
    )
    return profiles.cluster_workers(shares_df)
