"""EWM task and hours queries over the full history of the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.functions.measures import minutes_to_hours, coalesce_zero
from frostdock.plans import hours
from frostdock.plans.ewm import double_stacks, intervals, minutes, tasks
from frostdock.plans.grains import WORKER_MONTH_KEY
from frostdock.sources.warehouse import Warehouse


def ewm_resolved_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every task with its plant, code, status, location and go-live phase."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return tasks.with_status_and_location(
        tasks.resolved_tasks(warehouse), warehouse
    ).select(
        "task_number_sysid",
        "task_number",
        *WORKER_MONTH_KEY,
        "detail_code",
        "master_code_sysid",
        "status_code",
        "to_location",
        "phase",
        "minutes",
    )


def ewm_task_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's work intervals from its details, falling back to its header."""
    return intervals.build_task_intervals(Warehouse.in_folder(spark, data_dir))


def ewm_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deductible breaks and lunches with unweighted and detail-weighted minutes."""
    return intervals.get_deductible_breaks(Warehouse.in_folder(spark, data_dir))


def ewm_net_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours per plant, worker and month, net of breaks taken within pick intervals."""
    return hours.total_hours(
        minutes.compute_net_minutes(Warehouse.in_folder(spark, data_dir))
    )


def ewm_double_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's pick task numbers that match exactly two full-pallet products."""
    return double_stacks.double_stacks(Warehouse.in_folder(spark, data_dir))


def ewm_case_pick_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net case-pick hours per plant, worker and month, excluding double stacks."""
    return hours.compute_case_pick_hours(
        minutes.compute_case_pick_minutes(Warehouse.in_folder(spark, data_dir))
    )


def ewm_case_pick_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare case-pick hours under the legacy rule (including bulk picks) and the current rule."""
    pick_minutes = minutes.compute_case_pick_minutes(
        Warehouse.in_folder(spark, data_dir)
    )
    current_minutes = coalesce_zero("case_pick")
    bulk_minutes = coalesce_zero("bulk_pick")
    return pick_minutes.filter(
        F.isnotnull("case_pick") | F.isnotnull("bulk_pick")
    ).select(
        *WORKER_MONTH_KEY,
        minutes_to_hours(current_minutes + bulk_minutes).alias("earlier_hours"),
        minutes_to_hours(current_minutes).alias("current_hours"),
        minutes_to_hours(bulk_minutes).alias("difference_hours"),
    )


def ewm_blast_freeze_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blast-freeze hours per plant, worker and month, with one row per distinct subtotal."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return hours.blast_freeze_subtotal_hours(
        minutes.compute_blast_freeze_minutes(warehouse)
    )


def ewm_handling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's monthly hours after subtracting case picking and blast freezing."""
    return hours.handling_hours(
        minutes.activity_minutes(Warehouse.in_folder(spark, data_dir))
    )


def ewm_activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each worker's monthly hours into case pick, blast freeze and handling."""
    return hours.activity_shares(
        minutes.activity_minutes(Warehouse.in_folder(spark, data_dir))
    )


def ewm_replenishment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much legacy published hours inflated replenishments linked to their own picks."""
    return intervals.compute_replenishment_weights(Warehouse.in_folder(spark, data_dir))


def ewm_published_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the activity shares published at month end, including replenishment inflation."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return hours.activity_shares(
        minutes.activity_minutes(warehouse, inflate_replenishments=True)
    )
