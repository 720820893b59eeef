"""Queries for WMS hours, covering all months of the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.functions.measures import minutes_to_hours
from frostdock.plans import hours
from frostdock.plans.grains import WORKER_MONTH_KEY
from frostdock.plans.wms import breaks, double_stacks, master_audit, minutes, tasks
from frostdock.sources.warehouse import Warehouse, read_table


def master_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations, customers and products with missing, duplicate or incomplete master rows."""
    return master_audit.audit_master_data(Warehouse.in_folder(spark, data_dir))


def wms_gross_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable task hours per plant, worker and month, before break deductions."""
    costed_tasks = tasks.get_costed_tasks(read_table(spark, data_dir, "task_history"))
    return costed_tasks.groupBy(*WORKER_MONTH_KEY).agg(
        minutes_to_hours(F.sum("minutes")).alias("total_hours_emp")
    )


def wms_break_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each break to every pick task of the same worker that fully contains it."""
    return breaks.compute_break_deductions(read_table(spark, data_dir, "task_history"))


def wms_net_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours per plant, worker and month, net of breaks taken during pick tasks."""
    return hours.total_hours(
        minutes.net_minutes(read_table(spark, data_dir, "task_history"))
    )


def wms_double_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task ids per month that moved two stacked pallets, using the worker rule."""
    return double_stacks.worker_double_stacks(Warehouse.in_folder(spark, data_dir))


def wms_case_pick_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net case-pick hours per plant, worker and month, excluding double stacks."""
    return hours.compute_case_pick_hours(
        minutes.compute_case_pick_minutes(Warehouse.in_folder(spark, data_dir))
    )


def wms_blast_freeze_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours at blast freezers or on blast-freeze tasks per plant, worker and month."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return hours.blast_freeze_hours(minutes.compute_blast_freeze_minutes(warehouse))


def wms_handling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's monthly net hours minus case-pick and blast-freeze hours."""
    return hours.handling_hours(
        minutes.activity_minutes(Warehouse.in_folder(spark, data_dir))
    )


def wms_activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each worker's monthly hours into case pick, blast freeze and handling."""
    return hours.activity_shares(
        minutes.activity_minutes(Warehouse.in_folder(spark, data_dir))
    )


def customer_net_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net hours outside blast freezers per plant, customer, worker and month."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return hours.compute_customer_total_hours(
        minutes.compute_customer_net_minutes(warehouse)
    )


def customer_double_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks with exactly two full-pallet lines, which are not charged as case picking."""
    return double_stacks.find_customer_double_stacks(
        Warehouse.in_folder(spark, data_dir)
    )


def customer_case_pick_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-pick hours per plant, customer, worker and month, excluding double stacks."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return hours.compute_customer_case_pick_hours(
        minutes.customer_activity_minutes(warehouse)
    )


def customer_handling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net hours minus case-pick hours per plant, customer, worker and month."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return hours.compute_customer_handling_hours(
        minutes.customer_activity_minutes(warehouse)
    )
