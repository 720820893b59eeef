"""Labour cost queries over the tables in ``data_dir``. Jobs write to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.operators.grouping import union_by_name
from frostdock.periods import DEFAULT_CLOCK, DEFAULT_MONTH, Period
from frostdock.plans.costing import customers, jobs, reconciliation, wages
from frostdock.plans.ewm import minutes as ewm_minutes
from frostdock.plans.loads.history import ORDER_HISTORY
from frostdock.plans.loads.rebuild import replay_archive
from frostdock.plans.wms import minutes as wms_minutes
from frostdock.sources.scratch import new_scratch_path
from frostdock.sources.warehouse import Warehouse, read_table


def wms_employee_costing(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Run the monthly WMS costing job and return each worker's wages split by activity."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    output = new_scratch_path(spark, "costing")
    return jobs.run_employee_costing(jobs.WMS, warehouse, output, period).read()


def ewm_employee_costing(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Run the monthly EWM costing job and return each worker's wages split by activity."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    output = new_scratch_path(spark, "costing")
    return jobs.run_employee_costing(jobs.EWM, warehouse, output, period).read()


def wms_customer_costing(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Run the monthly WMS employee and customer costing jobs and return wages per customer."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    output = new_scratch_path(spark, "costing")
    with warehouse.storing_intermediates():
        jobs.run_employee_costing(jobs.WMS, warehouse, output, period)
        return jobs.run_customer_costing(warehouse, output, period).read()


def ewm_customer_costing(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_MONTH
) -> DataFrame:
    """Run the monthly EWM employee and customer costing jobs and return costs per customer."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    output = new_scratch_path(spark, "costing")
    with warehouse.storing_intermediates():
        jobs.run_employee_costing(jobs.EWM, warehouse, output, period)
        return jobs.run_ewm_customer_costing(warehouse, output, period).read()


def costing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both systems' employee costings for all months, and summarize them per plant."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    output = new_scratch_path(spark, "backfill")
    summaries = (
        reconciliation.summarize_plants(table.read()).select(
            F.lit(system.name.upper()).alias("source_system"), "*"
        )
        for system, table in jobs.run_backfill(
            warehouse, output, run_id="history"
        ).items()
    )
    return union_by_name(*summaries)


def customer_labour_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return WMS handling and case-pick cost per plant, customer and month, counting wages once."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return customers.labour_cost(
        wms_minutes.customer_activity_minutes(warehouse),
        jobs.employee_wages(jobs.WMS, warehouse),
    )


def customer_cost_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly WMS labour cost per case shipped."""
    orders = replay_archive(
        ORDER_HISTORY, read_table(spark, data_dir, "order_feed"), DEFAULT_CLOCK
    )
    return customers.compute_cost_per_case(
        customer_labour_cost(spark, data_dir), orders.rows
    )


def unallocated_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payroll allocated to WMS activities and the unallocated amounts by reason."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    net_minutes = wms_minutes.net_minutes(warehouse.table("task_history"))
    return reconciliation.summarize_wage_allocation(
        wages.read_pay_lines(warehouse), net_minutes
    )


def employee_customer_hours_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference between hours charged to customers and each WMS worker's net hours."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return reconciliation.reconcile_customer_hours(
        wms_minutes.compute_customer_net_minutes(warehouse)
    )


def cutover_labour_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly hours booked in each system across each plant's WMS-to-EWM cutover."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return reconciliation.compare_cutover_hours(
        wms_minutes.net_minutes(warehouse.table("task_history")),
        ewm_minutes.compute_net_minutes(warehouse),
        warehouse.master("PLANT"),
    )
