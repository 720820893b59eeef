"""Publish from the tables in ``data_dir`` to a new namespace and query it from another session."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.functions.measures import MONEY_TOTAL, total
from frostdock.functions.times import before_day
from frostdock.operators.grouping import union_by_name
from frostdock.operators.merge import delete_where
from frostdock.periods import DEFAULT_CLOCK, DEFAULT_MONTH, Period
from frostdock.plans.costing import jobs
from frostdock.plans.loads.history import LOCATION_HISTORY, load_file
from frostdock.plans.publishing.views import IMAGE_VIEW, LEDGER_VIEW, deploy_views
from frostdock.plans.workforce.plant_activity import summarize_daily_activity
from frostdock.sources import catalog
from frostdock.sources.landing import LandingZone
from frostdock.sources.scratch import ScratchDirectory, new_scratch_path
from frostdock.sources.tables import StoredTable
from frostdock.sources.warehouse import Warehouse

# The column summed as a control total to check that each table was published in full.
_CONTROL_COLUMNS = {
    "location_history": "location_quantity",
    "wms_employee_wages": "employee_monthly_wage_amount",
    "plant_daily_activity": "actual_quantity",
}
_AMOUNTS = ("expense_debit", "expense_credit")
_SHARES = (
    "case_match_pct",
    "case_mismatch_pct",
    "case_count_match_pct",
    "case_count_mismatch_pct",
)


def publish_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, costing and report jobs for two consecutive months.

    Return the control totals of the published tables, read through the catalog after each run.
    """
    warehouse = Warehouse.in_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "published")
    namespace = catalog.create_scratch_namespace(spark)
    reader = _CatalogReader(spark)
    zone = LandingZone(spark, f"{output_dir}/landing", LOCATION_HISTORY.feed)
    landing_files = zone.deliver(warehouse.table("move_feed"), "dl_file_name")
    history_table = LOCATION_HISTORY.table(spark, f"{output_dir}/location_history")
    report_table = StoredTable(spark, f"{output_dir}/plant_daily_activity")
    for name, table in zip(
        _CONTROL_COLUMNS,
        [history_table, jobs.get_wage_table(jobs.WMS, spark, output_dir), report_table],
    ):
        table.publish(f"{namespace}.{name}")

    runs = [
        (landing_files[:-1], DEFAULT_MONTH.first.preceding()),
        (landing_files[-1:], DEFAULT_MONTH.first),
    ]
    run_costing = inheritable_thread_target(spark)(jobs.run_employee_costing)
    run_totals = []
    for run_number, (file_names, month) in enumerate(runs, start=1):
        # Costing is independent of the loads and report, so run it concurrently to use idle cores.
        with ThreadPoolExecutor(1) as pool:
            costing_warehouse = Warehouse(spark, warehouse.table)
            costing_future = pool.submit(
                run_costing,
                jobs.WMS,
                costing_warehouse,
                output_dir,
                Period(month, month),
            )
            for file_name in file_names:
                load_file(
                    LOCATION_HISTORY, zone, file_name, history_table.path, DEFAULT_CLOCK
                )
            history_df = spark.table(f"{namespace}.location_history")
            report_table.replace(
                summarize_daily_activity(
                    warehouse, history_df, month.following().first_day
                )
            )
            costing_future.result()
        run_totals.append(
            reader.control_totals(namespace).select(
                F.lit(run_number).alias("run_number"), "*"
            )
        )
    return union_by_name(*run_totals)


def publish_report_views(
    spark: SparkSession, data_dir: str, deployed_on: date = date(2022, 9, 15)
) -> DataFrame:
    """Deploy both report views and return totals before and after appending to their tables."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    namespace = catalog.create_scratch_namespace(spark)
    initial_load_filters = {
        "expenses": F.col("fiscal_year") < deployed_on.year,
        "image_tasks": before_day("created_date", deployed_on),
    }
    for name, in_initial_load in initial_load_filters.items():
        catalog.migrate_table(
            spark, f"{namespace}.{name}", dict(warehouse.table(name).dtypes)
        )
        catalog.append_rows(
            warehouse.table(name).filter(in_initial_load), f"{namespace}.{name}"
        )
    deploy_views(spark, namespace, DEFAULT_CLOCK.today)
    totals_before = (
        _CatalogReader(spark)
        .view_totals(namespace)
        .select(F.lit(1).alias("reading"), "*")
    )

    for name, in_initial_load in initial_load_filters.items():
        catalog.append_rows(
            delete_where(warehouse.table(name), in_initial_load), f"{namespace}.{name}"
        )
    totals_after = (
        _CatalogReader(spark)
        .view_totals(namespace)
        .select(F.lit(2).alias("reading"), "*")
    )

    statuses = deploy_views(spark, namespace, DEFAULT_CLOCK.today)
    status_by_view = F.create_map(
        [F.lit(str(text)) for entry in statuses.items() for text in entry]
    )
    return union_by_name(totals_before, totals_after).withColumn(
        "redeployment", status_by_view[F.col("view_name")]
    )


class _CatalogReader:
    """Simulate a SQL user with a separate session that shares only the catalog with the jobs.

    Each result is materialized immediately.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._session = spark.newSession()
        self._readings = ScratchDirectory(spark, "readings")

    def control_totals(self, namespace: str) -> DataFrame:
        table_totals = (
            self._session.table(f"{namespace}.{name}")
            .groupBy(F.lit(name).alias("table_name"), "plant_id")
            .agg(
                F.count("*").alias("row_count"),
                total(F.col(column).cast(MONEY_TOTAL)).alias("control_total"),
            )
            for name, column in _CONTROL_COLUMNS.items()
        )
        return self._readings.store(union_by_name(*table_totals))

    def view_totals(self, namespace: str) -> DataFrame:
        view_dfs = (
            self._session.table(f"{namespace}.{name}")
            .withColumnRenamed("fiscal_year", "year")
            .withColumn("view_name", F.lit(name))
            for name in (LEDGER_VIEW, IMAGE_VIEW)
        )
        grouped_by_month = union_by_name(*view_dfs).groupBy(
            "view_name", "plant_id", "year", "month"
        )
        totals = grouped_by_month.agg(
            F.count("*").alias("row_count"),
            *(F.sum(name).cast(MONEY_TOTAL).alias(name) for name in _AMOUNTS),
            *(F.sum(name).alias(name) for name in _SHARES),
        )
        return self._readings.store(totals)
