"""Run loads and repairs on the feed archives in ``data_dir``, writing to a new scratch directory."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.functions.times import before_day
from frostdock.operators.grouping import union_by_name
from frostdock.operators.merge import delete_where
from frostdock.periods import ALL_TIME, DEFAULT_CLOCK, DEFAULT_MONTH, Period, RunClock
from frostdock.plans.loads import audit, positions
from frostdock.plans.loads.capture import filter_extract
from frostdock.plans.loads.history import (
    LOCATION_HISTORY,
    ORDER_HISTORY,
    HistoryTableConfig,
    load_new_files,
)
from frostdock.plans.loads.rebuild import find_key_conflicts, rebuild_table
from frostdock.plans.loads.repair import (
    INVENTORY_REPAIR,
    LOCATION_REPAIR,
    DateWindow,
    RepairConfig,
    run_repair,
    initialize_fact_table,
)
from frostdock.plans.loads.task_totals import restate_totals
from frostdock.sources import catalog
from frostdock.sources.feeds import (
    BACKUP_EXTRACT,
    BASE_EXTRACT,
    INVENTORY_FEED,
    LOCATE_FEED,
    MAINTENANCE_TIME_COLUMN,
)
from frostdock.sources.landing import LandingZone
from frostdock.sources.schemas import create_empty_df
from frostdock.sources.scratch import new_scratch_path
from frostdock.sources.tables import MonthlyTable
from frostdock.sources.warehouse import read_table

# The two days on which CDC is known to have missed deletes.
DEFAULT_REPAIR_WINDOW: DateWindow = (220721, 220722)


def load_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the shipped order line files sequentially, and return the order history."""
    return _land_and_load(ORDER_HISTORY, spark, data_dir)


def load_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the pallet move files sequentially, and return the location history."""
    return _land_and_load(LOCATION_HISTORY, spark, data_dir)


def rebuild_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order history from all archived landing files in a single batch."""
    return _rebuild_history(ORDER_HISTORY, spark, data_dir)


def rebuild_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the location history from all archived landing files in a single batch."""
    return _rebuild_history(LOCATION_HISTORY, spark, data_dir)


def order_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, undated, updated and inserted rows in each order landing file."""
    return audit.summarize_order_row_outcomes(read_table(spark, data_dir, "order_feed"))


def location_load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pallet moves that cause landing file rejections, for correction at the source."""
    return find_key_conflicts(
        LOCATION_HISTORY, read_table(spark, data_dir, "move_feed"), DEFAULT_CLOCK
    )


def decode_inventory_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each inventory row's expiry, receipt and maintenance time, using null if invalid."""
    decoded = INVENTORY_FEED.decode(read_table(spark, data_dir, "inventory_feed"))
    return decoded.select(
        "extract_name",
        "sourcedbms",
        "dtl__capxrrn",
        *INVENTORY_FEED.packed_dates,
        MAINTENANCE_TIME_COLUMN,
    )


def location_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a location repair by comparing the loaded positions with the backup by key."""
    archive = read_table(spark, data_dir, "locate_feed")
    return audit.compare_extracts(
        LOCATE_FEED, archive, ["location_id", "location_quantity"]
    )


def inventory_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an inventory repair, mainly to find lots that an older backup row would overwrite."""
    archive = INVENTORY_FEED.decode(read_table(spark, data_dir, "inventory_feed"))
    return audit.preview_inventory_repair(
        filter_extract(archive, BASE_EXTRACT),
        filter_extract(archive, BACKUP_EXTRACT),
        DEFAULT_REPAIR_WINDOW,
        DEFAULT_CLOCK.today,
    )


def reconcile_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the pallet locations from the backup, and return the fact and quarantine tables."""
    return _store_and_repair(LOCATION_REPAIR, spark, data_dir, [DEFAULT_CLOCK])


def reconcile_location_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the pallet locations on two consecutive days, so deferred changes are also merged."""
    next_day = RunClock(DEFAULT_CLOCK.moment + timedelta(days=1))
    return _store_and_repair(
        LOCATION_REPAIR, spark, data_dir, [DEFAULT_CLOCK, next_day]
    )


def reconcile_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the inventory from the backup, and return the fact and quarantine tables."""
    return _store_and_repair(INVENTORY_REPAIR, spark, data_dir, [DEFAULT_CLOCK])


def apply_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both extracts' inserts, updates and deletes into a table of pallet positions."""
    archive = read_table(spark, data_dir, "locate_feed")
    table = positions.get_position_table(spark, new_scratch_path(spark, "positions"))
    for extract_name in (BASE_EXTRACT, BACKUP_EXTRACT):
        positions.apply_changes(table, filter_extract(archive, extract_name))
    return positions.get_current_positions(table.read())


def replace_month_totals(
    spark: SparkSession,
    data_dir: str,
    deduplicated: Period = DEFAULT_MONTH,
    withdrawn: Period = Period.month(2022, 8),
) -> DataFrame:
    """Write monthly task totals, restate one month from deduplicated tasks and delete another."""
    tasks = read_table(spark, data_dir, "task_history")
    table = MonthlyTable(spark, new_scratch_path(spark, "task-totals"))
    restate_totals(table, tasks, ALL_TIME)
    restate_totals(table, tasks.distinct(), deduplicated)
    table.replace_period(create_empty_df(spark, dict(table.read().dtypes)), withdrawn)
    return table.read()


def migrate_table_add_column(
    spark: SparkSession, data_dir: str, widened_on: date = date(2022, 9, 1)
) -> DataFrame:
    """Load and return a catalog table of tasks, adding ``actual_quantity`` from ``widened_on``."""
    tasks = read_table(spark, data_dir, "task_history")
    columns = ("task_id", "plant_id", "user_name", "lock_datetime")
    is_pre_migration = before_day("lock_datetime", widened_on)
    pre_migration = tasks.filter(is_pre_migration).select(*columns)
    post_migration = delete_where(tasks, is_pre_migration).select(
        *columns, "actual_quantity"
    )

    table_name = f"{catalog.create_scratch_namespace(spark)}.task_log"
    for batch in (pre_migration, post_migration):
        catalog.migrate_table(spark, table_name, dict(batch.dtypes))
        catalog.append_rows(batch, table_name)
    return spark.table(table_name)


def _land_and_load(
    history: HistoryTableConfig, spark: SparkSession, data_dir: str
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "load")
    zone = LandingZone(spark, f"{scratch_dir}/landing", history.feed)
    zone.deliver(read_table(spark, data_dir, history.feed.name), "dl_file_name")
    load_new_files(history, zone, f"{scratch_dir}/history", DEFAULT_CLOCK)
    return history.table(spark, f"{scratch_dir}/history").read()


def _rebuild_history(
    history: HistoryTableConfig, spark: SparkSession, data_dir: str
) -> DataFrame:
    archive = read_table(spark, data_dir, history.feed.name)
    return rebuild_table(
        history, archive, new_scratch_path(spark, "history"), DEFAULT_CLOCK
    ).read()


def _store_and_repair(
    repair: RepairConfig, spark: SparkSession, data_dir: str, runs: Sequence[RunClock]
) -> DataFrame:
    archive = read_table(spark, data_dir, repair.feed.name)
    scratch_dir = new_scratch_path(spark, "repair")
    table_path = f"{scratch_dir}/fact"
    initialize_fact_table(repair, filter_extract(archive, BASE_EXTRACT), table_path)
    zone = LandingZone(spark, f"{scratch_dir}/landing", repair.feed)
    zone.deliver_file(filter_extract(archive, BACKUP_EXTRACT), "backup.parquet")
    for run_ts in runs:
        run_repair(
            repair, zone, "backup.parquet", table_path, DEFAULT_REPAIR_WINDOW, run_ts
        )

    fact = repair.fact_table(spark, table_path).read()
    quarantine = repair.quarantine_table(spark, table_path).read()
    return union_by_name(
        fact.select(F.lit("fact").alias("dataset"), "*"),
        quarantine.select(F.lit("quarantine").alias("dataset"), "*"),
    )
