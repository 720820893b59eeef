"""Stock reports over the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from frostdock.periods import ALL_TIME, DEFAULT_CLOCK
from frostdock.plans.loads.capture import filter_extract
from frostdock.plans.loads.history import ORDER_HISTORY
from frostdock.plans.loads.positions import get_current_positions, get_latest_changes
from frostdock.plans.loads.rebuild import replay_archive
from frostdock.plans.loads.repair import newest_lot_versions
from frostdock.plans.stock import lots, pallets, slotting, tracing
from frostdock.sources.feeds import (
    BACKUP_EXTRACT,
    INVENTORY_FEED,
    MAINTENANCE_TIME_COLUMN,
    MOVE_FEED,
)
from frostdock.sources.scratch import new_scratch_path
from frostdock.sources.tables import MonthlyTable
from frostdock.sources.warehouse import Warehouse, read_table


def inventory_latest_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each received lot in the inventory snapshot."""
    snapshot = INVENTORY_FEED.decode(
        filter_extract(read_table(spark, data_dir, "inventory_feed"), BACKUP_EXTRACT)
    )
    packed_columns = ("last_maintenance_date", "last_maintenance_time")
    versions = snapshot.select(
        *INVENTORY_FEED.key,
        "product_id",
        "hold_code",
        "quantity_on_hand",
        "net_weight",
        "version_number",
        "received_date",
        "expiration_date",
        MAINTENANCE_TIME_COLUMN,
        "dtl__capxrrn",
        *packed_columns,
    )
    return newest_lot_versions(versions).drop(*packed_columns)


def inventory_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 lot history from CDC records for point-in-time stock and hold queries."""
    return lots.build_version_history(read_table(spark, data_dir, "inventory_feed"))


def inventory_expiry_ageing(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_CLOCK.today
) -> DataFrame:
    """Return each customer's stock by expiry month, with mean age and cumulative share expired."""
    return lots.compute_expiry_ageing(inventory_latest_per_lot(spark, data_dir), today)


def stock_against_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each lot's quantity on hand with the total cases in its pallet positions."""
    positions = get_current_positions(
        get_latest_changes(read_table(spark, data_dir, "locate_feed"))
    )
    return lots.reconcile_with_positions(
        inventory_latest_per_lot(spark, data_dir), positions
    )


def shipments_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly shipments per product, with days in storage and cases shipped after expiry."""
    orders = replay_archive(
        ORDER_HISTORY, read_table(spark, data_dir, "order_feed"), DEFAULT_CLOCK
    )
    return lots.summarize_monthly_shipments(
        orders.rows, inventory_latest_per_lot(spark, data_dir)
    )


def pallet_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pallet's dwell time at each location and flag blast freezer locations."""
    locations = Warehouse.in_folder(spark, data_dir).master("LOCATION")
    return pallets.build_dwell_intervals(_read_moves(spark, data_dir), locations)


def daily_pallet_occupancy(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_CLOCK.today
) -> DataFrame:
    """Compute each plant's end-of-day pallet count, including days with no moves."""
    return pallets.compute_daily_occupancy(_read_moves(spark, data_dir), today)


def approx_distinct_pallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly HLL sketches and estimate distinct pallets by plant-month, plant and total."""
    sketch_table = MonthlyTable(spark, new_scratch_path(spark, "pallet-sketches"))
    tasks = read_table(spark, data_dir, "task_history")
    sketch_table.replace_period(pallets.build_monthly_sketches(tasks), ALL_TIME)
    return pallets.estimate_distinct_pallets(sketch_table.read())


def pallet_split_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each pallet's split lineage back to the originally received pallet."""
    return tracing.trace_split_lineage(_read_moves(spark, data_dir))


def lot_recall_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lots that ever shared a physical pallet, directly or transitively, to scope recalls."""
    return tracing.find_recall_groups(_read_moves(spark, data_dir))


def location_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each plant's locations by inbound traffic (PageRank) to find congestion points."""
    return slotting.compute_traffic_scores(read_table(spark, data_dir, "task_history"))


def products_picked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of each customer's products that are picked in the same task."""
    return slotting.compute_product_affinity(
        read_table(spark, data_dir, "task_details")
    )


def _read_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return MOVE_FEED.decode(read_table(spark, data_dir, "move_feed"))
