"""Maintain the current position of each pallet from CDC inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.operators.grouping import latest_per_key, union_by_name
from frostdock.plans.loads.capture import (
    PLANT_LOT_PARTITIONING,
    CDC_ORDER_COLUMNS,
    get_valid_changes,
)
from frostdock.sources.feeds import LOCATE_FEED, MAINTENANCE_TIME_COLUMN
from frostdock.sources.tables import StoredTable

_POSITION_COLUMNS = (
    *LOCATE_FEED.key,
    "location_id",
    "location_quantity",
    "pallet_id",
    MAINTENANCE_TIME_COLUMN,
)

# Each pallet's latest change is stored, with deletes as tombstones, so stale changes are ignored.
_POSITION_SCHEMA = {
    **{name: LOCATE_FEED.fact_layout[name] for name in _POSITION_COLUMNS},
    "from_backup": "boolean",
    "dtl__capxrrn": "bigint",
    "deleted": "boolean",
}


def get_position_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, _POSITION_SCHEMA, PLANT_LOT_PARTITIONING)


def get_latest_changes(extracts: DataFrame) -> DataFrame:
    """Return the latest change for each pallet."""
    changes = get_valid_changes(extracts, LOCATE_FEED).select(*_POSITION_SCHEMA)
    return latest_per_key(changes, LOCATE_FEED.key, CDC_ORDER_COLUMNS)


def apply_changes(table: StoredTable, extract: DataFrame) -> None:
    """Merge an extract into a position table. The merge is idempotent and order-independent."""
    changes = get_valid_changes(extract, LOCATE_FEED).select(*_POSITION_SCHEMA)
    key = LOCATE_FEED.key
    table.rewrite(
        changes,
        lambda target: latest_per_key(
            union_by_name(target, changes), key, CDC_ORDER_COLUMNS
        ),
    )


def get_current_positions(latest_changes: DataFrame) -> DataFrame:
    """Return the positions of pallets whose latest change is not a delete."""
    return latest_changes.filter(~F.col("deleted")).select(*_POSITION_COLUMNS)
