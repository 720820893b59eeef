"""Read the extracts of a change data capture (CDC) feed as a change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.conditions import all_not_null
from frostdock.sources.feeds import BACKUP_EXTRACT, MAINTENANCE_TIME_COLUMN, Feed

# Sorting by these columns in ascending order puts a key's changes from oldest to newest.
CDC_ORDER_COLUMNS = (MAINTENANCE_TIME_COLUMN, "from_backup", "dtl__capxrrn")

# Partition expressions for lot and pallet tables. Lot IDs are sequential, so lots that are still
# in stock, and can therefore change, fall in each plant's last few partitions.
PLANT_LOT_PARTITIONING = ("plant_id", "lot_id div 10000000")


def filter_extract(archive: DataFrame, extract_name: str) -> DataFrame:
    return archive.filter(F.col("extract_name") == extract_name)


def get_valid_changes(archive: DataFrame, feed: Feed) -> DataFrame:
    """Decode rows with a non-null key and timestamp, adding ``from_backup`` and ``deleted``."""
    changes = feed.decode(archive).filter(
        all_not_null([*feed.key, MAINTENANCE_TIME_COLUMN])
    )
    return changes.withColumns(
        {
            "from_backup": F.col("extract_name") == BACKUP_EXTRACT,
            "deleted": F.col("dtl__capxaction").eqNullSafe(rules.DELETE_ACTION),
        }
    )
