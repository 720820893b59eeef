"""The latest known position of each pallet, from CDC records that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostdock.operators.grouping import union_by_name
from frostdock.plans.loads.capture import (
    PLANT_LOT_PARTITIONING,
    CDC_ORDER_COLUMNS,
    get_valid_changes,
)
from frostdock.sources.feeds import LOCATE_FEED, MAINTENANCE_TIME_COLUMN
from frostdock.sources.tables import StoredTable
from frostdock.streaming.batches import MicroBatch, open_result_table, start_stream

_NEWEST = ("location_id", "location_quantity", "deleted", *CDC_ORDER_COLUMNS)


def start(changes: DataFrame, output: str, every: str | None = None) -> StreamingQuery:
    """Stream changes into the position table at ``output``. Deletes are applied as soft deletes.

    Each batch is merged into the affected partitions, so Spark keeps no streaming state.
    """
    key_columns = LOCATE_FEED.key
    updates_df = get_valid_changes(changes, LOCATE_FEED).select(
        *key_columns, *_NEWEST, F.col(MAINTENANCE_TIME_COLUMN).alias("first_seen")
    )
    table = open_result_table(updates_df, output, PLANT_LOT_PARTITIONING)

    def upsert_batch(batch: MicroBatch) -> None:
        def merge_updates(existing_df: DataFrame) -> DataFrame:
            latest_record = F.max_by(F.struct(*_NEWEST), F.struct(*CDC_ORDER_COLUMNS))
            return (
                union_by_name(existing_df, batch.rows)
                .groupBy(*key_columns)
                .agg(
                    latest_record.alias("newest"),
                    F.min("first_seen").alias("first_seen"),
                )
                .select(*key_columns, "newest.*", "first_seen")
            )

        batch.rewrite(table, batch.rows, merge_updates)

    return start_stream(updates_df, upsert_batch, output, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    output_columns = (
        "location_id",
        "location_quantity",
        MAINTENANCE_TIME_COLUMN,
        "first_seen",
        "deleted",
    )
    return StoredTable(spark, output).read().select(*LOCATE_FEED.key, *output_columns)
