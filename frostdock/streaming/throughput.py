"""Deduplicated counts of completed tasks and cases per plant, task code and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostdock.functions.labour import is_machine
from frostdock.functions.measures import total
from frostdock.functions.times import start_of_hour
from frostdock.sources.tables import StoredTable, month_partition_expr
from frostdock.streaming.batches import MicroBatch, open_result_table, start_stream
from frostdock.streaming.row_log import RowLog

_KEY = ("plant_id", "qualifier_type", "hour_start")


def start(tasks: DataFrame, output: str, every: str | None = None) -> StreamingQuery:
    """Stream hourly totals to ``output``, dropping duplicates no matter how late they arrive."""
    completed_df = tasks.filter(F.isnotnull("quantity_datetime"))
    dedup_log = RowLog(completed_df, f"{output}/_seen", "quantity_datetime")
    table = open_result_table(
        _aggregate_hourly_counts(completed_df),
        output,
        [month_partition_expr("hour_start")],
    )

    def count_new_tasks(batch: MicroBatch) -> None:
        batch.add_to_totals(
            table,
            _aggregate_hourly_counts(dedup_log.add_unseen(batch, batch.rows)),
            _KEY,
        )

    return start_stream(completed_df, count_new_tasks, output, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    return StoredTable(spark, output).read()


def _aggregate_hourly_counts(tasks: DataFrame) -> DataFrame:
    hourly_groups = tasks.withColumn(
        "hour_start", start_of_hour("quantity_datetime")
    ).groupBy(*_KEY)
    return hourly_groups.agg(
        F.count("*").alias("task_count"),
        F.count_if(is_machine("user_name")).alias("machine_tasks"),
        total("actual_quantity").alias("cases"),
    )
