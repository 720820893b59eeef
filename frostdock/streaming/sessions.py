"""Sessionize each worker's task scans by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostdock import rules
from frostdock.functions.labour import is_person
from frostdock.functions.measures import coalesce_zero
from frostdock.functions.times import minutes_interval
from frostdock.operators.grouping import union_by_name
from frostdock.operators.intervals import merge_sessions
from frostdock.operators.joins import lookup_join
from frostdock.plans.wms.tasks import has_code
from frostdock.sources.tables import StoredTable, month_partition_expr
from frostdock.streaming.batches import MicroBatch, open_result_table, start_stream

# A gap longer than this between two scans starts a new session.
MAX_PAUSE_MINUTES = 60

_WORKER = ("plant_id", "user_name")
_SPAN = ("first_lock", "last_lock")


def start(tasks: DataFrame, output: str, every: str | None = None) -> StreamingQuery:
    """Start a stream that maintains the sessions table at ``output``, including open sessions.

    Each scan is treated as a single-row session and merged with nearby stored sessions. A
    late-arriving scan can therefore extend a session or merge two without retaining past scans.
    """
    scans_df = tasks.filter(
        F.isnotnull("lock_datetime") & is_person("user_name")
    ).select(
        "plant_id",
        F.trim("user_name").alias("user_name"),
        F.col("lock_datetime").alias("first_lock"),
        F.col("lock_datetime").alias("last_lock"),
        F.lit(1).cast("bigint").alias("task_count"),
        coalesce_zero(has_code(*rules.BREAK_CODES).cast("bigint")).alias("break_count"),
        coalesce_zero("actual_quantity").alias("cases"),
    )
    table = open_result_table(scans_df, output, [month_partition_expr("last_lock")])

    def merge_scans(batch: MicroBatch) -> None:
        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            return merge_sessions(
                union_by_name(existing_df, batch.rows),
                _WORKER,
                _SPAN,
                MAX_PAUSE_MINUTES,
            )

        batch.rewrite(
            table,
            union_by_name(_filter_sessions_within_gap(table, batch.rows), batch.rows),
            merge_with_existing,
        )

    return start_stream(scans_df, merge_scans, output, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    return StoredTable(spark, output).read()


def _filter_sessions_within_gap(
    sessions: StoredTable, scans_df: DataFrame
) -> DataFrame:
    """Return sessions within the inactivity gap of the time range of their worker's new scans."""
    max_gap = minutes_interval(MAX_PAUSE_MINUTES)
    bounds_df = scans_df.groupBy(*_WORKER).agg(
        (F.min("first_lock") - max_gap).alias("reach_from"),
        (F.max("last_lock") + max_gap).alias("reach_to"),
    )
    first_month = min(
        sessions.partitions_of(bounds_df.selectExpr("reach_from AS last_lock")),
        default="",
    )
    recent_df = sessions.read(
        [month for month in sessions.partitions() if month >= first_month > ""]
    )
    return lookup_join(recent_df, bounds_df, _WORKER, "inner", nulls_match=True).filter(
        (F.col("last_lock") >= F.col("reach_from"))
        & (F.col("first_lock") <= F.col("reach_to"))
    )
