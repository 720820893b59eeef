"""Streaming left join of task lines to tasks, regardless of arrival order.

Spark's stream-stream outer join requires a watermark, which would drop late-arriving tasks. Here a
line without a task is written as unmatched immediately, and retracted if its task arrives later.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostdock.functions.conditions import all_not_null
from frostdock.functions.times import DAY, minutes_interval
from frostdock.operators.grouping import union_by_name
from frostdock.operators.intervals import filter_after_event, join_containing
from frostdock.sources.tables import StoredTable
from frostdock.streaming.batches import MicroBatch, open_result_table, start_stream
from frostdock.streaming.row_log import RowLog

_KEY = ("plant_id", "customer_id", "task_id")
_LINE = (*_KEY, "sequence_number", "product_id", "quantity", "line_lock")
_TASK_VALUES = ("task_lock", "ticket_id", "qualifier_type")


def start(
    lines: DataFrame, tasks: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream matches to ``output``. A line matches tasks locked up to 24 hours before it."""
    lines = lines.withColumnRenamed("lock_datetime", "line_lock")
    tasks = tasks.withColumnRenamed("lock_datetime", "task_lock")
    combined_df = union_by_name(
        lines.filter(F.isnotnull("line_lock")).select(*_LINE),
        tasks.filter(all_not_null([*_KEY, "task_lock"])).select(*_KEY, *_TASK_VALUES),
    )

    line_log = RowLog(lines.select(*_LINE), f"{output}/_lines", "line_lock")
    task_log = RowLog(
        tasks.select(*_KEY, *_TASK_VALUES), f"{output}/_tasks", "task_lock"
    )
    table = open_result_table(combined_df, output, ["date(line_lock)"])
    has_no_task = F.isnull("task_lock")

    def process_batch(batch: MicroBatch) -> None:
        new_lines = batch.rows.filter(has_no_task).select(*_LINE)
        new_tasks = batch.rows.filter(~has_no_task).select(*_KEY, *_TASK_VALUES)
        line_log.add(batch, new_lines)
        task_log.add(batch, new_tasks)
        prior_lines = line_log.earlier(
            batch, new_tasks.select("task_lock"), days_apart=(0, 1)
        )
        prior_tasks = task_log.earlier(
            batch, new_lines.select("line_lock"), days_apart=(-1, 0)
        )
        all_tasks = union_by_name(prior_tasks, new_tasks)

        def merge_matches(existing_df: DataFrame) -> DataFrame:
            return union_by_name(
                existing_df.filter(~has_no_task),
                _filter_lines_by_task_match(
                    existing_df.filter(has_no_task), new_tasks, "left_anti"
                ),
                _filter_lines_by_task_match(new_lines, all_tasks, "left_anti"),
                _join_lines_to_tasks(new_lines, all_tasks),
                _join_lines_to_tasks(prior_lines, new_tasks),
            )

        late_matched_lines = _filter_lines_by_task_match(
            prior_lines, new_tasks, "left_semi"
        )
        batch.rewrite(
            table, union_by_name(new_lines, late_matched_lines), merge_matches
        )

    return start_stream(combined_df, process_batch, output, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per line-task match, plus one with null task columns per unmatched line."""
    return StoredTable(spark, output).read()


def _join_lines_to_tasks(lines: DataFrame, tasks: DataFrame) -> DataFrame:
    lookback_df = lines.withColumn(
        "day_before", F.col("line_lock") - minutes_interval(DAY)
    )
    joined_df = join_containing(
        tasks,
        lookback_df,
        _KEY,
        ("task_lock", "task_lock"),
        ("day_before", "line_lock"),
        DAY,
    )
    return joined_df.drop("day_before")


def _filter_lines_by_task_match(
    lines: DataFrame, tasks: DataFrame, how: str
) -> DataFrame:
    return filter_after_event(lines, tasks, _KEY, ("line_lock", "task_lock"), DAY, how)
