"""Monthly WMS net hours, updated incrementally as tasks and breaks arrive.

Months are never recomputed. Each batch adds its gross minutes and any new break deductions: new
breaks within any pick line, and previously seen breaks within new pick lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostdock import rules
from frostdock.operators.grouping import combine_measures, union_by_name
from frostdock.plans.grains import MONTH_KEY, WORKER_MONTH_KEY
from frostdock.plans.hours import total_hours
from frostdock.plans.wms.breaks import select_breaks_and_pick_lines, sum_breaks
from frostdock.plans.wms.minutes import build_gross_entries, with_net_minutes
from frostdock.plans.wms.tasks import has_code
from frostdock.sources.tables import StoredTable
from frostdock.streaming.batches import MicroBatch, open_result_table, start_stream
from frostdock.streaming.row_log import RowLog


def start(tasks: DataFrame, output: str, every: str | None = None) -> StreamingQuery:
    """Start a stream that maintains total minutes per worker and month at ``output``."""
    row_log = RowLog(
        select_breaks_and_pick_lines(tasks),
        f"{output}/_breaks_and_picks",
        "lock_datetime",
    )
    is_break = has_code(*rules.BREAK_CODES)
    is_pick = has_code(*rules.PICK_LINE_CODES)
    template_df = build_gross_entries(tasks).withColumn("breaks", F.col("gross"))
    table = open_result_table(template_df, output, MONTH_KEY)

    def update_totals(batch: MicroBatch) -> None:
        new_df = row_log.add_unseen(batch, select_breaks_and_pick_lines(batch.rows))
        # A pick line lasts at most one day, so its breaks start on the same day or the next.
        prior_df = row_log.earlier(
            batch, new_df.select("lock_datetime"), days_apart=(-1, 0, 1)
        )
        increments = [
            build_gross_entries(batch.rows),
            sum_breaks(
                new_df.filter(is_break), union_by_name(new_df, prior_df).filter(is_pick)
            ),
            sum_breaks(prior_df.filter(is_break), new_df.filter(is_pick)),
        ]
        batch.add_to_totals(
            table, combine_measures(increments, WORKER_MONTH_KEY), WORKER_MONTH_KEY
        )

    return start_stream(tasks, update_totals, output, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored minutes and convert them to gross, break and net hours."""
    return total_hours(with_net_minutes(StoredTable(spark, output).read()))
