"""Entry points that run the streaming jobs until all files in ``data_dir`` are processed.

Each one writes its tables to a new scratch directory, then reads back and returns the result.
"""

from pyspark.sql import DataFrame, SparkSession

from frostdock.periods import DEFAULT_CLOCK
from frostdock.plans.loads.history import (
    LOCATION_HISTORY,
    ORDER_HISTORY,
    HistoryTableConfig,
)
from frostdock.sources.landing import LandingZone
from frostdock.sources.scratch import new_scratch_path
from frostdock.sources.warehouse import read_table
from frostdock.streaming import (
    image_acceptance,
    line_match,
    net_hours,
    positions,
    sessions,
    throughput,
)
from frostdock.streaming.batches import read_input_stream
from frostdock.streaming.loads import start_history_load


def stream_order_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incoming landing file into the order history."""
    return _stream_history(ORDER_HISTORY, spark, data_dir)


def stream_location_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incoming landing file into the location history, rejecting ambiguous files."""
    return _stream_history(LOCATION_HISTORY, spark, data_dir)


def stream_pallet_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known position of each pallet from unordered CDC records."""
    output = new_scratch_path(spark, "positions")
    positions.start(
        read_input_stream(spark, data_dir, "locate_feed"), output
    ).awaitTermination()
    return positions.read(spark, output)


def stream_monthly_net_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly WMS net hours incrementally as tasks and breaks arrive."""
    output = new_scratch_path(spark, "net-hours")
    net_hours.start(
        read_input_stream(spark, data_dir, "task_history"), output
    ).awaitTermination()
    return net_hours.read(spark, output)


def stream_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed tasks and cases per plant, code and hour, ignoring duplicate rows."""
    output = new_scratch_path(spark, "throughput")
    throughput.start(
        read_input_stream(spark, data_dir, "task_history"), output
    ).awaitTermination()
    return throughput.read(spark, output)


def stream_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each worker's incoming task scans."""
    output = new_scratch_path(spark, "sessions")
    sessions.start(
        read_input_stream(spark, data_dir, "task_history"), output
    ).awaitTermination()
    return sessions.read(spark, output)


def stream_task_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the task line stream to the task stream, keeping unmatched lines."""
    output = new_scratch_path(spark, "line-match")
    lines = read_input_stream(spark, data_dir, "task_details")
    tasks = read_input_stream(spark, data_dir, "task_history")
    line_match.start(lines, tasks, output).awaitTermination()
    return line_match.read(spark, output)


def stream_image_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day acceptance rate of automated case counts per plant."""
    output = new_scratch_path(spark, "image-acceptance")
    image_acceptance.start(
        read_input_stream(spark, data_dir, "image_tasks"), output
    ).awaitTermination()
    return image_acceptance.read(spark, output)


def _stream_history(
    history: HistoryTableConfig, spark: SparkSession, data_dir: str
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "load")
    landing_zone = LandingZone(spark, f"{scratch_dir}/landing", history.feed)
    landing_zone.deliver(read_table(spark, data_dir, history.feed.name), "dl_file_name")
    start_history_load(
        history, landing_zone, f"{scratch_dir}/history", lambda: DEFAULT_CLOCK
    ).awaitTermination()
    return history.table(spark, f"{scratch_dir}/history").read()
