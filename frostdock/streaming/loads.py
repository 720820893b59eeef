"""Streaming versions of the hourly loads, applied to each landing file as it arrives."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from frostdock.periods import RunClock
from frostdock.plans.loads.history import HistoryTableConfig, load_file
from frostdock.sources.landing import LandingZone
from frostdock.streaming.batches import MicroBatch, start_stream


def start_history_load(
    config: HistoryTableConfig,
    landing_zone: LandingZone,
    table_path: str,
    clock: Callable[[], RunClock] = RunClock.now,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream landing files into a history table, in file name order within each micro-batch.

    Duplicate keys are checked per file, so each file is staged and merged separately, as in the
    batch load. That load also records each file's outcome in the commit metadata, so a retried
    batch never applies a file twice, and a rejected file is recorded without failing the stream.
    """

    def load_new_files(batch: MicroBatch) -> None:
        for file_name in landing_zone.arrived_files(batch.rows):
            load_file(config, landing_zone, file_name, table_path, clock())

    return start_stream(
        landing_zone.watch(), load_new_files, table_path, trigger_interval
    )
