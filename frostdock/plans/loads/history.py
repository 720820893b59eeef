"""Hourly incremental loads of shipped order lines and pallet moves into their history tables."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain, pairwise

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from frostdock import rules
from frostdock.operators.grouping import keep_unique_keys, union_by_name
from frostdock.operators.merge import (
    AmbiguousMergeError,
    require_unambiguous,
    build_shared_key_filter,
    split_by_filter,
    upsert,
)
from frostdock.periods import RunClock
from frostdock.plans.loads.outcomes import Outcome, LoadOutcomeLog, build_load_metadata
from frostdock.plans.loads.staging import (
    StagingCastError,
    build_insert_audit_columns,
    stage_files,
    build_update_audit_columns,
)
from frostdock.sources.feeds import MOVE_FEED, ORDER_FEED, Feed
from frostdock.sources.landing import LandingZone
from frostdock.sources.scratch import ScratchDirectory
from frostdock.sources.tables import StoredTable, month_partition_expr

log = logging.getLogger(__name__)

# Source record numbers are sequential, so an hour of moves spans few partitions of this size.
RECORDS_PER_PARTITION = 1 << 24


@dataclass(frozen=True)
class HistoryTableConfig:
    """Configuration for loading a feed into its history table.

    Attributes:
        partition_by: Expressions derived from the key, so a load reads only affected partitions.
        unique_in_file: Rows are dropped if these columns are duplicated in a file or contain nulls.
    """

    feed: Feed
    partition_by: tuple[str, ...]
    unique_in_file: tuple[str, ...] = ()

    def table(self, spark: SparkSession, path: str) -> StoredTable:
        return StoredTable(spark, path, self.feed.fact_layout, self.partition_by)

    def rows_to_merge(self, decoded: DataFrame) -> DataFrame:
        """Return the staged rows eligible for the merge, as fact rows with ``dl_file_name``."""
        df = decoded.select("dl_file_name", *self.feed.delivered_layout)
        if self.unique_in_file:
            return keep_unique_keys(df, ["dl_file_name", *self.unique_in_file])
        return df


ORDER_HISTORY = HistoryTableConfig(
    ORDER_FEED,
    partition_by=(month_partition_expr("ship_date"),),
    unique_in_file=tuple(
        "ship_date_numeric" if name == "ship_date" else name for name in ORDER_FEED.key
    ),
)
LOCATION_HISTORY = HistoryTableConfig(
    MOVE_FEED, partition_by=("sourcedbms", f"rrn div {RECORDS_PER_PARTITION}")
)


def load_file(
    config: HistoryTableConfig,
    zone: LandingZone,
    file_name: str,
    table_path: str,
    run_ts: RunClock,
    again: bool = False,
) -> Outcome:
    """Stage a landing file and atomically upsert it into the history table.

    For each key, the most recently loaded file takes precedence, regardless of maintenance time.
    A file is rejected if several of its rows match one target row, or if a value fails to cast.
    The outcome is stored with the table and files with a recorded outcome are skipped, so restarts
    are idempotent. Set ``again`` to force a reload, e.g. after correcting the file. Rows with a
    null key column never match, so a forced reload inserts them again.
    """
    table = config.table(zone.spark, table_path)
    if not again and (outcome := LoadOutcomeLog(table).of(file_name)):
        log.info("%s was %s before", file_name, outcome)
        return outcome
    return _load_files_in_order(config, zone, [file_name], table, run_ts)[file_name]


def load_new_files(
    config: HistoryTableConfig, zone: LandingZone, table_path: str, run_ts: RunClock
) -> dict[str, Outcome]:
    """Load unprocessed landing files in name order, continuing if a file is rejected."""
    table = config.table(zone.spark, table_path)
    processed_files = LoadOutcomeLog(table).all()
    new_files = [name for name in zone.file_names() if name not in processed_files]
    return _load_files_in_order(config, zone, new_files, table, run_ts)


def _load_files_in_order(
    config: HistoryTableConfig,
    zone: LandingZone,
    file_names: list[str],
    table: StoredTable,
    run_ts: RunClock,
) -> dict[str, Outcome]:
    """Merge files strictly in order, staging the next file while the current one is merged."""
    with ScratchDirectory(table.spark, "load") as scratch, ThreadPoolExecutor(
        1
    ) as staging_pool:

        @inheritable_thread_target(table.spark)
        def stage_file(file_name: str) -> DataFrame:
            staged = stage_files(zone, [file_name], f"{table.path}/_staging", run_ts)
            df = config.rows_to_merge(config.feed.decode(staged)).drop("dl_file_name")
            # Decoding is cheaper to recompute than to materialize; the unique-key filter is not.
            return scratch.store(df) if config.unique_in_file else df

        futures = (staging_pool.submit(stage_file, name) for name in file_names)
        prefetched_futures = (future for future, _ in pairwise(chain(futures, [None])))
        return {
            name: _merge_staged_file(config, name, future, table, run_ts, scratch)
            for name, future in zip(file_names, prefetched_futures)
        }


def _merge_staged_file(
    config: HistoryTableConfig,
    file_name: str,
    staging_future: Future[DataFrame],
    table: StoredTable,
    run_ts: RunClock,
    scratch: ScratchDirectory,
) -> Outcome:
    """Upsert a staged file, joining only rows whose key may be in both the table and the file."""
    outcome_log = LoadOutcomeLog(table)
    key = config.feed.key
    on_update = build_update_audit_columns(rules.LOAD_ACTOR, run_ts)
    on_insert = build_insert_audit_columns(rules.LOAD_ACTOR, run_ts)

    def merge_into(target: DataFrame) -> tuple[DataFrame, DataFrame]:
        source = staging_future.result()
        shared_key_filter = scratch.store(build_shared_key_filter(target, source, key))
        if shared_key_filter.isEmpty():
            return union_by_name(target.limit(0), source.withColumns(on_insert)), target
        target_candidates, unchanged_rows = split_by_filter(
            target, shared_key_filter, key
        )
        source_candidates, new_rows = split_by_filter(source, shared_key_filter, key)
        target_candidates = scratch.store(target_candidates)
        source_candidates = scratch.store(source_candidates)
        require_unambiguous(target_candidates, source_candidates, key)
        upserted = upsert(
            target_candidates, source_candidates, key, on_update, on_insert
        )
        return union_by_name(upserted, new_rows.withColumns(on_insert)), unchanged_rows

    try:
        table.revise(
            staging_future.result(), merge_into, build_load_metadata(file_name)
        )
    except (AmbiguousMergeError, StagingCastError) as error:
        log.warning("refused %s: %s", file_name, error)
        outcome_log.note(file_name, Outcome.REFUSED, str(error))
        return Outcome.REFUSED
    log.info("loaded %s into %s", file_name, table.path)
    return Outcome.LOADED
