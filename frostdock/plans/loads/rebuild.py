"""Rebuild a history table from all of its archived landing files in a single batch.

The result matches loading the files sequentially in name order, but takes only a few shuffles
regardless of the file count. Only keys duplicated within a file may need additional passes. Use
this for the initial backfill of a table, or to restore it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.conditions import all_not_null
from frostdock.operators.joins import lookup_join, semi_join, anti_join
from frostdock.operators.merge import overwrite_where
from frostdock.periods import RunClock
from frostdock.plans.loads.history import HistoryTableConfig
from frostdock.plans.loads.outcomes import Outcome, start_outcome_series
from frostdock.plans.loads.staging import (
    to_staging_schema,
    build_insert_audit_columns,
    build_update_audit_columns,
)
from frostdock.sources.feeds import Feed
from frostdock.sources.schemas import conform_to_schema
from frostdock.sources.scratch import ScratchDirectory, materialize
from frostdock.sources.tables import StoredTable

_FILE_KEY = ["dl_file_name"]


class ReplayResult(NamedTuple):
    """The fact rows and rejected file names produced by replaying an archive."""

    rows: DataFrame
    refused_files: DataFrame


def replay_archive(
    config: HistoryTableConfig, archive: DataFrame, run_ts: RunClock
) -> ReplayResult:
    """Compute the result of loading the archived files into an empty table in name order.

    A key's rows are inserted from the first accepted file that contains it. If later files also
    contain the key, all of those rows are updated with the values from the last one.
    """
    return _replay_rows(
        config.feed, _prepare_merge_rows(config, archive, run_ts), run_ts
    )


def rebuild_table(
    config: HistoryTableConfig, archive: DataFrame, table_path: str, run_ts: RunClock
) -> StoredTable:
    """Overwrite a history table by replaying an archive. Hourly loads can resume afterwards."""
    table = config.table(archive.sparkSession, table_path)
    with ScratchDirectory(table.spark, "rebuild") as scratch:
        replay = _replay_rows(
            config.feed,
            scratch.store(_prepare_merge_rows(config, archive, run_ts)),
            run_ts,
        )
        rejected_files = {name for (name,) in replay.refused_files.collect()}
        outcomes = {
            name: Outcome.REFUSED if name in rejected_files else Outcome.LOADED
            for (name,) in archive.select("dl_file_name").distinct().collect()
        }
        table.replace(replay.rows, start_outcome_series(table, outcomes))
    return table


def find_key_conflicts(
    config: HistoryTableConfig, archive: DataFrame, run_ts: RunClock
) -> DataFrame:
    """Return the keys that cause archived files to be rejected, for correction at the source.

    ``copies`` is the key's row count in the rejected file; ``first_file`` is the file that inserted it.
    """
    key = config.feed.key
    key_counts = _find_duplicate_key_deliveries(
        _prepare_merge_rows(config, archive, run_ts), key
    )
    accepted_keys = anti_join(
        key_counts, _find_rejected_files(key_counts, key), _FILE_KEY
    )
    return _find_duplicates_of_existing_keys(key_counts, accepted_keys, key)


def _replay_rows(feed: Feed, df: DataFrame, run_ts: RunClock) -> ReplayResult:
    rejected_files = _find_rejected_files(
        _find_duplicate_key_deliveries(df, feed.key), feed.key
    )
    accepted_rows = anti_join(df, rejected_files, _FILE_KEY)

    non_key_values = F.struct(
        *(name for name in feed.delivered_layout if name not in feed.key)
    )
    updates = (
        accepted_rows.groupBy(*feed.key)
        .agg(
            F.min("dl_file_name").alias("first_file"),
            F.max("dl_file_name").alias("last_file"),
            F.max_by(non_key_values, "dl_file_name").alias("last_values"),
        )
        .filter(F.col("first_file") < F.col("last_file"))
    )
    with_audit_columns = accepted_rows.withColumns(
        build_insert_audit_columns(rules.LOAD_ACTOR, run_ts)
    )
    conformed = conform_to_schema(
        with_audit_columns, {"dl_file_name": "string", **feed.fact_layout}
    )
    is_from_first_file = F.isnull("first_file") | (
        F.col("first_file") == F.col("dl_file_name")
    )
    facts = overwrite_where(
        lookup_join(conformed, updates, feed.key).filter(is_from_first_file),
        F.isnotnull("last_values"),
        "last_values",
        build_update_audit_columns(rules.LOAD_ACTOR, run_ts),
    )
    return ReplayResult(
        facts.drop("dl_file_name", "first_file", "last_file"), rejected_files
    )


def _prepare_merge_rows(
    config: HistoryTableConfig, archive: DataFrame, run_ts: RunClock
) -> DataFrame:
    return config.rows_to_merge(
        config.feed.decode(to_staging_schema(archive, config.feed, run_ts))
    )


def _find_duplicate_key_deliveries(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """For each key duplicated within any file, count its ``copies`` in every file containing it."""
    key_counts = (
        df.filter(all_not_null(key))
        .groupBy("dl_file_name", *key)
        .agg(F.count("*").alias("copies"))
    )
    duplicates = key_counts.filter(F.col("copies") > 1)
    return materialize(semi_join(key_counts, duplicates, key), "contested-keys")


def _find_duplicates_of_existing_keys(
    key_counts: DataFrame, existing_keys: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Return in-file duplicate keys already in ``existing_keys`` from an earlier ``first_file``."""
    first_files = existing_keys.groupBy(*key).agg(
        F.min("dl_file_name").alias("first_file")
    )
    duplicates = lookup_join(
        key_counts.filter(F.col("copies") > 1), first_files, key, "inner"
    )
    return duplicates.filter(F.col("first_file") < F.col("dl_file_name"))


def _find_rejected_files(key_counts: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the files with multiple rows for a key that an earlier file has already loaded.

    A rejected file loads nothing, so rejecting it can resolve a later file's conflict. Each
    iteration accepts the files that have no conflict with an earlier non-rejected file, then
    rejects the files that conflict with those. This resolves at least the earliest undecided file.
    Only the first file for each key matters, so no pairwise file comparison is needed.
    """
    with ScratchDirectory(key_counts.sparkSession, "refusals") as scratch:
        candidates = key_counts
        while True:
            potential_conflicts = _find_duplicates_of_existing_keys(
                candidates, candidates, key
            )
            undecided_files = scratch.store(
                potential_conflicts.select(_FILE_KEY).distinct()
            )
            if undecided_files.isEmpty():
                break
            accepted_keys = anti_join(candidates, undecided_files, _FILE_KEY)
            confirmed_conflicts = _find_duplicates_of_existing_keys(
                candidates, accepted_keys, key
            )
            candidates = scratch.store(
                anti_join(candidates, confirmed_conflicts, _FILE_KEY)
            )
        rejected_files = anti_join(
            key_counts.select(_FILE_KEY).distinct(), candidates, _FILE_KEY
        )
        return materialize(rejected_files, "refused-files")
