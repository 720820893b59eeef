"""Repair a fact table from a backup snapshot after CDC has missed changes.

Rows that no longer exist in the source are moved to a quarantine table, and the snapshot is then
upserted into the fact table.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.conditions import all_not_null
from frostdock.functions.times import before_day
from frostdock.operators.grouping import keep_unique_keys, latest_per_key, union_by_name
from frostdock.operators.joins import anti_join
from frostdock.operators.merge import upsert
from frostdock.periods import RunClock
from frostdock.plans.loads.capture import PLANT_LOT_PARTITIONING
from frostdock.plans.loads.staging import (
    build_insert_audit_columns,
    stage_files,
    build_update_audit_columns,
)
from frostdock.sources.feeds import (
    INVENTORY_FEED,
    LOCATE_FEED,
    MAINTENANCE_TIME_COLUMN,
    Feed,
)
from frostdock.sources.landing import LandingZone
from frostdock.sources.schemas import conform_to_schema
from frostdock.sources.scratch import ScratchDirectory
from frostdock.sources.tables import StoredTable

log = logging.getLogger(__name__)

# Inclusive range of packed maintenance dates (YYMMDD) within which a repair may remove rows.
DateWindow = tuple[int, int]


@dataclass(frozen=True)
class RepairConfig:
    """Configuration for repairing a fact table.

    Attributes:
        choose_rows: Deduplicates the decoded snapshot to at most one row per key.
        only_if_newer: Whether to update a target row only when the snapshot row is newer.
    """

    feed: Feed
    choose_rows: Callable[[DataFrame], DataFrame]
    only_if_newer: bool

    def fact_table(self, spark: SparkSession, path: str) -> StoredTable:
        return StoredTable(spark, path, self.feed.fact_layout, PLANT_LOT_PARTITIONING)

    def quarantine_table(self, spark: SparkSession, fact_path: str) -> StoredTable:
        schema = {**self.feed.fact_layout, "quarantine_date": "date"}
        return StoredTable(
            spark, f"{fact_path.rstrip('/')}_quarantine", schema, ["quarantine_date"]
        )


def newest_lot_versions(snapshot: DataFrame) -> DataFrame:
    """Return each received lot's latest version, by packed date, packed time and record number.

    Packed values are compared without decoding and nulls sort highest, so a null or invalid date
    can take precedence over a valid one.
    """
    date_column = "last_maintenance_date"
    time_column = "last_maintenance_time"
    order_by = [
        F.isnull(date_column),
        date_column,
        F.isnull(time_column),
        time_column,
        "dtl__capxrrn",
    ]
    return latest_per_key(snapshot, INVENTORY_FEED.key, order_by)


def undisputed_positions(snapshot: DataFrame) -> DataFrame:
    """Return the pallets that have exactly one row in the snapshot."""
    return keep_unique_keys(snapshot, LOCATE_FEED.key)


INVENTORY_REPAIR = RepairConfig(
    INVENTORY_FEED, newest_lot_versions, only_if_newer=False
)
LOCATION_REPAIR = RepairConfig(LOCATE_FEED, undisputed_positions, only_if_newer=True)


def initialize_fact_table(
    config: RepairConfig, extract: DataFrame, table_path: str
) -> None:
    """Initialize a fact table from all rows of an extract, without insert or update audit values."""
    df = config.feed.decode(extract).withColumn(
        "source_system", F.lit(rules.SOURCE_SYSTEM)
    )
    table = config.fact_table(extract.sparkSession, table_path)
    table.replace(conform_to_schema(df, config.feed.fact_layout))


def run_repair(
    config: RepairConfig,
    zone: LandingZone,
    file_name: str,
    table_path: str,
    window: DateWindow,
    run_ts: RunClock,
) -> None:
    """Repair an existing fact table from the snapshot in a landing file.

    The quarantine table is written first, and only rows quarantined today are then deleted from the
    fact table, so a failure at any point loses no data. A same-day rerun completes the repair, or
    is a no-op if it already succeeded. Snapshot rows changed today may be incomplete and are
    deferred to a later run. CDC actions in the snapshot are ignored.
    """
    feed, key = config.feed, config.feed.key
    fact = config.fact_table(zone.spark, table_path)
    quarantine = config.quarantine_table(zone.spark, table_path)
    quarantine.resume()
    run_id = f"{run_ts.today} {window[0]}..{window[1]} {file_name}"
    runs_today = [
        run
        for run in fact.resume().get("runs", [])
        if run.startswith(str(run_ts.today))
    ]
    if run_id in runs_today:
        log.info("%s was repaired from %s today", table_path, file_name)
        return

    snapshot = feed.decode(
        stage_files(zone, [file_name], f"{table_path}/_staging", run_ts)
    )
    rows_in_window = fact.read().filter(F.col(feed.maintenance_date).between(*window))
    orphans = anti_join(rows_in_window, snapshot, key)
    deduplicated = config.choose_rows(
        snapshot.select(*feed.delivered_layout, "dtl__capxrrn")
    )
    with ScratchDirectory(zone.spark, "repair") as scratch:
        new_orphans = _exclude_already_quarantined(
            orphans, quarantine.read(), key, run_ts.today
        )
        quarantine.append(scratch.store(new_orphans))
        quarantined_today = quarantine.read([str(run_ts.today)])
        changes = deduplicated.filter(
            before_day(MAINTENANCE_TIME_COLUMN, run_ts.today)
        ).drop("dtl__capxrrn")
        changes = scratch.store(changes)

        def delete_and_upsert(target: DataFrame) -> DataFrame:
            return upsert(
                anti_join(target, quarantined_today, [*key, feed.maintenance_date]),
                changes,
                key,
                build_update_audit_columns(rules.REPAIR_ACTOR, run_ts),
                build_insert_audit_columns(rules.REPAIR_ACTOR, run_ts),
                if_newer=MAINTENANCE_TIME_COLUMN if config.only_if_newer else None,
            )

        affected_keys = union_by_name(
            quarantined_today.select(*key), changes.select(*key)
        )
        fact.rewrite(affected_keys, delete_and_upsert, {"runs": [*runs_today, run_id]})
    log.info("repaired %s from %s", table_path, file_name)


def _exclude_already_quarantined(
    orphans: DataFrame, quarantine: DataFrame, key: Sequence[str], today: date
) -> DataFrame:
    """Skip already quarantined keys. Keys with nulls identify no row, so are quarantined daily."""
    already_quarantined = quarantine.filter(
        all_not_null(key) | (F.col("quarantine_date") == today)
    )
    new_orphans = anti_join(orphans, already_quarantined, key, nulls_match=True)
    return new_orphans.withColumn("quarantine_date", F.lit(today))
