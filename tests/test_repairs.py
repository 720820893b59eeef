"""Tests for snapshot repairs and change data capture (CDC), using synthetic pallets and lots."""

from collections import Counter
from datetime import date

import pytest

from frostdock.periods import RunClock
from frostdock.plans.loads import positions, queries
from frostdock.plans.loads.repair import (
    INVENTORY_REPAIR,
    LOCATION_REPAIR,
    run_repair,
    initialize_fact_table,
)
from frostdock.sources.feeds import INVENTORY_FEED, MAINTENANCE_TIME_COLUMN
from frostdock.sources.landing import LandingZone
from frostdock.sources.warehouse import read_table
from tests.building import parse_timestamp, make_input_df
from tests.comparing import collect_sorted_rows
from tests.crashing import stopped_before_changing

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_pallet(lot, day, location="old", **overrides):
    key = {
        "lopnt": 130,
        "locus": 1,
        "lolot": lot,
        "loltx": "  ",
        "lolic": "L",
        "sourcedbms": "DB",
    }
    return key | {"lomdte": day, "lotime": 80000, "loloc": location} | overrides


def make_received_lot(lot, day, quantity, record=1):
    key = {
        "inpnt": 130,
        "incus": 1,
        "inlot": lot,
        "inltx": "  ",
        "inrec": 1,
        "sourcedbms": "DB",
    }
    return key | {
        "inmdte": day,
        "intime": 80000,
        "inonh": quantity,
        "dtl__capxrrn": record,
    }


class RepairHarness:
    """Test harness that sets up a fact table and the snapshot used to repair it."""

    def __init__(self, spark, folder, repair, fact_rows, snapshot_rows):
        self.repair, self.path = repair, f"{folder}/fact"
        self.zone = LandingZone(spark, f"{folder}/landing", repair.feed)
        self.fact = repair.fact_table(spark, self.path)
        self.quarantine = repair.quarantine_table(spark, self.path)
        initialize_fact_table(
            repair, make_input_df(repair.feed.name, fact_rows), self.path
        )
        self.zone.deliver_file(make_input_df(repair.feed.name, snapshot_rows), "backup")

    def run(self, run_time="2022-10-01 12:00"):
        run_repair(
            self.repair,
            self.zone,
            "backup",
            self.path,
            (220721, 220722),
            RunClock(parse_timestamp(run_time)),
        )


def test_location_repair_upserts_only_unique_newer_rows_from_closed_days(
    spark, tmp_path
):
    fact_rows = [make_pallet(lot, 220722) for lot in (1, 2, 3, 4, 5)] + [
        make_pallet(6, 220723)
    ]
    snapshot_rows = [
        make_pallet(1, 220930, "newer", dtl__capxaction="D"),
        make_pallet(2, 220101, "older"),
        make_pallet(3, 220929, "twice"),
        make_pallet(3, 220930, "twice"),
        make_pallet(4, 221001, "today"),
        make_pallet(7, 220930, "new"),
    ]
    harness = RepairHarness(spark, tmp_path, LOCATION_REPAIR, fact_rows, snapshot_rows)
    harness.run()
    assert collect_sorted_rows(
        harness.quarantine.read(), "lot_id", "quarantine_date"
    ) == [(5, date(2022, 10, 1))]
    assert collect_sorted_rows(
        harness.fact.read(), "lot_id", "location_id", "cdw_ins_usr", "cdw_upd_usr"
    ) == [
        (1, "newer", None, "ADF_FIX"),
        *[(lot, "old", None, None) for lot in (2, 3, 4, 6)],
        (7, "new", "ADF_FIX", None),
    ]


def test_inventory_repair_applies_latest_version_even_if_stale_or_skips_key(
    spark, tmp_path
):
    fact_rows = [make_received_lot(lot, 220722, 0) for lot in (1, 2, 3)]
    snapshot_rows = [
        *[
            make_received_lot(1, 220101, 11, record=1),
            make_received_lot(1, 220101, 12, record=2),
        ],
        *[make_received_lot(2, 220930, 21), make_received_lot(2, 221001, 22)],
        *[make_received_lot(3, 220930, 31), make_received_lot(3, None, 32)],
    ]
    harness = RepairHarness(spark, tmp_path, INVENTORY_REPAIR, fact_rows, snapshot_rows)
    harness.run()
    assert collect_sorted_rows(harness.fact.read(), "lot_id", "quantity_on_hand") == [
        (1, 12),
        (2, 0),
        (3, 0),
    ]


def test_crash_between_quarantine_and_delete_causes_no_data_loss_or_duplicates(
    spark, tmp_path
):
    harness = RepairHarness(
        spark,
        tmp_path,
        LOCATION_REPAIR,
        [make_pallet(1, 220721), make_pallet(None, 220721)],
        [],
    )
    with stopped_before_changing(harness.path):
        harness.run()
    assert harness.fact.read().count() == harness.quarantine.read().count() == 2

    harness.run("2022-10-01 15:00")
    assert collect_sorted_rows(harness.quarantine.read(), "lot_id") == [(None,), (1,)]
    assert collect_sorted_rows(harness.fact.read(), "lot_id") == [(None,)]


def test_inventory_repair_is_idempotent(spark, tmp_path):
    snapshot_rows = [
        make_received_lot(None, 220722, 5),
        make_received_lot(1, 220722, 6),
    ]
    harness = RepairHarness(
        spark,
        tmp_path,
        INVENTORY_REPAIR,
        [make_received_lot(1, 220721, 1)],
        snapshot_rows,
    )
    for run_time in ("2022-10-01 12:00", "2022-10-01 15:00"):
        harness.run(run_time)
        assert collect_sorted_rows(
            harness.fact.read(), "quantity_on_hand", "cdw_upd_dt"
        ) == [
            (5, None),
            (6, parse_timestamp("2022-10-01 12:00")),
        ]


def test_inventory_preview_matches_repair_results(spark, sample_dir):
    key_columns = INVENTORY_FEED.key
    base_df = INVENTORY_FEED.decode(read_table(spark, sample_dir, "inventory_feed"))
    repaired_df = queries.reconcile_inventory(spark, sample_dir)
    updated_rows = collect_sorted_rows(
        repaired_df.filter("cdw_upd_usr IS NOT NULL"),
        *key_columns,
        MAINTENANCE_TIME_COLUMN,
    )
    new_time_by_key = {row[:-1]: row[-1] for row in updated_rows}

    effect_counts = Counter()
    for *lot_key, old_time in collect_sorted_rows(
        base_df.filter("extract_name = 'base'"), *key_columns, MAINTENANCE_TIME_COLUMN
    ):
        if new_time := new_time_by_key.get(tuple(lot_key)):
            suffix = (
                ""
                if old_time in (None, new_time)
                else "_by_newer" if new_time > old_time else "_by_older"
            )
            effect_counts[*lot_key, f"overwritten{suffix}"] += 1
    effect_conditions = {
        "inserted": "cdw_ins_usr IS NOT NULL",
        "quarantined": "dataset = 'quarantine'",
    }
    for effect, condition in effect_conditions.items():
        effect_counts.update(
            (*lot_key, effect)
            for lot_key in collect_sorted_rows(
                repaired_df.filter(condition), *key_columns
            )
        )

    preview_df = queries.inventory_snapshot_diff(spark, sample_dir)
    changes = collect_sorted_rows(
        preview_df.filter("effect NOT IN ('untouched', 'held_back')")
    )
    assert {row[:-1]: row[-1] for row in changes} == effect_counts
    assert len({row[-2] for row in changes}) == 5


def test_repair_skips_key_quarantined_on_earlier_day(spark, tmp_path):
    orphan_rows = [make_pallet(1, 220721)]
    harness = RepairHarness(spark, tmp_path, LOCATION_REPAIR, orphan_rows, [])
    harness.run()
    initialize_fact_table(
        LOCATION_REPAIR, make_input_df("locate_feed", orphan_rows), harness.path
    )

    harness.run("2022-10-02 12:00")
    assert collect_sorted_rows(harness.quarantine.read(), "quarantine_date") == [
        (date(2022, 10, 1),)
    ]
    assert collect_sorted_rows(harness.fact.read(), "lot_id") == [(1,)]


def test_only_later_change_restores_deleted_pallet(spark, tmp_path):
    table = positions.get_position_table(spark, str(tmp_path))
    deletes = [
        make_pallet(lot, 220722, extract_name="base", dtl__capxaction="D")
        for lot in (1, 2, 3)
    ]
    updates = [
        make_pallet(lot, 220720 + lot, extract_name="backup") for lot in (1, 2, 3)
    ]
    for extract in (deletes, updates, deletes):
        positions.apply_changes(table, make_input_df("locate_feed", extract))
    assert collect_sorted_rows(
        positions.get_current_positions(table.read()), "lot_id"
    ) == [(2,), (3,)]
