"""Tests for the hourly history loads using synthetic landing files."""

from pathlib import Path

import pytest

from frostdock.periods import RunClock
from frostdock.plans.loads.history import (
    LOCATION_HISTORY,
    ORDER_HISTORY,
    RECORDS_PER_PARTITION,
    load_file,
    load_new_files,
)
from frostdock.plans.loads.outcomes import Outcome, LoadOutcomeLog
from frostdock.plans.loads.rebuild import find_key_conflicts, rebuild_table
from frostdock.sources.landing import LandingZone
from frostdock.streaming.loads import start_history_load
from tests.building import parse_timestamp, make_df, make_input_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.crashing import stopped_before_changing

pytestmark = pytest.mark.usefixtures("as_if_large")

NOON = RunClock(parse_timestamp("12:00"))
EVENING = RunClock(parse_timestamp("18:00"))


def order(file_name, rrn, quantity, **overrides):
    key_fields = {
        "hspnt": 130,
        "hscus": 1,
        "hstic": 1,
        "hslot": 1,
        "hsltx": "  ",
        "sourcedbms": "DB",
    }
    ship_date_fields = {"hssce": 20, "hssdt": 220720}
    return (
        {"dl_file_name": file_name, "rrn": rrn, "hsqty": quantity}
        | key_fields
        | ship_date_fields
        | overrides
    )


def make_move(file_name, rrn, quantity):
    key_fields = {
        "hlpnt": 130,
        "hlcus": 1,
        "hllot": 1,
        "hlltx": "",
        "hlloc": "A",
        "hllic": "L",
    }
    return {
        "dl_file_name": file_name,
        "rrn": rrn,
        "hlqty": quantity,
        "sourcedbms": "DB",
    } | key_fields


class HistoryLoadHarness:
    """Test harness wrapping a history table and its landing zone."""

    def __init__(self, spark, folder, history):
        self.history = history
        self.path = f"{folder}/history"
        self.zone = LandingZone(spark, f"{folder}/landing", history.feed)
        self.table = history.table(spark, self.path)

    def land(self, *rows):
        self.zone.deliver(
            make_input_df(self.history.feed.name, list(rows)), "dl_file_name"
        )

    def run(self, run_timestamp=NOON):
        return load_new_files(self.history, self.zone, self.path, run_timestamp)

    def stream(self):
        start_history_load(
            self.history, self.zone, self.path, lambda: NOON
        ).awaitTermination()

    def rows(self, *columns):
        return collect_sorted_rows(self.table.read(), *columns)


@pytest.fixture
def orders(spark, tmp_path):
    return HistoryLoadHarness(spark, tmp_path, ORDER_HISTORY)


@pytest.fixture
def moves(spark, tmp_path):
    return HistoryLoadHarness(spark, tmp_path, LOCATION_HISTORY)


def get_total_shuffle_bytes(spark):
    """Return the total shuffle bytes written by all jobs in the session so far."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_small_file_is_merged_without_shuffling_existing_rows(spark, moves):
    moves.land(
        *(make_move("a", rrn, rrn) | {"hlref": f"{rrn**30:x}"} for rrn in range(20_000))
    )
    baseline_bytes = get_total_shuffle_bytes(spark)
    moves.run()
    bytes_after_first_load = get_total_shuffle_bytes(spark)
    moves.land(make_move("b", 7, -1), make_move("b", 20_000, -2))
    moves.run()
    assert (
        get_total_shuffle_bytes(spark) - bytes_after_first_load
        < (bytes_after_first_load - baseline_bytes) / 5
    )
    expected_quantities = {rrn: rrn for rrn in range(20_000)} | {7: -1, 20_000: -2}
    assert moves.rows("rrn", "location_quantity") == list(expected_quantities.items())


def test_latest_file_overwrites_and_audit_columns_distinguish_inserts_from_updates(
    orders,
):
    orders.land(order("a", 1, 10, hsmdte=220721), order("a", 2, 20))
    orders.run(NOON)
    orders.land(order("b", 1, None, hsmdte=210101), order("b", 3, 30))
    assert orders.run(EVENING) == {"b": Outcome.LOADED}
    assert orders.rows(
        "rrn", "quantity", "cdw_ins_dt", "cdw_upd_dt", "cdw_upd_usr"
    ) == [
        (1, None, parse_timestamp("12:00"), parse_timestamp("18:00"), "ADF_USER"),
        (2, 20, parse_timestamp("12:00"), None, None),
        (3, 30, parse_timestamp("18:00"), None, None),
    ]
    assert any("/_staging/" in path for path in orders.table.superseded_folders())


def test_restart_retries_interrupted_merge_before_loading_prestaged_file(moves):
    moves.land(make_move("a", 1, 10), make_move("b", 1, 11))
    with stopped_before_changing(moves.path):
        moves.run()
    assert not moves.table.exists()
    assert moves.run() == {"a": Outcome.LOADED, "b": Outcome.LOADED}
    assert moves.rows("rrn", "location_quantity") == [(1, 11)]


def test_order_lines_with_duplicate_or_null_keys_are_dropped(orders):
    orders.land(
        order("a", 1, 10), order("a", 1, 10), order("a", None, 20), order("a", 3, 30)
    )
    orders.run()
    assert orders.rows("rrn") == [(3,)]


def test_order_line_with_null_ship_date_is_duplicated_only_by_forced_reload(orders):
    orders.land(order("a", 1, 10, hssdt=0))
    with stopped_before_changing(orders.path):
        orders.run()
    assert orders.rows() == []

    for _ in range(2):
        load_file(ORDER_HISTORY, orders.zone, "a", orders.path, NOON)
    assert orders.rows("ship_date") == [(None,)]
    load_file(ORDER_HISTORY, orders.zone, "a", orders.path, NOON, again=True)
    assert orders.rows("ship_date") == [(None,), (None,)]


@pytest.mark.parametrize(
    ("history", "old", "new"),
    [
        (ORDER_HISTORY, order("a", 1, 10, hssdt=220620), order("b", 2, 20)),
        (
            LOCATION_HISTORY,
            make_move("a", 1, 10),
            make_move("b", RECORDS_PER_PARTITION, 20),
        ),
    ],
    ids=["orders", "moves"],
)
def test_load_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, history, old, new
):
    harness = HistoryLoadHarness(spark, tmp_path, history)
    harness.land(old)
    harness.run()
    (parquet_file,) = Path(harness.path).glob("write-*/*/*.parquet")
    original_bytes = parquet_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    parquet_file.write_bytes(bytes(len(original_bytes)))
    harness.land(new)
    assert harness.run() == {"b": Outcome.LOADED}
    parquet_file.write_bytes(original_bytes)
    assert len(harness.rows()) == 2 and harness.table.marks() == {"last file": "b"}


def test_files_with_arbitrary_names_load_in_lexicographic_order(orders):
    file_names = ["", ".a", "10:00", "9%3A", "Z", "_b"]
    orders.land(*(order(name, 1, index) for index, name in enumerate(file_names)))
    assert orders.zone.file_names() == file_names
    orders.stream()
    assert LoadOutcomeLog(orders.table).all() == dict.fromkeys(
        file_names, Outcome.LOADED
    )
    assert orders.rows("quantity") == [(5,)]


def test_cast_error_rejects_only_the_invalid_file(orders):
    orders.zone.deliver_file(make_df("HSQTY string", [("7",), (" ",)]), "a")
    orders.land(order("b", 1, 10))
    assert orders.run() == {"a": Outcome.REFUSED, "b": Outcome.LOADED}
    assert "cannot be cast" in LoadOutcomeLog(orders.table).reason_for_refusal("a")
    assert orders.run() == {} and orders.rows("quantity") == [(10,)]


# File b is rejected. If it were loaded, its key 2 would make the merge of file c ambiguous too.
CONFLICTING_MOVES = [
    *[make_move("a", 1, 10), make_move("a", 1, 11)],
    *[make_move("b", 1, 12), make_move("b", 1, 12), make_move("b", 2, 20)],
    *[make_move("c", 1, 13), make_move("c", 2, 21), make_move("c", 2, 22)],
]
EXPECTED_CONFLICT_OUTCOMES = {
    "a": Outcome.LOADED,
    "b": Outcome.REFUSED,
    "c": Outcome.LOADED,
}


def test_incremental_load_and_rebuild_both_reject_ambiguous_file(moves, tmp_path):
    moves.land(*CONFLICTING_MOVES)
    assert (
        moves.run() == LoadOutcomeLog(moves.table).all() == EXPECTED_CONFLICT_OUTCOMES
    )
    assert moves.rows("rrn", "location_quantity") == [
        (1, 13),
        (1, 13),
        (2, 21),
        (2, 22),
    ]

    archive_df = make_input_df("move_feed", CONFLICTING_MOVES)
    rebuilt_table = rebuild_table(
        LOCATION_HISTORY, archive_df, f"{tmp_path}/rebuilt", NOON
    )
    assert_same_rows(rebuilt_table.read(), moves.table.read())
    assert LoadOutcomeLog(rebuilt_table).all() == EXPECTED_CONFLICT_OUTCOMES


def test_find_key_conflicts_reports_key_and_first_loaded_file():
    conflicts_df = find_key_conflicts(
        LOCATION_HISTORY, make_input_df("move_feed", CONFLICTING_MOVES), NOON
    )
    assert collect_sorted_rows(
        conflicts_df, "dl_file_name", "rrn", "copies", "first_file"
    ) == [("b", 1, 2, "a")]


def test_key_duplicated_in_every_file_does_not_collect_all_file_pairs(monkeypatch):
    file_names = [f"{index:02}" for index in range(30)]
    archive_df = make_input_df(
        "move_feed", [make_move(name, 1, 10) for name in file_names * 2]
    )
    original_collect = type(archive_df).collect

    def collect_with_size_check(df):
        rows = original_collect(df)
        assert len(rows) <= len(file_names)
        return rows

    monkeypatch.setattr(type(archive_df), "collect", collect_with_size_check)
    conflicts_df = find_key_conflicts(LOCATION_HISTORY, archive_df, NOON)
    assert collect_sorted_rows(conflicts_df, "dl_file_name", "first_file") == [
        (name, "00") for name in file_names[1:]
    ]


def test_rejecting_file_in_conflict_chain_unblocks_next_file():
    rows = [
        make_move(name, rrn, 10)
        for n, name in enumerate("abcde")
        for rrn in (n, n, n + 1)
    ]
    conflicts_df = find_key_conflicts(
        LOCATION_HISTORY, make_input_df("move_feed", rows), NOON
    )
    assert collect_sorted_rows(conflicts_df, "dl_file_name", "first_file") == [
        ("b", "a"),
        ("d", "c"),
    ]


def test_files_missing_from_archive_are_reloaded_after_rebuild(moves):
    moves.land(make_move("a", 1, 10), make_move("b", 2, 20))
    moves.run()
    rebuild_table(
        LOCATION_HISTORY,
        make_input_df("move_feed", [make_move("a", 1, 10)]),
        moves.path,
        NOON,
    )
    assert moves.run() == {"b": Outcome.LOADED}
    assert moves.rows("rrn") == [(1,), (2,)]


def test_stream_loads_each_file_exactly_once_despite_failure(moves, monkeypatch):
    moves.land(*CONFLICTING_MOVES[:5])
    original_read = LandingZone.read
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="PATH_NOT_FOUND"
    ):
        patch.setattr(
            LandingZone,
            "read",
            lambda zone, name: original_read(zone, name.replace("b", "lost")),
        )
        moves.stream()
    assert LoadOutcomeLog(moves.table).all() == {"a": Outcome.LOADED}

    moves.land(*CONFLICTING_MOVES[5:])
    moves.stream()
    assert LoadOutcomeLog(moves.table).all() == EXPECTED_CONFLICT_OUTCOMES
    assert moves.rows("rrn", "location_quantity") == [
        (1, 13),
        (1, 13),
        (2, 21),
        (2, 22),
    ]
