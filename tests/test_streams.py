"""Tests that streaming jobs match batch results despite out-of-order data, crashes and retries."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from frostdock.plans.wms.sql import WMS_NET_HOURS
from frostdock.session import STREAMING_SETTINGS
from frostdock.sources.files import HadoopDirectory
from frostdock.sources.schemas import INPUT_SCHEMAS
from frostdock.sources.scratch import ScratchDirectory
from frostdock.sources.tables import StoredTable
from frostdock.streaming import (
    batches,
    image_acceptance,
    line_match,
    net_hours,
    positions,
    sessions,
    sql,
    throughput,
)
from frostdock.streaming.row_log import RowLog
from tests.building import make_arrow_table, parse_timestamp
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.crashing import stopped_before_changing

pytestmark = pytest.mark.usefixtures("as_if_large")

JOBS = {
    "net hours": (net_hours, ["task_history"], WMS_NET_HOURS),
    "throughput": (throughput, ["task_history"], sql.HOURLY_THROUGHPUT),
    "sessions": (sessions, ["task_history"], sql.WORK_SESSIONS),
    "line match": (line_match, ["task_details", "task_history"], sql.TASK_LINE_MATCHES),
    "positions": (positions, ["locate_feed"], sql.PALLET_POSITIONS),
    "image acceptance": (
        image_acceptance,
        ["image_tasks"],
        sql.IMAGE_ACCEPTANCE_WINDOWS,
    ),
}


class StreamHarness:
    """Test harness that runs a streaming job with its own input and output directories."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.arrivals = folder / "arrivals"
        self.output = folder / "output"
        self.job, self.tables, self.sql = JOBS[name]
        for table in self.tables:
            (self.arrivals / f"{table}.parquet").mkdir(parents=True)

    def receive(self, table, rows):
        table_dir = self.arrivals / f"{table}.parquet"
        rows = (
            make_arrow_table(INPUT_SCHEMAS[table], rows)
            if isinstance(rows, list)
            else rows
        )
        file_name = f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(rows, table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / file_name)

    def run(self):
        input_streams = (
            batches.read_input_stream(self.spark, str(self.arrivals), t)
            for t in self.tables
        )
        self.job.start(*input_streams, str(self.output)).awaitTermination()
        return self.job.read(self.spark, str(self.output))

    def forget_finishing(self, batch):
        """Delete a batch's checkpoint commit to simulate a crash after all its table writes."""
        for commit_file in (self.output / "_checkpoint" / "commits").glob(f"*{batch}*"):
            commit_file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_result_after_out_of_order_data_replay_and_crash(
    spark, configure, rough_dir, tmp_path, name
):
    configure({**STREAMING_SETTINGS, "spark.sql.shuffle.partitions": "2"})
    stream = StreamHarness(spark, tmp_path, name)

    def receive_every_third_row(offset):
        for table in stream.tables:
            arrow_table = pq.read_table(Path(rough_dir, f"{table}.parquet"))
            stream.receive(
                table, arrow_table.take(list(range(offset, len(arrow_table), 3)))
            )

    receive_every_third_row(0)
    stream.run()
    stream.forget_finishing(batch=0)
    receive_every_third_row(1)
    assert_matches_sql(stream.run(), stream.sql, stream.arrivals)

    receive_every_third_row(2)
    with stopped_before_changing(stream.output):
        stream.run()
    assert_matches_sql(stream.run(), stream.sql, rough_dir)


def scan(start, end=None, qualifier_type="BP"):
    timestamps = {
        "lock_datetime": parse_timestamp(start),
        "quantity_datetime": parse_timestamp(end),
    }
    key = {"plant_id": 130, "customer_id": 1, "task_id": 1}
    return key | timestamps | {"user_name": "ANN", "qualifier_type": qualifier_type}


def test_late_scan_merges_two_sessions(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "sessions")
    assert stream.run().isEmpty()
    stream.receive(
        "task_history", [scan("08:00"), scan("10:00"), scan("11:00:00.000001")]
    )
    assert stream.run().count() == 3
    stream.receive("task_history", [scan("09:00")])
    assert collect_sorted_rows(stream.run(), "last_lock", "task_count") == [
        (parse_timestamp("10:00"), 3),
        (parse_timestamp("11:00:00.000001"), 1),
    ]


def test_late_duplicate_adds_gross_hours_without_deducting_break_twice(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "net hours")
    break_task = scan("2022-07-22 00:00", "2022-07-22 00:30", "BR") | {"customer_id": 0}
    pick_task = scan("23:00", "2022-07-22 01:00")
    for row, expected in [
        (break_task, []),
        (pick_task, [(2.0, 0.5)]),
        (pick_task, [(4.0, 0.5)]),
    ]:
        stream.receive("task_history", [row])
        assert (
            collect_sorted_rows(stream.run(), "gross_hours", "break_hours") == expected
        )


def test_unmatched_line_is_updated_when_its_task_arrives(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "line match")
    line = {
        "plant_id": 130,
        "customer_id": 1,
        "task_id": 1,
        "lock_datetime": parse_timestamp("08:00"),
    }
    stream.receive("task_details", [line])
    stream.receive("task_history", [scan("08:00:01"), scan("2022-07-20 07:59:59")])
    assert collect_sorted_rows(stream.run(), "task_lock") == [(None,)]
    stream.receive("task_history", [scan("2022-07-20 08:00")])
    assert collect_sorted_rows(stream.run(), "task_lock") == [
        (parse_timestamp("2022-07-20 08:00"),)
    ]


@pytest.mark.parametrize("name", ["net hours", "throughput", "line match"])
def test_batch_reads_only_same_and_adjacent_day_partitions(spark, tmp_path, name):
    stream = StreamHarness(spark, tmp_path, name)

    def receive_days(*days):
        intervals = [(f"2022-07-{day} 08:00", f"2022-07-{day} 09:00") for day in days]
        stream.receive(
            "task_history",
            [scan(*interval, code) for interval in intervals for code in ("BP", "BR")],
        )
        if "task_details" in stream.tables:
            stream.receive(
                "task_details",
                [{"lock_datetime": parse_timestamp(end)} for _, end in intervals],
            )

    receive_days(19, 20, 23)
    stream.run()
    out_of_range_files = [
        file
        for day in (19, 23)
        for file in stream.output.glob(f"*/*07-{day}/**/*.parquet")
    ]
    assert len(out_of_range_files) >= 2
    for file in out_of_range_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(bytes(file.stat().st_size))
    receive_days(21)
    stream.run()
    assert StoredTable(spark, str(stream.output)).marks() == {"batch": 1}


def test_row_log_excludes_uncommitted_writes(spark, tmp_path):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2022-07-21 08:00' AS seen_at")
    log = RowLog(df, str(tmp_path / "log"), "seen_at")
    first_batch, second_batch = (
        batches.MicroBatch(df, batch_id, ScratchDirectory(spark, "batch"))
        for batch_id in (0, 1)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopDirectory, "publish_text", lambda *_: None)
        log.add(first_batch, df)
    log.add(first_batch, df)
    log.add(first_batch, df)
    assert len(list(tmp_path.glob("log/day=*/write=*"))) == 2
    assert log.earlier(first_batch, df).isEmpty()
    assert log.earlier(second_batch, df).collect() == df.collect()


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.mark({"batch": 7})
    batch = batches.MicroBatch(spark.range(1), 0, ScratchDirectory(spark, "batch"))
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        batch.rewrite(table, batch.rows, lambda existing_df: existing_df)


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "sessions")
    stream.receive("task_history", [scan("08:00")])
    stream.run()
    stream.receive("task_history", [scan("12:00")])
    os.utime(stream.arrivals / "task_history.parquet" / "1.parquet", (1e9, 1e9))
    assert stream.run().count() == 2


def test_stream_stays_active_with_processing_time_trigger(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "sessions")
    tasks_df = batches.read_input_stream(spark, str(stream.arrivals), "task_history")
    query = sessions.start(tasks_df, str(stream.output), every="100 milliseconds")
    try:
        for expected_count, start_time in enumerate(["08:00", "12:00"], start=1):
            stream.receive("task_history", [scan(start_time)])
            # The first call may return after a directory listing that began before the file landed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert sessions.read(spark, str(stream.output)).count() == expected_count
        assert query.isActive
    finally:
        query.stop()
