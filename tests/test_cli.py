"""End-to-end CLI tests against the smallest sample tables."""

import shlex

import pytest

from frostdock import cli
from frostdock.periods import Period
from frostdock.plans.costing.sql import WMS_CUSTOMER_COSTING
from frostdock.plans.loads.sql import ORDER_HISTORY, RECONCILE_LOCATION
from frostdock.plans.wms.sql import WMS_GROSS_HOURS
from frostdock.plans.workforce.sql import PLANT_DAILY_ACTIVITY
from frostdock.sources.feeds import LOCATE_FEED, MOVE_FEED
from frostdock.sources.landing import LandingZone
from frostdock.sources.tables import StoredTable
from frostdock.sources.warehouse import read_table
from frostdock.streaming.sql import WORK_SESSIONS
from tests.comparing import assert_matches_sql

NOW = "--now 2022-10-01T09:00-07:00"


@pytest.fixture
def data(data_root):
    return str(data_root / "sf0.001")


def run(command):
    return cli.main(shlex.split(command))


def test_rejected_file_is_reported_by_name_and_exit_code(spark, data, tmp_path, capsys):
    landing_zone = LandingZone(spark, str(tmp_path), MOVE_FEED)
    moves_df = read_table(spark, data, "move_feed")
    path_args = f"--landing {tmp_path} --table {tmp_path}/moves"
    landing_zone.deliver_file(moves_df, "first")
    assert run(f"watch moves {path_args} {NOW}") == 0
    landing_zone.deliver_file(moves_df.union(moves_df), "second")
    assert run(f"load moves {path_args} --file first") == 0
    assert run(f"load moves {path_args}") == cli.EXIT_REFUSED
    assert capsys.readouterr().out == "first loaded\nsecond refused\n"


def test_rebuild_and_export_orders(spark, data, tmp_path):
    run(f"rebuild orders --data {data} --table {tmp_path}/orders {NOW}")
    run(f"export --table {tmp_path}/orders --to {tmp_path}/plain")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/plain"), ORDER_HISTORY, data)


def test_report_supersedes_previous_version(spark, data, tmp_path, capsys):
    run(f"rebuild moves --data {data} --table {tmp_path}/moves")
    path_args = f"--data {data} --moves {tmp_path}/moves --table {tmp_path}/report"
    for today in ("2022-08-01", "2022-10-01"):
        run(f"plant-activity {path_args} --today {today}")
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/report").read(), PLANT_DAILY_ACTIVITY, data
    )
    run(f"superseded --table {tmp_path}/report")
    assert f"{tmp_path}/report/write-" in capsys.readouterr().out


def test_set_up_and_reconcile_locations(spark, data, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path), LOCATE_FEED)
    landing_zone.deliver(read_table(spark, data, "locate_feed"), "extract_name")
    path_args = f"--landing {tmp_path} --table {tmp_path}/fact"
    run(f"set-up locations {path_args} --file base")
    run(f"reconcile locations {path_args} --file backup --window 220721 220722 {NOW}")
    expected_sql = f"""
        SELECT * EXCLUDE (dataset, quarantine_date) FROM ({RECONCILE_LOCATION})
        WHERE dataset = 'fact'"""
    assert_matches_sql(
        StoredTable(spark, f"{tmp_path}/fact").read(), expected_sql, data
    )


def test_month_end_costing_writes_customer_wages(spark, data, tmp_path):
    month_args = f"--data {data} --output {tmp_path} --year 2022 --month 9"
    run(f"cost-wms {month_args}")
    run(f"cost-customers {month_args}")
    wages_df = StoredTable(spark, f"{tmp_path}/wms_customer_wages").read()
    assert assert_matches_sql(wages_df, WMS_CUSTOMER_COSTING, data) > 0


def test_stream_command_writes_work_sessions(spark, data, tmp_path):
    run(f"stream sessions --arrivals {data} --table {tmp_path}/sessions")
    run(f"export --table {tmp_path}/sessions --to {tmp_path}/plain")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/plain"), WORK_SESSIONS, data)


def test_query_command_writes_results_and_lists_queries_in_help(
    spark, data, tmp_path, capsys
):
    run(f"query wms_gross_hours {data} --to {tmp_path}/hours")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/hours"), WMS_GROSS_HOURS, data)
    with pytest.raises(SystemExit):
        run("query --help")
    assert "lot_recall_groups" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "period", "months_per_step"),
    [("", "..", 12), ("--first 2022-01 --months-per-step 3", "2022-01..", 3)],
)
def test_backfill_covers_all_months_unless_limited(
    monkeypatch, options, period, months_per_step
):
    calls = []
    monkeypatch.setattr(
        cli.costing, "run_backfill", lambda _, *args: calls.append(args)
    )
    run(f"backfill --data catalog:input --output out --run-id audit {options}")
    assert calls == [("out", "audit", Period.parse(period), months_per_step)]
