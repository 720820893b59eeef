from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frostdock.operators.merge import upsert
from frostdock.periods import ALL_TIME, Period
from frostdock.sources import catalog
from frostdock.sources.tables import MonthlyTable, StoredTable, month_partition_expr
from tests.building import parse_timestamp, make_df
from tests.comparing import assert_same_rows
from tests.crashing import stopped_before_changing

KEY_VALUE_SCHEMA = "key int, value string"
MONTHLY_SCHEMA = "year int, month int, value string"
JUNE = Period.month(2022, 6)
JULY = Period.month(2022, 7)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, f"{tmp_path}/a table [1]", {"key": "int", "value": "string"}
    )


@pytest.fixture
def monthly(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.replace_period(
        make_df(MONTHLY_SCHEMA, [(2022, 6, "june"), (2022, 7, "july")]), ALL_TIME
    )
    return table


def test_new_table_is_empty_with_schema_and_raises_without(spark, table):
    assert table.read().dtypes == [("key", "int"), ("value", "string")]
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, table.path).read()


def test_reads_have_snapshot_isolation(table):
    table.append(make_df(KEY_VALUE_SCHEMA, [(1, "old")]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.lit("new")))
    assert_same_rows(snapshot_df, [(1, "old")])
    assert_same_rows(table.read(), [(1, "new")])


def test_crash_before_commit_leaves_rows_and_markers_unchanged(table):
    table.append(make_df(KEY_VALUE_SCHEMA, [(1, "kept")]), {"first": "done"})
    with stopped_before_changing(table.path):
        table.replace(make_df(KEY_VALUE_SCHEMA, [(2, "lost")]), {"second": "done"})
    assert_same_rows(table.read(), [(1, "kept")])
    assert table.marks() == {"first": "done"}


def test_detects_concurrent_write_conflict(table):
    def simulate_concurrent_write(existing_df):
        table.append(make_df(KEY_VALUE_SCHEMA, [(1, "other job")]))
        return existing_df

    with pytest.raises(FileExistsError):
        table.rewrite(make_df(KEY_VALUE_SCHEMA, [(1, "a")]), simulate_concurrent_write)
    assert_same_rows(table.read(), [(1, "other job")])


def test_schema_change_is_rejected_on_append_but_allowed_on_replace(table):
    table.append(make_df(KEY_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(ValueError, match="cannot take"):
        table.append(make_df("key bigint, value string", [(2, "b")]))
    table.replace(make_df("other int", [(2,)]))
    assert table.read().columns == ["other"]


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    StoredTable(spark, str(tmp_path), partition_by=["key div 10"]).replace(
        make_df(KEY_VALUE_SCHEMA, [(1, "a"), (None, "b"), (13, "c"), (14, "d")])
    )
    table = StoredTable(spark, str(tmp_path))
    scanned_files = []
    changes_df = make_df(KEY_VALUE_SCHEMA, [(13, "C"), (25, "E")])
    unaffected_files = set(table.read(["0", "null"]).inputFiles())

    def upsert_changes(existing_df):
        scanned_files.extend(existing_df.inputFiles())
        return upsert(existing_df, changes_df, ["key"])

    table.rewrite(changes_df, upsert_changes)
    assert_same_rows(
        table.read(), [(1, "a"), (None, "b"), (13, "C"), (14, "d"), (25, "E")]
    )
    assert unaffected_files < set(
        table.read().inputFiles()
    ) and unaffected_files.isdisjoint(scanned_files)
    assert [Path(path).name for path in table.superseded_folders()] == ["_partition=1"]


def test_partition_values_are_sanitized_and_timestamps_are_not_shifted(spark, tmp_path):
    rows = [
        ("../A b", parse_timestamp("2022-03-13 02:00")),
        ("", parse_timestamp("2022-03-31 23:59")),
        (None, None),
    ]
    table = StoredTable(
        spark, str(tmp_path), partition_by=["name", month_partition_expr("hour")]
    )
    table.replace(make_df("name string, hour timestamp_ntz", rows))
    assert table.partitions() == {"___a_b_2022-03", "_2022-03", "null_null"}
    assert_same_rows(table.read(), rows)


def test_resolves_latest_version_after_many_commits(spark, table):
    for commit_number in range(20):
        table.mark({"number": commit_number})
        assert StoredTable(spark, table.path).marks() == {"number": commit_number}


def test_published_table_tracks_commits_and_recovers_from_crash(
    spark, table, monkeypatch
):
    table_name = f"{catalog.create_scratch_namespace(spark)}.current"
    reader_session = spark.newSession()
    table.publish(table_name)
    assert (
        reader_session.table(table_name).dtypes == table.read().dtypes
        and reader_session.table(table_name).isEmpty()
    )
    for key in (1, 2):
        StoredTable(spark, table.path).append(make_df(KEY_VALUE_SCHEMA, [(key, "a")]))
    with stopped_before_changing(table.path):
        table.replace(make_df(KEY_VALUE_SCHEMA, [(3, "lost")]))
    assert_same_rows(
        reader_session.sql(f"SELECT * FROM {table_name}"), [(1, "a"), (2, "a")]
    )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(catalog, "publish_folders", None)
        table.replace(make_df("other int", [(4,)]))
    assert reader_session.table(table_name).count() == 2
    table.resume()
    assert_same_rows(reader_session.table(table_name), [(4,)])


def test_replace_period_does_not_rewrite_other_months(monthly):
    june_files = monthly.read_period(JUNE).inputFiles()
    monthly.replace_period(make_df(MONTHLY_SCHEMA, [(2022, 7, "restated")]), JULY)
    assert_same_rows(monthly.read(), [(2022, 6, "june"), (2022, 7, "restated")])
    assert monthly.read_period(JUNE).inputFiles() == june_files


def test_replace_period_with_empty_result_clears_month(monthly):
    monthly.replace_period(make_df(MONTHLY_SCHEMA, []), JULY)
    assert_same_rows(monthly.read(), [(2022, 6, "june")])


@pytest.mark.parametrize("stray", [(2022, 6, "stray"), (None, 7, "stray")])
def test_replace_period_rejects_rows_outside_period(monthly, stray):
    with pytest.raises(ValueError, match="outside what they replace"):
        monthly.replace_period(make_df(MONTHLY_SCHEMA, [stray]), JULY)
    assert monthly.read().count() == 2


def test_empty_month_is_recorded_as_computed(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.replace_period(make_df(MONTHLY_SCHEMA, []), JULY)
    assert table.has_period(JULY)
    assert not table.has_period(JUNE)
