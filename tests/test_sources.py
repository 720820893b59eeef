import uuid
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from frostdock.periods import RunClock
from frostdock.plans.loads.staging import stage_files
from frostdock.sources import catalog
from frostdock.sources.feeds import ORDER_FEED
from frostdock.sources.landing import LandingZone
from frostdock.sources.schemas import INPUT_SCHEMAS
from frostdock.sources.scratch import ScratchDirectory, materialize, new_scratch_path
from frostdock.sources.warehouse import Warehouse
from tests.building import parse_timestamp, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows

CLOCK = RunClock.parse("2022-10-01T09:00-07:00")


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path), ORDER_FEED)


@pytest.fixture
def namespace(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    catalog.create_namespace(spark, name, f"{tmp_path}/it's here")
    return name


@pytest.mark.parametrize("name", INPUT_SCHEMAS)
def test_declared_schemas_match_sample_tables(spark, sample_dir, name):
    sample_df = spark.read.parquet(f"{sample_dir}/{name}.parquet")
    assert dict(sample_df.dtypes) == INPUT_SCHEMAS[name]


def test_staging_resolves_schema_drift_by_column_name(zone, tmp_path):
    drifted_df = make_df(
        "RRN int, EXTRA string, HSQTY string, HsLtx string", [(7, "x", "12", " a ")]
    )
    zone.deliver_file(drifted_df, "old [1].parquet")

    staged_df = stage_files(zone, ["old [1].parquet"], f"{tmp_path}/staging", CLOCK)

    assert dict(staged_df.dtypes) == ORDER_FEED.staging_layout
    assert collect_sorted_rows(
        staged_df, "hsqty", "hsltx", "hstwt", "dtl__capxrrn"
    ) == [(12, " a ", None, 7)]
    assert collect_sorted_rows(
        staged_df, "dl_file_name", "cdw_ins_dt", "cdw_ins_usr", "source_system"
    ) == [("old [1].parquet", parse_timestamp("2022-10-01 12:00"), "ADF_USER", "WMS")]


def test_staging_overwrites_previous_load(zone, tmp_path):
    file_names = zone.deliver(
        make_df("file string, hsqty int", [("b=2", 2), ("a 1", 1)]), "file"
    )
    assert file_names == zone.file_names() == ["a 1", "b=2"]
    for file_name in file_names:
        staged_df = stage_files(zone, [file_name], f"{tmp_path}/staging", CLOCK)
    assert collect_sorted_rows(staged_df, "hsqty") == [(2,)]


def test_landed_file_cannot_be_overwritten(zone):
    zone.deliver_file(make_df("hsqty int", [(1,)]), "a")
    with pytest.raises(FileExistsError):
        zone.deliver_file(make_df("hsqty int", [(2,)]), "a")


@pytest.mark.parametrize("name", ["", "..", "../move_feed/a", "a/../../b", "10:00"])
def test_landing_zone_prevents_path_traversal(zone, tmp_path, name):
    zone.deliver_file(make_df("hsqty int", [(1,)]), name)
    assert zone.file_names() == [name] and collect_sorted_rows(
        zone.read(name), "hsqty"
    ) == [(1,)]
    assert {part_file.parents[1].name for part_file in tmp_path.rglob("*.parquet")} == {
        "order_feed"
    }


def test_reads_part_files_with_different_schemas(zone, tmp_path):
    zone.deliver_file(make_df("HSQTY int", [(1,)]), "a")
    (part_dir,) = {part_file.parent for part_file in tmp_path.rglob("*.parquet")}
    parts = [
        {"HSQTY": pa.array([2], pa.int32()), "HSTWT": ["Y"]},
        {"hstwt": ["N"], "hsqty": ["3"]},
    ]
    for count, columns in enumerate(parts, start=2):
        pq.write_table(pa.table(columns), part_dir / f"z{count}.parquet")
        assert (
            collect_sorted_rows(zone.read("a"), "hsqty", "hstwt")
            == [(1, None), (2, "Y"), (3, "N")][:count]
        )


def test_migration_adds_columns_without_rewriting_files(spark, namespace):
    table = f"{namespace}.people"
    catalog.migrate_table(spark, table, {"name": "string"})
    assert spark.table(table).isEmpty()
    catalog.append_rows(make_df("name string", [("a",)]), table)
    original_files = set(spark.table(table).inputFiles())

    for _ in range(2):
        catalog.migrate_table(spark, table, {"name": "string", "age": "bigint"})
    catalog.append_rows(make_df("age int, name string", [(30, "b")]), table)

    assert_same_rows(spark.table(table), [("a", None), ("b", 30)])
    assert original_files < set(spark.table(table).inputFiles())


def test_rejects_type_changes_and_unknown_columns(spark, namespace):
    table = f"{namespace}.people"
    catalog.migrate_table(spark, table, {"name": "string"})
    with pytest.raises(ValueError, match="other types"):
        catalog.migrate_table(spark, table, {"name": "int"})
    with pytest.raises(ValueError, match="no columns"):
        catalog.append_rows(make_df("age int", [(1,)]), table)


@pytest.mark.parametrize("prefix", ["", "spark_catalog."])
def test_reads_input_tables_from_catalog(spark, namespace, prefix):
    catalog.migrate_table(spark, f"{namespace}.wages", {"RF_USER": "string"})
    catalog.append_rows(make_df("RF_USER string", [("ANN",)]), f"{namespace}.wages")
    wages_df = Warehouse.in_catalog(spark, prefix + namespace).table("wages")
    assert dict(wages_df.dtypes) == INPUT_SCHEMAS["wages"]
    assert collect_sorted_rows(wages_df, "rf_user") == [("ANN",)]


def test_register_temp_view_replaces_existing_view(spark):
    for value in (1, 2):
        catalog.register_temp_view(make_df("value int", [(value,)]), "latest_value")
    assert_same_rows(spark.sql("SELECT * FROM latest_value"), [(2,)])


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(make_df("value int", [(1,)]), "kept")
    with ScratchDirectory(spark, "temporary") as scratch:
        scratch_df = scratch.store(make_df("value int", [(2,)]))
        assert_same_rows(scratch_df, [(2,)])
        scratch_file = scratch_df.inputFiles()[0]

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in scratch_file
    assert_same_rows(materialized_df, [(1,)])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(scratch_file)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=fake_context), "anything"
        )
