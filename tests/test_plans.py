"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from frostdock.operators import intervals, joins, ordered
from frostdock.operators.skew import ROWS_PER_KEY_SETTING, find_skewed_keys
from frostdock.periods import Period
from frostdock.plans.costing import jobs
from frostdock.plans.ledger.expenses import unpivot_expenses_by_month
from frostdock.plans.wms.minutes import (
    activity_minutes,
    customer_activity_minutes,
    net_minutes,
)
from frostdock.queries import discover_queries
from frostdock.sources.warehouse import Warehouse, read_table
from tests.comparing import collect_sorted_rows

ROW_COUNT = 60_000

# Together, these queries cover every join operator and every non-equi join condition.
QUERIES_WITH_COMPLEX_JOINS = [
    "customer_labour_cost",
    "ewm_activity_shares",
    "ewm_replenishment_weights",
    "expense_by_month",
    "image_match_shares",
    "image_last_handler",
    "picker_productivity_rank",
    "products_picked_together",
]


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark, configure):
    """Disable auto-broadcast and return a skewed DataFrame with a third of its rows on key 0."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    ids_df = spark.range(ROW_COUNT, numPartitions=8)
    return ids_df.selectExpr("if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id")


def max_partition_fraction(df, total_rows=ROW_COUNT):
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.xxhash64(*df.columns))
    )
    return max(size for _, size, _ in sizes_df.collect()) / total_rows


@pytest.mark.parametrize("name", QUERIES_WITH_COMPLEX_JOINS)
def test_plan_has_no_nested_loop_joins_or_python_udfs(
    spark, sample_dir, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(discover_queries()[name](spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan)


def test_monthly_run_pushes_down_period_filter(spark, sample_dir, plan_of):
    warehouse = Warehouse.in_folder(spark, sample_dir)
    september = Period.month(2022, 9)

    def find_unpruned_scans(system):
        plan = plan_of(jobs.employee_wages(system, warehouse, september))
        scans = [line for line in plan.splitlines() if "FileScan" in line]
        pruned_pattern = r"master_data|GreaterThanOrEqual\(\w+,2022-|task_number_sysid#\w+ >= \w*Subquery"
        assert len(scans) > 5
        return [scan for scan in scans if not re.search(pruned_pattern, scan)]

    assert find_unpruned_scans(jobs.WMS) == find_unpruned_scans(jobs.EWM) == []


def test_image_report_filter_is_pushed_down_to_parquet(spark, sample_dir, plan_of):
    discover_queries()["image_match_shares"](spark, sample_dir)
    assert "EqualTo(plant_id,130)" in plan_of(
        spark.table("image_match_shares").where("plant_id = 130")
    )


def test_scans_prune_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(discover_queries()["wms_gross_hours"](spark, sample_dir))
    assert re.findall(r"(\w+):", plan.split("ReadSchema: struct")[1]) == [
        "plant_id",
        "customer_id",
        "qualifier_type",
        "user_name",
        "lock_datetime",
        "quantity_datetime",
    ]


@pytest.mark.parametrize("minutes_of", [activity_minutes, customer_activity_minutes])
def test_double_stack_lookup_receives_only_case_picks(spark, monkeypatch, minutes_of):
    tasks_df = spark.range(50).selectExpr(
        "id AS task_id",
        "130 AS plant_id",
        "4100 AS customer_id",
        "concat('W', id) AS user_name",
        "if(id = 0, 'BP', 'MV') AS qualifier_type",
        "TIMESTAMP_NTZ '2022-07-21 08:00' AS lock_datetime",
        "TIMESTAMP_NTZ '2022-07-21 08:07' AS quantity_datetime",
    )
    lookup_row_counts = []

    def flag_unlisted_spy(df, *args, **kwargs):
        lookup_row_counts.append(df.count())
        return joins.flag_unlisted(df, *args, **kwargs)

    monkeypatch.setattr("frostdock.plans.wms.minutes.flag_unlisted", flag_unlisted_spy)
    minutes_df = minutes_of(Warehouse.of(spark, task_history=tasks_df))
    assert max(lookup_row_counts) == 1
    assert collect_sorted_rows(minutes_df, "case_pick_gross") == [(None,)] * 49 + [(7,)]


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_lookup_join_against_aggregate_splits_skewed_key(
    hot_rows, configure, plan_of, how
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    joined_df = joins.lookup_join(
        hot_rows, hot_rows.where("id > 9").groupBy("key").count(), ["key"], how
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_salted_left_join_distributes_right_side_skew(spark, hot_rows, configure):
    configure({ROWS_PER_KEY_SETTING: "500", "spark.sql.adaptive.enabled": "false"})
    keys_df = spark.range(ROW_COUNT).toDF("key")
    assert max_partition_fraction(keys_df.join(hot_rows, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(
            joins.salted_join(keys_df, hot_rows, ["key"], ["id"], True)
        )
        < 0.1
    )


def test_running_aggregate_distributes_skewed_key(hot_rows, configure):
    configure({ROWS_PER_KEY_SETTING: "500", "spark.sql.adaptive.enabled": "false"})
    skewed_keys = find_skewed_keys(hot_rows, ["key"])
    window = ordered.SlicedWindow(["key"], ["id"], F.expr("id DIV 100"), skewed_keys)
    assert (
        max_partition_fraction(window.before(hot_rows, "sum", F.sum, F.col("id"))) < 0.1
    )


@pytest.mark.usefixtures("hot_rows")
def test_join_of_exact_duplicates_avoids_skew_under_aqe(spark, sample_dir):
    single_row_df = read_table(spark, sample_dir, "expenses").dropna().limit(1)
    duplicates_df = single_row_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(1500)))
    ).drop("copy")
    assert (
        max_partition_fraction(
            unpivot_expenses_by_month(duplicates_df).select("expense_debit"),
            12 * 1500**2,
        )
        < 0.3
    )


@pytest.mark.usefixtures("hot_rows")
def test_many_to_many_and_interval_joins_avoid_skew_under_aqe(spark):
    def make_single_key_df(*columns):
        return spark.range(2000).selectExpr("int(id < 0) AS key", *columns)

    assert (
        max_partition_fraction(
            joins.many_to_many_join(
                make_single_key_df("id AS a"), make_single_key_df("id AS b"), ["key"]
            ),
            2000**2,
        )
        < 0.2
    )
    noon = "TIMESTAMP_NTZ '2022-07-21 12:00'"
    inner_df = make_single_key_df(f"{noon} AS a")
    outer_df = make_single_key_df(f"{noon} AS b")
    pairs_df = intervals.join_containing(
        inner_df, outer_df, ["key"], ("a", "a"), ("b", "b")
    )
    assert max_partition_fraction(pairs_df, 2000**2) < 0.2


@pytest.mark.parametrize("step", [0, 1], ids=["equal times", "differing times"])
def test_sums_ten_billion_break_deductions_without_materializing_pairs(spark, step):
    count = 100_000
    offset_expr = f"id * {step} * INTERVAL 1 MICROSECOND"
    tasks_df = spark.range(2 * count).selectExpr(
        "id AS task_id",
        "130 AS plant_id",
        "'ANN' AS user_name",
        "id % 2 AS customer_id",
        "if(id % 2 = 1, 'BP', 'BR') AS qualifier_type",
        f"make_timestamp_ntz(2022, 7, 21, 8, 10 - id % 2 * 10, 0) + {offset_expr} AS lock_datetime",
        f"make_timestamp_ntz(2022, 7, 21, 8, 13 + id % 2 * 37, 0) + {offset_expr} AS quantity_datetime",
    )
    minutes_df = net_minutes(
        Warehouse.of(spark, task_history=tasks_df).table("task_history")
    )
    assert collect_sorted_rows(minutes_df, "gross", "breaks") == [
        (50 * count, 3 * count * count)
    ]
