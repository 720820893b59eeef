import math
import random
from collections import Counter, defaultdict

import pytest

from frostdock.llm import queries
from frostdock.llm.sharding import assign_shards
from tests.llm.corpus import with_clashing_columns

SCHEMA = "id bigint, bytes bigint, x double, kind string"


def collect_shards(spark, rows, dimensions=("x", "kind"), **options):
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    shards = defaultdict(list)
    for row in assign_shards(df, "id", "bytes", dimensions, **options).collect():
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    assert Counter(
        r.id for shard_rows in shards.values() for r in shard_rows
    ) == Counter(r[0] for r in rows)
    return shards


def test_node_splits_at_weighted_median_of_widest_dimension(spark):
    rows = [(n, 30 if n < 10 else 10, float(n), "same") for n in range(40)]
    shards = collect_shards(spark, rows, ("kind", "x"), target_bytes=150)
    assert [sorted(row.id for row in shards[n]) for n in range(4)] == [
        list(range(*bounds)) for bounds in [(0, 5), (5, 10), (10, 25), (25, 40)]
    ]


def test_shards_are_balanced_despite_ties_nulls_and_skew(spark):
    rng = random.Random(8)
    values = [None, math.nan, math.inf, 0.0, 1.0, 1.0, -3e8]
    rows = [
        (rng.choice([n, n, None]), rng.choice([None, 5, 9]), rng.choice(values), None)
        for n in range(2000)
    ]
    shards = collect_shards(spark, rows + [(7, 8, 1.0, "hot")] * 1000, shards=7)
    shard_sizes = [
        sum(row.bytes or 0 for row in shards[shard_id]) for shard_id in range(7)
    ]
    assert max(shard_sizes) < 1.02 * min(shard_sizes)


@pytest.mark.parametrize(
    "rows", [[], [(1, 10**12, 1.0, "a"), (2, 1, 2.0, "b")], [(1, None, 0.0, "")]]
)
def test_fewer_rows_than_shards(spark, rows):
    assert set(collect_shards(spark, rows, shards=3)) <= {0, 1, 2}


def test_sample_corpus_shards_are_balanced_and_clustered_by_language(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assignments = (
        queries.document_shards(spark, sample_dir).join(docs_df, "doc_id").collect()
    )
    assert [row.size for row in assignments] == [
        len(row.text.encode()) + 8 for row in assignments
    ]
    shard_sizes = Counter()
    max_row_size = max(row.size for row in assignments)
    for row in assignments:
        shard_sizes[row.shard] += row.size
    assert len(assignments) == docs_df.count() and set(shard_sizes) == set(range(24))
    assert all(
        abs(size - shard_sizes.total() / 24) < max_row_size
        for size in shard_sizes.values()
    )
    assert len({(row.shard, row.lang) for row in assignments}) < 0.6 * 24 * 4


def test_query_plan_stays_small_for_deep_tree(spark):
    df = spark.range(0, 1280, 1, 2).selectExpr(
        "id", "10 AS size", "id * 7919 % 1280 AS x"
    )
    sharded_df = assign_shards(df, "id", "size", ["id", "x"], target_bytes=100)
    last_shard_df = sharded_df.filter("shard = 127")
    assert sorted(row.slot for row in last_shard_df.collect()) == list(range(10))
    assert (
        str(last_shard_df._jdf.queryExecution().optimizedPlan()).count("xxhash64") < 50
    )
