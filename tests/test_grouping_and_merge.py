import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostdock.operators import grouping, merge
from frostdock.operators.allocation import allocate, share_of_class, share_of_group
from frostdock.operators.quantiles import histogram_quantiles
from tests.building import make_df
from tests.comparing import assert_same_rows

KEY_VALUE_SCHEMA = "key int, value int"


def test_keep_unique_keys_drops_all_rows_with_duplicate_keys():
    df = make_df(
        "value int, key int", [(1, 1), (1, 1), (2, 2), (3, 2), (None, 3), (5, None)]
    )
    assert_same_rows(grouping.keep_unique_keys(df, ["key"]), [(None, 3)])


@pytest.mark.parametrize("words", [1, 1 << 18], ids=["crowded filter", "roomy filter"])
def test_key_filter_has_bounded_size_and_split_preserves_all_rows(monkeypatch, words):
    monkeypatch.setattr(merge, "_FILTER_WORDS", words)
    rows = [(key, 0) for key in range(300)] + [(None, 0), (299, 0)]
    target_df = make_df(KEY_VALUE_SCHEMA, rows)
    source_df = make_df(KEY_VALUE_SCHEMA, [(key, 1) for key in range(280, 320)])
    key_filter_df = merge.build_shared_key_filter(target_df, source_df, ["key"])
    affected_df, unchanged_df = merge.split_by_filter(target_df, key_filter_df, ["key"])
    assert key_filter_df.count() <= words
    assert_same_rows(affected_df.union(unchanged_df), rows)
    assert unchanged_df.filter("key >= 280").isEmpty()
    assert affected_df.filter("key < 280").isEmpty() == (words > 1)


def test_latest_per_key_treats_null_keys_as_one_group():
    df = make_df(
        KEY_VALUE_SCHEMA, [(1, 5), (1, 9), (1, None), (2, None), (None, 1), (None, 2)]
    )
    assert_same_rows(
        grouping.latest_per_key(df, ["key"], ["value"]), [(1, 9), (2, None), (None, 2)]
    )


def test_group_size_counts_distinct_values_including_null():
    df = make_df(
        KEY_VALUE_SCHEMA,
        [(1, 1), (1, 1), (2, 1), (2, None), (2, None), (3, 1), (3, 2), (3, 3)],
    )
    assert_same_rows(
        grouping.find_keys_with_distinct_count(df, ["key"], ["value"], size=2), [(2,)]
    )


def test_combine_measures_distinguishes_null_from_zero():
    first_df = make_df("key int, a int", [(1, 2), (1, -2), (None, 5)])
    second_df = make_df("b int, key int", [(7, 2), (1, None)])
    combined_df = grouping.combine_measures([first_df, second_df], ["key"])
    assert_same_rows(combined_df, [(1, 0, None), (2, None, 7), (None, 5, 1)])


def test_allocates_only_when_total_weight_is_positive():
    df = make_df("key int, weight int", [(1, 3), (1, -1), (2, 1), (2, -1), (3, -2)])
    shares_df = df.withColumn("share", share_of_group("weight", ["key"]))
    allocated_df = shares_df.select("key", allocate(F.lit(100), "share"))
    assert_same_rows(
        allocated_df, [(1, 150.0), (1, -50.0), (2, 0.0), (2, 0.0), (3, 0.0)]
    )


def test_share_of_class_is_zero_for_empty_class():
    df = make_df(KEY_VALUE_SCHEMA, [(1, 1), (1, 1), (1, 1), (2, 1), (2, None)])
    classes = {"ones": F.col("value") == 1, "twos": F.col("value") == 2}
    shares_df = share_of_class(df, ["key"], "value", classes)
    assert_same_rows(shares_df, [(1, 75.0, 0.0), (2, 25.0, 0.0), (2, 0.0, 0.0)])


def test_histogram_quantiles_are_not_interpolated():
    histogram_df = make_df(
        "key int, value int, count bigint", [(1, 5, 50), (1, 8, 49), (1, 900, 1)]
    )
    quantiles_df = histogram_quantiles(
        histogram_df, ["key"], "value", {"a": 50, "b": 51, "c": 99, "d": 100}
    )
    assert_same_rows(quantiles_df, [(1, 100, 5, 8, 8, 900)])


def test_upsert_overwrites_with_nulls_and_never_matches_null_keys():
    target_df = make_df(
        "key int, value int, made string, changed string",
        [
            (1, 10, "old", None),
            (1, 11, "old", None),
            (2, 20, "old", None),
            (None, 30, "old", None),
        ],
    )
    source_df = make_df(KEY_VALUE_SCHEMA, [(1, None), (3, 5), (3, 5), (None, 30)])
    now = F.lit("now")
    merged_df = merge.upsert(
        target_df, source_df, ["key"], {"changed": now}, {"made": now}
    )
    expected = [
        *[(1, None, "old", "now")] * 2,
        (2, 20, "old", None),
        (None, 30, "old", None),
        *[(3, 5, "now", None)] * 2,
        (None, 30, "now", None),
    ]
    assert_same_rows(merged_df, expected)


def test_update_matched_overwrites_only_when_source_is_strictly_newer():
    schema = "key int, version int, origin string"
    target_df = make_df(
        schema, [(1, 5, "t"), (2, 5, "t"), (3, 5, "t"), (4, None, "t"), (5, 5, "t")]
    )
    source_df = make_df(
        schema, [(1, 6, "s"), (2, 5, "s"), (3, 4, "s"), (4, 6, "s"), (5, None, "s")]
    )
    updated_df = merge.update_matched(target_df, source_df, ["key"], if_newer="version")
    assert_same_rows(updated_df.filter("origin = 's'"), [(1, 6, "s")])


@given(*[st.dictionaries(st.integers(0, 9), st.none() | st.integers(0, 9))] * 2)
def test_upsert_is_idempotent_and_matches_dict_update(existing, updates):
    source_df = make_df(KEY_VALUE_SCHEMA, list(updates.items()))
    merged_df = merge.upsert(
        make_df(KEY_VALUE_SCHEMA, list(existing.items())), source_df, ["key"]
    )
    assert_same_rows(
        merge.upsert(merged_df, source_df, ["key"]), list((existing | updates).items())
    )


def test_duplicate_source_keys_are_ambiguous_only_when_matched_in_target():
    target_df = make_df(KEY_VALUE_SCHEMA, [(1, 0), (None, 0)])
    valid_source_df = make_df(
        KEY_VALUE_SCHEMA, [(1, 1), (2, 1), (2, 1), (None, 1), (None, 1)]
    )
    merge.require_unambiguous(target_df, valid_source_df, ["key"])
    with pytest.raises(merge.AmbiguousMergeError, match="'key': 1"):
        merge.require_unambiguous(
            target_df, make_df(KEY_VALUE_SCHEMA, [(1, 1), (1, 1)]), ["key"]
        )


def test_delete_where_keeps_rows_when_condition_is_null():
    df = make_df("value int", [(1,), (2,), (None,)])
    assert_same_rows(merge.delete_where(df, F.col("value") > 1), [(1,), (None,)])
