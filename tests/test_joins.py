"""Tests comparing join operators with nested-loop reference implementations in Python."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from frostdock.operators import joins
from tests.building import make_df
from tests.comparing import assert_same_rows

KEY = st.sampled_from([None, 1, 1, 1, 2, 3])
PAIRS = st.lists(st.tuples(KEY, KEY), min_size=8, max_size=25)
TRIPLES = st.lists(st.tuples(KEY, KEY, KEY), min_size=8, max_size=25)


def sql_equals(a, b):
    return a is not None and a == b


@pytest.mark.parametrize(
    ("nulls_match", "for_null"), [(False, None), (True, "unknown")]
)
def test_lookup_join_preserves_rows_and_column_order(nulls_match, for_null):
    df = make_df("value int, key int", [(10, 1), (10, 1), (20, 2), (30, None)])
    lookup_df = make_df("name string, key int", [("one", 1), ("unknown", None)])
    joined_df = joins.lookup_join(df, lookup_df, ["key"], nulls_match=nulls_match)
    assert joined_df.columns == ["value", "key", "name"]
    assert_same_rows(
        joined_df, [(10, 1, "one"), (10, 1, "one"), (20, 2, None), (30, None, for_null)]
    )


def test_semi_and_anti_joins_are_complementary():
    left_df = make_df("key int", [(1,), (1,), (2,), (None,)])
    right_df = make_df("key int", [(1,), (1,), (None,)])
    assert_same_rows(joins.semi_join(left_df, right_df, ["key"]), [(1,), (1,)])
    assert_same_rows(joins.anti_join(left_df, right_df, ["key"]), [(2,), (None,)])


@pytest.mark.usefixtures("as_if_large")
@given(PAIRS, PAIRS, st.booleans())
@example([(1, 1), (2, 2)], [(1, 1)] * 30, True)
@example(
    [(1, 1), (2, 2), (None, 1)] * 7,
    [(1, 1)] * 9 + [(1, 2), (1, 3), *[(None, 1)] * 5],
    True,
)
def test_salted_and_many_to_many_joins_match_standard_join(left, right, keep_unmatched):
    expected = []
    for key, a in left:
        matches = [b for right_key, b in right if sql_equals(key, right_key)]
        expected += [(key, a, b) for b in matches or ([None] if keep_unmatched else [])]
    input_dfs = make_df("key int, a int", left), make_df("key int, b int", right)
    joined_df = joins.salted_join(*input_dfs, ["key"], ["b"], keep_unmatched)
    assert_same_rows(joined_df, expected)
    assert_same_rows(
        joins.many_to_many_join(*input_dfs, ["key"], keep_unmatched), expected
    )


@given(TRIPLES, PAIRS)
def test_count_endpoint_matches_equals_or_join_row_count(tasks, locations):
    def count_matches(plant, *endpoints):
        return sum(
            sql_equals(plant, p)
            and any(sql_equals(endpoint, name) for endpoint in endpoints)
            for p, name in locations
        )

    expected = [(*task, count_matches(*task)) for task in tasks]
    counts_df = (
        make_df("plant int, name int", locations).groupBy("plant", "name").count()
    )
    tasks_df = make_df("plant int, origin int, goal int", tasks)
    result_df = joins.count_endpoint_matches(
        tasks_df, counts_df, ["plant"], ("origin", "goal"), "name"
    )
    assert_same_rows(result_df, expected)


def sql_not_in(row, listed):
    """Evaluate SQL NOT IN against entries that share the row's scope key (its first value)."""
    return all(
        any(
            a is not None and b is not None and a != b
            for a, b in zip(row[1:], entry[1:])
        )
        for entry in listed
        if entry[0] == row[0]
    )


@given(TRIPLES, TRIPLES)
def test_flag_unlisted_matches_multi_column_not_in(rows, listed):
    listed = [entry for entry in listed if None not in entry][:3]
    schema = "scope int, a int, b int"
    flagged_df = joins.flag_unlisted(
        make_df(schema, rows), make_df(schema, listed), ["scope"], ["a", "b"], "passes"
    )
    assert_same_rows(flagged_df, [(*row, sql_not_in(row, listed)) for row in rows])


def test_flag_not_in_handles_empty_lists_and_lists_containing_null():
    rows = [(scope, key) for scope in (1, 2, 3) for key in (7, 8, None)]
    listed = [(1, 7), (1, 7), (2, 7), (2, None)]
    schema = "scope int, key int"
    flagged_df = joins.flag_not_in(
        make_df(schema, rows), make_df(schema, listed), ["scope"], "key", "ok"
    )
    assert_same_rows(flagged_df, [(*row, sql_not_in(row, listed)) for row in rows])
