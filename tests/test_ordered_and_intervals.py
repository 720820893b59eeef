"""Tests comparing temporal operators with pure Python, with enough key skew to trigger slicing."""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostdock.functions.times import time_bucket
from frostdock.operators import intervals, ordered
from frostdock.operators.skew import ROWS_PER_KEY_SETTING, find_skewed_keys
from tests.building import parse_timestamp, make_df
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

HOUR = timedelta(hours=1)
KEY = st.sampled_from([1, 1, 1, 1, 2, None])
SCORE = st.sampled_from([-1e9, -2.0, 0.0, 1.0, 1.00001, 7e12])
TIME = st.builds(
    lambda steps, micros: parse_timestamp("22:00")
    + timedelta(minutes=20 * steps, microseconds=micros),
    st.integers(0, 15),
    st.sampled_from([0, 0, 1]),
)
EVENTS = st.lists(st.tuples(KEY, TIME), min_size=10, max_size=25)
INTERVALS = st.lists(st.tuples(KEY, TIME, TIME), min_size=10, max_size=25)
SHORT_INTERVALS = st.lists(
    st.builds(
        lambda key, time, n: (key, time, time + n * HOUR / 3),
        KEY,
        TIME,
        st.integers(1, 4),
    ),
    min_size=6,
    max_size=12,
)
INTERVAL_SCHEMA = "key int, began timestamp_ntz, ended timestamp_ntz"


@given(EVENTS)
def test_sliced_window_finds_next_timestamp(events):
    events = list(set(events))
    expected = [
        (key, time, min((t for k, t in events if k == key and t > time), default=None))
        for key, time in events
    ]
    df = make_df("key int, time timestamp_ntz", events)
    skewed_keys = find_skewed_keys(df, ["key"])
    window = ordered.SlicedWindow(
        ["key"], ["time"], time_bucket("time", 60), skewed_keys
    )
    assert_same_rows(window.after(df, "next", F.min, F.col("time")), expected)


@given(EVENTS, EVENTS)
def test_as_of_join(rows, events):
    rows = [*rows, (1, None)]
    events = [(key, time, index) for index, (key, time) in enumerate(events)]

    def get_latest_event(key, as_of_time):
        candidates = (
            event[1:] for event in events if key and as_of_time and event[0] == key
        )
        return max(
            (event for event in candidates if event[0] <= as_of_time),
            default=(None, None),
        )

    joined_df = ordered.as_of_join(
        make_df("key int, asked timestamp_ntz", rows),
        make_df("key int, time timestamp_ntz, number int", events),
        ["key"],
        "asked",
        "time",
    )
    assert_same_rows(joined_df, [(*row, *get_latest_event(*row)) for row in rows])


@given(st.lists(st.tuples(KEY, SCORE), min_size=20))
def test_with_rank_assigns_same_rank_to_ties(rows):
    expected = [
        (key, score, 1 + sum(k == key and s > score for k, s in rows))
        for key, score in rows
    ]
    ranked_df = ordered.with_rank(
        make_df("key int, score double", rows), "rank", ["key"], "score"
    )
    assert_same_rows(ranked_df, expected)


@given(INTERVALS, INTERVALS)
def test_containment_join(inner_rows, outer_rows):
    expected = [
        (key, a, b, start, end)
        for key, a, b in inner_rows
        for outer_key, start, end in outer_rows
        if key and key == outer_key and start <= min(a, b) and max(a, b) <= end
    ]
    joined_df = intervals.join_containing(
        make_df("key int, a timestamp_ntz, b timestamp_ntz", inner_rows),
        make_df(INTERVAL_SCHEMA, outer_rows),
        ["key"],
        ("a", "b"),
        ("began", "ended"),
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("rows_per_key", ["4", "1000"])
def test_sum_contained_matches_brute_force(configure, rows_per_key):
    configure({ROWS_PER_KEY_SETTING: rows_per_key})
    rng = random.Random(1)

    def generate_intervals():
        times = [
            None,
            *(
                parse_timestamp("22:30") + timedelta(minutes=7 * step)
                for step in range(25)
            ),
        ]
        return [
            (rng.choice([1, 1, 2, None]), *rng.choices(times, k=2), n)
            for n in range(300)
        ]

    inner_rows = generate_intervals() * 2
    outer_rows = generate_intervals() * 3
    expected = Counter()
    for (key, a, b, weight), (outer_key, start, end, outer_id) in product(
        inner_rows, outer_rows
    ):
        if key == outer_key and all([key, a, b, start, end]):
            if start <= min(a, b) and max(a, b) <= end:
                expected[outer_id] += weight
    sums_df = intervals.sum_contained(
        make_df(f"{INTERVAL_SCHEMA}, weight int", inner_rows),
        make_df(f"{INTERVAL_SCHEMA}, number int", outer_rows),
        ["key"],
        ("began", "ended"),
    )
    assert_same_rows(sums_df.groupBy("number").sum("weight"), list(expected.items()))


@given(EVENTS, EVENTS)
def test_filter_after_event_keeps_rows_within_time_window(rows, events):
    events = events[:4]
    expected = [
        (key, time)
        for key, time in rows
        if any(key and key == k and t <= time <= t + HOUR for k, t in events)
    ]
    filtered_df = intervals.filter_after_event(
        make_df("key int, time timestamp_ntz", rows),
        make_df("key int, happened timestamp_ntz", events),
        ["key"],
        ("time", "happened"),
        within_minutes=60,
    )
    assert_same_rows(filtered_df, expected)


def merge_intervals(rows, max_gap):
    """Merge each key's intervals at most `max_gap` apart into (key, start, end, count) tuples."""
    merged = []
    for key in {row[0] for row in rows}:
        sessions = []
        for _, start, end in sorted(row for row in rows if row[0] == key):
            if sessions and start <= sessions[-1][2] + max_gap:
                sessions[-1] = (
                    key,
                    sessions[-1][1],
                    max(end, sessions[-1][2]),
                    sessions[-1][3] + 1,
                )
            else:
                sessions.append((key, start, end, 1))
        merged += sessions
    return merged


@given(SHORT_INTERVALS)
def test_merge_sessions(rows):
    df = make_df(f"{INTERVAL_SCHEMA}, spans int", [(*row, 1) for row in rows])
    sessions_df = intervals.merge_sessions(
        df, ["key"], ("began", "ended"), gap_minutes=20
    )
    assert_same_rows(sessions_df, merge_intervals(rows, timedelta(minutes=20)))


@given(SHORT_INTERVALS)
def test_measure_coverage(rows):
    def sum_seconds(interval_rows, key):
        durations = (row[2] - row[1] for row in interval_rows if row[0] == key)
        return Decimal(sum(durations, timedelta()) // timedelta(microseconds=1)) / 10**6

    merged = merge_intervals(rows, timedelta())
    expected = [
        (
            key,
            sum(row[0] == key for row in merged),
            sum_seconds(rows, key),
            sum_seconds(merged, key),
        )
        for key in {row[0] for row in rows}
    ]
    coverage_df = intervals.measure_coverage(
        make_df(INTERVAL_SCHEMA, rows), ["key"], ("began", "ended")
    )
    assert_same_rows(coverage_df, expected)
