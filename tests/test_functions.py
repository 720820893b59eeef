from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostdock.functions.conditions import first_matching_label
from frostdock.functions.labour import is_person
from frostdock.functions.measures import percent_or_zero, percent_or_null
from frostdock.functions.packed import decode_packed_date, decode_packed_timestamp
from frostdock.functions.times import (
    in_period,
    in_trailing_year,
    minutes_between,
    start_of_hour,
)
from frostdock.periods import Period
from tests.building import parse_timestamp, make_df
from tests.comparing import assert_same_rows


def assert_expression_results(schema, expression, cases):
    """Check a column expression against test cases of the form (*inputs, expected)."""
    input_df = make_df(schema, [case[:-1] for case in cases])
    assert_same_rows(input_df.withColumn("result", expression), cases)


def test_decode_packed_date():
    cases = [
        (20, 50101, date(2005, 1, 1)),
        (19, 991231, date(1999, 12, 31)),
        (20, 229, date(2000, 2, 29)),
        (19, 229, None),
        (20, 22072199, date(2022, 7, 21)),
        (20, 220230, None),
        (20, 0, None),
        (20, -50101, None),
        (9, 50101, None),
        (2**31 - 1, 2**31 - 1, None),
        (None, 50101, None),
    ]
    assert_expression_results(
        "century int, packed int", decode_packed_date("century", "packed"), cases
    )


def test_decode_packed_timestamp():
    cases = [
        (220721, 905, parse_timestamp("00:09:05")),
        (220313, 23000, parse_timestamp("2022-03-13 02:30")),
        (220721, 240000, None),
        (220721, 235960, None),
        (220721, 126000, None),
        (220721, None, None),
    ]
    assert_expression_results(
        "day int, time int", decode_packed_timestamp("day", "time"), cases
    )


@given(
    st.lists(st.datetimes(datetime(2000, 1, 1), datetime(2099, 12, 31)), min_size=20)
)
def test_packed_timestamp_round_trip(timestamps):
    cases = [
        (int(f"{ts:%y%m%d}"), int(f"{ts:%H%M%S}"), ts.replace(microsecond=0))
        for ts in timestamps
    ]
    assert_expression_results(
        "day int, time int", decode_packed_timestamp("day", "time"), cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_minutes_between_counts_boundaries_in_any_session_timezone(configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    cases = [
        (parse_timestamp("10:00:59"), parse_timestamp("10:01:00"), 1),
        (parse_timestamp("10:00:00"), parse_timestamp("10:00:59.999999"), 0),
        (parse_timestamp("10:00:50"), parse_timestamp("10:00:10"), 0),
        (parse_timestamp("10:01:00"), parse_timestamp("10:00:59"), -1),
        (parse_timestamp("2022-03-13 02:30"), parse_timestamp("2022-03-13 03:10"), 40),
        (parse_timestamp("2022-11-06 00:30"), parse_timestamp("2022-11-06 02:30"), 120),
        (
            parse_timestamp("1969-12-31 23:59:30"),
            parse_timestamp("1970-01-01 00:00:10"),
            1,
        ),
        (parse_timestamp("10:00:00"), None, None),
    ]
    assert_expression_results(
        "began timestamp_ntz, ended timestamp_ntz",
        minutes_between("began", "ended"),
        cases,
    )
    dst_gap_cases = [
        (parse_timestamp("2022-03-13 02:30:01"), parse_timestamp("2022-03-13 02:00"))
    ]
    assert_expression_results(
        "moment timestamp_ntz", start_of_hour("moment"), dst_gap_cases
    )


def test_in_period_includes_start_and_excludes_next_month():
    cases = [
        (parse_timestamp("2022-06-30 23:59:59.999999"), False),
        (parse_timestamp("2022-07-01"), True),
        (parse_timestamp("2022-07-31 23:59:59.999999"), True),
        (parse_timestamp("2022-08-01"), False),
    ]
    assert_expression_results(
        "moment timestamp_ntz", in_period("moment", Period.month(2022, 7)), cases
    )


def test_trailing_year_ends_at_start_of_previous_day():
    cases = [
        (parse_timestamp("2023-02-27 23:59:59"), False),
        (parse_timestamp("2023-02-28"), True),
        (parse_timestamp("2024-02-28"), True),
        (parse_timestamp("2024-02-28 00:00:01"), False),
    ]
    assert_expression_results(
        "moment timestamp_ntz", in_trailing_year("moment", date(2024, 2, 29)), cases
    )


def test_is_person_excludes_system_logins_case_sensitively():
    cases = [
        (" AUTOLOC ", False),
        ("System", False),
        ("SYSTEM", True),
        ("", True),
        (None, None),
    ]
    assert_expression_results("login string", is_person("login"), cases)


def test_percentages_handle_non_positive_denominators():
    cases = [(1, 4, 25.0), (1, 0, 0.0), (1, -4, 0.0), (None, 0, 0.0), (None, 4, None)]
    assert_expression_results(
        "part int, whole int", percent_or_zero("part", "whole"), cases
    )
    assert_expression_results(
        "part int, whole int",
        percent_or_null("part", "whole"),
        [(1, 4, 25.0), (0, 0, None)],
    )


def test_first_matching_label_respects_condition_order():
    conditions = {"large": F.col("n") > 10, "positive": F.col("n") > 0}
    cases = [(11, "large"), (1, "positive"), (0, "other"), (None, "other")]
    assert_expression_results(
        "n int", first_matching_label(conditions, otherwise="other"), cases
    )
