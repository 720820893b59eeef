from datetime import date, datetime

import pytest

from frostdock.periods import ALL_TIME, Month, Period, RunClock


def test_run_timestamp_is_converted_to_new_york_time():
    run_timestamp = RunClock.parse("2022-09-30T22:30:00-07:00")
    assert run_timestamp.wall_time == datetime(2022, 10, 1, 1, 30)
    assert run_timestamp.today == date(2022, 10, 1)


def test_naive_run_timestamp_is_treated_as_local_time():
    assert RunClock.parse("2022-10-01 12:00").wall_time == datetime(2022, 10, 1, 12)


def test_month_arithmetic_crosses_year_boundary():
    assert Month(2021, 12).following() == Month(2022, 1)
    assert Month(2022, 1).preceding() == Month(2021, 12)


@pytest.mark.parametrize("text", ["2022-07..2022-09", "2022-07..", "..2022-09", ".."])
def test_period_string_round_trips(text):
    assert str(Period.parse(text)) == text


@pytest.mark.parametrize("text", ["2022-09..2022-07", "2022-13..", "2022-00.."])
def test_parse_rejects_invalid_periods(text):
    with pytest.raises(ValueError):
        Period.parse(text)


@pytest.mark.parametrize(
    ("outer", "inner", "covered"),
    [
        ("..", "2022-07..", True),
        ("2022-07..2022-09", "2022-07..2022-09", True),
        ("2022-07..2022-09", "2022-08..2022-10", False),
        ("2022-07..", "..2022-08", False),
    ],
)
def test_covers_requires_full_containment(outer, inner, covered):
    assert Period.parse(outer).covers(Period.parse(inner)) is covered


def test_whole_years_and_calendar_months():
    winter = Period.parse("2021-11..2022-02")
    assert str(winter.whole_years()) == "2021-01..2022-12"
    assert winter.calendar_months() == [1, 2, 11, 12]
    assert ALL_TIME.whole_years() == ALL_TIME
    assert len(ALL_TIME.calendar_months()) == 12


def test_split_before_leaves_no_gaps():
    periods = ALL_TIME.split_before([Month(2022, 1), Month(2022, 9)])
    assert list(map(str, periods)) == ["..2021-12", "2022-01..2022-08", "2022-09.."]
