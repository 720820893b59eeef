"""Tests for edge cases in the published reports' business rules, using synthetic rows."""

from datetime import date

from frostdock.plans.images.reports import compute_match_shares
from frostdock.plans.ledger import expenses
from frostdock.plans.ledger.queries import expense_by_month
from frostdock.plans.stock import pallets, tracing
from frostdock.plans.workforce.plant_activity import summarize_daily_activity
from frostdock.sources.feeds import MOVE_FEED
from tests.building import parse_timestamp, make_input_df, to_decimal, build_warehouse
from tests.comparing import collect_sorted_rows

TODAY = date(2022, 10, 1)
LEDGER_KEY = dict(zip(expenses.LEDGER_KEY, (130, "DOCK", 1, "U", 5010, 0, 2022)))


def moves(*rows):
    return MOVE_FEED.decode(
        make_input_df("move_feed", [{"hlpnt": 145} | row for row in rows])
    )


def test_ledger_month_requires_debit_credit_and_non_null_key():
    amounts = {"debit_amount_mar": 5, "credit_amount_mar": 0, "debit_amount_apr": 1}
    rows = [LEDGER_KEY | amounts, LEDGER_KEY | amounts | {"department": None}]
    monthly_df = expenses.unpivot_expenses_by_month(make_input_df("expenses", rows))
    assert collect_sorted_rows(monthly_df) == [
        (*LEDGER_KEY.values(), "MAR", "03/01/2022", to_decimal(5), to_decimal(0))
    ]


def test_duplicate_ledger_key_cross_joins_debits_and_credits():
    rows = [
        LEDGER_KEY
        | {"debit_amount_dec": to_decimal(n), "credit_amount_dec": to_decimal(-n)}
        for n in (1, 2)
    ]
    monthly_df = expenses.unpivot_expenses_by_month(make_input_df("expenses", rows))
    pairs = collect_sorted_rows(monthly_df, "expense_debit", "expense_credit")
    assert pairs == [(1, -2), (1, -1), (2, -2), (2, -1)]


def test_monthly_ledger_is_published_as_view(spark, sample_dir):
    assert (
        expense_by_month(spark, sample_dir).count()
        == spark.table("expense_by_month").count()
    )


def test_conflicting_image_analyses_fan_out_and_are_sorted_by_time():
    def make_analysis(image_id, day, pallet_type, accepted):
        return {
            "image_id": image_id,
            "created_date": parse_timestamp(f"2022-09-{day}"),
            "analysis_pallet_type": pallet_type,
            "case_count_accepted": accepted,
        }

    rows = [
        make_analysis("a", 20, "WHITE", 1),
        make_analysis("a", 20, "BLUE", 0),
        make_analysis(None, 10, "WHITE", 1),
    ]
    report_df = compute_match_shares(make_input_df("image_tasks", rows), TODAY)
    assert [row.image_id for row in report_df.collect()] == [None] + ["a"] * 8
    assert set(
        collect_sorted_rows(report_df, "case_match_pct", "case_mismatch_pct")
    ) == {
        (None, None),
        (50.0, 0.0),
        (0.0, 100.0),
    }


def test_plant_activity_counts_task_per_matched_location_and_automated_pick_once():
    def make_task(user_name, qualifier_type, start, end):
        return {
            "plant_id": 130,
            "customer_id": 1,
            "user_name": user_name,
            "qualifier_type": qualifier_type,
            "license": "L",
            "from_location": "A",
            "to_location": "B",
            "lock_datetime": parse_timestamp(start),
            "quantity_datetime": parse_timestamp(end),
        }

    warehouse = build_warehouse(
        master_data=[
            {"record_type": "LOCATION", "plant_id": 130, "location_id": location}
            for location in "AB"
        ],
        task_history=[
            make_task("AUTOLOC2 ", "BK", "2022-09-30 00:00", "2022-09-30 00:30"),
            make_task("AUTOLOC2 ", "BK", "2022-09-30 00:00:01", "2022-09-30 00:30"),
            make_task("AUTOLOC", "PW", "08:00", "07:00"),
            make_task("ANN", "PW", "08:00", "09:00"),
        ],
    )
    putaway_move = {
        "hltql": "01",
        "hllic": "L",
        "hlmpgm": "RF1 ",
        "hlmdte": 220721,
        "hltime": 0,
    }
    report_df = summarize_daily_activity(
        warehouse, moves(putaway_move, putaway_move), TODAY
    )
    assert collect_sorted_rows(
        report_df, "user_name", "from_location", "pallet_count", "total_hours_cust"
    ) == [
        ("AUTOLOC", "A", 2, -2.0),
        ("AUTOLOC2", "A", 2, 1.0),
        ("RF1", "Blank", 1, None),
    ]


def test_occupancy_includes_days_without_moves_and_returning_pallets():
    history = [
        (220926, "01"),
        (220928, "02"),
        (220928, "09"),
        (220930, None),
        (221001, "09"),
    ]
    rows = (
        {"hllic": "L", "hlmdte": day, "hltime": 0, "hltql": move_type}
        for day, move_type in history
    )
    daily_rows = collect_sorted_rows(
        pallets.compute_daily_occupancy(moves(*rows), TODAY)
    )
    assert [row[2:] for row in daily_rows] == [
        (1, 1, 0),
        (1, 0, 0),
        (0, 0, 1),
        (0, 0, 0),
        (1, 1, 0),
    ]


def test_lineage_resolves_root_without_rows_and_returns_null_for_cycles():
    splits = [("b", "a"), ("c", "b"), ("c", "z"), ("s", "s"), ("x", "y"), ("y", "x")]
    rows = (
        {"hllic": pallet, "hlref": parent, "hltql": "05"} for pallet, parent in splits
    )
    assert collect_sorted_rows(
        tracing.trace_split_lineage(moves(*rows)), "license_id", "root_license", "depth"
    ) == [
        ("b", "a", 1),
        ("c", "a", 2),
        ("s", "s", 0),
        ("x", None, None),
        ("y", None, None),
    ]
