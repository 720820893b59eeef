"""Tests for report queries, using small synthetic inputs with hand-calculated results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from frostdock.queries import discover_queries
from frostdock.sources.schemas import INPUT_SCHEMAS
from tests.building import make_arrow_table, parse_timestamp, to_decimal
from tests.comparing import assert_same_rows

DOCK = {
    "record_type": "LOCATION",
    "plant_id": 130,
    "location_id": "DOCK",
    "qualifier": "DK",
}
RACK = DOCK | {"location_id": "RACK", "qualifier": "ST"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given rows and selects result columns."""

    def run_query(query_name, columns, **tables):
        for table, schema in INPUT_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(table, [])),
                tmp_path / f"{table}.parquet",
            )
        return discover_queries()[query_name](spark, str(tmp_path)).select(
            columns.split()
        )

    return run_query


def make_task(start="08:00", end="09:00", **overrides):
    defaults = {
        "plant_id": 130,
        "customer_id": 1,
        "user_name": "ANN",
        "qualifier_type": "PW",
    }
    return (
        defaults
        | {
            "lock_datetime": parse_timestamp(start),
            "quantity_datetime": parse_timestamp(end),
        }
        | overrides
    )


def make_wage_record(amount, **overrides):
    defaults = {
        "process_level": 130,
        "rf_user": "ANN ",
        "employee_id": 1,
        "dst_account": 5010,
    }
    return (
        defaults
        | {"person_end_date": date(2022, 7, 23), "wage_amount": to_decimal(amount)}
        | overrides
    )


def order(file_name, rrn, **overrides):
    key = {
        "hspnt": 130,
        "hscus": 1,
        "hstic": 1,
        "hslot": 1,
        "hsltx": "",
        "sourcedbms": "DB",
    }
    return (
        key
        | {"dl_file_name": file_name, "rrn": rrn, "hssce": 20, "hssdt": 220720}
        | overrides
    )


def lot(number, cases, day=220701, **overrides):
    key = {
        "inpnt": 130,
        "incus": 1,
        "inlot": number,
        "inltx": "",
        "inrec": 1,
        "sourcedbms": "DB",
    }
    return (
        key
        | {"extract_name": "backup", "inonh": cases, "inmdte": day, "intime": 0}
        | overrides
    )


def make_pallet(number, extract_name, day=220701, **overrides):
    key = {
        "lopnt": 130,
        "locus": 1,
        "lolot": number,
        "loltx": "",
        "lolic": "L",
        "sourcedbms": "DB",
    }
    return key | {"extract_name": extract_name, "lomdte": day, "lotime": 0} | overrides


def test_order_load_audit(run):
    first_batch = [
        order("a", 1),
        order("a", None),
        order("a", 2),
        order("a", 2),
        order("a", 3, hssdt=0),
    ]
    audit_df = run(
        "order_load_audit", "*", order_feed=[*first_batch, order("b", 1), order("b", 2)]
    )
    assert_same_rows(audit_df, [("a", 5, 1, 2, 1, 0, 1), ("b", 2, 0, 0, 0, 1, 1)])


def test_location_snapshot_diff(run):
    base = [make_pallet(lot_id, "base") for lot_id in (None, 1, 3, 3, 4, 5, 6, 7)]
    dates_by_lot = {2: 220701, 3: 220702, 4: 0, 5: 220702, 6: 220630}
    backup = [
        *(make_pallet(n, "backup", day) for n, day in dates_by_lot.items()),
        make_pallet(7, "backup", loqty=1),
    ]
    assert_same_rows(
        run(
            "location_snapshot_diff",
            "lot_id verdict changed",
            locate_feed=base + backup,
        ),
        [
            *[(None, "null_key", None), (1, "missing", None), (2, "new", None)],
            *[(3, "ambiguous", None), (4, "undated", False), (5, "newer", False)],
            *[(6, "older", False), (7, "same_time", True)],
        ],
    )


def test_inventory_snapshot_diff(run):
    base = [
        lot(n, 0, day, extract_name="base")
        for n, day in enumerate([220721, 220801] * 2)
    ]
    backup = [
        lot(2, 0, 220601),
        lot(2, 0, 220701),
        lot(3, 0, 220901),
        lot(3, 0, 221001),
        lot(4, 0),
    ]
    expected_effects = [
        "quarantined",
        "untouched",
        "overwritten_by_older",
        "held_back",
        "inserted",
    ]
    diff_df = run(
        "inventory_snapshot_diff", "lot_id effect", inventory_feed=base + backup
    )
    assert_same_rows(diff_df, list(enumerate(expected_effects)))


def test_master_data_audit(run):
    customer = {"record_type": "CUSTOMER", "customer_id": 1}
    master_data = [
        DOCK,
        RACK,
        RACK | {"qualifier": None},
        customer | {"customer_id": 2},
    ]
    master_data += [
        customer | {"guideline": "RF051D"},
        customer | {"guideline": "RF051D "},
    ]
    audit_df = run(
        "master_data_audit",
        "record_type problem master_rows using_rows",
        master_data=master_data,
        task_history=[
            make_task(from_location="RACK", to_location="RACK"),
            make_task(customer_id=0),
        ],
        task_details=[{"customer_id": 1, "product_id": "PEAS"}, {"customer_id": 1}] * 2,
    )
    assert_same_rows(
        audit_df,
        [
            *[("LOCATION", "conflicting", 2, 1), ("PRODUCT", "missing", 0, 2)],
            *[("CUSTOMER", "repeated", 2, 1), ("CUSTOMER", "no_value", 1, 0)],
        ],
    )


def test_task_exclusion_report(run):
    tasks_by_outcome = {
        ("missing_time", None): make_task(end=None, user_name=None),
        ("negative", -1): make_task(end="07:59:59"),
        ("too_long", 1441): make_task(end="2022-07-22 08:01"),
        ("no_login", 60): make_task(user_name=None, customer_id=0),
        ("machine", 60): make_task(user_name=" System "),
        ("not_billable", 60): make_task(customer_id=None, qualifier_type="RO"),
        ("excluded_code", 60): make_task(qualifier_type=None),
        ("counted", 1440): make_task(end="2022-07-22 08:00:59", user_name="SYSTEM"),
    }
    report_df = run(
        "task_exclusion_report",
        "reason minutes",
        task_history=[*tasks_by_outcome.values()],
    )
    assert_same_rows(report_df, list(tasks_by_outcome))


def test_unallocated_wages(run):
    wages = [
        make_wage_record(1),
        make_wage_record(1),
        make_wage_record(4, process_level=None),
        make_wage_record(8, rf_user=None),
    ]
    wages += [make_wage_record(16, rf_user="ann"), make_wage_record(32, rf_user="BO")]
    tasks = [make_task(), make_task(end="08:00:59", user_name="BO")]
    expected_amounts = {
        "allocated": 2,
        "incomplete": 4,
        "no_wms_login": 8,
        "no_hours": 16,
    }
    assert_same_rows(
        run(
            "unallocated_wages", "outcome wage_amount", wages=wages, task_history=tasks
        ),
        [*expected_amounts.items(), ("hours_not_positive", 32)],
    )


def test_employee_customer_hours_gap(run):
    tasks = [
        make_task(from_location="DOCK", to_location="RACK"),
        make_task("10:00", "13:00", customer_id=2),
    ]
    columns = "customers employee_hours customer_hours gap_hours gap_pct"
    gap_df = run(
        "employee_customer_hours_gap",
        columns,
        task_history=tasks,
        master_data=[DOCK, RACK],
    )
    assert_same_rows(gap_df, [(1, 4.0, 2.0, -2.0, -50.0)])


def test_cutover_labour_hours(run):
    plant = {"sysid": 1, "record_type": "PLANT", "plant_id": 130}
    task_code = {
        "sysid": 2,
        "record_type": "CODE",
        "detail_code": "PW",
        "master_code_sysid": 198,
    }
    header = {"task_number_sysid": 1, "warehouse_sysid": 1, "task_type_sysid": 2}
    header |= {
        "task_lock_timestamp": parse_timestamp("08:00"),
        "task_completion_timestamp": parse_timestamp("11:00"),
    }
    hours_df = run(
        "cutover_labour_hours",
        "month months_since_go_live ewm_workers wms_hours ewm_hours ewm_pct",
        master_data=[plant | {"ewm_go_live_date": date(2022, 7, 10)}, task_code],
        task_history=[make_task(), make_task("2022-05-31 23:00", "2022-06-01 01:00")],
        ewm_task_header=[header | {"login_user_name": "bo"}],
    )
    assert_same_rows(hours_df, [(5, -2, 0, 2.0, 0.0, 0.0), (7, 0, 1, 1.0, 3.0, 75.0)])


def test_customer_cost_per_case(run):
    costs_df = run(
        "customer_cost_per_case",
        "customer_id labour_cost cases_shipped tickets cost_per_case",
        master_data=[DOCK],
        task_history=[
            make_task(to_location="DOCK"),
            make_task(end="11:00", to_location="DOCK", customer_id=2),
        ],
        wages=[make_wage_record(400)],
        order_feed=[
            order("a", 1, hsqty=7),
            order("b", 1, hsqty=50),
            order("b", 2, hscus=3),
        ],
    )
    assert_same_rows(
        costs_df, [(1, 100.0, 50, 1, 2.0), (2, 300.0, 0, 0, 0.0), (3, 0.0, 0, 1, 0.0)]
    )


def test_wages_against_ledger(run):
    entry = {
        "plant_id": 130,
        "account": 5010,
        "fiscal_year": 2022,
        "debit_amount_jul": to_decimal(70),
    }
    ledger = [
        entry,
        entry | {"credit_amount_jul": to_decimal(-50)},
        entry | {"account": 6000},
    ]
    columns = "month payroll_amount ledger_amount difference"
    assert_same_rows(
        run(
            "wages_against_ledger",
            columns,
            wages=[make_wage_record(60), make_wage_record(40)],
            expenses=ledger,
        ),
        [
            (7, 100, 90, 10) if month == 7 else (month, 0, 0, 0)
            for month in range(1, 13)
        ],
    )


def test_expense_rollup_to_date(run):
    dock_entry = {"plant_id": 130, "department": "DOCK", "fiscal_year": 2022}
    ledger = [
        dock_entry
        | {"debit_amount_jan": to_decimal(10), "credit_amount_feb": to_decimal(-3)},
        dock_entry | {"department": None, "debit_amount_feb": to_decimal(100)},
        dock_entry | {"fiscal_year": 2021, "debit_amount_feb": to_decimal(5)},
    ]
    rollup_df = run("expense_rollup_to_date", "*", expenses=ledger)
    assert_same_rows(
        rollup_df.filter("fiscal_year = 2022 AND month = 2").drop(
            "fiscal_year", "month"
        ),
        [
            *[
                ("department", 130, "DOCK", -3, 7, 5),
                ("department", 130, None, 100, 100, None),
            ],
            *[("plant", 130, None, 97, 107, 5), ("total", None, None, 97, 107, 5)],
        ],
    )


def test_inventory_version_history(run):
    versions = [lot(1, 5), lot(1, 5, 220702), lot(1, 4, 220703), lot(1, 0, 220230)]
    versions += [
        lot(1, 9, 220703, extract_name="base"),
        lot(1, 4, 220704, dtl__capxaction="D"),
    ]
    columns = "valid_from valid_to quantity_on_hand deleted"
    assert_same_rows(
        run("inventory_version_history", columns, inventory_feed=versions),
        [
            (parse_timestamp("2022-07-01"), parse_timestamp("2022-07-03"), 5, False),
            (parse_timestamp("2022-07-03"), parse_timestamp("2022-07-04"), 4, False),
            (parse_timestamp("2022-07-04"), None, 4, True),
        ],
    )


def test_inventory_expiry_ageing(run):
    march_expiry = {"incen": 20, "indte": 230315, "inrce": 20}
    lots = [
        lot(1, 10, inrdt=220901, **march_expiry),
        lot(2, 30, inrdt=220921, **march_expiry),
    ]
    columns = "expiry_month lots cases mean_age_days cumulative_pct"
    assert_same_rows(
        run(
            "inventory_expiry_ageing",
            columns,
            inventory_feed=[*lots, lot(3, 10), lot(4, -5)],
        ),
        [(date(2023, 3, 1), 2, 40, 15.0, 80.0), (None, 1, 10, None, 100.0)],
    )


def test_stock_against_locations(run):
    reconciliation_df = run(
        "stock_against_locations",
        "lot_id receipts pallets difference verdict",
        inventory_feed=[lot(1, 2), lot(1, 3, inrec=2), lot(2, 6), lot(3, 7), lot(5, 0)],
        locate_feed=[make_pallet(lot_id, "base", loqty=5) for lot_id in (1, 2, 4)],
    )
    assert_same_rows(
        reconciliation_df,
        [
            *[
                (1, 2, 1, 0, "balanced"),
                (2, 1, 1, 1, "differs"),
                (3, 1, 0, 7, "unlocated"),
            ],
            *[(4, 0, 1, -5, "unknown_lot"), (5, 1, 0, 0, "balanced")],
        ],
    )


def test_shipments_by_product(run):
    lot_dates = {"inrce": 20, "inrdt": 220710, "incen": 20, "indte": 220720}
    order_lines = [order("a", 1, hsqty=1), order("a", 2, hsqty=2, hssdt=220721)]
    shipments_df = run(
        "shipments_by_product",
        "product_id order_lines cases expired_cases mean_storage_days",
        inventory_feed=[
            lot(1, 0, inprd="CORN"),
            lot(1, 0, inprd="PEAS", inrec=2, **lot_dates),
        ],
        order_feed=[*order_lines, order("a", 3, hsqty=4, hslot=9)],
    )
    assert_same_rows(shipments_df, [("PEAS", 2, 3, 2, 10.5), (None, 1, 4, 0, None)])


def test_pallet_dwell_times(run):
    def make_move(time, location_id, qualifier):
        event = {"hlpnt": 130, "hllic": "L", "hlmdte": 220721, "hltime": time}
        return event | {"hlloc": location_id, "hltql": qualifier}

    moves = [
        make_move(80059, "DOCK", "01"),
        make_move(80100, "RACK", None),
        make_move(100000, "", "09"),
    ]
    dwell_times_df = run(
        "pallet_dwell_times",
        "location_id left_at dwell_minutes in_blast_freezer",
        move_feed=moves * 2,
        master_data=[DOCK, RACK, RACK | {"qualifier": "BL"}],
    )
    assert_same_rows(
        dwell_times_df,
        [
            ("DOCK", parse_timestamp("08:01"), 1, False),
            ("RACK", parse_timestamp("10:00"), 119, True),
        ],
    )


def test_products_picked_together(run):
    pick = {"plant_id": 130, "customer_id": 1, "qualifier_id": "BP"}
    baskets = enumerate(["AAB", "AB", "A", "C"])
    pick_lines = [
        pick | {"task_id": n, "product_id": item}
        for n, items in baskets
        for item in items
    ]
    pairs_df = run("products_picked_together", "*", task_details=pick_lines)
    assert_same_rows(pairs_df, [(1, "A", "B", 2, 3, 2, 4 / 3)])


def test_image_accuracy_by_confidence(run):
    def make_analysis(confidence, accepted, predicted_count):
        scores = {"layers_confidence": confidence, "cases_per_layer_confidence": 1.0}
        counts = {"case_count": 10, "analysis_case_count": predicted_count}
        return scores | counts | {"case_count_accepted": accepted}

    analyses = [
        make_analysis(1.0, 1, 10),
        make_analysis(0.9, None, 14),
        make_analysis(0.25, 0, None),
    ]
    columns = (
        "band analyses judged accepted_pct accepted_pct_from_band mean_count_error"
    )
    assert_same_rows(
        run(
            "image_accuracy_by_confidence",
            columns,
            image_tasks=[*analyses, make_analysis(1.5, 1, 0)] * 2,
        ),
        [(2, 1, 1, 0.0, 50.0, None), (9, 2, 1, 100.0, 100.0, 2.0)],
    )


def test_labour_standards_fit(run):
    tasks = [
        make_task(end=f"08:0{minutes}", actual_quantity=cases)
        for cases, minutes in enumerate("9132")
    ]
    columns = "task_count fixed_minutes minutes_per_case r_squared"
    assert_same_rows(
        run("labour_standards_fit", columns, task_history=tasks), [(3, 1.0, 0.5, 0.25)]
    )
