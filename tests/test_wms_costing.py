"""Tests for WMS costing, using synthetic shifts with hand-calculated hours and wages."""

from datetime import date

import pytest

from frostdock.periods import Period
from frostdock.plans import hours
from frostdock.plans.costing import customers, jobs
from frostdock.plans.wms import double_stacks, minutes
from frostdock.sources.scratch import materialize
from frostdock.sources.tables import MonthlyTable
from frostdock.sources.warehouse import Warehouse
from tests.building import parse_timestamp, make_input_df, to_decimal, build_warehouse
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.crashing import stopped_before_changing

JULY = Period.month(2022, 7)
AUGUST = Period.month(2022, 8)


def make_task(
    task_id, customer_id, task_code, start, end, route=(None, None), **overrides
):
    return {
        "task_id": task_id,
        "plant_id": 130,
        "customer_id": customer_id,
        "qualifier_type": task_code,
        "user_name": "ANN ",
        "lock_datetime": parse_timestamp(start),
        "quantity_datetime": parse_timestamp(end),
        "from_location": route[0],
        "to_location": route[1],
    } | overrides


def make_task_detail(task_id, sequence_number, quantity):
    return {
        "task_id": task_id,
        "plant_id": 130,
        "customer_id": 1,
        "user_id": "ANN",
        "sequence_number": sequence_number,
        "qualifier_id": "BP",
        "product_id": "P",
        "quantity": quantity,
        "lock_datetime": parse_timestamp("08:00"),
        "quantity_datetime": parse_timestamp("08:10"),
    }


def make_wage_record(amount, account=5010, week_end=date(2022, 7, 23)):
    return {
        "employee_id": 7,
        "process_level": 130,
        "rf_user": " ANN",
        "person_end_date": week_end,
        "dst_account": account,
        "wage_amount": to_decimal(amount),
    }


MASTER_DATA = [
    *(
        {
            "record_type": "LOCATION",
            "plant_id": 130,
            "location_id": name,
            "qualifier": qualifier,
        }
        for name, qualifier in {"A": "ST", "B": "ST", "F": "BL", "G": "BL"}.items()
    ),
    {"record_type": "CUSTOMER", "customer_id": 1, "guideline": "RF051D  "},
    {
        "record_type": "PRODUCT",
        "customer_id": 1,
        "product_id": "P",
        "pallet_factor": 40,
    },
]

SHIFT_TASKS = [
    make_task(1, 1, "BP", "08:00:59", "10:00", "AB"),
    make_task(2, 0, "BR", "08:30", "09:00"),
    make_task(3, 2, "PW", "10:00", "11:00", "AF"),
    make_task(4, 2, "SP", "11:00", "11:30", "AA"),
    make_task(5, 1, "BK", "12:00", "14:00", "XY"),
    make_task(6, 0, "LU", "13:00", "13:30"),
    make_task(7, 1, "RO", "15:00", "16:00", "AB"),
    make_task(8, 1, "BP", "17:00", "2022-07-22 17:01", "AB"),
]


def build_wms_warehouse(tasks, details=(), wages=()):
    return build_warehouse(
        task_history=tasks,
        task_details=list(details),
        wages=list(wages),
        master_data=MASTER_DATA,
    )


def read_output_table(spark, output_dir, table_name, *columns):
    return MonthlyTable(spark, f"{output_dir}/{table_name}").read().select(*columns)


def test_costs_shift_end_to_end_from_tasks_to_customer_wages(spark, tmp_path):
    warehouse = build_wms_warehouse(SHIFT_TASKS, wages=[make_wage_record(1000)])
    jobs.run_employee_costing(jobs.WMS, warehouse, str(tmp_path), JULY)
    jobs.run_customer_costing(warehouse, str(tmp_path), JULY)

    user_key = (130, "ANN", 2022, 7)
    cust1_key = (130, 1, "ANN", 2022, 7)
    cust2_key = (130, 2, "ANN", 2022, 7)
    hours_split = (1.5, 1.5, 2.0, 5.0)
    expected = {
        "wms_total_hours": [(*user_key, 5.5, 0.5, 5.0)],
        "wms_case_pick_hours": [(*user_key, 2.0, 1.5)],
        "wms_blast_freeze_hours": [(*user_key, 1.5)],
        "wms_handling_hours": [(*user_key, 2.0)],
        "wms_activity_shares": [(*user_key, *hours_split, 30.0, 30.0, 40.0)],
        "wms_employee_wages": [
            (
                *user_key,
                7,
                5010,
                None,
                *hours_split,
                300.0,
                300.0,
                400.0,
                to_decimal(1000),
            )
        ],
        "wms_customer_total_hours": [(*cust1_key, 4.0, 3.5), (*cust2_key, 1.5, 1.5)],
        "wms_customer_case_pick_hours": [(*cust1_key, 2.0, 1.5)],
        "wms_customer_handling_hours": [(*cust1_key, 2.0), (*cust2_key, 1.5)],
        "wms_customer_wages": [
            (*cust1_key, 5010, None, 300.0, 400 * 2 / 3.5),
            (*cust2_key, 5010, None, None, 400 * 1.5 / 3.5),
        ],
    }
    for table_name, rows in expected.items():
        assert_same_rows(read_output_table(spark, tmp_path, table_name, "*"), rows)


def test_break_is_deducted_once_per_distinct_enclosing_pick_line():
    tasks = [
        make_task(1, 1, "BP", "08:00", "09:00"),
        make_task(1, 1, "BP", "08:00", "09:00", "AB", user_name="ANN"),
        make_task(2, 0, "RO", "08:30", "09:00"),
        *[make_task(3, 0, "BR", "08:30", "09:00")] * 2,
        make_task(4, 0, "LU", "08:45", "09:00:01"),
    ]
    net_df = minutes.net_minutes(make_input_df("task_history", tasks))
    assert collect_sorted_rows(net_df, "gross", "breaks", "net") == [(120, 60, 60)]


def test_break_is_matched_across_midnight_but_not_across_month_boundary():
    tasks = [
        make_task(1, 1, "BP", "2022-07-30 23:00", "2022-07-31 01:00"),
        make_task(2, 0, "BR", "2022-07-31 00:10", "2022-07-31 00:20"),
        make_task(3, 1, "BP", "2022-07-31 23:00", "2022-08-01 01:00"),
        make_task(4, 0, "BR", "2022-08-01 00:10", "2022-08-01 00:40"),
    ]
    net_df = minutes.net_minutes(make_input_df("task_history", tasks))
    assert collect_sorted_rows(net_df, "month", "gross", "breaks") == [(7, 240, 10)]


@pytest.mark.parametrize(
    ("tasks", "expected"),
    [
        ([make_task(1, 1, "PW", "08:00", "09:00", "FG")], 120),
        ([make_task(1, 1, "PA", "08:00", "09:00", "FF")], 60),
        (
            [
                make_task(1, 1, "PW", "08:00", "09:00", "AF"),
                make_task(2, 1, "SP", "10:00", "11:00"),
            ],
            60,
        ),
        (
            [
                make_task(1, 1, "PW", "08:00", "09:00", "AF"),
                make_task(2, 1, "SP", "10:00", "11:01"),
            ],
            121,
        ),
    ],
    ids=[
        "two freezers",
        "one freezer, uncosted code",
        "equal subtotals",
        "unequal subtotals",
    ],
)
def test_blast_freeze_minutes(tasks, expected):
    assert collect_sorted_rows(
        minutes.compute_blast_freeze_minutes(build_wms_warehouse(tasks)), "blast_freeze"
    ) == [(expected,)]


def test_worker_and_customer_double_stack_rules_match_different_tasks():
    one_full_one_partial = [
        make_task_detail(1, 1, 40),
        make_task_detail(1, 2, 12),
        make_task_detail(1, 2, 12),
    ]
    two_full_one_partial = [
        make_task_detail(2, 1, 40),
        make_task_detail(2, 2, 40),
        make_task_detail(2, 3, 12),
    ]
    tasks = [
        make_task(1, 1, "BP", "08:00", "09:00"),
        make_task(2, 1, "BP", "09:00", "10:00"),
    ]
    warehouse = build_wms_warehouse(tasks, one_full_one_partial + two_full_one_partial)
    assert collect_sorted_rows(
        double_stacks.worker_double_stacks(warehouse), "task_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        double_stacks.find_customer_double_stacks(warehouse), "task_id"
    ) == [(2,)]


def test_double_stack_task_id_is_excluded_at_all_plants_even_with_prior_year_header():
    tasks = [
        make_task(1, 1, "BP", "2021-07-01 08:00", "2021-07-01 09:00"),
        make_task(1, 1, "PL", "08:00", "08:01", plant_id=145),
        make_task(None, 1, "PL", "08:00", "08:02", plant_id=145),
        make_task(2, 1, "PL", "08:00", "08:04", plant_id=145),
    ]
    picks_df = minutes.compute_case_pick_minutes(
        build_wms_warehouse(
            tasks, [make_task_detail(1, 1, 40), make_task_detail(1, 2, 40)]
        ),
        JULY,
    )
    assert collect_sorted_rows(picks_df, "plant_id", "case_pick") == [(145, 4)]


def test_shares_are_zero_for_non_positive_hours_and_all_handling_for_null_plant():
    tasks = [
        make_task(1, 1, "BP", "08:00", "08:10"),
        make_task(2, 1, "RO", "09:00", "10:00"),
        make_task(3, 0, "LU", "09:00", "09:40"),
        make_task(4, 1, "BP", "08:00", "09:00", plant_id=None),
    ]
    shares_df = hours.activity_shares(
        minutes.activity_minutes(build_wms_warehouse(tasks))
    )
    columns = (
        "plant_id",
        "total_hours_emp",
        "case_pick_user_hours_pct",
        "handling_user_hours_pct",
    )
    assert collect_sorted_rows(shares_df, *columns) == [
        (None, 1.0, 0.0, 100.0),
        (130, -0.5, 0.0, 0.0),
    ]


def test_activity_wages_are_null_for_worker_without_wage_records():
    wages_df = jobs.employee_wages(jobs.WMS, build_wms_warehouse(SHIFT_TASKS))
    assert collect_sorted_rows(
        wages_df, "handling_wage_user", "employee_monthly_wage_amount"
    ) == [(None, 0)]


def test_two_accounts_fan_out_to_four_rows_without_double_counting_cost():
    warehouse = build_wms_warehouse(
        SHIFT_TASKS[:1], wages=[make_wage_record(100, 5010), make_wage_record(10, 5020)]
    )
    inputs = (
        materialize(minutes.customer_activity_minutes(warehouse), "minutes"),
        materialize(jobs.employee_wages(jobs.WMS, warehouse), "wages"),
    )
    customer_wages_df = customers.build_customer_wages(*inputs)
    assert collect_sorted_rows(
        customer_wages_df, "account", "case_pick_cust_user_wage"
    ) == [(account, wage) for account in (5010, 5020) for wage in (10.0, 100.0)]
    assert collect_sorted_rows(customers.labour_cost(*inputs), "labour_cost") == [
        (110.0,)
    ]


def test_customer_costing_requires_employee_costing_for_same_month(tmp_path):
    with pytest.raises(LookupError, match="employee costing"):
        jobs.run_customer_costing(build_wms_warehouse(SHIFT_TASKS), str(tmp_path), JULY)


def test_restarted_run_overwrites_only_target_month_and_clears_it_if_empty(
    spark, tmp_path
):
    august_task = make_task(9, 1, "PW", "2022-08-01 08:00", "2022-08-01 09:00")
    both_months = Period(JULY.first, AUGUST.last)
    initial_warehouse = build_wms_warehouse([*SHIFT_TASKS, august_task])
    jobs.run_employee_costing(jobs.WMS, initial_warehouse, str(tmp_path), both_months)

    empty_warehouse = build_wms_warehouse([])
    with stopped_before_changing(tmp_path / "wms_handling_hours"):
        jobs.run_employee_costing(jobs.WMS, empty_warehouse, str(tmp_path), JULY)
    assert (
        read_output_table(spark, tmp_path, "wms_employee_wages", "month").count() == 2
    )
    jobs.run_employee_costing(jobs.WMS, empty_warehouse, str(tmp_path), JULY)

    for name in ("total_hours", "handling_hours", "activity_shares", "employee_wages"):
        assert_same_rows(
            read_output_table(spark, tmp_path, f"wms_{name}", "month"), [(8,)]
        )
    assert read_output_table(spark, tmp_path, "wms_case_pick_hours", "month").isEmpty()


def test_interrupted_backfill_resumes_and_matches_single_pass(
    spark, rough_dir, tmp_path
):
    warehouse = Warehouse.in_folder(spark, rough_dir)

    def backfill():
        return jobs.run_backfill(warehouse, str(tmp_path), "audit", months_per_step=5)

    with stopped_before_changing(tmp_path / "ewm_employee_wages"):
        backfill()
    committed_files = read_output_table(
        spark, tmp_path, "wms_employee_wages", "*"
    ).inputFiles()
    tables = backfill()

    assert set(tables[jobs.WMS].read().inputFiles()) == set(committed_files)
    for system, table in tables.items():
        assert list(table.marks().values()).count("audit") > 1
        assert_same_rows(table.read(), jobs.employee_wages(system, warehouse))


def test_resumed_backfill_skips_completed_steps_by_default(
    spark, tmp_path, monkeypatch
):
    month_starts = [
        parse_timestamp(f"{2021 + month // 12}-{month % 12 + 1:02d}-01")
        for month in range(13)
    ]
    warehouse = build_warehouse(
        task_history=[{"lock_datetime": ts} for ts in month_starts]
    )
    calls = []

    def fake_employee_costing(system, warehouse, output_dir, period, marks):
        calls.append(f"{system.name} {period}")
        assert len(calls) != 2, "stopped by the test"
        jobs.get_wage_table(system, spark, output_dir).mark(marks)

    monkeypatch.setattr(jobs, "run_employee_costing", fake_employee_costing)
    with pytest.raises(AssertionError, match="stopped by the test"):
        jobs.run_backfill(warehouse, str(tmp_path), "audit")
    jobs.run_backfill(warehouse, str(tmp_path), "audit")
    assert calls == ["wms ..2021-12", "wms 2022-01..", "wms 2022-01..", "ewm .."]


def test_backfill_rejects_zero_months_per_step(tmp_path):
    with pytest.raises(ValueError, match="at least one month"):
        jobs.run_backfill(
            build_wms_warehouse(SHIFT_TASKS), str(tmp_path), "audit", months_per_step=0
        )
