"""Tests for EWM costing using synthetic tasks with hand-calculated expected minutes."""

from datetime import date

from frostdock.periods import Period
from frostdock.plans.costing import wages
from frostdock.plans.ewm import customers, double_stacks, intervals, minutes, tasks
from tests.building import parse_timestamp, to_decimal, build_warehouse
from tests.comparing import collect_sorted_rows

CODES = ["BP/198", "BK/198", "PW/198", "BL/198", "SP/198", "RP/155", "OP/155", "BR/155"]
MASTER_DATA = [
    {
        "sysid": 50,
        "record_type": "PLANT",
        "plant_id": 130,
        "ewm_go_live_date": date(2022, 7, 10),
    },
    {"sysid": 51, "record_type": "PLANT", "plant_id": 145},
    {"sysid": 60, "record_type": "EWM_PRODUCT", "plant_id": 130, "pallet_factor": 40},
    {"sysid": 61, "record_type": "EWM_PRODUCT", "plant_id": 130, "pallet_factor": 40},
    {"sysid": 70, "record_type": "CUSTOMER", "customer_id": 4100},
    {"sysid": 71, "record_type": "CUSTOMER", "customer_id": 4200},
    *(
        {
            "sysid": n,
            "record_type": "CODE",
            "detail_code": c[:2],
            "master_code_sysid": int(c[3:]),
        }
        for n, c in enumerate(CODES)
    ),
]


def make_task_header(sysid, code, start, end, **overrides):
    return {
        "task_number_sysid": sysid,
        "task_number": sysid,
        "warehouse_sysid": 50,
        "userid": 9,
        "login_user_name": "bo ",
        "task_type_sysid": CODES.index(code),
        "task_lock_timestamp": parse_timestamp(start),
        "task_completion_timestamp": parse_timestamp(end),
    } | overrides


def make_task_detail(task_sysid, detail_type, start=None, end=None, **overrides):
    return {
        "task_number_sysid": task_sysid,
        "warehouse_sysid": 50,
        "detail_type": detail_type,
        "scanned_timestamp": parse_timestamp(start),
        "completion_timestamp": parse_timestamp(end),
    } | overrides


def build_ewm_warehouse(headers, details=(), **extra_tables):
    details_with_ids = [{"detail_sysid": n, **row} for n, row in enumerate(details)]
    return build_warehouse(
        ewm_task_header=headers,
        ewm_task_details=details_with_ids,
        master_data=MASTER_DATA,
        **extra_tables
    )


def test_assigns_phase_relative_to_go_live_date():
    headers = [
        make_task_header(1, "BP/198", "2022-07-09 23:59:59", None),
        make_task_header(2, "BP/198", "2022-07-10 23:59:59", None),
        make_task_header(3, "BP/198", "2022-07-11", None),
        make_task_header(4, "BP/198", "08:00", None, warehouse_sysid=51),
        make_task_header(5, "BP/198", "08:00", None, warehouse_sysid=60),
    ]
    resolved_df = tasks.resolved_tasks(build_ewm_warehouse(headers))
    phases = [
        phase for _, phase in collect_sorted_rows(resolved_df, "task_number", "phase")
    ]
    assert phases == ["before", "on", "after", "none", "none"]


def test_null_timestamps_fall_back_to_header_and_duplicate_details_multiply_minutes():
    details = [
        *[make_task_detail(1, "PICK", "08:10", "08:20")] * 2,
        make_task_detail(1, "PICK", None, "08:05"),
        make_task_detail(1, "PICK", "08:30", "08:29"),
        make_task_detail(1, "PICK", "08:00", "08:59", warehouse_sysid=51),
        make_task_detail(2, "PICK", "08:00", "08:01"),
    ]
    headers = [
        make_task_header(1, "BP/198", "08:00", "09:00"),
        make_task_header(2, "PW/198", "10:00", "10:30"),
    ]
    intervals_df = intervals.build_task_intervals(build_ewm_warehouse(headers, details))
    assert collect_sorted_rows(intervals_df, "start_time", "minutes") == [
        (parse_timestamp("08:00"), 5),
        (parse_timestamp("08:10"), 20),
        (parse_timestamp("10:00"), 30),
    ]


def test_break_is_weighted_by_detail_count_in_net_but_not_case_pick_minutes():
    headers = [
        make_task_header(1, "BP/198", "08:00", "10:00"),
        make_task_header(2, "BR/155", "08:30", "09:00"),
    ]
    result_df = minutes.activity_minutes(
        build_ewm_warehouse(headers, [make_task_detail(2, "MISC")] * 2)
    )
    assert collect_sorted_rows(result_df, "net", "case_pick") == [(60, 90)]


def test_two_blast_freeze_subtotals_double_count_remaining_minutes():
    headers = [
        make_task_header(1, "BP/198", "00:00", "02:00"),
        make_task_header(2, "BL/198", "02:00", "03:00"),
        make_task_header(3, "SP/198", "03:00", "05:00"),
        make_task_header(4, "BK/198", "05:00", "10:00"),
    ]
    columns = ("net", "case_pick", "blast_freeze", "handling")
    current_df = minutes.activity_minutes(
        build_ewm_warehouse(headers), Period.month(2022, 7)
    )
    assert collect_sorted_rows(current_df, *columns) == [(600, 120, 180, 13 * 60)]
    legacy_df = minutes.activity_minutes(
        build_ewm_warehouse(headers), count_bulk_picks=True
    )
    assert collect_sorted_rows(legacy_df, *columns) == [(600, 420, 180, 180)]


def test_activity_minutes_include_tasks_excluded_from_net_total():
    headers = [
        make_task_header(1, "OP/155", "08:00", "08:01"),
        make_task_header(2, "RP/155", "2022-07-01 08:00", "2022-07-01 08:02"),
        make_task_header(3, "BL/198", "2022-07-10 08:00", "2022-07-10 08:04"),
    ]
    result_df = minutes.activity_minutes(build_ewm_warehouse(headers))
    assert collect_sorted_rows(result_df, "net", "case_pick", "blast_freeze") == [
        (None, 3, 4)
    ]


def test_pick_matching_two_products_is_double_stack_even_for_system_login():
    headers = [
        make_task_header(1, "BP/198", "08:00", "09:00", login_user_name="AUTOLOC")
    ]
    warehouse = build_ewm_warehouse(
        headers, [make_task_detail(1, "PICK", picked_quantity=40)] * 3
    )
    assert collect_sorted_rows(double_stacks.double_stacks(warehouse)) == [(2022, 7, 1)]


def test_double_stack_with_null_task_number_nulls_case_pick_minutes_for_its_month():
    headers = [
        make_task_header(1, "BP/198", "08:00", "09:00", task_number=None),
        make_task_header(2, "BP/198", "09:00", "10:00"),
        make_task_header(
            3, "BP/198", "2022-08-01 08:00", "2022-08-01 09:00", task_number=None
        ),
    ]
    case_picks_df = minutes.compute_case_pick_minutes(
        build_ewm_warehouse(headers, [make_task_detail(1, "PICK", picked_quantity=40)])
    )
    assert collect_sorted_rows(case_picks_df, "month", "case_pick") == [
        (7, None),
        (8, 60),
    ]


def test_self_referencing_replenishment_is_weighted_by_total_pick_count():
    details = [
        make_task_detail(1, "PICK"),
        make_task_detail(1, "RP", pick_task_detail_sysid=0),
        make_task_detail(1, "RP"),
    ]
    details += [make_task_detail(99, "PICK")] * 4
    warehouse = build_ewm_warehouse(
        [make_task_header(1, "RP/155", "08:00", "09:00")], details
    )
    weights_df = intervals.compute_replenishment_weights(
        warehouse, Period.month(2022, 7)
    )
    assert collect_sorted_rows(
        weights_df, "minutes", "linked_lines", "weighted_minutes"
    ) == [(120, 1, 360)]


def test_tasks_after_month_close_do_not_change_inflated_minutes():
    details = [
        make_task_detail(1, "PICK"),
        make_task_detail(1, "RP", pick_task_detail_sysid=0),
        make_task_detail(2, "PICK"),
    ]
    initial_headers = [
        make_task_header(1, "RP/155", "08:00", "09:00"),
        make_task_header(2, "BP/198", "2022-06-30", None),
    ]
    august_headers = [
        make_task_header(3, "BP/198", "2022-08-01", None),
        make_task_header(4, "BP/198", "2022-08-03", None),
    ]
    updated_warehouse = build_ewm_warehouse(
        initial_headers + august_headers,
        [*details, make_task_detail(3, "PICK"), make_task_detail(4, "PICK")],
    )

    def collect_gross_minutes(warehouse, **kwargs):
        inflated_df = minutes.activity_minutes(
            warehouse, inflate_replenishments=True, **kwargs
        )
        return collect_sorted_rows(inflated_df, "month", "gross")

    assert (
        collect_gross_minutes(build_ewm_warehouse(initial_headers, details))
        == collect_gross_minutes(updated_warehouse)
        == [(7, 120)]
    )
    assert collect_gross_minutes(
        updated_warehouse, closed_at=parse_timestamp("2022-08-02")
    ) == [(7, 180)]


def test_replenishment_minutes_are_attributed_to_customers_of_linked_picks():
    details = [
        make_task_detail(99, "PICK", customer_sysid=70),
        make_task_detail(1, "PICK", customer_sysid=71),
    ]
    details += [
        make_task_detail(1, "RP", pick_task_detail_sysid=pick_sysid)
        for pick_sysid in (0, 0, 404)
    ]
    details += [make_task_detail(2, "PICK", "10:00", "10:05", customer_sysid=71)] * 2
    headers = [
        make_task_header(1, "RP/155", "08:00", "09:00"),
        make_task_header(2, "BP/198", "10:00", "11:00"),
    ]
    customer_minutes_df = customers.compute_customer_minutes(
        build_ewm_warehouse(headers, details)
    )
    assert collect_sorted_rows(customer_minutes_df, "customer_id", "minutes") == [
        (None, 60),
        (4100, 120),
        (4200, 10),
    ]


def test_wages_match_login_only_with_task_in_same_plant_and_month():
    def make_wage_row(amount, plant_id=130, userid=9, week_end=date(2022, 7, 23)):
        return {
            "process_level": plant_id,
            "ewm_userid": userid,
            "person_end_date": week_end,
            "wage_amount": to_decimal(amount),
        }

    payroll = [
        make_wage_row(1),
        make_wage_row(1),
        make_wage_row(4, plant_id=145),
        make_wage_row(8, userid=8),
        make_wage_row(16, week_end=date.max),
    ]
    headers = [
        make_task_header(1, "BP/198", "08:00", None),
        make_task_header(2, "BR/155", "09:00", "09:10"),
    ]
    matched_df = wages.ewm_monthly_wages(build_ewm_warehouse(headers, wages=payroll))
    assert collect_sorted_rows(matched_df, "plant_id", "user_name", "wage_amount") == [
        (130, "bo ", to_decimal(2))
    ]
