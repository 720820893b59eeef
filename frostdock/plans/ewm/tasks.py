"""EWM task headers enriched with master data, and predicates for the costed task types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.conditions import first_matching_label
from frostdock.functions.times import in_period, minutes_between, year_and_month
from frostdock.periods import ALL_TIME, Period
from frostdock.sources.warehouse import Warehouse

# Master code IDs of the two code lists that contain the costed task types.
MAIN_CODE_LIST = 198
ORDER_PICK_CODE_LIST = 155

# Join key between task headers and task details.
TASK_KEY = ("task_number_sysid", "warehouse_sysid")

# Columns that the predicates below use to classify a task.
TASK_TYPE_COLUMNS = ("detail_code", "master_code_sysid", "phase")


def resolved_tasks(warehouse: Warehouse, period: Period = ALL_TIME) -> DataFrame:
    """Return task headers locked in the period, with plant, code, month, minutes and ``phase``.

    ``phase`` indicates whether the task started ``before``, ``on`` or ``after`` its plant's EWM
    go-live date, and is ``none`` if unknown. Unmatched foreign keys produce nulls.
    Login names are not trimmed in EWM.
    """
    headers = warehouse.table("ewm_task_header").filter(
        in_period("task_lock_timestamp", period)
    )
    plants = dimension(
        warehouse, "PLANT", "warehouse_sysid", "plant_id", "ewm_go_live_date"
    )
    codes = dimension(
        warehouse, "CODE", "task_type_sysid", "detail_code", "master_code_sysid"
    )
    tasks = headers.join(plants, "warehouse_sysid", "left").join(
        codes, "task_type_sysid", "left"
    )

    days_since_go_live = F.datediff("task_lock_timestamp", "ewm_go_live_date")
    phase_conditions = {
        "none": F.isnull("plant_id") | days_since_go_live.isNull(),
        "before": days_since_go_live < 0,
        "on": days_since_go_live == 0,
    }
    return tasks.withColumnRenamed("login_user_name", "user_name").withColumns(
        {
            **year_and_month("task_lock_timestamp"),
            "phase": first_matching_label(phase_conditions, otherwise="after"),
            "minutes": minutes_between(
                "task_lock_timestamp", "task_completion_timestamp"
            ),
        }
    )


def with_status_and_location(tasks: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``status_code`` and ``to_location`` columns, which are not needed for costing."""
    status = F.col("detail_code")
    location = F.col("location_id")
    statuses = dimension(
        warehouse, "CODE", "task_status_sysid", status.alias("status_code")
    )
    locations = dimension(
        warehouse, "LOCATION", "to_location_sysid", location.alias("to_location")
    )
    with_status = tasks.join(statuses, "task_status_sysid", "left")
    return with_status.join(locations, "to_location_sysid", "left")


def dimension(
    warehouse: Warehouse, record_type: str, foreign_key: str, *columns: Column | str
) -> DataFrame:
    """Return a dimension table with ``sysid`` aliased to the foreign key that references it."""
    return warehouse.master(record_type).select(
        F.col("sysid").alias(foreign_key), *columns
    )


def get_details_by_type(
    warehouse: Warehouse, period: Period, *detail_types: str
) -> DataFrame:
    """Return the period's task details of the given types. May include rows from other periods."""
    details = warehouse.table("ewm_task_details")
    if period != ALL_TIME:
        details = warehouse.shared(_read_details_in_task_id_range, period)
    return details.filter(F.col("detail_type").isin(*detail_types))


def has_code(*codes: str, code_list: int | None = None) -> Column:
    """Match tasks with any of the given codes, optionally restricted to one code list."""
    matches = F.col("detail_code").isin(*codes)
    return (
        matches
        if code_list is None
        else matches & (F.col("master_code_sysid") == code_list)
    )


def in_phase(*phases: str) -> Column:
    return F.col("phase").isin(*phases)


def is_work() -> Column:
    """Match tasks that count towards a worker's gross hours. Order picks (OP) are excluded."""
    is_main_work = has_code(
        "BP", "BK", "PL", "PW", "BL", "SP", code_list=MAIN_CODE_LIST
    )
    return in_phase("after") & (is_main_work | has_code("RP"))


def is_replenishment() -> Column:
    return in_phase("after") & has_code("RP")


def is_break() -> Column:
    return in_phase("after") & has_code(*rules.BREAK_CODES)


def is_pick_line() -> Column:
    """Match pick lines. Breaks taken within these tasks are deducted."""
    return in_phase("after") & has_code("BP", "PL", code_list=MAIN_CODE_LIST)


def is_case_pick() -> Column:
    """Match pick lines, order picks and replenishments. Replenishments count before go-live too."""
    is_order_pick = in_phase("after") & has_code("OP", code_list=ORDER_PICK_CODE_LIST)
    return (
        is_pick_line()
        | is_order_pick
        | (in_phase("before", "on", "after") & has_code("RP"))
    )


def is_bulk_pick() -> Column:
    """Match bulk picks, which the legacy rule counted as case picks."""
    return in_phase("after") & has_code("BK", code_list=MAIN_CODE_LIST)


def is_freezer_move() -> Column:
    """Match freezer moves, one of two blast-freeze task types. Both count on and after go-live."""
    return in_phase("on", "after") & has_code("BL", code_list=MAIN_CODE_LIST)


def is_freezing() -> Column:
    """Match freezing tasks, the other blast-freeze task type."""
    return in_phase("on", "after") & has_code(rules.BLAST_FREEZE_CODE)


def _read_details_in_task_id_range(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the task details between the period's minimum and maximum task IDs.

    Details have no timestamp that identifies their task's month. Task IDs are sequential, so
    filtering on the ID range lets Parquet data skipping prune most of the history.
    """
    tasks = warehouse.shared(resolved_tasks, period)
    task_id = F.col("task_number_sysid")
    min_id, max_id = (
        tasks.agg(agg_func(task_id)).scalar() for agg_func in (F.min, F.max)
    )
    return warehouse.table("ewm_task_details").filter(task_id.between(min_id, max_id))
