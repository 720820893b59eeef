"""DuckDB reference SQL for the totals of the published tables and views."""

from frostdock.plans.costing.sql import WMS_EMPLOYEE_WAGES
from frostdock.plans.images.sql import IMAGE_MATCH_SHARES
from frostdock.plans.ledger.sql import EXPENSE_BY_MONTH
from frostdock.plans.loads.sql import LOCATION_HISTORY
from frostdock.plans.workforce.sql import PLANT_DAILY_ACTIVITY


def _add_table_filter(table: str, condition: str, query: str) -> str:
    return query.replace(f"FROM {table}", f"FROM (FROM {table} WHERE {condition})")


def _control_totals_sql(
    run: int, file_filter: str, months: str, start_date: str, end_date: str
) -> str:
    report_sql = PLANT_DAILY_ACTIVITY.replace("2021-10-01", start_date).replace(
        "2022-09-30", end_date
    )
    return f"""
    SELECT {run} AS run_number, table_name, plant_id, count(*) AS row_count,
           coalesce(sum(control), 0)::DECIMAL(38, 2) AS control_total
    FROM (
        SELECT 'location_history' AS table_name, plant_id, location_quantity AS control
        FROM ({_add_table_filter("move_feed", file_filter, LOCATION_HISTORY)})
        UNION ALL
        SELECT 'wms_employee_wages', plant_id, employee_monthly_wage_amount
        FROM ({WMS_EMPLOYEE_WAGES}) WHERE year = 2022 AND month IN ({months})
        UNION ALL
        SELECT 'plant_daily_activity', plant_id, actual_quantity
        FROM ({_add_table_filter("move_feed", file_filter, report_sql)})
    )
    GROUP BY ALL
    """


def _view_totals_sql(snapshot_number: int, expenses: str, analyses: str) -> str:
    return f"""
    SELECT {snapshot_number} AS reading, view_name, plant_id, year, month, count(*) AS row_count,
           sum(COLUMNS('expense_|_pct')),
           if(view_name = 'expense_by_month', 'replaced', 'refused') AS redeployment
    FROM (
        SELECT 'expense_by_month' AS view_name, fiscal_year AS year, *
        FROM ({_add_table_filter("expenses", expenses, EXPENSE_BY_MONTH)})
        UNION ALL BY NAME
        SELECT 'image_match_shares' AS view_name, *
        FROM ({_add_table_filter("image_tasks", analyses, IMAGE_MATCH_SHARES)})
    )
    GROUP BY view_name, plant_id, year, month
    """


_ALL_BUT_THE_LAST = "dl_file_name < (SELECT max(dl_file_name) FROM move_feed)"

PUBLISH_WAREHOUSE_TABLES = f"""
{_control_totals_sql(1, _ALL_BUT_THE_LAST, "8", "2021-09-01", "2022-08-31")}
UNION ALL
{_control_totals_sql(2, "true", "8, 9", "2021-10-01", "2022-09-30")}
"""

PUBLISH_REPORT_VIEWS = f"""
{_view_totals_sql(1, "fiscal_year < 2022", "created_date < DATE '2022-09-15'")}
UNION ALL
{_view_totals_sql(2, "true", "true")}
"""
