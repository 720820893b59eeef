"""DuckDB SQL equivalents of the labour cost queries."""

from frostdock.plans.ewm.sql import (
    EWM_ACTIVITY_SHARES,
    EWM_LINES,
    EWM_NET_MINUTES,
    EWM_TASKS,
)
from frostdock.plans.loads.sql import ORDER_HISTORY
from frostdock.plans.wms.sql import (
    CUSTOMER_CASE_PICK_MINUTES,
    CUSTOMER_HANDLING_MINUTES,
    CUSTOMER_NET_MINUTES,
    WMS_ACTIVITY_SHARES,
    WMS_NET_MINUTES,
)

PAY_LINES = """
SELECT process_level AS plant_id, trim(rf_user, ' ') AS wms_login, ewm_userid AS userid,
       year(person_end_date)::INT AS year, month(person_end_date)::INT AS month,
       employee_id, dst_account AS account, dst_sub_acct AS subaccount, wage_amount
FROM wages
"""

# Expects two relations in scope: "shares", and "pay" with a user_name on each pay line.
_WAGES_OF_SHARES = """
SELECT plant_id, user_name, year, month, employee_id, account, subaccount,
       case_pick_hours_user, blast_freeze_hours_user, handling_hours_user, total_hours_emp,
       case_pick_user_hours_pct * paid / 100 AS case_pick_wage_user,
       blast_freeze_user_hours_pct * paid / 100 AS blast_freeze_wage_user,
       handling_user_hours_pct * paid / 100 AS handling_wage_user,
       coalesce(paid, 0) AS employee_monthly_wage_amount
FROM shares LEFT JOIN (
    SELECT plant_id, user_name, year, month, employee_id, account, subaccount,
           sum(wage_amount) AS paid
    FROM pay GROUP BY ALL
) USING (plant_id, user_name, year, month)
"""

WMS_EMPLOYEE_WAGES = f"""
WITH shares AS ({WMS_ACTIVITY_SHARES}),
     pay AS (SELECT *, wms_login AS user_name FROM ({PAY_LINES}))
{_WAGES_OF_SHARES}
"""

EWM_EMPLOYEE_WAGES = f"""
WITH shares AS ({EWM_ACTIVITY_SHARES}), pay AS (
    FROM ({PAY_LINES})
    JOIN (SELECT DISTINCT plant_id, userid, year, month, user_name FROM ({EWM_TASKS}))
    USING (plant_id, userid, year, month)
)
{_WAGES_OF_SHARES}
"""

WMS_EMPLOYEE_COSTING = (
    f"SELECT * FROM ({WMS_EMPLOYEE_WAGES}) WHERE year = 2022 AND month = 9"
)

EWM_EMPLOYEE_COSTING = (
    f"SELECT * FROM ({EWM_EMPLOYEE_WAGES}) WHERE year = 2022 AND month = 9"
)

EWM_CUSTOMER_COSTING = f"""
WITH served AS (
    SELECT line.plant_id, owner.customer_id, user_name, year, month, sum(minutes) AS worked
    FROM ({EWM_LINES}) line
    LEFT JOIN ewm_task_details pick ON pick.detail_type = 'PICK' AND pick.detail_sysid = pick_served
    LEFT JOIN master_data owner ON owner.record_type = 'CUSTOMER'
     AND owner.sysid = if(line.detail_code = 'RP', pick.customer_sysid, line.customer_sysid)
    WHERE year = 2022 AND month = 9 AND phase = 'after' AND (
        line.detail_code = 'RP'
        OR line.master_code_sysid = 198 AND line.detail_code IN ('BP', 'BK', 'PL', 'PW', 'BL', 'SP')
    )
    GROUP BY ALL
), paid AS (
    SELECT plant_id, user_name, sum(employee_monthly_wage_amount)::DOUBLE AS amount
    FROM ({EWM_EMPLOYEE_COSTING}) GROUP BY ALL
)
SELECT plant_id, customer_id, user_name, year, month, worked / 60 AS customer_hours,
       if(sum(worked) OVER worker > 0, amount * worked / sum(worked) OVER worker, 0) AS labour_cost
FROM served JOIN paid USING (plant_id, user_name)
WINDOW worker AS (PARTITION BY plant_id, user_name)
"""

_CUSTOMER_SHARES = f"""
employee AS ({WMS_EMPLOYEE_WAGES}), handled AS (
    SELECT *, sum(handling) OVER (PARTITION BY plant_id, user_name, year, month) AS whole
    FROM ({CUSTOMER_HANDLING_MINUTES})
), picked AS (
    SELECT *, sum(case_pick) OVER (PARTITION BY plant_id, user_name, year, month) AS whole
    FROM ({CUSTOMER_CASE_PICK_MINUTES})
)
"""

WMS_CUSTOMER_COSTING = f"""
WITH {_CUSTOMER_SHARES}, handling_wage AS (
    SELECT plant_id, customer_id, user_name, year, month, account, subaccount,
           if(whole > 0, handling_wage_user * handling / whole, 0) AS handling_cust_user_wage
    FROM handled LEFT JOIN employee USING (plant_id, user_name, year, month)
), picking_wage AS (
    SELECT plant_id, customer_id, user_name, year, month,
           if(whole > 0, case_pick_wage_user * case_pick / whole, 0) AS case_pick_cust_user_wage
    FROM picked LEFT JOIN employee USING (plant_id, user_name, year, month)
)
SELECT plant_id, customer_id, user_name, year, month, account, subaccount,
       case_pick_cust_user_wage, handling_cust_user_wage
FROM handling_wage LEFT JOIN picking_wage USING (plant_id, customer_id, user_name, year, month)
WHERE year = 2022 AND month = 9
"""

CUSTOMER_LABOUR_COST = f"""
WITH {_CUSTOMER_SHARES}, worker AS (
    SELECT plant_id, user_name, year, month,
           sum(handling_wage_user) AS handling_wage, sum(case_pick_wage_user) AS picking_wage
    FROM employee GROUP BY ALL
), charge AS (
    SELECT plant_id, customer_id, year, month, handling,
           if(whole > 0, handling_wage * handling / whole, 0) AS for_handling
    FROM handled LEFT JOIN worker USING (plant_id, user_name, year, month)
    UNION ALL BY NAME
    SELECT plant_id, customer_id, year, month, case_pick,
           if(whole > 0, picking_wage * case_pick / whole, 0) AS for_picking
    FROM picked LEFT JOIN worker USING (plant_id, user_name, year, month)
)
SELECT plant_id, customer_id, year, month,
       coalesce(sum(handling), 0) / 60 AS handling_hours,
       coalesce(sum(case_pick), 0) / 60 AS case_pick_hours,
       coalesce(sum(for_handling), 0) AS handling_cost,
       coalesce(sum(for_picking), 0) AS case_pick_cost,
       handling_cost + case_pick_cost AS labour_cost
FROM charge WHERE plant_id IS NOT NULL
GROUP BY plant_id, customer_id, year, month
"""

CUSTOMER_COST_PER_CASE = f"""
WITH cost AS ({CUSTOMER_LABOUR_COST}), shipped AS (
    SELECT plant_id, customer_id, year(ship_date)::INT AS year, month(ship_date)::INT AS month,
           sum(quantity) AS cases, count(DISTINCT ticket_id) AS ticket_count
    FROM ({ORDER_HISTORY}) WHERE ship_date IS NOT NULL GROUP BY ALL
)
SELECT plant_id, customer_id, year, month,
       coalesce(cost.labour_cost, 0) AS labour_cost,
       coalesce(cases, 0)::BIGINT AS cases_shipped,
       coalesce(ticket_count, 0) AS tickets,
       if(cases > 0, coalesce(cost.labour_cost, 0) / cases, 0) AS cost_per_case
FROM cost FULL JOIN shipped USING (plant_id, customer_id, year, month)
"""

COSTING_BACKFILL = f"""
WITH both_systems AS (
    SELECT 'WMS' AS source_system, * FROM ({WMS_EMPLOYEE_WAGES})
    UNION ALL
    SELECT 'EWM', * FROM ({EWM_EMPLOYEE_WAGES})
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_system, plant_id, user_name, year, month) AS n
    FROM both_systems
)
SELECT source_system, plant_id, year, month,
       count(DISTINCT user_name) AS workers,
       count(*) AS wage_rows,
       sum(total_hours_emp) FILTER (n = 1) AS total_hours,
       sum(employee_monthly_wage_amount) AS wage_amount,
       coalesce(sum(case_pick_wage_user), 0) AS case_pick_wage,
       coalesce(sum(blast_freeze_wage_user), 0) AS blast_freeze_wage,
       coalesce(sum(handling_wage_user), 0) AS handling_wage
FROM numbered GROUP BY ALL
"""

UNALLOCATED_WAGES = f"""
SELECT plant_id, year, month,
       CASE WHEN plant_id IS NULL OR year IS NULL THEN 'incomplete'
            WHEN user_name IS NULL THEN 'no_wms_login'
            WHEN net IS NULL THEN 'no_hours'
            WHEN net <= 0 THEN 'hours_not_positive'
            ELSE 'allocated' END AS outcome,
       count(*) AS pay_lines,
       count(DISTINCT employee_id) AS employees,
       coalesce(sum(wage_amount), 0) AS wage_amount
FROM (SELECT *, wms_login AS user_name FROM ({PAY_LINES}))
LEFT JOIN ({WMS_NET_MINUTES}) USING (plant_id, user_name, year, month)
GROUP BY ALL
"""

EMPLOYEE_CUSTOMER_HOURS_GAP = f"""
WITH worker AS (
    SELECT plant_id, user_name, year, month, own.net AS credited,
           count(customer_id) AS customers, coalesce(sum(served.net), 0) AS charged
    FROM ({WMS_NET_MINUTES}) own
    LEFT JOIN ({CUSTOMER_NET_MINUTES}) served USING (plant_id, user_name, year, month)
    GROUP BY ALL
)
SELECT plant_id, user_name, year, month, customers,
       credited / 60 AS employee_hours, charged / 60 AS customer_hours,
       (charged - credited) / 60 AS gap_hours,
       if(credited > 0, 100 * (charged - credited) / credited, 0) AS gap_pct
FROM worker
"""

CUTOVER_LABOUR_HOURS = f"""
WITH wms AS (
    SELECT plant_id, year, month, count(*) AS workers, sum(net) AS minutes
    FROM ({WMS_NET_MINUTES}) GROUP BY ALL
), ewm AS (
    SELECT plant_id, year, month, count(*) AS workers, sum(net) AS minutes
    FROM ({EWM_NET_MINUTES}) GROUP BY ALL
), plant AS (
    SELECT plant_id, min(ewm_go_live_date) AS go_live
    FROM master_data WHERE record_type = 'PLANT' GROUP BY ALL
), side_by_side AS (
    SELECT plant_id, year, month,
           coalesce(wms.workers, 0) AS wms_workers, coalesce(ewm.workers, 0) AS ewm_workers,
           coalesce(wms.minutes, 0) AS older, coalesce(ewm.minutes, 0) AS newer
    FROM wms FULL JOIN ewm USING (plant_id, year, month)
)
SELECT plant_id, year, month,
       date_diff('month', go_live, make_date(year, month, 1))::INT AS months_since_go_live,
       wms_workers, ewm_workers, older / 60 AS wms_hours, newer / 60 AS ewm_hours,
       if(older + newer > 0, 100 * newer / (older + newer), 0) AS ewm_pct
FROM side_by_side LEFT JOIN plant USING (plant_id)
WHERE plant_id IS NOT NULL
"""
