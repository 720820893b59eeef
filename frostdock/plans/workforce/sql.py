"""DuckDB SQL equivalents of the workforce reports."""

from frostdock.plans.loads.sql import LOCATION_HISTORY
from frostdock.plans.wms.sql import CASE_PICK_TASKS, COSTED_TASKS, WORKED_TASKS

PLANT_DAILY_ACTIVITY = f"""
WITH counted AS (
    SELECT task.*, date_diff('minute', lock_datetime, quantity_datetime) AS minutes
    FROM task_history task
    LEFT JOIN (FROM master_data WHERE record_type = 'LOCATION') place
      ON place.plant_id = task.plant_id AND place.location_id IN (from_location, to_location)
    WHERE lock_datetime BETWEEN DATE '2021-10-01' AND DATE '2022-09-30'
      AND task.plant_id IN (130, 145) AND task.customer_id <> 0
), in_sets AS (
    SELECT 'picks' AS kind, * FROM counted
    WHERE qualifier_type IN ('BK', 'PL', 'LP') AND minutes BETWEEN 0 AND 1440
    UNION ALL
    SELECT 'automated', * FROM counted WHERE contains(user_name, 'AUTOLOC')
), totals AS (
    SELECT kind, plant_id, customer_id, user_name, from_location, to_location,
           count(license) AS pallet_count, qualifier_type,
           sum(actual_quantity)::BIGINT AS actual_quantity, lock_datetime::DATE AS task_date,
           sum(minutes) / 60 AS total_hours_cust
    FROM in_sets GROUP BY ALL
    UNION ALL
    SELECT 'put-aways', plant_id, customer_id, last_maintenance_program, 'Blank', location_id,
           count(DISTINCT license_id), 'PW',
           sum(location_quantity)::BIGINT, last_maintenance_datetime::DATE, NULL
    FROM ({LOCATION_HISTORY})
    WHERE last_maintenance_datetime BETWEEN DATE '2021-10-01' AND DATE '2022-09-30'
      AND plant_id = 145 AND qualifier = '01'
    GROUP BY ALL
)
SELECT DISTINCT * EXCLUDE (kind) REPLACE (trim(user_name, ' ') AS user_name) FROM totals
"""

TASK_EXCLUSION_REPORT = """
SELECT plant_id, year(lock_datetime)::INT AS year, month(lock_datetime)::INT AS month,
       CASE WHEN lasted IS NULL THEN 'missing_time'
            WHEN lasted < 0 THEN 'negative'
            WHEN lasted > 1440 THEN 'too_long'
            WHEN user_name IS NULL THEN 'no_login'
            WHEN trim(user_name, ' ') IN ('AUTOLOC', 'System') THEN 'machine'
            WHEN customer_id IS NULL OR customer_id = 0 THEN 'not_billable'
            WHEN qualifier_type IS NULL OR qualifier_type IN ('RO', 'PA', 'RA') THEN 'excluded_code'
            ELSE 'counted' END AS reason,
       count(*) AS task_count, sum(lasted)::BIGINT AS minutes
FROM (SELECT *, date_diff('minute', lock_datetime, quantity_datetime) AS lasted FROM task_history)
GROUP BY ALL
"""

WORKED_TIME_WITHOUT_OVERLAP = f"""
WITH span AS (
    SELECT plant_id, user_name, lock_datetime::DATE AS work_date,
           epoch_us(lock_datetime) AS began, epoch_us(quantity_datetime) AS ended,
           count(*) AS copies
    FROM ({WORKED_TASKS}) WHERE quantity_datetime > lock_datetime GROUP BY ALL
), compared AS (
    SELECT *, began > max(ended) OVER (
        PARTITION BY plant_id, user_name, work_date ORDER BY began, ended
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM span
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY plant_id, user_name, work_date ORDER BY began, ended
    ) AS number
    FROM compared
), stretch AS (
    SELECT plant_id, user_name, work_date, number,
           sum(copies * (ended - began)) AS booked, max(ended) - min(began) AS covered
    FROM numbered GROUP BY ALL
)
SELECT plant_id, user_name, work_date, count(*) AS stretches, sum(booked) / 1e6 AS booked_seconds,
       sum(covered) / 1e6 AS covered_seconds, sum(booked - covered) / 1e6 AS overlap_seconds
FROM stretch GROUP BY ALL
"""

PICKER_PRODUCTIVITY_RANK = f"""
WITH picker AS (
    SELECT plant_id, user_name, year, month,
           coalesce(sum(actual_quantity), 0)::BIGINT AS cases, sum(task.minutes)::BIGINT AS minutes
    FROM ({CASE_PICK_TASKS}) task GROUP BY ALL HAVING sum(task.minutes) > 0
)
SELECT *, 60 * cases / minutes AS cases_per_hour,
       60 * sum(cases) OVER plant / sum(minutes) OVER plant AS plant_cases_per_hour,
       rank() OVER (plant ORDER BY 60 * cases / minutes DESC)::INT AS productivity_rank
FROM picker
WINDOW plant AS (PARTITION BY plant_id, year, month)
"""

TASK_DURATION_QUANTILES = f"""
WITH sorted AS (
    SELECT plant_id, qualifier_type, count(*) AS task_count, list_sort(list(minutes)) AS durations
    FROM ({WORKED_TASKS}) GROUP BY ALL
)
SELECT plant_id, qualifier_type, task_count,
       durations[(task_count * 50 + 99) // 100] AS p50_minutes,
       durations[(task_count * 90 + 99) // 100] AS p90_minutes,
       durations[(task_count * 99 + 99) // 100] AS p99_minutes
FROM sorted
"""

LABOUR_STANDARDS_FIT = f"""
WITH moments AS (
    SELECT plant_id, qualifier_type, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y,
           n * sum(x * x) - sum_x * sum_x AS spread_x,
           n * sum(y * y) - sum_y * sum_y AS spread_y,
           n * sum(x * y) - sum_x * sum_y AS spread_xy
    FROM (SELECT *, actual_quantity::HUGEINT AS x, minutes::HUGEINT AS y FROM ({COSTED_TASKS}))
    WHERE x > 0 GROUP BY plant_id, qualifier_type
), fitted AS (
    SELECT *, spread_xy / nullif(spread_x, 0) AS slope FROM moments
)
SELECT plant_id, qualifier_type, n AS task_count,
       (sum_y - slope * sum_x) / n AS fixed_minutes, slope AS minutes_per_case,
       slope * spread_xy / nullif(spread_y, 0) AS r_squared
FROM fitted
"""
