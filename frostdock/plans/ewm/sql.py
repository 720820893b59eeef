"""EWM hours queries in plain DuckDB SQL, expanding every combination of task details."""

from frostdock.plans.wms.sql import SHARES_OF_SPLIT

EWM_TASKS = """
SELECT header.*, plant.plant_id, code.detail_code, code.master_code_sysid,
       login_user_name AS user_name,
       trim(login_user_name, ' ') NOT IN ('AUTOLOC', 'System') AS by_person,
       year(task_lock_timestamp)::INT AS year,
       month(task_lock_timestamp)::INT AS month,
       CASE WHEN plant.plant_id IS NULL THEN 'none'
            WHEN task_lock_timestamp::DATE < plant.ewm_go_live_date THEN 'before'
            WHEN task_lock_timestamp::DATE = plant.ewm_go_live_date THEN 'on'
            WHEN task_lock_timestamp::DATE > plant.ewm_go_live_date THEN 'after'
            ELSE 'none' END AS phase,
       date_diff('minute', task_lock_timestamp, task_completion_timestamp) AS minutes
FROM ewm_task_header header
LEFT JOIN master_data plant ON plant.record_type = 'PLANT' AND plant.sysid = warehouse_sysid
LEFT JOIN master_data code ON code.record_type = 'CODE' AND code.sysid = task_type_sysid
"""

EWM_RESOLVED_TASKS = f"""
SELECT task_number_sysid, task_number, task.plant_id, user_name, year, month,
       task.detail_code, task.master_code_sysid,
       status.detail_code AS status_code, place.location_id AS to_location, phase, minutes
FROM ({EWM_TASKS}) task
LEFT JOIN master_data status ON status.record_type = 'CODE' AND status.sysid = task_status_sysid
LEFT JOIN master_data place ON place.record_type = 'LOCATION' AND place.sysid = to_location_sysid
"""

EWM_LINES = f"""
WITH task AS (
    SELECT * EXCLUDE (minutes),
           CASE WHEN detail_code = 'PW' THEN 'PUTAWAY'
                WHEN detail_code IN ('BL', 'SP', 'BR', 'LU') THEN 'MISC'
                ELSE 'PICK' END AS line_type
    FROM ({EWM_TASKS}) WHERE by_person
), combined AS (
    SELECT task.*,
           coalesce(if(line_type <> 'MISC', detail.scanned_timestamp, NULL), task_lock_timestamp)
               AS start_time,
           coalesce(
               if(line_type <> 'MISC', detail.completion_timestamp, NULL), task_completion_timestamp
           ) AS end_time,
           date_diff('minute', start_time, end_time) AS minutes,
           refill.pick_task_detail_sysid = detail.detail_sysid AS linked,
           detail.customer_sysid, refill.pick_task_detail_sysid AS pick_served
    FROM task
    LEFT JOIN ewm_task_details detail
      ON detail.task_number_sysid = task.task_number_sysid
     AND detail.warehouse_sysid = task.warehouse_sysid AND detail.detail_type = task.line_type
    LEFT JOIN (FROM ewm_task_details WHERE detail_type = 'RP') refill
      ON refill.task_number_sysid = task.task_number_sysid
     AND refill.warehouse_sysid = task.warehouse_sysid AND refill.detail_type = task.detail_code
)
SELECT * FROM combined WHERE minutes BETWEEN 0 AND 1440
"""

EWM_TASK_INTERVALS = f"""
SELECT task_number_sysid, start_time, end_time, task_number, plant_id, user_name, year, month,
       detail_code, master_code_sysid, sum(line.minutes)::BIGINT AS minutes,
       sum(
           line.minutes
           * if(linked, (SELECT count(*) FROM ewm_task_details WHERE detail_type = 'PICK'), 1)
       )::BIGINT AS inflated_minutes
FROM ({EWM_LINES}) line
WHERE phase = 'after' AND (
    detail_code = 'RP'
    OR master_code_sysid = 198 AND detail_code IN ('BP', 'BK', 'PL', 'PW', 'BL', 'SP')
)
GROUP BY ALL
"""

EWM_BREAKS = f"""
SELECT task_number_sysid, task_number, plant_id, user_name, year, month, detail_code,
       start_time, end_time, minutes, sum(minutes)::BIGINT AS weighted_minutes
FROM ({EWM_LINES})
WHERE phase = 'after' AND detail_code IN ('BR', 'LU')
GROUP BY ALL
"""

EWM_BREAK_DEDUCTIONS = f"""
SELECT plant_id, user_name, year, month, pick.task_number, pause.task_number AS break_number,
       pause.minutes, pause.weighted_minutes
FROM ({EWM_TASK_INTERVALS}) pick JOIN ({EWM_BREAKS}) pause USING (plant_id, user_name, year, month)
WHERE pick.detail_code IN ('BP', 'PL')
  AND least(pause.start_time, pause.end_time) >= pick.start_time
  AND greatest(pause.start_time, pause.end_time) <= pick.end_time
"""

EWM_NET_MINUTES = f"""
WITH booked AS (
    SELECT plant_id, user_name, year, month, sum(minutes) AS gross
    FROM ({EWM_TASK_INTERVALS}) GROUP BY ALL
), deducted AS (
    SELECT plant_id, user_name, year, month, sum(weighted_minutes) AS paused
    FROM ({EWM_BREAK_DEDUCTIONS}) GROUP BY ALL
)
SELECT booked.*, gross - coalesce(paused, 0) AS net
FROM booked LEFT JOIN deducted USING (plant_id, user_name, year, month)
"""

EWM_NET_HOURS = f"""
SELECT plant_id, user_name, year, month,
       gross / 60 AS gross_hours, (gross - net) / 60 AS break_hours, net / 60 AS total_hours_emp
FROM ({EWM_NET_MINUTES})
"""

EWM_DOUBLE_STACK = f"""
SELECT DISTINCT year, month, task_number
FROM ({EWM_TASKS}) task
JOIN ewm_task_details pick USING (task_number_sysid, warehouse_sysid)
JOIN master_data product ON product.record_type = 'EWM_PRODUCT'
 AND product.plant_id = task.plant_id AND product.pallet_factor = picked_quantity
LEFT JOIN master_data owner ON owner.record_type = 'CUSTOMER' AND owner.sysid = customer_sysid
WHERE task.detail_code = 'BP' AND task.master_code_sysid = 198 AND phase <> 'none'
  AND minutes BETWEEN 0 AND 1440 AND userid IS NOT NULL AND detail_type = 'PICK'
GROUP BY task.plant_id, owner.customer_id, user_name, task_number, task_lock_timestamp, year, month
HAVING count(DISTINCT (task_number_sysid, product.sysid)) = 2
"""

EWM_CASE_PICK_MINUTES = f"""
WITH stacked AS ({EWM_DOUBLE_STACK}), booked AS (
    SELECT plant_id, user_name, year, month,
           sum(minutes) FILTER (detail_code <> 'BK') AS gross,
           sum(minutes) FILTER (detail_code = 'BK') AS bulk
    FROM ({EWM_LINES}) t
    WHERE (
        detail_code = 'RP' AND phase <> 'none'
        OR phase = 'after' AND master_code_sysid = 198 AND detail_code IN ('BP', 'PL', 'BK')
        OR phase = 'after' AND master_code_sysid = 155 AND detail_code = 'OP'
    ) AND task_number NOT IN (
        SELECT task_number FROM stacked s WHERE s.year = t.year AND s.month = t.month
    )
    GROUP BY ALL
), deducted AS (
    SELECT plant_id, user_name, year, month, sum(minutes) AS paused
    FROM ({EWM_BREAK_DEDUCTIONS}) d
    WHERE task_number NOT IN (
        SELECT task_number FROM stacked s WHERE s.year = d.year AND s.month = d.month
    ) AND break_number NOT IN (
        SELECT task_number FROM stacked s WHERE s.year = d.year AND s.month = d.month
    )
    GROUP BY ALL
)
SELECT booked.*, gross - coalesce(paused, 0) AS case_pick
FROM booked LEFT JOIN deducted USING (plant_id, user_name, year, month)
"""

EWM_CASE_PICK_HOURS = f"""
SELECT plant_id, user_name, year, month,
       gross / 60 AS gross_hours, case_pick / 60 AS case_pick_hours_user
FROM ({EWM_CASE_PICK_MINUTES}) WHERE gross IS NOT NULL
"""

EWM_CASE_PICK_RULE_CHANGE = f"""
SELECT plant_id, user_name, year, month,
       (coalesce(case_pick, 0) + coalesce(bulk, 0)) / 60 AS earlier_hours,
       coalesce(case_pick, 0) / 60 AS current_hours,
       coalesce(bulk, 0) / 60 AS difference_hours
FROM ({EWM_CASE_PICK_MINUTES})
"""

EWM_BLAST_FREEZE_HOURS = f"""
SELECT DISTINCT plant_id, user_name, year, month,
       sum(line.minutes)::BIGINT AS minutes, sum(line.minutes) / 60 AS blast_freeze_hours_user
FROM ({EWM_LINES}) line
WHERE phase IN ('on', 'after')
  AND (detail_code = 'SP' OR detail_code = 'BL' AND master_code_sysid = 198)
GROUP BY plant_id, user_name, year, month, detail_code
"""

EWM_ACTIVITY_SHARES = f"""
WITH split AS (
    SELECT plant_id, user_name, year, month, net,
           coalesce(case_pick, 0) AS picking,
           sum(coalesce(minutes, 0)) AS freezing,
           sum(net - coalesce(case_pick, 0) - coalesce(minutes, 0)) AS handling
    FROM ({EWM_NET_MINUTES})
    LEFT JOIN ({EWM_CASE_PICK_MINUTES}) USING (plant_id, user_name, year, month)
    LEFT JOIN ({EWM_BLAST_FREEZE_HOURS}) USING (plant_id, user_name, year, month)
    GROUP BY ALL
)
{SHARES_OF_SPLIT}
"""

EWM_HANDLING_HOURS = f"""
SELECT plant_id, user_name, year, month, handling_hours_user FROM ({EWM_ACTIVITY_SHARES})
"""

EWM_REPLENISHMENT_WEIGHTS = f"""
SELECT task_number_sysid, plant_id, user_name, year, month,
       sum(line.minutes)::BIGINT AS minutes,
       count(*) FILTER (linked) AS linked_lines,
       sum(
           line.minutes
           * if(linked, (SELECT count(*) FROM ewm_task_details WHERE detail_type = 'PICK'), 1)
       )::BIGINT AS weighted_minutes
FROM ({EWM_LINES}) line
WHERE detail_code = 'RP' AND phase = 'after'
GROUP BY ALL
"""

_INFLATED_LINES = f"""
SELECT * REPLACE (
    minutes * if(linked, (
        SELECT count(*) FROM ewm_task_details JOIN ewm_task_header header USING (task_number_sysid)
        WHERE detail_type = 'PICK'
          AND header.task_lock_timestamp < make_date(line.year, line.month, 1) + INTERVAL 1 MONTH
    ), 1) AS minutes
)
FROM ({EWM_LINES}) line
"""

# The activity shares query, with every EWM_LINES subquery replaced by _INFLATED_LINES.
EWM_PUBLISHED_SHARES = EWM_ACTIVITY_SHARES.replace(EWM_LINES, _INFLATED_LINES)
