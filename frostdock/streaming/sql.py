"""DuckDB reference queries for each stream's expected output once all input has arrived."""

from frostdock.plans.loads.sql import DECIDING_POSITION_CHANGES

PALLET_POSITIONS = f"""
SELECT plant_id, customer_id, lot_id, lot_extended_id, license_id, sourcedbms,
       location_id, location_quantity, last_maintenance_datetime, first_seen, deleted
FROM ({DECIDING_POSITION_CHANGES})
"""

HOURLY_THROUGHPUT = """
SELECT plant_id, qualifier_type, date_trunc('hour', quantity_datetime) AS hour_start,
       count(*) AS task_count,
       count(*) FILTER (trim(user_name, ' ') IN ('AUTOLOC', 'System')) AS machine_tasks,
       coalesce(sum(actual_quantity), 0)::BIGINT AS cases
FROM (SELECT DISTINCT * FROM task_history)
WHERE quantity_datetime IS NOT NULL GROUP BY ALL
"""

WORK_SESSIONS = """
WITH scan AS (
    SELECT * REPLACE (trim(user_name, ' ') AS user_name) FROM task_history
    WHERE lock_datetime IS NOT NULL AND trim(user_name, ' ') NOT IN ('AUTOLOC', 'System')
), compared AS (
    SELECT *, lock_datetime - INTERVAL 60 MINUTE > lag(lock_datetime) OVER (
        PARTITION BY plant_id, user_name ORDER BY lock_datetime
    ) AS after_pause
    FROM scan
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY plant_id, user_name ORDER BY lock_datetime
    ) AS number
    FROM compared
)
SELECT plant_id, user_name, min(lock_datetime) AS first_lock, max(lock_datetime) AS last_lock,
       count(*) AS task_count, count(*) FILTER (qualifier_type IN ('BR', 'LU')) AS break_count,
       coalesce(sum(actual_quantity), 0)::BIGINT AS cases
FROM numbered GROUP BY plant_id, user_name, number
"""

TASK_LINE_MATCHES = """
SELECT line.plant_id, line.customer_id, line.task_id, sequence_number, product_id, quantity,
       line.lock_datetime AS line_lock, task.lock_datetime AS task_lock, ticket_id, qualifier_type
FROM task_details line LEFT JOIN task_history task
  ON task.plant_id = line.plant_id AND task.customer_id = line.customer_id
 AND task.task_id = line.task_id
 AND task.lock_datetime BETWEEN line.lock_datetime - INTERVAL 24 HOUR AND line.lock_datetime
WHERE line.lock_datetime IS NOT NULL
"""

IMAGE_ACCEPTANCE_WINDOWS = """
SELECT plant_id, created_date::DATE + days_later::INT AS window_end, count(*) AS analyses,
       count(*) FILTER (analysis_pallet_type = 'WHITE') AS white_pallets,
       count(*) FILTER (case_count_accepted = 1) AS accepted,
       count(*) FILTER (case_count_accepted = 0) AS rejected,
       100 * accepted / nullif(accepted + rejected, 0) AS accepted_pct
FROM (SELECT *, unnest(range(7)) AS days_later FROM image_tasks WHERE created_date IS NOT NULL)
GROUP BY plant_id, window_end
"""
