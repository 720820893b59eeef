"""WMS hours queries in plain DuckDB SQL, using the OR joins and NOT IN that the Spark plans avoid."""

WORKED_TASKS = """
SELECT * REPLACE (trim(user_name, ' ') AS user_name),
       year(lock_datetime)::INT AS year,
       month(lock_datetime)::INT AS month,
       date_diff('minute', lock_datetime, quantity_datetime) AS minutes
FROM task_history
WHERE date_diff('minute', lock_datetime, quantity_datetime) BETWEEN 0 AND 1440
  AND trim(user_name, ' ') NOT IN ('AUTOLOC', 'System')
"""

COSTED_TASKS = f"""
SELECT * FROM ({WORKED_TASKS})
WHERE customer_id <> 0 AND qualifier_type NOT IN ('RO', 'PA', 'RA')
"""

CASE_PICK_TASKS = f"""
SELECT * FROM ({COSTED_TASKS})
WHERE qualifier_type IN ('BP', 'PL', 'LP', 'BA', 'OP', 'PT', 'RP')
"""

STACKABLE_LINES = """
SELECT line.*,
       year(lock_datetime)::INT AS year,
       month(lock_datetime)::INT AS month,
       (cube_size, sequence_number, inbound_license, rrn, product_id, lock_datetime) AS identity,
       EXISTS (
           FROM master_data product
           WHERE record_type = 'PRODUCT' AND product.customer_id = line.customer_id
             AND product.product_id = line.product_id AND pallet_factor = line.quantity
       ) AS full_pallet
FROM task_details line
WHERE date_diff('minute', lock_datetime, quantity_datetime) BETWEEN 0 AND 1440
  AND trim(user_id, ' ') NOT IN ('AUTOLOC', 'System')
  AND customer_id IN (
      SELECT customer_id FROM master_data
      WHERE record_type = 'CUSTOMER' AND trim(guideline, ' ') = 'RF051D'
  )
"""

WMS_GROSS_HOURS = f"""
SELECT plant_id, user_name, year, month, sum(minutes) / 60 AS total_hours_emp
FROM ({COSTED_TASKS})
GROUP BY ALL
"""

WMS_BREAK_DEDUCTIONS = f"""
WITH worked AS (
    SELECT * EXCLUDE (from_location, to_location, actual_quantity) FROM ({WORKED_TASKS})
), pick AS (
    SELECT DISTINCT * FROM worked WHERE qualifier_type IN ('BP', 'RO', 'PL')
), pause AS (
    SELECT DISTINCT * EXCLUDE (ticket_id, license, quantity_time)
    FROM worked WHERE qualifier_type IN ('BR', 'LU')
)
SELECT plant_id, user_name, year, month, pick.task_id, pick.customer_id,
       pause.task_id AS break_task_id, pause.lock_datetime AS break_start,
       pause.minutes AS break_minutes
FROM pick JOIN pause USING (plant_id, user_name, year, month)
WHERE least(pause.lock_datetime, pause.quantity_datetime) >= pick.lock_datetime
  AND greatest(pause.lock_datetime, pause.quantity_datetime) <= pick.quantity_datetime
"""

WMS_NET_MINUTES = f"""
WITH booked AS (
    SELECT plant_id, user_name, year, month, sum(minutes) AS gross
    FROM ({COSTED_TASKS}) GROUP BY ALL
), deducted AS (
    SELECT plant_id, user_name, year, month, sum(break_minutes) AS paused
    FROM ({WMS_BREAK_DEDUCTIONS}) GROUP BY ALL
)
SELECT booked.*, gross - coalesce(paused, 0) AS net
FROM booked LEFT JOIN deducted USING (plant_id, user_name, year, month)
"""

WMS_NET_HOURS = f"""
SELECT plant_id, user_name, year, month,
       gross / 60 AS gross_hours, (gross - net) / 60 AS break_hours, net / 60 AS total_hours_emp
FROM ({WMS_NET_MINUTES})
"""

WMS_DOUBLE_STACK = f"""
WITH stackable AS ({STACKABLE_LINES}), pair AS (
    SELECT plant_id, customer_id, task_id, user_id, lock_date, year, month
    FROM stackable WHERE qualifier_id = 'BP'
    GROUP BY ALL HAVING count(DISTINCT identity) = 2
)
SELECT DISTINCT year, month, task_id
FROM pair
SEMI JOIN (FROM stackable WHERE full_pallet) USING (plant_id, customer_id, task_id, year)
SEMI JOIN (
    SELECT *, month(lock_datetime)::INT AS month FROM task_history WHERE qualifier_type = 'BP'
) USING (plant_id, customer_id, task_id, month)
"""

SINGLE_PICK_DEDUCTIONS = f"""
WITH stacked AS ({WMS_DOUBLE_STACK})
SELECT * FROM ({WMS_BREAK_DEDUCTIONS}) d
WHERE task_id NOT IN (SELECT task_id FROM stacked s WHERE s.year = d.year AND s.month = d.month)
"""

WMS_CASE_PICK_MINUTES = f"""
WITH stacked AS ({WMS_DOUBLE_STACK}), booked AS (
    SELECT plant_id, user_name, year, month, sum(minutes) AS gross
    FROM ({CASE_PICK_TASKS}) t
    WHERE task_id NOT IN (SELECT task_id FROM stacked s WHERE s.year = t.year AND s.month = t.month)
    GROUP BY ALL
), deducted AS (
    SELECT plant_id, user_name, year, month, sum(break_minutes) AS paused
    FROM ({SINGLE_PICK_DEDUCTIONS}) GROUP BY ALL
)
SELECT booked.*, gross - coalesce(paused, 0) AS case_pick
FROM booked LEFT JOIN deducted USING (plant_id, user_name, year, month)
"""

WMS_CASE_PICK_HOURS = f"""
SELECT plant_id, user_name, year, month,
       gross / 60 AS gross_hours, case_pick / 60 AS case_pick_hours_user
FROM ({WMS_CASE_PICK_MINUTES})
"""

WMS_BLAST_FREEZE_MINUTES = f"""
WITH billable AS (FROM ({WORKED_TASKS}) WHERE customer_id <> 0), counted AS (
    SELECT 'freezer' AS kind, task.*
    FROM billable task JOIN master_data place
      ON place.plant_id = task.plant_id AND place.location_id IN (from_location, to_location)
    WHERE record_type = 'LOCATION' AND qualifier = 'BL'
    UNION ALL
    SELECT 'code', * FROM billable WHERE qualifier_type = 'SP'
), subtotals AS (
    SELECT plant_id, user_name, year, month, kind, sum(minutes) AS subtotal
    FROM counted GROUP BY ALL
)
SELECT plant_id, user_name, year, month, sum(DISTINCT subtotal) AS blast_freeze
FROM subtotals GROUP BY ALL
"""

WMS_BLAST_FREEZE_HOURS = f"""
SELECT plant_id, user_name, year, month, blast_freeze / 60 AS blast_freeze_hours_user
FROM ({WMS_BLAST_FREEZE_MINUTES})
"""

# Expects a relation "split" with minutes per worker and month: net, picking, freezing and handling.
SHARES_OF_SPLIT = """
SELECT plant_id, user_name, year, month,
       picking / 60 AS case_pick_hours_user,
       freezing / 60 AS blast_freeze_hours_user,
       handling / 60 AS handling_hours_user,
       net / 60 AS total_hours_emp,
       if(net > 0, 100 * picking / net, 0) AS case_pick_user_hours_pct,
       if(net > 0, 100 * freezing / net, 0) AS blast_freeze_user_hours_pct,
       if(net > 0, 100 * handling / net, 0) AS handling_user_hours_pct
FROM split
"""

WMS_ACTIVITY_SHARES = f"""
WITH split AS (
    SELECT plant_id, user_name, year, month, net,
           coalesce(case_pick, 0) AS picking,
           coalesce(blast_freeze, 0) AS freezing,
           net - picking - freezing AS handling
    FROM ({WMS_NET_MINUTES})
    LEFT JOIN ({WMS_CASE_PICK_MINUTES}) USING (plant_id, user_name, year, month)
    LEFT JOIN ({WMS_BLAST_FREEZE_MINUTES}) USING (plant_id, user_name, year, month)
)
{SHARES_OF_SPLIT}
"""

WMS_HANDLING_HOURS = f"""
SELECT plant_id, user_name, year, month, handling_hours_user FROM ({WMS_ACTIVITY_SHARES})
"""

CUSTOMER_NET_MINUTES = f"""
WITH booked AS (
    SELECT task.plant_id, task.customer_id, user_name, year, month, sum(minutes) AS gross
    FROM ({COSTED_TASKS}) task JOIN master_data place
      ON place.plant_id = task.plant_id AND place.location_id IN (from_location, to_location)
    WHERE record_type = 'LOCATION' AND qualifier <> 'BL'
    GROUP BY ALL
), deducted AS (
    SELECT plant_id, customer_id, user_name, year, month, sum(break_minutes) AS paused
    FROM ({WMS_BREAK_DEDUCTIONS}) GROUP BY ALL
)
SELECT booked.*, gross - coalesce(paused, 0) AS net
FROM booked LEFT JOIN deducted USING (plant_id, customer_id, user_name, year, month)
"""

CUSTOMER_NET_HOURS = f"""
SELECT plant_id, customer_id, user_name, year, month,
       gross / 60 AS gross_hours, net / 60 AS total_hours_cust
FROM ({CUSTOMER_NET_MINUTES})
"""

CUSTOMER_DOUBLE_STACK = f"""
WITH pair AS (
    SELECT plant_id, customer_id, task_id, user_id, trim(user_id, ' ') AS user_name,
           lock_date, year, month
    FROM ({STACKABLE_LINES}) WHERE qualifier_id = 'BP' AND full_pallet
    GROUP BY ALL HAVING count(DISTINCT identity) = 2
), header AS (
    SELECT plant_id, customer_id, task_id, trim(user_name, ' ') AS user_name,
           year(lock_datetime)::INT AS year, month(lock_datetime)::INT AS month
    FROM task_history
)
SELECT DISTINCT plant_id, customer_id, user_name, year, month, task_id
FROM pair SEMI JOIN header USING (plant_id, customer_id, task_id, user_name, year, month)
"""

CUSTOMER_CASE_PICK_MINUTES = f"""
WITH stacked AS ({CUSTOMER_DOUBLE_STACK}), booked AS (
    SELECT plant_id, customer_id, user_name, year, month, sum(minutes) AS gross
    FROM ({CASE_PICK_TASKS}) t
    WHERE NOT EXISTS (
        FROM stacked s
        WHERE s.customer_id = t.customer_id AND s.user_name = t.user_name
          AND s.year = t.year AND s.month = t.month
          AND (s.plant_id = t.plant_id) IS NOT FALSE AND (s.task_id = t.task_id) IS NOT FALSE
    )
    GROUP BY ALL
), deducted AS (
    SELECT plant_id, customer_id, user_name, year, month, sum(break_minutes) AS paused
    FROM ({SINGLE_PICK_DEDUCTIONS}) GROUP BY ALL
)
SELECT booked.*, gross - coalesce(paused, 0) AS case_pick
FROM booked LEFT JOIN deducted USING (plant_id, customer_id, user_name, year, month)
"""

CUSTOMER_CASE_PICK_HOURS = f"""
SELECT plant_id, customer_id, user_name, year, month,
       gross / 60 AS gross_hours, case_pick / 60 AS case_pick_hours_cust
FROM ({CUSTOMER_CASE_PICK_MINUTES})
"""

CUSTOMER_HANDLING_MINUTES = f"""
SELECT plant_id, customer_id, user_name, year, month, net - coalesce(case_pick, 0) AS handling
FROM ({CUSTOMER_NET_MINUTES})
LEFT JOIN ({CUSTOMER_CASE_PICK_MINUTES}) USING (plant_id, customer_id, user_name, year, month)
"""

CUSTOMER_HANDLING_HOURS = f"""
SELECT * EXCLUDE (handling), handling / 60 AS handling_hours_cust FROM ({CUSTOMER_HANDLING_MINUTES})
"""

MASTER_DATA_AUDIT = """
WITH entry AS (
    SELECT record_type, plant_id, location_id, qualifier AS value
    FROM master_data WHERE record_type = 'LOCATION'
    UNION ALL BY NAME
    SELECT record_type, customer_id, trim(guideline, ' ') AS value
    FROM master_data WHERE record_type = 'CUSTOMER'
    UNION ALL BY NAME
    SELECT record_type, customer_id, product_id, pallet_factor::VARCHAR AS value
    FROM master_data WHERE record_type = 'PRODUCT'
), mention AS (
    SELECT *, true AS listed FROM entry
    UNION ALL BY NAME
    SELECT 'LOCATION' AS record_type, plant_id,
           unnest(list_distinct([from_location, to_location])) AS location_id
    FROM task_history
    UNION ALL BY NAME
    SELECT 'CUSTOMER' AS record_type, customer_id FROM task_history WHERE customer_id <> 0
    UNION ALL BY NAME
    SELECT 'PRODUCT' AS record_type, customer_id, product_id FROM task_details
)
SELECT record_type, plant_id, location_id, customer_id, product_id,
       CASE WHEN count(listed) = 0 THEN 'missing'
            WHEN count(DISTINCT [value]) FILTER (listed) > 1 THEN 'conflicting'
            WHEN count(listed) > 1 THEN 'repeated'
            WHEN count(value) = 0 THEN 'no_value' END AS problem,
       count(listed) AS master_rows, count(*) - count(listed) AS using_rows
FROM mention
WHERE CASE record_type WHEN 'LOCATION' THEN plant_id || location_id
                       WHEN 'PRODUCT' THEN customer_id || product_id
                       ELSE customer_id::VARCHAR END IS NOT NULL
GROUP BY record_type, plant_id, location_id, customer_id, product_id
HAVING problem IS NOT NULL
"""
