"""Stock reports in plain DuckDB SQL, using windows over entire keys and recursive CTEs."""

from frostdock.plans.loads.sql import (
    APPLY_LOCATION_CHANGES,
    DECODED_INVENTORY,
    DECODED_MOVES,
    NEWEST_LOT_VERSIONS,
    ORDER_HISTORY,
)

_LOT = "plant_id, customer_id, lot_id, lot_extended_id, sourcedbms"
_RECEIVED_LOT = "plant_id, customer_id, lot_id, lot_extended_id, receipt_id, sourcedbms"
_LOT_IS_WHOLE = """
(plant_id + customer_id + lot_id) IS NOT NULL AND (lot_extended_id || sourcedbms) IS NOT NULL
"""

INVENTORY_LATEST_PER_LOT = f"""
SELECT {_RECEIVED_LOT}, product_id, hold_code, quantity_on_hand, net_weight, version_number,
       received_date, expiration_date, last_maintenance_datetime, dtl__capxrrn
FROM ({NEWEST_LOT_VERSIONS})
"""

INVENTORY_VERSION_HISTORY = f"""
WITH version AS (
    SELECT {_RECEIVED_LOT}, last_maintenance_datetime AS valid_from, quantity_on_hand, hold_code,
           dtl__capxaction IS NOT DISTINCT FROM 'D' AS deleted
    FROM ({DECODED_INVENTORY})
    WHERE {_LOT_IS_WHOLE} AND receipt_id IS NOT NULL AND last_maintenance_datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {_RECEIVED_LOT}, last_maintenance_datetime
        ORDER BY extract_name = 'backup' DESC, dtl__capxrrn DESC
    ) = 1
), change AS (
    FROM version
    WINDOW lot AS (PARTITION BY {_RECEIVED_LOT} ORDER BY valid_from)
    QUALIFY lag(deleted) OVER lot IS DISTINCT FROM deleted
         OR lag(hold_code) OVER lot IS DISTINCT FROM hold_code
         OR lag(quantity_on_hand) OVER lot IS DISTINCT FROM quantity_on_hand
)
SELECT {_RECEIVED_LOT}, valid_from,
       lead(valid_from) OVER (PARTITION BY {_RECEIVED_LOT} ORDER BY valid_from) AS valid_to,
       quantity_on_hand, hold_code, deleted
FROM change
"""

INVENTORY_EXPIRY_AGEING = f"""
WITH monthly AS (
    SELECT plant_id, customer_id, date_trunc('month', expiration_date)::DATE AS expiry_month,
           count(*) AS lots, sum(quantity_on_hand)::BIGINT AS cases,
           coalesce(sum(net_weight), 0) AS net_weight,
           sum(quantity_on_hand * (DATE '2022-10-01' - received_date))
               / sum(quantity_on_hand) FILTER (received_date IS NOT NULL) AS mean_age_days
    FROM ({NEWEST_LOT_VERSIONS}) WHERE quantity_on_hand > 0 GROUP BY ALL
)
SELECT *, 100 * sum(cases) OVER (holder ORDER BY expiry_month NULLS LAST) / sum(cases) OVER holder
           AS cumulative_pct
FROM monthly
WINDOW holder AS (PARTITION BY plant_id, customer_id)
"""

STOCK_AGAINST_LOCATIONS = f"""
WITH stock AS (
    SELECT {_LOT}, count(*) AS entries, sum(quantity_on_hand) AS cases
    FROM ({NEWEST_LOT_VERSIONS}) WHERE {_LOT_IS_WHOLE} GROUP BY ALL
), located AS (
    SELECT {_LOT}, count(*) AS entries, sum(location_quantity) AS cases
    FROM ({APPLY_LOCATION_CHANGES}) GROUP BY ALL
)
SELECT {_LOT}, coalesce(stock.entries, 0) AS receipts, coalesce(located.entries, 0) AS pallets,
       coalesce(stock.cases, 0)::BIGINT AS quantity_on_hand,
       coalesce(located.cases, 0)::BIGINT AS located_quantity,
       quantity_on_hand - located_quantity AS difference,
       CASE WHEN receipts = 0 THEN 'unknown_lot'
            WHEN difference = 0 THEN 'balanced'
            WHEN pallets = 0 THEN 'unlocated'
            ELSE 'differs' END AS verdict
FROM stock FULL JOIN located USING ({_LOT})
"""

SHIPMENTS_BY_PRODUCT = f"""
WITH lot AS (
    FROM ({INVENTORY_LATEST_PER_LOT})
    QUALIFY row_number() OVER (PARTITION BY {_LOT} ORDER BY receipt_id DESC NULLS LAST) = 1
)
SELECT plant_id, customer_id, product_id,
       year(ship_date)::INT AS year, month(ship_date)::INT AS month,
       count(*) AS order_lines, coalesce(sum(quantity), 0)::BIGINT AS cases,
       coalesce(sum(quantity) FILTER (ship_date > expiration_date), 0)::BIGINT AS expired_cases,
       avg(ship_date - received_date) AS mean_storage_days
FROM ({ORDER_HISTORY}) LEFT JOIN lot USING ({_LOT})
WHERE ship_date IS NOT NULL GROUP BY ALL
"""

PALLET_EVENTS = f"""
SELECT DISTINCT plant_id, license_id, last_maintenance_datetime AS arrived_at,
       rrn, location_id, qualifier
FROM ({DECODED_MOVES})
WHERE plant_id IS NOT NULL AND license_id IS NOT NULL AND last_maintenance_datetime IS NOT NULL
"""

PALLET_DWELL_TIMES = f"""
WITH stay AS (
    SELECT *, lead(arrived_at) OVER (
        PARTITION BY plant_id, license_id
        ORDER BY arrived_at, rrn NULLS FIRST, location_id NULLS FIRST, qualifier NULLS FIRST
    ) AS left_at
    FROM ({PALLET_EVENTS})
)
SELECT *, date_diff('minute', arrived_at, left_at) AS dwell_minutes,
       EXISTS (
           FROM master_data place
           WHERE record_type = 'LOCATION' AND place.qualifier = 'BL'
             AND place.plant_id = stay.plant_id AND place.location_id = stay.location_id
       ) AS in_blast_freezer
FROM stay WHERE qualifier IS DISTINCT FROM '09'
"""

DAILY_PALLET_OCCUPANCY = f"""
WITH moment AS (
    SELECT plant_id, license_id, arrived_at,
           count(*) FILTER (qualifier = '09') = 0 AS stays
    FROM ({PALLET_EVENTS}) WHERE arrived_at < DATE '2022-10-01' GROUP BY ALL
), pallet_day AS (
    SELECT plant_id, license_id,
           unnest(range(min(arrived_at)::DATE, DATE '2022-10-01', INTERVAL 1 DAY)) AS midnight
    FROM moment GROUP BY plant_id, license_id
), evening AS (
    SELECT pallet_day.*, stays, lag(stays, 1, false) OVER (
        PARTITION BY pallet_day.plant_id, pallet_day.license_id ORDER BY midnight
    ) AS stayed
    FROM pallet_day ASOF JOIN moment
      ON moment.plant_id = pallet_day.plant_id AND moment.license_id = pallet_day.license_id
     AND midnight + INTERVAL 1 DAY > arrived_at
)
SELECT plant_id, midnight::DATE AS stock_date, count(*) FILTER (stays) AS pallets,
       count(*) FILTER (stays AND NOT stayed) AS arrivals,
       count(*) FILTER (stayed AND NOT stays) AS departures
FROM evening GROUP BY ALL
"""

PALLET_SPLIT_LINEAGE = """
WITH RECURSIVE pallet AS (
    SELECT hlpnt AS plant_id, hllic AS license_id,
           min(hlref) FILTER (hltql = '05' AND hlref <> hllic) AS parent_license
    FROM move_feed WHERE hlpnt IS NOT NULL AND hllic IS NOT NULL GROUP BY ALL
), split AS (
    SELECT plant_id, license_id AS reached, parent_license FROM pallet
    WHERE parent_license IS NOT NULL
), walk AS (
    SELECT plant_id, license_id, license_id AS reached, [license_id] AS visited FROM pallet
    UNION ALL
    SELECT plant_id, license_id, parent_license, list_append(visited, parent_license)
    FROM walk JOIN split USING (plant_id, reached)
    WHERE NOT list_contains(visited, parent_license)
)
SELECT pallet.*, reached AS root_license, (len(visited) - 1)::INT AS depth
FROM pallet
LEFT JOIN (FROM walk ANTI JOIN split USING (plant_id, reached)) USING (plant_id, license_id)
"""

LOT_RECALL_GROUPS = """
WITH RECURSIVE placed AS (
    SELECT DISTINCT hlpnt AS plant_id, [hlcus, hllot] AS lot,
           CASE WHEN trim(hlpid, ' ') <> '' THEN hlpid END AS board
    FROM move_feed WHERE (hlpnt + hlcus + hllot) IS NOT NULL
), link AS (
    SELECT DISTINCT plant_id, own.lot, other.lot AS neighbour
    FROM placed own JOIN placed other USING (plant_id, board)
), reach(plant_id, lot, origin) AS (
    SELECT plant_id, lot, lot FROM placed
    UNION
    SELECT plant_id, neighbour, origin FROM reach JOIN link USING (plant_id, lot)
    WHERE origin < neighbour
), grouped AS (
    SELECT plant_id, lot, min(origin) AS smallest FROM reach GROUP BY ALL
)
SELECT plant_id, lot[1] AS customer_id, lot[2] AS lot_id,
       smallest[1] AS group_customer_id, smallest[2] AS group_lot_id,
       count(*) OVER (PARTITION BY plant_id, smallest) AS group_size
FROM grouped
"""

LOCATION_TRAFFIC_RANK = """
WITH RECURSIVE route AS (
    SELECT plant_id, from_location, to_location, count(*) AS moves FROM task_history
    WHERE plant_id IS NOT NULL AND from_location <> to_location GROUP BY ALL
), place AS (
    SELECT plant_id, location_id,
           coalesce(sum(moves) FILTER (location_id = to_location), 0)::BIGINT AS moves_in,
           coalesce(sum(moves) FILTER (location_id = from_location), 0)::BIGINT AS moves_out,
           count(*) OVER (PARTITION BY plant_id) AS n
    FROM (SELECT *, unnest([from_location, to_location]) AS location_id FROM route)
    GROUP BY plant_id, location_id
), transition AS MATERIALIZED (
    SELECT origin.plant_id, origin.location_id, goal.location_id AS destination, origin.n,
           if(origin.moves_out = 0, 1 / origin.n, coalesce(moves, 0) / origin.moves_out) AS chance
    FROM place origin JOIN place goal ON goal.plant_id = origin.plant_id
    LEFT JOIN route ON route.plant_id = origin.plant_id
     AND from_location = origin.location_id AND to_location = goal.location_id
), ranked(step, plant_id, location_id, score) AS (
    SELECT 0, plant_id, location_id, 1 / n FROM place
    UNION ALL
    SELECT step + 1, plant_id, destination, 0.15 / n + 0.85 * sum(score * chance)
    FROM ranked JOIN transition USING (plant_id, location_id)
    WHERE step < 20 GROUP BY step, plant_id, destination, n
)
SELECT plant_id, location_id, moves_in, moves_out, score
FROM place JOIN ranked USING (plant_id, location_id) WHERE step = 20
"""

PRODUCTS_PICKED_TOGETHER = """
WITH item AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, product_id) AS tasks,
           count(DISTINCT (plant_id, task_id)) OVER (PARTITION BY customer_id) AS baskets
    FROM (
        SELECT DISTINCT plant_id, customer_id, task_id, product_id FROM task_details
        WHERE qualifier_id IN ('BP', 'PL')
          AND (plant_id + customer_id + task_id) IS NOT NULL AND product_id IS NOT NULL
    )
)
SELECT customer_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.tasks AS tasks_a, b.tasks AS tasks_b, count(*) * a.baskets / (a.tasks * b.tasks) AS lift
FROM item a JOIN item b USING (plant_id, customer_id, task_id)
WHERE a.product_id < b.product_id
GROUP BY customer_id, a.product_id, b.product_id, a.tasks, b.tasks, a.baskets
"""
