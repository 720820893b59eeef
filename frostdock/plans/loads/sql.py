"""DuckDB reference SQL for the results of the load and repair jobs."""

from frostdock.sources.feeds import (
    INVENTORY_FEED,
    LOCATE_FEED,
    MOVE_FEED,
    ORDER_FEED,
    Feed,
)

_NO_STAMPS = """
NULL::TIMESTAMP AS cdw_ins_dt, NULL::VARCHAR AS cdw_ins_usr,
NULL::TIMESTAMP AS cdw_upd_dt, NULL::VARCHAR AS cdw_upd_usr
"""
_NO_CAPTURE_STAMPS = """
NULL::TIMESTAMP AS cdc_ins_dt, NULL::VARCHAR AS cdc_ins_usr,
NULL::TIMESTAMP AS cdc_upd_dt, NULL::VARCHAR AS cdc_upd_usr
"""


def _parse_timestamp_sql(digits: str) -> str:
    """Build SQL that parses a 14-digit timestamp, yielding NULL if it does not round-trip."""
    parsed = f"try_strptime({digits}, '%Y%m%d%H%M%S')"
    return f"CASE WHEN strftime({parsed}, '%Y%m%d%H%M%S') = {digits} THEN {parsed} END"


def _pad_six_digits_sql(column: str) -> str:
    return f"lpad({column}::VARCHAR, 6, '0')"


def _decode_feed_sql(feed: Feed) -> str:
    """Build SQL that renames a feed's archive columns to fact names and parses dates as strings."""
    renames = ", ".join(
        f"{name} AS {fact_name}" for name, (fact_name, _) in feed.fields.items()
    )
    date_sql = _pad_six_digits_sql(feed.maintenance_date)
    time_sql = _pad_six_digits_sql("last_maintenance_time")
    timestamp_digits = f"'20' || {date_sql} || {time_sql}"
    derived_columns = [
        f"{_parse_timestamp_sql(timestamp_digits)} AS last_maintenance_datetime",
        "'WMS' AS source_system",
    ]
    for name, (century, packed_date) in feed.packed_dates.items():
        midnight = _parse_timestamp_sql(
            f"{century} || {_pad_six_digits_sql(packed_date)} || '000000'"
        )
        derived_columns.append(
            f"if({century} BETWEEN 10 AND 99, {midnight}, NULL)::DATE AS {name}"
        )
    if not feed.captured:
        derived_columns.append(_NO_CAPTURE_STAMPS)
    return f"SELECT *, {', '.join(derived_columns)} FROM (SELECT * RENAME ({renames}) FROM {feed.name})"


def _accepted_rows_cte(feed: Feed, source_sql: str) -> str:
    """Build the "offered" and "accepted" CTEs. Each recursive step accepts or rejects one file."""
    key_columns = ", ".join(feed.key)
    return f"""
    WITH RECURSIVE offered AS MATERIALIZED (
        SELECT row_number() OVER () AS id, dense_rank() OVER (ORDER BY dl_file_name) AS file, *
        FROM ({source_sql})
    ), clash AS (
        SELECT repeated.file, list(DISTINCT offered.file) AS sharing_files
        FROM (SELECT file, {key_columns} FROM offered GROUP BY ALL HAVING count(*) > 1) repeated
        JOIN offered USING ({key_columns})
        GROUP BY ALL
    ), progress(file, loaded) AS (
        SELECT 1, []::BIGINT[]
        UNION ALL
        SELECT file + 1, if(list_has_any(loaded, sharing_files), loaded, list_append(loaded, file))
        FROM progress LEFT JOIN clash USING (file)
        WHERE file <= (SELECT max(file) FROM offered)
    ), accepted AS (
        FROM offered WHERE file IN (SELECT unnest(loaded) FROM progress)
    )"""


def _history_sql(feed: Feed, source_sql: str) -> str:
    """Build SQL for the history table produced by upserting the source rows one file at a time."""
    columns = ", ".join(f"newest.{name}" for name in feed.delivered_layout)
    join_condition = " AND ".join(f"other.{name} = own.{name}" for name in feed.key)
    return f"""
    {_accepted_rows_cte(feed, source_sql)}, inserted AS (
        SELECT id, (
            SELECT arg_max(other.id, other.file) FROM accepted other
            WHERE {join_condition} AND other.file > own.file
        ) AS update_id
        FROM accepted own
        WHERE NOT EXISTS (FROM accepted other WHERE {join_condition} AND other.file < own.file)
    )
    SELECT {columns},
           TIMESTAMP '2022-10-01 12:00:00' AS cdw_ins_dt, 'ADF_USER' AS cdw_ins_usr,
           if(update_id IS NULL, NULL, cdw_ins_dt) AS cdw_upd_dt,
           if(update_id IS NULL, NULL, cdw_ins_usr) AS cdw_upd_usr
    FROM inserted JOIN accepted newest ON newest.id = coalesce(update_id, inserted.id)
    """


def _repair_sql(
    feed: Feed, source_sql: str, update_condition: str, days: list[str]
) -> str:
    """Build SQL for the fact and quarantine tables after a repair at noon on each of ``days``."""
    key_columns = ", ".join(feed.key)
    delivered_columns = ", ".join(feed.delivered_layout)
    join_condition = " AND ".join(
        f"stored.{name} = incoming.{name}" for name in feed.key
    )
    ctes = [
        f"archive AS ({_decode_feed_sql(feed)})",
        f"fact_0 AS (SELECT {delivered_columns}, {_NO_STAMPS} FROM archive WHERE extract_name = 'base')",
        "quarantine_0 AS (SELECT *, NULL::DATE AS quarantine_date FROM fact_0 WHERE false)",
        "snapshot AS (FROM archive WHERE extract_name = 'backup')",
        f"chosen AS (SELECT {delivered_columns} FROM ({source_sql}))",
    ]
    for run, day in enumerate(days, start=1):
        audit_values = f"TIMESTAMP '{day} 12:00:00', 'ADF_FIX'"
        ctes.append(f"""
        quarantine_{run} AS (
            FROM quarantine_{run - 1}
            UNION ALL
            SELECT *, DATE '{day}' FROM fact_{run - 1}
            ANTI JOIN snapshot USING ({key_columns}) ANTI JOIN quarantine_{run - 1} USING ({key_columns})
            WHERE last_maintenance_date BETWEEN 220721 AND 220722
        ), kept_{run} AS (
            FROM fact_{run - 1}
            ANTI JOIN (FROM quarantine_{run} WHERE quarantine_date = DATE '{day}')
            USING ({key_columns}, last_maintenance_date)
        ), closed_{run} AS (
            FROM chosen WHERE last_maintenance_datetime < DATE '{day}'
        ), fact_{run} AS (
            FROM kept_{run} stored
            WHERE NOT EXISTS (FROM closed_{run} incoming WHERE {join_condition} AND {update_condition})
            UNION ALL
            SELECT incoming.*, cdw_ins_dt, cdw_ins_usr, {audit_values}
            FROM kept_{run} stored JOIN closed_{run} incoming ON {join_condition} AND {update_condition}
            UNION ALL
            SELECT *, {audit_values}, NULL, NULL FROM closed_{run} ANTI JOIN kept_{run} USING ({key_columns})
        )""")
    return f"""
    WITH {", ".join(ctes)}
    SELECT 'fact' AS dataset, *, NULL::DATE AS quarantine_date FROM fact_{len(days)}
    UNION ALL
    SELECT 'quarantine', * FROM quarantine_{len(days)}
    """


def _snapshot_diff_sql(feed: Feed, label_column: str, quantity_column: str) -> str:
    key_columns = ", ".join(feed.key)
    key_has_null = " OR ".join(f"{name} IS NULL" for name in feed.key)
    return f"""
    WITH entry AS (
        SELECT *, {{'dated': last_maintenance_datetime, 'label': {label_column}, 'cases': {quantity_column}}} AS seen
        FROM ({_decode_feed_sql(feed)})
    ), compared AS (
        SELECT {key_columns},
               count(*) FILTER (extract_name = 'base') AS base_rows,
               count(*) FILTER (extract_name = 'backup') AS backup_rows,
               any_value(seen) FILTER (extract_name = 'base') AS base,
               any_value(seen) FILTER (extract_name = 'backup') AS backup
        FROM entry GROUP BY ALL
    )
    SELECT {key_columns}, base_rows, backup_rows,
           CASE WHEN {key_has_null} THEN 'null_key'
                WHEN backup_rows = 0 THEN 'missing'
                WHEN base_rows = 0 THEN 'new'
                WHEN base_rows > 1 OR backup_rows > 1 THEN 'ambiguous'
                WHEN backup.dated > base.dated THEN 'newer'
                WHEN backup.dated < base.dated THEN 'older'
                WHEN backup.dated = base.dated THEN 'same_time'
                ELSE 'undated' END AS verdict,
           CASE WHEN verdict IN ('undated', 'newer', 'older', 'same_time')
                THEN base.label IS DISTINCT FROM backup.label
                  OR base.cases IS DISTINCT FROM backup.cases END AS changed
    FROM compared
    """


DECODED_ORDERS = _decode_feed_sql(ORDER_FEED)
DECODED_MOVES = _decode_feed_sql(MOVE_FEED)
DECODED_INVENTORY = _decode_feed_sql(INVENTORY_FEED)
DECODED_POSITIONS = _decode_feed_sql(LOCATE_FEED)

CLASSIFIED_ORDERS = f"""
SELECT *,
       CASE WHEN (plant_id + customer_id + ticket_id + lot_id + ship_date_numeric + rrn) IS NULL
              OR (lot_extended_id || sourcedbms) IS NULL THEN 'null_key'
            WHEN count(*) OVER (
                PARTITION BY dl_file_name, plant_id, customer_id, ticket_id, lot_id,
                             lot_extended_id, ship_date_numeric, rrn, sourcedbms
            ) > 1 THEN 'repeated_key'
            WHEN ship_date IS NULL THEN 'undated'
            ELSE 'dated' END AS class
FROM ({DECODED_ORDERS})
"""

ORDER_HISTORY = _history_sql(
    ORDER_FEED, f"FROM ({CLASSIFIED_ORDERS}) WHERE class IN ('undated', 'dated')"
)

LOCATION_HISTORY = _history_sql(MOVE_FEED, DECODED_MOVES)

_MOVE_KEY = ", ".join(MOVE_FEED.key)

LOCATION_LOAD_CONFLICTS = f"""
{_accepted_rows_cte(MOVE_FEED, DECODED_MOVES)}
SELECT offered.dl_file_name, {_MOVE_KEY},
       count(DISTINCT offered.id) AS copies, min(accepted.dl_file_name) AS first_file
FROM offered JOIN accepted USING ({_MOVE_KEY})
WHERE accepted.file < offered.file
GROUP BY ALL HAVING copies > 1
"""

ORDER_LOAD_AUDIT = f"""
WITH placed AS (
    SELECT *, dl_file_name > min(dl_file_name) OVER (
        PARTITION BY class, plant_id, customer_id, ticket_id, lot_id,
                     lot_extended_id, ship_date, rrn, sourcedbms
    ) AS seen_before
    FROM ({CLASSIFIED_ORDERS})
)
SELECT dl_file_name, count(*) AS rows_read,
       count(*) FILTER (class = 'null_key') AS null_key_rows,
       count(*) FILTER (class = 'repeated_key') AS repeated_key_rows,
       count(*) FILTER (class = 'undated') AS undated_rows,
       count(*) FILTER (class = 'dated' AND seen_before) AS updated_rows,
       count(*) FILTER (class = 'dated' AND NOT seen_before) AS inserted_rows
FROM placed GROUP BY ALL
"""

DECODE_INVENTORY_DATES = f"""
SELECT extract_name, sourcedbms, dtl__capxrrn,
       expiration_date, received_date, last_maintenance_datetime
FROM ({DECODED_INVENTORY})
"""

_PALLET_KEY = "plant_id, customer_id, lot_id, lot_extended_id, license_id, sourcedbms"
_PALLET_KEY_IS_WHOLE = """
(plant_id + customer_id + lot_id) IS NOT NULL
AND (lot_extended_id || license_id || sourcedbms) IS NOT NULL
"""

LOCATION_SNAPSHOT_DIFF = _snapshot_diff_sql(
    LOCATE_FEED, "location_id", "location_quantity"
)

_UNDISPUTED_POSITIONS = f"""
FROM snapshot WHERE {_PALLET_KEY_IS_WHOLE} QUALIFY count(*) OVER (PARTITION BY {_PALLET_KEY}) = 1
"""
_IS_NEWER = "incoming.last_maintenance_datetime > stored.last_maintenance_datetime"

RECONCILE_LOCATION = _repair_sql(
    LOCATE_FEED, _UNDISPUTED_POSITIONS, _IS_NEWER, ["2022-10-01"]
)

RECONCILE_LOCATION_NEXT_DAY = _repair_sql(
    LOCATE_FEED, _UNDISPUTED_POSITIONS, _IS_NEWER, ["2022-10-01", "2022-10-02"]
)

NEWEST_LOT_VERSIONS = f"""
FROM ({DECODED_INVENTORY}) WHERE extract_name = 'backup'
QUALIFY row_number() OVER (
    PARTITION BY plant_id, customer_id, lot_id, lot_extended_id, receipt_id, sourcedbms
    ORDER BY last_maintenance_date DESC NULLS FIRST, last_maintenance_time DESC NULLS FIRST,
             dtl__capxrrn DESC
) = 1
"""

RECONCILE_INVENTORY = _repair_sql(
    INVENTORY_FEED, NEWEST_LOT_VERSIONS, "true", ["2022-10-01"]
)

_LOT_KEY = ", ".join(INVENTORY_FEED.key)

INVENTORY_SNAPSHOT_DIFF = f"""
SELECT {_LOT_KEY},
       CASE WHEN backup.extract_name IS NULL THEN
                if(base.last_maintenance_date IN (220721, 220722), 'quarantined', 'untouched')
            WHEN (backup.last_maintenance_datetime < DATE '2022-10-01') IS NOT TRUE THEN 'held_back'
            WHEN base.extract_name IS NULL THEN 'inserted'
            WHEN backup.last_maintenance_datetime > base.last_maintenance_datetime
                THEN 'overwritten_by_newer'
            WHEN backup.last_maintenance_datetime < base.last_maintenance_datetime
                THEN 'overwritten_by_older'
            ELSE 'overwritten' END AS effect,
       count(*) AS rows
FROM (FROM ({DECODED_INVENTORY}) WHERE extract_name = 'base') base
FULL JOIN ({NEWEST_LOT_VERSIONS}) backup USING ({_LOT_KEY})
GROUP BY ALL
"""

DECIDING_POSITION_CHANGES = f"""
SELECT *, dtl__capxaction IS NOT DISTINCT FROM 'D' AS deleted,
       min(last_maintenance_datetime) OVER (PARTITION BY {_PALLET_KEY}) AS first_seen
FROM ({DECODED_POSITIONS})
WHERE {_PALLET_KEY_IS_WHOLE} AND last_maintenance_datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY {_PALLET_KEY}
    ORDER BY last_maintenance_datetime DESC, extract_name = 'backup' DESC, dtl__capxrrn DESC
) = 1
"""

APPLY_LOCATION_CHANGES = f"""
SELECT {_PALLET_KEY}, location_id, location_quantity, pallet_id, last_maintenance_datetime
FROM ({DECIDING_POSITION_CHANGES}) WHERE NOT deleted
"""

REPLACE_MONTH_TOTALS = """
WITH counted AS (
    FROM task_history WHERE strftime(lock_datetime, '%Y-%m') NOT IN ('2022-08', '2022-09')
    UNION ALL
    SELECT DISTINCT * FROM task_history WHERE strftime(lock_datetime, '%Y-%m') = '2022-09'
)
SELECT plant_id, year(lock_datetime)::INT AS year, month(lock_datetime)::INT AS month,
       count(*) AS task_count, sum(actual_quantity)::BIGINT AS cases
FROM counted GROUP BY ALL
"""

MIGRATE_TABLE_ADD_COLUMN = """
SELECT task_id, plant_id, user_name, lock_datetime,
       if(lock_datetime < DATE '2022-09-01', NULL, actual_quantity) AS actual_quantity
FROM task_history
"""
