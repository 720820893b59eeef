"""Declared schemas of the input tables. All columns are nullable and rows may be duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.sources.feeds import (
    AUDIT_SCHEMA,
    INVENTORY_FEED,
    LANDING_AUDIT_SCHEMA,
    LOCATE_FEED,
    MOVE_FEED,
    ORDER_FEED,
    Schema,
)

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

INPUT_SCHEMAS: dict[str, Schema] = {
    # One row per WMS task or break.
    "task_history": {
        "task_id": "bigint",
        "plant_id": "bigint",
        "customer_id": "bigint",
        "ticket_id": "bigint",
        "qualifier_type": "string",
        "user_name": "string",
        "license": "string",
        "lock_date": "int",
        "lock_time": "int",
        "lock_datetime": "timestamp_ntz",
        "quantity_date": "int",
        "quantity_time": "int",
        "quantity_datetime": "timestamp_ntz",
        "from_location": "string",
        "to_location": "string",
        "actual_quantity": "bigint",
    },
    # One row per WMS task line.
    "task_details": {
        "task_id": "bigint",
        "plant_id": "bigint",
        "customer_id": "bigint",
        "user_id": "string",
        "sequence_number": "int",
        "rrn": "bigint",
        "qualifier_id": "string",
        "product_id": "string",
        "inbound_license": "string",
        "quantity": "bigint",
        "cube_size": "decimal(18,4)",
        "lock_date": "int",
        "lock_datetime": "timestamp_ntz",
        "quantity_datetime": "timestamp_ntz",
    },
    # One row per EWM task or break. No duplicates here: task_number_sysid is unique.
    "ewm_task_header": {
        "task_number_sysid": "bigint",
        "task_number": "bigint",
        "warehouse_sysid": "bigint",
        "userid": "bigint",
        "login_user_name": "string",
        "task_type_sysid": "bigint",
        "task_status_sysid": "bigint",
        "to_location_sysid": "bigint",
        "task_lock_timestamp": "timestamp_ntz",
        "task_completion_timestamp": "timestamp_ntz",
    },
    # One row per EWM task detail (PICK, PUTAWAY, RP or MISC). Here detail_sysid is unique.
    "ewm_task_details": {
        "detail_sysid": "bigint",
        "detail_type": "string",
        "task_number_sysid": "bigint",
        "warehouse_sysid": "bigint",
        "customer_sysid": "bigint",
        "delivery_ticket_sysid": "bigint",
        "pick_task_detail_sysid": "bigint",
        "picked_quantity": "bigint",
        "scanned_timestamp": "timestamp_ntz",
        "completion_timestamp": "timestamp_ntz",
    },
    # All dimensions, with record_type as the discriminator. No duplicates here: sysid is unique.
    "master_data": {
        "sysid": "bigint",
        "record_type": "string",
        "plant_id": "bigint",
        "ewm_go_live_date": "date",
        "location_id": "string",
        "qualifier": "string",
        "customer_id": "bigint",
        "guideline": "string",
        "product_id": "string",
        "pallet_factor": "bigint",
        "detail_code": "string",
        "master_code_sysid": "bigint",
    },
    # One row per weekly payroll line, with the employee's WMS and EWM logins.
    "wages": {
        "employee_id": "bigint",
        "process_level": "bigint",
        "person_end_date": "date",
        "dst_account": "bigint",
        "dst_sub_acct": "bigint",
        "wage_amount": "decimal(18,2)",
        "rf_user": "string",
        "ewm_userid": "bigint",
    },
    # Feed archives: every landed row, with the name of its source file or extract.
    "order_feed": {"dl_file_name": "string", **ORDER_FEED.landing_layout},
    "move_feed": {"dl_file_name": "string", **MOVE_FEED.landing_layout},
    "inventory_feed": {"extract_name": "string", **INVENTORY_FEED.landing_layout},
    "locate_feed": {"extract_name": "string", **LOCATE_FEED.landing_layout},
    # One row per ledger account and fiscal year, with a debit and a credit column per month.
    "expenses": {
        "plant_id": "bigint",
        "department": "string",
        "gl_company": "bigint",
        "account_unit": "string",
        "account": "bigint",
        "sub_account": "bigint",
        "fiscal_year": "int",
        **{f"debit_amount_{month}": "decimal(18,2)" for month in MONTH_NAMES},
        **{f"credit_amount_{month}": "decimal(18,2)" for month in MONTH_NAMES},
    },
    # One row per automated analysis of a pallet image.
    "image_tasks": {
        "image_id": "string",
        "plant_id": "bigint",
        "created_date": "timestamp_ntz",
        "container_id": "string",
        "lpn": "string",
        "notes": "string",
        "process_message": "string",
        "reviewed": "int",
        "status": "string",
        "case_count": "bigint",
        "analysis_case_count": "bigint",
        "case_count_accepted": "int",
        "pallet_type": "string",
        "analysis_pallet_type": "string",
        "pallet_type_accepted": "int",
        "layers": "int",
        "layers_confidence": "double",
        "cases_per_layer": "int",
        "cases_per_layer_confidence": "double",
        "pallet_type_confidence": "double",
        "top_type": "string",
        "response_date": "timestamp_ntz",
        "customer_name": "string",
        "warehouse": "string",
        "source_system": "string",
        "source_dbms": "string",
        **LANDING_AUDIT_SCHEMA,
        **AUDIT_SCHEMA,
    },
}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns by case-insensitive name and cast them to the declared types.

    Missing columns are filled with nulls, and extra columns are dropped.
    """
    source_columns = {name.lower(): f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(name.lower(), 'NULL')} AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).select().filter(F.lit(False)), schema)
