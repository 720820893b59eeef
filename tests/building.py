"""Helpers for building small test tables from Python values."""

import re
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from frostdock.sources.feeds import Schema
from frostdock.sources.schemas import INPUT_SCHEMAS, to_ddl
from frostdock.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def parse_timestamp(value: str | None) -> datetime | None:
    """Parse an ISO timestamp. Time-only values default to the date 2022-07-21."""
    if value is None:
        return None
    return datetime.fromisoformat(
        value if re.match(r"\d{4}-", value) else f"2022-07-21 {value}"
    )


def to_decimal(amount: float) -> Decimal:
    return Decimal(f"{amount:.2f}")


def make_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given schema. Columns missing from a row are null."""
    assert all(row.keys() <= schema.keys() for row in rows)
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    )
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(ddl: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema such as ``"id int, name string"``."""
    schema = dict(column.split() for column in ddl.split(", "))
    return _create_dataframe(
        schema, [dict(zip(schema, row, strict=True)) for row in rows]
    )


def make_input_df(table_name: str, rows: list[dict]) -> DataFrame:
    return _create_dataframe(INPUT_SCHEMAS[table_name], rows)


def build_warehouse(**tables: list[dict]) -> Warehouse:
    dfs = {name: make_input_df(name, rows) for name, rows in tables.items()}
    return Warehouse.of(SparkSession.active(), **dfs)


def _create_dataframe(schema: Schema, rows: list[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), to_ddl(schema)
    )
