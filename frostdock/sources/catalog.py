"""Spark catalog helpers that expose typed tables and views for access by name and through SQL."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from frostdock.sources.feeds import Schema
from frostdock.sources.files import escape_glob_path
from frostdock.sources.schemas import conform_to_schema, to_ddl
from frostdock.sources.scratch import new_scratch_path


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace that stores its tables under ``location``, if it does not exist."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    statement = f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:namespace) LOCATION '{escaped_location}'"
    spark.sql(statement, args={"namespace": namespace})


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create an empty namespace in the scratch directory and return its generated name."""
    namespace = f"frostdock_{uuid.uuid4().hex}"
    create_namespace(spark, namespace, new_scratch_path(spark, "namespace"))
    return namespace


def migrate_table(spark: SparkSession, table: str, layout: Schema) -> None:
    """Migrate a table to the given schema by creating an empty table or adding missing columns.

    Data files are not rewritten, so new columns read as null for existing rows. The migration is
    idempotent. Raises ``ValueError`` if an existing column's type would have to change.
    """
    sql_args = {"table": table}
    create_sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({to_ddl(layout)}) USING parquet"
    spark.sql(create_sql, args=sql_args)
    table_schema = dict(spark.table(table).dtypes)
    common_cols = [column for column in layout if column in table_schema]
    if mismatched_cols := [
        column for column in common_cols if table_schema[column] != layout[column]
    ]:
        raise ValueError(f"{table} stores {mismatched_cols} with other types")
    if missing_cols := {
        column: layout[column] for column in layout if column not in table_schema
    }:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({to_ddl(missing_cols)})",
            args=sql_args,
        )


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows by column name. Missing columns are set to null; unknown ones raise an error."""
    table_schema = dict(df.sparkSession.table(table).dtypes)
    if unknown_cols := [column for column in df.columns if column not in table_schema]:
        raise ValueError(f"{table} has no columns {unknown_cols}")
    conform_to_schema(df, table_schema).write.insertInto(table)


def create_view(spark: SparkSession, name: str, query: str, replace: bool) -> bool:
    """Create a permanent view and return whether the name already existed in the catalog.

    An existing view is left unchanged unless ``replace`` is set. It is then altered rather than
    dropped, so it stays available to readers.
    """
    existed = spark.catalog.tableExists(name)
    if replace or not existed:
        spark.sql(
            f"{'ALTER' if existed else 'CREATE'} VIEW {quote_identifier(name)} AS {query}"
        )
    return existed


def publish_folders(
    spark: SparkSession, name: str, layout: Schema, root: str, folders: Sequence[str]
) -> None:
    """Atomically point a permanent view at the given Parquet directories under ``root``."""
    path_glob = f"{escape_glob_path(root)}/{{{','.join(folders)}}}".replace("`", "``")
    select_list = ", ".join(
        f"CAST({quote_identifier(column) if folders else 'NULL'} AS {sql_type}) AS {quote_identifier(column)}"
        for column, sql_type in layout.items()
    )
    source_clause = f"FROM parquet.`{path_glob}`" if folders else "WHERE false"
    create_view(spark, name, f"SELECT {select_list} {source_clause}", replace=True)


def quote_identifier(name: str) -> str:
    """Backtick-quote each part of a dot-separated SQL identifier."""
    return ".".join(f"`{part}`" for part in name.replace("`", "``").split("."))


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
