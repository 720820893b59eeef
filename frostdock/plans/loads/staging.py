"""Staging tables for the current batch of landing files, and audit column helpers."""

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.times import wall_time
from frostdock.operators.grouping import union_by_name
from frostdock.periods import RunClock
from frostdock.sources.feeds import Feed
from frostdock.sources.landing import LandingZone
from frostdock.sources.schemas import conform_to_schema, create_empty_df
from frostdock.sources.tables import StoredTable

_CAST_ERROR_PATTERN = re.compile(
    r"\[(CAST_INVALID_INPUT|CAST_OVERFLOW|NUMERIC_VALUE_OUT|DATATYPE_MISMATCH).*"
)


class StagingCastError(ValueError):
    """Raised when a value in a landing file cannot be cast to its staging type."""


def build_insert_audit_columns(
    actor: str, run_timestamp: RunClock
) -> dict[str, Column]:
    return {
        "cdw_ins_dt": wall_time(run_timestamp.wall_time),
        "cdw_ins_usr": F.lit(actor),
    }


def build_update_audit_columns(
    actor: str, run_timestamp: RunClock
) -> dict[str, Column]:
    return {
        "cdw_upd_dt": wall_time(run_timestamp.wall_time),
        "cdw_upd_usr": F.lit(actor),
    }


def to_staging_schema(df: DataFrame, feed: Feed, run_timestamp: RunClock) -> DataFrame:
    """Add load metadata columns to landing rows and conform them to the staging schema."""
    metadata_columns = build_insert_audit_columns(rules.LOAD_ACTOR, run_timestamp)
    metadata_columns["source_system"] = F.lit(rules.SOURCE_SYSTEM)
    if not feed.captured:
        metadata_columns["dtl__capxrrn"] = F.col("rrn")
    return conform_to_schema(df.withColumns(metadata_columns), feed.staging_layout)


def stage_files(
    zone: LandingZone,
    file_names: Sequence[str],
    staging_path: str,
    run_timestamp: RunClock,
) -> DataFrame:
    """Overwrite a staging table with the given landing files and return the staged rows."""
    staging_table = StoredTable(zone.spark, staging_path)
    try:
        file_dfs = [
            zone.read(name).withColumn("dl_file_name", F.lit(name))
            for name in file_names
        ]
        landing_df = (
            union_by_name(*file_dfs)
            if file_dfs
            else create_empty_df(zone.spark, zone.feed.landing_layout)
        )
        staging_table.replace(to_staging_schema(landing_df, zone.feed, run_timestamp))
    except (Py4JJavaError, PySparkException) as error:
        if error_match := _CAST_ERROR_PATTERN.search(str(error)):
            raise StagingCastError(error_match[0]) from error
        raise
    return staging_table.read()
