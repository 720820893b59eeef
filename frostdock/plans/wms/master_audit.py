"""Detect master data quality issues that silently drop, double-count or reclassify WMS hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.conditions import all_not_null, first_matching_label
from frostdock.functions.measures import total
from frostdock.operators.grouping import union_by_name
from frostdock.sources.warehouse import Warehouse

_KEYS_BY_RECORD_TYPE = {
    "LOCATION": ("plant_id", "location_id"),
    "CUSTOMER": ("customer_id",),
    "PRODUCT": ("customer_id", "product_id"),
}
_ALL_KEY_COLUMNS = (
    "record_type",
    "plant_id",
    "location_id",
    "customer_id",
    "product_id",
)


def audit_master_data(warehouse: Warehouse) -> DataFrame:
    """Return the locations, customers and products with a ``problem``, and their usage counts.

    A key is reported if it is ``missing`` from the master data, has ``conflicting`` or duplicate
    (``repeated``) master rows, or has ``no_value`` for the attribute that costing requires: a
    qualifier, guideline or pallet factor.
    """
    tasks = warehouse.table("task_history")
    task_locations = F.explode(
        F.array_distinct(F.array("from_location", "to_location"))
    )
    customer_tasks = tasks.filter(F.col("customer_id") != rules.HOUSE_CUSTOMER)
    master_and_usage = union_by_name(
        _union_master_rows_and_usage(
            warehouse,
            "LOCATION",
            F.col("qualifier"),
            tasks.withColumn("location_id", task_locations),
        ),
        _union_master_rows_and_usage(
            warehouse, "CUSTOMER", F.trim("guideline"), customer_tasks
        ),
        _union_master_rows_and_usage(
            warehouse,
            "PRODUCT",
            F.col("pallet_factor"),
            warehouse.table("task_details"),
        ),
    )
    key_stats = master_and_usage.groupBy(*_ALL_KEY_COLUMNS).agg(
        F.count_if(F.isnull("count")).alias("master_rows"),
        total("count").alias("using_rows"),
        F.count("value").alias("values"),
        (F.min("value") != F.max("value")).alias("values_differ"),
    )
    master_row_count = F.col("master_rows")
    value_count = F.col("values")
    problem_conditions = {
        "missing": master_row_count == 0,
        "conflicting": F.col("values_differ")
        | value_count.between(1, master_row_count - 1),
        "repeated": master_row_count > 1,
        "no_value": value_count == 0,
    }
    problem = first_matching_label(problem_conditions, otherwise=None).alias("problem")
    audit_results = key_stats.select(
        *_ALL_KEY_COLUMNS, problem, master_row_count, "using_rows"
    )
    return audit_results.filter(F.isnotnull("problem"))


def _union_master_rows_and_usage(
    warehouse: Warehouse, record_type: str, value: Column, usage_rows: DataFrame
) -> DataFrame:
    """Union the ``value`` of each master row with the usage ``count`` of each referenced key."""
    key_columns = _KEYS_BY_RECORD_TYPE[record_type]
    master_rows = warehouse.master(record_type).select(
        *key_columns, value.cast("string").alias("value")
    )
    combined = union_by_name(master_rows, usage_rows.groupBy(*key_columns).count())
    return combined.filter(all_not_null(key_columns)).withColumn(
        "record_type", F.lit(record_type)
    )
