"""Reports on received lots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostdock.functions.conditions import all_not_null, first_matching_label
from frostdock.functions.measures import total
from frostdock.functions.times import DAY, time_bucket, year_and_month
from frostdock.operators.grouping import combine_measures, latest_per_key
from frostdock.operators.joins import lookup_join
from frostdock.operators.ordered import SlicedWindow
from frostdock.operators.skew import find_skewed_keys
from frostdock.plans.grains import MONTH_KEY
from frostdock.plans.loads.capture import CDC_ORDER_COLUMNS, get_valid_changes
from frostdock.sources.feeds import INVENTORY_FEED, MAINTENANCE_TIME_COLUMN

# Identifies a lot. One lot can have multiple receipts.
LOT_KEY = ("plant_id", "customer_id", "lot_id", "lot_extended_id", "sourcedbms")

_STATE_COLUMNS = ("quantity_on_hand", "hold_code", "deleted")


def build_version_history(archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each received lot's quantity, hold code and deleted flag.

    A lot's validity intervals are contiguous, and the current one has a null ``valid_to``.
    """
    key_columns = INVENTORY_FEED.key
    changes = get_valid_changes(archive, INVENTORY_FEED).select(
        *key_columns, *CDC_ORDER_COLUMNS, *_STATE_COLUMNS
    )
    versions = latest_per_key(
        changes, [*key_columns, MAINTENANCE_TIME_COLUMN], CDC_ORDER_COLUMNS
    ).select(
        *key_columns,
        F.col(MAINTENANCE_TIME_COLUMN).alias("valid_from"),
        F.struct(*_STATE_COLUMNS).alias("state"),
    )
    lot_window = SlicedWindow(
        key_columns,
        ["valid_from"],
        time_bucket("valid_from", DAY),
        find_skewed_keys(changes, key_columns),
    )
    with_previous = lot_window.before(
        versions, "previous", F.max, F.struct("valid_from", "state")
    )
    state_changes = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("previous.state"))
    )
    intervals = lot_window.after(state_changes, "valid_to", F.min, F.col("valid_from"))
    return intervals.select(*key_columns, "valid_from", "valid_to", "state.*")


def compute_expiry_ageing(receipts: DataFrame, today: date) -> DataFrame:
    """Aggregate each customer's stock by expiry month, given each received lot's latest version.

    Ages are weighted by case count. Stock without an expiry date sorts last in ``cumulative_pct``.
    """
    cases = F.col("quantity_on_hand")
    case_days = F.sum(cases * F.datediff(F.lit(today), "received_date"))
    dated_cases = F.sum(F.when(F.isnotnull("received_date"), cases))
    monthly_stock = (
        receipts.filter(cases > 0)
        .withColumn("expiry_month", F.trunc("expiration_date", "month"))
        .groupBy("plant_id", "customer_id", "expiry_month")
        .agg(
            F.count("*").alias("lots"),
            F.sum(cases).alias("cases"),
            total("net_weight").cast("decimal(38,4)").alias("net_weight"),
            (case_days / dated_cases).alias("mean_age_days"),
        )
    )
    customer_window = Window.partitionBy("plant_id", "customer_id")
    cumulative_cases = F.sum("cases").over(
        customer_window.orderBy(F.asc_nulls_last("expiry_month"))
    )
    return monthly_stock.withColumn(
        "cumulative_pct",
        cumulative_cases * 100.0 / F.sum("cases").over(customer_window),
    )


def reconcile_with_positions(receipts: DataFrame, positions: DataFrame) -> DataFrame:
    """Reconcile each lot's quantity on hand with the total cases in its pallet positions."""
    valid_receipts = receipts.filter(all_not_null(LOT_KEY))
    measure_dfs = [
        valid_receipts.select(*LOT_KEY, F.lit(1).alias("receipts"), "quantity_on_hand"),
        positions.select(
            *LOT_KEY,
            F.lit(1).alias("pallets"),
            F.col("location_quantity").alias("located_quantity"),
        ),
    ]
    difference = F.col("quantity_on_hand") - F.col("located_quantity")
    status_conditions = {
        "unknown_lot": F.col("receipts") == 0,
        "balanced": difference == 0,
        "unlocated": F.col("pallets") == 0,
    }
    lot_totals = combine_measures(measure_dfs, LOT_KEY).fillna(0)
    return lot_totals.select(
        *LOT_KEY,
        "receipts",
        "pallets",
        "quantity_on_hand",
        "located_quantity",
        difference.alias("difference"),
        first_matching_label(status_conditions, otherwise="differs").alias("verdict"),
    )


def summarize_monthly_shipments(
    order_history: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Aggregate shipments by product and month.

    An order line's product, received date and expiry date come from its lot's latest receipt.
    """
    receipt_attributes = receipts.select(
        *LOT_KEY, "receipt_id", "product_id", "received_date", "expiration_date"
    )
    latest_receipts = latest_per_key(receipt_attributes, LOT_KEY, ["receipt_id"])
    daily_shipments = (
        order_history.filter(F.isnotnull("ship_date"))
        .groupBy(*LOT_KEY, "ship_date")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    line_count = F.col("lines")
    days_stored = F.datediff("ship_date", "received_date")
    dated_line_count = F.when(days_stored.isNotNull(), line_count)
    is_expired = F.col("ship_date") > F.col("expiration_date")
    return (
        lookup_join(daily_shipments, latest_receipts, LOT_KEY)
        .withColumns(year_and_month("ship_date"))
        .groupBy("plant_id", "customer_id", "product_id", *MONTH_KEY)
        .agg(
            F.sum(line_count).alias("order_lines"),
            total("quantity").alias("cases"),
            total(F.when(is_expired, F.col("quantity"))).alias("expired_cases"),
            (F.sum(days_stored * line_count) / F.sum(dated_line_count)).alias(
                "mean_storage_days"
            ),
        )
    )
