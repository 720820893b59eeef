"""Pallet dwell times, occupancy and distinct counts. Moves are decoded location history rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.conditions import all_not_null, first_matching_label
from frostdock.functions.times import (
    MINUTE,
    before_day,
    time_bucket,
    minutes_between,
    year_and_month,
)
from frostdock.operators.joins import lookup_join
from frostdock.operators.ordered import SlicedWindow
from frostdock.operators.skew import find_skewed_keys
from frostdock.plans.grains import PLANT_MONTH_KEY
from frostdock.sources.feeds import MAINTENANCE_TIME_COLUMN

PALLET_KEY = ("plant_id", "license_id")

# Sketches of 2^14 registers take 8 KB and have a standard error of 0.8 percent.
_SKETCH_SIZE_LOG2 = 14


def build_dwell_intervals(moves: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one interval per pallet arrival at a location, ending at its next move of any kind."""
    order_columns = ["arrived_at", "rrn", "location_id", "qualifier"]
    timestamped_moves = moves.withColumnRenamed(MAINTENANCE_TIME_COLUMN, "arrived_at")
    timestamped_moves = timestamped_moves.filter(
        all_not_null([*PALLET_KEY, "arrived_at"])
    )
    pallet_window = SlicedWindow(
        PALLET_KEY,
        order_columns,
        time_bucket("arrived_at", MINUTE),
        find_skewed_keys(timestamped_moves, PALLET_KEY),
    )
    events = timestamped_moves.select(*PALLET_KEY, *order_columns).distinct()
    arrivals = pallet_window.after(
        events, "left_at", F.min, F.col("arrived_at")
    ).filter(~F.col("qualifier").eqNullSafe(rules.SHIPPED_QUALIFIER))
    freezers = (
        locations.filter(F.col("qualifier") == rules.BLAST_FREEZER_QUALIFIER)
        .select("plant_id", "location_id", F.lit(True).alias("in_blast_freezer"))
        .distinct()
    )
    intervals = arrivals.withColumn(
        "dwell_minutes", minutes_between("arrived_at", "left_at")
    )
    return lookup_join(intervals, freezers, ["plant_id", "location_id"]).fillna(
        {"in_blast_freezer": False}
    )


def compute_daily_occupancy(moves: DataFrame, today: date) -> DataFrame:
    """Compute each plant's end-of-day pallet count, from its first move through yesterday.

    A pallet is present unless any move at its latest timestamp is a shipment. Moves are first
    aggregated by pallet and day, which limits each window partition to one row per calendar day.
    """
    is_shipped = F.col("qualifier").eqNullSafe(rules.SHIPPED_QUALIFIER).alias("shipped")
    pallet_days = (
        moves.filter(
            all_not_null(PALLET_KEY) & before_day(MAINTENANCE_TIME_COLUMN, today)
        )
        .groupBy(*PALLET_KEY, F.to_date(MAINTENANCE_TIME_COLUMN).alias("day"))
        .agg(
            (~F.max(F.struct(MAINTENANCE_TIME_COLUMN, is_shipped))["shipped"])
            .cast("int")
            .alias("present")
        )
    )
    was_present = F.lag("present", default=0).over(
        Window.partitionBy(*PALLET_KEY).orderBy("day")
    )
    daily_changes = (
        pallet_days.withColumn("change", F.col("present") - was_present)
        .groupBy("plant_id", "day")
        .agg(
            F.count_if(F.col("change") > 0).alias("arrivals"),
            F.count_if(F.col("change") < 0).alias("departures"),
        )
    )

    plant_window = Window.partitionBy("plant_id").orderBy("day")
    yesterday = F.lit(today - timedelta(days=1))
    occupancy = daily_changes.withColumns(
        {
            "pallets": F.sum(F.col("arrivals") - F.col("departures")).over(
                plant_window
            ),
            "held_until": F.coalesce(
                F.date_sub(F.lead("day").over(plant_window), 1), yesterday
            ),
        }
    )
    has_moves = F.col("stock_date") == F.col("day")
    return occupancy.withColumn(
        "stock_date", F.explode(F.sequence("day", "held_until"))
    ).select(
        "plant_id",
        "stock_date",
        "pallets",
        F.when(has_moves, F.col("arrivals")).otherwise(0).alias("arrivals"),
        F.when(has_moves, F.col("departures")).otherwise(0).alias("departures"),
    )


def build_monthly_sketches(tasks: DataFrame) -> DataFrame:
    """Count tasks and build a fixed-size HyperLogLog sketch of licenses per plant and month."""
    # Hash the license first, because the sketch would otherwise ignore empty strings.
    license_sketch = F.hll_sketch_agg(F.xxhash64("license"), _SKETCH_SIZE_LOG2)
    return (
        tasks.filter(all_not_null(["plant_id", "license", "lock_datetime"]))
        .withColumns(year_and_month("lock_datetime"))
        .groupBy(*PLANT_MONTH_KEY)
        .agg(F.count("*").alias("task_count"), license_sketch.alias("licenses"))
    )


def estimate_distinct_pallets(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct pallets per plant-month, per plant and overall."""
    level_conditions = {"total": F.isnull("plant_id"), "plant": F.isnull("year")}
    estimates = sketches.groupingSets(
        [PLANT_MONTH_KEY, ["plant_id"], []], *PLANT_MONTH_KEY
    ).agg(
        F.sum("task_count").alias("task_count"),
        F.hll_sketch_estimate(F.hll_union_agg("licenses")).alias("pallets"),
    )
    return estimates.select(
        first_matching_label(level_conditions, otherwise="month").alias("level"), "*"
    )
