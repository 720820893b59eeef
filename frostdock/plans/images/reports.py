"""Reports on pallet image analyses."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostdock.functions.measures import percent_or_null
from frostdock.functions.times import minutes_between, wall_time
from frostdock.operators.allocation import share_of_class
from frostdock.operators.joins import lookup_join
from frostdock.operators.ordered import as_of_join

# First date included in reporting. Earlier analyses were trials.
REPORTING_START = date(2022, 8, 28)

_IMAGE_KEY = ("image_id", "created_date")


def is_white_pallet() -> Column:
    return F.col("analysis_pallet_type") == "WHITE"


def is_count_accepted() -> Column:
    return F.col("case_count_accepted") == 1


def is_count_rejected() -> Column:
    return F.col("case_count_accepted") == 0


def compute_match_shares(
    analyses: DataFrame, today: date, start: date = REPORTING_START
) -> DataFrame:
    """Return analyses up to 00:00 on ``today`` in time order, each with its image's four shares.

    A share is the image's percentage of all analyses in a class: white pallets, other pallets,
    accepted counts or rejected counts. It is not a match rate. An image with conflicting analyses
    has shares for each value, and each of its analyses fans out to one row per combination.
    """
    filtered_analyses = analyses.filter(
        F.col("created_date").between(wall_time(start), wall_time(today))
    )
    type_classes = {
        "case_match_pct": is_white_pallet(),
        "case_mismatch_pct": ~is_white_pallet(),
    }
    count_classes = {
        "case_count_match_pct": is_count_accepted(),
        "case_count_mismatch_pct": is_count_rejected(),
    }
    # Join the narrow share tables first, so the wide analyses table is only joined once.
    shares = share_of_class(
        filtered_analyses, _IMAGE_KEY, "analysis_pallet_type", type_classes
    ).join(
        share_of_class(
            filtered_analyses, _IMAGE_KEY, "case_count_accepted", count_classes
        ),
        list(_IMAGE_KEY),
    )
    leading_columns = ("plant_id", *_IMAGE_KEY)
    report = lookup_join(filtered_analyses, shares, _IMAGE_KEY).select(
        *leading_columns,
        F.monthname("created_date").alias("month"),
        F.year("created_date").alias("year"),
        *type_classes,
        *count_classes,
        *(name for name in filtered_analyses.columns if name not in leading_columns),
    )
    # The tie-breakers avoid partition skew in the sort when many analyses share a timestamp.
    return report.orderBy("created_date", "image_id", "response_date", "lpn")


def compute_accuracy_by_confidence(analyses: DataFrame) -> DataFrame:
    """Compute the case count acceptance rate and mean absolute error per plant and confidence band.

    Bands are 0.1 wide and use the lower of the layer and cases-per-layer confidences.
    """
    layers_confidence = F.col("layers_confidence")
    per_layer_confidence = F.col("cases_per_layer_confidence")
    band = F.least(
        F.floor(F.least(layers_confidence, per_layer_confidence) * 10), F.lit(9)
    ).cast("int")
    count_error = F.abs(F.col("analysis_case_count") - F.col("case_count"))
    band_stats = (
        analyses.filter(
            layers_confidence.between(0, 1) & per_layer_confidence.between(0, 1)
        )
        .distinct()
        .groupBy("plant_id", band.alias("band"))
        .agg(
            F.count("*").alias("analyses"),
            F.count_if(is_count_accepted() | is_count_rejected()).alias("judged"),
            F.count_if(is_count_accepted()).alias("accepted"),
            F.avg(count_error).alias("mean_count_error"),
        )
    )
    cumulative_window = Window.partitionBy("plant_id").orderBy(F.desc("band"))
    cumulative_accepted, cumulative_reviewed = (
        F.sum(name).over(cumulative_window) for name in ("accepted", "judged")
    )
    return band_stats.select(
        "plant_id",
        "band",
        "analyses",
        "judged",
        percent_or_null("accepted", "judged").alias("accepted_pct"),
        percent_or_null(cumulative_accepted, cumulative_reviewed).alias(
            "accepted_pct_from_band"
        ),
        "mean_count_error",
    )


def join_latest_pallet_task(analyses: DataFrame, tasks: DataFrame) -> DataFrame:
    """As-of join each image to the latest task locked on its pallet, with no lookback limit."""
    images = analyses.select("image_id", "plant_id", "lpn", "created_date").distinct()
    pallet_tasks = tasks.select(
        "plant_id",
        F.col("license").alias("lpn"),
        "lock_datetime",
        "task_id",
        F.trim("user_name").alias("user_name"),
        "qualifier_type",
    )
    joined = as_of_join(
        images, pallet_tasks, ["lpn", "plant_id"], "created_date", "lock_datetime"
    )
    return joined.select(
        *images.columns,
        "task_id",
        "user_name",
        "qualifier_type",
        "lock_datetime",
        minutes_between("lock_datetime", "created_date").alias("minutes_since_lock"),
    )
