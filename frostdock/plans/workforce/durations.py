"""WMS task durations: quantiles, labour standards and a per-task prediction model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.operators.joins import lookup_join
from frostdock.operators.quantiles import histogram_quantiles
from frostdock.plans.wms.tasks import get_costed_tasks, get_worked_tasks
from frostdock.sources.tables import StoredTable

_PLANT_CODE_KEY = ("plant_id", "qualifier_type")

# Model features, ordered from most to least predictive.
_FEATURE_COLUMNS = ("qualifier_type", "quantity_band", "plant_id")


def compute_duration_quantiles(tasks_df: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of worked minutes per plant and task code.

    The results are exact. There are only 1,441 valid durations, so the histogram stays small.
    """
    histogram_df = (
        get_worked_tasks(tasks_df).groupBy(*_PLANT_CODE_KEY, "minutes").count()
    )
    percentiles = {f"p{percentile}_minutes": percentile for percentile in (50, 90, 99)}
    quantiles_df = histogram_quantiles(
        histogram_df, _PLANT_CODE_KEY, "minutes", percentiles
    )
    return quantiles_df.withColumnRenamed("count", "task_count")


def fit_labour_standards(tasks_df: DataFrame) -> DataFrame:
    """Fit a linear regression of costed minutes on cases per plant and code, with its R-squared."""
    cases = F.col("actual_quantity")
    minutes = F.col("minutes")
    cases_vary = F.min(cases) < F.max(cases)
    minutes_vary = F.min(minutes) < F.max(minutes)
    return (
        get_costed_tasks(tasks_df)
        .filter(cases > 0)
        .groupBy(*_PLANT_CODE_KEY)
        .agg(
            F.count("*").alias("task_count"),
            F.when(cases_vary, F.regr_intercept(minutes, cases)).alias("fixed_minutes"),
            F.when(cases_vary, F.regr_slope(minutes, cases)).alias("minutes_per_case"),
            F.when(cases_vary & minutes_vary, F.regr_r2(minutes, cases)).alias(
                "r_squared"
            ),
        )
    )


def train_duration_model(
    tasks_df: DataFrame, model_table: StoredTable, min_tasks: int = 50
) -> None:
    """Store the median minutes of worked tasks, overall and for progressively finer feature groups.

    The median minimizes absolute error and is robust to outliers such as tasks left open for
    hours. ``depth`` is the number of features that define a group. Groups finer than a task code
    require at least ``min_tasks`` tasks; predictions for smaller groups fall back to the next
    coarser level.
    """
    counts_df = (
        _with_quantity_band(get_worked_tasks(tasks_df))
        .groupBy(*_FEATURE_COLUMNS, "minutes")
        .count()
    )
    depths = range(len(_FEATURE_COLUMNS) + 1)
    histograms_df = counts_df.groupingSets(
        [[*_FEATURE_COLUMNS[:depth], "minutes"] for depth in depths],
        *_FEATURE_COLUMNS,
        "minutes",
    ).agg(
        F.sum("count").alias("count"),
        (len(_FEATURE_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
    )
    medians_df = histogram_quantiles(
        histograms_df, ["depth", *_FEATURE_COLUMNS], "minutes", {"median": 50}
    )
    model_table.replace(
        medians_df.filter((F.col("count") >= min_tasks) | (F.col("depth") <= 1))
    )


def predict_durations(tasks_df: DataFrame, model_table: StoredTable) -> DataFrame:
    """Add ``predicted_minutes``, the median of the most specific stored group for each task."""
    medians_df = model_table.read()
    scored_df = _with_quantity_band(tasks_df)
    prediction = medians_df.filter(F.col("depth") == 0).agg(F.max("median")).scalar()
    for depth in range(1, len(_FEATURE_COLUMNS) + 1):
        join_keys = _FEATURE_COLUMNS[:depth]
        median_col = f"median_{depth}"
        level_df = medians_df.filter(F.col("depth") == depth).select(
            *join_keys, F.col("median").alias(median_col)
        )
        scored_df = lookup_join(scored_df, level_df, join_keys, nulls_match=True)
        prediction = F.coalesce(median_col, prediction)
    return scored_df.select(
        *tasks_df.columns, prediction.cast("double").alias("predicted_minutes")
    )


def _with_quantity_band(tasks_df: DataFrame) -> DataFrame:
    """Bin case counts into progressively wider bands. Null or negative counts get a null band."""
    cases = F.col("actual_quantity")
    return tasks_df.withColumn(
        "quantity_band", F.when(cases >= 0, F.floor(F.sqrt(cases)))
    )
