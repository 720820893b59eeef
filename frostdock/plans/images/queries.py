"""Reports on the pallet images in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.functions.times import before_day
from frostdock.periods import DEFAULT_CLOCK
from frostdock.plans.images import acceptance, reports
from frostdock.sources.catalog import register_temp_view
from frostdock.sources.scratch import new_scratch_path
from frostdock.sources.warehouse import read_table


def image_match_shares(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_CLOCK.today
) -> DataFrame:
    """Return analyses with their match and mismatch shares, also registered as a temp view."""
    shares = reports.compute_match_shares(
        read_table(spark, data_dir, "image_tasks"), today
    )
    return register_temp_view(shares, "image_match_shares")


def image_accuracy_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case count accuracy by confidence band, to help set a manual review threshold."""
    return reports.compute_accuracy_by_confidence(
        read_table(spark, data_dir, "image_tasks")
    )


def image_last_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pallet image with the task and worker that last handled the pallet."""
    return reports.join_latest_pallet_task(
        read_table(spark, data_dir, "image_tasks"),
        read_table(spark, data_dir, "task_history"),
    )


def image_acceptance_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2022, 9, 15)
) -> DataFrame:
    """Train on analyses before ``score_from`` and predict acceptance probability for later ones."""
    analyses = read_table(spark, data_dir, "image_tasks")
    in_training_period = before_day("created_date", score_from)
    scoring_set = analyses.filter(~in_training_period)
    model_path = new_scratch_path(spark, "acceptance-model")
    if acceptance.train_acceptance_model(
        analyses.filter(in_training_period), model_path
    ):
        scored = acceptance.score(scoring_set, model_path)
    else:
        scored = scoring_set.withColumn(
            "accept_probability", F.lit(None).cast("double")
        )
    return scored.select(
        "image_id",
        "plant_id",
        "created_date",
        "case_count_accepted",
        "accept_probability",
    )
