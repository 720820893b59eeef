"""Predict whether a reviewer will accept an automated case count, to prioritise manual review."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock.plans.images.reports import is_count_accepted, is_count_rejected

_CONFIDENCE_COLUMNS = (
    "layers_confidence",
    "cases_per_layer_confidence",
    "pallet_type_confidence",
)
_COUNT_COLUMNS = ("analysis_case_count", "layers", "cases_per_layer")
_CATEGORICAL_COLUMNS = ("analysis_pallet_type", "top_type", "plant_id")


def train_acceptance_model(analyses: DataFrame, model_path: str) -> bool:
    """Fit a logistic regression on the labelled analyses and save it to a new directory.

    Returns False without saving a model unless both classes are present.
    """
    labelled_analyses = analyses.filter(is_count_accepted() | is_count_rejected())
    if labelled_analyses.select("case_count_accepted").distinct().count() < 2:
        return False
    features = _features()
    # Feature hashing needs no category vocabulary, and the L1 penalty drops noisy categories.
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(features), outputCol="features", numFeatures=4096
            ),
            LogisticRegression(
                labelCol="case_count_accepted",
                regParam=0.01,
                elasticNetParam=1.0,
                tol=1e-4,
            ),
        ]
    )
    pipeline.fit(labelled_analyses.withColumns(features)).save(model_path)
    return True


def score(analyses: DataFrame, model_path: str) -> DataFrame:
    """Add ``accept_probability`` from a saved model. Nulls and unseen categories are allowed."""
    scored = PipelineModel.load(model_path).transform(analyses.withColumns(_features()))
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*analyses.columns, probability.alias("accept_probability"))


def _features() -> dict[str, Column]:
    """Build features from the analysis, imputing neutral values for null or invalid numbers."""
    confidences = {
        name: F.when(F.col(name).between(0, 1), F.col(name)).otherwise(0.5)
        for name in _CONFIDENCE_COLUMNS
    }
    counts = {name: F.log1p(F.greatest(name, F.lit(0))) for name in _COUNT_COLUMNS}
    categories = {name: F.col(name).cast("string") for name in _CATEGORICAL_COLUMNS}
    return {
        f"input_{name}": value
        for name, value in (confidences | counts | categories).items()
    }
