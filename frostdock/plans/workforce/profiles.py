"""Job profiles: clusters of WMS workers with similar time allocation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.conditions import first_matching_label
from frostdock.functions.measures import total
from frostdock.plans.wms.tasks import get_costed_tasks, has_code
from frostdock.sources.scratch import materialize

SHARE_COLUMNS = ("case_pick_share", "putaway_share", "blast_share", "other_share")


def compute_time_shares(tasks_df: DataFrame) -> DataFrame:
    """Compute each category's share of costed minutes per plant and worker. Shares sum to 1."""
    category_conditions = {
        "case_pick_share": has_code(*rules.CASE_PICK_CODES),
        "putaway_share": has_code(rules.PUT_AWAY_CODE),
        "blast_share": has_code(rules.BLAST_FREEZE_CODE),
    }
    category = first_matching_label(category_conditions, otherwise="other_share")
    minutes = F.col("minutes")
    share_exprs = (
        (total(F.when(category == name, minutes)) / F.sum(minutes)).alias(name)
        for name in SHARE_COLUMNS
    )
    return (
        get_costed_tasks(tasks_df)
        .filter(minutes > 0)
        .groupBy("plant_id", "user_name")
        .agg(*share_exprs)
    )


def cluster_workers(
    shares_df: DataFrame, max_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each worker a ``cluster`` using k-means on the unscaled shares."""
    workers_df = materialize(shares_df, "time-shares")
    num_clusters = min(
        max_clusters, workers_df.select(*SHARE_COLUMNS).distinct().count()
    )
    if num_clusters < 2:
        # Spark's k-means requires at least two clusters.
        return workers_df.withColumn("cluster", F.lit(0))

    features_df = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(workers_df)
    kmeans = KMeans(
        k=num_clusters,
        initSteps=max_clusters,
        maxIter=200,
        seed=seed,
        predictionCol="cluster",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
