"""Detection of skewed keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config key for the row count above which a key is split across tasks.
ROWS_PER_KEY_SETTING = "spark.frostdock.maxRowsPerKey"
_DEFAULT_ROWS_PER_KEY = 200_000


def max_rows_per_key(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(_DEFAULT_ROWS_PER_KEY)))


def task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count. Pass it to ``repartition`` to prevent AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds the session limit, with the count as ``_rows``.

    These keys affect only partitioning, never query results. No broadcast hint is applied, so Spark
    broadcasts them only after measuring their size.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return counts.filter(F.col("_rows") > max_rows_per_key(df.sparkSession))
