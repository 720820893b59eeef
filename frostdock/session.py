"""SparkSession builder with performance tuning defaults. The settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The same plans run for every file, month or batch. The default of 100 classes is too small.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders would recompile generated code for each stream's cloned session.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Streams never drop late rows, so state is unbounded. The default store would keep it on the heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit's setting applies."""
    builder = SparkSession.builder.appName("frostdock").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
