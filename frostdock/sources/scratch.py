"""Durable scratch storage shared by all executors.

Materializing an intermediate result here truncates its lineage. Unlike a cache, the data survives
executor loss, and downstream steps can prune columns and choose join strategies by its actual size.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from frostdock.sources.files import HadoopDirectory


class ScratchDirectory(HadoopDirectory):
    """A new directory for intermediate results, deleted on exit when used as a context manager.

    Scratch directories are the only data that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, new_scratch_path(spark, prefix))
        self._spark = spark

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._path_class(self.path), True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame for later lazy reads. As with a checkpoint, its files are kept."""
    return ScratchDirectory(df.sparkSession, prefix).store(df)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under the cluster's shared ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/frostdock/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="frostdock-"))
    return sc.getCheckpointDir()
