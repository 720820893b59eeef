"""Access to the input tables from a directory, a catalog or DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.sources.schemas import (
    INPUT_SCHEMAS,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)
from frostdock.sources.scratch import ScratchDirectory


class Warehouse:
    """The input tables, conformed to their declared schemas.

    Each table is loaded once, so its files are listed once and all job steps see the same snapshot.
    Create a new instance to pick up files that arrived later.
    """

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}
        self._scratch: ScratchDirectory | None = None
        self._stored: dict[tuple, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Read tables from ``<data_dir>/<table>.parquet``, each a file or a directory of files."""
        return cls(spark, lambda name: read_table(spark, data_dir, name))

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str | None = None) -> Warehouse:
        """Read tables or views from a ``schema``, a ``catalog.schema`` or the current schema."""
        prefix = f"{namespace}." if namespace else ""
        return cls(
            spark,
            lambda name: conform_to_schema(
                spark.table(prefix + name), INPUT_SCHEMAS[name]
            ),
        )

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Warehouse:
        """Build a warehouse from DataFrames. Missing tables are empty; missing columns are null."""
        if unknown_tables := tables.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(f"not input tables: {sorted(unknown_tables)}")

        def load_table(name: str) -> DataFrame:
            schema = INPUT_SCHEMAS[name]
            return (
                conform_to_schema(tables[name], schema)
                if name in tables
                else create_empty_df(spark, schema)
            )

        return cls(spark, load_table)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def master(self, record_type: str) -> DataFrame:
        """Return one dimension: PLANT, LOCATION, CUSTOMER, PRODUCT, EWM_PRODUCT or CODE."""
        return self.table("master_data").filter(F.col("record_type") == record_type)

    @contextmanager
    def storing_intermediates(self) -> Iterator[ScratchDirectory]:
        """Materialize each ``shared`` result once within this block, and clean up on exit."""
        if self._scratch:
            yield self._scratch
            return
        try:
            with ScratchDirectory(self.spark, "intermediates") as self._scratch:
                yield self._scratch
        finally:
            self._scratch, self._stored = None, {}

    def shared(self, build_fn: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        """Return ``build_fn(self, *args)``, memoized for reuse inside ``storing_intermediates``."""
        if not self._scratch:
            return build_fn(self, *args)
        if (build_fn, args) not in self._stored:
            self._stored[build_fn, args] = self._scratch.store(build_fn(self, *args))
        return self._stored[build_fn, args]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
