"""Partitioned Parquet tables with atomic commits.

Spark has no MERGE or DELETE for plain Parquet, and an interrupted overwrite loses the existing
rows. Each update therefore writes the affected partitions to new directories, and then commits a
single manifest that maps every partition to its active directory::

    <table>/write-<id>/_partition=<label>/part-*.parquet
    <table>/_versions/00000007.json

The manifest also holds commit metadata (``marks``), which jobs use to record completed work. Data
and metadata become visible atomically, so a restarted job can apply each input exactly once. Files
are never deleted, and a table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostdock.periods import Month, Period
from frostdock.sources import catalog
from frostdock.sources.feeds import Schema
from frostdock.sources.files import HadoopDirectory, escape_glob_path
from frostdock.sources.schemas import to_ddl, create_empty_df

CommitMetadata = Mapping[str, str | int | list[str]]
Transform = Callable[[DataFrame], DataFrame]
Revision = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

_PARTITION_COLUMN = "_partition"
# Readers split files only at row group boundaries, and a default one holds millions of narrow rows.
_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 100_000}


@dataclass(frozen=True)
class _Manifest:
    number: int
    layout: Schema | None
    partition_by: Sequence[str]
    writes: dict[str, str] = field(default_factory=dict)
    marks: CommitMetadata = field(default_factory=dict)
    published_as: str | None = None

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        labels = self.writes if partitions is None else self.writes.keys() & partitions
        return [
            f"{self.writes[label]}/{_PARTITION_COLUMN}={label}"
            for label in sorted(labels)
        ]


class StoredTable:
    """A versioned Parquet table stored in a directory.

    Args:
        layout: The table schema before the first write. After that, the stored schema is used.
        partition_by: SQL expressions that determine a row's partition. For a merge they must
            depend only on the merge key. An existing table keeps its stored partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Schema | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = HadoopDirectory(spark, f"{self.path}/_versions")
        self._blank = self._last_seen = _Manifest(0, layout, partition_by)

    def exists(self) -> bool:
        return self._current().number > 0

    def marks(self) -> CommitMetadata:
        return self._current().marks

    def resume(self) -> CommitMetadata:
        """Repair a catalog entry left stale by a failure and return the metadata to resume from."""
        self._point_name_at(self._current())
        return self.marks()

    def partitions(self) -> set[str]:
        """Return the labels of the non-empty partitions."""
        return set(self._current().writes)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the labels of the partitions that the rows of ``df`` belong to."""
        values_df = df.select(
            _concat_partition_values(self._current()).alias("joined")
        ).distinct()
        return {
            label
            for (label,) in values_df.select(
                _partition_label(F.col("joined"))
            ).collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions, unaffected by later commits."""
        manifest = self._current()
        if manifest.layout is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        paths = [
            escape_glob_path(f"{self.path}/{name}")
            for name in manifest.folders(partitions)
        ]
        if not paths:
            return create_empty_df(self.spark, manifest.layout)
        return self.spark.read.schema(to_ddl(manifest.layout)).parquet(*paths)

    def mark(self, marks: CommitMetadata) -> None:
        """Commit metadata without changing any data."""
        self._commit(self._current(), marks)

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the table's data and commit metadata. The schema may change."""
        previous = self._current()
        empty_manifest = replace(
            self._blank, number=previous.number, published_as=previous.published_as
        )
        self._commit(self._with_rows(empty_manifest, df), marks)

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Transform,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Rewrite the partitions that ``affected_df`` falls in, without reading any others.

        ``transform`` receives their existing rows and returns the replacement rows. If it raises,
        the table is left unchanged.
        """
        base = self._current()
        partitions = self.partitions_of(affected_df)
        self._replace_where(
            base, partitions.__contains__, transform(self.read(partitions)), marks
        )

    def revise(
        self,
        affected_df: DataFrame,
        transform: Revision,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Like ``rewrite``, but optimized for updates that leave most rows unchanged.

        ``transform`` returns two DataFrames: the new or updated rows, and the unchanged rows. The
        unchanged rows are already grouped by partition, so they are copied without a shuffle.
        """
        base = self._current()
        partitions = self.partitions_of(affected_df)
        changed_df, unchanged_df = transform(self.read(partitions))
        self._replace_where(
            base, partitions.__contains__, changed_df, marks, unchanged_df
        )

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        self.rewrite(df, lambda existing_df: existing_df.unionByName(df), marks)

    def publish(self, name: str) -> None:
        """Register the table in the catalog for SQL access. Every commit refreshes the entry."""
        self._commit(replace(self._current(), published_as=name), None)

    def superseded_folders(self) -> list[str]:
        """List directories unused by the table or its staging table. Call only when no job runs."""
        table_dir = HadoopDirectory(self.spark, self.path)
        active_dirs = set(self._current().folders())
        all_dirs = (
            f"{write_dir}/{name}"
            for write_dir in table_dir.names("write-*")
            for name in table_dir.names(f"{write_dir}/{_PARTITION_COLUMN}=*")
        )
        unused_dirs = [
            f"{self.path}/{name}" for name in all_dirs if name not in active_dirs
        ]
        if table_dir.exists("_staging"):
            unused_dirs += StoredTable(
                self.spark, f"{self.path}/_staging"
            ).superseded_folders()
        return unused_dirs

    def _replace_where(
        self,
        base: _Manifest,
        should_replace: Callable[[str], bool],
        df: DataFrame,
        marks: CommitMetadata | None,
        unchanged_df: DataFrame | None = None,
    ) -> None:
        retained_writes = {
            label: write_dir
            for label, write_dir in base.writes.items()
            if not should_replace(label)
        }
        if base.writes and dict(df.dtypes) != base.layout:
            raise ValueError(
                f"{self.path} holds {base.layout}, and cannot take {df.dtypes}"
            )
        staged = self._with_rows(base, df, unchanged_df)
        if unexpected_partitions := [
            label for label in staged.writes if not should_replace(label)
        ]:
            raise ValueError(
                f"rows for {self.path} lie outside what they replace, in {unexpected_partitions}"
            )
        self._commit(replace(staged, writes=retained_writes | staged.writes), marks)

    def _with_rows(
        self, base: _Manifest, df: DataFrame, unchanged_df: DataFrame | None = None
    ) -> _Manifest:
        """Write ``df`` and any ``unchanged_df``, and return a manifest covering only that data."""
        write_dir = f"write-{uuid.uuid4().hex}"
        label = _partition_label(_concat_partition_values(base), base.writes)
        output_df = df.withColumn(_PARTITION_COLUMN, label)
        if base.partition_by:
            # Unlike repartition, a rebalance splits skewed partitions and coalesces small ones.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if unchanged_df is not None:
            output_df = output_df.unionByName(
                unchanged_df.withColumn(_PARTITION_COLUMN, label)
            )
        path = f"{self.path}/{write_dir}"
        output_df.write.options(**_ROW_GROUP_OPTIONS).partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        partition_dirs = HadoopDirectory(self.spark, path).names(
            f"{_PARTITION_COLUMN}=*"
        )
        writes = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): write_dir
            for name in partition_dirs
        }
        return replace(base, layout=dict(df.dtypes), writes=writes)

    def _commit(self, staged: _Manifest, marks: CommitMetadata | None) -> None:
        manifest = replace(
            staged, number=staged.number + 1, marks={**staged.marks, **(marks or {})}
        )
        self._versions.publish_text(
            _version_file_name(manifest.number), json.dumps(asdict(manifest))
        )
        self._point_name_at(manifest)

    def _point_name_at(self, manifest: _Manifest) -> None:
        if manifest.published_as and manifest.layout:
            root = HadoopDirectory(self.spark, self.path).qualified_path()
            catalog.publish_folders(
                self.spark,
                manifest.published_as,
                manifest.layout,
                root,
                manifest.folders(),
            )

    def _current(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so no file listing is needed."""
        version, step = self._last_seen.number, 1
        while step:
            if self._versions.exists(_version_file_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > self._last_seen.number:
            self._last_seen = _Manifest(
                **json.loads(self._versions.read_text(_version_file_name(version)))
            )
        return self._last_seen


class MonthlyTable(StoredTable):
    """A table partitioned by month, with non-null ``year`` and ``month`` columns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            partition_by=[month_partition_expr("make_date(year, month, 1)")],
        )

    def read_period(self, period: Period) -> DataFrame:
        return self.read(
            [label for label in self.partitions() if Month.parse(label) in period]
        )

    def replace_period(
        self, df: DataFrame, period: Period, marks: CommitMetadata | None = None
    ) -> None:
        """Overwrite the period's partitions with ``df``, leaving other months' files untouched.

        Unlike Spark's dynamic partition overwrite, this also clears months of the period that have
        no rows in ``df``. Rows outside the period raise an error.
        """

        def is_in_period(label: str) -> bool:
            return label != "null" and Month.parse(label) in period

        metadata = {f"period {period}": "replaced", **(marks or {})}
        self._replace_where(self._current(), is_in_period, df, metadata)

    def has_period(self, period: Period) -> bool:
        """Return whether a single run has computed the whole period, even if it wrote no rows."""
        period_entries = (
            key.split() for key in self.marks() if key.startswith("period ")
        )
        return any(
            Period.parse(replaced_period).covers(period)
            for _, replaced_period in period_entries
        )


def month_partition_expr(time_expr: str) -> str:
    """Return SQL that maps a date or timestamp to a month partition label such as ``2022-09``."""
    return f"regexp_replace(string(date({time_expr})), '-..$', '')"


def _concat_partition_values(manifest: _Manifest) -> Column:
    values = [
        F.expr(f"coalesce(string({expr}), 'null')") for expr in manifest.partition_by
    ]
    return F.lower(F.concat_ws("_", *values)) if values else F.lit("all")


def _partition_label(raw_label: Column, known_labels: Collection[str] = ()) -> Column:
    """Sanitize partition values into directory names. Values that collide share a partition.

    Values in ``known_labels`` are already sanitized, so they skip the regular expression.
    """
    sanitized = F.regexp_replace(F.substring(raw_label, 1, 100), "^$|[^a-z0-9-]", "_")
    return (
        F.when(raw_label.isin(*known_labels), raw_label).otherwise(sanitized)
        if known_labels
        else sanitized
    )


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"
