"""An append-only log of streamed rows, stored in daily partitions instead of Spark's state store."""

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.operators.joins import lookup_join
from frostdock.operators.skew import task_count
from frostdock.sources.files import HadoopDirectory, escape_glob_path
from frostdock.sources.schemas import to_ddl, create_empty_df
from frostdock.streaming.batches import MicroBatch


class RowLog:
    """A Parquet log with the schema of ``template_df``, partitioned by the date of ``time_column``.

    Rows are stored at ``<path>/day=<date>/write=<batch>-<id>``, so a batch scans only the days it
    needs, regardless of history size. It reads only earlier batches, so a retry sees the same rows.
    Only the attempt named in the commit marker ``_written/<batch>`` is visible to readers, which
    hides partial writes from failed attempts.
    """

    def __init__(self, template_df: DataFrame, path: str, time_column: str) -> None:
        self._spark = template_df.sparkSession
        self._layout = dict(template_df.dtypes)
        self._folder = HadoopDirectory(self._spark, path)
        self._time_column = time_column

    def add(self, batch: MicroBatch, df: DataFrame) -> None:
        """Append the batch's rows, unless a previous attempt has already committed them."""
        if self._folder.exists(_commit_marker_path(batch.number)):
            return
        write_id = f"{batch.number}-{uuid.uuid4().hex}"
        (
            df.withColumns(
                {"day": F.to_date(self._time_column), "write": F.lit(write_id)}
            )
            .repartitionByRange(task_count(self._spark), "day", F.hash(*df.columns))
            .write.partitionBy("day", "write")
            .parquet(self._folder.path, mode="append")
        )
        self._folder.publish_text(_commit_marker_path(batch.number), write_id)

    def add_unseen(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Deduplicate within the batch and against earlier ones, then log and return new rows."""
        seen_df = self.earlier(batch, times=df.select(self._time_column))
        new_df = lookup_join(
            df.distinct(), seen_df, df.columns, "left_anti", nulls_match=True
        )
        new_df = batch.scratch.store(new_df)
        self.add(batch, new_df)
        return new_df

    def earlier(
        self, batch: MicroBatch, times: DataFrame, days_apart: Sequence[int] = (0,)
    ) -> DataFrame:
        """Read earlier batches' rows for the dates in ``times``, offset by ``days_apart``."""
        days = get_offset_days(times, days_apart).collect() if batch.number else []

        @cache
        def is_visible(write_id: str) -> bool:
            batch_number = int(write_id.partition("-")[0])
            return (
                batch_number < batch.number
                and self._folder.read_text(_commit_marker_path(batch_number))
                == write_id
            )

        paths = [
            escape_glob_path(f"{self._folder.path}/day={day}/{name}")
            for (day,) in days
            for name in self._folder.names(f"day={day}/write=*")
            if is_visible(name.removeprefix("write="))
        ]
        if not paths:
            return create_empty_df(self._spark, self._layout)
        return self._spark.read.schema(to_ddl(self._layout)).parquet(*paths)


def get_offset_days(times: DataFrame, days_apart: Sequence[int]) -> DataFrame:
    """Offset the first column of ``times`` by ``days_apart`` and return distinct date strings."""
    offset_dates = F.array(
        [F.date_add(F.to_date(times[0]), offset) for offset in days_apart]
    )
    return times.select(
        F.explode(offset_dates.cast("array<string>")).alias("day")
    ).distinct()


def _commit_marker_path(batch_number: int) -> str:
    return f"_written/{batch_number}"
