"""Helpers for starting file streams and applying each micro-batch to tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from frostdock.operators.grouping import combine_measures, union_by_name
from frostdock.operators.joins import anti_join
from frostdock.sources.files import NO_FILE_AGE_LIMIT_OPTIONS
from frostdock.sources.schemas import INPUT_SCHEMAS, to_ddl
from frostdock.sources.scratch import ScratchDirectory
from frostdock.sources.tables import StoredTable, Transform


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent table writes.

    Spark replays a batch after a failure, so each table records its last committed batch ID. A
    table can be written once per batch; further writes for the same batch are skipped.

    Attributes:
        scratch: Storage for intermediate results, deleted when the batch ends.
    """

    rows: DataFrame
    number: int
    scratch: ScratchDirectory

    def rewrite(
        self, table: StoredTable, affected_df: DataFrame, transform: Transform
    ) -> None:
        """Call ``StoredTable.rewrite`` unless the table has already committed this batch."""
        last_batch_id = int(table.resume().get("batch", -1))
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of the checkpoint; stream into a new table"
            )
        if last_batch_id < self.number:
            table.rewrite(affected_df, transform, {"batch": self.number})

    def add_to_totals(
        self, table: StoredTable, increments_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Add the non-key columns to the table's running totals per key, including null keys."""
        increments_df = self.scratch.store(increments_df)
        self.rewrite(
            table,
            increments_df,
            lambda existing_df: combine_measures([existing_df, increments_df], keys),
        )


def read_input_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new files from the input table ``<data_dir>/<table_name>.parquet``."""
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table_name]))
    # The file source rejects a path to a single file, but accepts a glob matching only that file.
    pattern = f"{data_dir}/{{{table_name}.parquet}}"
    return reader.options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    ).parquet(pattern)


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    output: str,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch, resuming from the checkpoint under ``output``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until it is stopped.
    Without one, it processes all available data and terminates.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so several steps can use it without re-running the stream's stateful
        # operators. Read it back in the job's own session, because the cloned streaming session may
        # have adaptive query execution, which handles skewed joins, disabled.
        with ScratchDirectory(spark, "batch") as scratch:
            batch_handler(MicroBatch(scratch.store(batch_df), batch_id, scratch))

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output}/_checkpoint").start()


def open_result_table(
    template_df: DataFrame, output: str, partition_by: Sequence[str]
) -> StoredTable:
    """Open or create a result table with ``template_df``'s schema, readable before data arrives."""
    table = StoredTable(
        template_df.sparkSession, output, dict(template_df.dtypes), partition_by
    )
    if not table.marks():
        table.mark({"batch": -1})
    return table


def start_upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Write a streaming aggregation to a table by upserting the groups that each batch updates."""
    table = open_result_table(aggregated_df, output, partition_by)

    def upsert_batch(batch: MicroBatch) -> None:
        def merge_updates(existing_df: DataFrame) -> DataFrame:
            return union_by_name(
                anti_join(existing_df, batch.rows, keys, nulls_match=True), batch.rows
            )

        batch.rewrite(table, batch.rows, merge_updates)

    return start_stream(
        aggregated_df, upsert_batch, output, trigger_interval, mode="update"
    )
