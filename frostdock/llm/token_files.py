"""Store a corpus as grammar-compressed token ids, with random-access reads.

A corpus is a directory containing two Parquet tables. ``shards`` has one row per shard of
consecutive documents: its ``grammar`` (see ``Grammar.to_bytes``), the ``doc_ids`` and
``doc_tokens`` of its documents, its ``n_tokens``, and its ``start_in_part`` offset within the
partition (``part``) written by one task. ``parts`` holds each partition's global offset,
``part_start``. It is written last, so a corpus without it is incomplete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostdock.llm.arrays import lengths_to_offsets, run_starts
from frostdock.llm.grammar import Grammar
from frostdock.llm.identity import number_duplicates
from frostdock.llm.tasks import Columns, chunks, map_partitions, pack_binary
from frostdock.llm.tokens import ENCODING_CHUNK_BYTES, TextEncoder

_SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>,"
    " doc_tokens array<bigint>, grammar binary"
)
_PART_SCHEMA = "part int, part_start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Shard rows are large. Small row groups limit how many of them readers and writers hold in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, path: str, shard_tokens: int = 1 << 20
) -> None:
    """Tokenize each ``text`` and write the token ids to a new directory, ordered by ``doc_id``.

    A shard ends no later than the document that brings it to ``shard_tokens``; documents are never
    split, however long. A null or empty text encodes to just the end token. Each row is a separate
    document: duplicate ids are written consecutively in input order, and null ids sort last.
    Empty input produces an empty corpus. An existing corpus is never overwritten.
    """
    spark = docs.sparkSession
    sort_order = F.asc_nulls_last("doc_id"), F.asc("repeat")
    sorted_docs = (
        number_duplicates(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id")
        .repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    compress = partial(
        _compress_shards, spark.sparkContext.broadcast(encoder), shard_tokens
    )
    shards = map_partitions(sorted_docs, compress, _SHARD_SCHEMA)
    shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{path}/shards")

    written_shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    part_sizes = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and binary ``ids``."""
    return map_partitions(
        _read_shards(spark, path), _decode_documents, _DOCUMENT_SCHEMA
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at corpus offsets ``[start, stop)``, decoding only that range.

    Returns a ``start`` offset and binary ``ids`` for each shard that overlaps the range.
    """
    shard_end = F.col("start") + F.col("n_tokens")
    overlapping_shards = _read_shards(spark, path).filter(
        F.greatest("start", F.lit(start)) < F.least(shard_end, F.lit(stop))
    )
    decode = partial(_decode_range, start, stop)
    return map_partitions(
        overlapping_shards.select("start", "n_tokens", "grammar"),
        decode,
        "start bigint, ids binary",
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    start = F.col("part_start") + F.col("start_in_part")
    # Safe to broadcast: parts has at most one row per shuffle partition.
    return shards.join(F.broadcast(parts), "part").withColumn("start", start)


def _compress_shards(
    encoder: Broadcast[TextEncoder],
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    start_in_part = 0
    for docs in chunks(batches, chunk_bytes=ENCODING_CHUNK_BYTES):
        ids, offsets = encoder.value.encode(docs["text"])
        num_shards = -(-len(ids) // shard_tokens)
        for start, end in pairwise(
            [*run_starts(offsets[:-1] * num_shards // len(ids)), len(docs)]
        ):
            shard = ids[offsets[start] : offsets[end]]
            yield {
                "part": docs["part"][:1],
                "start_in_part": [start_in_part],
                "n_tokens": [len(shard)],
                "doc_ids": [docs["doc_id"][start:end].to_pylist()],
                "doc_tokens": [np.diff(offsets[start : end + 1])],
                "grammar": [Grammar.compress(shard).to_bytes()],
            }
            start_in_part += len(shard)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for shard in _iter_shards(batches):
        lengths = np.array(shard["doc_tokens"])
        offsets = lengths_to_offsets(lengths)
        ids = Grammar.from_bytes(shard["grammar"]).decode(0, shard["n_tokens"])
        yield {
            "doc_id": shard["doc_ids"],
            "start": shard["start"] + offsets[:-1],
            "n_tokens": lengths,
            "ids": pack_binary(ids, offsets),
        }


def _decode_range(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard in _iter_shards(batches):
        local_start = max(start - shard["start"], 0)
        local_stop = min(stop - shard["start"], shard["n_tokens"])
        ids = Grammar.from_bytes(shard["grammar"]).decode(local_start, local_stop)
        yield {"start": [shard["start"] + local_start], "ids": [ids.tobytes()]}


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in chunks(batches, "grammar"):
        yield from chunk.to_pylist()
