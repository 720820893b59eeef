"""Pack tokenised documents into fixed-length training sequences."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from frostdock.llm.identity import number_duplicates
from frostdock.llm.tasks import Columns, map_chunks, map_groups, pack_binary
from frostdock.llm.tokens import ENCODING_CHUNK_BYTES, TOKEN_ID, TextEncoder

_PIECE_SCHEMA = "doc_id bigint, group bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_SEQUENCE_IDS_PER_GROUP = 1 << 32


class TournamentTree:
    """Tracks the remaining capacity of each bin. Internal nodes hold the maximum of their children.

    This finds the first bin that fits an item in logarithmic time (Johnson, "Fast Algorithms for
    Bin Packing", 1974).
    """

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << (num_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and the offset in it."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no bin has room for {size} tokens")
        while node < self._first_leaf:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def tokenize_and_split(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int,
    docs_per_group: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, splitting it into pieces only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``ids`` as binary, and the document's random ``group``, determined by ``seed``.

    Null or empty text produces one piece containing the end-of-document id. Every row is a separate
    document, even if its id is null or duplicated, and duplicates are distributed across groups
    like any other row. Empty input produces no pieces.
    """
    num_groups = max(1, math.ceil(docs.count() / docs_per_group))
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "repeat"), F.lit(num_groups))
    grouped_df = number_duplicates(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id"
    ).select("doc_id", group.alias("group"), "text")
    split_chunk = partial(
        _tokenize_and_split_chunk,
        docs.sparkSession.sparkContext.broadcast(encoder),
        capacity,
    )
    return map_chunks(
        grouped_df, split_chunk, _PIECE_SCHEMA, chunk_bytes=ENCODING_CHUNK_BYTES
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` by first-fit decreasing bin packing within each ``group``.

    Ties on ``length`` are broken by ``doc_id`` and ``start``. Other columns are carried through the
    shuffle, so drop ``ids`` first if only the packing plan is needed. An existing plan is replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = f"{pieces.schema.toNullable().toDDL()}, sequence_id bigint, offset bigint"
    return map_groups(
        pieces, ["group"], partial(_first_fit_decreasing, capacity), schema
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    The binary ``ids`` column holds ``n_tokens`` token ids, padded to ``capacity``. ``pieces`` lists
    the document boundaries, for building attention masks.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, capacity * TOKEN_ID.itemsize, padding).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _tokenize_and_split_chunk(
    encoder: Broadcast[TextEncoder], capacity: int, docs: pa.RecordBatch
) -> Columns:
    ids, offsets = encoder.value.encode(docs["text"])
    doc_tokens = np.diff(offsets)
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = segment_ids(piece_counts)
    starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "group": docs["group"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": pack_binary(ids, lengths_to_offsets(lengths)),
    }


def _first_fit_decreasing(capacity: int, pieces: pa.Table) -> Columns:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]
    pieces = pieces.sort_by(sort_keys)
    tree = TournamentTree(len(pieces), capacity)
    bins, offsets = zip(*map(tree.place, pieces["length"].to_pylist()))
    sequence_ids = pieces["group"][0].as_py() * _SEQUENCE_IDS_PER_GROUP + np.array(bins)
    input_columns = dict(zip(pieces.column_names, pieces.columns))
    return {**input_columns, "sequence_id": sequence_ids, "offset": np.array(offsets)}
