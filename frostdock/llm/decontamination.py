"""Detect overlap between training documents and benchmark items using winnowing.

The k-gram with the minimum hash in each window of words is selected as a fingerprint (Schleimer,
Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Identical
windows select the same fingerprint, so joining on it produces no false negatives. Each fingerprint
includes the context words its windows can cover, and candidate matches are extended word by word
over that context. The result is therefore exact, and full texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from frostdock.llm.tasks import Columns, chunks, map_partitions
from frostdock.llm.words import NON_ALPHANUMERIC, Words, split_words
from frostdock.operators.joins import lookup_join
from frostdock.sources.scratch import materialize

# ``before`` is the left context in reverse order; ``onward`` starts at the k-gram's ``position``.
_FINGERPRINT_SCHEMA = (
    "fingerprint bigint, window int, before array<binary>, onward array<binary>"
)
_FILTER_BITS = 1 << 26
_POSITION_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class _FingerprintFilter:
    """Fixed-size bitset of benchmark fingerprints: no false negatives and few false positives."""

    bits: np.ndarray

    @staticmethod
    def of(items: DataFrame) -> _FingerprintFilter:
        slots = items.select(
            F.pmod("fingerprint", F.lit(_FILTER_BITS)).cast("int").alias("slot")
        )
        by_cell = slots.groupBy(F.expr("slot div 64").alias("cell"))
        bitmasks = by_cell.agg(
            F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits")
        ).toArrow()
        bits = np.zeros(_FILTER_BITS // 64, np.int64)
        bits[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
        return _FingerprintFilter(bits)

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        slots = fingerprints & (_FILTER_BITS - 1)
        return (self.bits[slots >> 6] >> (slots & 63)) & 1 == 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find all spans of ``text`` that share ``window`` consecutive words with a benchmark item.

    Shorter items must match in full. Words are runs of digits, letters and non-ASCII characters,
    with A-Z lowercased. ``gram``, the number of words per fingerprint, only affects performance.
    Returns ``doc_id``, ``text_hash``, ``n_words``, the matched word count ``n_hit``, the matched
    ``spans`` as word offsets, and the sorted ``item_ids``.

    Null and empty texts have no words, and long texts are never truncated. Rows with the same id
    (including null) and text count as one document. Items with a null ``item_id`` still match but
    are omitted from ``item_ids``. An empty benchmark yields no matches; empty input yields no rows.
    """
    item_texts = benchmark.select("item_id", "text")
    item_id_ddl = item_texts.select("item_id").schema.toNullable().toDDL()
    winnow_items = partial(_winnow_items, window, gram)
    items = map_partitions(
        item_texts, winnow_items, f"{item_id_ddl}, {_FINGERPRINT_SCHEMA}"
    )
    items = materialize(items.distinct(), "benchmark-fingerprints")
    windows = [row["window"] for row in items.select("window").distinct().collect()]

    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _FingerprintFilter.of(items)
    )
    probes = map_partitions(
        docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("text").alias("text_hash"),
            "text",
        ),
        partial(_winnow_documents, broadcast_filter, windows, gram),
        f"doc_id bigint, text_hash bigint, n_words bigint, position int, {_FINGERPRINT_SCHEMA}",
    )
    # Word-count rows have no fingerprint. Give each a synthetic join key to avoid null-key skew.
    synthetic_key = F.xxhash64("doc_id", "text_hash")
    probes = probes.withColumn("fingerprint", F.coalesce("fingerprint", synthetic_key))
    items = items.withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    return _summarise_hits(
        _extend_matches(lookup_join(probes, items, ["fingerprint", "window"]))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop rows for which ``find_contamination`` reports a match, preserving all columns."""
    matches = find_contamination(docs, benchmark, window, gram).filter("n_hit > 0")
    flagged = materialize(matches.select("doc_id", "text_hash"), "contaminated")
    same_text = F.xxhash64(docs["text"]) == flagged["text_hash"]
    return docs.join(
        flagged, docs["doc_id"].eqNullSafe(flagged["doc_id"]) & same_text, "left_anti"
    )


def winnow(hashes: np.ndarray, window_starts: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each window of ``width`` hashes.

    Hashes are compared by their upper 32 bits, with ties broken by the rightmost position.
    """
    sort_keys = hashes | _POSITION_MASK
    sort_keys -= np.arange(len(hashes), dtype=np.uint64)
    rolling_min = sort_keys[: max(len(sort_keys) - width + 1, 0)].copy()
    for offset in range(1, width):
        np.minimum(
            rolling_min, sort_keys[offset : offset + len(rolling_min)], out=rolling_min
        )
    selected = rolling_min[window_starts]
    return (~selected[run_starts(selected)] & _POSITION_MASK).astype(np.int64)


def _winnow_items(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for items in chunks(batches):
        words = split_words(items["text"], NON_ALPHANUMERIC)
        window_sizes = np.minimum(words.counts, window)
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            positions, fingerprints = _compute_fingerprints(
                words, window_sizes == size, size, gram
            )
            item_idx, columns = _with_context(
                words, positions, fingerprints, size, gram
            )
            yield {"item_id": items["item_id"].take(item_idx), **columns}


def _winnow_documents(
    sieve: Broadcast[_FingerprintFilter],
    windows: list[int],
    gram: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for docs in chunks(batches):
        words = split_words(docs["text"], NON_ALPHANUMERIC)
        keys = {name: docs[name] for name in ("doc_id", "text_hash")}
        yield {**keys, "n_words": words.counts}
        for window in windows:
            positions, fingerprints = _compute_fingerprints(
                words, words.counts >= window, window, gram
            )
            is_candidate = sieve.value.passes(fingerprints)
            doc_idx, columns = _with_context(
                words, positions[is_candidate], fingerprints[is_candidate], window, gram
            )
            yield {**{name: key.take(doc_idx) for name, key in keys.items()}, **columns}


def _compute_fingerprints(
    words: Words, text_mask: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint word positions and hashes for the texts selected by ``text_mask``."""
    gram = min(gram, window)
    hashes = hash_ngrams(words.hashes, gram)
    window_starts = concat_ranges(
        words.offsets[:-1][text_mask], words.counts[text_mask] - window + 1
    )
    positions = winnow(hashes, window_starts, window - gram + 1)
    return positions, hashes[positions].view(np.int64)


def _with_context(
    words: Words,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    window: int,
    gram: int,
) -> tuple[np.ndarray, Columns]:
    text_idx = np.searchsorted(words.offsets, positions, "right") - 1
    relative_positions = positions - words.offsets[text_idx]
    left_lengths = np.minimum(relative_positions, max(window - gram, 0))
    right_lengths = np.minimum(words.counts[text_idx] - relative_positions, window)
    left_context = words.strings(-concat_ranges(1 - positions, left_lengths))
    right_context = words.strings(concat_ranges(positions, right_lengths))
    return text_idx, {
        "fingerprint": fingerprints,
        "window": np.full(len(text_idx), window),
        "position": relative_positions,
        "before": pa.LargeListArray.from_arrays(
            lengths_to_offsets(left_lengths), left_context
        ),
        "onward": pa.LargeListArray.from_arrays(
            lengths_to_offsets(right_lengths), right_context
        ),
    }


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Add the ``span`` of matching words around each fingerprint, if it covers a full window."""
    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = F.col("position") + _common_prefix_length("onward", "item_onward")
    extended = candidates.withColumn(
        "span", F.struct(start.alias("start"), end.alias("end"))
    )
    covers_window = F.col("span.end") - F.col("span.start") >= F.col("window")
    return extended.withColumns(
        {name: F.when(covers_window, F.col(name)) for name in ("span", "item_id")}
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the longest common prefix of two array columns."""
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1


def _summarise_hits(hits: DataFrame) -> DataFrame:
    per_document = hits.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set("span").alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    span_positions = F.transform(
        "spans", lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    hit_col = F.col("hit")
    starts = F.filter(
        hit_col, lambda pos, i: ~F.get(hit_col, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(hit_col, lambda pos, i: ~F.get(hit_col, i + 1).eqNullSafe(pos + 1))
    merged_spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
    hit_positions = F.sort_array(F.array_distinct(F.flatten(span_positions)))
    return per_document.withColumn("hit", hit_positions).select(
        "doc_id",
        "text_hash",
        "n_words",
        F.size(hit_col).cast("bigint").alias("n_hit"),
        merged_spans.alias("spans"),
        "item_ids",
    )
