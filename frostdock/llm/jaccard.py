"""An exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Documents with identical shingle sets form an equivalence class, which is deduplicated to one
   representative.
2. Each shingle's document frequency is computed. Shingles that occur in exactly the same documents
   are merged into one weighted *token*, and tokens are sorted by ascending frequency. Sets with too
   few shared shingles to reach the threshold are pruned, which removes most of a corpus.
3. Two similar sets share a token within a short prefix of both. Each such token is assigned to a
   *hub*, the lowest-id set with it in its prefix, and each set is routed to the hubs of its prefix.
4. A hub's sets are joined using a prefix tree. A large hub is split into blocks, and each pair of
   blocks forms a *tile* that is processed by one task.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.functions.measures import coalesce_zero
from frostdock.llm.arrays import (
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
    run_starts,
)
from frostdock.llm.identity import deduplicate_by_key
from frostdock.llm.links import (
    LINK_COUNT_SCHEMA,
    assign_clusters,
    repartition_by_tile,
    tally,
)
from frostdock.llm.set_trie import OrderedSets, find_similar_pairs
from frostdock.llm.tasks import (
    Columns,
    chunks,
    map_chunks,
    map_cogroups,
    map_groups,
    map_partitions,
    pack_binary,
    unpack_binary,
)
from frostdock.llm.words import WHITE_SPACE, split_words
from frostdock.operators.joins import lookup_join
from frostdock.sources.scratch import ScratchDirectory, materialize

# Target bucket size for counting postings. A posting is a (shingle, document) pair.
_POSTINGS_PER_BUCKET = 1 << 20
_MIN_BUCKETS = 128
# A hot shingle has at least 1 / _HOT_SHARE of all postings, so at most _HOT_SHARE shingles are hot.
_HOT_SHARE = 1 << 20
# Offset added to the counts of hot shingles so that they sort last. Their counts are lower bounds.
_HOT_FREQUENCY = 1 << 48
_TILE_KEYS = ["hub", "first_block", "second_block"]
_DIGEST_COLUMNS = ["digest", "second_digest"]


@dataclass(frozen=True)
class JaccardJoin:
    """Matching and partitioning settings for the Jaccard join.

    Attributes:
        threshold: Minimum Jaccard similarity for two sets to be linked, in (0, 1].
        shingle_words: Words per shingle. Text is split on ASCII whitespace, and A-Z are lowercased.
        block_tokens: Target number of tokens per block. Does not affect the result.
        min_hot_postings: Minimum number of postings for a shingle to be salted across all buckets.
            Does not affect the result.
    """

    threshold: Fraction = Fraction(8, 10)
    shingle_words: int = 5
    block_tokens: int = 200_000
    min_hot_postings: int = 1000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")


def cluster_documents(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``n_links`` and ``component_id``.

    ``component_id`` is the smallest id in the cluster. ``text`` is never truncated, and a text
    shorter than a shingle counts as one shingle. Null and blank texts are never linked. Neither are
    rows with a null id, whose component is null. Duplicate ids are treated as one document, using
    the maximum ``text`` value. The threshold is inclusive. Empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return _link(deduplicate_by_key(texts, "doc_id", "text"), config)


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the lowest-id row of each cluster from ``cluster_documents``, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    clustered = _link(docs.select(F.col("doc_id").cast("bigint"), "text"), config)
    duplicates = materialize(
        clustered.where("doc_id != component_id").select("doc_id"), "duplicates"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _link(texts: DataFrame, config: JaccardJoin) -> DataFrame:
    shingle_stats = map_partitions(
        texts,
        partial(_collect_shingle_stats, config.shingle_words),
        "doc_id bigint, lot bigint, n_shingles bigint, digest bigint, second_digest bigint,"
        " shingle bigint, postings bigint",
    )
    shingle_stats = materialize(shingle_stats, "shingle-census")
    doc_stats = shingle_stats.where(F.isnull("shingle")).drop("shingle", "postings")
    by_digest = doc_stats.dropna().groupBy(_DIGEST_COLUMNS)
    classes = by_digest.agg(
        F.min("doc_id").alias("representative"),
        F.min_by("lot", "doc_id").alias("lot"),
        F.max("n_shingles").alias("size"),
        F.count("*").alias("copies"),
    )
    with ScratchDirectory(texts.sparkSession, "ordered-sets") as scratch:
        ordered_sets = scratch.store(
            _build_ordered_sets(texts, shingle_stats, classes, config)
        )
        routes = scratch.store(_route_by_prefix(ordered_sets))
        tiles = _build_tiles(ordered_sets, routes, config.block_tokens)
        link_counts = map_groups(
            tiles, _TILE_KEYS, partial(_join_tile, config.threshold), LINK_COUNT_SCHEMA
        )
        clustered = assign_clusters(classes, link_counts).select(
            *_DIGEST_COLUMNS, "n_links", "component_id"
        )
    return lookup_join(doc_stats, clustered, _DIGEST_COLUMNS).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        coalesce_zero("n_links").alias("n_links"),
    )


def _build_ordered_sets(
    texts: DataFrame, shingle_stats: DataFrame, classes: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return the representatives that may have a match, with shared tokens in global order."""
    total_postings = shingle_stats.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(_MIN_BUCKETS, math.ceil(total_postings / _POSTINGS_PER_BUCKET))
    hot = (
        shingle_stats.groupBy("shingle")
        .agg(F.sum("postings").alias("postings"))
        .where(
            F.col("postings")
            >= max(config.min_hot_postings, total_postings / _HOT_SHARE)
        )
        .toArrow()
    )
    hot = pd.Series(hot["postings"].to_numpy(), hot["shingle"].to_numpy())
    hot = texts.sparkSession.sparkContext.broadcast(hot)

    postings = map_chunks(
        texts.where(F.isnotnull("doc_id")),
        partial(_build_postings, config.shingle_words, hot, buckets),
        "bucket bigint, docs binary, shingles binary",
    )
    shared = map_groups(
        postings,
        ["bucket"],
        partial(_find_shared_tokens, hot, buckets),
        "bucket bigint, docs binary, tokens binary, frequencies binary, weights binary",
    )
    return map_cogroups(
        classes.drop(*_DIGEST_COLUMNS).withColumn("bucket", F.col("lot") % buckets),
        shared,
        "bucket",
        partial(_sort_bucket_tokens, config.threshold),
        "representative bigint, copies bigint, size bigint, length bigint, prefix array<bigint>,"
        " tokens binary, frequencies binary, weights binary",
    )


def _route_by_prefix(ordered_sets: DataFrame) -> DataFrame:
    """Return one row per set and ``hub``, with the prefix tokens assigned to it in ``owns``."""
    prefixes = ordered_sets.select(
        "representative", "length", F.explode("prefix").alias("token")
    )
    hubs = prefixes.groupBy("token").agg(
        F.min("representative").alias("hub"), F.count("*").alias("sets")
    )
    return (
        lookup_join(prefixes, hubs.where("sets > 1"), ["token"], "inner")
        .groupBy("representative", "length", "hub")
        .agg(F.collect_list("token").alias("owns"))
    )


def _build_tiles(
    ordered_sets: DataFrame, routes: DataFrame, block_tokens: int
) -> DataFrame:
    # Apply a minimum set length to bound the number of pairs per tile as well as its tokens.
    load = F.sum(F.greatest("length", F.lit(200)))
    num_blocks = F.least(F.ceil(load / block_tokens), F.count("*"))
    hubs = routes.groupBy("hub").agg(num_blocks.alias("blocks"))
    members = (
        lookup_join(routes.drop("length"), hubs, ["hub"], "inner")
        .join(ordered_sets.drop("prefix"), "representative")
        .withColumn("block", F.pmod(F.xxhash64("representative"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("second_block", F.greatest("block", "other"))
    )
    return repartition_by_tile(members, _TILE_KEYS)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    words = split_words(texts, WHITE_SPACE)
    starts, counts = words.offsets[:-1], words.counts
    ngram_hashes = hash_ngrams(
        np.pad(words.hashes, (0, shingle_words - 1)), shingle_words
    )
    for length in range(1, shingle_words):
        ngram_hashes[starts[counts == length]] = hash_ngrams(
            words.hashes, length, starts[counts == length]
        )
    counts = np.maximum(counts - shingle_words + 1, counts > 0)
    shingles = ngram_hashes[concat_ranges(starts, counts)].view(np.int64)
    text_idx = segment_ids(counts)
    is_first = ~pd.Index(shingles + text_idx).duplicated()
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def _bucket_hashes(values: np.ndarray) -> np.ndarray:
    """Return uniformly distributed non-negative hashes for bucket assignment."""
    return (mix64(values) >> np.uint64(1)).view(np.int64)


def _collect_shingle_stats(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield per-document statistics, and posting counts for each chunk's frequent shingles."""
    for docs in chunks(batches):
        shingles, sizes = _shingle_sets(docs["text"], shingle_words)
        is_excluded = (sizes == 0) | docs["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        digests = (
            segment_sums(hashes, lengths_to_offsets(sizes))
            for hashes in (shingles, _bucket_hashes(shingles))
        )
        yield {
            "doc_id": docs["doc_id"],
            "lot": _bucket_hashes(docs["doc_id"].fill_null(0).to_numpy()),
            "n_shingles": sizes,
            **{
                name: pa.array(digest, mask=is_excluded)
                for name, digest in zip(_DIGEST_COLUMNS, digests)
            },
        }
        shingle_codes, unique_shingles = pd.factorize(shingles)
        postings = np.bincount(shingle_codes)
        yield {
            "shingle": unique_shingles[postings > 3],
            "postings": postings[postings > 3],
        }


def _build_postings(
    shingle_words: int, hot: Broadcast[pd.Series], buckets: int, docs: pa.RecordBatch
) -> Columns:
    shingles, sizes = _shingle_sets(docs["text"], shingle_words)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), sizes)
    salt = np.where(hot.value.index.get_indexer(shingles) >= 0, doc_ids, 0)
    return _pack_by_bucket(
        _bucket_hashes(shingles + salt), buckets, docs=doc_ids, shingles=shingles
    )


def _find_shared_tokens(
    hot: Broadcast[pd.Series], buckets: int, postings: pa.Table
) -> Columns:
    """Return each document's shared tokens. A token is identified by a hash of its document ids."""
    doc_ids = unpack_binary(postings["docs"], np.int64)
    shingle_codes, shingles = pd.factorize(
        unpack_binary(postings["shingles"], np.int64)
    )
    frequencies = np.bincount(shingle_codes)
    tokens = np.zeros(len(shingles), np.int64)
    np.add.at(tokens, shingle_codes, mix64(doc_ids).view(np.int64))
    # This bucket holds only some of a hot shingle's postings, so keep it as a separate token.
    hot_idx = hot.value.index.get_indexer(shingles)
    is_hot = hot_idx >= 0
    tokens[is_hot] = shingles[is_hot]
    frequencies[is_hot] = _HOT_FREQUENCY + hot.value.to_numpy()[hot_idx[is_hot]]

    shared_idx = np.flatnonzero(frequencies > 1)
    _, first_idx, shingle_counts = np.unique(
        tokens[shared_idx], return_index=True, return_counts=True
    )
    weights = np.zeros(len(shingles), np.int32)
    weights[shared_idx[first_idx]] = shingle_counts
    selected = np.flatnonzero(weights[shingle_codes])
    doc_ids = doc_ids[selected]
    shingle_idx = shingle_codes[selected]
    return _pack_by_bucket(
        _bucket_hashes(doc_ids),
        buckets,
        docs=doc_ids,
        tokens=tokens[shingle_idx],
        frequencies=frequencies[shingle_idx],
        weights=weights[shingle_idx],
    )


def _pack_by_bucket(hashes: np.ndarray, buckets: int, **columns: np.ndarray) -> Columns:
    """Return one row per bucket, with each column's values packed into a binary field."""
    bucket = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    starts = run_starts(bucket[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: pack_binary(column[order], offsets) for name, column in columns.items()
    }
    return {"bucket": bucket[order[starts]], **packed}


def _sort_bucket_tokens(
    threshold: Fraction, classes: pa.Table, shared: pa.Table
) -> Columns:
    ids, copies, sizes = (
        classes[name].to_numpy() for name in ("representative", "copies", "size")
    )
    set_idx = pd.Index(ids).get_indexer(unpack_binary(shared["docs"], np.int64))
    tokens, frequencies = (
        unpack_binary(shared[name], np.int64) for name in ("tokens", "frequencies")
    )
    weights = unpack_binary(shared["weights"], np.int32)

    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    selected = np.flatnonzero(set_idx >= 0)
    selected = selected[frequencies[selected] > copies[set_idx[selected]]]
    is_candidate = (
        np.bincount(set_idx[selected], weights[selected], len(ids)) >= min_overlap
    )
    selected = selected[is_candidate[set_idx[selected]]]
    selected = selected[
        np.lexsort((tokens[selected], frequencies[selected], set_idx[selected]))
    ]

    # Merge the partial weights of each token, as its shingles were counted in different buckets.
    starts = run_starts(set_idx[selected], tokens[selected])
    cumulative_weight = lengths_to_offsets(weights[selected])[
        np.append(starts, len(selected))
    ]
    set_idx, tokens, frequencies = (
        values[selected[starts]] for values in (set_idx, tokens, frequencies)
    )
    lengths = np.bincount(set_idx, minlength=len(ids))[is_candidate]
    offsets = lengths_to_offsets(lengths)
    suffix_weight = (
        np.repeat(cumulative_weight[offsets[1:]], lengths) - cumulative_weight[:-1]
    )
    in_prefix = suffix_weight >= min_overlap[set_idx]
    return {
        "representative": ids[is_candidate],
        "copies": copies[is_candidate],
        "size": sizes[is_candidate],
        "length": lengths,
        "prefix": pa.LargeListArray.from_arrays(
            lengths_to_offsets(in_prefix)[offsets], tokens[in_prefix]
        ),
        "tokens": pack_binary(tokens, offsets),
        "frequencies": pack_binary(frequencies, offsets),
        "weights": pack_binary(np.diff(cumulative_weight).astype(np.int32), offsets),
    }


def _join_tile(threshold: Fraction, members: pa.Table) -> Columns:
    members = members.sort_by("block")
    token_codes, tokens = pd.factorize(unpack_binary(members["tokens"], np.int64))
    frequencies = np.empty_like(tokens)
    weights = np.empty_like(tokens)
    frequencies[token_codes] = unpack_binary(members["frequencies"], np.int64)
    weights[token_codes] = unpack_binary(members["weights"], np.int32)
    order = np.lexsort((tokens, frequencies))
    sets = OrderedSets(
        tokens=np.argsort(order)[token_codes],
        offsets=lengths_to_offsets(members["length"].to_numpy()),
        weights=weights[order],
        sizes=members["size"].to_numpy(),
    )
    is_owned = np.isin(
        tokens[order], members["owns"].combine_chunks().flatten().to_numpy()
    )
    build_rows, probe_rows = (
        np.flatnonzero(members["block"].to_numpy() == members[side][0].as_py())
        for side in ("first_block", "second_block")
    )
    return tally(
        members, *find_similar_pairs(sets, build_rows, probe_rows, is_owned, threshold)
    )
