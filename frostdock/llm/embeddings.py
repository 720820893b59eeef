"""Cluster near-duplicate embeddings using an inverted multi-index.

Each distinct vector is assigned to its nearest cell (its home cell) and also probes cells that are
almost as near. Within a cell, the assigned vectors (residents) are compared with the probing vectors
(visitors) by exact cosine similarity. Large cells are split into tiles, each pairing one block of
residents with one block of visitors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostdock.functions.measures import coalesce_zero
from frostdock.llm.identity import deduplicate_by_key
from frostdock.llm.links import (
    LINK_COUNT_SCHEMA,
    assign_clusters,
    repartition_by_tile,
    tally,
)
from frostdock.llm.multi_index import MultiIndex, normalize_rows
from frostdock.llm.sampling import sample_by_hash
from frostdock.llm.tasks import Columns, map_groups, map_partitions
from frostdock.operators.joins import lookup_join
from frostdock.sources.scratch import ScratchDirectory, materialize

_CELL_KEYS = ["cell", "dimension"]
_TILE_KEYS = [*_CELL_KEYS, "resident_block", "visitor_block"]


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and index settings for the near-duplicate search.

    Attributes:
        min_cosine: Minimum cosine similarity for a pair to be linked.
        target_recall: Target recall for pairs exactly at ``min_cosine``. More similar pairs have
            higher recall.
        cell_size: Approximate number of distinct vectors per index cell.
        sample_values: Maximum number of vector components in the random sample used to fit the
            codebooks.
        block_size: Number of vectors on each side of a tile. Does not affect the result.
    """

    min_cosine: float = 0.95
    target_recall: float = 0.98
    cell_size: int = 256
    sample_values: int = 4_000_000
    block_size: int = 1024
    seed: int = 0


def link_embeddings(
    embeddings_df: DataFrame, config: CosineSearch = CosineSearch()
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links`` and its cluster's minimum id as ``component_id``.

    Cosine similarity is computed in double precision, and exact duplicates are always linked. An
    ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, is never
    linked. Vectors of different dimensions are not linked to each other. Rows with a null id have
    no links and a null component. Rows that share an id are deduplicated, keeping the greatest
    vector. Empty input returns an empty result.
    """
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    )
    digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))
    is_valid = F.isnotnull("vec_id") & _is_finite_nonzero(F.col("vector"))
    vectors_df = deduplicate_by_key(vectors_df, "vec_id", "vector").withColumn(
        "digest", F.when(is_valid, digest)
    )
    by_digest = vectors_df.filter(F.isnotnull("digest")).groupBy("digest")
    distinct_df = by_digest.agg(
        F.min("vec_id").alias("representative"),
        F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"),
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")
    with ScratchDirectory(embeddings_df.sparkSession, "multi-index") as scratch:
        indexed_df = scratch.store(_assign_cells(distinct_df.drop("digest"), config))
        # Materialize the block counts so Spark knows their size and can join without shuffling the vectors.
        block_counts_df = scratch.store(
            _count_blocks_per_cell(indexed_df, config.block_size)
        )
        tiles_df = _build_tiles(indexed_df, block_counts_df)
        link_counts_df = map_groups(
            tiles_df,
            _TILE_KEYS,
            partial(_verify_candidate_pairs, config.min_cosine),
            LINK_COUNT_SCHEMA,
        )
        clusters_df = assign_clusters(distinct_df.drop("vector"), link_counts_df)
    return lookup_join(vectors_df.drop("vector"), clusters_df, ["digest"]).select(
        "vec_id",
        coalesce_zero("n_links").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _assign_cells(vectors_df: DataFrame, config: CosineSearch) -> DataFrame:
    """Fit the index and add a ``cells`` column listing each vector's probe cells, home cell first."""
    num_vectors, dimension = vectors_df.agg(
        F.count("*"), F.mode(F.size("vector"), True)
    ).first()
    if not num_vectors:
        return vectors_df.withColumn("cells", F.array().cast("array<bigint>"))
    modal_dim_df = vectors_df.filter(F.size("vector") == dimension)
    sample_df = sample_by_hash(
        modal_dim_df,
        "representative",
        max(1, config.sample_values // dimension),
        config.seed,
    )
    sample = _to_normalized_matrix(
        sample_df.select("vector").toArrow()["vector"].combine_chunks(), dimension
    )
    rng = np.random.default_rng(config.seed)
    index = MultiIndex.fit(
        sample, math.ceil(math.sqrt(num_vectors / config.cell_size)), rng
    )
    margin = index.margin_for_recall(
        sample, config.min_cosine, config.target_recall, rng
    )
    find_cells = partial(
        _find_probe_cells, vectors_df.sparkSession.sparkContext.broadcast(index), margin
    )
    schema = f"{vectors_df.schema.toNullable().toDDL()}, cells array<bigint>"
    return map_partitions(vectors_df, find_cells, schema)


def _explode_cells(indexed_df: DataFrame) -> DataFrame:
    """Explode to one row per vector and ``cell``, keeping ``cells`` only on the ``home`` cell's row."""
    cells = F.col("cells")
    return indexed_df.select(
        "*",
        F.size("vector").alias("dimension"),
        cells[0].alias("home"),
        F.posexplode(cells).alias("step", "cell"),
    ).withColumn("cells", F.when(F.col("step") == 0, cells))


def _count_blocks_per_cell(indexed_df: DataFrame, block_size: int) -> DataFrame:
    """Return the number of resident and visitor blocks for each cell that has residents."""
    by_cell = _explode_cells(indexed_df).groupBy(_CELL_KEYS)
    return by_cell.agg(
        F.ceil(F.count_if(F.col("step") == 0) / block_size).alias("resident_blocks"),
        F.ceil(F.count("*") / block_size).alias("visitor_blocks"),
    ).filter("resident_blocks > 0")


def _build_tiles(indexed_df: DataFrame, block_counts_df: DataFrame) -> DataFrame:
    """Replicate residents across all visitor blocks, and visitors across all resident blocks.

    A vector that has both roles in a tile appears there once. ``cells`` is set only for residents.
    """
    id_hash = F.xxhash64("representative")
    is_home_cell = F.col("step") == 0
    resident_block = F.pmod(id_hash, "resident_blocks")
    visitor_block = F.pmod(id_hash, "visitor_blocks")
    visitor_tiles = F.transform(
        F.sequence(F.lit(0), F.col("resident_blocks") - 1),
        lambda block: _tile_struct(block, visitor_block),
    )
    resident_tiles = F.transform(
        F.array_remove(
            F.sequence(F.lit(0), F.col("visitor_blocks") - 1), visitor_block
        ),
        lambda block: _tile_struct(resident_block, block),
    )
    tiles = F.when(is_home_cell, F.concat(visitor_tiles, resident_tiles)).otherwise(
        visitor_tiles
    )
    replicated_df = lookup_join(
        _explode_cells(indexed_df), block_counts_df, _CELL_KEYS, "inner"
    ).select("*", F.inline(tiles))
    is_resident = is_home_cell & (F.col("resident_block") == resident_block)
    members_df = replicated_df.select(
        *_TILE_KEYS,
        *indexed_df.drop("cells").columns,
        "home",
        is_resident.alias("resides"),
        (F.col("visitor_block") == visitor_block).alias("visits"),
        F.when(is_resident, F.col("cells")).alias("cells"),
    )
    return repartition_by_tile(members_df, _TILE_KEYS)


def _tile_struct(resident_block: Column, visitor_block: Column) -> Column:
    return F.struct(
        resident_block.alias("resident_block"), visitor_block.alias("visitor_block")
    )


def _find_probe_cells(
    index: Broadcast[MultiIndex], margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in filter(len, batches):
        vectors = _to_normalized_matrix(batch["vector"], index.value.dimension)
        cells, offsets = index.value.cells_within(vectors, margin)
        cells = pa.ListArray.from_arrays(offsets, cells)
        yield {**dict(zip(batch.column_names, batch.columns)), "cells": cells}


def _verify_candidate_pairs(min_cosine: float, members: pa.Table) -> Columns:
    ids = members["representative"].to_numpy()
    vectors = _to_normalized_matrix(
        members["vector"].combine_chunks(), members["dimension"][0].as_py()
    )
    residents = np.flatnonzero(members["resides"].to_numpy())
    visitors = np.flatnonzero(members["visits"].to_numpy())
    is_similar = vectors[residents] @ vectors[visitors].T >= min_cosine

    # Vectors that probe each other's home cells are compared twice. Keep the pair whose visitor has the lower id.
    probe_cells = members["cells"].combine_chunks().take(residents)
    is_mutual_probe = _membership_matrix(
        probe_cells, members["home"].to_numpy()[visitors]
    )
    is_canonical_pair = (ids[visitors] < ids[residents, None]) | ~is_mutual_probe
    resident_idx, visitor_idx = np.nonzero(is_similar & is_canonical_pair)
    return tally(members, residents[resident_idx], visitors[visitor_idx])


def _membership_matrix(lists: pa.Array, values: np.ndarray) -> np.ndarray:
    """Return a boolean matrix where ``[i, j]`` is true if ``lists[i]`` contains ``values[j]``."""
    unique_values, col_idx = np.unique(values, return_inverse=True)
    entries = lists.flatten().to_numpy()
    row_idx = lists.value_parent_indices().to_numpy()
    is_match = np.isin(entries, unique_values)
    membership = np.zeros((len(lists), len(unique_values)), bool)
    membership[row_idx[is_match], np.searchsorted(unique_values, entries[is_match])] = (
        True
    )
    return membership[:, col_idx]


def _to_normalized_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to ``dimension`` and return them as L2-normalized rows."""
    values = pc.list_slice(vectors, 0, dimension, return_fixed_size_list=True).flatten()
    return normalize_rows(
        values.cast(pa.float64()).fill_null(0).to_numpy().reshape(-1, dimension)
    )
