"""Build clusters from the links found by each task, without materializing all linked pairs.

A group of near-duplicates has a quadratic number of links. Each task therefore emits one summary
row per linked member: its match count and the smallest id in its local connected component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.functions.measures import coalesce_zero
from frostdock.llm.tasks import Columns
from frostdock.operators.graphs import connected_components
from frostdock.operators.grouping import union_by_name
from frostdock.operators.joins import lookup_join
from frostdock.operators.skew import task_count
from frostdock.sources.scratch import materialize

LINK_COUNT_SCHEMA = "representative bigint, partners bigint, anchor bigint"


def tally(members: pa.Table, left: np.ndarray, right: np.ndarray) -> Columns:
    """Count links per ``representative`` in ``members``, weighting each match by its ``copies``."""
    ids = members["representative"].to_numpy()
    copies = members["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(ids))
    link_counts += np.bincount(right, copies[left], len(ids))
    sorted_ids, node_idx = np.unique(ids, return_inverse=True)
    roots = _find_component_roots(len(sorted_ids), node_idx[left], node_idx[right])
    linked_idx = np.flatnonzero(link_counts)
    return {
        "representative": ids[linked_idx],
        "partners": link_counts[linked_idx].astype(np.int64),
        "anchor": sorted_ids[roots[node_idx[linked_idx]]],
    }


def assign_clusters(classes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``component_id`` and the per-member link count ``n_links`` to each equivalence class."""
    link_counts = materialize(link_counts, "link-tallies")
    edges = link_counts.select(
        F.col("representative").alias("a"), F.col("anchor").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "representative")
    link_stats = (
        union_by_name(link_counts.drop("anchor"), components)
        .groupBy("representative")
        .agg(
            F.sum("partners").alias("n_links"), F.min("component").alias("component_id")
        )
    )
    cluster_columns = {
        "n_links": F.col("copies") - 1 + coalesce_zero("n_links"),
        "component_id": F.coalesce("component_id", "representative"),
    }
    return lookup_join(classes, link_stats, ["representative"]).withColumns(
        cluster_columns
    )


def repartition_by_tile(members: DataFrame, tile_keys: list[str]) -> DataFrame:
    """Distribute tiles across all tasks. AQE would otherwise coalesce these small partitions."""
    return members.repartition(task_count(members.sparkSession), *tile_keys)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using root hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent
