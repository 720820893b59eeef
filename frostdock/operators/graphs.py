"""Graph algorithms implemented as iterative joins and aggregations.

Adjacency lists are never collected, so a high-degree node is handled like any other hot key.
Intermediate results are checkpointed to shared storage, so losing an executor only requires
recomputing the current step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostdock.functions.measures import coalesce_zero
from frostdock.operators.grouping import combine_measures, union_by_name
from frostdock.operators.joins import lookup_join
from frostdock.operators.skew import max_rows_per_key
from frostdock.sources.scratch import ScratchDirectory, materialize

_RANK_ITERATIONS_PER_STEP = 5


def trace_roots(children: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find each node's root ancestor, given one row per ``node`` with its ``parent``.

    Returns ``node``, ``root`` and ``depth``, excluding nodes whose path leads into a cycle. Uses
    pointer jumping: each iteration advances to the ancestor's furthest known ancestor, so a path of
    n edges takes about log2(n) iterations. While any pending path has a root, every iteration
    resolves at least one, so an iteration that resolves none means only cycles remain.
    """
    initial_paths = children.select(
        *scope,
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("closed"),
    )
    with ScratchDirectory(children.sparkSession, "ancestors") as scratch:
        pending = scratch.store(initial_paths)
        resolved, pending_count = pending.filter("closed"), pending.count()
        while pending_count:
            extended = scratch.store(
                _jump_pointers(pending, union_by_name(resolved, pending), scope)
            )
            resolved, pending = union_by_name(
                resolved, extended.filter("closed")
            ), extended.filter("NOT closed")
            previous_count, pending_count = pending_count, pending.count()
            if pending_count == previous_count:
                break
        return materialize(resolved.drop("closed"), "roots")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges between ``a`` and ``b``.

    Returns ``node`` and ``component``. Each component is labelled by its smallest node, which has
    no row of its own. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count and
    converge in few iterations even for long paths.
    """
    oriented_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with ScratchDirectory(edges.sparkSession, "stars") as scratch:
        oriented_edges = scratch.store(oriented_edges.distinct())
        while not _is_star_forest(oriented_edges):
            oriented_edges = scratch.store(_small_star(_large_star(oriented_edges)))
        return materialize(oriented_edges.toDF("node", "component"), "components")


def page_rank(
    edges: DataFrame, scope: Sequence[str], iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank per scope over edges with ``source``, ``target`` and ``weight``.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. A dangling node (one with no
    outgoing edges) distributes its score evenly across its scope. These scores are summed in one
    row with a null node per block of nodes, so no task has to hold all nodes of a scope.
    """
    block_window = Window.partitionBy(*scope, "block")
    dangling_mass = coalesce_zero(
        F.sum(F.when(F.isnull("target"), F.col("inflow"))).over(block_window)
    )
    score = damping * F.col("inflow") + (1 - damping + damping * dangling_mass) / F.col(
        "size"
    )
    inflow = F.sum(F.col("score") * F.col("share")).alias("inflow")

    with ScratchDirectory(edges.sparkSession, "page-rank") as scratch:
        edges = scratch.store(edges)
        nodes = scratch.store(_assign_node_blocks(edges, scope))
        transitions = scratch.store(_build_transitions(edges, nodes, scope))
        scores = nodes.select(*scope, "node", (1 / F.col("size")).alias("score"))
        for iteration in range(iterations):
            if iteration and iteration % _RANK_ITERATIONS_PER_STEP == 0:
                scores = scratch.store(scores)
            scores = (
                lookup_join(transitions, scores, [*scope, "node"], "inner")
                .groupBy(*scope, "size", "block", "target")
                .agg(inflow)
                .select(*scope, F.col("target").alias("node"), score.alias("score"))
            )
        weights = nodes.select(*scope, "node", "weight_in", "weight_out")
        return materialize(lookup_join(weights, scores, [*scope, "node"]), "scores")


def _jump_pointers(
    paths: DataFrame, known_paths: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Extend each path with the known path from its endpoint, or mark it ``closed`` if none."""
    next_paths = known_paths.select(
        *scope,
        F.col("node").alias("root"),
        F.struct("root", "depth", "closed").alias("onward"),
    )
    return lookup_join(paths, next_paths, [*scope, "root"]).select(
        *scope,
        "node",
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("depth") + coalesce_zero("onward.depth")).alias("depth"),
        F.coalesce("onward.closed", F.lit(True)).alias("closed"),
    )


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has either a single, smaller neighbour or only larger neighbours."""
    endpoints = [
        edges.select(F.col("high").alias("node"), F.lit(1).alias("down")),
        edges.select(F.col("low").alias("node"), F.lit(1).alias("up")),
    ]
    degrees = combine_measures(endpoints, ["node"])
    return degrees.filter(F.col("down") + coalesce_zero("up") > 1).isEmpty()


def _assign_node_blocks(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each node with its in/out weights and its scope's ``size`` and ``blocks`` count."""
    endpoints = [
        edges.select(
            *scope, F.col("target").alias("node"), F.col("weight").alias("weight_in")
        ),
        edges.select(
            *scope, F.col("source").alias("node"), F.col("weight").alias("weight_out")
        ),
    ]
    nodes = combine_measures(endpoints, [*scope, "node"]).fillna(
        0, ["weight_in", "weight_out"]
    )
    scope_sizes = nodes.groupBy(*scope).agg(F.count("*").alias("size"))
    num_blocks = F.ceil(F.col("size") / max_rows_per_key(edges.sparkSession))
    return lookup_join(nodes, scope_sizes, scope).withColumn("blocks", num_blocks)


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Build transition probabilities (``share``) from each ``node`` to a ``target`` and ``block``."""
    out_edges = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, [*scope, "node"]
    )
    out_edges = out_edges.withColumn("share", F.col("weight") / F.col("weight_out"))
    # Zero-weight self-loops keep nodes with no incoming weight in the result.
    self_loops = nodes.filter(F.col("weight_in") == 0).withColumns(
        {"target": F.col("node"), "share": F.lit(0.0)}
    )
    target_block = F.pmod(F.xxhash64("target"), "blocks")
    transitions = union_by_name(out_edges, self_loops).withColumn("block", target_block)
    dangling = nodes.filter(F.col("weight_out") == 0).withColumns(
        {
            "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
            "share": F.lit(1.0),
        }
    )
    return union_by_name(transitions, dangling).select(
        *scope, "node", "target", "block", "size", "share"
    )
