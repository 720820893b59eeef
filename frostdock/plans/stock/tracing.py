"""Trace goods across pallets for recalls. Moves are decoded location history rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock import rules
from frostdock.functions.conditions import all_not_null
from frostdock.functions.measures import coalesce_zero
from frostdock.operators.graphs import connected_components, trace_roots
from frostdock.operators.joins import lookup_join
from frostdock.plans.stock.pallets import PALLET_KEY

_LOT_KEY = ("plant_id", "customer_id", "lot_id")


def trace_split_lineage(moves: DataFrame) -> DataFrame:
    """Return each pallet's parent, root (originally received) pallet and ``depth`` in splits.

    If several parents are recorded, the smallest id is used. Root and depth are null when the
    lineage reaches a cycle.
    """
    is_split = (F.col("qualifier") == rules.SPLIT_QUALIFIER) & (
        F.col("reference_id") != F.col("license_id")
    )
    pallets = moves.filter(all_not_null(PALLET_KEY))
    parents = (
        pallets.filter(is_split)
        .groupBy("plant_id", F.col("license_id").alias("node"))
        .agg(F.min("reference_id").alias("parent"))
    )
    lineage = lookup_join(
        parents, trace_roots(parents, ["plant_id"]), ["plant_id", "node"]
    )
    pallets_with_lineage = lookup_join(
        pallets.select(*PALLET_KEY).distinct(),
        lineage.withColumnRenamed("node", "license_id"),
        PALLET_KEY,
    )
    return pallets_with_lineage.select(
        *PALLET_KEY,
        F.col("parent").alias("parent_license"),
        F.nvl2("parent", "root", "license_id").alias("root_license"),
        F.nvl2("parent", "depth", F.lit(0)).cast("int").alias("depth"),
    )


def find_recall_groups(moves: DataFrame) -> DataFrame:
    """Return each lot's recall group, identified by its smallest lot key, and the group's size.

    Groups are connected components of lots that share a ``pallet_id``. Each lot is linked only to
    the smallest lot key on its pallet, which gives the same components as linking every pair.
    """
    lot_node = F.struct(*_LOT_KEY).alias("node")
    placements = moves.filter(all_not_null(_LOT_KEY)).select(
        "plant_id", "pallet_id", lot_node
    )
    join_keys = ["pallet_id", "plant_id"]
    pallet_lots = (
        placements.filter(F.trim("pallet_id") != "")
        .withColumnRenamed("node", "a")
        .distinct()
    )
    min_lot_per_pallet = pallet_lots.groupBy(*join_keys).agg(F.min("a").alias("b"))
    components = connected_components(
        lookup_join(pallet_lots, min_lot_per_pallet, join_keys, "inner")
    )

    lots = lookup_join(placements.select("node").distinct(), components, ["node"])
    lots = lots.withColumn("component", F.coalesce("component", "node"))
    return lookup_join(
        lots, components.groupBy("component").count(), ["component"]
    ).select(
        "node.*",
        F.col("component.customer_id").alias("group_customer_id"),
        F.col("component.lot_id").alias("group_lot_id"),
        (coalesce_zero("count") + 1).alias("group_size"),
    )
