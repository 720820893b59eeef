"""Evidence for deciding where products should stand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostdock.functions.conditions import all_not_null
from frostdock.operators.graphs import page_rank
from frostdock.operators.joins import lookup_join, many_to_many_join

_BASKET_KEY = ("task_id", "plant_id", "customer_id")
_BASKET_CODES = ("BP", "PL")


def compute_traffic_scores(tasks: DataFrame, iterations: int = 20) -> DataFrame:
    """Score each plant's locations by PageRank over its pallet moves, to a total of 1."""
    is_move = F.isnotnull("plant_id") & (F.col("from_location") != F.col("to_location"))
    routes = (
        tasks.filter(is_move)
        .withColumnsRenamed({"from_location": "source", "to_location": "target"})
        .groupBy("plant_id", "source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(routes, ["plant_id"], iterations).withColumnsRenamed(
        {"node": "location_id", "weight_in": "moves_in", "weight_out": "moves_out"}
    )


def compute_product_affinity(task_lines: DataFrame) -> DataFrame:
    """For each pair of a customer's products picked in one task: how often, and the pair's lift.

    Every pair in a task is a result, so none can be spared. What is avoided is that one task of the
    cluster makes all pairs of a huge basket: it pairs one part of the products with another.
    """
    picks = task_lines.filter(F.col("qualifier_id").isin(*_BASKET_CODES))
    item = [*_BASKET_KEY, "product_id"]
    items = picks.filter(all_not_null(item)).select(*item).distinct()

    def side(letter: str) -> DataFrame:
        return items.withColumnRenamed("product_id", f"product_{letter}")

    pairs = (
        many_to_many_join(side("a"), side("b"), _BASKET_KEY)
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("customer_id", "product_a", "product_b")
        .agg(F.count("*").alias("together"))
    )
    for letter in "ab":
        product = ["customer_id", f"product_{letter}"]
        popularity = (
            side(letter).groupBy(*product).agg(F.count("*").alias(f"tasks_{letter}"))
        )
        pairs = lookup_join(pairs, popularity, product)
    baskets = items.select(*_BASKET_KEY).distinct().groupBy("customer_id").count()
    lift = F.col("together") / F.col("tasks_a") * F.col("count") / F.col("tasks_b")
    return (
        lookup_join(pairs, baskets, ["customer_id"])
        .withColumn("lift", lift)
        .drop("count")
    )
