"""Member similarity based on purchase history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.sales import is_member_purchase
from shelfsmith.operators.nearest_sets import find_nearest_sets
from shelfsmith.settings import DEFAULTS, Settings


def find_purchase_neighbours(
    pos_lines: DataFrame,
    max_distance: float = 0.75,
    min_products: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find each member's nearest neighbours by the Jaccard distance between their sets of purchased products."""
    purchases = (
        pos_lines.filter(is_member_purchase(settings.chain))
        .select("member_id", "product_id")
        .distinct()
    )
    k = settings.candidates.neighbours
    return find_nearest_sets(
        purchases.toDF("set_id", "item"), 1 - max_distance, k, min_products
    ).select(
        F.col("set_id").alias("member_id"),
        F.col("other_id").alias("similar_member_id"),
        (1 - F.col("overlap")).alias("set_distance"),
        F.col("rank").alias("neighbour_rank"),
    )
