"""Queries that validate or refresh the lists of similar stores and similar members."""

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.operators import member_similarity, store_similarity
from shelfsmith.sources.warehouse import Warehouse


def similar_store_range_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's range overlap with its similar stores, and what they could contribute as donors."""
    warehouse = Warehouse(spark, folder)
    ranges = store_similarity.held_ranges(warehouse["weekly_stock"])
    return store_similarity.compute_similar_store_overlap(
        ranges, warehouse["similar_stores"]
    )


def near_identical_store_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find all store pairs whose ranges have a Jaccard similarity of at least 0.6."""
    ranges = store_similarity.held_ranges(Warehouse(spark, folder)["weekly_stock"])
    return store_similarity.find_near_identical_ranges(ranges)


def stores_by_similar_members(spark: SparkSession, folder: str) -> DataFrame:
    """For each store, return the top ten other stores by how many of its lookalike members shop there."""
    warehouse = Warehouse(spark, folder)
    tables = (
        warehouse[name]
        for name in ("similar_members", "store_members", "similar_stores")
    )
    return store_similarity.rank_stores_by_lookalikes(*tables)


def similar_store_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stores into markets: the connected components of the mutual similarity graph."""
    warehouse = Warehouse(spark, folder)
    return store_similarity.cluster_stores(
        warehouse["stores"], warehouse["similar_stores"]
    )


def member_purchase_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each member's ten nearest neighbours by products purchased."""
    return member_similarity.find_purchase_neighbours(
        Warehouse(spark, folder)["pos_lines"]
    )
