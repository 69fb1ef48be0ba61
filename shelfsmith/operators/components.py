"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with component size, even for long chains. A node's
neighbours are only aggregated, never collected, so high-degree nodes do not exhaust memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.sources.workspace import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node (``root``), omitting the roots."""
    endpoint_cols = edges.columns
    checkpointer = IterationCheckpointer("links")
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    oriented_edges = checkpointer.advance(
        oriented_edges.filter(F.col("high") > F.col("low")).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpointer.advance(_small_star(_large_star(oriented_edges)))
    return oriented_edges.select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(
        _find_min_neighbours(edges, "via"), F.col("low") == F.col("via"), "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(
        _find_min_neighbours(edges, "via"), F.col("high") == F.col("via")
    )
    return joined.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("has_lower", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_lower").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()
