"""Store similarity based on product range overlap and look-alike members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.calendar import is_in_period
from shelfsmith.functions.keys import product_id_from_sku
from shelfsmith.functions.numeric import coalesce_zero
from shelfsmith.functions.stock import is_held
from shelfsmith.operators.components import connected_components
from shelfsmith.operators.ranking import top_k
from shelfsmith.operators.similar_sets import (
    OTHER_ALIASES,
    count_shared_items,
    jaccard_similarity,
    compute_set_sizes,
    find_similar_pairs,
)
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.workspace import materialize

STORE_PAIR_KEYS = ["store_id", "other_store_id"]


def held_ranges(weekly_stock: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the products each store held during the supply period as materialized ``(set_id, item)`` rows."""
    held_stock = weekly_stock.filter(
        is_held()
        & (F.col("units") > 0)
        & is_in_period("week_end", settings.season.supply)
    )
    ranges = held_stock.select(
        F.col("store_id").alias("set_id"), product_id_from_sku().alias("item")
    ).distinct()
    return materialize(ranges, "held_ranges")


def compute_similar_store_overlap(
    ranges: DataFrame, similar_stores: DataFrame
) -> DataFrame:
    """Compute the ``held_ranges`` product overlap between each store and its listed similar stores."""
    sizes = compute_set_sizes(ranges)
    pairs = (
        similar_stores.select(
            F.col("store_id").alias("set_id"),
            F.col("similar_store_id").alias("other_id"),
        )
        .filter(F.col("set_id") != F.col("other_id"))
        .distinct()
        .join(sizes, "set_id", "left")
        .join(sizes.withColumnsRenamed(OTHER_ALIASES), "other_id", "left")
        .fillna(0, ["size", "other_size"])
    )
    return count_shared_items(pairs, ranges).select(
        F.col("set_id").alias("store_id"),
        F.col("other_id").alias("similar_store_id"),
        "shared",
        (F.col("size") - F.col("shared")).alias("only_store"),
        (F.col("other_size") - F.col("shared")).alias("only_similar"),
        jaccard_similarity().alias("overlap"),
    )


def find_near_identical_ranges(ranges: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Find store pairs, listed as similar or not, whose ``held_ranges`` Jaccard similarity meets ``threshold``."""
    return find_similar_pairs(ranges, threshold).select(
        F.col("set_id").alias("store_id"),
        F.col("other_id").alias("other_store_id"),
        "shared",
        jaccard_similarity().alias("overlap"),
    )


def rank_stores_by_lookalikes(
    similar_members: DataFrame,
    store_members: DataFrame,
    similar_stores: DataFrame,
    k: int = 10,
    roaming: int = 50,
) -> DataFrame:
    """For each store, return the top ``k`` other stores by how many of its members' look-alikes shop there.

    A member who shops in more than ``roaming`` stores and is also a look-alike for more than ``roaming`` stores
    would fan the join out to nearly all store pairs. These high-fanout members are counted separately, once
    per cohort of stores that share the same set of them. The counts are exact.
    """
    lookalikes = similar_members.select(
        "store_id", F.col("similar_member_id").alias("member_id")
    ).distinct()
    shoppers = store_members.select(
        F.col("store_id").alias("other_store_id"), "member_id"
    )

    def find_frequent_members(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("member_id")
            .count()
            .filter(F.col("count") > roaming)
            .select("member_id")
        )

    high_fanout_members = materialize(
        find_frequent_members(lookalikes).join(
            find_frequent_members(shoppers), "member_id"
        ),
        "roamers",
    )
    low_fanout_matches = lookalikes.join(
        high_fanout_members, "member_id", "left_anti"
    ).join(shoppers, "member_id")
    pair_counts = low_fanout_matches.groupBy(STORE_PAIR_KEYS).agg(
        F.count("*").alias("shopper_count")
    )
    if not high_fanout_members.isEmpty():
        pair_counts = _add_high_fanout_members(
            pair_counts, lookalikes.join(high_fanout_members, "member_id"), shoppers, k
        )

    other_store_counts = pair_counts.filter(
        F.col("store_id") != F.col("other_store_id")
    )
    listed_pairs = similar_stores.select(
        "store_id", "similar_store_id", F.lit(True)
    ).toDF(*STORE_PAIR_KEYS, "listed")
    return (
        top_k(
            other_store_counts,
            ["store_id"],
            [F.desc("shopper_count"), "other_store_id"],
            k,
            "store_rank",
        )
        .join(listed_pairs.distinct(), STORE_PAIR_KEYS, "left")
        .fillna({"listed": False})
    )


def cluster_stores(
    stores: DataFrame, similar_stores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster physical stores into markets: connected components of mutual listings, labelled by lowest store ID."""
    physical_stores = stores.select("store_id").filter(
        F.col("store_id") != settings.chain.web_store
    )
    edge_cols = ["store_id", "similar_store_id"]
    mutual_edges = (
        similar_stores.groupBy(
            F.least(*edge_cols).alias("low"), F.greatest(*edge_cols).alias("high")
        )
        .agg((F.min("store_id") < F.max("store_id")).alias("both_ways"))
        .filter("both_ways")
        .join(physical_stores.toDF("low"), "low", "left_semi")
        .join(physical_stores.toDF("high"), "high", "left_semi")
    )
    components = connected_components(
        mutual_edges.select("low", "high")
    ).withColumnRenamed("node", "store_id")
    sizes = components.groupBy(F.col("root").alias("group_id")).count()
    return (
        stores.join(components, "store_id", "left")
        .select("store_id", F.coalesce("root", "store_id").alias("group_id"))
        .join(sizes, "group_id", "left")
        .select(
            "store_id", "group_id", (coalesce_zero("count") + 1).alias("group_size")
        )
    )


def _add_high_fanout_members(
    pair_counts: DataFrame,
    high_fanout_lookalikes: DataFrame,
    shoppers: DataFrame,
    k: int,
) -> DataFrame:
    """Add high-fanout members to ``pair_counts``, including pairs that can reach the top ``k`` through them alone."""
    member_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "member_id")) for seed in (1, 2))
    )
    cohorts = high_fanout_lookalikes.groupBy("store_id").agg(
        member_set_hash.alias("cohort")
    )
    cohort_counts = materialize(
        cohorts.groupBy("cohort")
        .agg(F.min("store_id").alias("store_id"))
        .join(high_fanout_lookalikes, "store_id")
        .join(shoppers, "member_id")
        .groupBy("cohort", "other_store_id")
        .count(),
        "roamer_visits",
    )
    top_stores = top_k(
        cohort_counts, ["cohort"], [F.desc("count"), "other_store_id"], k + 1, "place"
    )
    return (
        pair_counts.join(
            cohorts.join(top_stores, "cohort").select(STORE_PAIR_KEYS),
            STORE_PAIR_KEYS,
            "full",
        )
        .join(cohorts, "store_id", "left")
        .join(cohort_counts, ["cohort", "other_store_id"], "left")
        .select(
            *STORE_PAIR_KEYS,
            (coalesce_zero("shopper_count") + coalesce_zero("count")).alias(
                "shopper_count"
            )
        )
    )
