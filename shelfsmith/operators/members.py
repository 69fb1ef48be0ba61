"""Build each store's pool of lookalike members from the top customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.operators.ranking import top_k
from shelfsmith.settings import DEFAULTS, Settings

STORE_MEMBER_KEYS = ["store_id", "member_id"]


def top_members(store_members: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each store's top members by units, breaking ties by lowest member ID."""
    order_by = [F.desc_nulls_last("units"), "member_id"]
    members = store_members.select(*STORE_MEMBER_KEYS, "units")
    return top_k(
        members, ["store_id"], order_by, settings.candidates.top_members, "member_rank"
    )


def nearest_members(
    similar_members: DataFrame,
    top_store_members: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the k nearest (lookalike, top store) pairs per store and member, for top members of any store.

    A top store is one where the member is a top member. The first k pairs can only involve the first k
    lookalikes and the first k stores. Both sides are limited to those before the join, so a house card that
    ranks top in every store costs no more to process than any other member.
    """
    k = settings.candidates.neighbours
    distance_order = [F.asc_nulls_first("avg_distance"), "similar_member_id"]
    lookalikes = top_k(
        similar_members, STORE_MEMBER_KEYS, distance_order, k, "_rank"
    ).drop("_rank")
    top_stores = top_store_members.select(
        "member_id", F.col("store_id").alias("top_store_id")
    )
    top_stores = top_k(top_stores, ["member_id"], ["top_store_id"], k, "_rank").drop(
        "_rank"
    )
    pairs = lookalikes.join(top_stores, "member_id")
    return top_k(
        pairs, STORE_MEMBER_KEYS, [*distance_order, "top_store_id"], k, "neighbour_rank"
    ).select(
        *STORE_MEMBER_KEYS,
        "neighbour_rank",
        "similar_member_id",
        "top_store_id",
        "avg_distance"
    )


def build_member_pool(neighbours: DataFrame) -> DataFrame:
    """Deduplicate neighbours to one row per store, lookalike member and top store."""
    return neighbours.select("store_id", "similar_member_id", "top_store_id").distinct()


def with_pool_size(df: DataFrame, pool: DataFrame) -> DataFrame:
    """Add ``pool_size``, the number of ``build_member_pool`` rows for each row's store."""
    return df.join(
        pool.groupBy("store_id").agg(F.count("*").alias("pool_size")), "store_id"
    )


def with_pool_details(pool: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the pool size and top store names to the member pool."""
    store_names = stores.select(
        F.col("store_id").alias("top_store_id"),
        F.col("store_desc").alias("top_store_desc"),
    )
    enriched = with_pool_size(pool, pool).join(store_names, "top_store_id", "left")
    return enriched.select(*pool.columns, "top_store_desc", "pool_size")
