"""Next-purchase recommendations based on peer popularity and each member's division affinity.

In seasonal clothing, the strongest signal is what a member's stores currently stock and sell. Members who
shop at a store therefore form a peer group, whose recent purchases define the store's bestseller list. A member's
affinity for a division is their share of purchases in it.

This avoids both pairwise product comparisons and scoring the full catalogue. Within one division of a list,
all members rank the products identically, so a member who has bought n of that division's products has their top k
among its first n + k. The top of the overall list covers the divisions that they have never bought from.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.sales import is_member_purchase, is_merchandise_sale
from shelfsmith.operators.joins import add_up, look_up
from shelfsmith.operators.ranking import add_row_numbers, top_k
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.workspace import materialize

# Weight of a member's division affinity relative to popularity.
TASTE_WEIGHT = 0.5
_BESTSELLER_LIST_KEYS = ["peers", "part"]
_RANKS_PER_PAGE = 32


def recommend_products(
    pos_lines: DataFrame,
    as_of_date: date,
    k: int = 10,
    half_life_days: float = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend the top ``k`` products that each member has not bought before ``as_of_date``.

    A product's score for a store is the member's share of purchases there, times the product's share of the
    store's list, times its relevance; the maximum across stores is used. Relevance is at most 1 and increases with
    the member's affinity for the product's division. Chain-wide bestsellers are the fallback when a member's stores
    yield too few candidates, and score ``share * relevance - 1``. Ties are broken by the lower product ID.
    """
    history = build_purchase_history(pos_lines, as_of_date, half_life_days, settings)
    scores = (
        generate_scored_candidates(history, k)
        .groupBy("member_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    unpurchased = scores.join(history, ["member_id", "product_id"], "left_anti")
    recommendations = top_k(
        unpurchased, ["member_id"], [F.desc("score"), "product_id"], k, "pick_rank"
    )
    return recommendations.select("member_id", "pick_rank", "product_id", "score")


def build_purchase_history(
    pos_lines: DataFrame,
    as_of_date: date,
    half_life_days: float = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Materialize the products bought per member and store, with a time-decayed ``weight`` and a ``division``.

    A product's division is the merchandise division recorded for most of its buyers; ties go to the lowest.
    """
    chain = settings.chain
    age_days = F.datediff(F.lit(as_of_date), F.max("tran_date"))
    # Integer weights make the ranking independent of summation order. Adding 1 keeps old products listed.
    weight = (F.floor(1e6 * F.pow(0.5, age_days / half_life_days)) + 1).alias("weight")
    pos_division = F.min(F.when(is_merchandise_sale(chain), F.col("div_no"))).alias(
        "rung_up"
    )
    purchase_lines = pos_lines.filter(
        is_member_purchase(chain) & (F.col("tran_date") < F.lit(as_of_date))
    )
    purchases = purchase_lines.groupBy("member_id", "store_id", "product_id").agg(
        weight, pos_division
    )
    purchases = materialize(purchases, "purchases")
    divisions = purchases.groupBy("product_id").agg(
        F.mode("rung_up", deterministic=True).alias("division")
    )
    return materialize(
        look_up(purchases.drop("rung_up"), divisions, "product_id", ["member_id"]),
        "history",
    )


def generate_scored_candidates(history: DataFrame, k: int) -> DataFrame:
    """Generate candidates that include each member's top ``k`` unpurchased products at their maximum scores.

    A product appears at most once per member and store, and only if it meets a lower bound on the score of the
    top ``k`` unpurchased products there. Bestseller lists are joined one page at a time rather than per rank.
    """
    bestsellers, list_lengths = _build_bestseller_lists(history)
    affinities = (
        history.select("member_id", _division_segments())
        .groupBy("member_id", "part")
        .agg(F.count("*").alias("own"))
    )
    is_overall = F.isnull("part.division")
    purchased_divisions = F.collect_list("part.division").over(
        Window.partitionBy("member_id")
    )
    affinities = affinities.withColumn(
        "listed_apart", F.when(is_overall, purchased_divisions)
    )
    share_thresholds = bestsellers.filter(is_overall).select(
        "peers", F.col("place") - k, "share"
    )
    peer_groups = _build_peer_groups(history, list_lengths, k)
    peer_groups = peer_groups.join(
        share_thresholds.toDF("peers", "bought", "floor"), ["peers", "bought"], "left"
    )

    def compute_score(share_col: str, affinity: Column) -> Column:
        base_score = F.col(share_col) * (
            (1 + TASTE_WEIGHT * affinity) / (1 + TASTE_WEIGHT)
        )
        return F.when(F.isnull("peers.store_id"), base_score - 1).otherwise(
            base_score * F.col("loyalty")
        )

    max_rank = F.least(F.col("own") + k, "length")
    page_requests = look_up(
        peer_groups.join(affinities, "member_id"),
        list_lengths,
        _BESTSELLER_LIST_KEYS,
        ["member_id"],
    )
    page_requests = page_requests.withColumn(
        "page", F.explode(F.sequence(F.lit(1), _page_number(max_rank)))
    )
    entries = F.collect_list(
        F.struct("place", "product_id", "division", "share")
    ).alias("entries")
    pages = materialize(
        bestsellers.groupBy(
            *_BESTSELLER_LIST_KEYS, _page_number(F.col("place")).alias("page")
        ).agg(entries),
        "pages",
    )
    is_duplicate = F.coalesce(
        F.array_contains("listed_apart", F.col("division")), F.lit(False)
    )
    return (
        look_up(page_requests, pages, [*_BESTSELLER_LIST_KEYS, "page"], ["member_id"])
        .select("*", F.inline("entries"))
        .filter((F.col("place") <= max_rank) & ~is_duplicate)
        .withColumn(
            "score",
            compute_score(
                "share",
                F.when(~is_overall, F.col("own") / F.col("bought")).otherwise(0),
            ),
        )
        .filter(
            F.isnull("floor") | (F.col("score") >= compute_score("floor", F.lit(0.0)))
        )
        .select("member_id", "product_id", "score")
    )


def _page_number(rank: Column) -> Column:
    return F.ceil(rank / _RANKS_PER_PAGE)


def _value_and_null(col_name: str) -> Column:
    """Explode a column into its value and a null rollup key, both wrapped in structs for null-safe joins."""
    return F.explode(
        F.array_distinct(
            F.array(F.struct(col_name), F.struct(F.lit(None).alias(col_name)))
        )
    )


def _division_segments() -> Column:
    return _value_and_null("division").alias("part")


def _build_bestseller_lists(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rank products per store and chain-wide, both overall and within each division.

    Returns two DataFrames: each product's ``share`` and rank (``place``), and each list's ``length``.
    """
    store_weights = add_up(history.drop("member_id"), ["weight"])
    weights = add_up(
        store_weights.withColumn("peers", _value_and_null("store_id")).drop("store_id"),
        ["weight"],
    )
    weights = materialize(weights, "weights")
    entries = weights.select("*", _division_segments())
    list_stats = entries.groupBy(_BESTSELLER_LIST_KEYS).agg(
        F.count("*").alias("length"), F.sum("weight").alias("total")
    )
    list_stats = materialize(list_stats, "list_sizes")
    totals = list_stats.filter(F.isnull("part.division")).select("peers", "total")
    ranked = add_row_numbers(
        entries, _BESTSELLER_LIST_KEYS, [F.desc("weight"), "product_id"], "place"
    )
    share = (F.col("weight") / F.col("total")).alias("share")
    bestsellers = look_up(ranked, totals, "peers", ["product_id"])
    bestsellers = bestsellers.select(
        *_BESTSELLER_LIST_KEYS, "place", "product_id", "division", share
    )
    return materialize(bestsellers, "lists"), list_stats.drop("total")


def _build_peer_groups(
    history: DataFrame, list_lengths: DataFrame, k: int
) -> DataFrame:
    """Return each member's stores with ``loyalty``, plus a chain fallback if none guarantees ``k`` candidates."""
    overall_lengths = list_lengths.filter(F.isnull("part.division"))
    member_stores = history.groupBy(
        "member_id", F.struct("store_id").alias("peers")
    ).count()
    members = look_up(member_stores, overall_lengths, "peers", ["member_id"]).groupBy(
        "member_id"
    )
    members = members.agg(
        F.sum("count").alias("bought"), F.max("length").alias("longest")
    )
    store_groups = member_stores.join(members, "member_id").withColumn(
        "loyalty", F.col("count") / F.col("bought")
    )
    chain_fallback = members.filter(F.col("longest") < F.col("bought") + k)
    chain_fallback = chain_fallback.withColumn(
        "peers", F.struct(F.lit(None).cast("bigint").alias("store_id"))
    )
    return store_groups.unionByName(chain_fallback, allowMissingColumns=True).select(
        "member_id", "peers", "bought", "loyalty"
    )
