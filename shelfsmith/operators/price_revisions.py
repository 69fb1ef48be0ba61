"""Diff two versions of the price feed and find the elasticities that the changes make stale.

The feed is text, so two versions may differ in every row and still be equivalent. Both are parsed before
comparison. Duplicate rows are pre-aggregated into counts before the shuffle, however often they occur.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.keys import CLASS_KEY
from shelfsmith.operators.feeds import reconcile
from shelfsmith.operators.masters import pool_over_similar_stores
from shelfsmith.operators.prices import get_valid_prices, compute_sku_week_min_price
from shelfsmith.settings import DEFAULTS, Settings

_SKU_KEYS = ["store_id", "div_no", "item_no", "sku_no", "product_id"]
_COUNT_COLS = ("confirmed", "withdrawn", "added")


def diff_price_feeds(old_feed: DataFrame, new_feed: DataFrame) -> DataFrame:
    """Compare two versions of the feed for each store, SKU and ``start_date`` present in either.

    Rows, including duplicates, are counted as ``confirmed`` (in both feeds), ``withdrawn`` (old only) or
    ``added`` (new only). ``old_price`` and ``new_price`` are each feed's minimum price. The ``outcome`` is
    ``new`` or ``cancelled`` if one of them is missing, ``repriced`` if they differ, ``restated`` if only
    duplicates or higher prices differ, and otherwise ``unchanged``.

    Padding and ``loaded_at`` are ignored. Invalid rows are excluded, so a row that the new feed corrects
    counts as added, and one that it corrupts counts as withdrawn.
    """

    def get_min_price(count_col: str) -> Column:
        return F.min(F.when(F.col("confirmed") + F.col(count_col) > 0, F.col("price")))

    outcome = (
        F.when(F.isnull("old_price"), "new")
        .when(F.isnull("new_price"), "cancelled")
        .when(F.col("old_price") != F.col("new_price"), "repriced")
        .when(F.col("withdrawn") + F.col("added") > 0, "restated")
        .otherwise("unchanged")
    )
    counts = (F.sum(name).alias(name) for name in _COUNT_COLS)
    return (
        reconcile(get_valid_prices(old_feed), get_valid_prices(new_feed))
        .groupBy(*_SKU_KEYS, "start_date")
        .agg(
            *counts,
            get_min_price("withdrawn").alias("old_price"),
            get_min_price("added").alias("new_price")
        )
        .withColumn("outcome", outcome)
    )


def find_stale_class_prices(
    revisions: DataFrame,
    products: DataFrame,
    similar_stores: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find each store's classes with stale elasticity inputs, given materialized ``diff_price_feeds`` output.

    A store's inputs are the weekly minimum SKU prices in its similar stores, where those are positive.
    ``sku_weeks`` counts the prices that differ between the feeds, across ``source_stores`` similar stores and
    from ``first_week`` to ``last_week``. Unlisted classes have unchanged prices, so a store with no rows does
    not need refitting.
    """

    def get_weekly_prices(price_col: str) -> DataFrame:
        prices = revisions.select(
            *_SKU_KEYS, "start_date", F.col(price_col).alias("price")
        )
        return compute_sku_week_min_price(prices, products, settings).filter(
            F.col("min_price") > 0
        )

    differences = reconcile(
        get_weekly_prices("old_price"), get_weekly_prices("new_price")
    ).filter(F.col("confirmed") == 0)
    changed_sku_weeks = differences.drop("min_price", *_COUNT_COLS).distinct()
    store_changes = (
        changed_sku_weeks.groupBy("store_id", *CLASS_KEY, "start_week")
        .count()
        .withColumn("source", F.col("store_id"))
    )
    return (
        pool_over_similar_stores(store_changes, similar_stores)
        .groupBy("store_id", *CLASS_KEY)
        .agg(
            F.sum("count").alias("sku_weeks"),
            F.count_distinct("source").alias("source_stores"),
            F.min("start_week").alias("first_week"),
            F.max("start_week").alias("last_week"),
        )
    )
