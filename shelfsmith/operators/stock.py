"""Views of sellable stock with mergeable partial results, as required by the streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.keys import (
    STORE_PRODUCT_KEY,
    product_label,
    product_id_from_sku,
)
from shelfsmith.functions.stock import is_on_hand
from shelfsmith.operators.joins import add_up
from shelfsmith.operators.ranges import STORE_WEEK_KEYS, fingerprint


def get_on_hand_stock(weekly_stock: DataFrame) -> DataFrame:
    """Return each positive stock row with its product ID and on-hand units (0 if the stock is not on hand)."""
    on_hand = F.when(is_on_hand(), F.col("units")).otherwise(0).alias("on_hand")
    positive_stock = weekly_stock.filter(F.col("units") > 0)
    return positive_stock.select(
        "store_id", product_id_from_sku().alias("product_id"), "fiscal_week", on_hand
    )


def latest_on_hand(rows: DataFrame) -> DataFrame:
    """Reduce ``get_on_hand_stock`` output, or earlier results, to the latest week per store and product."""
    return (
        add_up(rows, ["on_hand"])
        .groupBy(STORE_PRODUCT_KEY)
        .agg(
            F.max("fiscal_week").alias("fiscal_week"),
            F.max_by("on_hand", "fiscal_week").alias("on_hand"),
        )
    )


def compute_sku_balances(weekly_stock: DataFrame) -> DataFrame:
    """Sum on-hand units per store, week and SKU, including negative corrections."""
    return add_up(
        weekly_stock.filter(is_on_hand()).select(*STORE_WEEK_KEYS, "sku_id", "units"),
        ["units"],
    )


def fingerprint_stocked_ranges(balances: DataFrame, products: DataFrame) -> DataFrame:
    """Fingerprint the products with a positive balance in each store, week and division."""
    labels = products.select(
        "product_id", "div_no", product_label().alias("label")
    ).dropna()
    return (
        balances.filter(F.col("units") > 0)
        .withColumn("product_id", product_id_from_sku())
        .join(labels, "product_id")
        .groupBy(*STORE_WEEK_KEYS, "div_no")
        .agg(F.sort_array(F.collect_set("label")).alias("labels"))
        .withColumn("product_count", F.size("labels").cast("bigint"))
        .withColumn("fingerprint", fingerprint(F.col("labels")))
        .drop("labels")
    )
