"""Approximate counts and quantiles. Only small, mergeable sketches are shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.keys import CLASS_PATH
from shelfsmith.functions.sales import is_member_purchase, is_retail_sale, is_sale
from shelfsmith.operators.candidates import pool_demand
from shelfsmith.operators.joins import look_up
from shelfsmith.settings import DEFAULTS, Settings

# 2^14 HyperLogLog registers: a standard error of 0.8%, and near-exact counts for small groups.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_pool_buyers(other_store_purchases: DataFrame) -> DataFrame:
    """Compute ``candidates.pool_demand`` with an approximate distinct buyer count per product."""
    approx_buyers = F.hll_sketch_estimate(
        F.hll_sketch_agg("member_id", HLL_LG_CONFIG_K)
    )
    return pool_demand(other_store_purchases, approx_buyers.alias("approx_buyers"))


def build_class_buyer_sketches(
    pos_lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a HyperLogLog sketch of the purchasing members per class and fiscal week."""
    is_eligible = is_retail_sale(settings.chain) & is_member_purchase(settings.chain)
    lines = pos_lines.filter(is_eligible & F.col("fiscal_week").isNotNull()).drop(
        "div_no"
    )
    return (
        look_up(
            lines,
            products.select("product_id", *CLASS_PATH),
            "product_id",
            salt=["ticket_id"],
        )
        .groupBy(*CLASS_PATH, "fiscal_week")
        .agg(F.hll_sketch_agg("member_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_buyers_by_week(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct buyers per class from ``build_class_buyer_sketches`` output."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(*CLASS_PATH).orderBy("fiscal_week")
    )
    return sketches.select(
        *CLASS_PATH,
        "fiscal_week",
        F.hll_sketch_estimate("sketch").alias("week_buyers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date"),
    )


def estimate_buyers_between(
    sketches: DataFrame, first_week: int, last_week: int
) -> DataFrame:
    """Estimate distinct buyers per class over an inclusive week range from ``build_class_buyer_sketches`` output."""
    period_sketches = sketches.filter(
        F.col("fiscal_week").between(first_week, last_week)
    )
    return period_sketches.groupBy(CLASS_PATH).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers")
    )


def estimate_price_share_quantiles(
    pos_lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of the ratio of price paid to list price, per class and sold status."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    price_ratio = F.col("unit_price") / F.col("list_price")
    priced_products = products.filter(F.col("list_price") > 0).select(
        "product_id", "list_price", *CLASS_PATH
    )
    lines = pos_lines.filter(
        is_sale(settings.chain) & (F.col("units") > 0) & F.col("unit_price").isNotNull()
    )
    return (
        look_up(lines.drop("div_no"), priced_products, "product_id", salt=["ticket_id"])
        .groupBy(*CLASS_PATH, "sold_status")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx(
                price_ratio, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(quantiles)}
        )
        .drop("quantiles")
    )
