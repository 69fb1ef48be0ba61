"""Revenue lost to markdowns from list price, at every level of the merchandise hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.keys import CLASS_KEY
from shelfsmith.functions.numeric import to_cents, sum_where, total
from shelfsmith.functions.sales import is_retail_sale
from shelfsmith.settings import DEFAULTS, Settings

HIERARCHY_COLS = [*CLASS_KEY, "product_id"]
# LEVELS[n] names the rollup level that groups by the first n hierarchy columns.
LEVELS = ["chain", "bu", "div", "line", "class", "product"]


def roll_up_markdowns(
    pos_lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up retail sales at list price and their markdown losses to all ``LEVELS``.

    Each line with both a gross and a net amount is counted once per level. Unknown products or hierarchy values
    form a null group, which only ``level`` distinguishes from a subtotal. POS lines are read once and
    pre-aggregated by product, so the six-level rollup expands only the product totals.
    """
    chain = settings.chain
    loss = F.col("gross_amt") - F.col("net_amt")
    amounts = {
        "gross_amt": F.sum("gross_amt"),
        "loss_amt": F.sum(loss),
        "promo_loss": sum_where(F.col("sold_status") == chain.promotion_status, loss),
        "clearance_loss": sum_where(
            F.col("sold_status") == chain.clearance_status, loss
        ),
    }
    level = F.lit(LEVELS)[len(HIERARCHY_COLS) - F.bit_count(F.grouping_id())].alias(
        "level"
    )
    totals = (to_cents(total(name)).alias(name) for name in amounts)
    return (
        pos_lines.filter(
            is_retail_sale(chain) & F.isnotnull("gross_amt") & F.isnotnull("net_amt")
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            *(amount.alias(name) for name, amount in amounts.items())
        )
        .join(products.select(HIERARCHY_COLS), "product_id", "left")
        .rollup(HIERARCHY_COLS)
        .agg(level, F.sum("line_count").alias("line_count"), *totals)
        .select("level", *HIERARCHY_COLS, "line_count", *amounts)
        .withColumn("loss_share", F.try_divide("loss_amt", "gross_amt"))
    )
