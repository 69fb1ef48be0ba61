"""Weekly class demand, pooled over similar stores and joined to the price in effect each week.

A single store sells too little of a class for a regression, so it uses the pooled sales and prices of
the stores that it lists as similar.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.calendar import calendar_week, is_in_period
from shelfsmith.functions.keys import CLASS_KEY, class_key, division_group
from shelfsmith.functions.sales import is_retail_sale
from shelfsmith.operators.joins import lookup_for_sum, join_as_of
from shelfsmith.operators.masters import get_apparel_classes, pool_class_weeks
from shelfsmith.settings import DEFAULTS, Settings

STORE_CLASS_WEEK_KEYS = ["store_id", *CLASS_KEY, "cal_week"]


def class_week_demand(
    pos_lines: DataFrame,
    products: DataFrame,
    similar_stores: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the units sold by each store's similar stores, per class and calendar week."""
    return aggregate_pooled_demand(
        aggregate_store_demand(pos_lines, products, settings), similar_stores
    )


def aggregate_store_demand(
    pos_lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each store's own unit sales per class and calendar week."""
    lines = pos_lines.filter(
        is_retail_sale(settings.chain)
        & (F.col("units") > 0)
        & is_in_period("tran_date", settings.elasticity.sales)
    ).select(
        "store_id", "product_id", calendar_week("tran_date").alias("cal_week"), "units"
    )
    lines_with_class = lookup_for_sum(
        lines, get_apparel_classes(products, settings.chain), "product_id", "units"
    )
    return total_demand(lines_with_class)


def aggregate_pooled_demand(
    store_demand: DataFrame, similar_stores: DataFrame
) -> DataFrame:
    """Sum the output of ``aggregate_store_demand`` over each store's similar stores."""
    return total_demand(
        pool_class_weeks(store_demand.drop("log_units"), similar_stores)
    )


def total_demand(rows: DataFrame) -> DataFrame:
    """Sum ``units`` per store, class and week, and take the logarithm."""
    totals = rows.groupBy(STORE_CLASS_WEEK_KEYS).agg(F.sum("units").alias("units"))
    return totals.withColumn("log_units", F.ln("units"))


def elasticity_data(
    demand: DataFrame, price_intervals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """As-of join class prices to ``class_week_demand`` rows. Weeks before the first price get null."""
    price_changes = price_intervals.withColumns(
        {"div_no": F.col("div_no").try_cast("int"), "cal_week": F.col("start_week")}
    )
    return join_as_of(
        demand, price_changes, ["store_id", *CLASS_KEY], "cal_week", "log_price"
    ).select(
        *STORE_CLASS_WEEK_KEYS,
        division_group(settings.chain.joint_divisions).alias("div_group"),
        class_key().alias("class_key"),
        "log_units",
        "log_price",
    )
