"""The weekly SKU fact table: stock, sales and receipts by store, SKU and fiscal week.

Facts are aggregated to that grain before being joined to master tables, so even a best-selling SKU
contributes only one row per store and week to the join.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.calendar import is_in_period
from shelfsmith.functions.keys import class_path, line_path, product_id_from_sku
from shelfsmith.functions.numeric import to_cents, coalesce_zero
from shelfsmith.functions.sales import is_retail_sale
from shelfsmith.functions.stock import STOCK_STATUSES, status_totals
from shelfsmith.operators.masters import fiscal_weeks, get_product_attributes
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.schemas import WEEKLY_FACT_SCHEMA, column_names

SKU_HIERARCHY_KEYS = [
    "sku_id",
    "business_no",
    "div_no",
    "line_no",
    "subline_no",
    "class_no",
]
# Put the most selective key first, because Spark's sorts compare the first key fastest.
SKU_STORE_WEEK_KEYS = ["sku_id", "store_id", "fiscal_week"]
RECEIPT_COLS = ["sku_id", "store_id", "receipt_date", "week_end", "units", "cost_amt"]


def get_in_scope_skus(
    products: DataFrame, sku_hier: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the chain's SKUs in the configured merchandise group, one row per SKU and hierarchy path.

    The group is in scope only if one of its divisions has a business unit name containing a configured keyword.
    """
    history_settings = settings.history
    name_matches = reduce(
        or_,
        (F.col("bu_name").contains(word) for word in history_settings.unit_name_words),
    )
    matching_divisions = products.filter(name_matches).select("div_no").distinct()
    group_skus = sku_hier.filter(F.col("group_no") == history_settings.group_no)
    in_scope = (
        not group_skus.select("div_no")
        .distinct()
        .join(matching_divisions, "div_no")
        .isEmpty()
    )
    skus = group_skus.filter(
        F.lit(in_scope) & (F.col("chain_code") == settings.chain.code)
    )
    return skus.select(*SKU_HIERARCHY_KEYS, "group_no").distinct()


def dated_receipts(
    daily_receipts: DataFrame, calendar: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the year's receipts and add the fiscal week of each receipt date."""
    receipts = daily_receipts.filter(
        is_in_period("receipt_date", settings.history.receipts)
    ).select(RECEIPT_COLS)
    return receipts.distinct().join(
        fiscal_weeks(calendar, "receipt_date"), "receipt_date"
    )


def weekly_receipts(receipts: DataFrame, skus: DataFrame) -> DataFrame:
    """Sum ``dated_receipts`` units and cost by SKU, store and week, repeating the totals for each hierarchy path."""
    totals = receipts.groupBy(SKU_STORE_WEEK_KEYS).agg(
        F.sum("units").alias("received_units"),
        to_cents(F.sum("cost_amt")).alias("received_cost"),
    )
    return totals.join(skus, "sku_id").select(
        *SKU_HIERARCHY_KEYS,
        "store_id",
        "fiscal_week",
        "group_no",
        "received_units",
        "received_cost"
    )


def stock_counts(weekly_stock: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate the year's stock by status for each store, week, count date and SKU. Partial counts are summed."""
    period_stock = weekly_stock.filter(is_in_period("week_end", settings.history.stock))
    return period_stock.groupBy(*SKU_STORE_WEEK_KEYS, "week_end").agg(*status_totals())


def aggregate_weekly_stock_by_status(counts: DataFrame, skus: DataFrame) -> DataFrame:
    """Return ``stock_counts`` for in-scope SKUs, repeating the totals for each of a SKU's hierarchy paths."""
    return counts.join(skus, "sku_id").select(
        *SKU_HIERARCHY_KEYS,
        "store_id",
        "fiscal_week",
        "week_end",
        "group_no",
        *STOCK_STATUSES
    )


def get_stocked_divisions(counts: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the divisions with at least one in-scope SKU in ``stock_counts``."""
    return (
        skus.join(counts.select("sku_id").distinct(), "sku_id")
        .select("div_no")
        .distinct()
    )


def aggregate_weekly_units_sold(
    pos_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count POS lines and sum units sold by store, week and SKU. A line with 0 units counts as one unit sold."""
    history_settings = settings.history
    sales = pos_lines.filter(
        is_retail_sale(settings.chain)
        & is_in_period("tran_date", history_settings.sales)
        & (F.col("fiscal_week") > history_settings.fiscal_year * 100)
        & F.col("sku_id").isNotNull()
    )
    units = F.when(F.col("units") == 0, 1).otherwise(F.col("units"))
    return (
        sales.groupBy(SKU_STORE_WEEK_KEYS)
        .agg(F.count("*").alias("line_count"), F.sum(units).alias("sold_units"))
        .select("store_id", "fiscal_week", "sku_id", "line_count", "sold_units")
    )


def weekly_sku_fact(
    stock: DataFrame,
    sales: DataFrame,
    receipts: DataFrame,
    products: DataFrame,
    product_attrs: DataFrame,
) -> DataFrame:
    """Left-join sales, receipts and product attributes to the output of ``aggregate_weekly_stock_by_status``.

    Price and attributes are populated only for unpurged products whose division matches the stock row's.
    A product with conflicting attributes produces one row per attribute pair.
    """
    active_products = (
        products.filter(F.col("purge_date").isNull())
        .select("product_id", "div_no", "item_no", "list_price")
        .join(
            get_product_attributes(product_attrs, "product_type", "attr_type"),
            "product_id",
            "left",
        )
    )
    receipt_totals = receipts.groupBy(SKU_STORE_WEEK_KEYS).agg(
        F.sum("received_units").alias("received_units"),
        to_cents(F.sum("received_cost")).alias("received_cost"),
    )
    zero_filled_measures = {
        name: coalesce_zero(name)
        for name in ("sold_units", "received_units", "received_cost")
    }
    return (
        stock.join(sales, SKU_STORE_WEEK_KEYS, "left")
        .join(receipt_totals, SKU_STORE_WEEK_KEYS, "left")
        .withColumn("product_id", product_id_from_sku())
        .join(active_products, ["product_id", "div_no"], "left")
        .withColumns(
            {
                **zero_filled_measures,
                "class_path": class_path(),
                "line_path": line_path(),
            }
        )
        .select(column_names(WEEKLY_FACT_SCHEMA))
    )
