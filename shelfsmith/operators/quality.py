"""Data quality checks that validate fact tables against master data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.keys import product_id_from_sku
from shelfsmith.functions.numeric import coalesce_zero, total
from shelfsmith.operators.masters import fiscal_weeks, get_product_attributes
from shelfsmith.operators.weekly_fact import SKU_HIERARCHY_KEYS, SKU_STORE_WEEK_KEYS
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.workspace import materialize

STATUS_OK = "ok"


def validate_lines(
    pos_lines: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add a ``status`` to every POS line: its first failed check, or ``ok``.

    Lines are joined with the few unknown product ids rather than the full product master. The ids are
    materialized so that Spark knows their size and can broadcast them instead of shuffling the lines.
    """
    unknown_products = (
        pos_lines.select("product_id")
        .distinct()
        .join(products, "product_id", "left_anti")
    )
    unknown_products = materialize(unknown_products, "unknown_products").withColumn(
        "is_unknown", F.lit(True)
    )
    status = (
        F.when(F.col("product_id").isNull() | F.col("is_unknown"), "unknown_product")
        .when(~product_id_from_sku().eqNullSafe(F.col("product_id")), "bad_sku")
        .when(F.col("units").isNull(), "no_units")
        .when(F.col("unit_price").isNull(), "no_price")
        .when(F.col("fiscal_week") == F.col("week_of_date"), STATUS_OK)
        .otherwise("wrong_week")
    )
    return (
        pos_lines.join(
            fiscal_weeks(calendar, "tran_date", "week_of_date"), "tran_date", "left"
        )
        .join(unknown_products, "product_id", "left")
        .select(*pos_lines.columns, status.alias("status"))
    )


def count_by_status(validated_lines: DataFrame) -> DataFrame:
    """Count lines and sum units per store and status from ``validate_lines`` output."""
    return validated_lines.groupBy("store_id", "status").agg(
        F.count("*").alias("line_count"), total("units").alias("units")
    )


def audit_lookup_keys(
    facts: list[DataFrame],
    products: DataFrame,
    product_attrs: DataFrame,
    sku_hier: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find SKUs in ``facts`` whose master data joins would drop rows (no match) or fan out (multiple matches)."""
    skus = (
        reduce(DataFrame.unionByName, (fact.select("sku_id") for fact in facts))
        .filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.count("*").alias("fact_rows"))
        .withColumn("product_id", product_id_from_sku())
    )
    hierarchy_entries = (
        sku_hier.filter(F.col("chain_code") == settings.chain.code)
        .select(*SKU_HIERARCHY_KEYS, "group_no")
        .distinct()
    )
    attribute_pairs = get_product_attributes(product_attrs, "product_type", "attr_type")
    audit_cols = {
        "in_products": F.col("in_products").isNotNull(),
        "hier_places": coalesce_zero("hier_places"),
        "attr_pairs": coalesce_zero("attr_pairs"),
    }
    return (
        skus.join(
            hierarchy_entries.groupBy("sku_id").agg(F.count("*").alias("hier_places")),
            "sku_id",
            "left",
        )
        .join(
            attribute_pairs.groupBy("product_id").agg(F.count("*").alias("attr_pairs")),
            "product_id",
            "left",
        )
        .join(
            products.select("product_id", F.lit(True).alias("in_products")),
            "product_id",
            "left",
        )
        .withColumns(audit_cols)
        .filter(
            ~F.col("in_products")
            | (F.col("hier_places") != 1)
            | (F.col("attr_pairs") != 1)
        )
        .select("sku_id", "product_id", "fact_rows", *audit_cols)
    )


def find_sales_without_stock(
    sales: DataFrame, stock_counts: DataFrame, skus: DataFrame
) -> DataFrame:
    """Summarize, per store and week, in-scope SKU sales that the weekly fact omits because they have no stock row.

    Weeks with no stock counts in any store are excluded.
    """
    stock_keys = stock_counts.select(
        *SKU_STORE_WEEK_KEYS, F.lit(True).alias("counted")
    ).distinct()
    is_unmatched = F.col("counted").isNull()
    return (
        sales.join(stock_keys, SKU_STORE_WEEK_KEYS, "left")
        .join(skus.select("sku_id").distinct(), "sku_id")
        .groupBy("store_id", "fiscal_week")
        .agg(
            F.count("*").alias("sold_skus"),
            F.count_if(is_unmatched).alias("missed_skus"),
            total(F.when(is_unmatched, F.col("sold_units"))).alias("missed_units"),
        )
        .filter(F.col("missed_skus") > 0)
        .join(stock_counts.select("fiscal_week").distinct(), "fiscal_week")
        .select("store_id", "fiscal_week", "sold_skus", "missed_skus", "missed_units")
    )
