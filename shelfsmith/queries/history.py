"""Queries on historical store ranges and the purchases made from them."""

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.jobs import tagging
from shelfsmith.operators import masters, purchases, ranges, reports
from shelfsmith.plans.history import HistoryPlan, OfferPlan
from shelfsmith.settings import DEFAULTS
from shelfsmith.sources.files import write_table
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import materialize, new_output_path


def _build_plan(spark: SparkSession, folder: str) -> HistoryPlan:
    return HistoryPlan(Warehouse(spark, folder))


def scoped_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main chain's clothing SKUs with their product hierarchy."""
    return _build_plan(spark, folder).skus


def weekly_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate received units and cost per store, SKU and fiscal week, deduplicating re-sent receipts."""
    return _build_plan(spark, folder).receipts


def weekly_stock_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate weekly SKU stock by status: on hand, unsellable, in transit and on order."""
    return _build_plan(spark, folder).stock


def weekly_units_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units sold per store, SKU and fiscal week."""
    return _build_plan(spark, folder).sold.drop("line_count")


def weekly_sku_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the weekly SKU fact table, which combines stock, sales, receipts and attributes."""
    return write_table(
        _build_plan(spark, folder).fact,
        f"{new_output_path(spark, 'history')}/weekly_sku_fact",
    )


def product_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's season and whether it is current or aged in the fiscal year."""
    return masters.product_seasons(
        Warehouse(spark, folder)["products"], DEFAULTS.history.fiscal_year
    )


def carried_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products carried per store and week."""
    return _build_plan(spark, folder).carried


def weekly_store_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each store's weekly ranges by product type, class, line and attribute."""
    return ranges.fingerprint_weekly_ranges(_build_plan(spark, folder).carried)


def range_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a short, deterministic number and prefix to each distinct range."""
    return ranges.range_dictionary(
        ranges.store_ranges(_build_plan(spark, folder).carried)
    )


def store_week_range_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's weekly ranges encoded as short dictionary tags."""
    return ranges.explode_weeks(_build_plan(spark, folder).tags)


def member_week_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each member's weekly purchases per store and SKU."""
    return _build_plan(spark, folder).purchases


def tag_member_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Run the range history job, which tags purchases with the available ranges at four levels."""
    return tagging.tag_member_purchases(
        Warehouse(spark, folder), new_output_path(spark, "history")
    )


def range_tag_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ranges by member purchases in the store-weeks in which they were carried."""
    plan = _build_plan(spark, folder)
    plan.tags = materialize(plan.tags, "tags")
    return reports.compute_tag_performance(plan.tags, plan.tagged)


def weekly_range_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count the products added to and removed from each store's range week over week."""
    return reports.compute_range_churn(_build_plan(spark, folder).carried)


def member_product_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each member was offered a product and how often they purchased it."""
    plan = OfferPlan(Warehouse(spark, folder))
    return purchases.compute_product_exposure(plan.tagged, plan.options)
