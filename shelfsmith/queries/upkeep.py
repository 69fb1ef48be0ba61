"""Queries that validate source data or incrementally maintain tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.jobs import tagging, upkeep, validation
from shelfsmith.operators import attributes, feeds, quality
from shelfsmith.plans.history import HistoryPlan
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import new_output_path

# Cutoff dates that split the warehouse history into incremental loads.
LOAD_CUTOFFS = (date(2017, 10, 1), date(2018, 1, 1))
FIRST_HALF_END_WEEK = 201726


def validate_price_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the text price feed into typed columns and quarantine malformed rows."""
    return validation.validate_price_feed(
        Warehouse(spark, folder), new_output_path(spark, "validation")
    )


def validate_pos_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid POS lines by date, quarantine invalid ones, and count both per store."""
    return validation.validate_pos_lines(
        Warehouse(spark, folder), new_output_path(spark, "validation")
    )


def validate_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON attributes of web events into typed values and quarantine schema violations."""
    return validation.validate_web_events(
        Warehouse(spark, folder), new_output_path(spark, "validation")
    )


def web_event_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON attributes of each web event type, with their data types and when they were first seen."""
    return attributes.profile_attributes(Warehouse(spark, folder)["events"])


def audit_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find SKUs whose missing or ambiguous master data would drop or duplicate fact rows in a join."""
    warehouse = Warehouse(spark, folder)
    fact_tables = [
        warehouse[name] for name in ("pos_lines", "weekly_stock", "daily_receipts")
    ]
    master_tables = [
        warehouse[name] for name in ("products", "product_attrs", "sku_hier")
    ]
    return quality.audit_lookup_keys(fact_tables, *master_tables)


def sales_without_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Find store-weeks whose ranges are understated because SKUs have sales but no stock record."""
    plan = HistoryPlan(Warehouse(spark, folder))
    return quality.find_sales_without_stock(plan.sold, plan.stock_counts, plan.skus)


def late_load_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods in which a store had an unusually high rate of late-arriving POS lines."""
    return feeds.detect_late_load_bursts(
        feeds.count_late_rows_by_window(
            Warehouse(spark, folder)["pos_lines"], "tran_date"
        )
    )


def reconcile_resent_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the rows of re-sent receipts as confirmed, withdrawn or added by the latest load."""
    return feeds.reconcile_resent(Warehouse(spark, folder)["daily_receipts"])


def merge_late_rows_into_weekly_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weekly SKU fact table incrementally, merging late-arriving rows into existing weeks."""
    fact = upkeep.backfill_fact(
        Warehouse(spark, folder), new_output_path(spark, "upkeep"), LOAD_CUTOFFS
    )
    return fact.drop("product_id", "item_no", "list_price", "class_path", "line_path")


def upsert_current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest price per store and SKU from incremental loads of the price feed."""
    return upkeep.backfill_prices(
        Warehouse(spark, folder), new_output_path(spark, "upkeep")
    )


def extend_range_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the range dictionary for the first half of the year, then add later ranges without renumbering."""
    ranges = HistoryPlan(Warehouse(spark, folder)).ranges
    output_path = new_output_path(spark, "upkeep")
    first_half_ranges = ranges.filter(
        F.array_min("fiscal_weeks") <= FIRST_HALF_END_WEEK
    )
    later_ranges = ranges.filter(F.array_max("fiscal_weeks") > FIRST_HALF_END_WEEK)
    upkeep.extend_dictionary(first_half_ranges, output_path, "first_half")
    return upkeep.extend_dictionary(later_ranges, output_path, "later_weeks")


def append_tagged_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Tag purchases from the first half of the year, then append later ones without changing existing tags."""
    warehouse = Warehouse(spark, folder)
    output_path = new_output_path(spark, "upkeep")
    tagging.append_tagged_purchases(warehouse, output_path, 0, FIRST_HALF_END_WEEK)
    return tagging.append_tagged_purchases(
        warehouse, output_path, FIRST_HALF_END_WEEK + 1, tagging.MAX_WEEK
    )
