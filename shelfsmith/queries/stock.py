"""Queries on store stock movements and weeks of cover."""

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.jobs.stock import balance_ledger
from shelfsmith.operators import stock_flow
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import new_output_path


def balance_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write a ledger that reconciles each SKU's consecutive stock counts, including unexplained shrinkage."""
    return balance_ledger(Warehouse(spark, folder), new_output_path(spark, "stock"))


def weeks_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weeks of stock cover per store and product at the trailing 28-day sales rate."""
    warehouse = Warehouse(spark, folder)
    return stock_flow.compute_weeks_of_cover(
        warehouse["weekly_stock"], warehouse["pos_lines"]
    )
