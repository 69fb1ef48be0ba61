"""Queries on chain-wide trading metrics: buyers, prices paid and aged stock."""

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.operators import markdowns, prices, reports, sketches, spells
from shelfsmith.sources.files import write_table
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import new_output_path


def price_in_force_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how closely the price feed matches the prices paid, per store and day."""
    warehouse = Warehouse(spark, folder)
    return prices.compute_price_compliance(
        warehouse["pos_lines"], prices.get_valid_prices(warehouse["price_feed"])
    )


def aged_stock_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of sellable stock from past seasons, per store and week."""
    warehouse = Warehouse(spark, folder)
    return reports.compute_aged_stock_share(
        warehouse["weekly_stock"], warehouse["products"]
    )


def class_week_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate members, shopping trips, revenue and margin per class and fiscal week."""
    warehouse = Warehouse(spark, folder)
    return reports.class_week_trips(warehouse["pos_lines"], warehouse["products"])


def approx_class_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch of each class's weekly buyers, and estimate weekly and cumulative distinct buyers."""
    warehouse = Warehouse(spark, folder)
    weekly_sketches = sketches.build_class_buyer_sketches(
        warehouse["pos_lines"], warehouse["products"]
    )
    return sketches.estimate_buyers_by_week(
        write_table(
            weekly_sketches, f"{new_output_path(spark, 'trade')}/class_buyer_sketches"
        )
    )


def approx_price_share_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the ratio of price paid to list price, per class and sold status."""
    warehouse = Warehouse(spark, folder)
    return sketches.estimate_price_share_quantiles(
        warehouse["pos_lines"], warehouse["products"]
    )


def markdown_loss_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue lost to promotional and clearance markdowns from product level to chain level."""
    warehouse = Warehouse(spark, folder)
    return markdowns.roll_up_markdowns(warehouse["pos_lines"], warehouse["products"])


def member_shopping_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each member's purchases, ending a session after more than 28 days without a purchase."""
    return spells.sessionize_purchases(Warehouse(spark, folder)["pos_lines"])
