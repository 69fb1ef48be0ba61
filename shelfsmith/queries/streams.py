"""Queries that backfill a streaming job from historical warehouse data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.plans.history import HistoryPlan
from shelfsmith.queries.upkeep import LOAD_CUTOFFS
from shelfsmith.sources.files import write_table
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import new_output_path
from shelfsmith.streaming import overdue, sales, sku_histories, supply
from shelfsmith.streaming.loads import replay_history, replay_in_steps


def _backfill(warehouse: Warehouse, table: str) -> tuple[DataFrame, str]:
    output_path = new_output_path(warehouse.spark, "stream")
    return (
        replay_history(warehouse, table, f"{output_path}/landing", LOAD_CUTOFFS),
        output_path,
    )


def stream_weekly_units_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain weekly units sold per store and SKU from the POS stream."""
    return sales.maintain_units_sold(*_backfill(Warehouse(spark, folder), "pos_lines"))


def stream_class_week_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each store's pooled weekly class demand from the POS stream."""
    warehouse = Warehouse(spark, folder)
    pos_lines, output_path = _backfill(warehouse, "pos_lines")
    return sales.maintain_class_demand(pos_lines, warehouse, output_path)


def stream_tag_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Tag member purchases in the POS stream with the range that their store carried."""
    warehouse = Warehouse(spark, folder)
    pos_lines, output_path = _backfill(warehouse, "pos_lines")
    tags = write_table(HistoryPlan(warehouse).tags, f"{output_path}/range_tags")
    return sales.append_tagged_lines(pos_lines, warehouse, tags, output_path)


def stream_distinct_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate repeated and re-sent receipts in the stream, emitting each receipt exactly once."""
    warehouse = Warehouse(spark, folder)
    receipts, output_path = _backfill(warehouse, "daily_receipts")
    return supply.append_distinct_receipts(receipts, warehouse, output_path)


def stream_latest_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest on-hand stock per store and product from the stock stream."""
    return supply.maintain_latest_on_hand(
        *_backfill(Warehouse(spark, folder), "weekly_stock")
    )


def stream_store_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain fingerprints of each store's stocked range from the stock stream."""
    warehouse = Warehouse(spark, folder)
    stock_rows, output_path = _backfill(warehouse, "weekly_stock")
    return supply.maintain_stocked_ranges(stock_rows, warehouse, output_path)


def stream_stock_out_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain alerts per store and SKU from the stock stream, opening on stock-out and closing on restock."""
    return sku_histories.maintain_stock_out_alerts(
        *_backfill(Warehouse(spark, folder), "weekly_stock")
    )


def stream_receipt_to_first_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Track the days between each delivery and the SKU's next sale from the receipt and POS streams."""
    warehouse = Warehouse(spark, folder)
    (receipts, output_path), (pos_lines, _) = (
        _backfill(warehouse, table) for table in ("daily_receipts", "pos_lines")
    )
    return sku_histories.maintain_first_sales(receipts, pos_lines, output_path)


def stream_overdue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain alerts that open when a store's stock counts stop arriving and close when a fresh one is loaded."""
    return overdue.maintain_overdue_counts(
        *_backfill(Warehouse(spark, folder), "weekly_stock")
    )


def stream_price_change_response(spark: SparkSession, folder: str) -> DataFrame:
    """Track units sold in the two weeks before and after each price change from the price and POS streams."""
    warehouse = Warehouse(spark, folder)
    output_path = new_output_path(spark, "stream")
    tables = "price_feed", "pos_lines"
    replays = (
        replay_in_steps(
            warehouse, table, f"{output_path}/landing/{table}", LOAD_CUTOFFS
        )
        for table in tables
    )
    return [
        sales.maintain_price_response(prices, pos_lines, output_path)
        for prices, pos_lines in zip(*replays)
    ][-1]
