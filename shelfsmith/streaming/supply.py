"""Incremental tables built from stock and receipts. Each job processes new input and returns its table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.operators import stock
from shelfsmith.operators.joins import add_up
from shelfsmith.operators.masters import fiscal_weeks
from shelfsmith.operators.weekly_fact import RECEIPT_COLS
from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.sources.folded_log import CompactedLog
from shelfsmith.sources.stored_table import PartitionedTable
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.streaming.loads import for_each_load

RECEIPTS_SCHEMA = """
    sku_id bigint, store_id bigint, receipt_date date, week_end date, units bigint, cost_amt double,
    fiscal_week int"""
LATEST_ON_HAND_SCHEMA = (
    "store_id bigint, product_id bigint, fiscal_week int, on_hand bigint"
)
SKU_BALANCES_SCHEMA = "store_id bigint, fiscal_week int, sku_id bigint, units bigint"
STOCKED_RANGES_SCHEMA = "store_id bigint, fiscal_week int, div_no int, product_count bigint, fingerprint string"


def append_distinct_receipts(
    receipts: DataFrame, warehouse: Warehouse, out: str
) -> DataFrame:
    """Append each receipt exactly once, however often or late its duplicates arrive."""
    table = BatchLog(receipts.sparkSession, f"{out}/receipts", RECEIPTS_SCHEMA)
    weeks = fiscal_weeks(warehouse["fiscal_calendar"], "receipt_date")
    # A struct join key makes the comparison null-safe.
    receipt_key = F.struct(*RECEIPT_COLS).alias("receipt")

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        # Files are sorted by date, so filtering on the batch's date range skips most existing data.
        min_date, max_date = batch_df.agg(
            F.min("receipt_date"), F.max("receipt_date")
        ).first()
        existing_df = table.read().filter(
            F.col("receipt_date").between(F.lit(min_date), F.lit(max_date))
        )
        return (
            batch_df.select(receipt_key)
            .distinct()
            .join(existing_df.select(receipt_key), "receipt", "left_anti")
            .select("receipt.*")
            .join(weeks, "receipt_date", "left")
            .select(*RECEIPT_COLS, "fiscal_week")
            .sortWithinPartitions("receipt_date")
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.add(batch_id, partial(deduplicate_batch, batch_df))

    for_each_load(receipts, f"{out}/checkpoints/receipts", process_batch)
    return table.read()


def maintain_latest_on_hand(stock_stream: DataFrame, out: str) -> DataFrame:
    """Maintain the latest known on-hand stock per store and product."""
    table = CompactedLog(
        stock_stream.sparkSession,
        f"{out}/latest_on_hand",
        LATEST_ON_HAND_SCHEMA,
        stock.latest_on_hand,
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.add(batch_id, stock.latest_on_hand(stock.get_on_hand_stock(batch_df)))

    for_each_load(stock_stream, f"{out}/checkpoints/latest_on_hand", process_batch)
    return table.read()


def maintain_stocked_ranges(
    stock_stream: DataFrame, warehouse: Warehouse, out: str
) -> DataFrame:
    """Maintain a fingerprint of each store's stocked range per week and division.

    A late row with negative units can remove a SKU from a range. SKU balances are therefore also persisted,
    and used to recompute the fingerprints for the weeks that a batch affects.
    """
    spark = stock_stream.sparkSession
    balances = PartitionedTable(spark, f"{out}/sku_balances", SKU_BALANCES_SCHEMA)
    table = PartitionedTable(spark, f"{out}/stocked_ranges", STOCKED_RANGES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        balances.merge(
            batch_id,
            stock.compute_sku_balances(batch_df),
            partial(add_up, measures=["units"]),
        )
        weeks = table.partitions_of(batch_df)
        table.replace_partitions(
            stock.fingerprint_stocked_ranges(
                balances.read(weeks), warehouse["products"]
            ),
            weeks,
        )

    for_each_load(stock_stream, f"{out}/checkpoints/stocked_ranges", process_batch)
    return table.read()
