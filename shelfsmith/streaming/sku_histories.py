"""Incremental tables in which a late row can change any other row for the same store and SKU.

Each SKU's history is kept in Spark's state store. A micro-batch reads and extends only the affected histories,
recomputes those SKUs' rows and replaces them in the output table, so cost scales with the batch rather than
the table. Arbitrarily late rows are accepted, so histories never expire; each is bounded by the calendar.

Jobs can safely be interrupted at any point: Spark restores the state when it replays a batch, and replacing a
SKU's rows is idempotent.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.keys import STORE_SKU_KEY
from shelfsmith.operators import availability
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.sources.folded_log import UpsertTable
from shelfsmith.sources.workspace import temporarily
from shelfsmith.streaming.loads import catch_up, for_each_load, read_log_stream

LEVELS_SCHEMA = "store_id bigint, sku_id bigint, count_date date, level bigint"
ALERTS_SCHEMA = """
    store_id bigint, sku_id bigint, opened_on date, closed_on date, level_before bigint,
    empty_counts bigint"""
FIRST_SALES_SCHEMA = """
    store_id bigint, sku_id bigint, receipt_date date, received_units bigint, first_sale_date date,
    days_to_sale int"""


def maintain_stock_out_alerts(stock_stream: DataFrame, out: str) -> DataFrame:
    """Process new input and return all ``stock_out_alerts``. Late rows can add, update or retract any alert.

    Duplicate stock rows are significant, so they cannot be collected into a set. Each batch is first
    aggregated into a log of level changes, and the histories are built from that log.
    """
    spark = stock_stream.sparkSession
    change_log = BatchLog(spark, f"{out}/level_changes", LEVELS_SCHEMA)
    table = UpsertTable(spark, f"{out}/stock_out_alerts", ALERTS_SCHEMA, STORE_SKU_KEY)

    def log_level_changes(batch_df: DataFrame, batch_id: str) -> None:
        change_log.add(batch_id, partial(availability.stock_levels, batch_df))

    for_each_load(stock_stream, f"{out}/checkpoints/level_changes", log_level_changes)
    if change_log.batches():
        checkpoint_dir = f"{out}/checkpoints/stock_out_alerts"
        _maintain_derived_table(
            read_log_stream(change_log),
            F.collect_list,
            availability.stock_out_alerts,
            table,
            checkpoint_dir,
        )
    return table.read()


def maintain_first_sales(
    receipts: DataFrame, lines: DataFrame, out: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Process both streams and return all ``first_sales``. Either stream may lag the other by any amount."""
    table = UpsertTable(
        receipts.sparkSession, f"{out}/first_sales", FIRST_SALES_SCHEMA, STORE_SKU_KEY
    )
    events = availability.build_inventory_events(receipts, lines, settings)
    _maintain_derived_table(
        events,
        F.collect_set,
        availability.first_sales,
        table,
        f"{out}/checkpoints/first_sales",
    )
    return table.read()


def _maintain_derived_table(
    events: DataFrame,
    collect_fn: Callable[[Column], Column],
    transform_fn: Callable[[DataFrame], DataFrame],
    table: UpsertTable,
    checkpoint_dir: str,
) -> None:
    """Incrementally maintain ``table`` as the result of ``transform_fn`` over all events seen so far."""

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        # Materialize the batch: it is read twice, but the state must be updated only once.
        with temporarily(updates_df, "histories") as skus:
            sku_events = skus.repartition(*STORE_SKU_KEY).select(
                *STORE_SKU_KEY, F.inline("history")
            )
            table.replace_where(transform_fn(sku_events), skus)

    history_col = collect_fn(F.struct(events.drop(*STORE_SKU_KEY).columns)).alias(
        "history"
    )
    histories = events.groupBy(STORE_SKU_KEY).agg(history_col)
    catch_up(
        histories.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint_dir,
    )
