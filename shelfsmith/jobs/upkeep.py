"""Jobs that incrementally update stored tables with new, late-arriving and redelivered rows."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.concurrency import run_concurrently
from shelfsmith.functions.stock import STOCK_STATUSES
from shelfsmith.operators import prices, ranges
from shelfsmith.operators.joins import add_up
from shelfsmith.plans.history import HistoryPlan
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.batch_log import BatchLog, validate_no_overlap
from shelfsmith.sources.folded_log import CompactedLog
from shelfsmith.sources.schemas import (
    CURRENT_PRICES_SCHEMA,
    RANGE_DICTIONARY_SCHEMA,
    WEEKLY_FACT_SCHEMA,
)
from shelfsmith.sources.stored_table import PartitionedTable
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import materialize


def fact_table(spark: SparkSession, out: str) -> PartitionedTable:
    """Return the incrementally maintained weekly SKU fact table."""
    return PartitionedTable(spark, f"{out}/current_sku_fact", WEEKLY_FACT_SCHEMA)


def merge_into_fact(
    warehouse: Warehouse,
    out: str,
    start: date | None,
    end: date | None,
    settings: Settings = DEFAULTS,
) -> None:
    """Merge the stock, receipt and POS rows loaded in ``[start, end)`` into the fact table.

    The batch is pre-aggregated first. The affected weeks are then rebuilt from the summaries of all batches,
    so sales are matched once their stock row arrives and redelivered receipts are deduplicated. Earlier raw
    rows are not rescanned and other weeks are not rewritten. Reapplying a batch is a no-op; overlapping
    batches are rejected.
    """
    spark = warehouse.spark
    table = fact_table(warehouse.spark, out)
    batch_id = f"{start or date.min}_{end or date.max}"
    if table.is_applied(batch_id):
        return
    plan = HistoryPlan(warehouse.loaded_between(start, end), settings)
    summaries = {
        "stock": plan.stock_counts,
        "sold": plan.sold,
        "receipts": plan.dated_receipts,
    }
    logs = {
        name: BatchLog(spark, f"{out}/loaded_{name}", df.schema)
        for name, df in summaries.items()
    }
    validate_no_overlap(
        batch_id,
        (other for log in logs.values() for other in log.batches()),
        end_included=False,
    )

    def write_summary(name: str) -> list[int]:
        # Sort by week so that later batches can use file statistics to skip unaffected weeks.
        summary_df = logs[name].add(
            batch_id, lambda: summaries[name].sortWithinPartitions("fiscal_week")
        )
        return table.partitions_of(summary_df)

    weeks = sorted(
        set().union(
            *run_concurrently(
                spark, *(partial(write_summary, name) for name in summaries)
            )
        )
    )
    stock_df, sales_df, receipts_df = (
        log.read().filter(F.col("fiscal_week").isin(weeks)) for log in logs.values()
    )
    plan.stock_counts = add_up(stock_df, STOCK_STATUSES)
    plan.sold = add_up(sales_df, ["line_count", "sold_units"])
    plan.dated_receipts = receipts_df.distinct()
    table.replace_partitions(plan.fact, weeks)
    table.mark_applied(batch_id)


def backfill_fact(
    warehouse: Warehouse,
    out: str,
    cutoffs: Sequence[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the full history in batches split at ``cutoffs`` and return the fact table."""
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        merge_into_fact(warehouse, out, start, end, settings)
    return fact_table(warehouse.spark, out).read()


def price_table(spark: SparkSession, out: str) -> CompactedLog:
    """Return the table holding the latest price per store and SKU."""
    return CompactedLog(
        spark, f"{out}/current_prices", CURRENT_PRICES_SCHEMA, prices.newest_prices
    )


def upsert_prices(valid_df: DataFrame, out: str, batch_id: str) -> None:
    """Upsert ``get_valid_prices`` output into the current prices, unless ``batch_id`` is already applied."""
    price_table(valid_df.sparkSession, out).add(
        batch_id, prices.newest_prices(valid_df)
    )


def backfill_prices(warehouse: Warehouse, out: str) -> DataFrame:
    """Upsert the price feed in one batch per calendar quarter of ``loaded_at``; return the current prices.

    The batch id combines the quarter and its row count, so a quarter that has gained rows is reapplied.
    """
    valid_df = prices.get_valid_prices(warehouse["price_feed"])
    quarter_col = (F.year("loaded_at") * 10 + F.quarter("loaded_at")).alias("quarter")
    valid_df = materialize(
        valid_df.select("*", quarter_col).sortWithinPartitions("quarter"), "prices"
    )
    for quarter, row_count in sorted(valid_df.groupBy("quarter").count().collect()):
        upsert_prices(
            valid_df.filter(F.col("quarter") == quarter), out, f"{quarter}_{row_count}"
        )
    return price_table(warehouse.spark, out).read()


def extend_dictionary(store_ranges_df: DataFrame, out: str, batch_id: str) -> DataFrame:
    """Append new ranges to the stored dictionary and return the full dictionary.

    Existing entries are immutable, so previously assigned tags stay valid. ``is_new`` flags the entries
    added by ``batch_id``.
    """
    log = BatchLog(
        store_ranges_df.sparkSession,
        f"{out}/growing_dictionary",
        RANGE_DICTIONARY_SCHEMA,
    )
    existing_df = log.read(without=batch_id)
    new_df = log.add(
        batch_id,
        lambda: ranges.build_new_dictionary_entries(store_ranges_df, existing_df),
    )
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
