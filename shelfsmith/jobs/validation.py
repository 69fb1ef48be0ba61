"""Data quality jobs that validate source rows, quarantine invalid ones and reconcile deliveries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.concurrency import run_concurrently
from shelfsmith.functions.calendar import year_month, is_in_period
from shelfsmith.operators import attributes, feeds, prices, quality
from shelfsmith.operators.price_revisions import (
    diff_price_feeds,
    find_stale_class_prices,
)
from shelfsmith.settings import DEFAULTS, Period, Settings
from shelfsmith.sources import schemas
from shelfsmith.sources.files import write_table
from shelfsmith.sources.warehouse import Warehouse


def quarantine_prices(warehouse: Warehouse, out: str) -> DataFrame:
    """Replace ``<out>/price_quarantine`` with the unreadable feed rows, in their original text."""
    rejected_df = prices.get_rejected_prices(warehouse["price_feed"])
    return write_table(rejected_df, f"{out}/price_quarantine", replace=True)


def validate_price_feed(warehouse: Warehouse, out: str) -> DataFrame:
    """Write the parsed ``prices`` table and the quarantine table, and return the parsed rows of both."""
    valid_df, rejected_df = run_concurrently(
        warehouse.spark,
        lambda: write_table(
            prices.get_valid_prices(warehouse["price_feed"]),
            f"{out}/prices",
            replace=True,
        ),
        lambda: quarantine_prices(warehouse, out),
    )
    return valid_df.drop("loaded_at").unionByName(
        prices.parse_price_feed(rejected_df), allowMissingColumns=True
    )


def validate_pos_lines(warehouse: Warehouse, out: str) -> DataFrame:
    """Overwrite ``valid_lines`` and ``line_quarantine``, and return row counts by store and status."""
    warehouse.check_schema("pos_lines")
    lines_df = quality.validate_lines(
        warehouse["pos_lines"], warehouse["products"], warehouse["fiscal_calendar"]
    )
    valid_df = (
        lines_df.filter(F.col("status") == quality.STATUS_OK)
        .drop("status")
        # A highly compressed input split can expand to gigabytes. Rebalance to size sort tasks by their rows.
        .hint("rebalance", "tran_date")
        .withColumn("tran_month", year_month("tran_date"))
        .sortWithinPartitions("tran_month", "tran_date")
    )
    writer = valid_df.write.partitionBy("tran_month").option(
        "partitionOverwriteMode", "static"
    )
    invalid_df = lines_df.filter(F.col("status") != quality.STATUS_OK)
    _, quarantined_df = run_concurrently(
        warehouse.spark,
        lambda: writer.parquet(f"{out}/valid_lines", mode="overwrite"),
        lambda: write_table(invalid_df, f"{out}/line_quarantine", replace=True),
    )
    stored_valid_df = read_valid_lines(warehouse.spark, out).withColumn(
        "status", F.lit(quality.STATUS_OK)
    )
    return quality.count_by_status(stored_valid_df.unionByName(quarantined_df))


def read_valid_lines(
    spark: SparkSession, out: str, period: Period | None = None
) -> DataFrame:
    """Read the validated POS lines. A ``period`` prunes month partitions, whose files are sorted by date."""
    schema = f"{schemas.WAREHOUSE_SCHEMAS['pos_lines']}, tran_month int"
    lines_df = spark.read.schema(schema).parquet(f"{out}/valid_lines")
    if period:
        first, last = (
            year_month(F.lit(day)) for day in (period.first, period.last or date.max)
        )
        lines_df = lines_df.filter(
            F.col("tran_month").between(first, last) & is_in_period("tran_date", period)
        )
    return lines_df.drop("tran_month")


def validate_web_events(
    warehouse: Warehouse, out: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the parsed ``web_events`` table and ``event_quarantine``; return the parsed rows of both.

    Quarantined rows keep their raw text alongside the error, so they can be corrected and resubmitted.
    """
    warehouse.check_schema("events")
    # Build one plan per thread: the optimizer runs to_json on local rows, and its writer is not thread-safe.
    parse_events = partial(attributes.type_events, warehouse["events"], settings)
    valid_df = parse_events().filter(F.isnull("problem")).drop("props", "problem")
    invalid_df = parse_events().dropna(subset="problem")
    stored_valid_df, quarantined_df = run_concurrently(
        warehouse.spark,
        lambda: write_table(valid_df, f"{out}/web_events", replace=True),
        lambda: write_table(invalid_df, f"{out}/event_quarantine", replace=True),
    )
    return stored_valid_df.unionByName(
        quarantined_df.drop("props"), allowMissingColumns=True
    )


def reconcile_deliveries(
    original: Warehouse, revised: Warehouse, table_name: str, out: str
) -> DataFrame:
    """Overwrite ``<table_name>_differences`` with the rows removed or added by the revised delivery."""
    for warehouse in (original, revised):
        warehouse.check_schema(table_name)
    diff_df = feeds.reconcile(original[table_name], revised[table_name]).filter(
        "withdrawn + added > 0"
    )
    return write_table(diff_df, f"{out}/{table_name}_differences", replace=True)


def reconcile_prices(original: Warehouse, revised: Warehouse, out: str) -> DataFrame:
    """Overwrite ``price_revisions`` with a per-price comparison of the original and revised feeds."""
    for warehouse in (original, revised):
        warehouse.check_schema("price_feed")
    revisions_df = diff_price_feeds(original["price_feed"], revised["price_feed"])
    return write_table(revisions_df, f"{out}/price_revisions", replace=True)


def list_stale_prices(
    warehouse: Warehouse,
    out: str,
    revisions_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite ``stale_class_prices_<season>`` with the stores and classes affected by ``revisions_df``."""
    similar_stores_df = warehouse.of_season("similar_stores", settings.season)
    stale_df = find_stale_class_prices(
        revisions_df, warehouse["products"], similar_stores_df, settings
    )
    return write_table(
        stale_df, f"{out}/stale_class_prices_{settings.season.name}", replace=True
    )
