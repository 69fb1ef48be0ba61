"""Product availability: stock-out alerts and time from receipt to first sale.

Each result is derived from a compact history per store and SKU, which can be built incrementally. A history has
at most one row per day, so window partition sizes are bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.calendar import week_ending
from shelfsmith.functions.keys import STORE_SKU_KEY
from shelfsmith.functions.sales import is_sale
from shelfsmith.functions.stock import is_on_hand
from shelfsmith.operators.joins import add_up
from shelfsmith.settings import DEFAULTS, Settings


def stock_levels(weekly_stock: DataFrame) -> DataFrame:
    """Return the sellable stock ``level`` per store, SKU and ``count_date``. Levels are additive across loads.

    Any row with non-null units shows that the SKU was counted, regardless of its status.
    """
    level = F.when(is_on_hand(), F.col("units")).otherwise(0).alias("level")
    counted = weekly_stock.filter(F.isnotnull("units"))
    return add_up(
        counted.select(
            *STORE_SKU_KEY, week_ending("week_end").alias("count_date"), level
        ),
        ["level"],
    )


def get_latest_count_dates(weekly_stock: DataFrame) -> DataFrame:
    """Return the latest ``count_date`` per store and ``loaded_on`` date, capped at the load date."""
    loaded_on = F.to_date("loaded_at")
    latest_count_date = F.max(F.least(week_ending("week_end"), loaded_on)).alias(
        "count_date"
    )
    counted = weekly_stock.filter(F.isnotnull("units"))
    return counted.groupBy("store_id", loaded_on.alias("loaded_on")).agg(
        latest_count_date
    )


def stock_out_alerts(levels: DataFrame) -> DataFrame:
    """Return one alert per streak of out-of-stock counts that follows an in-stock count in ``stock_levels``.

    ``opened_on`` is the date of the first of the ``empty_counts``. ``closed_on`` is the date of the next
    in-stock count, or null if there is none yet. Weeks without a count neither open nor close an alert.
    """
    window = Window.partitionBy(STORE_SKU_KEY).orderBy("count_date")
    is_in_stock = F.col("level") > 0
    in_stock_snapshot = F.when(is_in_stock, F.struct("count_date", "level"))
    return (
        add_up(levels, ["level"])
        .withColumn("before", F.last(in_stock_snapshot, ignorenulls=True).over(window))
        .withColumn("after", F.lead(in_stock_snapshot).over(window))
        .filter(~is_in_stock & F.isnotnull("before"))
        .groupBy(*STORE_SKU_KEY, "before")
        .agg(
            F.min("count_date").alias("opened_on"),
            F.max("after.count_date").alias("closed_on"),
            F.max("before.level").alias("level_before"),
            F.count("*").alias("empty_counts"),
        )
        .drop("before")
    )


def build_inventory_events(
    daily_receipts: DataFrame, pos_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union receipt events (``day``, ``units``, ``cost_amt``) with sale events (``day`` only).

    Identical rows represent the same event, so a resent receipt counts once downstream. Supports streaming inputs.
    """
    has_positive_units = F.col("units") > 0
    receipts = daily_receipts.filter(has_positive_units).withColumnRenamed(
        "receipt_date", "day"
    )
    sales = pos_lines.filter(
        is_sale(settings.chain) & has_positive_units & F.isnotnull("sku_id")
    )
    return receipts.select(*STORE_SKU_KEY, "day", "units", "cost_amt").unionByName(
        sales.select(*STORE_SKU_KEY, F.col("tran_date").alias("day")),
        allowMissingColumns=True,
    )


def first_sales(events: DataFrame) -> DataFrame:
    """Match each SKU's daily receipts from ``build_inventory_events`` to its first sale on or after that day.

    One sale may match several receipts. ``first_sale_date`` and ``days_to_sale`` are null until a sale occurs.
    """
    date_desc_window = Window.partitionBy(STORE_SKU_KEY).orderBy(F.desc("receipt_date"))
    return (
        events.distinct()
        .groupBy(*STORE_SKU_KEY, F.col("day").alias("receipt_date"))
        .agg(
            F.sum("units").alias("received_units"),
            F.bool_or(F.isnull("units")).alias("sold"),
        )
        .withColumn(
            "first_sale_date",
            F.min(F.when(F.col("sold"), F.col("receipt_date"))).over(date_desc_window),
        )
        .filter(F.isnotnull("received_units"))
        .withColumn("days_to_sale", F.datediff("first_sale_date", "receipt_date"))
        .drop("sold")
    )
