"""Stock reconciliation and weeks of cover, computed from stock counts, receipts and sales.

Counts and movements are first aggregated into one weekly time series. Window partitions are therefore bounded
by the number of weeks regardless of a SKU's sales volume, and counts are never joined to individual sales.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.calendar import week_ending
from shelfsmith.functions.keys import (
    STORE_PRODUCT_KEY,
    STORE_SKU_KEY,
    product_id_from_sku,
)
from shelfsmith.functions.numeric import coalesce_zero
from shelfsmith.functions.sales import is_sale
from shelfsmith.functions.stock import is_held, is_inbound, is_on_hand
from shelfsmith.operators.joins import add_up, look_up
from shelfsmith.settings import DEFAULTS, Settings

_MOVEMENT_COLS = ("received", "sold")


def build_stock_ledger(
    weekly_stock: DataFrame,
    daily_receipts: DataFrame,
    pos_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Reconcile each count of a store's held stock with the previous count, regardless of the gap between them.

    ``unexplained`` is the variance not accounted for by receipts and POS lines; negative means a loss. Every POS
    line is a stock movement regardless of its codes, and returns add stock back. Receipts are deduplicated.
    Movements before a SKU's first count or after its last one are excluded. ``unexplained_cost`` is null
    where the product or its cost is unknown.
    """
    receipts = daily_receipts.select(
        *STORE_SKU_KEY, "receipt_date", "units", "cost_amt"
    ).distinct()
    weekly_totals = _combine_weekly_measures(
        _align_to_week_end(
            weekly_stock.filter(is_held()),
            STORE_SKU_KEY,
            "week_end",
            closing=F.col("units"),
        ),
        _align_to_week_end(
            receipts, STORE_SKU_KEY, "receipt_date", received=F.col("units")
        ),
        _align_to_week_end(pos_lines, STORE_SKU_KEY, "tran_date", sold=F.col("units")),
    )
    window = Window.partitionBy(STORE_SKU_KEY).orderBy("count_date")
    # The movement between two counts is the difference between the running totals at those counts.
    running_totals = weekly_totals.withColumns(
        {name: F.sum(coalesce_zero(name)).over(window) for name in _MOVEMENT_COLS}
    )
    lag_cols = {
        "previous_date": F.lag("count_date").over(window),
        "opening": F.lag("closing").over(window),
    }
    ledger = (
        running_totals.filter(F.isnotnull("closing"))
        .withColumns(
            lag_cols
            | {name: F.col(name) - F.lag(name).over(window) for name in _MOVEMENT_COLS}
        )
        .filter(F.isnotnull("previous_date"))
        .select(*STORE_SKU_KEY, "count_date", *lag_cols, *_MOVEMENT_COLS, "closing")
        .withColumn(
            "unexplained",
            F.col("closing") - F.col("opening") - F.col("received") + F.col("sold"),
        )
    )
    unit_costs = products.select("product_id", "unit_cost")
    salt_cols = ["store_id", "count_date"]
    with_costs = look_up(
        ledger.withColumn("product_id", product_id_from_sku()),
        unit_costs,
        "product_id",
        salt_cols,
        "left",
    )
    unexplained_cost = F.col("unexplained") * F.col("unit_cost")
    return with_costs.select(
        *ledger.columns, unexplained_cost.alias("unexplained_cost")
    )


def compute_weeks_of_cover(
    weekly_stock: DataFrame,
    pos_lines: DataFrame,
    rate_weeks: int = 4,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute weeks of cover at the recent sales rate for each store, product and count date.

    The rate is averaged over the ``rate_weeks`` calendar weeks ending at the count, including weeks without
    counts and weeks before the product went on sale. ``total_cover_weeks`` includes ``inbound`` stock.
    Cover is null without sales, and 0 for negative stock.
    """
    status_conditions = {"on_hand": is_on_hand(), "inbound": is_inbound()}
    status_units = {
        name: F.when(condition, F.col("units")).otherwise(0)
        for name, condition in status_conditions.items()
    }
    sales = pos_lines.filter(is_sale(settings.chain) & (F.col("units") > 0))
    weekly_totals = _combine_weekly_measures(
        _align_to_week_end(
            weekly_stock.withColumn("product_id", product_id_from_sku()),
            STORE_PRODUCT_KEY,
            "week_end",
            **status_units
        ),
        _align_to_week_end(
            sales, STORE_PRODUCT_KEY, "tran_date", sold_units=F.col("units")
        ),
    )
    # Use a range frame over days rather than a row frame, since weeks without stock or sales have no row.
    date_window = Window.partitionBy(STORE_PRODUCT_KEY).orderBy(
        F.unix_date("count_date")
    )
    trailing_window = date_window.rangeBetween(1 - 7 * rate_weeks, Window.currentRow)

    def to_cover_weeks(stock: Column) -> Column:
        return F.try_divide(rate_weeks * F.greatest(stock, F.lit(0)), "sold_units")

    return (
        weekly_totals.withColumn(
            "sold_units", coalesce_zero(F.sum("sold_units").over(trailing_window))
        )
        .filter(F.isnotnull("on_hand"))
        .withColumn("cover_weeks", to_cover_weeks(F.col("on_hand")))
        .withColumn(
            "total_cover_weeks", to_cover_weeks(F.col("on_hand") + F.col("inbound"))
        )
    )


def _align_to_week_end(
    df: DataFrame, keys: Sequence[str], day: str, **measures: Column
) -> DataFrame:
    measure_cols = (expr.alias(name) for name, expr in measures.items())
    return df.dropna(subset=[*keys, "units"]).select(
        *keys, week_ending(day).alias("count_date"), *measure_cols
    )


def _combine_weekly_measures(*sources: DataFrame) -> DataFrame:
    """Union ``_align_to_week_end`` outputs and sum by key and week. A measure is null where its source has no rows."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    return add_up(unioned, unioned.columns[unioned.columns.index("count_date") + 1 :])
