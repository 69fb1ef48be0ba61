"""Early estimates of how SKU sales respond to a price change, before an elasticity model can be fitted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.keys import product_id_from_sku, sku_number
from shelfsmith.functions.numeric import coalesce_zero, sum_where
from shelfsmith.functions.sales import is_sale
from shelfsmith.operators.prices import STORE_SKU_KEYS, get_valid_prices
from shelfsmith.settings import DEFAULTS, Settings

_PRICE_START_KEYS = [*STORE_SKU_KEYS, "start_date"]


def price_starts(price_feed: DataFrame) -> DataFrame:
    """Return the minimum valid, positive ``price`` per store, SKU and start date."""
    return _get_min_prices(get_valid_prices(price_feed).filter(F.col("price") > 0))


def daily_units(pos_lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum the ``units`` sold per store, SKU and day, using the price feed's join keys."""
    sales = pos_lines.filter(
        is_sale(settings.chain) & (F.col("units") > 0) & F.isnotnull("sku_id")
    )
    keyed_sales = sales.withColumns(
        {"product_id": product_id_from_sku(), "sku_no": sku_number()}
    )
    return keyed_sales.groupBy(*STORE_SKU_KEYS, "tran_date").agg(
        F.sum("units").alias("units")
    )


def compute_price_response(prices: DataFrame, window_sales: DataFrame) -> DataFrame:
    """Add ``previous_price`` and the units sold before and from the start date to each ``price_starts`` row.

    ``window_sales`` pairs each price start with the ``daily_units`` in its window; windows may overlap.
    ``arc_elasticity`` is the change in units divided by the change in price, each relative to its midpoint. It
    is null for a SKU's first price, for an unchanged price, and when there are no sales.
    """
    is_after = F.col("tran_date") >= F.col("start_date")
    period_filters = {"units_before": ~is_after, "units_after": is_after}
    agg_exprs = (
        sum_where(condition, "units").alias(name)
        for name, condition in period_filters.items()
    )
    price_window = Window.partitionBy(STORE_SKU_KEYS).orderBy("start_date")
    return (
        _get_min_prices(prices)
        .withColumn("previous_price", F.lag("price").over(price_window))
        .join(
            window_sales.groupBy(_PRICE_START_KEYS).agg(*agg_exprs),
            _PRICE_START_KEYS,
            "left",
        )
        .withColumns({name: coalesce_zero(name) for name in period_filters})
        .withColumn(
            "arc_elasticity",
            F.try_divide(
                _relative_change(*period_filters),
                _relative_change("previous_price", "price"),
            ),
        )
    )


def _get_min_prices(prices: DataFrame) -> DataFrame:
    return prices.groupBy(_PRICE_START_KEYS).agg(F.min("price").alias("price"))


def _relative_change(before_col: str, after_col: str) -> Column:
    return F.try_divide(
        F.col(after_col) - F.col(before_col), F.col(after_col) + F.col(before_col)
    )
