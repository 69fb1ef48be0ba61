"""Parse the price feed and derive weekly, class-level and current prices from it."""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.calendar import calendar_week, is_in_period
from shelfsmith.functions.keys import CLASS_KEY, product_id_from_sku, sku_number
from shelfsmith.functions.numeric import to_cents, total
from shelfsmith.operators.joins import join_as_of
from shelfsmith.operators.masters import get_apparel_classes, pool_class_weeks
from shelfsmith.settings import DEFAULTS, Settings

STORE_SKU_KEYS = ["store_id", "product_id", "sku_no"]
# Sentinel ``next_week`` for a price that is still in effect.
OPEN_END_WEEK = 999999
HALF_CENT = 0.005


class FeedField(NamedTuple):
    """A mapping from a raw feed column to a typed column, with the regex that the raw text must match."""

    source: str
    target: str
    data_type: str
    pattern: str

    def value(self) -> Column:
        """Cast the field to its type. Casts are lenient, so the result is only valid where ``is_readable``."""
        return F.trim(self.source).try_cast(self.data_type)

    def is_readable(self) -> Column:
        """Check that the text matches the pattern and represents a valid value. The result is never null."""
        required_value = (
            self.value() if self.data_type == "date" else F.col(self.source)
        )
        return required_value.isNotNull() & F.col(self.source).rlike(
            rf"\A *{self.pattern} *\z"
        )


_ID_PATTERN = "[0-9]{1,18}"
FEED_FIELDS = (
    FeedField("store_nbr", "store_id", "bigint", _ID_PATTERN),
    FeedField("div_nbr", "div_no", "bigint", _ID_PATTERN),
    FeedField("item_nbr", "item_no", "bigint", _ID_PATTERN),
    FeedField("sku_nbr", "sku_no", "bigint", _ID_PATTERN),
    FeedField("product_nbr", "product_id", "bigint", _ID_PATTERN),
    FeedField("start_date", "start_date", "date", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    FeedField("price", "price", "double", r"-?[0-9]+(\.[0-9]+)?"),
)


def _first_invalid_field() -> Column:
    return F.coalesce(
        *(F.when(~field.is_readable(), field.source) for field in FEED_FIELDS)
    )


def parse_price_feed(price_feed: DataFrame) -> DataFrame:
    """Parse every feed row, setting invalid fields to null and naming the first one in ``bad_field``."""
    parsed_cols = (
        F.when(field.is_readable(), field.value()).alias(field.target)
        for field in FEED_FIELDS
    )
    return price_feed.select(*parsed_cols, _first_invalid_field().alias("bad_field"))


def get_valid_prices(price_feed: DataFrame) -> DataFrame:
    """Return the parsed feed rows in which every field is valid."""
    valid_rows = price_feed.filter(
        reduce(and_, (field.is_readable() for field in FEED_FIELDS))
    )
    return valid_rows.select(
        *(field.value().alias(field.target) for field in FEED_FIELDS), "loaded_at"
    )


def get_rejected_prices(price_feed: DataFrame) -> DataFrame:
    """Return the raw feed rows that fail validation, naming the first invalid field in ``bad_field``."""
    return price_feed.withColumn("bad_field", _first_invalid_field()).filter(
        F.col("bad_field").isNotNull()
    )


def compute_sku_week_min_price(
    prices: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the minimum price per store, apparel SKU and start week from ``get_valid_prices`` output.

    The division comes from the feed; the rest of the class key comes from the product master.
    """
    sku_keys = ["store_id", "div_no", "item_no", "sku_no", "product_id"]
    return (
        prices.filter(is_in_period("start_date", settings.elasticity.prices))
        .groupBy(*sku_keys, calendar_week("start_date").alias("start_week"))
        .agg(F.min("price").alias("min_price"))
        .join(
            get_apparel_classes(products, settings.chain).drop("div_no"), "product_id"
        )
        .select(*sku_keys, "start_week", "bu_no", "line_no", "class_no", "min_price")
    )


def build_class_price_intervals(
    min_prices: DataFrame, similar_stores: DataFrame
) -> DataFrame:
    """Return the log of the mean price across similar stores per store and class, with its effective weeks."""
    class_week_keys = ["store_id", *CLASS_KEY, "start_week"]
    store_totals = (
        min_prices.filter(F.col("min_price") > 0)
        .groupBy(class_week_keys)
        .agg(F.sum("min_price").alias("price_sum"), F.count("*").alias("price_count"))
    )
    pooled_prices = (
        pool_class_weeks(store_totals, similar_stores)
        .groupBy(class_week_keys)
        .agg(F.ln(F.sum("price_sum") / F.sum("price_count")).alias("log_price"))
    )
    week_window = Window.partitionBy("store_id", *CLASS_KEY).orderBy("start_week")
    next_week = F.lead("start_week", default=OPEN_END_WEEK).over(week_window)
    return pooled_prices.select(
        *class_week_keys, next_week.alias("next_week"), "log_price"
    )


def newest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest positive price by start date per store and SKU, breaking ties by lowest price.

    The result can be incrementally re-aggregated with more prices, in any order.
    """
    latest_price = F.max(
        F.struct("start_date", (-F.col("price")).alias("negated"))
    ).alias("newest")
    return (
        prices.filter(F.col("price") > 0)
        .groupBy(STORE_SKU_KEYS)
        .agg(latest_price)
        .select(
            *STORE_SKU_KEYS,
            "newest.start_date",
            (-F.col("newest.negated")).alias("price"),
        )
    )


def compute_price_compliance(
    pos_lines: DataFrame, prices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare prices paid with the ``get_valid_prices`` rows in effect at the time, per store and day."""
    sales = (
        pos_lines.filter(
            (F.col("tran_type") == settings.chain.sale_type)
            & (F.col("units") > 0)
            & F.col("unit_price").isNotNull()
        )
        .withColumns({"product_id": product_id_from_sku(), "sku_no": sku_number()})
        .groupBy(*STORE_SKU_KEYS, "tran_date", "unit_price")
        .agg(F.count("*").alias("lines"), F.sum("units").alias("units"))
    )
    price_changes = (
        prices.filter(F.col("price") > 0)
        .groupBy(*STORE_SKU_KEYS, F.col("start_date").alias("tran_date"))
        .agg(F.min("price").alias("price"))
    )
    price_diff = F.col("price") - F.col("unit_price")
    conditions = {
        "unpriced": F.col("price").isNull(),
        "paid_less": price_diff > HALF_CENT,
        "paid_more": price_diff < -HALF_CENT,
    }
    return (
        join_as_of(sales, price_changes, STORE_SKU_KEYS, "tran_date", "price")
        .groupBy("store_id", "tran_date")
        .agg(
            F.sum("lines").alias("line_count"),
            *(
                total(F.when(condition, F.col("lines"))).alias(name)
                for name, condition in conditions.items()
            ),
            to_cents(total(F.col("units") * price_diff)).alias("gap_amt"),
        )
    )
