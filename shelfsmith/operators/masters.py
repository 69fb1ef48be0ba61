"""Narrow views of the master tables, shaped for joining to facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.calendar import year_of_week
from shelfsmith.functions.keys import CLASS_KEY, class_path, parse_id, line_path
from shelfsmith.functions.sales import is_apparel
from shelfsmith.functions.seasons import (
    SPECIAL,
    season_name,
    season_status,
    season_year,
)
from shelfsmith.settings import ChainConfig


def fiscal_weeks(
    calendar: DataFrame, date_col: str, week_col: str = "fiscal_week"
) -> DataFrame:
    """Return a lookup from date (``date_col``) to fiscal week (``week_col``)."""
    fiscal_week = F.col("fiscal_year") * 100 + F.col("week_no")
    return calendar.select(
        F.col("cal_date").alias(date_col), fiscal_week.alias(week_col)
    )


def get_apparel_classes(products: DataFrame, chain: ChainConfig) -> DataFrame:
    """Return the apparel products with their four class key columns."""
    return products.filter(is_apparel(chain)).select("product_id", *CLASS_KEY)


def decode_seasons(products: DataFrame) -> DataFrame:
    """Add ``season`` and ``season_year``, so that codes are decoded once per product, not per fact row."""
    return products.withColumns({"season": season_name(), "season_year": season_year()})


def product_seasons(products: DataFrame, year: int) -> DataFrame:
    """Return each product's season and whether it is current or aged in ``year``."""
    status = season_status(F.lit(year)).alias("season_status")
    return decode_seasons(products).select(
        "product_id", "season_code", "season", "season_year", status
    )


def with_season_status(df: DataFrame) -> DataFrame:
    """Add the season status for the year of each row's fiscal week. Unknown products get the ``SPECIAL`` season."""
    status = season_status(year_of_week("fiscal_week"))
    return df.withColumns(
        {"season": F.coalesce("season", F.lit(SPECIAL)), "season_status": status}
    )


def get_product_attributes(product_attrs: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` per ``product_id`` in the catalogue system.

    ``columns`` may include ``class_path`` and ``line_path``, which are derived from that system's own hierarchy.
    """
    derived_cols = {
        "product_id": parse_id("product_ref"),
        "class_path": class_path(),
        "line_path": line_path(),
    }
    parsed_attrs = product_attrs.withColumns(derived_cols).filter(
        F.col("product_id").isNotNull()
    )
    return parsed_attrs.select("product_id", *columns).distinct()


def pool_over_similar_stores(df: DataFrame, similar_stores: DataFrame) -> DataFrame:
    """Replicate each store's rows once to every store that lists it as similar.

    This multiplies rows about tenfold, so pass aggregates rather than raw facts.
    """
    store_pairs = similar_stores.select("store_id", "similar_store_id").distinct()
    similar_store_rows = df.withColumnRenamed("store_id", "similar_store_id")
    return similar_store_rows.join(store_pairs, "similar_store_id").drop(
        "similar_store_id"
    )


def pool_class_weeks(totals: DataFrame, similar_stores: DataFrame) -> DataFrame:
    """Apply ``pool_over_similar_stores`` to totals with one row per store, class and week.

    A class's weeks are collected into one array and exploded only after repartitioning by store and class,
    so the replicated rows can be summed within their partition and are never shuffled individually.
    """
    store_class_keys = ["store_id", *CLASS_KEY]
    weeks = F.collect_list(F.struct(totals.drop(*store_class_keys).columns)).alias(
        "weeks"
    )
    pooled = pool_over_similar_stores(
        totals.groupBy(store_class_keys).agg(weeks), similar_stores
    )
    return pooled.repartition(*store_class_keys).select(
        *store_class_keys, F.inline("weeks")
    )
