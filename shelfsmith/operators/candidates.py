"""Candidate products for a store's range: those it already sells and those it could introduce.

POS lines, stock and receipts are each aggregated in a single pass to one row per store and product. All
downstream steps use those aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.calendar import is_in_period
from shelfsmith.functions.keys import CLASS_KEY, STORE_PRODUCT_KEY, product_id_from_sku
from shelfsmith.functions.numeric import coalesce_zero, sum_where, total
from shelfsmith.functions.sales import (
    is_apparel,
    is_in_season,
    is_in_store,
    is_merchandise_sale,
    is_retail_format,
    is_retail_sale,
)
from shelfsmith.functions.stock import status_totals
from shelfsmith.operators.joins import look_up, salted_join
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.schemas import STORE_PRODUCTS_SCHEMA, column_names

EXISTING, NEW = "existing", "new"
STORE_DIVISION = ["store_id", "bu_no", "div_no"]
PRODUCT_TEXT_COLS = ["div_name", "line_name", "class_name", "description"]
_PRODUCTS_PER_PAGE = 256


def aggregate_store_sales(
    pos_lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the season's in-store apparel sales per store and product.

    ``member_units`` counts retail sales to members, ``regular_units`` all non-clearance sales, and
    ``shelf_units`` regular sales in retail formats, with their revenue in ``shelf_revenue``.
    """
    chain, season = settings.chain, settings.season
    is_retail = is_retail_format(chain)
    is_regular = F.col("sold_status").isin(*chain.regular_statuses)
    apparel = products.filter(is_apparel(chain)).select(
        "product_id",
        "bu_no",
        "div_no",
        "list_price",
        is_in_season(season).alias("in_season"),
    )
    return (
        pos_lines.filter(
            is_merchandise_sale(chain)
            & is_in_store(chain)
            & is_in_period("tran_date", season.sales)
        )
        .groupBy(STORE_PRODUCT_KEY)
        .agg(
            sum_where(is_retail & F.col("member_id").isNotNull(), "units").alias(
                "member_units"
            ),
            sum_where(is_regular, "units").alias("regular_units"),
            sum_where(is_retail & is_regular, "units").alias("shelf_units"),
            sum_where(
                is_retail & is_regular, F.col("units") * F.col("unit_price")
            ).alias("shelf_revenue"),
        )
        .join(apparel, "product_id")
    )


def get_member_purchases(sales: DataFrame) -> DataFrame:
    """Return the in-season products that members bought in each store, from ``aggregate_store_sales``."""
    purchases = sales.filter(F.col("in_season") & (F.col("member_units") > 0))
    return purchases.select(*STORE_PRODUCT_KEY, F.col("member_units").alias("units"))


def get_product_units(sales: DataFrame) -> DataFrame:
    """Return the regular units of every product sold, regardless of season, from ``aggregate_store_sales``."""
    regular_sales = sales.filter(F.col("regular_units") > 0)
    return regular_sales.select(
        *STORE_PRODUCT_KEY, "bu_no", "div_no", F.col("regular_units").alias("units")
    )


def sum_division_units(units: DataFrame) -> DataFrame:
    """Sum the ``get_product_units`` output per store and division, as a proxy for store size."""
    return units.groupBy(STORE_DIVISION).agg(F.sum("units").alias("div_units"))


def with_division_units(units: DataFrame) -> DataFrame:
    """Add the division total to the ``get_product_units`` output; null for products without a division."""
    return units.join(sum_division_units(units), STORE_DIVISION, "left").select(
        *units.columns, "div_units"
    )


def aggregate_season_purchases(
    pos_lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the purchased units of in-season products per member, store and product."""
    season_products = products.filter(
        is_apparel(settings.chain) & is_in_season(settings.season)
    )
    is_season_sale = is_retail_sale(settings.chain) & is_in_period(
        "tran_date", settings.season.sales
    )
    purchases = (
        pos_lines.filter(is_season_sale & F.col("member_id").isNotNull())
        .groupBy("member_id", *STORE_PRODUCT_KEY)
        .agg(total("units").alias("units"))
    )
    return look_up(
        purchases,
        season_products.select("product_id"),
        "product_id",
        ["member_id", "store_id"],
    )


def get_other_store_purchases(
    pool: DataFrame, purchases: DataFrame, asked: DataFrame | None = None
) -> DataFrame:
    """Return rows that sum to the purchases that each store's member pool made in other stores.

    ``purchases`` comes from ``aggregate_season_purchases``. A member's total per product is weighted by their
    number of occurrences in the pool, and negative rows offset their purchases in the store itself. This avoids
    fanning out to one row per source store. ``member_id`` is set only for members who bought in another store.
    ``asked`` restricts the output to the given distinct store-product pairs. All inputs are scanned several
    times, so materialize them first.
    """
    weights = _compute_pool_weights(pool)
    only_store = F.when(F.count("*") == 1, F.min("store_id")).alias("only_store")
    totals = purchases.groupBy("member_id", "product_id").agg(
        F.sum("units").alias("units"), only_store
    )
    if asked is None:
        pool_totals = salted_join(totals, weights, ["member_id"], salt="product_id")
    else:
        pool_totals = _join_via_smaller_side(weights, totals, asked)
    buyer = F.when(
        ~F.col("only_store").eqNullSafe(F.col("store_id")), F.col("member_id")
    )
    units = F.col("units") * F.col("count")
    result = pool_totals.select(
        *STORE_PRODUCT_KEY, units.alias("units"), buyer.alias("member_id")
    ).unionByName(
        purchases.join(weights, ["store_id", "member_id"]).select(
            *STORE_PRODUCT_KEY, (-units).alias("units")
        ),
        allowMissingColumns=True,
    )
    return (
        result if asked is None else result.join(asked, STORE_PRODUCT_KEY, "left_semi")
    )


def _compute_pool_weights(pool: DataFrame) -> DataFrame:
    return pool.groupBy(
        "store_id", F.col("similar_member_id").alias("member_id")
    ).count()


def _join_via_smaller_side(
    weights: DataFrame, totals: DataFrame, asked: DataFrame
) -> DataFrame:
    """Join pool weights to totals via the member's products or the store's requested ones, whichever are fewer.

    A hot key, such as a house card in every pool, thus costs one row per requested product, however many it bought.
    """
    product_counts = totals.groupBy("member_id").agg(F.count("*").alias("bought"))
    request_counts = asked.groupBy("store_id").agg(F.count("*").alias("asked"))
    with_counts = weights.join(product_counts, "member_id").join(
        request_counts, "store_id"
    )
    by_store = with_counts.filter(F.col("bought") > F.col("asked")).join(
        asked, "store_id"
    )

    # Salt long product lists by product hash to spread a member who is in many pools across tasks.
    num_buckets = F.ceil(F.col("bought") / _PRODUCTS_PER_PAGE)
    salted = totals.join(product_counts, "member_id").withColumn(
        "page", F.pmod(F.xxhash64("product_id"), num_buckets)
    )
    by_member = (
        with_counts.filter(F.col("bought") <= F.col("asked"))
        .withColumn("page", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .join(salted.drop("bought"), ["member_id", "page"])
    )
    return by_member.drop("page").unionByName(
        by_store.join(totals, ["member_id", "product_id"])
    )


def pool_demand(other_store_purchases: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate units and ``measures`` per store and product, keeping products with positive units."""
    totals = other_store_purchases.groupBy(STORE_PRODUCT_KEY).agg(
        F.sum("units").alias("units"), *measures
    )
    return totals.filter(F.col("units") > 0)


def count_pool_buyers(other_store_purchases: DataFrame, *measures: Column) -> DataFrame:
    """Return ``pool_demand`` with an exact distinct count of buyers."""
    return pool_demand(
        other_store_purchases, F.count_distinct("member_id").alias("buyers"), *measures
    )


def aggregate_pool_purchases(pool: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return ``count_pool_buyers`` with the source stores of the purchases.

    The join is salted by product to handle skew from members who are in many pools.
    """
    by_source = purchases.withColumnRenamed("store_id", "source_store_id")
    other_purchases = (
        salted_join(
            by_source, _compute_pool_weights(pool), ["member_id"], salt="product_id"
        )
        .filter(F.col("source_store_id") != F.col("store_id"))
        .withColumn("units", F.col("units") * F.col("count"))
    )
    sources = F.collect_set("source_store_id")
    sources_csv = F.concat_ws(",", F.sort_array(sources).cast("array<string>")).alias(
        "source_stores"
    )
    return count_pool_buyers(
        other_purchases,
        F.size(sources).cast("bigint").alias("source_store_count"),
        sources_csv,
    )


def find_products_to_introduce(
    demand: DataFrame, store_purchases: DataFrame
) -> DataFrame:
    """Return the ``demand`` rows whose product is not in the store's own ``get_member_purchases`` output."""
    return demand.join(store_purchases, STORE_PRODUCT_KEY, "left_anti")


def with_class(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's four class key columns."""
    return df.join(products.select("product_id", *CLASS_KEY), "product_id")


def aggregate_product_week_stock(
    weekly_stock: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up positive SKU stock to product totals by status, per store, week and count date."""
    return (
        weekly_stock.filter(
            (F.col("units") > 0) & is_in_period("week_end", settings.season.supply)
        )
        .withColumn("product_id", product_id_from_sku())
        .groupBy(*STORE_PRODUCT_KEY, "fiscal_week", "week_end")
        .agg(*status_totals())
    )


def compute_stock_positions(week_stock: DataFrame) -> DataFrame:
    """Compute peak and latest on-hand stock per store and product from ``aggregate_product_week_stock``.

    The latest week may have several stock counts: ``on_hand`` is their mean, ``latest_counts`` their number.
    """
    latest_week = F.max("fiscal_week").over(Window.partitionBy(*STORE_PRODUCT_KEY))
    return (
        week_stock.withColumn(
            "latest", F.when(F.col("fiscal_week") == latest_week, F.col("on_hand"))
        )
        .groupBy(STORE_PRODUCT_KEY)
        .agg(
            F.max("on_hand").alias("peak_on_hand"),
            F.avg("latest").alias("on_hand"),
            F.count("latest").alias("latest_counts"),
        )
    )


def sum_received_units(
    daily_receipts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum received units per store and product, deduplicating receipts even if booked in different weeks."""
    return (
        daily_receipts.filter(is_in_period("receipt_date", settings.season.supply))
        .select("sku_id", "store_id", "receipt_date", "units", "cost_amt")
        .distinct()
        .groupBy("store_id", product_id_from_sku().alias("product_id"))
        .agg(F.sum("units").alias("received_units"))
    )


def filter_eligible_products(
    candidates: DataFrame,
    receipts: DataFrame,
    positions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter ``find_products_to_introduce`` to products never received, with peak stock below ``tried_on_hand``."""
    return (
        candidates.join(
            receipts.filter(F.col("received_units").isNotNull()),
            STORE_PRODUCT_KEY,
            "left_anti",
        )
        .join(
            positions.select(*STORE_PRODUCT_KEY, "peak_on_hand"),
            STORE_PRODUCT_KEY,
            "left",
        )
        .withColumn("peak_on_hand", coalesce_zero("peak_on_hand"))
        .filter(F.col("peak_on_hand") < settings.candidates.tried_on_hand)
    )


def get_donor_candidates(similar_stores: DataFrame, units: DataFrame) -> DataFrame:
    """Join each store to the ``get_product_units`` rows of its similar (donor) stores."""
    donors = similar_stores.select(
        "store_id", F.col("similar_store_id").alias("donor_store_id"), "member_count"
    )
    return donors.distinct().join(
        units.withColumnRenamed("store_id", "donor_store_id"), "donor_store_id"
    )


def select_best_donors(donors: DataFrame, units: DataFrame) -> DataFrame:
    """Select the top donors by units per store and product, keeping ties, and add columns for scaling to the store."""
    max_member_counts = donors.groupBy("store_id").agg(
        F.max("member_count").alias("max_member_count")
    )
    div_units = sum_division_units(units)
    donor_div_units = div_units.withColumnsRenamed(
        {"store_id": "donor_store_id", "div_units": "donor_div_units"}
    )
    scaling_cols = ["max_member_count", "donor_div_units", "store_div_units"]
    return (
        donors.withColumn(
            "place",
            F.rank().over(
                Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(F.desc("units"))
            ),
        )
        .filter(F.col("place") == 1)
        .join(donor_div_units, ["donor_store_id", "bu_no", "div_no"], "left")
        .join(
            div_units.withColumnRenamed("div_units", "store_div_units"),
            STORE_DIVISION,
            "left",
        )
        .join(max_member_counts, "store_id")
        .select(
            *STORE_PRODUCT_KEY, "donor_store_id", "member_count", "units", *scaling_cols
        )
    )


def summarize_existing_products(sales: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute units, sell-through and average price paid for the in-season products that each store sells.

    Sales are compared with every stock count in the latest week, so units are multiplied by ``latest_counts``.
    """
    season_sales = sales.filter(
        F.col("in_season") & (F.col("list_price") > 0) & (F.col("shelf_units") > 0)
    )
    units = F.col("shelf_units") * F.coalesce("latest_counts", F.lit(1))
    paid_price = F.col("shelf_revenue") / F.col("shelf_units")
    return season_sales.join(positions, STORE_PRODUCT_KEY, "left").select(
        *STORE_PRODUCT_KEY,
        units.alias("units"),
        "on_hand",
        (units / (units + F.col("on_hand"))).alias("sell_through"),
        paid_price.alias("paid_price"),
        (paid_price / F.col("list_price")).alias("price_share"),
    )


def store_products(
    donors: DataFrame, existing: DataFrame, products: DataFrame
) -> DataFrame:
    """Union the ``select_best_donors`` and ``summarize_existing_products`` outputs and join product master data."""
    new = donors.withColumns({"kind": F.lit(NEW), "donor_units": F.col("units")})
    existing_cols = {
        "kind": F.lit(EXISTING),
        "donor_store_id": F.col("store_id"),
        "donor_units": F.lit(0),
    }
    combined = new.unionByName(
        existing.withColumns(existing_cols), allowMissingColumns=True
    )
    return combined.join(products, "product_id").select(
        column_names(STORE_PRODUCTS_SCHEMA)
    )
