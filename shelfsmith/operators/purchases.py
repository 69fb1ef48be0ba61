"""Aggregate member purchases and tag them with the product ranges they were chosen from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.calendar import is_in_period
from shelfsmith.functions.keys import concat_ws_strict, product_label
from shelfsmith.functions.numeric import to_cents
from shelfsmith.functions.sales import is_retail_sale
from shelfsmith.operators.joins import look_up, salted_join, aggregate_for_lookups
from shelfsmith.operators.masters import (
    decode_seasons,
    get_product_attributes,
    with_season_status,
)
from shelfsmith.operators.ranges import (
    OPTION_KEYS,
    STORE_SHELF_KEYS,
    STORE_WEEK_KEYS,
    join_shelves,
    join_wide_shelves,
    level_key,
    prune_shelf_weeks,
    get_shelf_tags,
)
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.workspace import materialize

PURCHASE_KEYS = [
    "member_id",
    "fiscal_week",
    "store_id",
    "ringing_store_id",
    "sold_status",
    "sku_id",
    "product_id",
]
PRODUCT_ATTRIBUTE_COLS = [
    "div_no",
    "line_no",
    "class_no",
    "season_code",
    "season",
    "season_status",
    "product_label",
]
AMOUNT_COLS = ["net_amt", "gross_amt", "margin_amt", "earn_amt", "burn_amt"]
_VISIT_KEYS = ["member_id", *STORE_WEEK_KEYS]

# Maps each tag column to its range level.
TAG_LEVELS = {
    "class_tag": "cls",
    "attr_tag": "ima",
    "type_tag": "prd",
    "line_tag": "ln",
}
# Constant tag applied to every purchase, for models that ignore ranges.
ALL_TAG = "_ALL_"


def filter_member_sales(
    pos_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return retail sales to members within the purchase period, from the start of the fiscal year."""
    history_settings = settings.history
    return pos_lines.filter(
        is_retail_sale(settings.chain)
        & F.col("member_id").isNotNull()
        & is_in_period("tran_date", history_settings.purchases)
        & (F.col("fiscal_week") > history_settings.fiscal_year * 100)
    )


def aggregate_member_week_purchases(
    pos_lines: DataFrame,
    products: DataFrame,
    divisions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each member's weekly totals per store and SKU, for products in the given ``divisions``."""
    product_lookup = products.select(
        "product_id", "div_no", "line_no", "class_no", "season_code"
    )
    product_lookup = decode_seasons(
        product_lookup.join(divisions, "div_no", "left_semi")
    )
    agg_exprs = [
        F.sum("units").alias("units"),
        *(to_cents(F.sum(amount_col)).alias(amount_col) for amount_col in AMOUNT_COLS),
    ]
    totals = aggregate_for_lookups(
        filter_member_sales(pos_lines, settings),
        PURCHASE_KEYS,
        agg_exprs,
        "product_id",
        _VISIT_KEYS,
    )
    return (
        with_season_status(
            look_up(totals, product_lookup, "product_id", salt=_VISIT_KEYS)
        )
        .withColumn("product_label", product_label())
        .select(*PURCHASE_KEYS, *PRODUCT_ATTRIBUTE_COLS, "units", *AMOUNT_COLS)
    )


def tag_purchases(
    purchases: DataFrame, product_attrs: DataFrame, tags: DataFrame
) -> DataFrame:
    """Add the range tags for all four levels, dropping purchases that are missing any of them.

    The tags for a shelf and week, one per class, line and attribute type, are first collected into a map, so
    purchases are shuffled once instead of once per level. A single map covers multiple weeks.
    """
    tag_map = F.map_from_entries(
        F.collect_list(
            F.struct(concat_ws_strict(":", "level", "level_key"), "range_tag")
        )
    )
    attributes = get_product_attributes(
        product_attrs, "product_type", "attr_type", "class_path", "line_path"
    )
    enriched_purchases = look_up(
        purchases, attributes.dropna(), "product_id", salt=_VISIT_KEYS
    )
    shelf_tag_maps = tags.groupBy(*STORE_SHELF_KEYS, "fiscal_weeks").agg(
        tag_map.alias("tags")
    )
    tag_lookups = (
        F.try_element_at(
            "tags", concat_ws_strict(":", F.lit(level), level_key(level))
        ).alias(column)
        for column, level in TAG_LEVELS.items()
    )
    # Each lookup scans the map. The generator stops Spark from pushing all four into the join as null checks.
    tag_cols = F.inline(F.array(F.struct(*tag_lookups)))
    return (
        join_wide_shelves(enriched_purchases, shelf_tag_maps)
        .select("*", tag_cols, F.lit(ALL_TAG).alias("all_tag"))
        .dropna(subset=list(TAG_LEVELS))
        .select(
            *PURCHASE_KEYS,
            *TAG_LEVELS,
            "all_tag",
            "product_type",
            *PRODUCT_ATTRIBUTE_COLS,
            "units",
            *AMOUNT_COLS
        )
    )


def product_shelves(products: DataFrame, product_attrs: DataFrame) -> DataFrame:
    """Return each product's division and season, with one row per product type (null if it has none)."""
    product_seasons = decode_seasons(
        products.select("product_id", "div_no", "season_code")
    ).drop("season_code")
    return product_seasons.join(
        get_product_attributes(product_attrs, "product_type").dropna(),
        "product_id",
        "left",
    )


def tag_lines(
    pos_lines: DataFrame,
    shelved: DataFrame,
    tags: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add the shelf-level tag to each member POS line, or null if unmatched. Scans ``pos_lines`` twice.

    ``shelved`` is the output of ``product_shelves``. Materialize it first so that Spark has size statistics.
    """
    line_cols = [
        "ticket_id",
        "member_id",
        "store_id",
        "fiscal_week",
        "product_id",
        "sku_id",
        "units",
    ]
    member_lines = filter_member_sales(pos_lines, settings).select(line_cols)
    enriched_lines = with_season_status(
        look_up(member_lines, shelved, "product_id", salt=["ticket_id"])
    )
    # Count visits by store, because finding the visited shelves would repeat the lookup.
    tagged_lines = join_shelves(
        enriched_lines,
        prune_shelf_weeks(get_shelf_tags(tags), member_lines, ["store_id"]),
        "left",
    )
    return tagged_lines.select(*line_cols, "product_type", "type_tag")


def compute_product_exposure(
    tagged_purchases: DataFrame, options: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count how often each member was offered a product in a physical store, and how often they bought it.

    An occasion is a member's purchase from a shelf in a given store and week. The products offered are the
    shelf's ``get_range_options`` rows. Occasions are aggregated per member and range before the join, so each
    range is expanded to its products only once per member.
    """
    store_purchases = materialize(
        tagged_purchases.filter(F.col("store_id") != settings.chain.web_store)
        .groupBy("member_id", *STORE_WEEK_KEYS, *OPTION_KEYS)
        .agg(F.bool_or(F.col("units") > 0).alias("bought")),
        "chosen",
    )
    occasion_counts = store_purchases.groupBy("member_id", "type_tag").agg(
        F.count_distinct(*STORE_WEEK_KEYS).alias("occasions")
    )
    return (
        salted_join(occasion_counts, options, ["type_tag"], salt="member_id")
        .unionByName(
            store_purchases.join(options, OPTION_KEYS, "left_semi"),
            allowMissingColumns=True,
        )
        .groupBy("member_id", "product_id")
        .agg(
            F.sum("occasions").alias("times_offered"),
            F.count_if("bought").alias("times_bought"),
        )
    )
