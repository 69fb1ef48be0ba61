"""Estimate each product's potential profit per store and derive decisions from the selected range.

Per-run statistics are aggregated and joined back rather than computed over a window, so a store with a
very large range is distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.keys import (
    RUN_KEY,
    STORE_PRODUCT_KEY,
    class_key,
    division_group,
)
from shelfsmith.functions.numeric import coalesce_zero
from shelfsmith.operators.candidates import EXISTING, NEW
from shelfsmith.operators.ranking import top_k
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.schemas import RANGE_DECISIONS_SCHEMA, column_names

# The ``kind`` value for a new product that would sell no better than the store's median product.
BELOW_MEDIAN_KIND = "new-lessthanmedian"
# Decision labels: the product is in both ranges, only the optimised one, only the current one, or neither.
KEEP = "Both"
ADD = "Optim"
DROP = "Current"
IGNORE = "None"
OUTCOME_COLS = [
    "kind",
    "pick_rank",
    "decision",
    "expected_units",
    "expected_revenue",
    "expected_margin",
]
EPSILON = 1e-9


def prepare_products(
    store_products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate by store and product, scale donor demand to the store, and flag below-median new products.

    Donor units are scaled by the mean of two ratios: the store's size to the donor's, and the donor's
    look-alike count to the closest donor's. New products are dropped if they cannot be scaled or their run
    has no existing product to compare with.
    """
    products = store_products.filter(F.col("div_no").isNotNull()).withColumns(
        {
            "div_group": division_group(settings.chain.joint_divisions),
            "class_key": class_key(),
        }
    )
    is_existing = F.col("kind") == EXISTING
    # The median's aggregation buffer is a histogram of whole units, so it stays small for any number of products.
    run_stats = (
        products.filter(is_existing)
        .groupBy(RUN_KEY)
        .agg(
            F.median("units").alias("median_units"),
            F.avg("price_share").alias("mean_price_share"),
            F.avg("sell_through").alias("mean_sell_through"),
            F.count("*").alias("slots"),
        )
    )
    dedup_order = [
        is_existing.desc(),
        "donor_store_id",
        F.desc_nulls_last("member_count"),
    ]
    size_scaled_units = F.try_divide("store_div_units", "donor_div_units") * F.col(
        "donor_units"
    )
    member_scaled_units = F.try_divide("member_count", "max_member_count") * F.col(
        "donor_units"
    )
    is_above_median = F.col("scaled_units") - F.col("median_units") > EPSILON
    return (
        top_k(products, STORE_PRODUCT_KEY, dedup_order, 1, "_rank")
        .drop("_rank")
        .withColumn(
            "scaled_units",
            F.when(~is_existing, (size_scaled_units + member_scaled_units) / 2),
        )
        .filter(is_existing | F.col("scaled_units").isNotNull())
        .join(run_stats, RUN_KEY)
        .withColumn(
            "kind",
            F.when(is_existing, EXISTING)
            .when(is_above_median, NEW)
            .otherwise(BELOW_MEDIAN_KIND),
        )
    )


def estimate_potential_profit(prepared_products: DataFrame) -> DataFrame:
    """Add ``price``, ``potential_units`` and ``potential_profit``, which are null for below-median new products.

    A product that nearly sold out could have sold more, so units are scaled by e^(2 * sell-through) - 1.
    Missing prices and sell-through rates are imputed from the run's existing products; ``own_sell_through``
    keeps the measured value.
    """
    is_eligible = F.col("kind") != BELOW_MEDIAN_KIND
    price = F.coalesce("paid_price", F.col("list_price") * F.col("mean_price_share"))
    sell_through = F.coalesce("sell_through", "mean_sell_through")
    return (
        prepared_products.withColumn("own_sell_through", F.col("sell_through"))
        .withColumns(
            {
                "price": F.when(is_eligible, price),
                "sell_through": F.when(is_eligible, sell_through),
            }
        )
        .withColumn(
            "potential_units", F.col("units") * F.expm1(2 * F.col("sell_through"))
        )
        .withColumn(
            "potential_profit",
            F.col("potential_units") * (F.col("price") - F.col("unit_cost")),
        )
    )


def range_candidates(valuations: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the profitable products whose ``store_id`` and ``class_key`` occur in ``classes``.

    ``slots`` is the target range size, equal to the run's current product count.
    """
    return (
        valuations.filter(
            (F.col("potential_profit") > EPSILON) & ~F.isnan("potential_profit")
        )
        .join(
            classes.select("store_id", "class_key").distinct(),
            ["store_id", "class_key"],
        )
        .select(
            *STORE_PRODUCT_KEY,
            "div_group",
            "kind",
            "class_key",
            "potential_profit",
            "slots"
        )
    )


def build_range_decisions(valuations: DataFrame, picks: DataFrame) -> DataFrame:
    """Label each product as keep, add, drop or ignore, and compute its expected units, revenue and margin."""
    is_selected = F.col("pick_rank").isNotNull()
    kind = F.col("kind")
    decision = F.when(kind == EXISTING, F.when(is_selected, KEEP).otherwise(DROP)).when(
        kind == NEW, F.when(is_selected, ADD).otherwise(IGNORE)
    )
    units = F.when((kind == NEW) & is_selected, F.col("scaled_units")).when(
        kind != BELOW_MEDIAN_KIND, F.col("units")
    )
    outcome_exprs = {
        "decision": decision,
        "pick_rank": F.when(kind != BELOW_MEDIAN_KIND, coalesce_zero("pick_rank")),
        "expected_units": units,
        "expected_revenue": units * F.col("price"),
        "expected_margin": units * (F.col("price") - F.col("unit_cost")),
    }
    ranked = valuations.join(
        picks.select(*STORE_PRODUCT_KEY, "pick_rank"), STORE_PRODUCT_KEY, "left"
    )
    return ranked.withColumns(outcome_exprs).select(
        column_names(RANGE_DECISIONS_SCHEMA)
    )
