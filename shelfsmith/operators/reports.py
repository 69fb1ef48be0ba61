"""Reports on range decisions, range history, stock and sales."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.keys import (
    CLASS_PATH,
    RUN_KEY,
    STORE_PRODUCT_KEY,
    product_id_from_sku,
)
from shelfsmith.functions.numeric import to_cents, coalesce_zero, total
from shelfsmith.functions.sales import is_retail_sale
from shelfsmith.functions.seasons import STATUSES
from shelfsmith.functions.stock import is_on_hand
from shelfsmith.operators.joins import look_up, lookup_for_sum
from shelfsmith.operators.masters import decode_seasons, with_season_status
from shelfsmith.operators.ranges import STORE_WEEK_KEYS, get_shelf_tags
from shelfsmith.operators.ranking import add_row_numbers
from shelfsmith.operators.valuation import ADD, DROP, KEEP, OUTCOME_COLS
from shelfsmith.settings import DEFAULTS, Settings


def _has_decision(*decisions: str) -> Column:
    return F.col("decision").isin(*decisions)


def summarize_range_changes(decisions: DataFrame) -> DataFrame:
    """Compare the proposed and current range of each run by product count, revenue and margin."""
    decision_by_col = {"kept": KEEP, "added": ADD, "dropped": DROP}
    range_filters = {
        "current": _has_decision(KEEP, DROP),
        "proposed": _has_decision(KEEP, ADD),
    }
    return decisions.groupBy(RUN_KEY).agg(
        *(
            F.count_if(_has_decision(decision)).alias(name)
            for name, decision in decision_by_col.items()
        ),
        *(
            total(F.when(in_range, F.col(f"expected_{measure}"))).alias(
                f"{name}_{measure}"
            )
            for measure in ("revenue", "margin")
            for name, in_range in range_filters.items()
        ),
    )


def rank_rollout_products(decisions: DataFrame) -> DataFrame:
    """Rank each division group's products by how many stores should add them."""
    decision_by_col = {
        "stores_adding": ADD,
        "stores_keeping": KEEP,
        "stores_dropping": DROP,
    }
    product_stats = (
        decisions.filter(_has_decision(*decision_by_col.values()))
        .groupBy("product_id", "div_group")
        .agg(
            *(
                F.count_if(_has_decision(decision)).alias(name)
                for name, decision in decision_by_col.items()
            ),
            total(F.when(_has_decision(ADD), F.col("expected_units"))).alias(
                "added_units"
            ),
        )
    )
    order_by = [F.desc("stores_adding"), "stores_dropping", "product_id"]
    return add_row_numbers(product_stats, ["div_group"], order_by, "rollout_rank")


def build_decision_sheet(
    decisions: DataFrame, valuations: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich decisions with product names, prices and the donor store for review by buyers."""
    product_cols = [
        "div_name",
        "line_name",
        "class_name",
        "item_no",
        "description",
        "list_price",
        "unit_cost",
    ]
    return (
        decisions.join(
            valuations.select(*STORE_PRODUCT_KEY, "donor_store_id"), STORE_PRODUCT_KEY
        )
        .join(products, "product_id")
        .select(
            *STORE_PRODUCT_KEY,
            "div_group",
            *product_cols,
            "donor_store_id",
            "price",
            *OUTCOME_COLS,
        )
    )


def compare_selection_methods(greedy: DataFrame, seed_only: DataFrame) -> DataFrame:
    """For each run, count the products selected by both methods and find the first rank where they differ."""
    seed_ranks = seed_only.select(
        *STORE_PRODUCT_KEY, F.col("pick_rank").alias("seed_rank")
    )
    differing_rank = F.when(
        ~F.col("pick_rank").eqNullSafe(F.col("seed_rank")), F.col("pick_rank")
    )
    return (
        greedy.join(seed_ranks, STORE_PRODUCT_KEY, "left")
        .groupBy(RUN_KEY)
        .agg(
            F.count("*").alias("picks"),
            F.count("seed_rank").alias("shared_picks"),
            F.min(differing_rank).alias("first_difference"),
        )
    )


def build_store_funnel(stores: DataFrame, steps: Mapping[str, DataFrame]) -> DataFrame:
    """Count the products remaining after each named step for every store in ``stores``."""
    step_dfs = (
        df.select(*STORE_PRODUCT_KEY, F.lit(name).alias("step"))
        for name, df in steps.items()
    )
    counts = (
        reduce(DataFrame.union, step_dfs)
        .distinct()
        .groupBy("store_id")
        .pivot("step", list(steps))
        .count()
    )
    return stores.select("store_id").join(counts, "store_id", "left").fillna(0)


def diff_decisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the products that were inserted, deleted, or updated in kind or rank between two results."""

    def select_for_diff(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*STORE_PRODUCT_KEY, F.struct("kind", "pick_rank").alias(alias))

    change_type = F.when(F.col("old").isNull(), "inserted").when(
        F.col("new").isNull(), "deleted"
    )
    return (
        select_for_diff(old, "old")
        .join(select_for_diff(new, "new"), STORE_PRODUCT_KEY, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *STORE_PRODUCT_KEY,
            change_type.otherwise("updated").alias("change_type"),
            F.col("old.kind").alias("old_kind"),
            F.col("new.kind").alias("new_kind"),
            F.col("old.pick_rank").alias("old_rank"),
            F.col("new.pick_rank").alias("new_rank"),
        )
    )


def compute_tag_performance(tags: DataFrame, tagged_purchases: DataFrame) -> DataFrame:
    """Aggregate store coverage and member sales for each whole-shelf range."""
    coverage = (
        get_shelf_tags(tags)
        .groupBy(F.col("type_tag").alias("range_tag"))
        .agg(
            F.sum(F.size("fiscal_weeks")).alias("store_weeks"),
            F.count_distinct("store_id").alias("store_count"),
        )
    )
    sales = tagged_purchases.groupBy(F.col("type_tag").alias("range_tag")).agg(
        F.count_distinct("member_id").alias("buyers"),
        F.sum("units").alias("units"),
        to_cents(F.sum("net_amt")).alias("net_amt"),
    )
    return (
        coverage.join(sales, "range_tag", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("buyers", "units", "net_amt")}
        )
        .withColumn("units_per_store_week", F.col("units") / F.col("store_weeks"))
    )


def compute_range_churn(carried: DataFrame) -> DataFrame:
    """Count the products added to and dropped from each store's range since its previous week.

    A product is retained if the week it was last carried equals the store's previous week.
    Both windows hold at most one row per week, so their partition size is independent of the range size.
    """
    last_carried = F.lag("fiscal_week").over(
        Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("fiscal_week")
    )
    store_window = Window.partitionBy("store_id").orderBy("fiscal_week")
    previous_week = F.lag("fiscal_week").over(store_window)
    retained_count = F.when(
        F.col("freshest.last_carried") == previous_week, F.col("freshest.count")
    ).otherwise(0)
    return (
        carried.select(*STORE_WEEK_KEYS, "product_id")
        .distinct()
        .withColumn("last_carried", last_carried)
        .groupBy(*STORE_WEEK_KEYS, "last_carried")
        .count()
        .groupBy(STORE_WEEK_KEYS)
        .agg(
            F.sum("count").alias("carried"),
            F.max(F.struct("last_carried", "count")).alias("freshest"),
        )
        .select(
            *STORE_WEEK_KEYS,
            previous_week.alias("previous_week"),
            "carried",
            (F.col("carried") - retained_count).alias("added"),
            (F.lag("carried", default=0).over(store_window) - retained_count).alias(
                "dropped"
            ),
        )
    )


def compute_aged_stock_share(weekly_stock: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each store's weekly sellable units by season status, and the share from past seasons."""
    stock = weekly_stock.filter(is_on_hand() & (F.col("units") > 0)).select(
        *STORE_WEEK_KEYS, product_id_from_sku().alias("product_id"), "units"
    )
    seasons = decode_seasons(products).select("product_id", "season", "season_year")
    units_by_status = {
        status: total(F.when(F.col("season_status") == status, F.col("units")))
        for status in STATUSES
    }
    return (
        with_season_status(
            lookup_for_sum(stock, seasons, "product_id", "units", "left")
        )
        .groupBy(STORE_WEEK_KEYS)
        .agg(
            *(
                units.alias(f"{status}_units")
                for status, units in units_by_status.items()
            ),
            (units_by_status["aged"] / F.sum("units")).alias("aged_share"),
        )
    )


def class_week_trips(
    pos_lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate chain-wide buyers, shopping trips, units, revenue and margin per class and fiscal week.

    Both distinct counts come from one pre-aggregation by member, so Spark does not expand each line per count.
    """
    since_year_start = F.col("fiscal_week") > settings.history.fiscal_year * 100
    is_member = F.col("member_id").isNotNull()
    lines = pos_lines.filter(is_retail_sale(settings.chain) & since_year_start).drop(
        "div_no"
    )
    return (
        look_up(
            lines,
            products.select("product_id", *CLASS_PATH),
            "product_id",
            salt=["ticket_id"],
        )
        .groupBy(*CLASS_PATH, "fiscal_week", "member_id")
        .agg(
            F.count_distinct("tran_date").alias("days"),
            *(
                F.sum(measure).alias(measure)
                for measure in ("units", "net_amt", "margin_amt")
            ),
        )
        .groupBy(*CLASS_PATH, "fiscal_week")
        .agg(
            F.count_if(is_member).alias("buyers"),
            total(F.when(is_member, F.col("days"))).alias("trips"),
            total("units").alias("units"),
            *(
                to_cents(total(amount_col)).alias(amount_col)
                for amount_col in ("net_amt", "margin_amt")
            ),
        )
    )
