"""Queries on each store's existing products and new product candidates."""

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.functions.keys import CLASS_KEY, STORE_PRODUCT_KEY
from shelfsmith.jobs import range_planning
from shelfsmith.operators import candidates, members, reports, sketches
from shelfsmith.plans.candidates import CandidatePlan
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import new_output_path


def _build_plan(spark: SparkSession, folder: str) -> CandidatePlan:
    return CandidatePlan(Warehouse(spark, folder))


def top_store_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top 15,000 members by units purchased."""
    return _build_plan(spark, folder).top_members


def nearest_similar_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest lookalike entries for each top member."""
    return _build_plan(spark, folder).nearest_members


def similar_member_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's lookalike pool: the members similar to its top members."""
    plan = _build_plan(spark, folder)
    return members.with_pool_details(plan.pool, plan.warehouse["stores"])


def pool_purchases_elsewhere(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the in-season products that each store's lookalike pool purchased at other stores."""
    plan = _build_plan(spark, folder)
    demand = members.with_pool_size(
        candidates.aggregate_pool_purchases(*plan.pool_and_bought), plan.pool
    )
    return demand.select(
        *STORE_PRODUCT_KEY,
        "pool_size",
        "buyers",
        "units",
        "source_store_count",
        "source_stores"
    )


def approx_pool_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct buyers of each product that a store's lookalike pool purchased at other stores."""
    return sketches.estimate_pool_buyers(_build_plan(spark, folder).elsewhere)


def store_member_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return member purchases of in-season products at each physical store."""
    return candidates.get_member_purchases(_build_plan(spark, folder).sales)


def products_to_introduce(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that a store's lookalike pool buys elsewhere but that have no member sales at that store."""
    plan = _build_plan(spark, folder)
    demand = members.with_pool_size(
        candidates.count_pool_buyers(plan.elsewhere), plan.pool
    )
    new_products = candidates.find_products_to_introduce(
        demand, candidates.get_member_purchases(plan.sales)
    )
    classified = candidates.with_class(new_products, plan.warehouse["products"])
    return classified.select(
        *STORE_PRODUCT_KEY, *CLASS_KEY, "pool_size", "buyers", "units"
    )


def product_week_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stock by status per store, product and week."""
    return _build_plan(spark, folder).week_stock


def product_receipt_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the year's received units per store and product, deduplicating re-sent receipts."""
    return _build_plan(spark, folder).receipts


def eligible_new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Filter new product candidates to those with no receipts and negligible past stock at the store."""
    plan = _build_plan(spark, folder)
    eligible = candidates.filter_eligible_products(
        products_to_introduce(spark, folder), plan.receipts, plan.positions
    )
    return eligible.select(*STORE_PRODUCT_KEY, "pool_size", "peak_on_hand")


def chain_product_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return each physical store's regular and promotional units per product and per division."""
    return candidates.with_division_units(
        candidates.get_product_units(_build_plan(spark, folder).stored_sales)
    )


def best_donor_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the donor for each of a store's new product candidates: the similar store that sells the most of it."""
    return _build_plan(spark, folder).donors


def new_product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the products remaining after each filter stage, to explain why a store has few candidates."""
    plan = _build_plan(spark, folder)
    stages = {
        "in_demand": plan.pool_demand,
        "unsold": plan.wanted,
        "untried": plan.eligible,
        "donated": plan.donors,
    }
    return reports.build_store_funnel(plan.warehouse["stores"], stages)


def existing_product_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize units, sell-through and price paid for each store's existing in-season products."""
    plan = _build_plan(spark, folder)
    return candidates.summarize_existing_products(plan.sales, plan.positions)


def export_store_product_data(spark: SparkSession, folder: str) -> DataFrame:
    """Save and export every store's existing and new products, then read the export back."""
    return range_planning.export_store_products(
        Warehouse(spark, folder), new_output_path(spark, "planning")
    )
