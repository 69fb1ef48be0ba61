"""Queries on store range selection, from individual steps to end-to-end scoring runs."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.concurrency import run_concurrently
from shelfsmith.functions.keys import STORE_PRODUCT_KEY
from shelfsmith.jobs import elasticities, follow_up, range_planning, scoring
from shelfsmith.operators import choice, reports, valuation
from shelfsmith.plans.candidates import CandidatePlan
from shelfsmith.plans.choice import ChoicePlan
from shelfsmith.plans.elasticity import ElasticityPlan
from shelfsmith.settings import DEFAULTS, SEASONS
from shelfsmith.sources.schemas import RANGE_DECISIONS_SCHEMA, column_names
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import materialize, new_output_path

_PRODUCT_KEYS = [*STORE_PRODUCT_KEY, "div_group"]
_SCORED_COLS = [*_PRODUCT_KEYS, "bu_no", "season", *valuation.OUTCOME_COLS]

FIRST_SCORING_DAY = date(2017, 12, 1)


def _build_plan(spark: SparkSession, folder: str) -> ChoicePlan:
    return ChoicePlan.from_warehouse(Warehouse(spark, folder))


def prepared_range_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per store and product, with donor demand scaled and below-median new products flagged."""
    prepared = CandidatePlan(Warehouse(spark, folder)).prepared
    return prepared.select(
        *_PRODUCT_KEYS,
        "kind",
        "donor_store_id",
        "units",
        "scaled_units",
        "median_units"
    )


def product_potential_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate potential profit per store and product, excluding below-median new products."""
    valuations = valuation.estimate_potential_profit(
        CandidatePlan(Warehouse(spark, folder)).prepared
    )
    return valuations.filter(F.col("kind") != valuation.BELOW_MEDIAN_KIND).select(
        *_PRODUCT_KEYS,
        "kind",
        "class_key",
        "price",
        "sell_through",
        "potential_units",
        "potential_profit"
    )


def range_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's range candidates: the profitable products in known classes."""
    warehouse = Warehouse(spark, folder)
    valuations = valuation.estimate_potential_profit(CandidatePlan(warehouse).prepared)
    return valuation.range_candidates(valuations, ElasticityPlan(warehouse).classes)


def greedy_range_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Select each store's range greedily, one product at a time."""
    return _build_plan(spark, folder).picks


def seed_only_range_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Select each store's range by scoring candidates against only the seed, its most profitable product."""
    plan = _build_plan(spark, folder)
    return choice.select_by_seed(plan.candidates, plan.factors)


def chosen_product_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the effect of later selections on the value of each selected product."""
    plan = _build_plan(spark, folder)
    return choice.score_selected_products(
        materialize(plan.picks, "picks"), plan.candidates, plan.factors
    )


def score_additions_to_current_range(spark: SparkSession, folder: str) -> DataFrame:
    """Score each new product as a single addition to its store's current range."""
    plan = _build_plan(spark, folder)
    return choice.score_additions(plan.candidates, plan.factors)


def optimize_store_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Run the file-based jobs for all stores and return keep/add/drop decisions with their expected outcomes."""
    warehouse = Warehouse(spark, folder)
    output_path = new_output_path(spark, "planning")

    def fit_elasticities() -> None:
        elasticities.export_elasticity_data(warehouse, output_path)
        elasticities.fit_elasticity_pairs(spark, output_path)

    run_concurrently(
        spark,
        fit_elasticities,
        partial(range_planning.export_store_products, warehouse, output_path),
    )
    return range_planning.optimize_store_ranges(spark, output_path)


def score_one_store(spark: SparkSession, folder: str) -> DataFrame:
    """Score the store with the lowest ID for divisions 41 and 43 of business unit 104."""
    warehouse = Warehouse(spark, folder)
    request = scoring.Request.parse("41_43", 104)
    store_id = warehouse.sql("SELECT min(store_id) FROM {stores}").first()[0]
    return scoring.score_store(
        warehouse, new_output_path(spark, "scoring"), store_id, request
    ).select(_SCORED_COLS)


def stores_to_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listed stores that are not excluded from the chain-wide run."""
    return scoring.get_stores_to_score(Warehouse(spark, folder))


def score_all_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all non-excluded stores for division 38 of business unit 103."""
    warehouse = Warehouse(spark, folder)
    request = scoring.Request.parse("38", 103)
    return scoring.score_stores(
        warehouse, new_output_path(spark, "scoring"), request
    ).select(_SCORED_COLS)


def score_other_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Score all stores for the spring/summer and basics seasons, and union the results."""
    warehouse = Warehouse(spark, folder)
    output_path = new_output_path(spark, "scoring")
    score = partial(
        scoring.score_chain,
        warehouse,
        output_path,
        totals=ElasticityPlan(warehouse).stored_totals,
    )
    season_settings = map(DEFAULTS.for_season, ("ss", "basic"))
    spring_summer, basics = run_concurrently(
        spark, *(partial(score, settings) for settings in season_settings)
    )
    return spring_summer.unionByName(basics).select(
        "season", *column_names(RANGE_DECISIONS_SCHEMA)
    )


def rescore_after_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Score on data loaded before December 2017, rescore on all data, and return the changes."""
    warehouse = Warehouse(spark, folder)
    output_path = new_output_path(spark, "scoring")
    scoring.score_chain(warehouse.loaded_between(None, FIRST_SCORING_DAY), output_path)
    return scoring.rescore_chain(warehouse, output_path)


def export_range_results(spark: SparkSession, folder: str) -> DataFrame:
    """Export every season's decisions with product, donor and valuation details, then read the exports back."""
    warehouse = Warehouse(spark, folder)
    output_path = new_output_path(spark, "results")
    export = partial(
        follow_up.export_results,
        warehouse,
        output_path,
        totals=ElasticityPlan(warehouse).stored_totals,
    )
    exports = run_concurrently(
        spark, *(partial(export, DEFAULTS.for_season(season)) for season in SEASONS)
    )
    return reduce(DataFrame.unionByName, exports)


def plan_range_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the inter-store transfers, orders and clearances needed to implement the range decisions."""
    decisions = _build_plan(spark, folder).decisions
    return follow_up.plan_transfers(
        Warehouse(spark, folder), new_output_path(spark, "transfers"), decisions
    )


def assess_delisting_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Report the members left without an alternative and the basket margin for each delisted product."""
    decisions = _build_plan(spark, folder).decisions
    return follow_up.assess_delisting(
        Warehouse(spark, folder), new_output_path(spark, "delisting"), decisions
    )


def backtest_range_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest keep/add/drop decisions made as of 1 December 2017 against subsequent sales."""
    return follow_up.backtest(Warehouse(spark, folder), FIRST_SCORING_DAY)


def range_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the product, revenue and margin changes between each current and proposed range."""
    return reports.summarize_range_changes(_build_plan(spark, folder).decisions)


def product_rollout_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by the number of stores that should add them, with the units to order."""
    return reports.rank_rollout_products(_build_plan(spark, folder).decisions)


def range_decision_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Build the buyers' report of all decisions, with each product's description, prices and donor store."""
    plan = _build_plan(spark, folder)
    return reports.build_decision_sheet(
        plan.decisions, plan.valued, Warehouse(spark, folder)["products"]
    )


def choice_method_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the agreement between seed-only and greedy selection per store and division group."""
    plan = _build_plan(spark, folder)
    return reports.compare_selection_methods(
        plan.picks, choice.select_by_seed(plan.candidates, plan.factors)
    )
