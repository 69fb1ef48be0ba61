"""Pipeline that generates candidate products for each store from look-alike members and similar stores."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from shelfsmith.concurrency import run_concurrently
from shelfsmith.functions.keys import STORE_PRODUCT_KEY
from shelfsmith.operators import candidates, members, valuation
from shelfsmith.plans.scope import WHOLE_CHAIN, Scope
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import materialize


@dataclass
class CandidatePlan:
    """Stages of candidate product generation. See each stage's operator for details."""

    warehouse: Warehouse
    settings: Settings = DEFAULTS
    scope: Scope = WHOLE_CHAIN

    @cached_property
    def similar_stores(self) -> DataFrame:
        return self.scope.of_stores(
            self.warehouse.of_season("similar_stores", self.settings.season)
        )

    @cached_property
    def top_members(self) -> DataFrame:
        store_members = self.warehouse.of_season("store_members", self.settings.season)
        return members.top_members(store_members, self.settings)

    @cached_property
    def nearest_members(self) -> DataFrame:
        lookalikes = self.scope.of_stores(
            self.warehouse.of_season("similar_members", self.settings.season)
        )
        return members.nearest_members(lookalikes, self.top_members, self.settings)

    @cached_property
    def pool(self) -> DataFrame:
        return materialize(members.build_member_pool(self.nearest_members), "pool")

    @cached_property
    def bought(self) -> DataFrame:
        pos_lines = self.warehouse["pos_lines"]
        products = self.warehouse["products"]
        if self.scope.is_one_store:
            pool_members = self.pool.select("similar_member_id").toDF("member_id")
            pos_lines = pos_lines.join(pool_members, "member_id", "left_semi")
        return materialize(
            candidates.aggregate_season_purchases(pos_lines, products, self.settings),
            "season_purchases",
        )

    @cached_property
    def pool_and_bought(self) -> list[DataFrame]:
        if self.scope.is_one_store:
            return [self.pool, self.bought]
        return run_concurrently(
            self.warehouse.spark, lambda: self.pool, lambda: self.bought
        )

    @cached_property
    def elsewhere(self) -> DataFrame:
        return candidates.get_other_store_purchases(*self.pool_and_bought)

    @cached_property
    def pool_demand(self) -> DataFrame:
        return materialize(candidates.pool_demand(self.elsewhere), "pool_demand")

    @cached_property
    def sales(self) -> DataFrame:
        pos_lines = self.scope.nearby(self.warehouse["pos_lines"], self.similar_stores)
        return candidates.aggregate_store_sales(
            pos_lines, self.warehouse["products"], self.settings
        )

    @cached_property
    def stored_sales(self) -> DataFrame:
        return materialize(self.sales, "store_sales")

    @cached_property
    def week_stock(self) -> DataFrame:
        return candidates.aggregate_product_week_stock(
            self.scope.of_stores(self.warehouse["weekly_stock"]), self.settings
        )

    @cached_property
    def positions(self) -> DataFrame:
        return candidates.compute_stock_positions(self.week_stock)

    @cached_property
    def stored_positions(self) -> DataFrame:
        return materialize(self.positions, "stock_positions")

    @cached_property
    def receipts(self) -> DataFrame:
        return candidates.sum_received_units(
            self.scope.of_stores(self.warehouse["daily_receipts"]), self.settings
        )

    @cached_property
    def wanted(self) -> DataFrame:
        demand, sales = run_concurrently(
            self.warehouse.spark, lambda: self.pool_demand, lambda: self.stored_sales
        )
        return candidates.find_products_to_introduce(
            demand, candidates.get_member_purchases(sales)
        )

    @cached_property
    def eligible(self) -> DataFrame:
        new_products, positions = run_concurrently(
            self.warehouse.spark, lambda: self.wanted, lambda: self.stored_positions
        )
        return candidates.filter_eligible_products(
            new_products, self.receipts, positions, self.settings
        )

    @cached_property
    def offers(self) -> DataFrame:
        spark = self.warehouse.spark
        sales, positions = run_concurrently(
            spark, lambda: self.stored_sales, lambda: self.stored_positions
        )
        season_units = candidates.get_product_units(sales.filter("in_season"))
        donor_candidates = candidates.get_donor_candidates(
            self.similar_stores, season_units
        )
        new_products = candidates.find_products_to_introduce(
            donor_candidates, candidates.get_member_purchases(sales)
        )
        eligible_products = candidates.filter_eligible_products(
            new_products, self.receipts, positions, self.settings
        )
        return materialize(eligible_products, "offers")

    @cached_property
    def donors(self) -> DataFrame:
        # Pool demand is the most expensive filter, so apply it last, to products that pass all the others.
        donor_candidates, pool_inputs = run_concurrently(
            self.warehouse.spark, lambda: self.offers, lambda: self.pool_and_bought
        )
        other_store_purchases = candidates.get_other_store_purchases(
            *pool_inputs, asked=donor_candidates.select(STORE_PRODUCT_KEY).distinct()
        )
        with_demand = donor_candidates.join(
            candidates.pool_demand(other_store_purchases),
            STORE_PRODUCT_KEY,
            "left_semi",
        )
        units = candidates.get_product_units(self.stored_sales)
        return candidates.select_best_donors(materialize(with_demand, "wanted"), units)

    @cached_property
    def store_products(self) -> DataFrame:
        # Filter by division last, because a store's closest donor is determined from all of its candidates.
        donors = self.donors
        products = self.scope.of_divisions(self.warehouse["products"])
        existing_products = candidates.summarize_existing_products(
            self.scope.of_stores(self.stored_sales), self.stored_positions
        )
        return candidates.store_products(donors, existing_products, products)

    @cached_property
    def prepared(self) -> DataFrame:
        product_metrics = self.store_products.drop(*candidates.PRODUCT_TEXT_COLS)
        return valuation.prepare_products(
            materialize(product_metrics, "store_products"), self.settings
        )
