"""Pipeline that estimates cross-class elasticity factors from POS lines and the price feed."""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfsmith.concurrency import run_concurrently
from shelfsmith.functions.keys import class_key
from shelfsmith.operators import demand, elasticity, prices
from shelfsmith.plans.scope import WHOLE_CHAIN, Scope
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import materialize


class StoreTotals(NamedTuple):
    """Season-independent store aggregates, computed before pooling across similar stores."""

    demand: DataFrame
    min_prices: DataFrame


@dataclass
class ElasticityPlan:
    """Stages of the elasticity fit. See each stage's operator for details.

    ``totals`` can reuse the ``stored_totals`` of a plan that differs only in its season.
    """

    warehouse: Warehouse
    settings: Settings = DEFAULTS
    scope: Scope = WHOLE_CHAIN
    totals: StoreTotals | None = None

    @cached_property
    def stored_totals(self) -> StoreTotals:
        pos_lines = self.warehouse["pos_lines"]
        products = self.warehouse["products"]
        store_demand = demand.aggregate_store_demand(
            pos_lines, self.scope.of_divisions(products), self.settings
        )
        min_prices = prices.compute_sku_week_min_price(
            self.scope.of_divisions(self.prices), products, self.settings
        )
        tasks = partial(materialize, store_demand, "own_demand"), partial(
            materialize, min_prices, "min_prices"
        )
        return StoreTotals(*run_concurrently(self.warehouse.spark, *tasks))

    @cached_property
    def similar_stores(self) -> DataFrame:
        return self.scope.of_stores(
            self.warehouse.of_season("similar_stores", self.settings.season)
        )

    @cached_property
    def demand(self) -> DataFrame:
        if self.totals:
            return demand.aggregate_pooled_demand(
                self.totals.demand, self.similar_stores
            )
        pos_lines = self.scope.nearby(self.warehouse["pos_lines"], self.similar_stores)
        products = self.scope.of_divisions(self.warehouse["products"])
        return demand.class_week_demand(
            pos_lines, products, self.similar_stores, self.settings
        )

    @cached_property
    def classes(self) -> DataFrame:
        return self.demand.select("store_id", class_key().alias("class_key"))

    @cached_property
    def prices(self) -> DataFrame:
        return prices.get_valid_prices(self.warehouse["price_feed"])

    @cached_property
    def min_prices(self) -> DataFrame:
        if self.totals:
            return self.totals.min_prices
        in_scope_prices = self.scope.nearby(
            self.scope.of_divisions(self.prices), self.similar_stores
        )
        return prices.compute_sku_week_min_price(
            in_scope_prices, self.warehouse["products"], self.settings
        )

    @cached_property
    def intervals(self) -> DataFrame:
        return prices.build_class_price_intervals(self.min_prices, self.similar_stores)

    @cached_property
    def data(self) -> DataFrame:
        return demand.elasticity_data(self.demand, self.intervals, self.settings)

    @cached_property
    def stored_data(self) -> DataFrame:
        return materialize(self.data, "elasticity_data")

    @cached_property
    def screen(self) -> DataFrame:
        return elasticity.screen_classes(self.stored_data, self.settings)

    @cached_property
    def grid(self) -> DataFrame:
        return elasticity.impute_prices(self.stored_data, self.settings)

    @cached_property
    def fits(self) -> DataFrame:
        return elasticity.fit_best_windows(self.grid, self.settings)

    @cached_property
    def pairs(self) -> DataFrame:
        return elasticity.elasticity_pairs(self.screen, self.fits)
