"""Pipeline that builds range history from stock, receipts and POS lines, and tags purchases with available ranges."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from shelfsmith.operators import purchases, ranges, weekly_fact
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import materialize


@dataclass
class HistoryPlan:
    """Stages of the range history pipeline. See each stage's operator for details."""

    warehouse: Warehouse
    settings: Settings = DEFAULTS

    @cached_property
    def skus(self) -> DataFrame:
        return weekly_fact.get_in_scope_skus(
            self.warehouse["products"], self.warehouse["sku_hier"], self.settings
        )

    @cached_property
    def dated_receipts(self) -> DataFrame:
        receipts = self.warehouse["daily_receipts"]
        calendar = self.warehouse["fiscal_calendar"]
        return weekly_fact.dated_receipts(receipts, calendar, self.settings)

    @cached_property
    def stock_counts(self) -> DataFrame:
        return weekly_fact.stock_counts(self.warehouse["weekly_stock"], self.settings)

    @cached_property
    def sold(self) -> DataFrame:
        return weekly_fact.aggregate_weekly_units_sold(
            self.warehouse["pos_lines"], self.settings
        )

    @cached_property
    def receipts(self) -> DataFrame:
        return weekly_fact.weekly_receipts(self.dated_receipts, self.skus)

    @cached_property
    def stock(self) -> DataFrame:
        return weekly_fact.aggregate_weekly_stock_by_status(
            self.stock_counts, self.skus
        )

    @cached_property
    def fact(self) -> DataFrame:
        master_tables = self.warehouse["products"], self.warehouse["product_attrs"]
        return weekly_fact.weekly_sku_fact(
            self.stock, self.sold, self.receipts, *master_tables
        )

    @cached_property
    def carried(self) -> DataFrame:
        return ranges.get_carried_products(
            self.fact, self.warehouse["products"], self.settings
        )

    @cached_property
    def ranges(self) -> DataFrame:
        return materialize(ranges.store_ranges(self.carried), "ranges")

    @cached_property
    def dictionary(self) -> DataFrame:
        return ranges.range_dictionary(self.ranges)

    @cached_property
    def tags(self) -> DataFrame:
        return ranges.range_tags(self.ranges, self.dictionary)

    @cached_property
    def divisions(self) -> DataFrame:
        return weekly_fact.get_stocked_divisions(self.stock_counts, self.skus)

    @cached_property
    def purchases(self) -> DataFrame:
        pos_lines = self.warehouse["pos_lines"]
        products = self.warehouse["products"]
        return purchases.aggregate_member_week_purchases(
            pos_lines, products, self.divisions, self.settings
        )

    @cached_property
    def tagged(self) -> DataFrame:
        return purchases.tag_purchases(
            self.purchases, self.warehouse["product_attrs"], self.tags
        )


class OfferPlan(HistoryPlan):
    """A ``HistoryPlan`` for product availability analyses that materializes the stages they read repeatedly."""

    @cached_property
    def carried(self) -> DataFrame:
        return materialize(super().carried, "carried")

    @cached_property
    def tags(self) -> DataFrame:
        return materialize(super().tags, "tags")

    @cached_property
    def options(self) -> DataFrame:
        return materialize(ranges.get_range_options(self.carried, self.tags), "options")
