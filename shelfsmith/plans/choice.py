"""Pipeline that derives range decisions from candidate products and class factors."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from shelfsmith.concurrency import run_concurrently
from shelfsmith.operators import choice, elasticity, valuation
from shelfsmith.plans.candidates import CandidatePlan
from shelfsmith.plans.elasticity import ElasticityPlan, StoreTotals
from shelfsmith.plans.scope import WHOLE_CHAIN, Scope
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.files import read_or_create_table
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import materialize


@dataclass
class ChoicePlan:
    """Stages of range selection.

    The inputs are the materialized outputs of ``estimate_potential_profit`` and ``elasticity_pairs``.
    """

    valued: DataFrame
    pairs: DataFrame
    settings: Settings = DEFAULTS

    @classmethod
    def from_warehouse(
        cls,
        warehouse: Warehouse,
        settings: Settings = DEFAULTS,
        scope: Scope = WHOLE_CHAIN,
        checkpoint_dir: str | None = None,
        totals: StoreTotals | None = None,
    ) -> "ChoicePlan":
        """Build a plan by computing its two independent inputs concurrently from the source tables.

        If ``checkpoint_dir`` is set, the inputs are written there and any that is already complete is reused.
        Plans for different seasons can share ``totals``.
        """
        spark = warehouse.spark
        candidate_plan = CandidatePlan(warehouse, settings, scope)
        elasticity_plan = ElasticityPlan(warehouse, settings, scope, totals)

        def checkpoint(name: str, build: Callable[[], DataFrame]) -> DataFrame:
            return (
                read_or_create_table(spark, f"{checkpoint_dir}/{name}", build)
                if checkpoint_dir
                else materialize(build(), name)
            )

        valuations, pairs = run_concurrently(
            spark,
            lambda: checkpoint(
                "valued",
                lambda: valuation.estimate_potential_profit(candidate_plan.prepared),
            ),
            lambda: checkpoint("pairs", lambda: elasticity_plan.pairs),
        )
        return cls(valuations, pairs, settings)

    @cached_property
    def factors(self) -> DataFrame:
        return elasticity.compute_pair_factors(self.pairs)

    @cached_property
    def candidates(self) -> DataFrame:
        return valuation.range_candidates(self.valued, self.pairs)

    @cached_property
    def picks(self) -> DataFrame:
        return choice.select_range(self.candidates, self.factors, self.settings)

    @cached_property
    def decisions(self) -> DataFrame:
        return valuation.build_range_decisions(self.valued, self.picks)
