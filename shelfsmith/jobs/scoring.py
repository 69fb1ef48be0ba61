"""Entry points for the end-to-end scoring pipeline, from source tables to the season's decision table."""

import hashlib
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.concurrency import run_concurrently
from shelfsmith.functions.keys import format_group_name, parse_divisions
from shelfsmith.jobs import elasticities
from shelfsmith.jobs.follow_up import write_results
from shelfsmith.jobs.progress import FINISHED, STARTED, ProgressLog
from shelfsmith.jobs.range_planning import (
    decide_ranges,
    export_store_products,
    validate_division_groups,
    season_table,
)
from shelfsmith.operators.reports import diff_decisions
from shelfsmith.plans.choice import ChoicePlan
from shelfsmith.plans.elasticity import StoreTotals
from shelfsmith.plans.scope import Scope
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import materialize

# Stores excluded from the chain-wide run.
EXCLUDED_STORES = (
    1004,
    1114,
    1333,
    1364,
    1404,
    1414,
    1504,
    1584,
    1624,
    1674,
    1733,
    1894,
    1924,
    1944,
    1984,
    2173,
    2453,
    2584,
    2593,
    2683,
    2744,
    2933,
)


@dataclass(frozen=True)
class Request:
    """A scoring request: the divisions to model as one group and the business unit that labels the output."""

    divisions: tuple[int, ...]
    bu_no: int

    @classmethod
    def parse(cls, divisions: str, bu_no: int | str) -> "Request":
        """Parse arguments such as ``"41_43", 104``, raising ``ValueError`` if they are malformed."""
        return cls(
            parse_divisions(divisions), _parse_int("business unit", bu_no, digits=9)
        )

    @property
    def div_group(self) -> str:
        """The name of the division group."""
        return format_group_name(self.divisions)

    def applied_to(self, settings: Settings) -> Settings:
        """Return a copy of ``settings`` with these divisions as the only joint group."""
        return replace(
            settings, chain=replace(settings.chain, joint_divisions=(self.divisions,))
        )

    def runs(self, stores_df: DataFrame) -> DataFrame:
        """Return the run key (``store_id``, ``div_group``) for each store in ``stores_df``."""
        return stores_df.select("store_id", F.lit(self.div_group).alias("div_group"))

    def log(self, spark: SparkSession, out: str, settings: Settings) -> ProgressLog:
        """Return this request's progress log under ``out``."""
        return ProgressLog(
            spark, f"{out}/progress", self.div_group, self.bu_no, settings.season.name
        )


def parse_store(store: int | str) -> int:
    """Parse a store id, raising ``ValueError`` if it is malformed."""
    return _parse_int("store", store, digits=18)


def score_store(
    warehouse: Warehouse,
    out: str,
    store: int | str,
    request: Request,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score one store and return its rows from the season table.

    Result and intermediate files are written to ``<out>/<store>_<unit>_<divisions>_<season>``.
    """
    spark = warehouse.spark
    store_id = parse_store(store)
    settings, scope = request.applied_to(settings), Scope(store_id)
    run_dir = (
        f"{out}/{store_id}_{request.bu_no}_{request.div_group}_{settings.season.name}"
    )
    stores_df = scope.store_ids(spark)
    progress_log = request.log(spark, out, settings)
    table = season_table(spark, out, settings)
    validate_division_groups(scope.of_stores(table.read()), request.runs(stores_df))

    def fit_elasticities() -> None:
        elasticities.export_elasticity_data(warehouse, run_dir, settings, store_id)
        elasticities.widen_elasticity_data(spark, run_dir, request.div_group, settings)
        elasticities.fit_elasticity_pairs(spark, run_dir, settings, request.div_group)

    def export_products() -> None:
        export_store_products(
            warehouse,
            run_dir,
            settings,
            store_id,
            replace=True,
            divisions=request.divisions,
        )

    progress_log.record(STARTED, stores_df)
    run_concurrently(spark, fit_elasticities, export_products)
    decisions_df, valued_df, _ = decide_ranges(spark, run_dir, settings)
    table.record(decisions_df, valued_df, request.runs(stores_df), request.bu_no)
    write_results(
        warehouse, run_dir, table.with_evidence(request.runs(stores_df)), settings
    )
    progress_log.record(FINISHED, stores_df)
    return scope.of_stores(table.read()).filter(F.col("div_group") == request.div_group)


def get_stores_to_score(
    warehouse: Warehouse, excluded: Sequence[int] = EXCLUDED_STORES
) -> DataFrame:
    """Return the ids of all stores that are not in ``excluded``."""
    return (
        warehouse["stores"]
        .filter(~F.col("store_id").isin(list(excluded)))
        .select("store_id")
    )


def score_stores(
    warehouse: Warehouse,
    out: str,
    request: Request,
    settings: Settings = DEFAULTS,
    excluded: Sequence[int] = EXCLUDED_STORES,
    stores_per_wave: int = 2_000,
) -> DataFrame:
    """Score the stores not yet marked as finished in the progress log and return the season table.

    The source tables are read once for all pending stores, and the resulting evidence is persisted in
    ``run_folder``. Decisions are then written and logged in waves (batches of stores). A restarted run
    reuses fully written evidence and skips finished waves. The result files are exported from the table
    last, so they also include requested stores that were scored by earlier runs.
    """
    spark, settings = warehouse.spark, request.applied_to(settings)
    progress_log = request.log(spark, out, settings)
    table = season_table(spark, out, settings)
    stores_df = get_stores_to_score(warehouse, excluded)
    run_dir, pending_df = run_concurrently(
        spark,
        lambda: run_folder(out, request, settings, stores_df),
        lambda: materialize(progress_log.unfinished(stores_df), "pending"),
    )
    if num_waves := math.ceil(pending_df.count() / stores_per_wave):
        validate_division_groups(table.read(), request.runs(pending_df))
        full_plan, _ = run_concurrently(
            spark,
            lambda: ChoicePlan.from_warehouse(
                warehouse, settings, Scope(pending_df, request.divisions), run_dir
            ),
            lambda: progress_log.record(STARTED, pending_df),
        )
        for wave in range(num_waves):
            in_wave = F.pmod(F.xxhash64("store_id"), F.lit(num_waves)) == wave
            wave_stores_df = pending_df.filter(in_wave)
            # After a restart, the persisted evidence also includes stores that have since finished.
            valued_df = Scope(wave_stores_df).of_stores(
                full_plan.valued.filter(in_wave)
            )
            wave_plan = ChoicePlan(valued_df, full_plan.pairs.filter(in_wave), settings)
            table.record(
                wave_plan.decisions,
                valued_df,
                request.runs(wave_stores_df),
                request.bu_no,
            )
            progress_log.record(FINISHED, wave_stores_df)
    write_results(
        warehouse, run_dir, table.with_evidence(request.runs(stores_df)), settings
    )
    return table.read()


def run_folder(
    out: str, request: Request, settings: Settings, stores_df: DataFrame
) -> str:
    """Return the output directory of a multi-store run, keyed by a hash of its stores and settings."""
    stores_fingerprint = stores_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("store_id"))
    ).first()
    digest = hashlib.sha256(repr((settings, *stores_fingerprint)).encode()).hexdigest()[
        :16
    ]
    return f"{out}/stores_{request.bu_no}_{request.div_group}_{settings.season.name}/{digest}"


def score_chain(
    warehouse: Warehouse,
    out: str,
    settings: Settings = DEFAULTS,
    totals: StoreTotals | None = None,
) -> DataFrame:
    """Score every store and division group from scratch, overwriting the season table and result files."""
    table = season_table(warehouse.spark, out, settings)
    plan = ChoicePlan.from_warehouse(warehouse, settings, totals=totals)
    table.record(plan.decisions, plan.valued)
    write_results(warehouse, out, table.with_evidence(), settings)
    return table.read()


def rescore_chain(
    warehouse: Warehouse, out: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run ``score_chain`` and return the products whose stored kind or rank changed."""
    previous_df = season_table(warehouse.spark, out, settings).read()
    return diff_decisions(previous_df, score_chain(warehouse, out, settings))


def _parse_int(name: str, value: int | str, digits: int) -> int:
    if not re.fullmatch(f"[0-9]{{1,{digits}}}", str(value)):
        raise ValueError(
            f"{name} must be a whole number of at most {digits} digits, not {value!r}"
        )
    return int(value)
