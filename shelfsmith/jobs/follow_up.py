"""Downstream jobs that export range decisions for buyers and logistics, or backtest them."""

from datetime import date

from pyspark.sql import DataFrame

from shelfsmith.functions.keys import RUN_KEY
from shelfsmith.operators import follow_up
from shelfsmith.operators.delisting import compute_delisting_risk
from shelfsmith.plans.candidates import CandidatePlan
from shelfsmith.plans.choice import ChoicePlan
from shelfsmith.plans.elasticity import StoreTotals
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.csv_files import export_csv
from shelfsmith.sources.files import write_table
from shelfsmith.sources.schemas import RANGE_RESULTS_SCHEMA
from shelfsmith.sources.warehouse import Warehouse


def results_path(output_dir: str, settings: Settings) -> str:
    """Return the path of the season's result files under ``output_dir``."""
    return f"{output_dir}/results_{settings.season.name}_csv"


def write_results(
    warehouse: Warehouse, output_dir: str, decisions: DataFrame, settings: Settings
) -> DataFrame:
    """Overwrite the season's result files and read them back.

    ``decisions`` must include the ``with_evidence`` columns. Each run's rows are contiguous in one file.
    """
    results = follow_up.build_range_results(
        decisions, warehouse["products"], settings.season.name
    )
    partitioned_df = results.repartition(*RUN_KEY).sortWithinPartitions(
        *RUN_KEY, "product_id"
    )
    return export_csv(
        partitioned_df,
        results_path(output_dir, settings),
        RANGE_RESULTS_SCHEMA,
        rows_per_file=0,
    )


def export_results(
    warehouse: Warehouse,
    out: str,
    settings: Settings = DEFAULTS,
    totals: StoreTotals | None = None,
) -> DataFrame:
    """Compute the season's range decisions for all stores and call ``write_results``. No other output changes."""
    plan = ChoicePlan.from_warehouse(warehouse, settings, totals=totals)
    return write_results(
        warehouse, out, follow_up.with_evidence(plan.decisions, plan.valued), settings
    )


def plan_transfers(
    warehouse: Warehouse, out: str, decisions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the season's table of transfers, orders and clearances that implement ``decisions``."""
    plan = follow_up.build_transfer_plan(
        decisions, CandidatePlan(warehouse, settings).positions
    )
    return write_table(plan, f"{out}/transfers_{settings.season.name}", replace=True)


def assess_delisting(
    warehouse: Warehouse, out: str, decisions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the season's table of members and margin at risk from planned delistings."""
    risks = compute_delisting_risk(
        decisions, warehouse["pos_lines"], warehouse["products"], settings
    )
    return write_table(
        risks, f"{out}/delisting_risk_{settings.season.name}", replace=True
    )


def backtest(
    warehouse: Warehouse, cutoff_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate decisions based on rows loaded before ``cutoff_date`` against sales since. Writes no output."""
    plan = ChoicePlan.from_warehouse(
        warehouse.loaded_between(warehouse.loaded_from, cutoff_date), settings
    )
    holdout_sales = follow_up.aggregate_sales_since(
        warehouse["pos_lines"], cutoff_date, settings
    )
    return follow_up.decision_outcomes(plan.decisions, plan.valued, holdout_sales)
