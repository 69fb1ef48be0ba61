"""Jobs that export each store's candidate products and optimize its range. Each season has its own files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.concurrency import run_concurrently
from shelfsmith.functions.keys import RUN_KEY, division_group
from shelfsmith.jobs.elasticities import filter_to_fitted_scope, read_elasticity_pairs
from shelfsmith.operators import valuation
from shelfsmith.operators.candidates import PRODUCT_TEXT_COLS
from shelfsmith.operators.follow_up import with_evidence
from shelfsmith.plans.candidates import CandidatePlan
from shelfsmith.plans.choice import ChoicePlan
from shelfsmith.plans.scope import Scope
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources import files
from shelfsmith.sources.csv_files import export_csv, read_csv
from shelfsmith.sources.folded_log import UpsertTable
from shelfsmith.sources.schemas import (
    RANGE_DECISIONS_SCHEMA,
    STORE_PRODUCTS_SCHEMA,
    STORED_DECISIONS_SCHEMA,
    column_names,
)
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import materialize


class SeasonTable:
    """A season's decisions, keyed by run. Each is written in the same commit as its supporting metrics.

    This allows result files to be exported for any stored run, regardless of which job produced it or when.
    """

    def __init__(self, spark: SparkSession, path: str, season: str) -> None:
        self._table = UpsertTable(spark, path, STORED_DECISIONS_SCHEMA, RUN_KEY)
        self._season = season

    def record(
        self,
        decisions: DataFrame,
        valuations: DataFrame,
        runs: DataFrame | None = None,
        bu_no: int | None = None,
    ) -> None:
        """Overwrite the given ``runs``, or the whole table. ``bu_no`` is the requested business unit."""
        df = with_evidence(decisions, valuations).withColumn(
            "requested_bu_no", F.lit(bu_no)
        )
        if runs is None:
            self._table.replace_all(df)
        else:
            self._table.replace_where(df, runs)

    def read(self) -> DataFrame:
        """Read all decisions with their ``bu_no`` and ``season``. An unwritten table reads as empty."""
        return self._labelled(self._table.read())

    def read_existing(self) -> DataFrame:
        """Like ``read``, but require that an upstream job has written the table."""
        return self._labelled(self._table.read_existing())

    def with_evidence(self, runs: DataFrame | None = None) -> DataFrame:
        """Read decisions with their supporting metrics for the given ``runs``, or for all runs."""
        return (
            self._table.read()
            if runs is None
            else self._table.read().join(runs, RUN_KEY, "left_semi")
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        label_cols = F.col("requested_bu_no").alias("bu_no"), F.lit(self._season).alias(
            "season"
        )
        return df.select(*column_names(RANGE_DECISIONS_SCHEMA), *label_cols)


def export_store_products(
    warehouse: Warehouse,
    out: str,
    settings: Settings = DEFAULTS,
    stores: int | DataFrame | None = None,
    replace: bool = False,
    divisions: tuple[int, ...] | None = None,
) -> DataFrame:
    """Create the store product table, export it as CSV and read the export back.

    Raises ``FileExistsError`` before doing any work if the table exists and ``replace`` is not set.
    """
    path = _products_path(out, settings)
    if not replace and files.exists(warehouse.spark, path):
        raise FileExistsError(f"{path} already exists")
    products = CandidatePlan(
        warehouse, settings, Scope(stores, divisions)
    ).store_products
    table = files.write_table(products, path, replace)
    return export_csv(table, f"{path}_csv", STORE_PRODUCTS_SCHEMA)


def decide_ranges(
    spark: SparkSession, out: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute range decisions for the exported store products in the fitted scope and write them as CSV.

    Returns the decisions read back from CSV, the ``estimate_potential_profit`` output they are based on, and
    the processed runs.
    """
    source_path = f"{_products_path(out, settings)}_csv"
    if not files.exists(spark, source_path):
        raise FileNotFoundError(
            f"the store products of the season {settings.season.name} are not in {out}"
        )
    in_scope_df = filter_to_fitted_scope(
        read_csv(spark, source_path, STORE_PRODUCTS_SCHEMA), out, settings
    ).drop(*PRODUCT_TEXT_COLS)

    def compute_valuations() -> tuple[DataFrame, DataFrame]:
        materialized_df = materialize(in_scope_df, "store_products")
        prepared_df = valuation.prepare_products(materialized_df, settings)
        return materialized_df, materialize(
            valuation.estimate_potential_profit(prepared_df), "valued"
        )

    (products, valuations), pairs = run_concurrently(
        spark,
        compute_valuations,
        lambda: materialize(read_elasticity_pairs(spark, out, settings), "pairs"),
    )
    decisions = ChoicePlan(valuations, pairs, settings).decisions
    runs = products.select(
        "store_id", division_group(settings.chain.joint_divisions).alias("div_group")
    )
    path = f"{out}/decisions_{settings.season.name}_csv"
    return (
        export_csv(decisions, path, RANGE_DECISIONS_SCHEMA),
        valuations,
        runs.distinct(),
    )


def optimize_store_ranges(
    spark: SparkSession, out: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Call ``decide_ranges`` and upsert its runs into the season's table, leaving other runs unchanged."""
    decisions, valuations, runs = decide_ranges(spark, out, settings)
    table = season_table(spark, out, settings)
    validate_division_groups(table.read(), runs)
    table.record(decisions, valuations, runs)
    return decisions


def season_table(
    spark: SparkSession, out: str, settings: Settings = DEFAULTS
) -> SeasonTable:
    """Return the season's cumulative decision table under ``out``."""
    return SeasonTable(
        spark, f"{out}/decisions_{settings.season.name}", settings.season.name
    )


def validate_division_groups(decisions: DataFrame, runs: DataFrame) -> None:
    """Raise ``ValueError`` if a run's division group overlaps a different group in its store's ``decisions``.

    Neither would overwrite the other, so the table would hold two decisions for the same product.
    """
    stored_groups = decisions.select(
        "store_id", F.col("div_group").alias("stored")
    ).distinct()
    overlaps = F.arrays_overlap(F.split("div_group", "_"), F.split("stored", "_"))
    if (
        conflict := runs.join(stored_groups, "store_id")
        .filter(overlaps & (F.col("div_group") != F.col("stored")))
        .first()
    ):
        raise ValueError(
            f"the divisions {conflict.div_group} overlap the stored group {conflict.stored} of store "
            f"{conflict.store_id}; to regroup, score the whole chain or use another output folder"
        )


def _products_path(out: str, settings: Settings) -> str:
    return f"{out}/store_products_{settings.season.name}"
