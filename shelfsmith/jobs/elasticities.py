"""Elasticity export, pivot and fit jobs. They share an output directory; the last two depend on the export.

Demand is pooled across similar stores, so a season with its own look-alike tables gets separate files.
"""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.concurrency import run_concurrently
from shelfsmith.functions.keys import (
    division_group,
    format_group_name,
    get_division_group_name,
    in_divisions,
    parse_divisions,
)
from shelfsmith.jobs.validation import quarantine_prices
from shelfsmith.operators import elasticity
from shelfsmith.plans.elasticity import ElasticityPlan
from shelfsmith.plans.scope import Scope
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources import files
from shelfsmith.sources.csv_files import export_csv, read_csv
from shelfsmith.sources.folded_log import UpsertTable
from shelfsmith.sources.schemas import ELASTICITY_DATA_SCHEMA, ELASTICITY_PAIRS_SCHEMA
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.wide_csv import read_wide_tables, write_wide_tables

# Represents a missing elasticity in the pair files.
NULL_MARKER = "null"
# Scope metadata distinguishes a run with no pairs for lack of data from one that was never fitted.
_FITTED_SCOPE = "pairs_csv/_scope.json"
_FITTED_STORES = "pairs_stores"


def elasticity_table(
    spark: SparkSession, out: str, settings: Settings = DEFAULTS
) -> UpsertTable:
    """Return the elasticity data table."""
    return UpsertTable(
        spark,
        f"{_elasticity_path_prefix(out, settings)}_data",
        ELASTICITY_DATA_SCHEMA,
        ["store_id"],
    )


def export_elasticity_data(
    warehouse: Warehouse,
    out: str,
    settings: Settings = DEFAULTS,
    stores: int | DataFrame | None = None,
) -> DataFrame:
    """Overwrite the elasticity data for some or all stores and export the table as CSV.

    Returns the data read back from the export. Running for all stores also quarantines malformed feed rows.
    """
    spark, scope = warehouse.spark, Scope(stores)
    table = elasticity_table(spark, out, settings)
    df = ElasticityPlan(warehouse, settings, scope).data
    if stores is None:
        run_concurrently(
            spark,
            lambda: table.replace_all(df),
            lambda: quarantine_prices(warehouse, out),
        )
    else:
        table.replace_where(df, scope.store_ids(spark))
    return export_csv(
        table.read(),
        f"{_elasticity_path_prefix(out, settings)}_data_csv",
        ELASTICITY_DATA_SCHEMA,
    )


def widen_elasticity_data(
    spark: SparkSession,
    out: str,
    divisions: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pivot the export into one wide CSV table per run and return the written tables in long format.

    ``divisions``, e.g. ``41_43``, selects those divisions as one group.
    """
    prefix = _elasticity_path_prefix(out, settings)
    df = _select_division_group(
        read_csv(spark, f"{prefix}_data_csv", ELASTICITY_DATA_SCHEMA), divisions
    )
    write_wide_tables(elasticity.build_price_matrix(df), f"{prefix}_wide_csv")
    return read_wide_tables(spark, f"{prefix}_wide_csv")


def fit_elasticity_pairs(
    spark: SparkSession,
    out: str,
    settings: Settings = DEFAULTS,
    divisions: str | None = None,
) -> DataFrame:
    """Fit elasticities on the stored data, overwrite the pair files and read them back.

    Also records which stores and divisions were fitted, for use by ``filter_to_fitted_scope``.
    """
    groups = (
        settings.chain.joint_divisions
        if divisions is None
        else [parse_divisions(divisions)]
    )
    table = elasticity_table(spark, out, settings)
    prefix = _elasticity_path_prefix(out, settings)
    df = (
        table.read_existing()
        .filter(in_divisions(divisions))
        .withColumn("div_group", division_group(groups))
    )
    fits = elasticity.fit_best_windows(elasticity.impute_prices(df, settings), settings)
    pairs = elasticity.elasticity_pairs(elasticity.screen_classes(df, settings), fits)
    exported_pairs = export_csv(
        pairs, f"{prefix}_pairs_csv", ELASTICITY_PAIRS_SCHEMA, NULL_MARKER
    )
    if (stores := table.covered_keys()) is not None:
        files.write_table(stores, f"{prefix}_{_FITTED_STORES}", replace=True)
    scope = {
        "all_stores": stores is None,
        "divisions": divisions,
        "joint_divisions": groups,
    }
    files.write_json(spark, f"{prefix}_{_FITTED_SCOPE}", scope)
    return exported_pairs


def filter_to_fitted_scope(df: DataFrame, out: str, settings: Settings) -> DataFrame:
    """Filter to rows whose ``store_id`` and ``div_no`` were included in the elasticity fit.

    A run outside that scope would appear to have no known classes and lose its entire range. Raises
    ``ValueError`` if the fit used different division groups from ``settings``.
    """
    spark = df.sparkSession
    prefix = _elasticity_path_prefix(out, settings)
    if not files.exists(spark, f"{prefix}_{_FITTED_SCOPE}"):
        raise FileNotFoundError(
            f"no elasticities for the season {settings.season.name} are in {out}"
        )
    scope = files.read_json(spark, f"{prefix}_{_FITTED_SCOPE}")
    fitted_groups = scope["joint_divisions"]
    current_groups = settings.chain.joint_divisions
    for division in chain(
        *fitted_groups, *([] if scope["divisions"] else current_groups)
    ):
        if (fitted_name := get_division_group_name(division, fitted_groups)) != (
            current_name := get_division_group_name(division, current_groups)
        ):
            raise ValueError(
                f"division {division} was fitted in the group {fitted_name}, but now belongs to {current_name}"
            )
    df = df.filter(in_divisions(scope["divisions"]))
    stores = (
        None
        if scope["all_stores"]
        else spark.read.parquet(f"{prefix}_{_FITTED_STORES}")
    )
    return Scope(stores).of_stores(df)


def read_elasticity_pairs(
    spark: SparkSession, out: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the pair files written by ``fit_elasticity_pairs``."""
    return read_csv(
        spark,
        f"{_elasticity_path_prefix(out, settings)}_pairs_csv",
        ELASTICITY_PAIRS_SCHEMA,
        NULL_MARKER,
    )


def _elasticity_path_prefix(out: str, settings: Settings) -> str:
    label = settings.season.look_alikes
    return f"{out}/elasticity_{label}" if label else f"{out}/elasticity"


def _select_division_group(df: DataFrame, divisions: str | None) -> DataFrame:
    if divisions is None:
        return df
    group_name = format_group_name(parse_divisions(divisions))
    return df.filter(in_divisions(divisions)).withColumn("div_group", F.lit(group_name))
