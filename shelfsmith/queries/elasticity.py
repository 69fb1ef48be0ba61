"""Queries on demand, prices and price elasticities."""

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.jobs import elasticities
from shelfsmith.operators import elasticity
from shelfsmith.plans.elasticity import ElasticityPlan
from shelfsmith.sources.warehouse import Warehouse
from shelfsmith.sources.workspace import new_output_path

FIRST_HOLDOUT_WEEK = 201800


def _build_plan(spark: SparkSession, folder: str) -> ElasticityPlan:
    return ElasticityPlan(Warehouse(spark, folder))


def class_week_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly units per store and class, pooled across the store's similar stores."""
    return _build_plan(spark, folder).demand


def sku_week_min_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum price taking effect in each week, per store and SKU."""
    return _build_plan(spark, folder).min_prices


def class_price_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean class prices across each store's similar stores, with the weeks in which they are effective."""
    return _build_plan(spark, folder).intervals


def export_elasticity_data(spark: SparkSession, folder: str) -> DataFrame:
    """Save and export weekly class demand joined to the effective price, then read the export back."""
    return elasticities.export_elasticity_data(
        Warehouse(spark, folder), new_output_path(spark, "elasticity")
    )


def widen_elasticity_data(spark: SparkSession, folder: str) -> DataFrame:
    """Write a wide file of all class prices per store and division group, and return the data in long format."""
    output_path = new_output_path(spark, "elasticity")
    elasticities.export_elasticity_data(Warehouse(spark, folder), output_path)
    return elasticities.widen_elasticity_data(spark, output_path)


def fit_elasticity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and export own-price and cross-price elasticities per store and division group."""
    output_path = new_output_path(spark, "elasticity")
    elasticities.export_elasticity_data(Warehouse(spark, folder), output_path)
    return elasticities.fit_elasticity_pairs(spark, output_path)


def class_price_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Check which classes in each store have enough weeks of price data to fit a model."""
    return elasticity.screen_classes(_build_plan(spark, folder).data)


def imputed_class_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's week-by-class price grid, imputing missing prices with the class mean."""
    return elasticity.impute_prices(_build_plan(spark, folder).data)


def own_elasticity_best_window(spark: SparkSession, folder: str) -> DataFrame:
    """Find each class's week window with the strongest own-price elasticity, controlling for other class prices."""
    return elasticity.fit_best_windows(imputed_class_prices(spark, folder)).drop(
        "windows", "coefficients"
    )


def own_price_only_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Find each class's week window with the strongest own-price elasticity, ignoring other class prices."""
    return elasticity.fit_best_own_price_windows(
        imputed_class_prices(spark, folder)
    ).drop("div_group")


def class_pair_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the factors by which one class's presence in a range raises or lowers another's value."""
    return elasticity.compute_pair_factors(_build_plan(spark, folder).pairs)


def class_elasticity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each class's own-price elasticity across stores to identify small-sample or unstable estimates."""
    plan = _build_plan(spark, folder)
    return elasticity.summarize_class_elasticity(plan.screen, plan.fits)


def elasticity_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a price model fitted on 2017 against a constant-mean baseline on the later holdout weeks."""
    return elasticity.compute_holdout_error(
        _build_plan(spark, folder).data, FIRST_HOLDOUT_WEEK
    )


def pooled_class_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one chain-wide elasticity per class, as a fallback for stores with sparse data."""
    warehouse = Warehouse(spark, folder)
    return elasticity.fit_pooled_elasticity(
        warehouse["pos_lines"], warehouse["products"]
    )
