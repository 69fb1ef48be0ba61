"""Own-price and cross-price elasticities of classes, per run (store and division group).

The input, from ``demand.elasticity_data``, has one row per store, class and week. A run's size is
therefore bounded by the number of weeks times the number of classes in its division group, regardless
of sales volume, so window and grouped-map functions over a run are safe.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfsmith.functions.keys import CLASS_KEY, RUN_KEY, STORE_PRODUCT_KEY
from shelfsmith.functions.numeric import coalesce_zero, zero_if_negligible
from shelfsmith.functions.sales import is_retail_sale
from shelfsmith.operators import window_search
from shelfsmith.operators.masters import get_apparel_classes
from shelfsmith.operators.ranking import compute_exact_quantiles
from shelfsmith.session import get_compute_parallelism
from shelfsmith.settings import DEFAULTS, Settings

# Pickle the fitting module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(window_search)

EPSILON = 1e-9


def build_price_matrix(data: DataFrame) -> DataFrame:
    """Add the same week's prices of all classes in the run to each class's weekly demand.

    Runs have different classes, so the price columns are the parallel arrays ``price_classes`` and
    ``log_prices``. Evaluating the result fails if a store has duplicate rows for a class and week.
    """
    classes_by_week = F.collect_set("week.class_key").over(Window.partitionBy(*RUN_KEY))
    has_duplicates = F.size(F.array_distinct("week.class_key")) < F.size("week")
    error_message = F.format_string(
        "store %d has a class twice in week %d", "store_id", "cal_week"
    )
    prices = F.map_from_arrays("week.class_key", "week.log_price")
    return (
        _partition_by_run(data)
        .groupBy(*RUN_KEY, "cal_week")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("class_key", "log_units", "log_price"))
            ).alias("week")
        )
        .withColumn(
            "price_classes", F.sort_array(F.array_distinct(F.flatten(classes_by_week)))
        )
        .withColumn(
            "prices",
            F.when(~has_duplicates, prices).otherwise(F.raise_error(error_message)),
        )
        .withColumn(
            "log_prices",
            F.transform("price_classes", lambda key: F.try_element_at("prices", key)),
        )
        .select(*RUN_KEY, "cal_week", F.inline("week"), "price_classes", "log_prices")
        .drop("log_price")
    )


def screen_classes(data: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag whether each store and class has enough priced weeks to be included in the fit (``kept``)."""
    class_index = (
        F.row_number().over(Window.partitionBy(*RUN_KEY).orderBy("class_key")) - 1
    )
    summary_cols = ["sold_weeks", "priced_weeks", "kept", "mean_log_price"]
    classes = _collect_class_histories(data, settings)
    return classes.select(
        "store_id",
        "class_key",
        "div_group",
        class_index.alias("class_index"),
        *summary_cols
    )


def impute_prices(data: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build each run's full grid of weeks and ``kept`` classes, imputing missing prices with the class mean."""
    weeks_by_class = F.collect_list(F.map_keys("history")).over(
        Window.partitionBy(*RUN_KEY)
    )
    return (
        _collect_class_histories(data, settings)
        .where("kept")
        .withColumn("run_weeks", F.array_distinct(F.flatten(weeks_by_class)))
        .withColumn("cal_week", F.explode("run_weeks"))
        .withColumn("seen", F.try_element_at("history", "cal_week"))
        .select(
            "store_id",
            "class_key",
            "cal_week",
            "div_group",
            "seen.log_units",
            F.coalesce("seen.log_price", "mean_log_price").alias("log_price"),
            F.col("seen.log_price").isNull().alias("imputed"),
        )
    )


def fit_best_windows(grid: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find the week window with the strongest own-price response for each class from ``impute_prices``.

    In each window, log units are regressed on the log prices of all the run's classes. Short windows
    have more regressors than weeks, so the minimum-norm solution is used. ``coefficients`` maps each price
    class to its coefficient in the best window. All fit columns are null if no own-price coefficient is negative.
    """
    return _search(
        grid,
        window_search.fit_all_prices,
        window_search.ALL_PRICES_FIT_SCHEMA,
        settings,
    )


def fit_best_own_price_windows(
    grid: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a faster variant of ``fit_best_windows``, with the class's own price as the only regressor."""
    return _search(
        grid, window_search.fit_own_price, window_search.OWN_PRICE_FIT_SCHEMA, settings
    )


def elasticity_pairs(screened_classes: DataFrame, fits: DataFrame) -> DataFrame:
    """Build each run's full elasticity matrix: how the units of ``class_key`` respond to ``price_class``.

    An entry is 0 if either class was screened out, and null if ``class_key`` has no best window.
    """
    matrix_column = F.struct(
        F.col("class_key").alias("price_class"), F.col("kept").alias("price_kept")
    )
    coefficient = F.when(
        F.col("kept") & F.col("price_kept"),
        F.try_element_at("coefficients", "price_class"),
    )
    return (
        screened_classes.withColumn(
            "matrix_columns",
            F.collect_list(matrix_column).over(Window.partitionBy(*RUN_KEY)),
        )
        .join(fits, [*RUN_KEY, "class_key"], "left")
        .select("*", F.inline("matrix_columns"))
        .select(
            "store_id",
            "class_key",
            "price_class",
            "div_group",
            coefficient.otherwise(0.0).alias("elasticity"),
        )
    )


def compute_pair_factors(pairs: DataFrame) -> DataFrame:
    """Compute the factor (e, 1 or 1/e) by which a product in ``price_class`` scales one in ``class_key``.

    Only the elasticity's sign is used, because selecting the most extreme window makes its magnitude unreliable.
    """
    signed_pairs = pairs.withColumn(
        "elasticity_sign", F.signum(coalesce_zero("elasticity")).cast("int")
    )
    factor = F.exp(-F.col("elasticity_sign")).alias("factor")
    return signed_pairs.select(
        "store_id", "class_key", "price_class", "div_group", "elasticity_sign", factor
    )


def summarize_class_elasticity(
    screened_classes: DataFrame, fits: DataFrame
) -> DataFrame:
    """Return each class's own-price elasticity quartiles and its counts of selling, kept and fitted stores."""
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return (
        screened_classes.groupBy("class_key")
        .agg(F.count("*").alias("store_count"), F.count_if("kept").alias("kept_stores"))
        .join(
            compute_exact_quantiles(fits, ["class_key"], "own_elasticity", quartiles),
            "class_key",
            "left",
        )
        .withColumn("fitted_stores", coalesce_zero("value_count"))
        .select("class_key", "store_count", "kept_stores", "fitted_stores", *quartiles)
    )


def compute_holdout_error(
    data: DataFrame, first_test_week: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the holdout RMSE of an own-price model and of a mean baseline, per store and class."""
    is_train = F.col("cal_week") < first_test_week
    x = F.when(is_train, F.col("log_price"))
    y = F.when(is_train, F.col("log_units"))
    class_window = Window.partitionBy("store_id", "class_key")
    has_price_variation = (
        F.max(x).over(class_window) - F.min(x).over(class_window)
        >= window_search.TOLERANCE
    )
    model_cols = {
        "slope": F.when(
            has_price_variation, F.regr_slope(y, x).over(class_window)
        ).otherwise(0.0),
        "dx": F.col("log_price") - F.avg(x).over(class_window),
        "dy": F.col("log_units") - F.avg(y).over(class_window),
    }

    def holdout_rmse(residual: Column) -> Column:
        return zero_if_negligible(
            F.sqrt(F.avg(F.when(~is_train, residual * residual))), EPSILON
        )

    return (
        _nullify_infinite_prices(data)
        .dropna(subset=["class_key", "log_price"])
        .withColumns(model_cols)
        .withColumn(
            "slope", zero_if_negligible(F.col("slope"), window_search.TOLERANCE)
        )
        .groupBy("store_id", "class_key")
        .agg(
            F.count_if(is_train).alias("train_weeks"),
            F.count_if(~is_train).alias("test_weeks"),
            F.first("slope").alias("slope"),
            holdout_rmse(F.col("dy") - F.col("slope") * F.col("dx")).alias(
                "model_error"
            ),
            holdout_rmse(F.col("dy")).alias("flat_error"),
        )
        .where(
            (F.col("train_weeks") >= settings.elasticity.min_window_weeks)
            & (F.col("test_weeks") > 0)
        )
    )


def fit_pooled_elasticity(
    pos_lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate one chain-wide elasticity per class from price changes within each store and product.

    This is the fixed-effects estimator. Its centred sums are mergeable aggregates, which avoids joining
    the weekly rows back to their group means.
    """
    is_valid_line = (
        (F.col("units") > 0)
        & (F.col("unit_price") > 0)
        & F.col("fiscal_week").isNotNull()
    )
    mean_price = F.sum(F.col("units") * F.col("unit_price")) / F.sum("units")
    slope = F.when(
        F.sum("sxx") >= EPSILON,
        zero_if_negligible(F.try_divide(F.sum("sxy"), F.sum("sxx")), EPSILON),
    )
    return (
        pos_lines.where(is_retail_sale(settings.chain) & is_valid_line)
        .groupBy(*STORE_PRODUCT_KEY, "fiscal_week")
        .agg(F.ln(F.sum("units")).alias("y"), F.ln(mean_price).alias("x"))
        .groupBy(STORE_PRODUCT_KEY)
        .agg(
            F.count("*").alias("weeks"),
            F.regr_sxy("y", "x").alias("sxy"),
            F.regr_sxx("y", "x").alias("sxx"),
        )
        .join(get_apparel_classes(products, settings.chain), "product_id")
        .groupBy(CLASS_KEY)
        .agg(F.sum("weeks").alias("observations"), slope.alias("elasticity"))
    )


def _partition_by_run(data: DataFrame) -> DataFrame:
    """Drop rows without a class and repartition by run, once for all downstream grouping and fitting."""
    return data.where(F.col("class_key").isNotNull()).repartition(
        get_compute_parallelism(data.sparkSession), *RUN_KEY
    )


def _nullify_infinite_prices(data: DataFrame) -> DataFrame:
    """Replace prices that overflow a double with null, so that they cannot cause a fit to fail."""
    return data.withColumn(
        "log_price", F.when(F.col("log_price") < math.inf, F.col("log_price"))
    )


def _collect_class_histories(data: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate to one row per store and class. ``history`` maps each week to its log units and log price."""
    week_entry = F.struct("cal_week", F.struct("log_units", "log_price"))
    return (
        _partition_by_run(_nullify_infinite_prices(data))
        .groupBy(*RUN_KEY, "class_key")
        .agg(
            F.count("*").alias("sold_weeks"),
            F.count("log_price").alias("priced_weeks"),
            coalesce_zero(F.avg("log_price")).alias("mean_log_price"),
            F.map_from_entries(F.collect_list(week_entry)).alias("history"),
        )
        .withColumn(
            "kept", F.col("priced_weeks") >= settings.elasticity.min_priced_weeks
        )
    )


def _search(
    grid: DataFrame,
    fit_fn: Callable[..., pa.Table],
    schema: pa.Schema,
    settings: Settings,
) -> DataFrame:
    min_weeks = settings.elasticity.min_window_weeks
    include_last = settings.elasticity.include_last_week

    def fit_run(table: pa.Table) -> pa.Table:
        return fit_fn(table, min_weeks, include_last)

    return (
        grid.where(F.col("cal_week") > settings.elasticity.after_week)
        .select(*RUN_KEY, "class_key", "cal_week", "log_units", "log_price")
        .groupBy(RUN_KEY)
        .applyInArrow(fit_run, from_arrow_schema(schema))
    )
