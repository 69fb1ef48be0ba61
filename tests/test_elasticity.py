import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfsmith import Warehouse
from shelfsmith.jobs import elasticities
from shelfsmith.operators import elasticity, window_search
from shelfsmith.sources import schemas
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df

FIT_FUNCTIONS = [window_search.fit_all_prices, window_search.fit_own_price]


def history(class_key, log_prices, log_units):
    base_row = {"store_id": 1, "div_no": 7, "div_group": "7", "class_key": class_key}
    weeks = enumerate(zip(log_prices, log_units, strict=True), start=201701)
    return [
        base_row | {"cal_week": week, "log_price": price, "log_units": units}
        for week, (price, units) in weeks
    ]


def search(fit, rows, include_last=False):
    grid = pa.Table.from_pylist(rows)
    grid = grid.drop_columns("log_units").append_column(
        "log_units", grid["log_units"].cast(pa.float64())
    )
    return {row["class_key"]: row for row in fit(grid, 4, include_last).to_pylist()}


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    weeks=st.integers(1, 18),
    classes=st.integers(1, 6),
    no_change_prob=st.sampled_from([0.0, 0.5, 0.9]),
    no_sales_prob=st.sampled_from([0.0, 0.2]),
    collinear_noise=st.sampled_from([None, 0.0, 1e-9, 1e-4]),
)
def test_window_search_matches_brute_force(
    seed, weeks, classes, no_change_prob, no_sales_prob, collinear_noise
):
    """Cover constant prices, weeks without sales, and exactly or nearly collinear prices."""
    rng = np.random.default_rng(seed)
    price_changes = rng.normal(0, 0.2, (classes, weeks)) * (
        rng.random((classes, weeks)) >= no_change_prob
    )
    prices = 3 + price_changes.cumsum(axis=1)
    if collinear_noise is not None:
        prices[-1] = prices[0] + collinear_noise * rng.normal(size=weeks)
    units = np.where(
        rng.random(prices.shape) < no_sales_prob,
        None,
        np.log(rng.integers(1, 6, prices.shape)),
    )
    rows = [
        row
        for index in range(classes)
        for row in history(f"c{index}", prices[index], units[index])
    ]

    for class_key, actual in search(window_search.fit_all_prices, rows[::-1]).items():
        start, end, coefficients = brute_force.find_best_window(rows, class_key) or (
            None,
            None,
            {},
        )
        assert (actual["week_start"], actual["week_end"]) == (start, end)
        assert dict(actual["coefficients"] or {}) == pytest.approx(
            coefficients, rel=1e-6
        )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(
    "weeks, include_last, windows",
    [(1, False, 0), (4, False, 0), (5, False, 1), (5, True, 3)],
)
def test_windows_require_four_weeks_and_exclude_last_week_unless_requested(
    fit, weeks, include_last, windows
):
    prices = np.arange(weeks, dtype=float)
    actual = search(fit, history("a", prices, -2 * prices), include_last)["a"]
    assert actual["windows"] == windows
    assert actual["own_elasticity"] == (pytest.approx(-2) if windows else None)


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_ties_resolve_to_earliest_shortest_window(fit):
    prices = np.sqrt(np.arange(12.0))
    actual = search(fit, history("a", prices, 9 - 1.5 * prices))["a"]
    assert (actual["week_start"], actual["week_end"]) == (201701, 201704)


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(
    "price_step, unit_step", [(1.0, 1.0), (1e-9, -1.0), (0.0, -1.0), (1.0, -1e-8)]
)
def test_elasticity_is_null_for_flat_prices_and_positive_or_negligible_slopes(
    fit, price_step, unit_step
):
    weeks = np.arange(9.0)
    assert (
        search(fit, history("a", 3 + price_step * weeks, unit_step * weeks))["a"][
            "own_elasticity"
        ]
        is None
    )


@pytest.fixture(scope="module")
def three_classes(spark):
    """Build demand data: ``a`` is elastic and a substitute for ``b``, ``b`` is flat, ``c`` has too few prices."""
    prices_a, prices_b = np.random.default_rng(5).normal(3, 0.3, (2, 31)).tolist()
    rows = history(
        "a",
        prices_a,
        [0.5 * price_b - 2 * price_a for price_a, price_b in zip(prices_a, prices_b)],
    )
    rows += history("b", prices_b, [1.0] * 31) + history(
        "c", [1.0] * 29 + [None] * 11, [1.0] * 40
    )
    return create_df(spark, schemas.ELASTICITY_DATA_SCHEMA, rows)


def test_pair_elasticity_is_zero_for_sparse_classes_and_null_without_valid_window(
    spark, three_classes, out
):
    elasticities.elasticity_table(spark, out).replace_all(three_classes)
    pairs = elasticities.fit_elasticity_pairs(spark, out)
    fitted_pairs = [
        ("a", "a", -2.0),
        ("a", "b", 0.5),
        ("b", "a", None),
        ("b", "b", None),
    ]
    sparse_pairs = [(*pair, 0.0) for pair in ("ac", "bc", "ca", "cb", "cc")]
    assert_same_rows(
        pairs.select("class_key", "price_class", "elasticity"),
        fitted_pairs + sparse_pairs,
    )
    assert "1,b,b,7,null\n" in "".join(
        path.read_text() for path in Path(out).glob("elasticity_pairs_csv/*.csv")
    )
    factors = elasticity.compute_pair_factors(pairs).select("factor")
    assert_same_rows(factors, [(math.e,), (1 / math.e,)] + [(1.0,)] * 7)


def test_imputes_missing_prices_with_mean_and_leaves_missing_units_null(spark):
    rows = history("a", [None] + [1.0, 3.0] * 15, [1.0] * 31) + history(
        "b", [5.0] * 32, [1.0] * 32
    )
    imputed = elasticity.impute_prices(
        create_df(spark, schemas.ELASTICITY_DATA_SCHEMA, rows)
    ).filter("imputed")
    actual = collect_sorted_rows(
        imputed, "class_key", "cal_week", "log_units", "log_price"
    )
    assert actual == [("a", 201701, 1.0, 2.0), ("a", 201732, None, 2.0)]


def test_infinite_price_is_treated_as_missing(spark):
    rows = history("a", [math.inf] + [1.0, 3.0] * 15, [1.0] + [2.0, 1.0] * 15)
    grid = elasticity.impute_prices(
        create_df(spark, schemas.ELASTICITY_DATA_SCHEMA, rows)
    )
    assert collect_sorted_rows(grid.filter("imputed"), "cal_week", "log_price") == [
        (201701, 2.0)
    ]
    assert elasticity.fit_best_windows(grid).first().own_elasticity < 0


def test_holdout_weeks_do_not_affect_the_slope(spark):
    rows = history("a", [1.0, 2.0, 3.0, 4.0, 5.0], [4.0, 3.0, 2.0, 1.0, 7.0]) + history(
        "b", [1.0] * 4, [1.0] * 4
    )
    errors = elasticity.compute_holdout_error(
        create_df(spark, schemas.ELASTICITY_DATA_SCHEMA, rows), first_test_week=201705
    )
    assert_same_rows(errors, [(1, "a", 4, 1, -1.0, 7.0, 4.5)])


def test_reexporting_one_store_overwrites_only_its_rows(
    spark, warehouse, expected, out
):
    store = min(expected["export_elasticity_data"]["store_id"].to_pylist())
    other_store_rows = (
        elasticities.export_elasticity_data(warehouse, out)
        .filter(F.col("store_id") != store)
        .toArrow()
    )
    without_sales = Warehouse(
        spark, warehouse.folder, {"pos_lines": warehouse["pos_lines"].limit(0)}
    )
    assert_same_rows(
        elasticities.export_elasticity_data(without_sales, out, stores=store),
        other_store_rows,
    )
    assert_same_rows(
        elasticities.export_elasticity_data(warehouse, out, stores=store),
        expected["export_elasticity_data"],
    )
