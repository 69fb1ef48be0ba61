"""Numerical routines for the elasticity fit: least squares over every week window of one run.

Each task receives one run's weeks-by-classes grid, whose size is independent of sales volume.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Singular values, price spans and coefficients below this are treated as zero. Also the tolerance for coefficient ties.
TOLERANCE = 1e-6
# Up to this condition number, the normal equations are accurate to about nine digits.
MAX_CONDITION_NUMBER = 1e7

_BEST_WINDOW_FIELDS = [
    ("store_id", pa.int64()),
    ("class_key", pa.string()),
    ("div_group", pa.string()),
    ("windows", pa.int64()),
    ("own_elasticity", pa.float64()),
    ("week_start", pa.int32()),
    ("week_end", pa.int32()),
]
OWN_PRICE_FIT_SCHEMA = pa.schema(_BEST_WINDOW_FIELDS)
ALL_PRICES_FIT_SCHEMA = pa.schema(
    [*_BEST_WINDOW_FIELDS, ("coefficients", pa.map_(pa.string(), pa.float64()))]
)


class Grid(NamedTuple):
    """A run's weeks-by-classes matrices. ``log_units`` is NaN where a class had no sales."""

    run: dict
    weeks: np.ndarray
    classes: list[str]
    log_units: np.ndarray
    log_prices: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Grid":
        """Pivot the rows of one run into weeks-by-classes matrices."""
        weeks, week_index = np.unique(rows["cal_week"].to_numpy(), return_inverse=True)
        classes, class_index = np.unique(
            rows["class_key"].to_numpy().astype(str), return_inverse=True
        )
        log_units, log_prices = np.full((2, len(weeks), len(classes)), np.nan)
        log_units[week_index, class_index] = rows["log_units"].to_numpy()
        log_prices[week_index, class_index] = rows["log_price"].to_numpy()
        run = {key: rows[key][0].as_py() for key in ("store_id", "div_group")}
        return cls(run, weeks, classes.tolist(), log_units, log_prices)


class Windows(NamedTuple):
    """A class's candidate windows, ordered by start and then end.

    ``sold`` holds the indices of grid rows with sales; ``first`` and ``last`` are inclusive indices into ``sold``.
    """

    sold: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, log_units: np.ndarray, min_weeks: int, include_last: bool) -> "Windows":
        """Enumerate all windows of at least ``min_weeks`` successive weeks, skipping weeks without sales."""
        sold = np.flatnonzero(~np.isnan(log_units))
        sold = sold if include_last else sold[:-1]
        return cls(sold, *np.triu_indices(len(sold), min_weeks - 1))


def fit_own_price(rows: pa.Table, min_weeks: int, include_last: bool) -> pa.Table:
    """Regress each class's demand on its own price and return the window with the most negative slope."""
    grid, fits = Grid.of(rows), []
    for target, (log_units, log_prices) in enumerate(
        zip(grid.log_units.T, grid.log_prices.T)
    ):
        windows = Windows.of(log_units, min_weeks, include_last)
        slopes = _fit_univariate_slopes(
            log_prices[windows.sold], log_units[windows.sold], windows
        )
        fits.append(
            _build_fit_record(
                grid, target, windows, slopes, _find_most_negative_slope(slopes)
            )
        )
    return pa.Table.from_pylist(fits, OWN_PRICE_FIT_SCHEMA)


def fit_all_prices(rows: pa.Table, min_weeks: int, include_last: bool) -> pa.Table:
    """Regress on all of the run's prices and return each class's window with the most negative own-price slope."""
    grid, fits = Grid.of(rows), []
    class_windows = [
        Windows.of(log_units, min_weeks, include_last) for log_units in grid.log_units.T
    ]
    for target, (windows, coefficients) in enumerate(
        zip(class_windows, _fit_window_regressions(grid, class_windows))
    ):
        magnitudes = np.abs(coefficients)
        coefficients[
            magnitudes < TOLERANCE * magnitudes.max(axis=1, keepdims=True, initial=1.0)
        ] = 0.0
        best_index = _find_most_negative_slope(coefficients[:, target])
        fit = _build_fit_record(
            grid, target, windows, coefficients[:, target], best_index
        )
        if best_index is not None:
            fit["coefficients"] = list(zip(grid.classes, coefficients[best_index]))
        fits.append(fit)
    return pa.Table.from_pylist(fits, ALL_PRICES_FIT_SCHEMA)


def _find_most_negative_slope(slopes: np.ndarray) -> int | None:
    min_slope = slopes.min(initial=0.0)
    return (
        int(np.argmax(slopes <= min_slope * (1 - TOLERANCE))) if min_slope < 0 else None
    )


def _build_fit_record(
    grid: Grid,
    target: int,
    windows: Windows,
    slopes: np.ndarray,
    best_index: int | None,
) -> dict:
    fit = {**grid.run, "class_key": grid.classes[target], "windows": len(slopes)}
    if best_index is not None:
        start, end = grid.weeks[
            windows.sold[[windows.first[best_index], windows.last[best_index]]]
        ]
        fit.update(own_elasticity=slopes[best_index], week_start=start, week_end=end)
    return fit


def _fit_univariate_slopes(
    x: np.ndarray, y: np.ndarray, windows: Windows
) -> np.ndarray:
    # Row s holds the values from week s on, relative to that week, to avoid catastrophic cancellation in the sums.
    dx = np.triu(x - x[:, None])
    dy = np.triu(y - y[:, None])
    bounds = (windows.first, windows.last)
    lengths = windows.last - windows.first + 1
    sx, sy, sxx, sxy = (
        terms.cumsum(axis=1)[bounds] for terms in (dx, dy, dx * dx, dx * dy)
    )
    x_range = (np.maximum.accumulate(dx, axis=1) - np.minimum.accumulate(dx, axis=1))[
        bounds
    ]
    centered_sxx = np.where(x_range < TOLERANCE, np.inf, sxx - sx * sx / lengths)
    slopes = (sxy - sx * sy / lengths) / centered_sxx
    return np.where(np.abs(slopes) < TOLERANCE, 0.0, slopes)


def _fit_window_regressions(
    grid: Grid, class_windows: list[Windows]
) -> list[np.ndarray]:
    """Return a windows-by-prices matrix of minimum-norm coefficients for each class."""
    # Classes with sales in the same weeks have the same design matrix, so they share their normal equations.
    targets_by_weeks = defaultdict(list)
    coefficients_by_target = {}
    for target, windows in enumerate(class_windows):
        targets_by_weeks[windows.sold.tobytes()].append(target)
    for targets in targets_by_weeks.values():
        windows = class_windows[targets[0]]
        x = grid.log_prices[windows.sold]
        y = grid.log_units[np.ix_(windows.sold, targets)]
        coefficients_by_target.update(zip(targets, _normal_equations(x, y, windows)))
    coefficients = np.concatenate(
        [coefficients_by_target[target] for target in range(len(class_windows))]
    )
    window_counts = [len(windows.first) for windows in class_windows]
    target = np.repeat(np.arange(len(class_windows)), window_counts)
    sold, first, last = (np.concatenate(parts) for parts in zip(*class_windows))
    start = (
        first
        + np.cumsum([0, *(len(windows.sold) for windows in class_windows)])[target]
    )

    lengths = last - first + 1
    is_unsolved = np.isnan(coefficients[:, 0])
    for n_weeks in np.unique(lengths[is_unsolved]):
        batch = np.flatnonzero(is_unsolved & (lengths == n_weeks))
        coefficients[batch] = _solve_minimum_norm(
            grid, sold[start[batch, None] + np.arange(n_weeks)], target[batch]
        )
    return np.split(coefficients, np.cumsum(window_counts)[:-1])


def _normal_equations(x: np.ndarray, y: np.ndarray, windows: Windows) -> np.ndarray:
    """For each column of ``y``, solve all well-conditioned windows from cumulative sums; return NaN for the rest.

    The sweep operator (Goodnight, 1979) yields the inverse along with the solution, and the trace of
    the inverse bounds the condition number.
    """
    n_features = x.shape[1]
    coefficients = np.full((y.shape[1], len(windows.first), n_features), np.nan)
    determined_indices = np.flatnonzero(windows.last - windows.first >= n_features)
    if not len(determined_indices):
        return coefficients
    start = windows.first[determined_indices]
    stop = windows.last[determined_indices] + 1

    values = np.vstack([x.T, y.T])
    values = np.pad(values - values.mean(axis=1, keepdims=True), ((0, 0), (1, 0)))
    sums, scatter = (
        prefix_sums.take(stop, axis=-1) - prefix_sums.take(start, axis=-1)
        for prefix_sums in (
            values.cumsum(axis=-1),
            (values[:n_features, None] * values).cumsum(axis=-1),
        )
    )
    scatter -= sums[:n_features, None] * (sums / (stop - start))

    # A price that is constant within a window gets an infinite pivot, which sets its coefficient to 0.
    change_counts = (np.abs(np.diff(x.T, prepend=x[:1].T)) > TOLERANCE**2).cumsum(
        axis=1
    )
    is_constant = change_counts.take(stop - 1, axis=1) == change_counts.take(
        start, axis=1
    )
    min_pivot = max(np.square(values[:n_features]).sum(), 1.0) / MAX_CONDITION_NUMBER
    is_well_conditioned = np.ones(len(determined_indices), dtype=bool)
    for column in range(n_features):
        is_well_conditioned &= is_constant[column] | (
            scatter[column, column] > min_pivot
        )
        pivot = np.where(
            is_well_conditioned & ~is_constant[column], scatter[column, column], np.inf
        )
        row = scatter[column] / pivot
        scatter -= scatter[:, column, None] * row
        scatter[column], scatter[:, column], scatter[column, column] = (
            row,
            row[:n_features],
            -1 / pivot,
        )
    is_well_conditioned &= -np.trace(scatter[:n_features, :n_features]) * min_pivot < 1
    coefficients[:, determined_indices[is_well_conditioned]] = scatter[
        :, n_features:, is_well_conditioned
    ].transpose(1, 2, 0)
    return coefficients


def _solve_minimum_norm(
    grid: Grid, weeks: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve equal-length windows, given as rows of grid week indices, by singular value decomposition."""
    # Contiguous windows with the same start have the same design matrix, so classes share one decomposition.
    is_contiguous = weeks[:, -1] - weeks[:, 0] < weeks.shape[1]
    dedup_keys = np.where(is_contiguous, weeks[:, 0], -1 - np.arange(len(weeks)))
    _, unique_indices, inverse_indices = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )

    x = grid.log_prices[weeks[unique_indices]]
    u, singular_values, vh = np.linalg.svd(
        x - x.mean(axis=1, keepdims=True), full_matrices=False
    )
    pinv_transposed = (
        u / np.where(singular_values < TOLERANCE, np.inf, singular_values)[:, None]
    ) @ vh
    y = grid.log_units[weeks, target[:, None]]
    return np.einsum(
        "wt,wtp->wp",
        y - y.mean(axis=1, keepdims=True),
        pinv_transposed[inverse_indices],
    )
