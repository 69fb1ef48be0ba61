"""Brute-force reference implementations of the searches that cannot be expressed in SQL."""

import math
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np


def group_by_keys(records, *keys):
    """Group records by the values of the given keys."""
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[key] for key in keys)].append(record)
    return groups


def least_squares(x, y):
    """Return minimum-norm least-squares coefficients on centred data, with negligible ones set to zero."""
    u, singular_values, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    nonzero = singular_values >= 1e-6
    coefficients = vt[nonzero].T @ (
        u[:, nonzero].T @ (y - y.mean()) / singular_values[nonzero]
    )
    negligible = (abs(coefficients) < 1e-6) | (
        abs(coefficients) < 1e-6 * abs(coefficients).max()
    )
    return np.where(negligible, 0.0, coefficients)


def find_best_window(grid, target_class):
    """Fit every window for the target class and select the one with the most negative own-price elasticity.

    Return (start week, end week, coefficients by class), or None if no window has a negative elasticity.
    """
    classes = sorted({row["class_key"] for row in grid})
    log_prices = {(row["cal_week"], row["class_key"]): row["log_price"] for row in grid}
    log_units = {
        row["cal_week"]: row["log_units"]
        for row in grid
        if row["class_key"] == target_class
    }
    weeks = sorted(week for week, units in log_units.items() if units is not None)[:-1]
    x = np.array(
        [[log_prices[week, class_key] for class_key in classes] for week in weeks]
    )
    y = np.array([log_units[week] for week in weeks])
    fits = [
        (
            weeks[i],
            weeks[j],
            dict(zip(classes, least_squares(x[i : j + 1], y[i : j + 1]).tolist())),
        )
        for i, j in combinations(range(len(weeks)), 2)
        if j - i >= 3
    ]
    min_elasticity = min((fit[2][target_class] for fit in fits), default=0.0)
    return (
        next(
            fit
            for fit in fits
            if fit[2][target_class] - min_elasticity <= -1e-6 * min_elasticity
        )
        if min_elasticity < 0
        else None
    )


def greedy_select(candidates, elasticity_signs, num_slots):
    """Select candidates greedily, rescoring the remaining ones against all selected ones at each step.

    Return (candidate, log score) pairs in selection order.
    """
    remaining, selected = list(candidates), []
    while remaining and len(selected) < num_slots:
        scores = [
            math.log(row["potential_profit"])
            - sum(
                elasticity_signs.get((row["class_key"], pick["class_key"]), 0)
                for pick, _ in selected
            )
            for row in remaining
        ]
        best_score = max(scores)
        tied = [
            (row, score)
            for row, score in zip(remaining, scores)
            if math.exp(score - best_score) >= 1 - 1e-9
        ]
        selected.append(min(tied, key=lambda pick: pick[0]["product_id"]))
        remaining.remove(selected[-1][0])
    return selected


def pairwise_jaccard(sets):
    """Return the Jaccard similarity of every ordered pair of sets, given a mapping of ID to set."""
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in permutations(sets, 2)
    }
