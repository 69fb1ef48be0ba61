"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are an intercept plus one lookup table entry per feature and per selected feature pair. The
tables are fitted by cyclic gradient boosting: each is updated in turn with a small step from a shallow tree
fitted to its histogram of current residuals. The trees are accumulated into the tables, so inference only
needs table lookups.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from shelfsmith.llm.arrays import logistic

_SINGLE_CUTS, _PAIR_CUTS = 128, 12
_MAX_TREE_DEPTH = 2
# Added to a leaf's Hessian to shrink the updates of leaves with few samples.
_L2_PENALTY = 1.0


class Term(NamedTuple):
    """A lookup table of log-odds contributions for one or two features, with one binned axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of feature values."""
        bins = [
            np.searchsorted(edges, values[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model, made up of an intercept and one lookup table per term."""

    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return logistic(log_odds)


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    pairs: int,
    cycles: int,
    learning_rate: float,
) -> AdditiveModel:
    """Boost the main effects, then the top ``pairs`` interactions ranked by gain on the residuals."""
    if not len(labels):
        return AdditiveModel(0.0, [])
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)

    def fit_tree(term: Term, cells: np.ndarray) -> tuple[np.ndarray, float]:
        predicted = logistic(log_odds)
        gradient, hessian = (
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in (labels - predicted, predicted * (1 - predicted))
        )
        tree = (
            _fit_feature_tree(gradient, hessian)
            if gradient.ndim == 1
            else _fit_interaction_tree(gradient, hessian)
        )
        return tree, float((tree * gradient).sum())

    def boost(terms: list[Term]) -> None:
        term_cells = [(term, term.cells(values)) for term in terms]
        for term, cells in term_cells * cycles:
            update = learning_rate * fit_tree(term, cells)[0]
            term.table[...] += update
            log_odds[...] += update.take(cells)

    main_effects = _init_terms(values, 1, _SINGLE_CUTS)
    boost(main_effects)
    interactions = sorted(
        _init_terms(values, 2, _PAIR_CUTS),
        key=lambda term: -fit_tree(term, term.cells(values))[1],
    )
    boost(interactions[:pairs])
    return AdditiveModel(intercept, main_effects + interactions[:pairs])


def _init_terms(values: np.ndarray, degree: int, num_cuts: int) -> list[Term]:
    """Create a zero-initialised term for every combination of ``degree`` features.

    Bin edges combine quantiles, for resolution in dense regions, with equal-width cuts for sparse regions.
    """
    levels = np.linspace(0, 1, num_cuts, endpoint=False)
    edges = [
        np.union1d(np.quantile(column, levels), column.min() + levels * np.ptp(column))
        for column in values.T
    ]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in combinations(range(len(edges)), degree)
    ]


def _fit_feature_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int = _MAX_TREE_DEPTH
) -> np.ndarray:
    """Greedily fit a tree to one feature's histogram and return each bin's leaf value (Newton step)."""
    if not depth or len(gradient) == 1:
        return np.full(len(gradient), gradient.sum() / (hessian.sum() + _L2_PENALTY))
    prefix_sums = np.cumsum(gradient), np.cumsum(hessian)
    gradient_sums, hessian_sums = (
        np.array([sums[:-1], sums[-1] - sums[:-1]]) for sums in prefix_sums
    )
    gains = (gradient_sums**2 / (hessian_sums + _L2_PENALTY)).sum(axis=0)
    # Tied gains indicate a gap between samples, so split in the middle of it.
    best_splits = np.flatnonzero(gains == gains.max())
    split_at = [best_splits[len(best_splits) // 2] + 1]
    children = zip(np.split(gradient, split_at), np.split(hessian, split_at))
    return np.concatenate([_fit_feature_tree(*child, depth - 1) for child in children])


def _fit_interaction_tree(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Fit a tree to a feature pair's histogram and return each bin's leaf value (Newton step).

    The two splits are chosen jointly, since neither may have any gain on its own.
    """

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:]
        return np.array(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    gradient_sums = sum_quadrants(gradient)
    leaf_values = gradient_sums / (sum_quadrants(hessian) + _L2_PENALTY)
    split_row, split_col = np.unravel_index(
        (gradient_sums * leaf_values).sum(axis=0).argmax(), gradient.shape
    )
    rows, cols = np.indices(gradient.shape)
    return leaf_values[
        2 * (rows > split_row) + (cols > split_col), split_row, split_col
    ]
