"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one over the bins of each feature, and one over a coarse grid for each
selected feature pair. Cyclic boosting updates each table in turn with a shallow tree fitted to the current residuals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 256
PAIR_BINS = 16
TREE_DEPTH = 2
LEARNING_RATE = 0.05
# Added to each leaf's Hessian sum, which shrinks the values of leaves with few samples.
LEAF_L2_PENALTY = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, values: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, targets: np.ndarray, n_rounds: int = 60, n_pairs: int = 8
) -> AdditiveModel:
    """Fit a model to finite feature ``values`` and ``targets`` in [0, 1]. With no training rows, it predicts 0.5."""
    intercept = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    if not len(targets):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(targets), intercept)
    main_terms = _init_terms(values, 1, FEATURE_BINS)
    _boost_terms(main_terms, values, targets, log_odds, n_rounds)

    derivatives = _compute_residuals_and_hessians(targets, log_odds)

    def interaction_strength(term: Term) -> float:
        return _fit_pair_tree(*_histograms(term, term.cells(values), derivatives))[0]

    pair_terms = sorted(
        _init_terms(values, 2, PAIR_BINS), key=interaction_strength, reverse=True
    )[:n_pairs]
    _boost_terms(pair_terms, values, targets, log_odds, n_rounds)
    return AdditiveModel(intercept, (*main_terms, *pair_terms))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _init_terms(values: np.ndarray, order: int, n_bins: int) -> list[Term]:
    """Create a zero-initialised term for every combination of ``order`` non-constant features."""
    edges = {
        i: column_edges
        for i, column in enumerate(values.T)
        if len(column_edges := _edges(column, n_bins))
    }
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(edges, order)
    ]


def _edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values: quantile splits, plus equal-width splits to cover wide gaps."""
    distinct = np.unique(column)
    fractions = np.linspace(0, 1, n_bins // 2, endpoint=False)
    split_points = np.append(
        np.quantile(column, fractions),
        distinct[0] + fractions * (distinct[-1] - distinct[0]),
    )
    upper_indices = np.unique(np.searchsorted(distinct, split_points, side="right"))
    upper_indices = upper_indices[upper_indices < len(distinct)]
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _boost_terms(
    terms: Sequence[Term],
    values: np.ndarray,
    targets: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
) -> None:
    """Run cyclic boosting, updating ``log_odds`` and the tables of ``terms`` in place."""
    term_cells = [(term, term.cells(values)) for term in terms]
    for _ in range(n_rounds):
        for term, cells in term_cells:
            histograms = _histograms(
                term, cells, _compute_residuals_and_hessians(targets, log_odds)
            )
            tree = (
                _fit_feature_tree(*histograms, TREE_DEPTH)
                if term.table.ndim == 1
                else _fit_pair_tree(*histograms)[1]
            )
            term.table[...] += LEARNING_RATE * tree
            log_odds += LEARNING_RATE * tree.ravel()[cells]


def _compute_residuals_and_hessians(
    targets: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's residual and the Hessian of its logistic loss."""
    predicted = sigmoid(log_odds)
    return targets - predicted, predicted * (1 - predicted)


def _histograms(
    term: Term, cells: np.ndarray, derivatives: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in derivatives
    ]


def _compute_gain(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    return residuals**2 / (hessians + LEAF_L2_PENALTY)


def _fit_feature_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a greedy regression tree on one feature and return its prediction for each bin."""
    if depth == 0 or len(residuals) == 1:
        return np.full(
            len(residuals), residuals.sum() / (hessians.sum() + LEAF_L2_PENALTY)
        )
    left_resid = np.cumsum(residuals)[:-1]
    left_hess = np.cumsum(hessians)[:-1]
    split = 1 + np.argmax(
        _compute_gain(left_resid, left_hess)
        + _compute_gain(residuals.sum() - left_resid, hessians.sum() - left_hess)
    )
    children = slice(split), slice(split, None)
    return np.concatenate(
        [
            _fit_feature_tree(residuals[child], hessians[child], depth - 1)
            for child in children
        ]
    )


def _fit_pair_tree(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features. Return its gain and its prediction for each cell."""
    residual_sums = _quadrant_sums(residuals)
    hessian_sums = _quadrant_sums(hessians)
    gains = _compute_gain(residual_sums, hessian_sums).sum(axis=0)
    split_row, split_col = np.unravel_index(np.argmax(gains), gains.shape)
    leaf_values = residual_sums[:, split_row, split_col] / (
        hessian_sums[:, split_row, split_col] + LEAF_L2_PENALTY
    )
    rows, cols = np.indices(residuals.shape)
    return (
        gains[split_row, split_col],
        leaf_values[2 * (rows > split_row) + (cols > split_col)],
    )


def _quadrant_sums(grid: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums, in row-major order, for a split after each row and column."""
    top_left = grid.cumsum(axis=0).cumsum(axis=1)
    top, left = top_left[:, -1:], top_left[-1:, :]
    return np.stack(
        [
            top_left,
            top - top_left,
            left - top_left,
            top_left[-1, -1] - top - left + top_left,
        ]
    )
