"""Brute-force reference implementations of the statistics, written for clarity and suitable only for small inputs."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the fraction of positive-negative pairs that are ranked correctly, counting ties as half."""
    scores = np.asarray(scores, dtype=float)
    is_positive = np.asarray(labels) == 1
    return float(
        (np.sign(scores[is_positive, None] - scores[None, ~is_positive]).mean() + 1) / 2
    )


def average_precision(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the mean precision, using the score of each positive as an inclusive threshold."""
    scores, is_positive = np.asarray(scores), np.asarray(labels) == 1
    return float(
        np.mean(
            [
                is_positive[scores >= threshold].mean()
                for threshold in scores[is_positive]
            ]
        )
    )


def isotonic_fit(sizes: Sequence[int], positives: Sequence[int]) -> list[float]:
    """Fit isotonic regression by the max-min formula: at each point, max over starts of the min mean over ends."""
    cum_sizes = np.cumsum([0, *sizes])
    cum_positives = np.cumsum([0, *positives])
    return [
        max(
            (
                (cum_positives[i + 1 :] - cum_positives[start])
                / (cum_sizes[i + 1 :] - cum_sizes[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(sizes))
    ]


def gaussian_density(
    values: Sequence[float], n_points: int = 200
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the grid, Scott's bandwidth and the kernel density estimate, using one kernel per value."""
    values = np.asarray(values, dtype=float)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(
        values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, n_points
    )
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    return grid, bandwidth, kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def quantile_groups(values: Sequence[float], n_bins: int) -> list[list[float]]:
    """Group values into right-closed quantile bins using exact arithmetic, omitting empty bins."""
    sorted_values = sorted(map(Fraction, values))

    def compute_edge(edge_index: int) -> Fraction:
        position = Fraction(edge_index * (len(sorted_values) - 1), n_bins)
        below = sorted_values[math.floor(position)]
        above = sorted_values[math.ceil(position)]
        return below + (above - below) * (position % 1)

    upper_edges = sorted(
        set(map(compute_edge, range(n_bins + 1))) - {sorted_values[0]}
    ) or [sorted_values[0]]
    groups = {}
    for value in sorted_values:
        groups.setdefault(
            next(upper for upper in upper_edges if value <= upper), []
        ).append(float(value))
    return list(groups.values())


def least_squares(
    design: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Return the coefficients, standard errors, R squared and degrees of freedom for a full-rank design matrix."""
    coefs, (rss,), rank, _ = np.linalg.lstsq(design, target)
    dof = len(target) - rank
    std_errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss / dof)
    return coefs, std_errors, 1 - rss / (target.var() * len(target)), dof
