"""Tree-structured conditional random field with feature-based unary potentials and pairwise parent-child potentials.

Sum-product message passing (an upward and a downward pass) gives exact marginals. All trees in a batch are processed
together, one depth level at a time.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np

L2_PENALTY = 1.0
MAX_ITERATIONS = 150
LBFGS_HISTORY_SIZE = 20
TOLERANCE = 1e-4


class Forest:
    """A batch of trees defined by each node's parent index (ignored for roots) and depth."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
        )

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        totals = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals

    def max_above(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` over each node and its ancestors."""
        maxima = values.copy()
        for nodes in self.levels:
            maxima[nodes] = np.maximum(maxima[nodes], maxima[self.parents[nodes]])
        return maxima


@dataclass(frozen=True)
class Marginals:
    """Inference result: per-node state marginals, expected counts of parent-child state pairs, and log Z."""

    marginals: np.ndarray
    pair_counts: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeModel:
    """Log-potentials: ``node_weights`` by (feature, state) and ``pair_weights`` by (parent state, child state)."""

    node_weights: np.ndarray
    pair_weights: np.ndarray

    def infer(self, forest: Forest, features: np.ndarray) -> Marginals:
        potentials = np.exp(self.pair_weights)
        log_beliefs = features @ self.node_weights
        marginals = np.empty_like(log_beliefs)
        messages = np.empty_like(log_beliefs)
        log_partition = 0.0
        for nodes in [*reversed(forest.levels), forest.roots]:
            marginals[nodes], log_normaliser = _normalise_log_weights(
                log_beliefs[nodes]
            )
            log_partition += log_normaliser
            if nodes is not forest.roots:
                messages[nodes] = marginals[nodes] @ potentials.T
                for state_log_beliefs, log_messages in zip(
                    log_beliefs.T, np.log(messages[nodes]).T, strict=True
                ):
                    np.add.at(state_log_beliefs, forest.parents[nodes], log_messages)

        pair_counts = np.zeros_like(potentials)
        for nodes in forest.levels:
            parent_messages = marginals[forest.parents[nodes]] / messages[nodes]
            pair_counts += potentials * (parent_messages.T @ marginals[nodes])
            marginals[nodes] *= parent_messages @ potentials
        return Marginals(marginals, pair_counts, log_partition)


def fit_tree_model(
    forest: Forest, features: np.ndarray, states: np.ndarray, n_states: int
) -> TreeModel:
    """Maximise the L2-regularised log-likelihood. The likelihood term's gradient is observed minus expected counts."""
    one_hot = np.eye(n_states)[states]
    children = np.setdiff1d(np.arange(len(states)), forest.roots)
    observed = np.vstack(
        [features.T @ one_hot, one_hot[forest.parents[children]].T @ one_hot[children]]
    )

    def build_model(weights: np.ndarray) -> TreeModel:
        return TreeModel(weights[:-n_states], weights[-n_states:])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        beliefs = build_model(weights).infer(forest, features)
        expected = np.vstack([features.T @ beliefs.marginals, beliefs.pair_counts])
        loss = (
            beliefs.log_partition
            - np.vdot(observed, weights)
            + L2_PENALTY / 2 * np.vdot(weights, weights)
        )
        return loss, expected - observed + L2_PENALTY * weights

    return build_model(_minimise_lbfgs(loss_and_gradient, np.zeros_like(observed)))


def _normalise_log_weights(log_weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the row-wise softmax and the sum of the rows' log normalisers.

    Reduces column by column because NumPy handles a few long columns much faster than many short rows.
    """
    row_max = reduce(np.maximum, log_weights.T)[:, None]
    weights = np.exp(log_weights - row_max)
    row_sums = reduce(np.add, weights.T)[:, None]
    return weights / row_sums, float((row_max + np.log(row_sums)).sum())


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``loss_fn``, which returns (loss, gradient), using L-BFGS with backtracking."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(params)
    for _ in range(MAX_ITERATIONS):
        step = _quasi_newton_step(gradient, history)
        step /= max(1.0, np.abs(step).max())
        while (trial := loss_fn(params + step))[0] > loss + TOLERANCE * np.vdot(
            gradient, step
        ):
            step /= 2
        if loss - trial[0] <= TOLERANCE:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
