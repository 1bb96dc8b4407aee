"""Building blocks for training classification trees on binned data, each operating on a subset of rows or nodes.

A row is a byte array: the bin of each feature, the label, and the row's bootstrap count for the tree. A tree is an
array of ``NODE_DTYPE`` sorted by node ID (the ``number`` field). Node ``n`` has children ``2n + 1`` and ``2n + 2``, so
sibling pairs follow the root in the same order as their parents.
"""

import math
from dataclasses import dataclass

import numpy as np

from cutline.models.histogram_trees import MAX_BINS, NO_SPLIT

# Rows with bin <= "cut" go to the left child. "draws" holds the node's bootstrap sample count per class.
NODE_DTYPE = np.dtype(
    [
        ("number", np.int32),
        ("feature", np.int16),
        ("cut", np.uint8),
        ("draws", np.int64, (2,)),
    ]
)
OUTCOME, DRAWS = -2, -1


@dataclass(frozen=True)
class TreeBuilder:
    """Split logic for one tree. A node's candidate features depend only on its ID and the tree's seed, ``key``."""

    key: np.uint64
    n_features: int
    bins: int
    depth: int
    leaf_rows: int

    def can_split(self, nodes: np.ndarray) -> np.ndarray:
        class_counts = nodes["draws"]
        return (
            (nodes["number"] < 2**self.depth - 1)
            & class_counts.all(axis=1)
            & (class_counts.sum(axis=1) >= 2 * self.leaf_rows)
        )

    def histogram(self, node_id: int, rows: np.ndarray) -> np.ndarray:
        """Compute a partial histogram from some of a node's rows. ``split`` takes the sum of all partial histograms."""
        return self._histograms(np.array([node_id]), rows, np.zeros(len(rows), np.intp))

    def split(
        self, node_ids: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes, each with its best split if any split reduces impurity, and their children."""
        cumulative = histograms.cumsum(axis=3)
        totals = cumulative[:, :, 0, -1]
        left_counts = cumulative.reshape(2, len(node_ids), -1)
        n_left = left_counts[0] + left_counts[1]
        n_total = totals.sum(axis=0)[:, None]
        n_right = n_total - n_left
        gains = (
            left_counts[1] * n_total - n_left * totals[1][:, None]
        ) ** 2 / np.maximum(n_left * n_right, 1)
        gains *= np.minimum(n_left, n_right) >= self.leaf_rows
        parents = np.flatnonzero(gains.max(axis=1) > 0)
        best_splits = gains.argmax(axis=1)[parents]
        nodes = leaves(node_ids, totals.T)
        best_left_counts = left_counts[:, parents, best_splits].T
        nodes["feature"][parents] = self._tried(node_ids)[
            parents, best_splits // self.bins
        ]
        nodes["cut"][parents] = best_splits % self.bins
        child_counts = np.stack(
            [best_left_counts, totals.T[parents] - best_left_counts], axis=1
        ).reshape(-1, 2)
        return nodes, leaves(
            (2 * node_ids[parents, None] + [1, 2]).ravel(), child_counts
        )

    def branch(self, node_id: int, rows: np.ndarray) -> np.ndarray:
        """Build the subtree rooted at a node, given all of that node's rows."""
        parts = []
        node_ids = np.array([node_id])
        node_indices = np.zeros(len(rows), np.intp)
        while len(node_ids):
            nodes, children = self.split(
                node_ids, self._histograms(node_ids, rows, node_indices)
            )
            splittable = self.can_split(children)
            is_split = nodes["feature"] != NO_SPLIT
            parts += [nodes, children[~splittable]]
            next_indices = np.full(2 * len(nodes), -1)
            next_indices[is_split.repeat(2)] = np.where(
                splittable, splittable.cumsum() - 1, -1
            )
            bins = rows.take(_starts(rows) + nodes["feature"].take(node_indices))
            node_ids = children["number"][splittable]
            node_indices = next_indices.take(
                2 * node_indices + (bins > nodes["cut"].take(node_indices))
            )
            if len(active_indices := np.flatnonzero(node_indices >= 0)) < len(rows):
                rows = rows.take(active_indices, axis=0)
                node_indices = node_indices.take(active_indices)
        return merge_subtrees(parts)

    def _tried(self, node_ids: np.ndarray) -> np.ndarray:
        """Select ``ceil(sqrt(n_features))`` candidate features per node, in order of their SplitMix64 hashes."""
        counters = node_ids.astype(np.uint64)[:, None] * self.n_features + np.arange(
            self.n_features, dtype=np.uint64
        )
        hashes = self.key + counters * 0x9E3779B97F4A7C15
        hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
        hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
        return (hashes ^ (hashes >> 31)).argsort(axis=1)[
            :, : math.ceil(math.sqrt(self.n_features))
        ]

    def _histograms(
        self, node_ids: np.ndarray, rows: np.ndarray, node_indices: np.ndarray
    ) -> np.ndarray:
        """Count samples by class, node, candidate feature and bin. ``node_indices`` maps each row to its node."""
        row_offsets = _starts(rows)
        bootstrap_counts = rows[:, DRAWS].astype(float)
        shape = (2, len(node_ids), self.bins)
        bin_offsets = (
            rows[:, OUTCOME].astype(np.intp) * len(node_ids) + node_indices
        ) * self.bins
        flat_indices = (
            bin_offsets + rows.take(row_offsets + features.take(node_indices))
            for features in self._tried(node_ids).T
        )
        return np.stack(
            [
                np.bincount(indices, bootstrap_counts, math.prod(shape)).reshape(shape)
                for indices in flat_indices
            ],
            axis=2,
        )


def leaves(node_ids: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(node_ids), NODE_DTYPE)
    nodes["number"], nodes["feature"], nodes["draws"] = node_ids, NO_SPLIT, class_counts
    return nodes


def merge_subtrees(parts: list[np.ndarray]) -> np.ndarray:
    """Merge the parts into one tree. As in Spark ML, sibling leaves that predict the same class are pruned."""
    tree = np.concatenate(parts)
    tree = tree[tree["number"].argsort()]
    while True:
        siblings = tree[1:].reshape(-1, 2)
        predictions = siblings["draws"].argmax(axis=2)
        prunable = (siblings["feature"] == NO_SPLIT).all(axis=1) & (
            predictions[:, 0] == predictions[:, 1]
        )
        if not prunable.any():
            return tree
        tree["feature"][
            np.flatnonzero(tree["feature"] != NO_SPLIT)[prunable]
        ] = NO_SPLIT
        tree = tree[np.append(True, ~prunable.repeat(2))]


def get_left_child_indices(tree: np.ndarray) -> np.ndarray:
    """Return the index of each node's left child, or -1 for a leaf. The right child is at the next index."""
    is_split = tree["feature"] != NO_SPLIT
    return np.where(is_split, 2 * is_split.cumsum() - 1, -1)


def compute_gini_impurities(tree: np.ndarray) -> np.ndarray:
    return 2 * (tree["draws"] / tree["draws"].sum(axis=1, keepdims=True).clip(1)).prod(
        axis=1
    )


def compute_impurity_decreases(tree: np.ndarray) -> np.ndarray:
    """Return the impurity decrease of each node's split, weighted by its sample count."""
    weighted_impurity = compute_gini_impurities(tree) * tree["draws"].sum(axis=1)
    left = get_left_child_indices(tree)
    return np.where(
        left < 0,
        0,
        weighted_impurity - weighted_impurity[left] - weighted_impurity[left + 1],
    ).clip(0)


def predict_class_probabilities(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the class proportions in each binned row's leaf, or zeros if the tree's bootstrap sample was empty."""
    left = get_left_child_indices(tree)
    row_offsets = _starts(bins)
    node_indices = np.zeros(len(bins), np.intp)
    features = tree["feature"].clip(0)
    split_bins = np.where(left < 0, MAX_BINS - 1, tree["cut"])
    next_indices = np.where(left < 0, np.arange(len(tree)), left)
    for _ in range(int(tree["number"][-1] + 1).bit_length() - 1):
        node_indices = next_indices.take(node_indices) + (
            bins.take(row_offsets + features.take(node_indices))
            > split_bins.take(node_indices)
        )
    class_counts = tree["draws"][node_indices]
    return class_counts / (class_counts[:, :1] + class_counts[:, 1:]).clip(1)


def _starts(rows: np.ndarray) -> np.ndarray:
    return np.arange(0, rows.size, rows.shape[1])
