"""Histogram-based regression trees: feature binning, split finding and lookup-table scoring."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, starmap

import numpy as np

MAX_BINS = 256
# Limited so that a tree's leaves fit in one 64-bit mask.
MAX_DEPTH = 6
MAX_LEAVES = 2**MAX_DEPTH
NO_SPLIT = -1
# Gains within this relative tolerance are tied. Ties go to the earliest feature and bin.
GAIN_TOLERANCE = 1e-10
ROWS_PER_LOOKUP = 128
ROWS_PER_SWAP = 64
# Minimum average length for runs of equal bins to be worth sharing a lookup.
MIN_RUN_LENGTH = 3


def compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return midpoints between distinct values: all if they fit in ``n_bins``, else approximate weighted quantiles."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    stride = target = cum_weights[-1] / n_bins
    edge_indices = []
    for i in range(len(midpoints)):
        if abs(cum_weights[i] - target) < abs(cum_weights[i + 1] - target):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices]


@dataclass(frozen=True)
class Tree:
    """Array-backed binary tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    ``sides`` holds a bitmask per node, with a bit set for each bin that goes to the right child.
    """

    features: np.ndarray
    sides: np.ndarray
    values: np.ndarray

    @classmethod
    def unsplit(cls) -> "Tree":
        sides = np.zeros((MAX_LEAVES - 1, MAX_BINS // 8), np.uint8)
        return cls(
            np.full(MAX_LEAVES - 1, NO_SPLIT), sides, np.zeros(2 * MAX_LEAVES - 1)
        )

    def splits(self) -> list[tuple[int, int, np.ndarray]]:
        """Return ``(node, feature, goes_right)`` for each split in level order, with a 0/1 flag per bin."""
        nodes = np.flatnonzero(self.features != NO_SPLIT)
        return list(
            zip(
                nodes.tolist(),
                self.features[nodes].tolist(),
                np.unpackbits(self.sides[nodes], axis=1),
            )
        )

    def to_json(self) -> dict:
        return {
            "features": self.features.tolist(),
            "sides": self.sides.tobytes().hex(),
            "values": self.values.tolist(),
        }

    @classmethod
    def from_json(cls, data: dict) -> "Tree":
        sides = np.frombuffer(bytes.fromhex(data["sides"]), np.uint8).reshape(
            MAX_LEAVES - 1, -1
        )
        return cls(np.array(data["features"]), sides, np.array(data["values"]))


class HistogramTreeBuilder:
    """Grows ``tree`` level by level. Each ``deepen`` call takes the histograms of the nodes listed in ``wanted``.

    A histogram's rows are the sample count, the weight sum (if weighted) and the weighted target sum. Its columns are
    the bins of all features, concatenated. Bins of categorical features are sorted by mean target before splitting.
    """

    def __init__(
        self,
        edges: Sequence[np.ndarray],
        categorical_features: Sequence[int],
        leaf_rows: int,
    ):
        self.tree = Tree.unsplit()
        self.wanted = [0]
        self._parents = None
        self._leaf_rows = leaf_rows
        self._feature = np.repeat(
            np.arange(len(edges)), [len(bin_edges) + 1 for bin_edges in edges]
        )
        self._bins = list(
            starmap(
                slice,
                pairwise(
                    accumulate((len(bin_edges) + 1 for bin_edges in edges), initial=0)
                ),
            )
        )
        self._restarts = [bins.start for bins in self._bins[1:]]
        self._unordered = categorical_features

    def deepen(self, histograms: np.ndarray) -> None:
        nodes = self.wanted
        if self._parents is not None:
            sibling_hists = self._parents - histograms
            nodes = [*nodes, *(node + 1 if node % 2 else node - 1 for node in nodes)]
            histograms = np.concatenate(
                [histograms, sibling_hists * (sibling_hists[:, :1] > 0)]
            )
        totals = histograms[:, :, self._bins[0]].cumsum(axis=2)[:, :, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            self.tree.values[nodes] = totals[:, -1, 0] / totals[:, -2, 0]
            splits = list(self._cuts(histograms, totals))
        smaller_children = {
            i: self._split(nodes[i], histograms[i], *split) for i, *split in splits
        }
        self.wanted, self._parents = (
            list(smaller_children.values()),
            histograms[list(smaller_children)],
        )

    def _cuts(self, histograms: np.ndarray, totals: np.ndarray) -> Iterator[tuple]:
        """Yield ``(index, feature, left_bins, right_bins)`` for each histogram's best split, if it reduces the MSE."""
        left, bin_orders = histograms.copy(), {}
        for feature in self._unordered:
            feature_hists = histograms[:, :, self._bins[feature]]
            bin_orders[feature] = (feature_hists[:, -1] / feature_hists[:, -2]).argsort(
                axis=1, kind="stable"
            )
            left[:, :, self._bins[feature]] = np.take_along_axis(
                feature_hists, bin_orders[feature][:, None], axis=2
            )
        left[:, :, self._restarts] -= totals
        left.cumsum(axis=2, out=left)
        means = totals[:, -1] / totals[:, -2]
        gains = (left[:, -1] - left[:, -2] * means) ** 2 / (
            left[:, -2] * (totals[:, -2] - left[:, -2])
        )
        gains[
            (left[:, 0] < self._leaf_rows)
            | (left[:, 0] > totals[:, 0] - self._leaf_rows)
        ] = 0
        best_gains = gains.max(axis=1, keepdims=True)
        split_bins = (gains >= best_gains * (1 - GAIN_TOLERANCE)).argmax(axis=1)
        # Compare against epsilon: rounding error yields positive gains even when all targets are equal.
        for i in np.flatnonzero(
            best_gains > np.finfo(float).eps * totals[:, -2] * means**2
        ).tolist():
            feature = int(self._feature[split_bins[i]])
            bins = self._bins[feature]
            order = (
                bin_orders[feature][i]
                if feature in bin_orders
                else np.arange(bins.stop - bins.start)
            )
            n_left = split_bins[i] - bins.start + 1
            yield i, feature, order[:n_left], order[n_left:]

    def _split(
        self,
        node: int,
        hist: np.ndarray,
        feature: int,
        left_bins: np.ndarray,
        right_bins: np.ndarray,
    ) -> int:
        """Split the node and return the index of the child with fewer samples."""
        goes_right = np.ones(MAX_BINS, bool)
        feature_hist = hist[:, self._bins[feature]]
        goes_right[left_bins] = False
        child_totals = np.array(
            [
                feature_hist[:, left_bins].sum(axis=1),
                feature_hist[:, right_bins].sum(axis=1),
            ]
        ).T
        self.tree.features[node], self.tree.sides[node] = feature, np.packbits(
            goes_right
        )
        self.tree.values[2 * node + 1 : 2 * node + 3] = (
            child_totals[-1] / child_totals[-2]
        )
        return 2 * node + 1 + int(child_totals[0].argmin())


class TreeEnsembleScorer:
    """Sums the predictions of many trees without traversing them, based on QuickScorer (Lucchese et al., 2015).

    For each feature, bin and tree, a bitmask marks the leaves that remain reachable. ANDing a row's masks gives exactly
    one leaf per tree. A leaf above the maximum depth uses the bit of its leftmost descendant.
    """

    def __init__(self, edges: Sequence[np.ndarray], trees: Sequence[Tree]):
        self.edges = edges
        depths = np.repeat(np.arange(MAX_DEPTH + 1), 2 ** np.arange(MAX_DEPTH + 1))
        spans = MAX_LEAVES >> depths
        offsets = (np.arange(len(depths)) + 1) * spans - MAX_LEAVES
        prune_masks = ~np.array(
            [
                (2**span - 1) << bit
                for span, bit in zip(spans.tolist(), offsets.tolist())
            ],
            np.uint64,
        )
        self.leaves = np.ones(len(trees), np.uint64)
        self.values = np.array([np.full(MAX_LEAVES, tree.values[0]) for tree in trees])
        self.possible = {}
        for tree_idx, tree in enumerate(trees):
            for node, feature, goes_right in tree.splits():
                if feature not in self.possible:
                    self.possible[feature] = ~np.zeros(
                        (MAX_BINS, len(trees)), np.uint64
                    )
                children = slice(2 * node + 1, 2 * node + 3)
                self.possible[feature][:, tree_idx] &= prune_masks[
                    2 * node + 2 - goes_right
                ]
                self.values[tree_idx, offsets[children]] = tree.values[children]
                self.leaves[tree_idx] |= np.uint64(1 << int(offsets[2 * node + 2]))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Score each row, sharing mask lookups for features that are constant across consecutive rows.

        This speeds up rows exploded from a single record, such as one person's candidates.
        """
        bins = self._bins(rows)
        scores = np.empty(len(rows))
        constant_features, run_starts = _find_constant_runs(bins, len(rows))
        run_starts[::ROWS_PER_LOOKUP] = True
        for start in range(0, len(rows), ROWS_PER_LOOKUP):
            batch = slice(start, start + ROWS_PER_LOOKUP)
            start_indices = start + np.flatnonzero(run_starts[batch])
            run_masks = np.tile(self.leaves, (len(start_indices), 1))
            for feature in constant_features:
                run_masks &= self.possible[feature].take(
                    bins[feature][start_indices], axis=0
                )
            leaf_masks = run_masks.take(run_starts[batch].cumsum() - 1, axis=0)
            for feature in bins.keys() - constant_features:
                leaf_masks &= self.possible[feature].take(bins[feature][batch], axis=0)
            scores[batch] = self._totals(leaf_masks)
        return scores

    def with_swaps(self, rows: np.ndarray, donors: np.ndarray) -> np.ndarray:
        """Return each row's baseline score, then its score with each feature in turn replaced by its donor's value.

        Prefix and suffix ANDs of the feature masks are computed once and reused for all of a row's swaps.
        """
        bins = self._bins(rows)
        donor_bins = self._bins(donors)
        scores = np.empty((len(rows), 1 + rows.shape[1]))
        for start in range(0, len(rows), ROWS_PER_SWAP):
            batch = slice(start, start + ROWS_PER_SWAP)
            masks = {
                feature: lookup.take(bins[feature][batch], axis=0)
                for feature, lookup in self.possible.items()
            }
            prefix = np.tile(self.leaves, (len(scores[batch]), 1))
            *suffixes, baseline_masks = accumulate(
                reversed(masks.values()), np.bitwise_and, initial=prefix.copy()
            )
            scores[batch] = self._totals(baseline_masks)[:, None]
            for (feature, mask), other_masks in zip(masks.items(), reversed(suffixes)):
                changed = np.flatnonzero(
                    bins[feature][batch] != donor_bins[feature][batch]
                )
                other_masks &= prefix
                leaf_masks = self.possible[feature].take(
                    donor_bins[feature][start + changed], axis=0
                )
                leaf_masks &= other_masks.take(changed, axis=0)
                scores[start + changed, 1 + feature] = self._totals(leaf_masks)
                prefix &= mask
        return scores

    def _bins(self, rows: np.ndarray) -> dict[int, np.ndarray]:
        return {
            feature: self.edges[feature].searchsorted(rows[:, feature])
            for feature in self.possible
        }

    def _totals(self, leaf_masks: np.ndarray) -> np.ndarray:
        leaf_indices = np.bitwise_count(
            leaf_masks - np.uint64(1)
        ) + MAX_LEAVES * np.arange(len(self.leaves))
        return self.values.take(leaf_indices).sum(axis=1)


def _find_constant_runs(
    bins: Mapping[int, np.ndarray], n_rows: int
) -> tuple[set[int], np.ndarray]:
    """Return the features whose bins are all constant within runs of rows, and a boolean mask of the run starts."""
    changes = {
        feature: np.diff(feature_bins, prepend=-1) != 0
        for feature, feature_bins in bins.items()
    }
    constant_features = set()
    run_starts = np.zeros(n_rows, bool)
    for feature in sorted(changes, key=lambda f: np.count_nonzero(changes[f])):
        if MIN_RUN_LENGTH * np.count_nonzero(run_starts | changes[feature]) <= n_rows:
            constant_features.add(feature)
            run_starts |= changes[feature]
    return constant_features, run_starts
