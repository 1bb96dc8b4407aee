"""Random forests of deep trees for binary classification.

The algorithm follows Spark ML: Poisson bootstrap sampling, a random feature subset per node, and Gini impurity. In
Spark ML, however, every task shuffles a histogram for every node, and deep trees have millions of nodes with few rows
each. Here Spark aggregates histograms only for large nodes. Once a node is small, its rows are shuffled once to a task
that builds the whole subtree. Only the trees are collected to the driver, and their size is bounded by their depth.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id

from cutline.domain import SEED
from cutline.models.boosted_trees import BIN_EDGE_SAMPLE_ROWS
from cutline.models.gini_trees import (
    DRAWS,
    NODE_DTYPE,
    TreeBuilder,
    compute_impurity_decreases,
    merge_subtrees,
    predict_class_probabilities,
)
from cutline.models.histogram_trees import MAX_BINS, NO_SPLIT, compute_bin_edges
from cutline.models.training import (
    MIN_ROWS_PER_LEAF,
    MAX_FOREST_ROWS_PER_TASK,
    NO_ROWS_MESSAGE,
    to_feature_matrix,
    compute_task_count,
)
from cutline.runtime import materialise

# Node IDs must fit in 32-bit integers.
MAX_FOREST_DEPTH = 29
BATCHES_PER_BLOCK = 10
# Each tree shuffles its own bootstrap sample, so this limits peak shuffle disk usage.
MAX_CONCURRENT_TREES = 20
# A task holds the rows of several subtrees, at one byte per feature, and builds the subtrees sequentially.
MAX_SAMPLES_PER_TASK = 4_000_000

# (tree ID, node ID)
NodeKey = tuple[int, int]


@dataclass(frozen=True)
class BaggingConfig:
    """Random forest hyperparameters. A node with more than ``branch_rows`` samples is never shuffled to one task."""

    trees: int
    depth: int
    bins: int
    leaf_rows: int = MIN_ROWS_PER_LEAF
    seed: int = SEED
    branch_rows: int = MAX_FOREST_ROWS_PER_TASK

    def __post_init__(self) -> None:
        if min(self.trees, self.leaf_rows, self.depth, self.bins - 1) < 1:
            raise ValueError("A forest takes positive settings and at least 2 bins.")
        if self.depth > MAX_FOREST_DEPTH or self.bins > MAX_BINS:
            raise ValueError(
                f"A forest takes up to depth {MAX_FOREST_DEPTH} and {MAX_BINS} bins."
            )

    def fit(self, df: DataFrame, features: Column, label: str) -> "Forest":
        """Fit a forest on ``features``, an array of doubles without nulls.

        The bootstrap samples depend on the partitioning and row order of ``df``.
        """
        if not (n_rows := df.count()):
            raise ValueError(NO_ROWS_MESSAGE)
        train_df = df.select(
            features.alias("features"), col(label).cast("tinyint").alias("outcome")
        )
        sample = train_df.sample(
            fraction=min(1.0, max(self.bins**2, BIN_EDGE_SAMPLE_ROWS) / n_rows),
            seed=self.seed,
        ).toArrow()
        values = to_feature_matrix(sample["features"].combine_chunks())
        edges = [
            compute_bin_edges(column, np.ones(len(column)), self.bins)[: self.bins - 1]
            for column in values.T
        ]
        binned_df = train_df.mapInArrow(partial(_blocks, edges), "rows binary")
        blocks = materialise(
            binned_df.withColumn("block", monotonically_increasing_id())
        ).rdd
        train = partial(self._grow, df.sparkSession, blocks, len(edges))
        return Forest(
            self,
            edges,
            [
                tree
                for tree_ids in batched(range(self.trees), MAX_CONCURRENT_TREES)
                for tree in train(tree_ids)
            ],
        )

    def _grow(
        self, spark: SparkSession, blocks: RDD, n_features: int, trees: Sequence[int]
    ) -> list[np.ndarray]:
        seeds = np.random.SeedSequence(self.seed).generate_state(self.trees, np.uint64)
        builders = {
            tree_id: TreeBuilder(
                seeds[tree_id], n_features, self.bins, self.depth, self.leaf_rows
            )
            for tree_id in trees
        }
        tree_parts = {tree_id: [np.zeros(0, NODE_DTYPE)] for tree_id in trees}
        large_nodes = [(tree_id, 0) for tree_id in trees]
        small_node_sizes = {}

        def get_node_rows(places: Sequence[NodeKey]) -> RDD:
            partial_trees = {
                tree_id: np.concatenate(parts) for tree_id, parts in tree_parts.items()
            }
            return blocks.flatMap(
                partial(_route_rows_to_nodes, builders, partial_trees, places)
            )

        while large_nodes:
            splits = _split_nodes(get_node_rows(large_nodes), builders, large_nodes)
            large_nodes = []
            for tree_id, (node, children) in splits:
                splittable = builders[tree_id].can_split(children)
                tree_parts[tree_id] += [node, children[~splittable]]
                for child in children[splittable]:
                    node_key = (tree_id, int(child["number"]))
                    n_samples = int(child["draws"].sum())
                    if n_samples > self.branch_rows:
                        large_nodes.append(node_key)
                    else:
                        small_node_sizes[node_key] = n_samples
        if small_node_sizes:
            # Assign subtrees round-robin in descending size order to balance the load across tasks.
            node_keys = sorted(small_node_sizes, key=small_node_sizes.get, reverse=True)
            n_tasks = compute_task_count(
                spark,
                sum(small_node_sizes.values()),
                self.branch_rows,
                MAX_SAMPLES_PER_TASK,
            )
            for tree_id, subtree in _grow_subtrees(
                get_node_rows(node_keys), builders, node_keys, n_tasks
            ):
                tree_parts[tree_id].append(subtree)
        return [merge_subtrees(parts) for parts in tree_parts.values()]


@dataclass(frozen=True)
class Forest:
    """A fitted forest of equally weighted trees, with the bin ``edges`` of each feature."""

    settings: BaggingConfig
    edges: Sequence[np.ndarray]
    trees: Sequence[np.ndarray]

    def importances(self) -> list[float]:
        """Return each feature's share of a tree's impurity decrease, averaged over the trees that have a split."""
        totals = np.zeros(len(self.edges))
        for tree in self.trees:
            decreases = np.bincount(
                tree["feature"].clip(0), compute_impurity_decreases(tree), len(totals)
            )
            totals += decreases / (decreases.sum() or 1)
        return (totals / (totals.sum() or 1)).tolist()

    def predict(self, spark: SparkSession, features: Column) -> Column:
        """Return the positive-class probability."""
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def predict_udf(rows: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value._probabilities(rows) if len(rows) else [],
                pa.float64(),
            )

        return predict_udf(features)

    def _probabilities(self, rows: pa.ListArray) -> np.ndarray:
        bins = _bin_features(self.edges, rows)
        votes = sum(predict_class_probabilities(tree, bins) for tree in self.trees)
        return votes[:, 1] / votes.sum(axis=1).clip(np.finfo(float).tiny)


def _bin_features(edges: Sequence[np.ndarray], rows: pa.ListArray) -> np.ndarray:
    return np.column_stack(
        [
            feature_edges.searchsorted(values)
            for feature_edges, values in zip(edges, to_feature_matrix(rows).T)
        ]
    ).astype(np.uint8)


def _blocks(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin the rows and pack them into one binary record per block, with bootstrap counts initialised to zero."""
    for block_batches in batched(filter(len, batches), BATCHES_PER_BLOCK):
        bins = np.concatenate(
            [_bin_features(edges, batch["features"]) for batch in block_batches]
        )
        labels = np.concatenate([batch["outcome"] for batch in block_batches]).astype(
            np.uint8
        )
        yield pa.record_batch(
            {"rows": [np.column_stack([bins, labels, np.zeros_like(labels)]).tobytes()]}
        )


def _route_rows_to_nodes(
    growers: Mapping[int, TreeBuilder],
    tops: Mapping[int, np.ndarray],
    places: Sequence[NodeKey],
    block: Row,
) -> Iterator[tuple[int, np.ndarray]]:
    """Route the block's bootstrap samples through the partially built trees in ``tops``.

    Yield the rows that reach each node in ``places``, keyed by that node's index in ``places``.
    """
    index_by_node = {node_key: index for index, node_key in enumerate(places)}
    for tree_id in {tree_id for tree_id, _ in places}:
        builder = growers[tree_id]
        partial_tree = tops[tree_id]
        rows = np.frombuffer(block["rows"], np.uint8).reshape(
            -1, builder.n_features + 2
        )
        bootstrap_counts = (
            np.random.default_rng([int(builder.key), block["block"]])
            .poisson(1, len(rows))
            .astype(np.uint8)
        )
        rows_by_node = {0: np.flatnonzero(bootstrap_counts > 0)}
        for node_id, feature, split_bin, _ in partial_tree[
            partial_tree["feature"] != NO_SPLIT
        ].tolist():
            row_indices = rows_by_node.pop(node_id)
            goes_right = rows[:, feature][row_indices] > split_bin
            rows_by_node[2 * node_id + 1], rows_by_node[2 * node_id + 2] = (
                row_indices.compress(~goes_right),
                row_indices.compress(goes_right),
            )
        for node_id, row_indices in rows_by_node.items():
            if (tree_id, node_id) in index_by_node:
                sampled_rows = rows.take(row_indices, axis=0)
                sampled_rows[:, DRAWS] = bootstrap_counts.take(row_indices)
                yield index_by_node[tree_id, node_id], sampled_rows


def _split_nodes(
    rows: RDD, growers: Mapping[int, TreeBuilder], places: Sequence[NodeKey]
) -> list[tuple]:
    def compute_histogram(keyed_rows: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        index, node_rows = keyed_rows
        tree_id, node_id = places[index]
        return index, growers[tree_id].histogram(node_id, node_rows)

    def split_node(keyed_histogram: tuple[int, np.ndarray]) -> tuple:
        index, histogram = keyed_histogram
        tree_id, node_id = places[index]
        return tree_id, growers[tree_id].split(np.array([node_id]), histogram)

    return _collect_and_clean_shuffle(
        rows.map(compute_histogram)
        .reduceByKey(np.add, min(len(places), rows.getNumPartitions()))
        .map(split_node)
    )


def _grow_subtrees(
    rows: RDD,
    growers: Mapping[int, TreeBuilder],
    places: Sequence[NodeKey],
    n_tasks: int,
) -> list[tuple]:
    def grow_subtree(group: tuple[int, Iterable[np.ndarray]]) -> tuple:
        index, row_chunks = group
        tree_id, node_id = places[index]
        return tree_id, growers[tree_id].branch(
            node_id, np.concatenate(list(row_chunks))
        )

    return _collect_and_clean_shuffle(rows.groupByKey(n_tasks).map(grow_subtree))


def _collect_and_clean_shuffle(shuffled_rdd: RDD) -> list:
    """Collect the RDD, then delete its shuffle files to free disk space."""
    results = shuffled_rdd.collect()
    shuffled_rdd.cleanShuffleDependencies()
    return results
