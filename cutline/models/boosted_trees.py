"""Gradient-boosted trees that train the validation folds and the final model in the same passes over the data.

Losses, binning, splits and early stopping match Spark ML's GBTs, which need a shuffle for each level of each tree of
each model. Here a single shuffle-free job aggregates a level's histograms for all models, and only for the smaller
child of each split; the sibling follows by histogram subtraction. Driver result size is independent of the row count.
"""

import logging
import math
import statistics
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate, batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when

from cutline.domain import SEED
from cutline.models.binned_rows import (
    Block,
    DistributedBlocks,
    PartialSums,
    LocalBlocks,
)
from cutline.models.histogram_trees import (
    MAX_BINS,
    MAX_DEPTH,
    HistogramTreeBuilder,
    Tree,
    TreeEnsembleScorer,
    compute_bin_edges,
)
from cutline.models.training import (
    BOOSTING_ROWS_PER_TASK,
    MIN_ROWS_PER_LEAF,
    NO_ROWS_MESSAGE,
    ROUNDING_TOLERANCE,
    to_feature_matrix,
    compute_task_count,
)
from cutline.sources.files import Files

log = logging.getLogger(__name__)

TREES_FILE = "trees.json"
VALUES_PER_BLOCK = 1 << 21
# As in Spark ML, bin edges come from a sample of this many rows, or bins squared if larger. Trees train on all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class Boosting:
    """Estimator that fits up to ``rounds`` trees, minimising log loss for a binary label or else squared error."""

    rounds: int
    log_loss: bool = False
    depth: int = 5
    step: float = 0.1
    bins: int = 32
    leaf_rows: int = MIN_ROWS_PER_LEAF
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (
            0 < self.depth <= MAX_DEPTH
            and 1 < self.bins <= MAX_BINS
            and self.rounds > 0
            and self.leaf_rows > 0
        ):
            raise ValueError(
                f"Boosting takes positive settings, up to depth {MAX_DEPTH} and 2 to {MAX_BINS} bins."
            )

    def fit(
        self,
        rows: DataFrame,
        features: Column,
        label: str,
        validation_folds: Sequence[Column],
        categories: Mapping[int, int] | None = None,
        weight: str | None = None,
    ) -> tuple["BoostedTrees", list["BoostedTrees"]]:
        """Fit a final model on all rows, plus one model with each of the disjoint ``validation_folds`` held out.

        A fold model stops early once its validation loss stops improving. The final model uses their median tree
        count, or one tree if there are no folds to validate more. ``features`` is an array of doubles without nulls,
        and ``categories`` maps the index of each categorical feature (unordered, zero-based codes) to its cardinality.
        """
        return self.fit_subsets(
            rows, features, [None], label, validation_folds, categories, weight
        )[0]

    def fit_subsets(
        self,
        rows: DataFrame,
        features: Column,
        feature_subsets: Sequence[Sequence[int] | None],
        label: str,
        validation_folds: Sequence[Column],
        categories: Mapping[int, int] | None = None,
        weight: str | None = None,
    ) -> list[tuple["BoostedTrees", list["BoostedTrees"]]]:
        """Return the result of ``fit`` for each subset of feature indices, sharing all passes over the data.

        ``None`` selects all features. A subset's models expect an array of only its features, in subset order.
        """
        spark, categories, n_rows, n_folds = (
            rows.sparkSession,
            categories or {},
            rows.count(),
            len(validation_folds),
        )
        if not n_rows:
            raise ValueError(NO_ROWS_MESSAGE)
        train_df = rows.select(
            features.alias("features"),
            col(label).cast("double").alias("label"),
            (col(weight) if weight else lit(1)).cast("double").alias("weight"),
            coalesce(
                *[
                    when(in_fold, fold_id)
                    for fold_id, in_fold in enumerate(validation_folds)
                ],
                lit(-1),
            ).alias("fold"),
        )
        edges = self._edges(train_df, n_rows, n_folds, categories)
        feature_subsets = [
            range(len(edges[0])) if subset is None else subset
            for subset in feature_subsets
        ]
        n_tasks = compute_task_count(spark, n_rows, BOOSTING_ROWS_PER_TASK)
        partitioned_df = (
            train_df.coalesce(n_tasks)
            if train_df.rdd.getNumPartitions() >= n_tasks
            else train_df.repartition(n_tasks)
        )
        row_dtype = _build_row_dtype(len(edges[0]), len(feature_subsets) * len(edges))
        encoded_df = partitioned_df.mapInArrow(
            partial(_encode_batches, row_dtype), "records binary"
        )
        blocks = encoded_df.rdd.mapPartitions(
            partial(self._blocks, edges, feature_subsets, weight is not None, row_dtype)
        )
        # Boosters are indexed by subset, then by fold, with each subset's final model last.
        boosters = list(product(feature_subsets, edges))
        booster_edges = [
            [fold_edges[feature] for feature in subset]
            for subset, fold_edges in boosters
        ]
        categorical_indices = [
            [i for i, feature in enumerate(subset) if feature in categories]
            for subset, _ in boosters
        ]
        train = partial(self._grow, booster_edges, categorical_indices, n_folds)
        if n_tasks == 1:
            ensembles = blocks.mapPartitions(
                lambda partition: train(LocalBlocks(partition))
            ).collect()
        else:
            with closing(DistributedBlocks(spark, blocks)) as cached_blocks:
                ensembles = train(cached_blocks)
        models = (
            BoostedTrees(bin_edges, trees, self.log_loss)
            for bin_edges, trees in zip(booster_edges, ensembles)
        )
        results = [
            (final_model, fold_models)
            for *fold_models, final_model in batched(models, n_folds + 1)
        ]
        for final_model, _ in results:
            log.info(
                "Boosting kept %d trees on %d rows in %d tasks.",
                len(final_model.trees),
                n_rows,
                n_tasks,
            )
        return results

    def _edges(
        self,
        train_df: DataFrame,
        n_rows: int,
        n_folds: int,
        categories: Mapping[int, int],
    ) -> list[list]:
        """Compute bin edges per booster and feature from that booster's training rows, with one bin per category."""
        fraction = min(1.0, max(self.bins**2, BIN_EDGE_SAMPLE_ROWS) / n_rows)
        sample = train_df.sample(fraction=fraction, seed=self.seed).toArrow()
        values = to_feature_matrix(sample["features"].combine_chunks())
        weights = sample["weight"].to_numpy()
        fold_ids = sample["fold"].to_numpy()

        def compute_edges(feature: int, rows: np.ndarray) -> np.ndarray:
            if feature in categories:
                return np.arange(categories[feature] - 1) + 0.5
            return compute_bin_edges(values[rows, feature], weights[rows], self.bins)

        return [
            [
                compute_edges(feature, fold_ids != booster)
                for feature in range(values.shape[1])
            ]
            for booster in range(n_folds + 1)
        ]

    def _blocks(
        self,
        edges: Sequence[Sequence[np.ndarray]],
        feature_subsets: Sequence[Sequence[int]],
        is_weighted: bool,
        layout: np.dtype,
        records: Iterable[Row],
    ) -> Iterator[Block]:
        """Bin each batch of rows and yield one block per feature subset."""
        merged_edges = [
            np.unique(np.concatenate(feature_edges)) for feature_edges in zip(*edges)
        ]
        bin_starts = [
            [
                np.append(0, merged.searchsorted(feature_edges) + 1)
                for merged, feature_edges in zip(merged_edges, fold_edges)
            ]
            for fold_edges in edges
        ]
        for batch in _decode_batches(
            layout, records, math.ceil(VALUES_PER_BLOCK / len(merged_edges))
        ):
            bin_indices = [
                merged.searchsorted(values)
                for merged, values in zip(merged_edges, batch["values"].T)
            ]
            labels = (
                (2 * batch["label"] - 1).astype(np.int8)
                if self.log_loss
                else batch["label"].copy()
            )
            weights = batch["weight"].copy() if is_weighted else None
            for subset_index, subset in enumerate(feature_subsets):
                first_booster = subset_index * len(edges)
                *offsets, n_cells = accumulate(
                    (len(merged_edges[feature]) + 1 for feature in subset), initial=0
                )
                starts = {
                    booster: [
                        offset + fold_starts[feature]
                        for offset, feature in zip(offsets, subset)
                    ]
                    for booster, fold_starts in enumerate(bin_starts, first_booster)
                }
                cells = np.column_stack(
                    [
                        offset + bin_indices[feature]
                        for offset, feature in zip(offsets, subset)
                    ]
                )
                cells = cells.astype(np.min_scalar_type(n_cells))
                fold_ids = np.where(
                    batch["fold"] < 0, -1, batch["fold"] + first_booster
                )
                yield Block(
                    cells, n_cells, starts, labels, weights, fold_ids, self.log_loss, {}
                )

    def _grow(
        self,
        edges: Sequence,
        categorical_indices: Sequence[Sequence[int]],
        n_folds: int,
        blocks: DistributedBlocks | LocalBlocks,
    ) -> list[list[Tree]]:
        """Train each booster's trees. A round's first pass also computes the previous round's validation loss."""
        final_boosters = range(n_folds, len(edges), n_folds + 1)
        ensembles = [[] for _ in edges]
        best_loss = [math.inf] * len(edges)
        tree_limits = [self.rounds] * len(edges)
        active, root_histograms = list(range(len(edges))), {}
        while active:
            builders = {
                booster: HistogramTreeBuilder(
                    edges[booster], categorical_indices[booster], self.leaf_rows
                )
                for booster in active
            }
            to_validate = [
                booster
                for booster in active
                if booster not in final_boosters and ensembles[booster]
            ]
            if root_histograms:
                sums = blocks.total(
                    partial(_compute_targets_and_losses, active, to_validate)
                )
                for booster in active:
                    root_histograms[booster][0, -1] = sums[booster]
            else:
                root_histograms = blocks.total(
                    partial(_histograms, _get_pending_nodes(builders))
                )
            for booster in to_validate:
                loss = np.divide(*sums[booster, "loss"])
                if best_loss[booster] - loss < ROUNDING_TOLERANCE * max(loss, 0.01):
                    tree_limits[booster] = len(ensembles[booster]) - 1
                best_loss[booster] = loss
            for final_booster in final_boosters:
                tree_limits[final_booster] = statistics.median_high(
                    tree_limits[final_booster - n_folds : final_booster] or [1]
                )
            active = [
                booster
                for booster in active
                if len(ensembles[booster]) < tree_limits[booster]
            ]
            pending = {booster: builders[booster] for booster in active}
            for level in range(self.depth):
                sums = (
                    blocks.total(partial(_histograms, _get_pending_nodes(pending)))
                    if level and pending
                    else root_histograms
                )
                for booster, tree in pending.items():
                    tree.deepen(sums[booster])
                pending = {
                    booster: builder
                    for booster, builder in pending.items()
                    if builder.wanted
                }
            for booster in active:
                tree = builders[booster].tree
                ensembles[booster].append(
                    replace(
                        tree,
                        values=tree.values * (self.step if ensembles[booster] else 1),
                    )
                )
            if active:
                blocks.update(
                    partial(
                        Block.after,
                        trees={booster: ensembles[booster][-1] for booster in active},
                    )
                )
        return [trees[:limit] for trees, limit in zip(ensembles, tree_limits)]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted additive tree ensemble, with the bin ``edges`` of each feature."""

    edges: Sequence[np.ndarray]
    trees: Sequence[Tree]
    log_loss: bool

    def predict(self, spark: SparkSession, features: Column) -> Column:
        """Return the positive-class probability for a log loss model, otherwise the predicted label."""
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def predict_udf(rows: pa.Array) -> pa.Array:
            return pa.array(
                (
                    broadcast_model.value._predictions(to_feature_matrix(rows))
                    if len(rows)
                    else []
                ),
                pa.float64(),
            )

        return predict_udf(features)

    def predict_swaps(
        self, spark: SparkSession, features: Column, donor: Column
    ) -> Column:
        """Return an array of the baseline prediction, then one per feature with its value taken from ``donor``."""
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("array<double>")
        def predict_swaps_udf(rows: pa.Array, donors: pa.Array) -> pa.Array:
            if not len(rows):
                return pa.array([], pa.list_(pa.float64()))
            predictions = broadcast_model.value._from_scores(
                broadcast_model.value._sum.with_swaps(
                    to_feature_matrix(rows), to_feature_matrix(donors)
                )
            )
            return pa.ListArray.from_arrays(
                np.arange(0, predictions.size + 1, predictions.shape[1], np.int32),
                predictions.ravel(),
            )

        return predict_swaps_udf(features, donor)

    def save(self, spark: SparkSession, folder: str) -> None:
        edges = [feature_edges.tolist() for feature_edges in self.edges]
        trees = [tree.to_json() for tree in self.trees]
        payload = {"edges": edges, "trees": trees, "log_loss": self.log_loss}
        Files(spark, folder).write_json(f"{folder}/{TREES_FILE}", payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedTrees":
        payload = Files(spark, folder).read_json(f"{folder}/{TREES_FILE}")
        return cls(
            list(map(np.array, payload["edges"])),
            list(map(Tree.from_json, payload["trees"])),
            payload["log_loss"],
        )

    @cached_property
    def _sum(self) -> TreeEnsembleScorer:
        return TreeEnsembleScorer(self.edges, self.trees)

    def _predictions(self, rows: np.ndarray) -> np.ndarray:
        return self._from_scores(self._sum(rows))

    def _from_scores(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * scores)) if self.log_loss else scores


def _build_row_dtype(n_features: int, n_boosters: int) -> np.dtype:
    fold_dtype = np.min_scalar_type(-n_boosters)
    return np.dtype(
        [
            ("values", float, (n_features,)),
            ("label", float),
            ("weight", float),
            ("fold", fold_dtype),
        ]
    )


def _encode_batches(
    layout: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise each batch to one binary value, so it reaches the RDD without creating a Python object per number."""
    for batch in filter(len, batches):
        rows = np.empty(len(batch), layout)
        rows["values"] = to_feature_matrix(batch["features"])
        for name in ("label", "weight", "fold"):
            rows[name] = batch[name].to_numpy(zero_copy_only=False)
        yield pa.record_batch({"records": pa.array([rows.tobytes()], pa.binary())})


def _decode_batches(
    layout: np.dtype, records: Iterable[Row], n_rows: int
) -> Iterator[np.ndarray]:
    """Deserialise records into batches of ``n_rows`` regardless of input batch size. The last may be smaller."""
    buffer = bytearray()
    batch_bytes = n_rows * layout.itemsize
    for (chunk,) in records:
        buffer += chunk
        while len(buffer) >= batch_bytes:
            yield np.frombuffer(buffer[:batch_bytes], layout)
            del buffer[:batch_bytes]
    if buffer:
        yield np.frombuffer(buffer, layout)


def _get_pending_nodes(
    builders: Mapping[int, HistogramTreeBuilder],
) -> dict[int, tuple[Tree, list[int]]]:
    return {
        booster: (builder.tree, builder.wanted) for booster, builder in builders.items()
    }


def _histograms(
    wanted: Mapping[int, tuple[Tree, list[int]]], block: Block
) -> PartialSums:
    return {
        booster: block.histograms(booster, *wanted[booster])
        for booster in wanted
        if booster in block.starts
    }


def _compute_targets_and_losses(
    active: Sequence[int], validated: Sequence[int], block: Block
) -> PartialSums:
    losses = {
        (booster, "loss"): block.held_out_loss(booster)
        for booster in validated
        if booster in block.starts
    }
    return losses | block.root_targets(
        [booster for booster in active if booster in block.starts]
    )
