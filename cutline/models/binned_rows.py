"""Training rows stored as cached blocks of binned features, used to aggregate histograms for multiple boosters."""

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, reduce
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from cutline.models.histogram_trees import Tree
from cutline.runtime import shared_folder
from cutline.sources.files import Files

UPDATES_PER_CHECKPOINT = 20
# With more tasks than this, partial sums are tree-aggregated on the executors before being collected.
FAN_IN = 24
# Sized so that each batch fits in the CPU cache.
VALUES_PER_BINCOUNT = 1 << 16
ROWS_PER_TRANSPOSE = 1024
# Each task buffers a cached record in full, several times, when sending it to Python. Small records reuse the buffers.
CHUNK_BYTES = 1 << 17
# Records are already serialized; any other storage level would compress them and then decompress them on every pass.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Just below the upper limit of glibc's dynamic mmap threshold.
MALLOC_WARMUP_BYTES = 30 << 20

PartialSums = dict[object, np.ndarray]


@dataclass(frozen=True)
class Block:
    """A block of training rows with each booster's current ``scores``. Booster ``n`` holds out rows with ``fold`` n.

    The union of all boosters' bin edges divides each feature into cells, numbered consecutively across features.
    ``cells`` holds each row's cell indices, and ``starts`` holds the first cell of each bin, by booster and feature.
    With ``log_loss``, labels are -1 and 1, and a score is half the log odds.
    """

    cells: np.ndarray
    n_cells: int
    starts: Mapping[int, Sequence[np.ndarray]]
    labels: np.ndarray
    weights: np.ndarray | None
    fold: np.ndarray
    log_loss: bool
    scores: Mapping[int, np.ndarray]

    def histograms(self, booster: int, tree: Tree, nodes: Sequence[int]) -> np.ndarray:
        """Return the histograms of the given nodes in the format ``HistogramTreeBuilder`` expects."""
        return np.array(
            [
                self._histogram(booster, rows, counted=True)
                for rows in self._members(booster, tree, nodes)
            ]
        )

    def root_targets(self, boosters: Sequence[int]) -> PartialSums:
        """Return the target sums (last row) of each booster's root histogram. The other rows are the same for every tree."""
        return {
            booster: self._histogram(
                booster, np.flatnonzero(self.fold != booster), counted=False
            )[-1]
            for booster in boosters
        }

    def held_out_loss(self, booster: int) -> np.ndarray:
        """Return the total weighted loss and total weight of the booster's held-out rows."""
        rows = np.flatnonzero(self.fold == booster)
        labels = self.labels[rows]
        scores = self.scores[booster][rows]
        losses = (
            2 * np.logaddexp(0, -2 * labels * scores)
            if self.log_loss
            else (labels - scores) ** 2
        )
        weights = np.ones(len(rows)) if self.weights is None else self.weights[rows]
        return np.array([(losses * weights).sum(), weights.sum()])

    def after(self, trees: Mapping[int, Tree]) -> "Block":
        """Return a copy with each tree's predictions added to its booster's scores.

        Boosters missing from ``trees`` have finished training, so their scores are dropped.
        """
        scores = {
            booster: self.scores.get(booster, 0)
            + tree.values.take(self._leaves(booster, tree))
            for booster, tree in trees.items()
            if booster in self.starts
        }
        return replace(self, scores=scores)

    @cached_property
    def _columns(self) -> np.ndarray:
        columns = np.empty(self.cells.shape[::-1], self.cells.dtype)
        for start in range(0, len(self.cells), ROWS_PER_TRANSPOSE):
            columns[:, start : start + ROWS_PER_TRANSPOSE] = self.cells[
                start : start + ROWS_PER_TRANSPOSE
            ].T
        return columns

    def _histogram(self, booster: int, rows: np.ndarray, counted: bool) -> np.ndarray:
        n_features = self.cells.shape[1]
        sums = np.zeros((2 if self.weights is None else 3, self.n_cells))
        batch_size = math.ceil(VALUES_PER_BINCOUNT / n_features)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            cells = self.cells.take(batch_rows, axis=0).ravel().astype(np.intp)
            if counted:
                sums[0] += np.bincount(cells, None, self.n_cells)
            for stat_sums, stat_values in zip(
                sums[1:], self._amounts(booster, batch_rows)
            ):
                stat_sums += np.bincount(
                    cells, stat_values.repeat(n_features), self.n_cells
                )
        return np.add.reduceat(sums, np.concatenate(self.starts[booster]), axis=1)

    def _amounts(self, booster: int, rows: np.ndarray) -> list[np.ndarray]:
        """Return the per-row histogram statistics other than the count: targets, or weights and weighted targets."""
        targets = self._targets(booster, rows)
        if self.weights is None:
            return [targets]
        weights = self.weights.take(rows)
        return [weights, weights * targets]

    def _targets(self, booster: int, rows: np.ndarray) -> np.ndarray:
        """Return the labels for the first tree, and the negative gradient of the loss for later trees."""
        labels = self.labels.take(rows)
        if booster not in self.scores:
            return labels.astype(float)
        scores = self.scores[booster].take(rows)
        return (
            4 * labels / (1 + np.exp(2 * labels * scores))
            if self.log_loss
            else 2 * (labels - scores)
        )

    def _members(
        self, booster: int, tree: Tree, nodes: Sequence[int]
    ) -> list[np.ndarray]:
        """Return the indices of the booster's training rows in each of the given leaf nodes."""
        leaf_masks = self._walk(booster, tree, self.fold != booster)
        rows_by_leaf = {
            leaf: mask.nonzero()[0] for leaf, mask in leaf_masks if leaf in nodes
        }
        return [rows_by_leaf[node] for node in nodes]

    def _leaves(self, booster: int, tree: Tree) -> np.ndarray:
        """Return the leaf ID of each row."""
        leaf_ids = np.zeros(len(self.labels), np.uint8)
        for leaf, mask in self._walk(booster, tree, np.ones(len(leaf_ids), bool)):
            leaf_ids += mask.view(np.uint8) * leaf
        return leaf_ids

    def _walk(
        self, booster: int, tree: Tree, root_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with its row mask. Boolean operations on full masks are faster than gathering a node's rows."""
        splits = tree.splits()
        starts = self.starts[booster]
        stack = [(0, root_mask)]
        categorical_splits = self._category_turns(booster, splits)
        thresholds = {
            node: (feature, goes_right.argmax()) for node, feature, goes_right in splits
        }
        while stack:
            node, mask = stack.pop()
            if node in categorical_splits:
                right_mask = np.bitwise_and(*categorical_splits[node]) != 0
            elif node in thresholds:
                feature, first_right_bin = thresholds[node]
                right_mask = self._columns[feature] >= int(
                    starts[feature][first_right_bin]
                )
            else:
                yield node, mask
                continue
            right_mask &= mask
            mask ^= right_mask
            stack += (2 * node + 1, mask), (2 * node + 2, right_mask)

    def _category_turns(
        self, booster: int, splits: Iterable[tuple]
    ) -> dict[int, tuple[np.ndarray, int]]:
        """Map each non-threshold split to a byte of flags per row and the bitmask that selects rows going right.

        Only categorical features have such splits, and their cells map one-to-one to bins. Splits are bit-packed so
        that one table lookup evaluates eight of them.
        """
        splits_by_feature = defaultdict(list)
        flags_by_node = {}
        for node, feature, goes_right in splits:
            if not goes_right[goes_right.argmax() :].all():
                splits_by_feature[feature].append((node, goes_right))
        for feature, feature_splits in splits_by_feature.items():
            bins = (
                (self._columns[feature] - int(self.starts[booster][feature][0]))
                .astype(np.uint8)
                .tobytes()
            )
            for batch in batched(feature_splits, 8):
                nodes, goes_right = zip(*batch)
                flags = np.frombuffer(
                    bins.translate(np.packbits(goes_right, axis=0, bitorder="little")),
                    np.uint8,
                )
                flags_by_node |= {
                    node: (flags, 1 << bit_index)
                    for bit_index, node in enumerate(nodes)
                }
        return flags_by_node


class DistributedBlocks:
    """Blocks cached on the executors. Periodic checkpoints keep the RDD lineage short across updates."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        _raise_malloc_threshold()
        self._files = Files(spark, shared_folder(spark))
        self._blocks = blocks.mapPartitions(_serialize_blocks).persist(
            CACHE_STORAGE_LEVEL
        )
        n_tasks = blocks.getNumPartitions()
        self._widths = [
            math.ceil(n_tasks / FAN_IN**level)
            for level in range(1, math.ceil(math.log(n_tasks, FAN_IN)))
        ]
        self._outdated = []
        self._own_checkpoints = []
        self._updates = 0

    def total(self, compute_sums: Callable[[Block], PartialSums]) -> PartialSums:
        packed_rdd = self._blocks.mapPartitions(
            lambda partition: _pack_sums(
                reduce(
                    _merge_sums, map(compute_sums, _deserialize_blocks(partition)), {}
                )
            )
        )
        for n_groups in self._widths:
            packed_rdd = _merge_sums_in_groups(packed_rdd, n_groups)
        sums = _merge_packed_sums(packed_rdd.collect())
        if self._outdated and self._blocks.isCheckpointed():
            self._own_checkpoints.append(self._blocks.getCheckpointFile())
        self._release(keep=1)
        return sums

    def update(self, transform: Callable[[Block], Block]) -> None:
        self._outdated.append(self._blocks)
        self._blocks = (
            self._blocks.mapPartitions(_deserialize_blocks)
            .map(transform)
            .mapPartitions(_serialize_blocks)
            .persist(CACHE_STORAGE_LEVEL)
        )
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 1:
            self._blocks.checkpoint()

    def close(self) -> None:
        self._outdated.append(self._blocks)
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()
        while len(self._own_checkpoints) > keep:
            self._files.remove(self._own_checkpoints.pop(0))


class LocalBlocks:
    """In-memory blocks of a single-partition table, whose task needs no cross-task aggregation or further Spark jobs."""

    def __init__(self, blocks: Iterable[Block]):
        self._blocks = list(blocks)

    def total(self, compute_sums: Callable[[Block], PartialSums]) -> PartialSums:
        return reduce(_merge_sums, map(compute_sums, self._blocks), {})

    def update(self, transform: Callable[[Block], Block]) -> None:
        self._blocks = list(map(transform, self._blocks))


def _serialize_blocks(blocks: Iterable[Block]) -> Iterator:
    """Serialize each block as a pickled header followed by its large arrays as out-of-band byte chunks."""
    large_buffers = []

    def buffer_callback(buffer: pickle.PickleBuffer) -> bool:
        if not (in_band := buffer.raw().nbytes <= CHUNK_BYTES):
            large_buffers.append(buffer.raw())
        return in_band

    for block in blocks:
        large_buffers.clear()
        header = pickle.dumps(
            block, pickle.HIGHEST_PROTOCOL, buffer_callback=buffer_callback
        )
        yield header, [len(buffer) for buffer in large_buffers]
        for buffer in large_buffers:
            yield from (
                bytes(buffer[start : start + CHUNK_BYTES])
                for start in range(0, len(buffer), CHUNK_BYTES)
            )


def _deserialize_blocks(records: Iterable) -> Iterator[Block]:
    _freeze_gc()
    records = iter(records)
    for header, sizes in records:
        buffers = [np.empty(size, np.uint8) for size in sizes]
        for remaining in map(memoryview, buffers):
            while remaining:
                chunk = next(records)
                remaining[: len(chunk)] = chunk
                remaining = remaining[len(chunk) :]
        yield pickle.loads(header, buffers=buffers)


@cache
def _freeze_gc() -> None:
    """Exclude existing objects, such as imported modules, from garbage collection.

    A worker runs a collection after every task and a fit has thousands of tasks, so rescanning them is costly.
    """
    gc.collect()
    gc.freeze()


def _raise_malloc_threshold() -> None:
    """Raise glibc's dynamic malloc thresholds by allocating and freeing a large buffer.

    The sums for each tree level take megabytes, which glibc would otherwise return to the OS and fault back in page
    by page. It retains up to twice the largest allocation freed so far. The buffer is never written to, so it uses
    no physical memory.
    """
    np.empty(MALLOC_WARMUP_BYTES, np.uint8)


def _pack_sums(sums: PartialSums) -> Iterator[tuple]:
    """Encode sums sparsely, storing small integers as uint8. Deep in a tree, most bins have few or no rows."""
    for key, array in sums.items():
        nonzero_mask = array != 0
        values = array.ravel().compress(nonzero_mask.ravel())
        uint8_values = values.clip(0, np.iinfo(np.uint8).max).astype(np.uint8)
        needs_float = uint8_values != values
        yield key, array.shape, np.packbits(
            nonzero_mask
        ), uint8_values * ~needs_float, values.compress(needs_float)


def _merge_packed_sums(packed_sums: Iterable[tuple]) -> PartialSums:
    sums = {}
    for key, shape, nonzero_bitmap, uint8_values, float_values in packed_sums:
        values = uint8_values.astype(float)
        values[np.flatnonzero(uint8_values == 0)] = float_values
        if key not in sums:
            sums[key] = np.zeros(shape)
        np.add.at(
            sums[key].reshape(-1),
            np.flatnonzero(np.unpackbits(nonzero_bitmap).view(bool)),
            values,
        )
    return sums


def _merge_sums_in_groups(packed_rdd: RDD, n_groups: int) -> RDD:
    keyed_rdd = packed_rdd.mapPartitionsWithIndex(
        lambda index, partition: ((index % n_groups, sums) for sums in partition)
    )
    return (
        keyed_rdd.partitionBy(n_groups)
        .values()
        .mapPartitions(lambda partition: _pack_sums(_merge_packed_sums(partition)))
    )


def _merge_sums(some: PartialSums, others: PartialSums) -> PartialSums:
    return some | {
        key: some[key] + sums if key in some else sums for key, sums in others.items()
    }
