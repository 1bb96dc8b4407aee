import pickle
import tracemalloc
from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest

from cutline.models import binned_rows
from cutline.models.binned_rows import Block, DistributedBlocks
from cutline.models.histogram_trees import MAX_LEAVES, MAX_BINS, Tree


def block(seed: int, n_rows: int = 50_000) -> Block:
    rng = np.random.default_rng(seed)
    cells = rng.integers(0, 900, (n_rows, 5), np.uint16)
    labels = rng.normal(size=n_rows)
    return Block(cells, 900, {}, labels, None, np.zeros(n_rows, np.int8), False, {})


@pytest.mark.parametrize("fan_in", [2, 24])
def test_blocks_are_cached_as_small_records_and_aggregated_correctly(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(binned_rows, "FAN_IN", fan_in)
    blocks = list(map(block, range(4)))
    with closing(
        DistributedBlocks(spark, spark.sparkContext.parallelize(blocks, 3))
    ) as cached:
        cached.update(lambda blk: replace(blk, scores={0: 2 * blk.labels}))
        sums = cached.total(
            lambda blk: {"cells": blk.cells.astype(float), "scores": blk.scores[0]}
        )
        assert (
            cached._blocks.map(lambda record: len(pickle.dumps(record))).max() < 200_000
        )
    assert np.array_equal(sums["cells"], sum(blk.cells for blk in blocks))
    assert np.allclose(
        sums["scores"], sum(2 * blk.labels for blk in blocks), rtol=0, atol=1e-12
    )


def test_sparse_histograms_are_compressed_losslessly():
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.3, (16, 3000)).astype(float)
    counts[0, :3] = 255, 256, 2**40
    histograms = np.stack([counts, counts * rng.normal(size=counts.shape)], axis=1)
    packed = list(binned_rows._pack_sums({0: histograms, "none": np.zeros(2)}))
    assert len(pickle.dumps(packed)) < histograms.nbytes / 4
    merged = binned_rows._merge_packed_sums(packed * 2)
    assert np.array_equal(merged[0], 2 * histograms) and merged["none"].tolist() == [
        0,
        0,
    ]


def test_block_histograms_match_per_row_tree_traversal():
    rng = np.random.default_rng(2)
    tree = Tree.unsplit()
    bins = rng.integers(0, 40, (5000, 2))
    labels = rng.normal(size=5000)
    fold_ids = rng.integers(0, 3, 5000)
    tree.features[:], tree.values[:] = rng.integers(0, 2, MAX_LEAVES - 1), rng.normal(
        size=len(tree.values)
    )
    threshold_masks = np.arange(MAX_BINS) > rng.integers(5, 35, (MAX_LEAVES - 1, 1))
    goes_right = np.where(
        tree.features[:, None], rng.random(threshold_masks.shape) < 0.5, threshold_masks
    )
    tree.sides[:], node_ids = np.packbits(goes_right, axis=1), np.zeros(len(bins), int)
    for _ in range(6):
        node_ids = (
            2 * node_ids
            + 1
            + goes_right[node_ids, bins[np.arange(len(bins)), tree.features[node_ids]]]
        )
    cells = (bins + [0, 40]).astype(np.uint8)
    bin_starts = dict.fromkeys([0, 1], np.arange(80).reshape(2, 40))
    row_block = Block(cells, 80, bin_starts, labels, None, fold_ids, False, {}).after(
        {0: tree, 1: tree}
    )
    assert np.array_equal(row_block.scores[0], tree.values[node_ids])

    def compute_histogram(mask: np.ndarray) -> list[np.ndarray]:
        targets = 2 * (labels - tree.values[node_ids])[mask]
        return [
            np.bincount(cells[mask].ravel(), weights, 80)
            for weights in (None, targets.repeat(2))
        ]

    nodes = list(range(126, 62, -3))
    assert np.allclose(
        row_block.histograms(0, tree, nodes),
        [compute_histogram((node_ids == node) & (fold_ids != 0)) for node in nodes],
    )
    assert np.allclose(
        list(row_block.root_targets([0, 1]).values()),
        [compute_histogram(fold_ids != fold)[1] for fold in (0, 1)],
    )


def test_categorical_split_uses_bounded_memory_per_row():
    n_rows, tree = 200_001, Tree.unsplit()
    cells = (np.arange(n_rows) % 200).astype(np.uint8)[:, None]
    tree.features[0], tree.sides[0] = 0, np.packbits(np.arange(MAX_BINS) != 7)
    row_block = Block(
        cells,
        200,
        {0: [np.arange(200)]},
        np.ones(n_rows),
        None,
        np.ones(n_rows, np.int8),
        False,
        {},
    )
    tracemalloc.start()
    try:
        counts = row_block.histograms(0, tree, [1])[0, 0]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts[7] == counts.sum() == 1000
    assert peak_bytes < 8 * n_rows
