"""Exact Jaccard verification of candidate groups, producing link counts and spanning edges.

Each set is encoded as a delta: its symmetric difference from the group's pivot. Two sets have the same symmetric
difference as their deltas, and near-duplicates have short deltas. By the triangle inequality, sets close to the pivot
are all similar to each other, so they are counted without pairwise comparison. The rest are compared in tiles of
bounded size, where one matrix product gives every overlap. Pairs are never materialised as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cutline.llm.batches import Columns, add_arrow_columns, to_list_array, map_slices
from cutline.llm.components import find_component_roots
from cutline.llm.hot_keys import HotKeys
from cutline.llm.shingles import compute_shingle_sets
from cutline.llm.tables import checkpoint_to_shared_dir
from cutline.llm.text_arrays import factorise
from cutline.runtime import spread

# Target block size in delta entries. Each member adds MEMBER_WEIGHT, which caps a block at about 1,000 members.
BLOCK_WEIGHT = 1 << 18
MEMBER_WEIGHT = 256
MATMUL_BLOCK_COLUMNS = 2048


@dataclass(frozen=True)
class JaccardThreshold:
    """Tests whether two sets meet ``threshold``, using integer arithmetic so that a pair exactly on it matches."""

    threshold: float

    def __call__[Numbers: (Column, np.ndarray)](
        self, diff_size: Numbers, total_size: Numbers
    ) -> Numbers:
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return diff_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )


def verify_groups(
    members: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Verify candidate groups and return rows of (``id``, ``links``, ``reaches``).

    ``members`` has one row per set (``id``, ``text``, ``size``, ``copies``, ``component``), where ``component`` is the
    id of the group's pivot. Summing ``links`` by ``id`` gives the total copies of all other similar sets in the group.
    The edges from ``id`` to ``reaches`` have the same connected components as the full similarity graph.
    """
    is_similar = JaccardThreshold(threshold)
    members = checkpoint_to_shared_dir(members)
    hot_keys = HotKeys.among(members, "component")
    deltas = _compute_pivot_deltas(members, hot_keys, shingle_words)
    deltas = checkpoint_to_shared_dir(
        deltas.withColumn("close", is_similar(size("delta").cast("long"), col("size")))
    )

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, size("delta") + MEMBER_WEIGHT).otherwise(0))
            / BLOCK_WEIGHT
        )

    group_stats = deltas.groupBy("component").agg(
        F.sum(when(col("close"), col("copies"))).alias("close_copies"),
        count_blocks(col("close")).alias("close_blocks"),
        count_blocks(~col("close")).alias("far_blocks"),
    )
    with_stats = hot_keys.join(
        deltas, checkpoint_to_shared_dir(group_stats), "component", "id"
    )
    close_links = with_stats.filter("close").selectExpr(
        "id", "close_copies - copies AS links", "component AS reaches"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tiles = zip(batch["members"], batch["diagonal"].to_pylist(), strict=True)
            results = np.hstack(
                [
                    _compare_tile(tile.values, is_diagonal, is_similar)
                    for tile, is_diagonal in tiles
                ]
            )
            yield dict(zip(("id", "links", "reaches"), results, strict=True))

    return close_links.unionByName(
        map_slices(
            _build_tiles(with_stats), compare_tiles, "id long, links long, reaches long"
        )
    )


def _compute_pivot_deltas(
    members: DataFrame, hot_keys: HotKeys, shingle_words: int
) -> DataFrame:
    def compute_deltas(texts: pa.Array, pivots: pa.Array) -> Columns:
        encoded_pivots = pivots.dictionary_encode()
        pivot_sets = compute_shingle_sets(encoded_pivots.dictionary, shingle_words)
        pairs = zip(
            compute_shingle_sets(texts, shingle_words),
            encoded_pivots.indices.to_numpy(),
            strict=True,
        )
        deltas = [
            np.setxor1d(shingles, pivot_sets[idx], assume_unique=True).view(np.int64)
            for shingles, idx in pairs
        ]
        return {"delta": to_list_array(deltas)}

    pivots = members.filter("id = component").select(
        "component", col("text").alias("pivot")
    )
    with_pivot = hot_keys.join(members, pivots, "component", "id")
    return add_arrow_columns(
        with_pivot, compute_deltas, [col("text"), col("pivot")], "delta array<long>"
    ).drop("text", "pivot")


def _build_tiles(deltas: DataFrame) -> DataFrame:
    """Build one row per pair of blocks in a group, skipping close-close pairs. Far blocks are numbered first."""
    id_hash = xxhash64("id")
    is_close = col("close")
    far_blocks = col("far_blocks")
    block = when(is_close, far_blocks + pmod(id_hash, "close_blocks")).otherwise(
        pmod(id_hash, far_blocks)
    )
    n_partners = when(is_close, far_blocks).otherwise(far_blocks + col("close_blocks"))
    partner = explode(sequence(lit(0), n_partners - 1))
    exploded = deltas.filter(far_blocks > 0).select(
        "*", block.alias("block"), partner.alias("partner")
    )
    tile_members = exploded.select(
        "component",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        struct("id", "block", "size", "copies", "delta").alias("member"),
    )
    keys = "component", "low", "high"
    tiles = (
        spread(tile_members, *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list("member")).alias("members"))
    )
    return tiles.filter(size("members") > 1).select(
        "members", (col("low") == col("high")).alias("diagonal")
    )


def _compare_tile(
    members: pa.StructArray, is_diagonal: bool, is_similar: JaccardThreshold
) -> np.ndarray:
    """Return the id, link count and component root id of each member that has a link.

    Off-diagonal tiles only link members of different blocks.
    """
    *numeric_columns, deltas = members.flatten()
    ids, blocks, sizes, copies = (column.to_numpy() for column in numeric_columns)
    overlaps = _count_pairwise_overlaps(deltas)
    lengths = deltas.value_lengths().to_numpy().astype(np.int64)
    adjacency = is_similar(
        lengths[:, None] + lengths - 2 * overlaps, sizes[:, None] + sizes
    )
    adjacency &= ids[:, None] != ids if is_diagonal else blocks[:, None] != blocks
    roots = find_component_roots(len(ids), lambda node, others: adjacency[node, others])
    return np.stack([ids, adjacency @ copies, ids[roots]])[:, adjacency.any(axis=1)]


def _count_pairwise_overlaps(deltas: pa.ListArray) -> np.ndarray:
    """Count the entries shared by each pair of different lists. Entries unique to one list are skipped."""
    rows = pc.list_parent_indices(deltas).to_numpy()
    codes = factorise(deltas.flatten().to_numpy())
    is_shared = np.bincount(codes)[codes] > 1
    rows = rows[is_shared]
    codes = factorise(codes[is_shared])
    overlaps = np.zeros((len(deltas), len(deltas)), np.int32)
    n_codes = codes.max(initial=-1) + 1
    for start in range(0, n_codes, MATMUL_BLOCK_COLUMNS):
        in_chunk = (codes >= start) & (codes < start + MATMUL_BLOCK_COLUMNS)
        incidence = np.zeros(
            (len(deltas), min(MATMUL_BLOCK_COLUMNS, n_codes - start)), np.float32
        )
        incidence[rows[in_chunk], codes[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
