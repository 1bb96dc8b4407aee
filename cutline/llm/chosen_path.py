"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Every run starts with all sets in one bucket. A bucket samples a few positions of the MinHash sketch, and the sets that
share the tokens at those positions form a child bucket. The branching factor is just high enough that a similar pair
is expected to collide in one branch, while dissimilar pairs become ever less likely to. A bucket is split until it is

- small, in which case its members' sketches are compared by brute force, or
- cohesive, in which case it is kept intact, as splitting would only replicate a cluster of near duplicates, or
- at the maximum depth, in which case it is also kept intact, so that no bucket is ever dropped.

All runs are processed together, one level per shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from cutline.llm.batches import Columns, map_slices
from cutline.llm.components import find_component_roots
from cutline.llm.hot_keys import HotKeys
from cutline.llm.shingles import SKETCH_SIZE, SKETCH_TOKEN_DTYPE
from cutline.llm.tables import checkpoint_to_shared_dir
from cutline.runtime import broadcast_if_small

TOKENS_PER_LEVEL = 3
COHESION_SLACK = 0.1
COHESION_TOKENS = 48


@dataclass(frozen=True)
class ChosenPathSearch:
    """Search parameters that find a pair of similarity ``threshold`` with probability ``recall``, even at ``max_depth``."""

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 512
    max_depth: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.max_depth > 0):
            raise ValueError(
                "The threshold must lie in (0, 1], the recall in (0, 1), and the depth above 0."
            )

    @property
    def branches(self) -> int:
        return math.ceil(self.threshold**-TOKENS_PER_LEVEL)

    @property
    def least_shared(self) -> int:
        """The minimum number of tokens two sketches must share. This cutoff uses a tenth of the false negative budget."""
        return sum(
            cdf <= (1 - self.recall) / 10
            for cdf in accumulate(self._chances_of_sharing())
        )

    @property
    def runs(self) -> int:
        return next(
            n_runs for n_runs in count(1) if self.recall_after(n_runs) >= self.recall
        )

    def recall_after(self, n_runs: int) -> float:
        pmf_tail = list(enumerate(self._chances_of_sharing()))[self.least_shared :]
        return sum(
            prob * (1 - (1 - self._survival(n_shared / SKETCH_SIZE)) ** n_runs)
            for n_shared, prob in pmf_tail
        )

    def _chances_of_sharing(self) -> list[float]:
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        return [
            math.comb(SKETCH_SIZE, n) * p_match**n * p_mismatch ** (SKETCH_SIZE - n)
            for n in range(SKETCH_SIZE + 1)
        ]

    def _survival(self, similarity: float) -> float:
        """Return the probability that a pair still shares a bucket at the maximum depth on some path of one run."""
        p_collision = 1.0
        for _ in range(self.max_depth):
            p_collision = (
                1 - (1 - similarity**TOKENS_PER_LEVEL * p_collision) ** self.branches
            )
        return p_collision


def find_candidate_edges(sets_df: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return candidate edges (``a``, ``b``) that connect potentially similar sets (``id``, ``sketch``).

    A bucket emits at most one edge per member, so a similar pair may be connected by a path rather than a direct edge.
    """
    sets_df = remaining_df = sets_df.select("id", "sketch")
    to_split_df = sets_df.withColumn(
        "bucket", explode(sequence(lit(1).cast("long"), lit(search.runs)))
    )
    small_bucket_dfs, intact_edge_dfs = [], []
    for depth in range(1, search.max_depth + 1):
        assignments_df = _split_buckets(to_split_df, search.branches)
        sizes_df = assignments_df.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("id").alias("first")
        )
        large_buckets_df = broadcast_if_small(
            sizes_df.filter(col("size") > search.small_bucket)
        )
        hot_keys = HotKeys.from_counts(large_buckets_df, "bucket", "size")
        small_bucket_dfs.append(
            hot_keys.join(assignments_df, large_buckets_df, "bucket", "id", "left_anti")
        )
        if large_buckets_df.isEmpty():
            break
        buckets_agg = collect_list(struct("bucket", "first")).alias("buckets")
        buckets_by_id_df = (
            hot_keys.join(assignments_df, large_buckets_df, "bucket", "id")
            .groupBy("id")
            .agg(buckets_agg)
        )
        remaining_df = checkpoint_to_shared_dir(
            remaining_df.select("id", "sketch").join(buckets_by_id_df, "id")
        )
        members_df = intact_df = remaining_df.select("id", "sketch", inline("buckets"))
        if depth < search.max_depth:
            cohesion_df = members_df.groupBy("bucket").agg(
                _estimate_mean_similarity().alias("similarity")
            )
            low_cohesion_df = broadcast_if_small(
                cohesion_df.filter(
                    col("similarity") < (1 - COHESION_SLACK) * search.threshold
                )
            )
            to_split_df, intact_df = (
                hot_keys.join(members_df, low_cohesion_df, "bucket", "id", how)
                for how in ("left_semi", "left_anti")
            )
        intact_edge_dfs.append(
            intact_df.select(col("id").alias("a"), col("first").alias("b"))
        )
    brute_force_df = _brute_force_edges(
        reduce(DataFrame.unionByName, small_bucket_dfs), sets_df, search.least_shared
    )
    return reduce(DataFrame.unionByName, intact_edge_dfs, brute_force_df)


def _split_buckets(members_df: DataFrame, n_branches: int) -> DataFrame:
    position_hashes = (
        xxhash64("bucket", "branch", lit(i)) for i in range(TOKENS_PER_LEVEL)
    )
    tokens = [
        _get_sketch_token(pmod(position_hash, lit(SKETCH_SIZE)))
        for position_hash in position_hashes
    ]
    branched_df = members_df.withColumn(
        "branch", explode(sequence(lit(1), lit(n_branches)))
    )
    return branched_df.select(
        xxhash64("bucket", "branch", *tokens).alias("bucket"), "id"
    )


def _get_sketch_token(position: Column | int) -> Column:
    return substring(
        "sketch",
        position * SKETCH_TOKEN_DTYPE.itemsize + 1,
        SKETCH_TOKEN_DTYPE.itemsize,
    )


def _estimate_mean_similarity() -> Column:
    """Estimate the mean pairwise similarity within a bucket without enumerating the pairs.

    Each token is hashed to a random sign. The squared mean sign at a position estimates the fraction of pairs that
    match at that position.
    """
    signs = (
        when(F.hash(_get_sketch_token(position)) < 0, -1).otherwise(1)
        for position in range(COHESION_TOKENS)
    )
    squared_means = array(*[(F.sum(sign) / F.count("*")) ** 2 for sign in signs])
    return aggregate(squared_means, lit(0.0), lambda acc, x: acc + x) / COHESION_TOKENS


def _brute_force_edges(
    assignments_df: DataFrame, sets_df: DataFrame, min_shared_tokens: int
) -> DataFrame:
    """Compare the sketches within each bucket and return edges that connect the matching sets.

    Most runs produce the same small buckets, so member lists are deduplicated before the sketches are joined in.
    """
    collisions_df = assignments_df.withColumn(
        "size", F.count("*").over(Window.partitionBy("bucket"))
    ).filter("size > 1")
    id_lists_df = (
        collisions_df.groupBy("bucket")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    members_df = id_lists_df.select(
        xxhash64("ids").alias("bucket"), explode("ids").alias("id")
    ).join(sets_df, "id")
    buckets_df = members_df.groupBy("bucket").agg(
        sort_array(collect_list(struct("id", "sketch"))).alias("members")
    )

    def cluster_sketches(sketches: list[bytes]) -> np.ndarray:
        tokens = np.frombuffer(b"".join(sketches), SKETCH_TOKEN_DTYPE).reshape(
            -1, SKETCH_SIZE
        )
        return find_component_roots(
            len(tokens),
            lambda node, others: (tokens[others] == tokens[node]).sum(axis=1)
            >= min_shared_tokens,
        )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = zip(
                batch["id"].to_pylist(), batch["sketch"].to_pylist(), strict=True
            )
            root_ids = [
                np.take(ids, cluster_sketches(sketches)) for ids, sketches in rows
            ]
            yield {"a": batch["id"].flatten(), "b": np.concatenate(root_ids)}

    return map_slices(
        buckets_df.select("members.id", "members.sketch"),
        generate_edges,
        "a long, b long",
    )
