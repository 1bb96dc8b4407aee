"""Connected components: distributed over an edge DataFrame, or in memory for a small graph within one task."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cutline.llm.hot_keys import HotKeys
from cutline.llm.tables import checkpoint_to_shared_dir, materialise_as_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node ``id`` in the edges (``a``, ``b``) with a representative ``component`` node, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into its lowest-ranked neighbour,
    with new ranks in every iteration, which takes a logarithmic number of iterations even on a long chain. The first
    iteration ranks by id, so edges that already point to their component's smallest id converge immediately.

    Each iteration's edges are written to Parquet so that Spark knows their actual size. A checkpoint would inherit the
    size estimate of its joins, a product whose digit count triples every iteration until it alone exhausts the heap.
    """
    edges_df = materialise_as_parquet(edges_df.filter("a != b").distinct())
    contractions = []
    while not contractions or not edges_df.isEmpty():
        ranks = [
            (
                xxhash64(endpoint, lit(len(contractions)))
                if contractions
                else col(endpoint)
            )
            for endpoint in "ab"
        ]
        lower_endpoint = when(ranks[0] <= ranks[1], col("a")).otherwise(col("b"))
        endpoints_df = edges_df.withColumn("id", explode(array("a", "b")))
        representative = min_by(lower_endpoint, least(*ranks))
        merges_df = checkpoint_to_shared_dir(
            endpoints_df.groupBy("id").agg(
                representative.alias("component"), count("*").alias("degree")
            )
        )
        hot_keys = HotKeys.from_counts(merges_df, "id", "degree")
        contractions.append((merges_df.drop("degree"), hot_keys))
        for endpoint, other_endpoint in ("ab", "ba"):
            edges_df = _relabel_nodes(
                edges_df, endpoint, merges_df, hot_keys, other_endpoint
            )
        edges_df = materialise_as_parquet(edges_df.filter("a != b").distinct())

    labels_df, _ = contractions.pop()
    for merges_df, hot_keys in reversed(contractions):
        labels_df = _relabel_nodes(merges_df, "component", labels_df, hot_keys, "id")
    return labels_df


def find_component_roots(
    n_nodes: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest node index in each node's component.

    ``is_adjacent(node, others)`` returns a boolean mask of which ``others`` share an edge with ``node``. Visited nodes
    are excluded from later checks, so a clique needs only one call.
    """
    roots = np.arange(n_nodes)
    unvisited = np.arange(n_nodes)
    while len(unvisited):
        stack, unvisited = [unvisited[0]], unvisited[1:]
        while stack and len(unvisited):
            node = stack.pop()
            neighbour_mask = is_adjacent(node, unvisited)
            roots[unvisited[neighbour_mask]] = roots[node]
            stack.extend(unvisited[neighbour_mask])
            unvisited = unvisited[~neighbour_mask]
    return roots


def _relabel_nodes(
    df: DataFrame, column: str, labels_df: DataFrame, hot_keys: HotKeys, salt_by: str
) -> DataFrame:
    mapping_df = labels_df.select(
        col("id").alias(column), col("component").alias("new_name")
    )
    # Force a sort-merge join: ids compress so well that a small file can hold too many of them to broadcast.
    joined_df = hot_keys.join(df, mapping_df.hint("merge"), column, salt_by, "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).drop("new_name")
