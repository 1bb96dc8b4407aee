"""Approximate nearest neighbour search by Euclidean distance, with measured recall.

A bounded validation sample of the queries is first answered by brute force. This ground truth is used to estimate how
many inverted lists to probe, and afterwards to measure recall. Each query then scans its nearest list, and uses the
k-th distance found there as an upper bound to prune candidates early in the remaining lists.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from cutline.llm.batches import Columns, ddl_to_arrow_schema, map_slices
from cutline.llm.dimension_scan import SCAN_RESULT_SCHEMA, TopKAccumulator
from cutline.llm.tables import bounded_sample, checkpoint_to_shared_dir
from cutline.llm.vector_index import (
    IndexLayout,
    VectorIndex,
    to_matrix,
    filter_valid_vectors,
)
from cutline.runtime import broadcast_if_small, spread

log = logging.getLogger(__name__)

DEFAULT_K = 10
TARGET_RECALL = 0.95
MAX_VALIDATION_QUERIES = 256
PRUNING_MARGIN = 2.1
QUERIES_PER_TASK = 4096


@dataclass(frozen=True)
class NeighbourSearchResult:
    """Result ``rows`` (``query_id``, ``rank``, ``vec_id``, ``score``), measured recall and lists probed per query."""

    rows: DataFrame
    recall: float
    n_probes: int


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = DEFAULT_K,
    target_recall: float = TARGET_RECALL,
    key: str = "vec_id",
    vector: str = "embedding",
    max_checked_queries: int = MAX_VALIDATION_QUERIES,
) -> NeighbourSearchResult:
    """Find up to ``k`` approximate nearest neighbours for each query, excluding rows with the query's own key.

    ``score`` is the distance between the original vectors in double precision, and ties go to the smaller id. The
    search widens until its recall on ``max_checked_queries`` sampled queries reaches ``target_recall``.

    Queries that are invalid for the index return no rows, and duplicate keys are resolved to the minimum vector. Other
    columns are ignored. With no queries or an empty index, the result is empty and the recall is 1.
    """
    layout = index.layout
    valid_queries = filter_valid_vectors(queries, key, vector).filter(
        size("vector") == len(layout.rotation)
    )
    unique_queries = checkpoint_to_shared_dir(
        valid_queries.groupBy(col("id").alias("query_id")).agg(
            F.min("vector").alias("vector")
        )
    )
    validation_queries = bounded_sample(
        unique_queries, max_checked_queries, "query_id"
    ).toArrow()
    ground_truth = _brute_force_search(index, validation_queries, k).collect()
    # Allocate half of the allowed misses to unprobed lists, and the rest to pruning errors and sampling noise.
    n_probes = _estimate_n_probes(
        layout, validation_queries, ground_truth, (1 + target_recall) / 2
    )
    margin = PRUNING_MARGIN
    while True:
        results = checkpoint_to_shared_dir(
            _search_index(index, unique_queries, k, n_probes, margin)
        )
        recall = _compute_recall(results, ground_truth)
        log.info(
            "Probing %d of %d lists gave a recall of %.3f.",
            n_probes,
            len(layout.centroids),
            recall,
        )
        if recall >= target_recall or math.isinf(margin):
            return NeighbourSearchResult(results, recall, n_probes)
        n_probes, margin = (
            (2 * n_probes, 2 * margin)
            if n_probes < len(layout.centroids)
            else (n_probes, math.inf)
        )


def _search_index(
    index: VectorIndex, queries: DataFrame, k: int, n_probes: int, margin: float
) -> DataFrame:
    unbounded = queries.withColumn("bound", lit(math.inf))
    first_pass = checkpoint_to_shared_dir(
        _select_top_k(
            _scan_cells(
                index, _build_probes(unbounded, index.layout, k, None), k, margin
            ),
            k,
        )
    )
    bounds = first_pass.filter(col("rank") == k).select(
        "query_id", col("score").alias("bound")
    )
    bounded = queries.join(bounds, "query_id", "left").fillna(math.inf, "bound")
    second_pass = _scan_cells(
        index, _build_probes(bounded, index.layout, k, n_probes), k, margin
    )
    return _select_top_k(first_pass.drop("rank").unionByName(second_pass), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _build_probes(
    queries: DataFrame, layout: IndexLayout, k: int, n_probes: int | None
) -> DataFrame:
    """Build one row per query and cell, with the ``lists`` to scan in that cell.

    If ``n_probes`` is None, select the nearest lists that together hold more than ``k`` rows. Otherwise, select the
    rest of the ``n_probes`` nearest lists.
    """

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_idx, vector in enumerate(
                to_matrix(batch["vector"], len(layout.rotation))
            ):
                order = layout.lists_by_distance(vector)
                n_nearest = 1 + np.searchsorted(
                    np.diff(layout.starts)[order].cumsum(), k, side="right"
                )
                lists_by_cell = defaultdict(list)
                for list_id in (
                    order[:n_nearest] if n_probes is None else order[n_nearest:n_probes]
                ):
                    for cell in layout.cells_of(list_id):
                        lists_by_cell[cell].append(list_id)
                query_rows = batch.take(np.full(len(lists_by_cell), row_idx))
                probe_columns = {
                    "cell": list(lists_by_cell),
                    "lists": list(lists_by_cell.values()),
                }
                yield dict(
                    zip(query_rows.column_names, query_rows.columns, strict=True)
                ) | probe_columns

    return map_slices(
        queries,
        route_queries,
        f"{queries.schema.toNullable().toDDL()}, cell long, lists array<int>",
    )


def _scan_cells(
    index: VectorIndex, probes: DataFrame, k: int, margin: float
) -> DataFrame:
    """Scan each cell against its queries in batches of bounded size, replicating the cell once per batch."""
    layout = index.layout
    arrow_schema = ddl_to_arrow_schema(SCAN_RESULT_SCHEMA)

    def scan_cell(blocks: pa.Table, queries: pa.Table) -> pa.Table:
        top_k = _start(queries, layout, k, queries["bound"].to_numpy())
        lists = queries["lists"].combine_chunks()
        query_idx = pc.list_parent_indices(lists).to_numpy()
        list_ids = lists.flatten().to_numpy()
        for block in layout.unpack(
            blocks.filter(pc.is_in(blocks["list"], lists.flatten()))
        ):
            top_k.scan(block, query_idx[list_ids == block.list], margin)
        return pa.table(top_k.found(), arrow_schema)

    batch_counts = broadcast_if_small(
        probes.groupBy("cell").agg(ceil(count("*") / QUERIES_PER_TASK).alias("batches"))
    )
    batched = probes.join(batch_counts, "cell").withColumn(
        "batch", pmod(xxhash64("query_id"), "batches")
    )
    replicated = index.blocks.join(batch_counts, "cell").withColumn(
        "batch", explode(sequence(lit(0), col("batches") - 1))
    )
    keys = "cell", "batch"
    block_groups, query_groups = (
        spread(df.drop("batches"), *keys).groupBy(*keys) for df in (replicated, batched)
    )
    return block_groups.cogroup(query_groups).applyInArrow(
        scan_cell, SCAN_RESULT_SCHEMA
    )


def _brute_force_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    layout = index.layout

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_k = _start(queries, layout, k, np.full(len(queries), math.inf))
        for batch in batches:
            for block in layout.unpack(batch):
                top_k.scan(block, np.arange(len(queries)), math.inf)
        yield top_k.found()

    return _select_top_k(
        map_slices(index.blocks, scan_partition, SCAN_RESULT_SCHEMA), k
    )


def _start(
    queries: pa.Table, layout: IndexLayout, k: int, bounds: np.ndarray
) -> TopKAccumulator:
    vectors = to_matrix(queries["vector"], len(layout.rotation))
    return TopKAccumulator(
        queries["query_id"].to_numpy(), vectors, layout.rotation, k, bounds
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _estimate_n_probes(
    layout: IndexLayout, queries: pa.Table, ground_truth: list[Row], coverage: float
) -> int:
    """Estimate how many lists to probe per query to include a ``coverage`` fraction of the true neighbours."""
    probe_orders = map(
        layout.lists_by_distance, to_matrix(queries["vector"], len(layout.rotation))
    )
    order_by_query = dict(
        zip(queries["query_id"].to_pylist(), probe_orders, strict=True)
    )
    list_ranks = [
        np.flatnonzero(order_by_query[row.query_id] == row.list)[0]
        for row in ground_truth
    ]
    return 1 + int(np.quantile(list_ranks or [0], coverage, method="higher"))


def _compute_recall(results: DataFrame, ground_truth: list[Row]) -> float:
    expected = Counter((row.query_id, row.vec_id) for row in ground_truth)
    actual = results.filter(
        col("query_id").isin({query_id for query_id, _ in expected})
    ).select("query_id", "vec_id")
    return (
        (expected & Counter(map(tuple, actual.collect()))).total() / expected.total()
        if ground_truth
        else 1.0
    )
