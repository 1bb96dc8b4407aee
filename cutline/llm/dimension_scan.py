"""Incremental distance scan over blocks of rotated vectors, with early pruning (Gao and Long, "ADSampling", 2023).

After a random rotation, the squared distance over the first ``d`` of ``D`` dimensions is close to ``d / D`` of the
total. If it exceeds that fraction of a query's current k-th squared distance by more than a factor of
``(1 + margin / sqrt(d)) ** 2``, the candidate is pruned and its remaining dimensions are not read.
"""

import numpy as np

from cutline.llm.batches import Columns
from cutline.llm.vector_index import MAX_DISTANCES_PER_BATCH, Block, squared_distances

DIMENSION_BLOCK_SIZE = 16
# Above this fraction of active pairs, a dense matrix product is cheaper than gathering individual pairs.
DENSE_FRACTION = 0.05
# Rotated values are stored rounded, so comparisons allow this much error relative to the magnitudes involved.
ROUNDING_TOLERANCE = 1e-5

SCAN_RESULT_SCHEMA = "query_id long, vec_id long, score double, list int"


class TopKAccumulator:
    """Tracks the ``k`` nearest candidates for each query, among those within the query's distance bound."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        rotation: np.ndarray,
        k: int,
        bounds: np.ndarray,
    ):
        self._query_ids = ids
        self._vectors = vectors
        self._rotated = vectors @ rotation
        self._lengths = np.linalg.norm(vectors, axis=1)
        self._k, self._bounds = k, bounds
        self._distances = np.full((len(ids), k), np.inf)
        self._ids = np.zeros((len(ids), k), np.int64)
        self._lists = np.zeros((len(ids), k), np.int32)

    def scan(self, block: Block, query_idx: np.ndarray, margin: float) -> None:
        """Scan a block for the queries at ``query_idx``. An infinite ``margin`` disables approximate pruning."""
        n_dims = len(block.columns)
        limit = self._squared_limit(
            query_idx,
            np.minimum(self._bounds[query_idx], self._distances[query_idx, -1]),
        )
        active = self._query_ids[query_idx, None] != block.ids
        partial_sq = np.zeros(active.shape)
        for start in range(0, n_dims, DIMENSION_BLOCK_SIZE):
            end = min(start + DIMENSION_BLOCK_SIZE, n_dims)
            queries = self._rotated[query_idx, start:end]
            candidates = block.columns[start:end].T.astype(np.float64)
            if np.count_nonzero(active) > DENSE_FRACTION * active.size:
                partial_sq += squared_distances(queries, candidates)
            else:
                partial_sq[active] += _masked_squared_distances(
                    queries, candidates, active
                )
            tolerance = end / n_dims * (1 + margin / np.sqrt(end)) ** 2
            active &= partial_sq <= min(tolerance, 1.0) * limit
            if not active.any():
                return
        has_match = active.any(axis=1)
        self._admit(
            block,
            query_idx[has_match],
            np.where(active[has_match], partial_sq[has_match], np.inf),
        )

    def found(self) -> Columns:
        filled = np.isfinite(self._distances)
        return {
            "query_id": self._query_ids[np.nonzero(filled)[0]],
            "vec_id": self._ids[filled],
            "score": self._distances[filled],
            "list": self._lists[filled],
        }

    def _squared_limit(
        self, query_idx: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        return (
            distances + ROUNDING_TOLERANCE * (distances + self._lengths[query_idx])
        )[:, None] ** 2

    def _admit(
        self, block: Block, query_idx: np.ndarray, sq_distances: np.ndarray
    ) -> None:
        """Re-rank the block's best candidates on the original vectors and update the top k; ties go to smaller ids."""
        kth_idx = min(self._k, len(block.ids)) - 1
        kth_distance = np.sqrt(
            np.maximum(np.partition(sq_distances, kth_idx, axis=1)[:, kth_idx], 0)
        )
        rerank_mask = np.isfinite(sq_distances) & (
            sq_distances <= self._squared_limit(query_idx, kth_distance)
        )
        exact = np.full(sq_distances.shape, np.inf)
        exact[rerank_mask] = np.sqrt(
            _masked_squared_distances(
                self._vectors[query_idx], block.originals, rerank_mask
            )
        )

        top_k = self._distances, self._ids, self._lists
        candidates = (
            np.broadcast_to(values, exact.shape)
            for values in (exact, block.ids, block.list)
        )
        merged = [
            np.hstack([current[query_idx], new])
            for current, new in zip(top_k, candidates, strict=True)
        ]
        order = np.lexsort((merged[1], merged[0]))[:, : self._k]
        for current, values in zip(top_k, merged, strict=True):
            current[query_idx] = np.take_along_axis(values, order, axis=1)


def _masked_squared_distances(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute squared distances for only the row pairs selected by ``mask``."""
    pairs = np.argwhere(mask)
    chunks = np.array_split(
        pairs, 1 + len(pairs) * left.shape[1] // MAX_DISTANCES_PER_BATCH
    )
    return np.concatenate(
        [
            np.square(left[chunk[:, 0]] - right[chunk[:, 1]]).sum(axis=1)
            for chunk in chunks
        ]
    )
