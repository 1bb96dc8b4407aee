"""An inverted file (IVF) index of randomly rotated vectors, stored in column-major blocks.

Inverted lists are concatenated and partitioned into equal-sized cells, the unit of work for a task. This handles
skew: small lists share a cell, while a list holding a third of all rows is spread over as many cells as it needs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    exists,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from cutline.llm.batches import Columns, add_arrow_columns, ddl_to_arrow_schema
from cutline.llm.tables import bounded_sample, checkpoint_to_shared_dir

MAX_SAMPLE_VALUES = 1 << 22
SAMPLE_ROWS_PER_LIST = 16
KMEANS_ITERATIONS = 10
CELL_VALUES = 1 << 19
BLOCK_ROWS = 256
MAX_DISTANCES_PER_BATCH = 1 << 21
SEED = 0

BLOCK_SCHEMA = "cell long, list int, ids array<long>, columns binary, originals binary"


@dataclass(frozen=True)
class Block:
    """A block of vectors from one inverted list.

    ``columns`` holds the rotated vectors, one row per dimension, and ``originals`` holds the input vectors.
    """

    list: int
    ids: np.ndarray
    columns: np.ndarray
    originals: np.ndarray


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata. List ``n`` has rotated centroid ``centroids[n]`` and offsets ``starts[n]`` to ``starts[n + 1]``."""

    rotation: np.ndarray
    centroids: np.ndarray
    starts: np.ndarray
    cell_rows: int
    value_type: type

    def lists_by_distance(self, vector: np.ndarray) -> np.ndarray:
        """Return the IDs of the non-empty lists, nearest centroid first."""
        order = np.argsort(
            squared_distances(vector[None] @ self.rotation, self.centroids)[0],
            kind="stable",
        )
        return order[np.diff(self.starts)[order] > 0]

    def cells_of(self, list_id: int) -> range:
        return range(
            self.starts[list_id] // self.cell_rows,
            (self.starts[list_id + 1] - 1) // self.cell_rows + 1,
        )

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> Iterator[Block]:
        for row in blocks.to_pylist():
            ids = np.array(row["ids"])
            columns = np.frombuffer(row["columns"], self.value_type).reshape(
                -1, len(ids)
            )
            originals = np.frombuffer(row["originals"], self.value_type).reshape(
                len(ids), -1
            )
            yield Block(row["list"], ids, columns, originals)


@dataclass(frozen=True)
class VectorIndex:
    layout: IndexLayout
    blocks: DataFrame


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    max_sample_values: int = MAX_SAMPLE_VALUES,
) -> VectorIndex:
    """Build an index over all valid rows, keeping duplicates. Empty input produces an empty index.

    Roughly sqrt(row count) centroids are fitted on a sample of at most ``max_sample_values`` scalar values. If the
    vectors differ in dimensionality, only those with the most common dimensionality are indexed.
    """
    valid_df = filter_valid_vectors(vectors, key, vector)
    length_counts_df = valid_df.groupBy(size("vector").alias("length")).count()
    dimensions, n_rows = length_counts_df.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = valid_df.filter(size("vector") == dimensions)
    value_type = (
        np.float32 if dict(valid_df.dtypes)["vector"] == "array<float>" else np.float64
    )

    rng = np.random.default_rng(SEED)
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    sample = bounded_sample(
        valid_df, max(max_sample_values // dimensions, 1), "id", "vector"
    ).toArrow()
    points = np.unique(to_matrix(sample["vector"], dimensions), axis=0) @ rotation
    centroids = _fit_kmeans(
        points, min(math.isqrt(n_rows), len(points) // SAMPLE_ROWS_PER_LIST), rng
    )

    def assign_lists(batch: pa.Array) -> Columns:
        return {
            "list": _find_nearest_centroids(
                to_matrix(batch, dimensions) @ rotation, centroids
            )
        }

    numbered_df = valid_df.withColumn("number", monotonically_increasing_id())
    assigned_df = checkpoint_to_shared_dir(
        add_arrow_columns(numbered_df, assign_lists, [col("vector")], "list int")
    )
    list_sizes = assigned_df.groupBy("list").count().toArrow()
    counts = np.bincount(
        list_sizes["list"].to_numpy(), list_sizes["count"].to_numpy(), len(centroids)
    ).astype(np.int64)
    layout = IndexLayout(
        rotation,
        centroids,
        np.append(0, counts.cumsum()),
        max(CELL_VALUES // dimensions, 1),
        value_type,
    )
    return VectorIndex(
        layout, checkpoint_to_shared_dir(_pack_blocks(assigned_df, layout))
    )


def filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Return (``id``, ``vector``) for rows with a non-null key and a valid vector.

    A valid vector is non-null, non-empty and non-zero, and contains only finite, non-null values.
    """
    value_type = (
        "float" if vectors.select(vector).dtypes[0][1] == "array<float>" else "double"
    )
    df = vectors.select(
        col(key).cast("long"), col(vector).cast(f"array<{value_type}>")
    ).toDF("id", "vector")
    # Spark orders NaN above infinity, so the upper bound below also rejects NaN.
    max_abs = greatest(F.abs(array_max("vector")), F.abs(array_min("vector")))
    has_no_nulls = ~exists("vector", lambda value: value.isNull())
    return df.filter(
        col("id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of two matrices."""
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return distances


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, 1 + len(points) * len(centroids) // MAX_DISTANCES_PER_BATCH
    )
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    if n_centroids < 2:
        return np.zeros((1, points.shape[1]))
    centroids = rng.choice(points, n_centroids, replace=False)
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        counts = np.bincount(assignments, minlength=n_centroids)
        sums = np.column_stack(
            [np.bincount(assignments, column, n_centroids) for column in points.T]
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _pack_blocks(assigned_df: DataFrame, layout: IndexLayout) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(BLOCK_SCHEMA)
    dtype_max = np.finfo(layout.value_type).max

    def pack_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids = cell["id"].to_numpy()
        list_ids = cell["list"].to_numpy()
        originals = to_matrix(cell["vector"], len(layout.rotation))
        rotated = np.clip(originals @ layout.rotation, -dtype_max, dtype_max)
        rows_by_list = (
            np.flatnonzero(list_ids == list_id) for list_id in np.unique(list_ids)
        )
        blocks = [
            {
                "cell": cell["cell"][0].as_py(),
                "list": list_ids[block_rows[0]],
                "ids": ids[block_rows],
                "columns": rotated[block_rows].T.astype(layout.value_type).tobytes(),
                "originals": originals[block_rows].astype(layout.value_type).tobytes(),
            }
            for list_rows in rows_by_list
            for block_rows in np.array_split(
                list_rows, math.ceil(len(list_rows) / BLOCK_ROWS)
            )
        ]
        return pa.Table.from_pylist(blocks, arrow_schema)

    starts = lit(layout.starts)
    start = starts[col("list")]
    end = starts[col("list") + 1]
    offset = start + pmod(xxhash64("number"), end - start)
    cells_df = assigned_df.select(
        "id", "vector", "list", floor(offset / layout.cell_rows).alias("cell")
    )
    return cells_df.groupBy("cell").applyInArrow(pack_cell, BLOCK_SCHEMA)
