import math

import numpy as np
from pytest import approx

from cutline.llm.dimension_scan import DIMENSION_BLOCK_SIZE, TopKAccumulator
from cutline.llm.neighbours import PRUNING_MARGIN, find_nearest_neighbours
from cutline.llm.vector_index import Block, build_index
from tests.support import assert_same_rows


def test_candidate_distant_in_leading_dimensions_is_pruned_early():
    vectors = np.zeros((2, 8 * DIMENSION_BLOCK_SIZE))
    vectors[0, 0], vectors[1] = 0.9, 0.9 / math.sqrt(vectors.shape[1])
    neighbour_ids = []
    for margin in (PRUNING_MARGIN, math.inf):
        top_k = TopKAccumulator(
            np.array([-1]),
            0 * vectors[:1],
            np.eye(vectors.shape[1]),
            2,
            bounds=np.ones(1),
        )
        top_k.scan(Block(0, np.arange(2), vectors.T, vectors), np.arange(1), margin)
        neighbour_ids.append(sorted(top_k.found()["vec_id"]))
    assert neighbour_ids == [[1], [0, 1]]


def test_recall_against_brute_force_with_many_duplicate_vectors(table, monkeypatch):
    monkeypatch.setattr("cutline.llm.vector_index.CELL_VALUES", 40 * 300)
    monkeypatch.setattr("cutline.llm.neighbours.QUERIES_PER_TASK", 25)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(3000, 40)) + rng.normal(size=(12, 40))[np.arange(3000) % 12]
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    df = table(
        [(*row, "own") for row in enumerate(vectors)],
        "vec_id long, embedding array<float>, list string",
    )
    index = build_index(df)
    result = find_nearest_neighbours(
        index, df.where("vec_id % 50 = 0"), max_checked_queries=40
    )
    assert (
        max(
            len(index.layout.cells_of(centroid_id))
            for centroid_id in range(len(index.layout.centroids))
        )
        > 2
    )
    assert result.recall >= 0.95 and result.n_probes < len(index.layout.centroids)

    hits = 0
    for query_id, neighbours in (
        result.rows.toArrow().to_pandas().sort_values("rank").groupby("query_id")
    ):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert (
            list(neighbours["rank"]) == list(range(1, 11))
            and neighbours.score.is_monotonic_increasing
        )
        assert list(neighbours.score) == approx(distances[neighbours.vec_id], rel=1e-14)
        hits += len(
            set(neighbours.vec_id) & set(np.argsort(distances, kind="stable")[:10])
        )
    assert hits >= 0.9 * 60 * 10


def test_invalid_vectors_are_ignored_and_ties_break_by_lowest_id(table):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = table(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
        "vec_id long, embedding array<double>",
    )
    result = find_nearest_neighbours(build_index(df), df.where("vec_id NOT IN (2, 3)"))
    assert_same_rows(result.rows, [(1, 1, 2, 2.0), (1, 2, 2, 2.0), (1, 3, 3, 2.0)])


def test_empty_input_returns_no_neighbours(table):
    df = table([], "vec_id long, embedding array<float>")
    result = find_nearest_neighbours(build_index(df), df)
    assert (result.rows.collect(), result.recall) == ([], 1)
