from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from cutline.llm import exact_links, hot_keys
from cutline.llm.chosen_path import ChosenPathSearch
from cutline.llm.components import connected_components
from cutline.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from cutline.llm.shingles import (
    SKETCH_TOKEN_DTYPE,
    compute_minhash,
    compute_shingle_sets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string"


def make_numbered_tokens(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def brute_force_clusters(texts: list[str | None]) -> list[tuple[int, int, int]]:
    tokenized_texts = [(text or "").encode().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = (
                [min_id if label == max_id else label for label in cluster_ids]
                if min_id < max_id
                else cluster_ids
            )
    return list(zip(range(len(texts)), cluster_ids, degrees))


def test_minhash_agreement_approximates_jaccard_similarity():
    pairs = [
        pa.array(
            [
                make_numbered_tokens(f"w{seed}.", 0, 94),
                make_numbered_tokens(f"w{seed}.", 10, 104),
            ]
        )
        for seed in range(300)
    ]
    sketches = [
        [
            np.frombuffer(compute_minhash(shingles), SKETCH_TOKEN_DTYPE)
            for shingles in compute_shingle_sets(pair, 5)
        ]
        for pair in pairs
    ]
    agreement = [np.mean(a == b) for a, b in sketches]
    assert np.mean(agreement) == approx(0.8, abs=0.01) and np.std(agreement) == approx(
        0.035, abs=0.006
    )


def test_search_uses_minimum_runs_to_reach_target_recall():
    search = ChosenPathSearch(recall=0.999)
    assert (
        search.recall_after(search.runs - 1) < 0.999 <= search.recall_after(search.runs)
    )
    assert (
        ChosenPathSearch(recall=0.9).runs < search.runs
        and ChosenPathSearch(threshold=1.0).runs == 1
    )


def test_long_chain_forms_single_component(table):
    edges_df = table(
        [*[(n, n + 1) for n in range(40)], (100, 101), (101, 100), (200, 200)],
        "a long, b long",
    )
    labels = dict(connected_components(edges_df).select("id", "component").collect())
    assert (
        len({labels[n] for n in range(41)}) == 1
        and labels[100] == labels[101] != labels[0]
        and 200 not in labels
    )


@pytest.mark.parametrize(
    "rows_per_salt", [hot_keys.ROWS_PER_SALT, 10], ids=["plain", "salted"]
)
def test_clusters_and_link_counts_match_brute_force_with_bucket_splitting_and_tiling(
    table, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", rows_per_salt)
    monkeypatch.setattr(exact_links, "BLOCK_WEIGHT", 10 * exact_links.MEMBER_WEIGHT)
    original = make_numbered_tokens("a", 0, 150)
    shared_prefix = make_numbered_tokens("p", 0, 40)
    texts = [
        *[original] * 100,
        *[apply_random_edits(original, seed, 1 + seed % 4) for seed in range(80)],
        *[
            f"{shared_prefix} {make_numbered_tokens(f'own{seed // 2}.', 0, 60 + seed % 2)}"
            for seed in range(90)
        ],
        *[make_numbered_tokens("chain", 8 * step, 8 * step + 100) for step in range(6)],
        *[make_numbered_tokens("tie", 0, stop) for stop in (104, 84, 83)],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        apply_random_edits(EDGE_CASE_TEXTS[-1], 1, 50),
    ]
    docs_df = table(
        [(*row, "own", "own") for row in enumerate(texts)],
        f"{SCHEMA}, size string, row string",
    )
    assert_same_rows(
        jaccard_classes(docs_df, ChosenPathSearch(small_bucket=8, max_depth=2)),
        brute_force_clusters(texts),
    )


def test_deduplication_keeps_one_row_per_cluster_with_duplicate_or_null_keys(table):
    text_a, text_b, text_c = (make_numbered_tokens(prefix, 0, 100) for prefix in "abc")
    expected = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (4, None),
        (4, None),
        (5, "alone"),
    ]
    duplicates = [
        (1, text_a),
        (None, text_a),
        (2, apply_random_edits(text_a, 1, 1)),
        (3, text_b),
        (None, text_c),
    ]
    docs_df = table(
        [(*row, "own") for row in duplicates + expected], f"{SCHEMA}, row string"
    )
    assert_same_rows(drop_near_duplicates(docs_df), [(*row, "own") for row in expected])
