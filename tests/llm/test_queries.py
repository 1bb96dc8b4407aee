"""Integration tests that run the queries against the sample corpus."""

import hashlib
import zlib

import numpy as np
import pandas
import pytest

from cutline.llm import queries, sql
from tests.llm.brute_force import (
    REFERENCE_PATTERNS,
    find_rule_based_spans,
    counted_plainly,
)
from tests.support import assert_matches_sql, query_pandas


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def beside_corpus(spark, folder):
    corpus_pdf = query_pandas("FROM documents LEFT JOIN labels USING (doc_id)", folder)

    def run_and_join_corpus(query) -> pandas.DataFrame:
        result_pdf = query(spark, folder).toArrow().to_pandas()
        assert set(result_pdf.doc_id) == set(corpus_pdf.doc_id)
        return result_pdf.merge(corpus_pdf, on="doc_id")

    return run_and_join_corpus


def fold(pdf: pandas.DataFrame, n_folds: int) -> pandas.Series:
    return pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


def test_encoding_round_trips_for_every_document(beside_corpus):
    assert beside_corpus(queries.piece_encodings).round_trip.all()


def test_held_out_quality_labels_are_predicted(beside_corpus):
    pdf = beside_corpus(queries.quality_scores)
    assert (pdf.held_out == (fold(pdf, 5) == 0)).all() and (
        pdf.predicted == (pdf.score >= 0.3)
    ).all()
    assert pdf[pdf.held_out].dropna().eval("predicted == quality").mean() > 0.95


def test_held_out_languages_are_predicted(beside_corpus):
    pdf = beside_corpus(queries.language_predictions)
    assert (pdf.held_out == (fold(pdf, 4) == 2)).all()
    assert pdf[pdf.held_out].eval("lang_pred == lang and not rejected").mean() > 0.97


def test_chunk_checksums_match_reference_token_ids(beside_corpus, ids_of):
    for chunk in beside_corpus(queries.packed_pieces).itertuples():
        token_ids = np.array([*ids_of(chunk.text), 0], "<u4")
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
        )


def test_rules_keep_only_high_quality_documents_that_pass_base_checks(beside_corpus):
    pdf = beside_corpus(queries.rule_verdicts)
    expected = pandas.DataFrame(map(counted_plainly, pdf.text)).drop(
        columns="n_distinct_words"
    )
    pandas.testing.assert_frame_equal(pdf[expected.columns], expected)
    assert (
        pdf.base_failed == expected.eval("n_words < 50 or 2 * n_repeat_words > n_words")
    ).all()
    assert pdf.dropna().eval("kept == (quality == 1 and not base_failed)").mean() > 0.99


def test_near_duplicate_classes_match_reference_sql(spark, folder):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, folder),
        sql.NEAR_DUPLICATE_CLASSES,
        folder,
    )


def test_pii_counts_and_span_hashes_match_reference(beside_corpus):
    for row in beside_corpus(queries.personal_data).to_dict("records"):
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_rule_based_spans(row["text"])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == ",".join(spans).count(kind)
            for kind in REFERENCE_PATTERNS
        )
        assert set(spans) <= set(row["spans"].split(","))


def test_reported_neighbour_recall_matches_actual_recall(spark, folder):
    vectors = (
        query_pandas("FROM embeddings ORDER BY vec_id", folder)
        .set_index("vec_id")
        .embedding
    )
    pdf = queries.embedding_neighbours(spark, folder).toArrow().to_pandas()
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in vectors.index[vectors.index % 100 == 0]
        for neighbour_id in vectors.index[
            np.linalg.norm(np.stack(vectors) - vectors[query_id], axis=1).argsort()[
                1:11
            ]
        ]
    }
    assert (
        len(ground_truth & set(zip(pdf.query_id, pdf.vec_id))) / len(ground_truth)
        == pdf.measured_recall[0]
        >= 0.9
    )
