"""Quality classifier tests. Low-quality samples are derived from synthetic text."""

import numpy as np

from cutline.llm.additive_model import fit_additive_model
from cutline.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    train_quality_classifier,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def make_text(doc_id: int) -> str:
    text = generate_text(doc_id, 30 + doc_id % 200)
    return {
        0: text.upper(),
        1: text.replace(" ", "$$ "),
        2: "again " * (20 + doc_id % 50),
    }.get(doc_id % 10, text)


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4)) * [1, 1, 1, 0]
    targets = ((features[:, 0] > 0) != (features[:, 2] > 0)).astype(float)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:4000], targets[:4000], n_pairs=n) for n in (0, 1)
    )
    accuracies = [
        np.mean((model.probability(features[4000:]) > 0.5) == targets[4000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.97
    assert [term.features for term in pairwise_model.terms] == [
        (0,),
        (1,),
        (2,),
        (0, 2),
    ]


def test_filters_held_out_low_quality_documents_and_scores_edge_cases(table):
    docs_df = table(
        documents([make_text(doc_id) for doc_id in range(900)]) * 2 + [(None,) * 5],
        DOCUMENT_SCHEMA,
    )
    label_rows = [(doc_id, int(doc_id % 10 > 2)) for doc_id in range(600)]
    labels_df = table(
        [*label_rows, (3, 0), (4, None), (5, 7), (None, 1), (10**6, 0)], LABEL_SCHEMA
    )
    model = train_quality_classifier(docs_df, labels_df, max_rows=500)

    accepted_rows = filter_by_quality(
        docs_df.filter("doc_id >= 600").withColumnRenamed("source", "score"), model
    ).collect()
    assert sorted(row.doc_id for row in accepted_rows) == sorted(
        [doc_id for doc_id in range(600, 900) if doc_id % 10 > 2] * 2
    )
    assert {row.score for row in accepted_rows} == {"web"}
    scores = [
        row.score
        for row in score_quality(
            table(zip(EDGE_CASE_TEXTS), "text string"), model
        ).collect()
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] > 0.5
    )


def test_score_defaults_to_one_half_without_training_data(table):
    model = train_quality_classifier(
        table([], DOCUMENT_SCHEMA), table([(1, 1)], LABEL_SCHEMA)
    )
    assert (
        score_quality(table([("some text",)], "text string"), model).first().score
        == 0.5
    )
