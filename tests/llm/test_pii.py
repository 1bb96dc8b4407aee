"""PII detection and masking tests. All names, addresses, numbers and keys are fictitious."""

import re
from random import Random

import numpy as np
import pytest
from pytest import approx

from cutline.llm.pii.detection import (
    SpanClassifier,
    detect_pii,
    mask_pii,
    train_span_classifier,
)
from cutline.llm.pii.label_model import PRIOR_RELIABILITY, estimate_reliabilities
from tests.llm.brute_force import REFERENCE_PATTERNS, find_rule_based_spans
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import get_physical_plan

FRAGMENTS = [
    *"a@b.example x_y @ . - + ( ) 7 00 🙂 é 10.0.0.1 192.0.2.256 0255.1.2.3 4111111111111111 +1 555 0100".split(),
    *["+1 (202) 555-0143", "4111 1111 1111 1111", " ", " ", " ", "\n"],
]
MASKING_CASES = {
    "Write to jo@mail.example or 192.0.2.7.": "Write to [EMAIL] or [IP].",
    "﻿🙂 Ask Dr. Quill Orbent or Maria Velquist now.": "﻿🙂 Ask Dr. [NAME] or [NAME] now.",
    "She lives at 12 Larkspur Hollow Lane, call (202) 555-0143.": "She lives at [ADDRESS], call [NUMBER].",
    'token = "0123456789abcdef0123456789abcdef", SSN 000-12-3456': 'token = "[SECRET]", SSN [NUMBER]',
    "Pay to GB82 WEST 1234 5698 7654 32 by card 4111 1111 1111 1111!": "Pay to [IBAN] by card [CARD]!",
    "both: +12025550143@fax.example end": "both: [EMAIL] end",
}
PII_FREE_TEXTS = [
    "The Maria Hotel near Green Park opened on 2020-01-31 and cost 1234567.89 in 1999-2004.",
    "See commit 0123456789abcdef0123456789abcdef01234567 and order 4111111111111112 on internationalisation-matters.",
]


@pytest.fixture(scope="module")
def classifier(table) -> SpanClassifier:
    return train_span_classifier(
        table(zip([*MASKING_CASES, *PII_FREE_TEXTS, None] * 5), "text string")
    )


def test_reliabilities_are_recovered_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.97, 0.9, 0.8, 0.75])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    votes = np.where(
        rng.random((30_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((30_000, 4)) < 0.6)
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == approx(reliabilities, abs=0.02)


def test_rule_based_spans_match_reference_implementation(table, classifier):
    rng = Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "x@y" + ".z" * 50_000,
        "é a@b.example " * 5000,
        texts[0],
    ]
    detected_df = detect_pii(
        table([(text, "own") for text in texts], "text string, spans string"),
        classifier,
    )
    assert not re.search("Python|Pandas|Exchange", get_physical_plan(detected_df))
    for row in detected_df.collect():
        spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in REFERENCE_PATTERNS
        ]
        assert spans == find_rule_based_spans(row.text or "")


def test_masks_pii_and_preserves_other_text(table, classifier):
    clean_texts = [*PII_FREE_TEXTS, *EDGE_CASE_TEXTS]
    masked_df = mask_pii(
        table(zip([*MASKING_CASES, *clean_texts]), "text string"), classifier
    )
    assert [row.text for row in masked_df.collect()] == [
        *MASKING_CASES.values(),
        *clean_texts,
    ]


def test_training_on_empty_input_falls_back_to_priors(table):
    untrained = train_span_classifier(table([], "text string"))
    assert list(untrained.reliabilities.values()) == approx(
        [PRIOR_RELIABILITY] * len(untrained.labelers)
    )
    assert (
        mask_pii(table([("to Mr Quill Orbent",)], "text string"), untrained)
        .first()
        .text
        == "to Mr [NAME]"
    )
