"""Language identification tests using synthetic languages generated from syllables."""

import pytest

from cutline.llm.language_id import (
    UNDETERMINED_LANGUAGE,
    LanguageModel,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text

# One language uses two scripts, so a single centroid would represent it poorly.
LANGUAGE_SYLLABLES = [
    ("soft", SYLLABLES),
    ("hard", "krz pft sch tz ach ung berg stein wald kopf".split()),
    ("hard", "ка ро ми ту жи ще вы на до ль".split()),
]
SCHEMA = "text string, lang string"


def make_samples(seeds: range) -> list[tuple[str, str]]:
    return [
        (generate_text(seed, 20 + seed % 80, syllables), lang)
        for seed in seeds
        for lang, syllables in LANGUAGE_SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(table) -> LanguageModel:
    edge_cases = [
        (None, "soft"),
        ("123", "digits"),
        ("unlabelled", None),
        *[make_samples(range(1))[0]] * 300,
    ]
    return train_language_model(
        table(make_samples(range(120)) + edge_cases, SCHEMA), max_texts_per_language=100
    )


def test_identifies_language_of_held_out_texts_in_both_scripts(table, model):
    predictions = identify_language(
        table(make_samples(range(500, 560)), SCHEMA), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.6 < row.score <= 1 for row in predictions
    )
    assert model.languages == ("hard",) * 4 + ("soft",) * 4


def test_unknown_language_is_rejected_and_text_without_letters_is_undetermined(
    table, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 = 15 🙂",
        generate_text(1, 80, "θε ωρ ία λό γος".split()),
    ]
    predictions = identify_language(
        table([(text, "own") for text in texts], "text string, score string"), model
    ).collect()
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.nearest_lang in model.languages and 0 <= row.score <= 1
        else:
            assert (row.nearest_lang, row.lang_pred, row.score) == (
                UNDETERMINED_LANGUAGE,
                UNDETERMINED_LANGUAGE,
                0,
            )
    assert predictions[len(EDGE_CASE_TEXTS) - 1].lang_pred == "soft"
    assert (predictions[-1].rejected, predictions[-1].lang_pred) == (
        True,
        UNDETERMINED_LANGUAGE,
    )


def test_model_trained_on_empty_input_predicts_undetermined(table):
    empty_model = train_language_model(table([], SCHEMA))
    assert (
        identify_language(table(make_samples(range(1)), SCHEMA), empty_model)
        .first()
        .lang_pred
        == UNDETERMINED_LANGUAGE
    )
