from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from cutline.llm import token_counts
from cutline.llm.token_counts import (
    EDITS_SCHEMA,
    LEAF_CHARS,
    CountedText,
    apply_edits,
    count_tokens,
)
from cutline.llm.vocabulary import BYTE_BPE_FILE, load_byte_bpe, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS

TRICKY_TEXT = st.text("   \n\t'sthe1.é", max_size=60)


@settings(deadline=None, max_examples=400)
@given(
    TRICKY_TEXT,
    st.lists(
        st.tuples(st.integers(0, 70), st.integers(0, 12), TRICKY_TEXT), max_size=8
    ),
)
def test_incremental_counts_match_full_recount(ids_of, text, edits):
    with patch.object(token_counts, "LEAF_CHARS", 2):
        doc = CountedText.of(
            text, load_byte_bpe(resolve_tokenizer_path(None, BYTE_BPE_FILE))
        )
        for start, length, replacement in edits:
            doc.replace(start, start + length, replacement)
            text = text[:start] + replacement + text[start + length :]
            assert (doc.text, doc.tree.chars[1], doc.tree.tokens[1]) == (
                text,
                len(text),
                len(ids_of(text)),
            )


def test_successive_edits_update_stored_trees_with_bounded_reencoding(table, ids_of):
    edits = [
        {"start": 4000, "end": 4007, "replacement": " new words"},
        {"start": 1, "end": 3, "replacement": ""},
    ]
    texts = [*EDGE_CASE_TEXTS, "a"]
    schema = f"text string, edits {EDITS_SCHEMA}, n_tokens string"
    counts_df = count_tokens(table([(text, edits, "clash") for text in texts], schema))
    for _ in range(2):
        counts_df = apply_edits(
            counts_df.withColumn("before", counts_df.n_tokens)
        ).checkpoint()
        for text, row in zip(texts, counts_df.collect(), strict=True):
            after_first_edit = (text or "")[:4000] + " new words" + (text or "")[4007:]
            assert row.text == after_first_edit[:1] + after_first_edit[3:]
            assert (row.before, row.n_tokens) == (
                len(ids_of(text)),
                len(ids_of(row.text)),
            )
            assert len(row.text) < 100_000 or row.reencoded_chars < 4 * LEAF_CHARS
        texts = [row.text for row in counts_df.collect()]
    assert apply_edits(count_tokens(counts_df.limit(0))).count() == 0


def test_apply_edits_handles_nulls_and_out_of_range_offsets(table):
    cases = [
        (None, "one two"),
        ([None, {"start": None, "end": 3, "replacement": "x"}], "one two"),
        ([{"start": -5, "end": 3, "replacement": None}], " two"),
        (
            [
                {"start": 3, "end": None, "replacement": ","},
                {"start": 99, "end": 2, "replacement": "!"},
            ],
            "one, two!",
        ),
    ]
    docs_df = table(
        [("one two", edits) for edits, _ in cases], f"text string, edits {EDITS_SCHEMA}"
    )
    assert [row.text for row in apply_edits(count_tokens(docs_df)).collect()] == [
        text for _, text in cases
    ]
