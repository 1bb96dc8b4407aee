import sys
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cutline.llm.packing import assemble_sequences, pack_documents
from cutline.llm.vocabulary import (
    BYTE_BPE_FILE,
    TOKEN_ID_DTYPE,
    load_byte_bpe,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SEQUENCE_LENGTH = 64


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text(" \n\t'sa1.é "))
@example("x" * 100_000 + " " * 100_000)
@example("")
@example("<|unused|> and <|endoftext|>")
def test_token_ids_match_tokenizers_library(ids_of, text):
    assert load_byte_bpe(resolve_tokenizer_path(None, BYTE_BPE_FILE)).encode(
        text
    ).tolist() == ids_of(text)


def test_whitespace_splitting_matches_tokenizers_library(ids_of):
    tokenizer = load_byte_bpe(resolve_tokenizer_path(None, BYTE_BPE_FILE))
    for whitespace in filter(str.isspace, map(chr, range(sys.maxunicode))):
        for text in map("".join, product([whitespace, " ", "\n", "a", "'s"], repeat=5)):
            assert tokenizer.encode(text).tolist() == ids_of(text)


def test_each_token_is_packed_exactly_once_without_gaps(table, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no key"),
        *[(77, generate_text(2, 40))] * 3,
    ]
    docs_df = table(
        [(*row, "clash", "clash") for row in rows],
        "doc_id long, text string, start string, partition string",
    )
    chunks = (
        pack_documents(docs_df.repartition(5), SEQUENCE_LENGTH)
        .toArrow()
        .to_pandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert list(chunks.sequence_id * SEQUENCE_LENGTH + chunks.offset) == list(
        chunks.length.cumsum() - chunks.length
    )
    assert (chunks.offset + chunks.length <= SEQUENCE_LENGTH).all() and (
        chunks.length > 0
    ).all()

    reassembled_docs = []
    for _, doc_chunks in chunks.fillna({"doc_id": -1}).groupby(
        (chunks.start == 0).cumsum()
    ):
        assert list(doc_chunks.start) == list(
            doc_chunks.length.cumsum() - doc_chunks.length
        ) and set(doc_chunks.doc_tokens) == {doc_chunks.length.sum()}
        reassembled_docs.append(
            (
                doc_chunks.doc_id.iloc[0],
                np.frombuffer(b"".join(doc_chunks.ids), TOKEN_ID_DTYPE).tolist(),
            )
        )
    assert sorted(reassembled_docs) == sorted(
        (-1 if doc_id is None else doc_id, [*ids_of(text), 0]) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("n_words", "last"), [(9, [257, 257, 257, 0]), (8, [257, 257, 0, 9, 9, 9, 9, 9])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(table, n_words, last):
    docs_df = table(
        [(1, " a"), (2, " a" * n_words)], "doc_id long, text string"
    ).coalesce(1)
    full_sequence, last_sequence = sorted(
        assemble_sequences(pack_documents(docs_df, 8), 8, pad_id=9).collect()
    )
    assert (full_sequence.input_ids, full_sequence.doc_ids, full_sequence.offsets) == (
        [257, 0, *[257] * 6],
        [1, 2],
        [0, 2],
    )
    assert last_sequence.input_ids == last


def test_large_document_is_split_without_copying_it_per_chunk(table):
    chunks_df = pack_documents(
        table([(1, " a" * 1_000_000)], "doc_id long, text string"), 2
    )
    counts = {
        tuple(np.frombuffer(ids, TOKEN_ID_DTYPE)): n
        for ids, n in chunks_df.groupBy("ids").count().collect()
    }
    assert counts == {(257, 257): 500_000, (0,): 1}


def test_empty_input_produces_no_sequences(table):
    assert (
        assemble_sequences(
            pack_documents(table([], "doc_id long, text string"))
        ).collect()
        == []
    )
