from functools import cache
from itertools import islice
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cutline.llm import viterbi
from cutline.llm.sentence_pieces import (
    MODEL_FILE,
    UNKNOWN_TEXT,
    PieceModel,
    decode_pieces,
    encode_pieces,
    load_model,
)
from cutline.llm.text_arrays import to_code_points
from cutline.llm.viterbi import NO_PIECE, PairCache, PieceMatcher, viterbi_segment
from cutline.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PIECES = {
    "": -20.0,
    "a": -3.0,
    "b": -2.5,
    "ab": -4.0,
    "ba": -4.5,
    "aa": -5.0,
    "aab": -5.5,
    "abab": -9.0,
}
SCORES = np.array(list(PIECES.values()))
# Protobuf fields to append to a serialised model: one sets the model type to unigram, the other adds a user-defined piece.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"
USER_DEFINED_PIECE = b"\x0a\x09\x0a\x05<own>\x18\x04"


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(None, MODEL_FILE)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@cache
def best_score(text: str) -> float:
    scores = {text[:1]: PIECES[""]} | PIECES
    prefixes = (piece for piece in scores if piece and text.startswith(piece))
    return max(
        (scores[piece] + best_score(text[len(piece) :]) for piece in prefixes),
        default=0.0,
    )


def segment(streams: list[str]) -> list[np.ndarray]:
    offsets = np.cumsum([0, *map(len, streams)])
    piece_ids = viterbi_segment(
        to_code_points("".join(streams)),
        offsets,
        PieceMatcher(list(PIECES), 0),
        lambda _, p: SCORES[p],
    )
    return [pieces[pieces != NO_PIECE] for pieces in np.split(piece_ids, offsets[1:-1])]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("aab?", min_size=1, max_size=60), min_size=1, max_size=8))
def test_batched_and_single_stream_viterbi_find_optimal_segmentation(streams):
    with patch.object(viterbi, "LONE_STREAM_CHARS", 0):
        unbatched_results = segment(streams)
    for stream, pieces, unbatched_pieces in zip(
        streams, segment(streams), unbatched_results
    ):
        assert list(pieces) == list(unbatched_pieces)
        assert "".join(list(PIECES)[piece] or "?" for piece in pieces) == stream
        assert SCORES[pieces].sum() == best_score(stream)


def test_backpointers_are_dropped_once_paths_converge(monkeypatch):
    backpointer_counts = []
    original_commit = viterbi._BatchedViterbiSearch._commit

    def spy_commit(search, position):
        backpointer_counts.append(len(search._backpointers))
        original_commit(search, position)

    monkeypatch.setattr(viterbi._BatchedViterbiSearch, "_commit", spy_commit)
    monkeypatch.setattr(viterbi, "LONE_STREAM_CHARS", 10_000)
    segment(["aabbab" * 300])
    assert max(backpointer_counts) <= 5 * max(map(len, PIECES))


def test_single_stream_search_yields_pieces_incrementally():
    partial_stream = [*to_code_points("aabbab" * 5), *[None] * 100]
    committed = viterbi._search_single_stream(
        partial_stream, PieceMatcher(list(PIECES), 0), lambda _, pieces: SCORES[pieces]
    )
    assert len(list(islice(committed, 5))) == 5


def test_pair_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(viterbi, "MEMO_BITS", 6)
    numbers = np.arange(500) % 170
    assert list(
        PairCache(lambda left, right: left - right)(numbers, numbers % 7)
    ) == list(numbers - numbers % 7)


@settings(deadline=None, max_examples=100)
@given(st.lists(st.text() | st.text("the ings-=▁\n"), min_size=1, max_size=10))
def test_token_ids_match_sentencepiece(path, library, texts):
    assert load_model(path).encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_unigram_segmentation_score_matches_sentencepiece(path):
    model_proto = Path(path).read_bytes() + UNIGRAM_TRAINER_SPEC
    unigram = SentencePieceProcessor(model_proto=model_proto)
    texts = [*generate_text(1, 300).split(), "naïve🙂𝒳"]
    for text, ids in zip(
        texts, PieceModel(model_proto).encode(pa.array(texts)).to_pylist()
    ):
        assert unigram.decode(ids) == text
        assert sum(map(unigram.get_score, ids)) == sum(
            map(unigram.get_score, unigram.encode(text))
        )


def test_rejects_model_with_user_defined_pieces(path):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(Path(path).read_bytes() + USER_DEFINED_PIECE)


def test_edge_case_and_duplicate_rows_round_trip(table, library):
    texts = [*EDGE_CASE_TEXTS, "a", "GATTACA" * 20_000]
    docs_df = table(
        [(text, "clash", 1) for text in texts], "text string, ids string, decoded int"
    )
    rows = decode_pieces(encode_pieces(docs_df)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.ids, row.decoded, row.round_trip) == (
            library.encode(row.text or ""),
            row.text or "",
            True,
        )
    assert decode_pieces(encode_pieces(docs_df.limit(0))).count() == 0


def test_decode_handles_null_special_and_invalid_ids(table, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, None, 10**6],
        [invalid_byte_id],
    ]
    decoded = [
        row.decoded
        for row in decode_pieces(table(zip(id_lists), "ids array<int>")).collect()
    ]
    assert decoded == ["", "", "the", "the" + 2 * UNKNOWN_TEXT, "�"]
