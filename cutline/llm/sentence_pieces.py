"""SentencePiece encoding (using streaming Viterbi) and decoding. Both run in a single pass without a shuffle.

For a unigram model, each step's score is the log-probability of its piece. A BPE model's scores are merge priorities,
which cannot be meaningfully summed. However, the BPE encoding is the only segmentation in which every adjacent pair of
pieces, encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). A BPE step therefore scores zero if that holds and -inf otherwise, so the same search produces the ids that the
model was trained with.
"""

import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from cutline.llm.batches import Columns, add_arrow_columns, sanitise_text
from cutline.llm.text_arrays import to_code_points
from cutline.llm.viterbi import (
    NO_PIECE,
    PairCache,
    PieceMatcher,
    StepScores,
    viterbi_segment,
)
from cutline.llm.vocabulary import TOKEN_ID_DTYPE, resolve_tokenizer_path

MODEL_FILE = "piece_bpe_32k.model"
PAIR_HASH_BITS = 22

# SentencePiece format constants: the space marker, the decoded text of an unknown id and the unknown-character penalty.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0
# Protobuf field numbers, followed by the enum values for model type and piece type.
PIECES, TRAINER, TYPE = 1, 2, 3
UNIGRAM, BPE = 1, 2
USER_DEFINED, UNUSED = 4, 5


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``ids``, the piece ids of each full text, and ``round_trip``, whether they decode to exactly that text.

    Existing columns with these names are replaced. A null text is treated as empty and has no ids. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output.
    """
    path = resolve_tokenizer_path(model_path, MODEL_FILE)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = load_model(path).encode(texts)
        return {"ids": ids, "round_trip": pc.equal(texts, load_model(path).decode(ids))}

    return add_arrow_columns(
        docs, encode_batch, [sanitise_text(text)], "ids array<int>, round_trip boolean"
    )


def decode_pieces(
    encoded: DataFrame, model_path: str | None = None, ids: str = "ids"
) -> DataFrame:
    """Decode each list of ids into a ``decoded`` text column, replacing any existing column with that name.

    A null or empty list decodes to the empty string. Control ids produce no text, null and out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    path = resolve_tokenizer_path(model_path, MODEL_FILE)

    def decode_batch(id_lists: pa.Array) -> Columns:
        return {"decoded": load_model(path).decode(id_lists)}

    return add_arrow_columns(encoded, decode_batch, [col(ids)], "decoded string")


class PieceModel:
    """A unigram or BPE model. The SentencePiece library is used only to read the vocabulary and normalise text."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._unknown = processor.unk_id()
        self._pieces = [""] * processor.get_piece_size()
        self._priorities = {}
        self._byte_ids = np.full(256, self._unknown, TOKEN_ID_DTYPE)
        piece_bytes = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[piece_bytes[-1][0]] = piece_id
            elif processor.is_control(piece_id) or piece_id == self._unknown:
                piece_bytes.append(
                    UNKNOWN_TEXT.encode() if piece_id == self._unknown else b""
                )
            else:
                self._pieces[piece_id], self._priorities[piece] = (
                    piece,
                    processor.get_score(piece_id),
                )
                piece_bytes.append(piece.replace(SPACE_MARKER, " ").encode())
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._added_prefix = (
            " " if processor.normalize("a").startswith(SPACE_MARKER) else ""
        )
        self._matcher = PieceMatcher(self._pieces, self._unknown)
        self._step_scores = (
            self._merge_scores()
            if _parse_model_type(model_proto) == BPE
            else self._unigram_scores()
        )
        self._is_piece = np.zeros(sys.maxunicode + 1, bool)
        self._within_a_piece = np.zeros(1 << PAIR_HASH_BITS, bool)
        self._is_piece[[ord(piece) for piece in self._pieces if len(piece) == 1]] = True
        self._within_a_piece[
            _hash_character_pairs(to_code_points("\0".join(self._pieces)))
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as piece ids, splitting them between characters that are not adjacent in any piece.

        All Viterbi paths converge at these split points, so each segment can be encoded independently.
        """
        normalised = [self._library.normalize(text) for text in texts.to_pylist()]
        code_points = to_code_points("".join(normalised))
        text_offsets = np.cumsum([0, *map(len, normalised)])
        is_boundary = np.zeros(len(code_points) + 1, bool)
        in_vocab = self._is_piece.take(code_points)
        is_boundary[1:-1] = ~self._within_a_piece.take(
            _hash_character_pairs(code_points)
        ) & (in_vocab[:-1] | in_vocab[1:])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(boundaries * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_stretches(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._unknown
        )
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        piece_bytes = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._spellings.take(valid_ids)
        )
        joined = pc.binary_join(piece_bytes, b"").to_pylist()
        return [
            text.decode(errors="replace").removeprefix(self._added_prefix)
            for text in joined
        ]

    def _encode_stretches(self, segments: pa.LargeBinaryArray) -> pa.ListArray:
        text = b"".join(segments.to_numpy(zero_copy_only=False)).decode("utf-32-le")
        code_points = to_code_points(text)
        offsets = np.append(
            0, pc.binary_length(segments).to_numpy().cumsum() // code_points.itemsize
        )
        piece_ids = viterbi_segment(
            code_points, offsets, self._matcher, self._step_scores
        )

        utf8 = np.frombuffer(text.encode(), np.uint8)
        is_char_start = utf8 & 0xC0 != 0x80
        char_index = is_char_start.cumsum() - 1
        is_unknown = piece_ids[char_index] == self._unknown
        ids = np.where(
            is_unknown,
            self._byte_ids[utf8],
            np.where(is_char_start, piece_ids[char_index], NO_PIECE),
        )
        # Without byte fallback, consecutive unknown characters collapse into a single unknown id.
        is_repeated_unknown = np.append(
            False, (ids[1:] == self._unknown) & (ids[:-1] == self._unknown)
        )
        is_repeated_unknown[np.flatnonzero(is_char_start)[offsets[:-1]]] = False
        emit_mask = (ids != NO_PIECE) & ~is_repeated_unknown
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(char_index[emit_mask], offsets), pa.int32()),
            ids[emit_mask],
        )

    def _unigram_scores(self) -> StepScores:
        unknown_score = min(self._priorities.values()) - UNKNOWN_PENALTY
        scores = np.array(
            [self._priorities.get(piece, unknown_score) for piece in self._pieces]
        )
        return lambda _, piece_ids: scores[piece_ids]

    def _merge_scores(self) -> StepScores:
        is_valid_pair = PairCache(self._stay_apart)
        return lambda previous_ids, piece_ids: np.where(
            is_valid_pair(previous_ids, piece_ids), 0.0, -np.inf
        )

    def _stay_apart(self, previous_id: int, piece_id: int) -> bool:
        """Check whether running BPE on the characters of two pieces yields the same two pieces.

        Merges are applied in priority order, with ties going to the leftmost pair.
        """
        pieces = [
            piece
            for piece in (self._pieces[previous_id], self._pieces[piece_id])
            if piece
        ]
        symbols = list("".join(pieces))
        while merges := [
            (-self._priorities[left + right], index)
            for index, (left, right) in enumerate(pairwise(symbols))
            if left + right in self._priorities
        ]:
            index = min(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == pieces


@lru_cache(maxsize=1)
def load_model(path: str) -> PieceModel:
    """Load the model at ``path``, caching it on the worker across tasks."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def _hash_character_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only makes a segment longer than necessary."""
    return (code_points[:-1] * np.uint32(40_503) + code_points[1:]) & np.uint32(
        (1 << PAIR_HASH_BITS) - 1
    )


def _parse_model_type(model_proto: bytes) -> int:
    """Parse the model type (unigram or BPE), which the library does not expose. Raise on unsupported models."""
    types = {PIECES: [], TRAINER: [UNIGRAM]}
    for field_number, submessage in _iter_protobuf_fields(model_proto):
        if field_number in types:
            types[field_number] += [
                value
                for subfield, value in _iter_protobuf_fields(submessage)
                if subfield == TYPE
            ]
    if types[TRAINER][-1] not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(
        types[PIECES]
    ):
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces are supported."
        )
    return types[TRAINER][-1]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * shift
            for shift, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += length
            yield field_number, message[offset - length : offset]
