"""Flat array representations of the words, lines and characters in a batch of texts."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TextSegments:
    """The dictionary-encoded words or lines of ``n_texts`` texts, in order.

    For each segment, ``rows`` holds the index of its text and ``codes`` holds its index into ``values``.
    """

    rows: np.ndarray
    codes: np.ndarray
    values: pa.Array
    n_texts: int

    def total(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the segments in each text, or sum their ``weights`` if given."""
        return np.bincount(self.rows, weights, self.n_texts).astype(np.int64)

    def spread(self, per_value: pa.Array) -> np.ndarray:
        """Expand an array with one entry per distinct value to one entry per segment."""
        return per_value.to_numpy(zero_copy_only=False)[self.codes]

    def local_codes(self) -> np.ndarray:
        """Assign a dense code to each distinct (text, segment value) pair, in order of first occurrence."""
        return factorise(self.rows * len(self.values) + self.codes)


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    split = pc.ascii_split_whitespace(texts)
    return _build_segments(split, pc.not_equal(split.flatten(), ""))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts on line feeds, dropping blank lines and leaving the rest untrimmed."""
    split = pc.split_pattern(texts, "\n")
    return _build_segments(
        split, pc.not_equal(pc.ascii_trim_whitespace(split.flatten()), "")
    )


def factorise(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense integer codes, starting from 0 in order of first occurrence."""
    return pc.dictionary_encode(keys).indices.to_numpy().astype(np.int64)


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each dense code, as assigned by ``factorise``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def unicode_categories() -> np.ndarray:
    """Return the two-letter Unicode general category of every code point."""
    return np.fromiter(
        (
            unicodedata.category(chr(code_point))
            for code_point in range(sys.maxunicode + 1)
        ),
        "S2",
    )


def _build_segments(split: pa.ListArray, mask: pa.Array) -> TextSegments:
    encoded = split.flatten().filter(mask).dictionary_encode()
    rows = pc.list_parent_indices(split).filter(mask).to_numpy()
    return TextSegments(
        rows.astype(np.int64),
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary,
        len(split),
    )
