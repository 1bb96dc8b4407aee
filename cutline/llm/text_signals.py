"""Document-level counts used as text quality signals by both the quality rules and the quality classifier."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cutline.llm.batches import add_arrow_columns, sanitise_text
from cutline.llm.text_arrays import (
    TextSegments,
    to_code_points,
    factorise,
    is_first_occurrence,
    split_lines,
    unicode_categories,
    split_words,
)

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".!?。！？"
SHORT_WORD_CHARS = 3
REPEAT_WINDOW = 3

CHARACTER_COUNTS = (
    "n_other",
    "n_lower",
    "n_upper",
    "n_digits",
    "n_punctuation",
    "n_sentence_marks",
    "n_symbols",
)
WORD_COUNTS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_doubled_words",
    "n_repeat_words",
)
LINE_COUNTS = ("n_lines", "n_dup_lines", "line_chars", "dup_line_chars")
SIGNALS = CHARACTER_COUNTS + WORD_COUNTS + LINE_COUNTS


def add_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the ``SIGNALS`` columns for each text. All signals are 0 for a null or empty text.

    Words are split on ASCII whitespace and lengths are in code points. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, ``n_doubled_words`` counts words equal to the previous word, and ``n_repeat_words``
    counts words in any trigram that occurs more than once. Caseless letters count as lowercase.
    """
    return add_arrow_columns(
        docs,
        count_signals,
        [sanitise_text(text)],
        ", ".join(f"{name} long" for name in SIGNALS),
    )


def count_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    return (
        _compute_character_counts(texts)
        | _compute_word_counts(split_words(texts))
        | _compute_line_counts(split_lines(texts))
    )


def _compute_character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    classes_per_text = (
        _build_character_class_table().take(to_code_points(text))
        for text in texts.to_pylist()
    )
    counts = np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_COUNTS))
            for classes in classes_per_text
        ]
    )
    return dict(zip(CHARACTER_COUNTS, counts.T, strict=True))


def _compute_word_counts(words: TextSegments) -> dict[str, np.ndarray]:
    lengths = words.spread(pc.utf8_length(words.values))
    codes = words.local_codes()
    return {
        "n_words": words.total(),
        "word_chars": words.total(lengths),
        "n_short_words": words.total(lengths <= SHORT_WORD_CHARS),
        "n_distinct_words": words.total(is_first_occurrence(codes)),
        "n_doubled_words": words.total(np.diff(codes, prepend=-1) == 0),
        "n_repeat_words": words.total(_in_repeated_window(codes)),
    }


def _compute_line_counts(lines: TextSegments) -> dict[str, np.ndarray]:
    lengths = lines.spread(pc.utf8_length(lines.values))
    is_duplicate = ~is_first_occurrence(lines.local_codes())
    return {
        "n_lines": lines.total(),
        "n_dup_lines": lines.total(is_duplicate),
        "line_chars": lines.total(lengths),
        "dup_line_chars": lines.total(lengths * is_duplicate),
    }


def _in_repeated_window(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a repeated n-gram of ``REPEAT_WINDOW`` words.

    Texts never share codes, so an n-gram that crosses a text boundary occurs only once and needs no special handling.
    """
    ngrams = codes
    for offset in range(1, REPEAT_WINDOW):
        ngrams = factorise(ngrams[:-1] * len(codes) + codes[offset:])
    is_repeated = np.bincount(ngrams)[ngrams] > 1
    word_mask = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        word_mask[offset : offset + len(ngrams)] |= is_repeated
    return word_mask


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to index in ``CHARACTER_COUNTS``. Later classes override earlier ones."""
    categories = unicode_categories()
    major = categories.astype("S1")
    class_selectors = {
        "n_lower": (major == b"L") | (major == b"M"),
        "n_upper": categories == b"Lu",
        "n_digits": major == b"N",
        "n_punctuation": (major == b"P") | (major == b"S"),
        "n_sentence_marks": to_code_points(SENTENCE_MARKS),
        "n_symbols": to_code_points(SYMBOLS),
    }
    classes = np.zeros(len(categories), np.uint8)
    for name, selector in class_selectors.items():
        classes[selector] = CHARACTER_COUNTS.index(name)
    return classes
