"""Exact token counts that are updated incrementally after edits, without re-encoding whole documents.

Each document is split at pre-token boundaries into chunks of a few hundred characters, which form the leaves of a
segment tree of character and token sums. The tree is stored in two array columns alongside the text. An edit locates
the affected leaves using the character sums, re-encodes only those leaves and updates their ancestors' sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cutline.llm.batches import Columns, add_arrow_columns, sanitise_text
from cutline.llm.vocabulary import (
    BYTE_BPE_FILE,
    ByteBpeTokenizer,
    load_byte_bpe,
    resolve_tokenizer_path,
)

LEAF_CHARS = 256
# A boundary is a space plus the next character, so an edit can invalidate one up to this many characters before it.
CONTEXT_CHARS = 2

TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"
EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens`` and the segment tree columns ``char_sums`` and ``token_sums`` for each full text.

    A null or empty text has no tokens. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output.
    """
    path = resolve_tokenizer_path(tokenizer_path, BYTE_BPE_FILE)

    def count_batch(texts: pa.Array) -> Columns:
        tokenizer = load_byte_bpe(path)
        return _trees_to_columns(
            [CountedText.of(content, tokenizer).tree for content in texts.to_pylist()]
        )

    return add_arrow_columns(docs, count_batch, [sanitise_text(text)], TREE_SCHEMA)


def apply_edits(
    counted: DataFrame,
    tokenizer_path: str | None = None,
    text: str = "text",
    edits: str = "edits",
) -> DataFrame:
    """Apply edits to the ``count_tokens`` output, update its counts and trees, and add ``reencoded_chars``.

    The ``edits`` column is a list of (``start``, ``end``, ``replacement``) in code points, end exclusive. Edits are
    applied in order, each to the result of the previous one. The output can be stored and edited again with the same
    tokenizer.

    Positions are clamped to the text bounds, and an ``end`` that is null or before ``start`` makes the edit an
    insertion. A null replacement or text is treated as empty. A null list, edit or ``start`` is a no-op.
    """
    path = resolve_tokenizer_path(tokenizer_path, BYTE_BPE_FILE)

    def edit_batch(*columns: pa.Array) -> Columns:
        documents = []
        for content, char_sums, token_sums, doc_edits in zip(
            *(column.to_pylist() for column in columns), strict=True
        ):
            document = CountedText(
                content, CountTree(char_sums, token_sums), load_byte_bpe(path)
            )
            for edit in doc_edits or ():
                if edit and edit["start"] is not None:
                    document.replace(
                        edit["start"], edit["end"] or 0, edit["replacement"] or ""
                    )
            documents.append(document)
        return {
            text: [document.text for document in documents],
            "reencoded_chars": [document.reencoded_chars for document in documents],
            **_trees_to_columns([document.tree for document in documents]),
        }

    inputs = [sanitise_text(text), col("char_sums"), col("token_sums"), col(edits)]
    return add_arrow_columns(
        counted,
        edit_batch,
        inputs,
        f"`{text}` string, reencoded_chars long, {TREE_SCHEMA}",
    )


@dataclass(slots=True)
class CountTree:
    """A segment tree in heap order: node 1 is the root, node ``n`` sums ``2n`` and ``2n + 1``, and leaves come last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "CountTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree.assign(capacity, leaves)
        return tree

    @property
    def first_leaf(self) -> int:
        return len(self.chars) // 2

    def find(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at ``position`` and that leaf's start offset in the text."""
        node, start, first_leaf = 1, 0, self.first_leaf
        while node < first_leaf:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def assign(self, first: int, leaves: list[tuple[int, int]]) -> None:
        """Overwrite the leaves starting at ``first`` and recompute their ancestors' sums."""
        for node, leaf in enumerate(leaves, first):
            self.chars[node], self.tokens[node] = leaf
        last = first + len(leaves) - 1
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def splice(
        self, first: int, last: int, leaves: list[tuple[int, int]]
    ) -> "CountTree":
        """Replace leaves ``first`` to ``last`` inclusive with ``leaves``, building a new tree if they do not fit."""
        free_slots = last - first + 1 - len(leaves)
        if free_slots < 0:
            return CountTree.over(
                self._filled(self.first_leaf, first)
                + leaves
                + self._filled(last + 1, None)
            )
        self.assign(first, leaves + [(0, 0)] * free_slots)
        return self

    def _filled(self, first: int, stop: int | None) -> list[tuple[int, int]]:
        return [
            leaf
            for leaf in zip(
                self.chars[first:stop], self.tokens[first:stop], strict=True
            )
            if leaf[0]
        ]


@dataclass(slots=True)
class CountedText:
    """A text with its segment tree and a running count of the characters re-encoded by edits."""

    text: str
    tree: CountTree
    tokenizer: ByteBpeTokenizer
    reencoded_chars: int = 0

    @classmethod
    def of(cls, text: str, tokenizer: ByteBpeTokenizer) -> "CountedText":
        return cls(text, CountTree.over(list(_leaves(text, tokenizer))), tokenizer)

    def replace(self, start: int, end: int, replacement: str) -> None:
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        first, region_start = self.tree.find(max(start - CONTEXT_CHARS, 0))
        last, last_start = self.tree.find(max(end - 1, 0))
        region = (
            self.text[region_start:start]
            + replacement
            + self.text[end : last_start + self.tree.chars[last]]
        )
        self.tree = self.tree.splice(first, last, list(_leaves(region, self.tokenizer)))
        self.text = self.text[:start] + replacement + self.text[end:]
        self.reencoded_chars += len(region)


def _leaves(text: str, tokenizer: ByteBpeTokenizer) -> Iterator[tuple[int, int]]:
    """Split the text into leaves and yield the character and token count of each.

    The last leaf may be twice the usual size, which lets a leaf grow without being split.
    """
    start = 0
    while start < len(text):
        boundary = tokenizer.BOUNDARY.search(
            text, start + LEAF_CHARS, len(text) - LEAF_CHARS
        )
        end = boundary.start() if boundary else len(text)
        yield end - start, len(tokenizer.encode(text[start:end]))
        start = end


def _trees_to_columns(trees: list[CountTree]) -> Columns:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
    }
