"""Tokenizer file resolution and byte-level BPE encoding."""

import json
import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

BYTE_BPE_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<i4")

# The byte-level pre-tokenization regex, and the bytes that the byte-to-Unicode mapping leaves unchanged.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The last character of a multi-character whitespace run belongs to the next pre-token. Text is split there first,
# because a lookahead in the pattern would require a slower, backtracking search. The character class is Unicode
# White_Space; Python's \s matches additional characters.
WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MULTI_WHITESPACE_END_PATTERN = re.compile(
    f"[{WHITESPACE}][{WHITESPACE}][^{WHITESPACE}]"
)
LONG_RUN_CHARS = 1024


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, else ``default_name`` under ``TOKENIZER_DIR``. The path must exist on every node."""
    if path:
        return str(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to the folder that holds it."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], default_name)


class ByteBpeTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` file. Special token strings are encoded as plain text.

    A space followed by a non-whitespace character always starts a pre-token, and merges never cross pre-tokens.
    Text can therefore be split at any ``BOUNDARY`` match and encoded in chunks with the same result.
    """

    BOUNDARY = re.compile(r" \S")

    def __init__(self, path: str):
        self._general = Tokenizer.from_file(path)
        self._general.encode_special_tokens = True
        self._general.no_truncation()
        self._general.no_padding()
        pre_tokenizer = self._general.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if not is_supported or self._general.normalizer:
            raise ValueError(
                f"{path} is not a byte-level tokenizer without normaliser or prefix space."
            )
        ranks = _build_merge_ranks(json.loads(self._general.to_str())["model"])
        # With no special tokens, tiktoken's special token scan stops at every byte. Register a placeholder that is
        # never allowed during encoding.
        placeholder_tokens = {"<|unused|>": max(ranks.values()) + 1}
        self._quick = tiktoken.Encoding(
            path,
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=placeholder_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token IDs.

        tiktoken produces the same IDs several times faster but cannot handle very long pre-tokens, so text that may
        contain one falls back to ``tokenizers``.
        """
        window_starts = range(0, len(text) - LONG_RUN_CHARS, LONG_RUN_CHARS)
        if all(
            self.BOUNDARY.search(text, start, start + LONG_RUN_CHARS)
            for start in window_starts
        ):
            split_points = (
                0,
                *(
                    match.start() + 1
                    for match in MULTI_WHITESPACE_END_PATTERN.finditer(text)
                ),
                len(text),
            )
            chunks = [
                self._quick.encode_to_numpy(text[a:b], disallowed_special=())
                for a, b in pairwise(split_points)
            ]
            return np.concatenate(chunks, dtype=TOKEN_ID_DTYPE)
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


@lru_cache(maxsize=1)
def load_byte_bpe(path: str) -> ByteBpeTokenizer:
    """Load the tokenizer at ``path``, cached so that each worker reuses it across tasks."""
    return ByteBpeTokenizer(path)


def _build_merge_ranks(model: dict) -> dict[bytes, int]:
    non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(code): byte for code, byte in enumerate(non_printable, 256)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if any(
        vocab[earlier] >= vocab[later] for earlier, later in pairwise(merged_tokens)
    ):
        raise ValueError("The tokenizer's ids must rise in the order of its merges.")
    return {
        bytes(map(char_to_byte.__getitem__, token)): vocab[token]
        for token in (*char_to_byte, *merged_tokens)
    }
