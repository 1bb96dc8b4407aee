"""Hashed word shingle sets and their MinHash signatures."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cutline.llm.text_arrays import split_words

SKETCH_SIZE = 128
SKETCH_TOKEN_DTYPE = np.dtype("<u2")
SHINGLE_BLOCK_SIZE = 2048

# The odd 64-bit number nearest to 2^64 divided by the golden ratio, as used in multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.array(
    [[xxh3_64_intdigest(b"", seed) >> 32 | 1] for seed in range(SKETCH_SIZE)], np.uint32
)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    A non-empty text with fewer words forms a single shingle.
    """
    words = split_words(texts)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.values.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )
    return [
        _hash_shingles(word_hashes, shingle_size)
        for word_hashes in np.split(hashes[words.codes], np.cumsum(words.total())[:-1])
    ]


def compute_minhash(shingles: np.ndarray) -> bytes:
    """Compute the MinHash signature of a shingle set, with one token per random permutation.

    The fraction of matching tokens in two signatures estimates the Jaccard similarity of their sets.
    """
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.full(SKETCH_SIZE, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), SHINGLE_BLOCK_SIZE):
        min_hashes = np.minimum(
            min_hashes,
            (_PERMUTATIONS * keys[start : start + SHINGLE_BLOCK_SIZE]).min(axis=1),
        )
    return min_hashes.astype(SKETCH_TOKEN_DTYPE).tobytes()


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    hashes = word_hashes
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    hashes = np.sort(hashes)
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
