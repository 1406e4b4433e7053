"""Hash functions for words, word prefixes and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_stems(words: Sequence[bytes], prefix_lengths: Sequence[int]) -> np.ndarray:
    """Hash the word prefixes of each length in ``prefix_lengths`` (1 to 8 bytes), skipping words that are too short."""
    packed_words = np.array(words, "S8").view(">u8")
    prefixes = np.concatenate(
        [packed_words >> np.uint64(64 - 8 * length) for length in prefix_lengths]
    )
    # Swap bytes because the product is best mixed in its high bytes, while bucketing uses the low ones.
    return (prefixes[prefixes.astype(np.uint8) != 0] * HASH_MULTIPLIER).byteswap()


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram. The result is empty if there are fewer than ``n`` words."""
    n_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:n_ngrams]
    for offset in range(1, n):
        ngram_hashes = (
            ngram_hashes * HASH_MULTIPLIER + word_hashes[offset : offset + n_ngrams]
        )
    return ngram_hashes
