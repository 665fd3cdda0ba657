"""64-bit word and n-gram hashes that are deterministic across machines."""

from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on the order of the arrays."""
    state = np.uint64(0)
    for hashes in hash_arrays:
        state = (state ^ hashes) * _MULTIPLIER
        state ^= state >> np.uint64(32)
    return state


def hash_ngrams(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram defined by the ascending ``offsets`` at every position where all offsets are in bounds."""
    count = max(len(word_hashes) - offsets[-1], 0)
    return combine_hashes(word_hashes[offset : offset + count] for offset in offsets)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_hashes = np.sort(hashes)
    return np.delete(
        sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    )
