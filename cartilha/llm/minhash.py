"""Word shingles and their circulant MinHash signatures.

Follows Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022), which uses two
permutations in total instead of one per hash value. The first randomizes the set's elements. The second is
circularly shifted by one position per hash value and ranks the permuted elements; the minimum rank is the hash value.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartilha.llm.hashing import combine_hashes, distinct, hash_ngrams, hash_words

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of ``bands * band_rows`` hash values over a universe of ``2 ** universe_bits`` elements.

    Two sets with Jaccard similarity s share no LSH band with probability about ``(1 - s ** band_rows) ** bands``.
    With the defaults, this false negative rate is 2e-6 at s = 0.75 and 5e-9 at s = 0.8.
    """

    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    universe_bits: int = 20
    seed: int = 0

    def shingles(self, text: str) -> np.ndarray:
        """Return the 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only A to Z are lowercased. If there are fewer than
        ``shingle_words`` words, they form a single shingle.
        """
        word_hashes = hash_words(text.encode().lower().split())
        width = max(1, min(self.shingle_words, len(word_hashes)))
        return distinct(hash_ngrams(word_hashes, range(width)).view(np.int64))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        initial_perm, ranks = self._permutations
        indices = initial_perm[shingles & (len(initial_perm) - 1)]
        batch_starts = range(0, len(indices), _SHINGLE_BATCH_SIZE)
        return np.min(
            [
                ranks[indices[i : i + _SHINGLE_BATCH_SIZE]].min(axis=0)
                for i in batch_starts
            ],
            axis=0,
        )

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Hash each signature band with its band number into an LSH bucket key. An empty set has no buckets."""
        if not len(shingles):
            return np.empty(0, np.int64)
        rows = (
            self.signature(shingles)
            .astype(np.uint64)
            .reshape(self.bands, self.band_rows)
            .T
        )
        return combine_hashes(
            [np.arange(1, self.bands + 1, dtype=np.uint64), *rows]
        ).view(np.int64)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and a view of the circulant one where row i holds the rank of i after each shift."""
        rng = np.random.RandomState(self.seed)
        initial_perm, circulant = (
            rng.permutation(2**self.universe_bits).astype(np.int32) for _ in range(2)
        )
        n_hashes = self.bands * self.band_rows
        return initial_perm, sliding_window_view(
            np.resize(circulant, len(circulant) + n_hashes - 1), n_hashes
        )
