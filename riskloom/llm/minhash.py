"""Shingle sets and their one-permutation MinHash signatures."""

import numpy as np
import pyarrow as pa

from riskloom.llm.words import HASH_MULTIPLIER, TokenizedTexts, splitmix64


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text shorter than ``width`` words forms a single shingle. A text with no words has none.
    """
    words = TokenizedTexts(texts)
    # Zero-pad each text so that shingles do not cross document boundaries.
    padded = np.zeros(len(words.starts) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.starts)) + width * words.owners()] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * HASH_MULTIPLIER
            + padded[offset : offset + len(rolling_hashes)]
        )
    shingles = splitmix64(rolling_hashes)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


class OnePermutationHasher:
    """MinHash using a single hash per shingle (Li, Owen and Zhang, 2012).

    The hash range is split into equal-width bins, and each bin keeps its minimum value. Empty bins
    are filled by optimal densification (Shrivastava, 2017): each follows its own random probe
    sequence, fixed across documents, and copies the value of the first non-empty bin.
    """

    def __init__(self, n_bins: int, seed: int = 0):
        self._floors = np.arange(n_bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_bins
        )
        # Only the first probe of a bin matters: [i, j] is bin j's rank in bin i's probe sequence.
        probe_ranks = np.tile(np.arange(1, n_bins + 1, dtype=np.int32), (n_bins, 1))
        self._visits = np.random.default_rng(seed).permuted(probe_ranks, axis=1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one value per bin for a sorted set of hashes, or zeros if the set is empty."""
        if not len(shingles):
            return np.zeros_like(self._floors)
        min_indices = np.searchsorted(shingles, self._floors)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        source_bins = self._visits[~is_filled][:, is_filled].argmin(axis=1)
        min_indices[~is_filled] = min_indices[is_filled][source_bins]
        return shingles[min_indices]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per signature and band."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys * HASH_MULTIPLIER + values)
    return keys.view(np.int64)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
