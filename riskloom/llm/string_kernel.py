"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Similarity is based on the three-character subsequences that two words share, after padding each
word with boundary markers. An occurrence's weight decays with each character that it skips, so an
inserted character weakens a match without breaking it. The kernel is normalised and raised to a
power, which keeps it positive definite and suppresses spurious similarity.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.words import HASH_MULTIPLIER, splitmix64

DECAY = 0.7
MAX_SKIPPED = 3
DEGREE = 3

# Each subsequence is packed into one sort key: the word's index in its batch, hash and skip count.
_WORD_BITS, _SKIP_BITS = 9, 2
_HASH_BITS = 64 - _WORD_BITS - _SKIP_BITS


class LandmarkKernel:
    """The kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        self._count = len(landmarks)
        features = [_subsequence_features([landmark])[1:] for landmark in landmarks]
        keys, weights = map(np.concatenate, zip(*features))
        landmark_indices = np.repeat(
            np.arange(self._count), [len(entry[0]) for entry in features]
        )
        order = np.argsort(keys)
        unique_keys, self._starts, self._sizes = np.unique(
            keys[order], True, return_counts=True
        )
        self._keys = pa.array(unique_keys)
        self._owners = landmark_indices[order]
        self._weights = weights[order]

    def times(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix (words by landmarks) by ``coefficients``.

        Words are processed in batches, so the full matrix is never materialised.
        """
        batch_products = (
            self._matrix(batch) @ coefficients
            for batch in batched(words, 1 << _WORD_BITS)
        )
        return np.concatenate([coefficients[:0], *batch_products])

    def nearest(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's maximum kernel value over all landmarks."""
        batch_maxima = (
            self._matrix(batch).max(axis=1) for batch in batched(words, 1 << _WORD_BITS)
        )
        return np.concatenate([np.zeros(0), *batch_maxima])

    def _matrix(self, words: Sequence[str]) -> np.ndarray:
        word_indices, keys, weights = _subsequence_features(words)
        key_indices = pc.index_in(keys, self._keys).fill_null(-1).to_numpy()
        matched = np.flatnonzero(key_indices >= 0)
        starts = self._starts[key_indices[matched]]
        sizes = self._sizes[key_indices[matched]]
        posting_indices = np.repeat(
            starts - np.cumsum(sizes) + sizes, sizes
        ) + np.arange(sizes.sum())
        cell_indices = (
            np.repeat(word_indices[matched] * self._count, sizes)
            + self._owners[posting_indices]
        )
        products = np.repeat(weights[matched], sizes) * self._weights[posting_indices]
        cosines = np.bincount(cell_indices, products, len(words) * self._count).astype(
            float, copy=False
        )
        kernel_values = cosines.copy()
        for _ in range(DEGREE - 1):
            kernel_values *= cosines
        return kernel_values.reshape(len(words), self._count)


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, hash and weight of distinct subsequences, L2-normalised per word."""
    padded_text = "".join(f"^{word}$" for word in words)
    char_hashes = splitmix64(
        np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    )
    shifted_indices = np.arange(len(words), dtype=np.uint64) << (64 - _WORD_BITS)
    word_indices = np.repeat(shifted_indices, [len(word) + 2 for word in words])
    occurrences = []
    for n_skipped in range(MAX_SKIPPED + 1):
        last_offset = n_skipped + 2
        first_positions = np.flatnonzero(
            word_indices[:-last_offset] == word_indices[last_offset:]
        )
        endpoint_hashes = (
            char_hashes[first_positions] * HASH_MULTIPLIER
            + char_hashes[first_positions + last_offset]
        )
        endpoint_hashes *= HASH_MULTIPLIER
        for middle_offset in range(1, last_offset):
            hashes = (
                endpoint_hashes + char_hashes[first_positions + middle_offset]
            ) >> (64 - _HASH_BITS)
            occurrences.append(
                word_indices[first_positions] | (hashes << _SKIP_BITS) | n_skipped
            )
    packed = np.sort(np.concatenate(occurrences))
    group_keys = packed >> _SKIP_BITS
    group_starts = np.flatnonzero(np.append(True, group_keys[1:] != group_keys[:-1]))
    decays = DECAY ** np.arange(MAX_SKIPPED + 1)
    weights = np.add.reduceat(
        decays[packed.view(np.int64) & ((1 << _SKIP_BITS) - 1)], group_starts
    )
    word_indices = (group_keys[group_starts] >> _HASH_BITS).view(np.int64)
    norms = np.sqrt(np.bincount(word_indices, weights * weights))
    return (
        word_indices,
        group_keys[group_starts] & ((1 << _HASH_BITS) - 1),
        weights / norms[word_indices],
    )
