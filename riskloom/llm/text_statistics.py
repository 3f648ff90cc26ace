"""Document-level statistics that separate prose from low-quality text in any alphabetic language."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from riskloom.llm.words import TokenizedTexts, apply_text_udf

# Each character class is measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
    "exclamation_share": "!?",
    "punctuation_share": ".,;:",
    "line_break_share": "\n",
}
_WORD_STATISTICS = (
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "repeated_trigram_share",
)
STATISTICS = (*_CHARACTER_CLASSES, *_WORD_STATISTICS)


def text_statistics(text: Column) -> Column:
    """Return a struct with a double for each of ``STATISTICS``, all 0 for a null or empty text."""
    return apply_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS), text
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    tokenized = TokenizedTexts(texts)
    stats = _character_class_ratios(tokenized) | _word_statistics(tokenized)
    return pa.StructArray.from_arrays(
        [stats[name].round(3) for name in STATISTICS], STATISTICS
    )


def _character_class_ratios(tokenized: TokenizedTexts) -> dict[str, np.ndarray]:
    texts = np.split(tokenized.data, tokenized.offsets[1:-1])
    byte_counts = np.stack([np.bincount(text[:-1], minlength=256) for text in texts])
    text_lengths = np.maximum(byte_counts.sum(axis=1), 1)
    return {
        name: byte_counts[:, list(chars.encode())].sum(axis=1) / text_lengths
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _word_statistics(tokenized: TokenizedTexts) -> dict[str, np.ndarray]:
    vocabulary, word_ids = tokenized.encoded()
    text_indices = tokenized.owners()
    word_lengths = tokenized.ends - tokenized.starts
    divisor = np.maximum(tokenized.counts, 1)
    repetition_counts = np.array(
        [
            _repetition_counts(text_word_ids, len(vocabulary))
            for text_word_ids in np.split(word_ids, tokenized.bounds[1:-1])
        ]
    )
    distinct_ratio, top_word_ratio, consecutive_repeat_ratio, repeated_trigram_ratio = (
        repetition_counts.T / divisor
    )

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(divisor)) / divisor

    return {
        "log_words": np.log1p(tokenized.counts),
        "mean_word_bytes": mean_per_text(word_lengths),
        "short_word_share": mean_per_text(word_lengths <= 3),
        "long_word_share": mean_per_text(word_lengths >= 12),
        "distinct_word_share": distinct_ratio,
        "top_word_share": top_word_ratio,
        "echoed_word_share": consecutive_repeat_ratio,
        "repeated_trigram_share": repeated_trigram_ratio,
    }


def _repetition_counts(
    word_ids: np.ndarray, vocabulary_size: int
) -> tuple[int, int, int, int]:
    """Count distinct words, repeats of the top word, consecutive repeats and duplicate trigrams."""
    counts = np.unique_counts(word_ids).counts
    ids_int64 = word_ids.astype(np.int64)
    trigrams = np.sort(
        (ids_int64[:-2] * vocabulary_size + ids_int64[1:-1]) * vocabulary_size
        + ids_int64[2:]
    )
    return (
        len(counts),
        counts.max(initial=1) - 1,
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    )
