"""Tokenization of Arrow text batches without allocating a Python object per word."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

CHUNK_BYTES = 2 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice ``CHUNK_BYTES``, unless the session already sets a limit.

    Both the JVM and Python hold several copies of each batch outside Spark-managed memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * CHUNK_BYTES)


def _iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``CHUNK_BYTES`` to bound memory usage. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to a text column in chunks, using an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _iter_chunk_slices(texts)]
        )

    _configure_arrow_batch_size(SparkSession.active())
    # Mark the UDF as nondeterministic so the optimiser does not duplicate the call in filters.
    return arrow_udf(apply, return_type).asNondeterministic()(text)


def map_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, passing each partition to ``func`` in chunks sized by ``text`` bytes."""

    def apply(batches: Batches) -> Batches:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in _iter_chunk_slices(batch["text"])
        )

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 ``data`` to character offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), byte_offsets
    )


class TokenizedTexts:
    """A batch of texts split into words on ASCII ``separators``.

    ``data`` holds the concatenated, newline-terminated texts, and ``offsets`` holds their start
    offsets. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from
    ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offsets, data = terminated.buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1)
        self.data = np.frombuffer(data, np.uint8, self.offsets[-1])
        translation_table = bytes.maketrans(
            separators + string.ascii_uppercase.encode(),
            b" " * len(separators) + string.ascii_lowercase.encode(),
        )
        self.folded = self.data.tobytes().translate(translation_table)
        in_word = np.frombuffer(self.folded, np.uint8) != ord(" ")
        self._edges = np.append(0, np.flatnonzero(np.diff(in_word, prepend=False)))
        self.starts, self.ends = self._edges[1::2], self._edges[2::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the ASCII-lowercased words and return the vocabulary and indices."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.folded)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        words = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        return words.dictionary, words.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each ASCII-lowercased word."""
        vocabulary, codes = self.encoded()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
        )[codes]
