"""Detect and remove benchmark contamination in a training corpus.

Texts are tokenized by lowercasing A-Z and splitting on every non-alphanumeric ASCII character. A
benchmark item's windows are its n-grams of ``window_words`` words; a shorter item has one window,
and an item without words has none.

The set of window hashes is broadcast, so every corpus window is looked up without shuffling the
text. The scan emits only candidate matches. These are verified by a join on the n-gram itself, so
a hash collision cannot cause a false positive.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.llm.documents import (
    join_on_doc_key,
    keyed_rows,
    keyed_texts,
    text_or_empty,
)
from riskloom.llm.expressions import merged_spans, replace_spans, total
from riskloom.llm.words import (
    HASH_MULTIPLIER,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    byte_to_char_offsets,
    apply_text_udf,
)
from riskloom.operators.frames import union_all
from riskloom.operators.joins import prepare_skew_join
from riskloom.sources.scratch import cut_lineage

WINDOW_WORDS = 10
MAX_BROADCAST_HASHES = 4_000_000

_WINDOW_FIELDS = ["ngram", "hash", "position", "length", "start", "end"]
_WINDOWS = (
    "n_words long, windows array<struct<"
    "ngram: binary, hash: long, position: int, length: int, start: int, end: int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each row.

    ``n_hit`` counts the words covered by any matching window, ``item_ids`` lists the items of
    ``benchmark`` (``item_id``, ``text``) that those windows come from, and ``spans`` are the merged
    matches as code point offsets, end exclusive. A benchmark with more than
    ``max_broadcast_hashes`` windows is broadcast in batches, each requiring one corpus scan.

    Null and empty texts have no words. Duplicate items count once. An item with a null id still
    matches, but is omitted from ``item_ids``. An empty benchmark produces no matches.
    """
    word_counts, hits = _scan_contamination(
        docs, benchmark, window_words, max_broadcast_hashes
    )
    return word_counts.join(prepare_skew_join(hits), "doc_key", "left").select(
        col("doc_key.doc_id").alias("doc_id"),
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds any match."""
    _, hits = _scan_contamination(docs, benchmark, window_words, MAX_BROADCAST_HASHES)
    return join_on_doc_key(
        keyed_rows(docs), hits.select("doc_key"), "left_anti"
    ).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    marker: str = "",
) -> DataFrame:
    """Replace each span reported by ``find_contamination`` with ``marker``, keeping all rows."""
    _, hits = _scan_contamination(docs, benchmark, window_words, MAX_BROADCAST_HASHES)
    text, spans = col("row.text"), col("spans")
    cleaned_text = when(spans.isNull(), text).otherwise(
        replace_spans(text, spans, marker)
    )
    return (
        join_on_doc_key(
            keyed_rows(docs), hits.select("doc_key", spans), "left", size(spans)
        )
        .select(col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )


def _scan_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_hashes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of each row and the verified matches of each contaminated document."""
    windows = apply_text_udf(
        lambda texts: _extract_benchmark_windows(texts, window_words),
        _WINDOWS,
        text_or_empty(),
    )
    ngrams = cut_lineage(
        benchmark.select("item_id", windows.alias("item"))
        .select("item_id", inline("item.windows"))
        .select("item_id", "ngram", "hash", "length")
    )
    n_windows, lengths = ngrams.agg(count("*"), collect_set("length")).first()
    n_batches = max(1, math.ceil(n_windows / max_broadcast_hashes))
    scans = [
        _find_candidate_windows(
            docs, ngrams.filter(pmod("hash", lit(n_batches)) == batch), lengths
        )
        for batch in range(n_batches)
    ]
    candidates = union_all(scans).select("doc_key", inline("windows"))
    word_span = struct(col("position").alias("start"), expr("position + length AS end"))
    hits_by_doc = (
        candidates.join(
            prepare_skew_join(ngrams.select("ngram", "item_id").distinct()), "ngram"
        )
        .groupBy("doc_key")
        .agg(
            collect_set(word_span).alias("runs"),
            collect_set(struct("start", "end")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = total(
        transform(merged_spans(col("runs")), lambda run: run["end"] - run["start"])
    )
    hits = hits_by_doc.select(
        "doc_key",
        n_hit.alias("n_hit"),
        "item_ids",
        merged_spans(col("spans")).alias("spans"),
    )
    return scans[0].select("doc_key", "n_words"), hits


def _find_candidate_windows(
    docs: DataFrame, ngrams: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return each row's ``doc_key``, ``n_words`` and ``windows`` whose hash is in ``ngrams``."""
    hash_set = _build_hash_set(
        ngrams.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    )
    broadcast_hashes = docs.sparkSession.sparkContext.broadcast(hash_set)

    def find_candidates(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        selected = []
        for length, window_hashes in _rolling_hashes(words, max(lengths, default=0)):
            if length in lengths:
                positions = _probe_hash_set(window_hashes, *broadcast_hashes.value)
                selected.append(
                    (
                        positions,
                        np.full(len(positions), length),
                        window_hashes[positions],
                    )
                )
        return _build_window_array(words, selected)

    scan_col = apply_text_udf(find_candidates, _WINDOWS, col("text")).alias("scan")
    candidates = cut_lineage(
        keyed_texts(docs).select("doc_key", scan_col).select("doc_key", "scan.*")
    )
    broadcast_hashes.unpersist()
    return candidates


def _build_hash_set(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and a low-bit bitmap that quickly rejects most misses."""
    members = np.unique(hashes)
    bitmap = np.zeros(1 << max(20, len(members).bit_length() + 2), bool)
    bitmap[members & (len(bitmap) - 1)] = True
    return members, bitmap


def _probe_hash_set(
    hashes: np.ndarray, members: np.ndarray, bitmap: np.ndarray
) -> np.ndarray:
    """Return the indices of the hashes present in a set built by ``_build_hash_set``."""
    candidates = np.flatnonzero(bitmap[hashes.view(np.int64) & (len(bitmap) - 1)])
    member_idx = np.searchsorted(members, hashes[candidates], side="right") - 1
    return candidates[members[member_idx] == hashes[candidates]]


def _rolling_hashes(
    words: TokenizedTexts, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length from 1 to ``max_length`` with the hashes at every start position."""
    word_hashes = window_hashes = words.hashes()
    for length in range(1, max_length + 1):
        yield length, window_hashes
        window_hashes = window_hashes[:-1] * HASH_MULTIPLIER + word_hashes[length:]


def _extract_benchmark_windows(texts: pa.Array, window_words: int) -> pa.Array:
    words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
    selected = []
    window_lengths = np.minimum(words.counts, window_words)[words.owners()]
    for length, window_hashes in _rolling_hashes(words, window_words):
        positions = np.flatnonzero(window_lengths[: len(window_hashes)] == length)
        selected.append(
            (positions, np.full(len(positions), length), window_hashes[positions])
        )
    return _build_window_array(words, selected)


def _build_window_array(
    words: TokenizedTexts, selected: list[tuple[np.ndarray, ...]]
) -> pa.Array:
    """Group the selected windows (start positions, lengths, hashes) by text.

    Windows that cross a text boundary are dropped.
    """
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    positions, lengths, hashes = map(np.concatenate, zip(empty, *selected))
    text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
    valid_idx = np.flatnonzero(positions + lengths <= words.bounds[text_idx + 1])
    valid_idx = valid_idx[np.argsort(positions[valid_idx], kind="stable")]
    positions, lengths, hashes, text_idx = (
        arr[valid_idx] for arr in (positions, lengths, hashes, text_idx)
    )

    starts = words.starts[positions]
    ends = words.ends[positions + lengths - 1]
    ngrams = [
        b" ".join(words.folded[start:end].split()) for start, end in zip(starts, ends)
    ]
    text_starts, *span_offsets = byte_to_char_offsets(
        words.data, np.stack([words.offsets[text_idx], starts, ends])
    )
    int_fields = [
        positions - words.bounds[text_idx],
        lengths,
        *(offset - text_starts for offset in span_offsets),
    ]
    fields = [
        pa.array(ngrams, pa.binary()),
        hashes.view(np.int64),
        *map(np.int32, int_fields),
    ]
    windows = pa.ListArray.from_arrays(
        np.searchsorted(positions, words.bounds),
        pa.StructArray.from_arrays(fields, _WINDOW_FIELDS),
    )
    return pa.StructArray.from_arrays([words.counts, windows], ["n_words", "windows"])
