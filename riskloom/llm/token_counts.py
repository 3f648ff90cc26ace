"""Token counts per section or field, from a single encoding of the whole document.

Encoding sections separately produces different tokens from those a model sees, because BPE merges
cross section boundaries. Instead, each document is encoded once, every token is mapped to its
character span, and the token spans are interval-joined to the section spans.
"""

import base64
import os
from collections.abc import Sequence
from enum import StrEnum
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.functions.sql_text import name
from riskloom.llm.documents import text_or_empty
from riskloom.llm.expressions import let, find_matches, running_sums
from riskloom.llm.words import Batches, map_chunks

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Standard pre-tokenization pattern for byte-level BPE. The atomic groups do not affect the matches,
# but keep the regex engine's stack small on very long runs of whitespace.
SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?>\s{64}(?=\s\s))*\s+(?!\S)|\s+"
)


class BoundaryPolicy(StrEnum):
    """How to allocate a token that overlaps more than one section."""

    FIRST = "the first of them"
    LAST = "the last of them"
    MAJORITY = "the one with most of its characters, the first on a tie"
    PROPORTIONAL = "each, in proportion to its characters"


def line_sections(text: Column) -> Column:
    """Return one section per line, including its line break, named by zero-based line number."""
    lengths = transform(
        find_matches(text, r"[^\n]*\n|[^\n]+"), lambda line: length(line)
    )

    def build_sections(ends: Column) -> Column:
        return transform(ends, lambda end, i: _section_struct(i, get(ends, i - 1), end))

    return let(running_sums(lengths), build_sections)


def section_token_counts(
    docs: DataFrame,
    sections: Column | None = None,
    boundary_policy: BoundaryPolicy = BoundaryPolicy.MAJORITY,
    vocabulary_path: str | None = None,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_crossing``, ``n_outside`` and ``sections`` per row.

    ``sections`` is an array of structs with ``name``, ``start`` and ``end`` in code points, end
    exclusive, and defaults to one section per line. Sections are returned sorted by start, each with
    a ``tokens`` count. ``n_crossing`` counts tokens that overlap several sections, which are
    allocated by ``boundary_policy``, and ``n_outside`` counts tokens that overlap none. The section
    counts and ``n_outside`` sum to ``n_tokens``.

    Where sections overlap, the characters belong to the one that starts first. A section that is
    empty, out of range or has a null bound gets no tokens, and null sections are ignored. Null and
    empty texts have no tokens. Special token strings are encoded as ordinary text.

    ``vocabulary_path`` is a tiktoken rank file, by default one in the ``TOKENIZER_DIR`` directory.
    It is read on the driver and broadcast, so executors do not need the file.
    """
    path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(_read_ranks(path))

    def count_tokens(chunks: Batches) -> Batches:
        tokenizer = _SpanTokenizer(broadcast_ranks.value, split_pattern)
        return (_count_batch(chunk, tokenizer, boundary_policy) for chunk in chunks)

    resolved_sections = line_sections(text_or_empty()) if sections is None else sections
    input_df = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        _sort_sections(resolved_sections).alias("sections"),
    )
    return map_chunks(
        input_df,
        count_tokens,
        f"doc_id {input_df.schema['doc_id'].dataType.simpleString()}, "
        "n_tokens long, n_crossing long, n_outside long, "
        "sections array<struct<name: string, start: int, end: int, tokens: double>>",
    )


def field_token_counts(
    df: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    boundary_policy: BoundaryPolicy = BoundaryPolicy.MAJORITY,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Run ``section_token_counts`` on ``fields`` joined by ``separator``, one section per field.

    Null fields are treated as empty. Tokens that cover only separators count towards ``n_outside``.
    """
    values = [coalesce(col(name(field)).cast("string"), lit("")) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values):
        sections.append(_section_struct(lit(field), start, start + length(value)))
        start = start + length(value) + len(separator)
    docs = df.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("fields"),
    )
    return section_token_counts(docs, col("fields"), boundary_policy, vocabulary_path)


def _section_struct(section_name: Column, start: Column, end: Column) -> Column:
    start = coalesce(start, lit(0))
    return struct(
        section_name.cast("string").alias("name"),
        start.alias("start"),
        end.alias("end"),
    )


def _sort_sections(sections: Column) -> Column:
    def to_sortable_struct(section: Column) -> Column:
        has_bounds = section["start"].isNotNull() & section["end"].isNotNull()
        bounds = (
            when(has_bounds, section[bound]).otherwise(0) for bound in ("start", "end")
        )
        return struct(*bounds, section["name"]).cast(
            "struct<start: int, end: int, name: string>"
        )

    return coalesce(
        sort_array(transform(array_compact(sections), to_sortable_struct)), array()
    )


def _read_ranks(path: str) -> dict[bytes, int]:
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class _SpanTokenizer:
    """Byte-level BPE tokenizer that returns each token's character span."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        continuation_bytes = bytes(range(0x80, 0xC0))
        self._characters_begun = np.zeros(max(ranks.values()) + 1, np.int64)
        self._starts_inside_character = np.zeros_like(self._characters_begun)
        token_ids = list(ranks.values())
        self._characters_begun[token_ids] = [
            len(token.translate(None, continuation_bytes)) for token in ranks
        ]
        self._starts_inside_character[token_ids] = [
            b"\x80" <= token < b"\xc0" for token in ranks
        ]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets. A character split across tokens is in each span."""
        token_ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        char_counts = self._characters_begun[token_ids]
        ends = np.cumsum(char_counts)
        return ends - char_counts - self._starts_inside_character[token_ids], ends


def _count_batch(
    batch: pa.RecordBatch, tokenizer: _SpanTokenizer, boundary_policy: BoundaryPolicy
) -> pa.RecordBatch:
    starts, ends, names = batch["sections"].flatten().flatten()
    list_offsets = np.append(0, np.cumsum(batch["sections"].value_lengths()))
    bounds_per_doc = (
        np.split(bounds.to_numpy(), list_offsets[1:-1]) for bounds in (starts, ends)
    )
    *totals, section_counts = zip(
        *(
            _assign_tokens_to_sections(
                *tokenizer.spans(text), section_starts, section_ends, boundary_policy
            )
            for text, section_starts, section_ends in zip(
                batch["text"].to_pylist(), *bounds_per_doc
            )
        )
    )
    section_structs = pa.StructArray.from_arrays(
        [names, starts, ends, np.concatenate(section_counts)],
        ["name", "start", "end", "tokens"],
    )
    return pa.record_batch(
        [
            batch["doc_id"],
            *map(pa.array, totals),
            pa.ListArray.from_arrays(list_offsets, section_structs),
        ],
        ["doc_id", "n_tokens", "n_crossing", "n_outside", "sections"],
    )


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    boundary_policy: BoundaryPolicy,
) -> tuple[int, int, int, np.ndarray]:
    """Interval-join a document's sorted tokens and sections.

    Return the total, boundary-crossing, outside and per-section token counts.
    """
    section_starts = np.maximum(
        section_starts, np.append(0, np.maximum.accumulate(section_ends))[:-1]
    )
    valid_sections = np.flatnonzero(section_starts < section_ends)
    first_overlap = np.searchsorted(
        section_ends[valid_sections], token_starts, side="right"
    )
    n_overlaps = (
        np.searchsorted(section_starts[valid_sections], token_ends) - first_overlap
    )
    section_counts = np.bincount(
        valid_sections[first_overlap[n_overlaps == 1]], minlength=len(section_starts)
    ).astype(float)
    crossing_tokens = np.flatnonzero(n_overlaps > 1)
    for i in crossing_tokens:
        section_indices = valid_sections[
            first_overlap[i] : first_overlap[i] + n_overlaps[i]
        ]
        overlap_lengths = np.minimum(
            section_ends[section_indices], token_ends[i]
        ) - np.maximum(section_starts[section_indices], token_starts[i])
        if boundary_policy == BoundaryPolicy.PROPORTIONAL:
            section_counts[section_indices] += overlap_lengths / overlap_lengths.sum()
        else:
            index_by_policy = {
                BoundaryPolicy.FIRST: 0,
                BoundaryPolicy.LAST: -1,
                BoundaryPolicy.MAJORITY: overlap_lengths.argmax(),
            }
            section_counts[section_indices[index_by_policy[boundary_policy]]] += 1
    return (
        len(n_overlaps),
        len(crossing_tokens),
        int(np.count_nonzero(n_overlaps == 0)),
        section_counts,
    )
