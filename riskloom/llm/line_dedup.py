"""Remove repeated runs of lines from a corpus using winnowing fingerprints.

A run of consecutive lines *qualifies* if it has at least ``min_lines`` lines or ``min_chars``
characters. A line is removed if and only if it is in a qualifying run that also starts earlier, in
the same document or a previous one. The first occurrence of every line is therefore retained.

1. Take the shortest qualifying run starting at each line as a window and its minimum line hash as
   the fingerprint, so identical qualifying runs are guaranteed to share a fingerprint.
2. Count the fingerprints and join the duplicates back to their positions.
3. Expand each match in both directions to every qualifying run of up to ``min_lines`` lines that
   contains it. Longer duplicates are covered by overlapping runs.
4. Keep the first occurrence of each run and remove the rest.

Positions are never self-joined, so even a very frequent line costs only one row per occurrence.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.documents import join_on_doc_key, keyed_rows, keyed_texts
from riskloom.llm.expressions import indices, let, merged_spans, total
from riskloom.operators.joins import prepare_skew_join
from riskloom.sources.scratch import cut_lineage

MIN_LINES = 3
MIN_CHARS = 100


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_key`` and the ``runs`` to remove for each document with repeated runs.

    Runs are zero-based, end-exclusive line ranges. Lines are trimmed of whitespace and compared by
    64-bit hash and length. Blank lines neither count towards a run nor break it.
    """
    line_hashes = cut_lineage(
        keyed_texts(docs).select("doc_key", _hash_lines(col("text")).alias("lines"))
    )
    lines = col("lines")
    fingerprints = line_hashes.select(
        "doc_key", inline(_winnow_fingerprints(lines, min_lines, min_chars))
    )
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().filter("count > 1").select("hash")
    )
    doc_anchors = (
        fingerprints.join(prepare_skew_join(duplicate_hashes), "hash")
        .groupBy("doc_key")
        .agg(collect_set("at").alias("anchors"))
    )
    runs = cut_lineage(
        line_hashes.join(prepare_skew_join(doc_anchors), "doc_key").select(
            "doc_key",
            inline(_candidate_runs(lines, col("anchors"), min_lines, min_chars)),
        )
    )
    position = struct("doc_key", "start")
    first_occurrences = runs.groupBy("hash", "chars").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    return (
        runs.join(
            prepare_skew_join(first_occurrences.filter("n > 1")), ["hash", "chars"]
        )
        .filter(position > col("first"))
        .groupBy("doc_key")
        .agg(collect_set(struct("start", "end")).alias("runs"))
        .withColumn("runs", merged_spans(col("runs")))
    )


def deduplicate_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove repeated runs from each document and report what was removed.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the removed ``runs``
    for each input row.

    Null or empty text has no lines and is returned unchanged. Rows with the same id and text are
    not treated as duplicates of each other. Among identical texts, the smallest id keeps its lines,
    with null ids ordered last.
    """
    text, runs = col("row.text"), col("runs")
    n_lines = when(text != "", size(split(text, "\n"))).otherwise(0)
    return _with_repeated_runs(
        docs.select("doc_id", "text"), min_lines, min_chars
    ).select(
        col("row.doc_id").alias("doc_id"),
        _remove_runs(text, runs).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        total(transform(runs, lambda run: run["end"] - run["start"])).alias(
            "n_removed"
        ),
        runs,
    )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Clean the corpus as in ``deduplicate_lines`` and drop documents that become blank."""
    cleaned_text = _remove_runs(col("row.text"), col("runs"))
    return (
        _with_repeated_runs(docs, min_lines, min_chars)
        .withColumn("row", col("row").withField("text", cleaned_text))
        .filter((size("runs") == 0) | col("row.text").rlike(r"\S"))
        .select("row.*")
    )


def _with_repeated_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    runs = find_repeated_runs(docs, min_lines, min_chars)
    joined = join_on_doc_key(keyed_rows(docs), runs, "left", size("runs"))
    return joined.withColumn("runs", coalesce("runs", array()))


def _hash_lines(text: Column) -> Column:
    """Return the hash, length and line number of each non-blank line."""
    trimmed = transform(
        split(text, "\n"), lambda line: btrim(line, lit(string.whitespace))
    )
    line_structs = transform(
        trimmed,
        lambda line, number: struct(
            xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
            number.alias("number"),
        ),
    )
    return F.filter(line_structs, lambda line: line["chars"] > 0)


def _meets_min_length(run: Column, min_lines: int, min_chars: int) -> Column:
    return (size(run) >= min_lines) | (total(run["chars"]) >= min_chars)


def _winnow_fingerprints(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Return the ``hash`` and index (``at``) of each line that is a window's leftmost minimum."""

    def window_argmin(start: Column) -> Column:
        runs = array(*(F.slice(lines, start + 1, n) for n in range(1, min_lines + 1)))
        window = get(
            F.filter(runs, lambda run: _meets_min_length(run, min_lines, min_chars)), 0
        )
        min_pos = let(
            window["hash"], lambda hashes: array_position(hashes, array_min(hashes))
        )
        return start + min_pos.cast("int") - 1

    min_indices = array_distinct(
        array_compact(transform(indices(size(lines)), window_argmin))
    )
    return transform(
        min_indices, lambda i: struct(lines[i]["hash"].alias("hash"), i.alias("at"))
    )


def _candidate_runs(
    lines: Column, anchors: Column, min_lines: int, min_chars: int
) -> Column:
    """Return all qualifying runs of up to ``max(min_lines, 2)`` lines that contain an anchor."""

    def runs_of_length(length: int) -> Column:
        starts = flatten(transform(anchors, lambda i: sequence(i - length + 1, i)))
        max_start = size(lines) - length
        valid_starts = F.filter(
            array_distinct(starts), lambda i: i.between(0, max_start)
        )
        return transform(valid_starts, lambda start: F.slice(lines, start + 1, length))

    runs = concat(
        *(runs_of_length(length) for length in range(1, max(min_lines, 2) + 1))
    )
    return transform(
        F.filter(runs, lambda run: _meets_min_length(run, min_lines, min_chars)),
        lambda run: struct(
            xxhash64(run["hash"]).alias("hash"),
            total(run["chars"]).alias("chars"),
            run[0]["number"].alias("start"),
            (element_at(run, -1)["number"] + 1).alias("end"),
        ),
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        starts = concat(array(lit(0)), runs["end"])
        ends = concat(runs["start"], array(size(lines)))
        return flatten(
            zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))
        )

    remaining_text = array_join(let(split(text, "\n"), filter_lines), "\n")
    return when(size(runs) == 0, text).otherwise(remaining_text)
