"""Tests for deduplicating runs of lines, keeping the first occurrence."""

import random
from collections import Counter

import pytest

from riskloom.llm import documents
from riskloom.llm.line_dedup import deduplicate_lines, remove_repeated_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    make_corpus,
    generate_text,
    retained_row_counts,
)


def brute_force_line_dedup(texts, min_lines, min_chars):
    """Deduplicate lines by checking every run of every length in document order."""
    seen, cleaned = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank_lines)):
            for end in range(start, len(non_blank_lines)):
                run = tuple(line for _, line in non_blank_lines[start : end + 1])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    duplicate_indices.update(
                        range(non_blank_lines[start][0], non_blank_lines[end][0] + 1)
                    )
                seen.add(run)
        cleaned.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    return cleaned


@pytest.mark.parametrize("min_lines, min_chars", [(3, 30), (5, 1000), (1, 1)])
def test_matches_brute_force_on_few_distinct_lines(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = ["a", " a\r", "b", "c", "", "  "]
    line_pool += ["a line of twenty-two", "a line that is long by itself, alone"]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 18))) for _ in range(150)
    ]
    rows = sorted(
        deduplicate_lines(make_corpus(spark, texts), min_lines, min_chars).collect()
    )
    assert [row.text for row in rows] == brute_force_line_dedup(
        texts, min_lines, min_chars
    )
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_lines for row in rows)


def test_keeps_duplicate_passage_only_in_first_document(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_VALUES", 0)
    passage = generate_text(0, 55)
    texts = [
        f"{generate_text(i, 20)}\n{passage}\nThanks.\n{generate_text(-i, 5)} {i}"
        for i in range(1, 200)
    ]
    rows = sorted(deduplicate_lines(make_corpus(spark, texts)).collect())
    assert rows[0].text == texts[0]
    assert all([tuple(run) for run in row.runs] == [(1, 3)] for row in rows[1:])


def test_edge_case_rows(odd):
    duplicates = {(8, generate_text(6, 60)), (None, generate_text(6, 60))}
    rows = [row[:2] for row in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, "" if (doc_id, text) in duplicates else text) for doc_id, text in rows
    )
    assert row_counts(deduplicate_lines(odd), "doc_id", "text") == expected
    assert retained_row_counts(remove_repeated_runs(odd), odd) == Counter(
        rows
    ) - Counter(duplicates)


def test_empty_corpus(nothing):
    assert deduplicate_lines(nothing).collect() == []
