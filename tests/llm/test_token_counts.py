"""Tests for attributing whole-document token counts to sections and fields."""

import os
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from riskloom.llm.token_counts import (
    BoundaryPolicy,
    field_token_counts,
    section_token_counts,
)
from riskloom.sources.tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus

SECTIONED_DOC_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)
TEXT = "International  understanding, naïve 日本語 🙂 <|endoftext|>\n\n\nthe end"


@pytest.fixture(scope="module")
def token_spans():
    """Return a function giving reference character offsets from an independent tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def brute_force_section_counts(token_offsets, sections, policy):
    counts = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for token_start, token_end in token_offsets:
        overlaps = {
            i: min(token_end, end) - max(token_start, start)
            for i, (start, end) in enumerate(sections)
        }
        weights = {i: overlap for i, overlap in overlaps.items() if overlap > 0}
        n_crossing = n_crossing + (len(weights) > 1)
        n_outside = n_outside + (not weights)
        if weights and policy != BoundaryPolicy.PROPORTIONAL:
            section_by_policy = {
                BoundaryPolicy.FIRST: min(weights),
                BoundaryPolicy.LAST: max(weights),
            }
            weights = {section_by_policy.get(policy, max(weights, key=weights.get)): 1}
        for i, weight in weights.items():
            counts[i] += weight / sum(weights.values())
    return counts, n_crossing, n_outside


@pytest.mark.parametrize("boundary", BoundaryPolicy, ids=lambda policy: policy.name)
def test_boundary_policy_matches_brute_force(spark, token_spans, boundary):
    section_spans = [
        (0, 3),
        (3, 11),
        (11, 21),
        (21, 33),
        (37, 38),
        (38, 50),
        (56, 57),
        (57, 61),
        (64, 99),
    ]
    sections = [
        {"name": "part", "start": start, "end": end}
        for start, end in reversed(section_spans)
    ]
    docs = create_local_dataframe(spark, [(1, TEXT, sections)], SECTIONED_DOC_SCHEMA)
    row = section_token_counts(docs, col("parts"), boundary).first()
    counts, n_crossing, n_outside = brute_force_section_counts(
        token_spans(TEXT), section_spans, boundary
    )
    assert [section.tokens for section in row.sections] == pytest.approx(counts)
    assert (
        (row.n_crossing, row.n_outside) == (n_crossing, n_outside)
        and n_crossing
        and n_outside
    )
    assert sum(counts) + n_outside == pytest.approx(row.n_tokens)


def test_overlapping_empty_and_null_sections(spark):
    spans = [
        ("a", 0, 7),
        ("inner", 1, 2),
        ("b", 3, 13),
        ("none", None, 5),
        ("beyond", 50, 60),
    ]
    sections = [None, *(dict(zip(("name", "start", "end"), span)) for span in spans)]
    docs = create_local_dataframe(
        spark,
        [(1, "one two three", sections), (2, "one two", None)],
        SECTIONED_DOC_SCHEMA,
    )
    first, second = sorted(section_token_counts(docs, col("parts")).collect())
    tokens_by_section = {section.name: section.tokens for section in first.sections}
    assert tokens_by_section == {"a": 2, "inner": 0, "b": 1, "none": 0, "beyond": 0}
    assert (second.n_outside, second.sections) == (2, [])


def test_fields_are_concatenated_before_encoding(spark):
    docs = create_local_dataframe(
        spark,
        [(1, "under", "standing"), (2, None, "x")],
        "doc_id long, title string, text string",
    )
    with_title, without_title = sorted(
        field_token_counts(docs, ["title", "text"], separator="").collect()
    )
    assert [(s.name, s.start, s.end) for s in with_title.sections] == [
        ("title", 0, 5),
        ("text", 5, 13),
    ]
    assert sum(section.tokens for section in with_title.sections) == with_title.n_tokens
    assert [section.tokens for section in without_title.sections] == [0, 1]


def test_counts_tokens_per_line_for_edge_case_rows(odd, nothing, token_spans):
    rows = section_token_counts(odd).collect()
    expected = Counter(
        (doc_id, len(token_spans(text))) for doc_id, text, _, _ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected
    assert all(
        sum(section.tokens for section in row.sections) == row.n_tokens for row in rows
    )
    assert {len(row.sections) for row in rows if row.doc_id in (1, 2, 5)} == {0, 400}
    assert section_token_counts(nothing).collect() == []


def test_long_whitespace_run_does_not_overflow_pretokenizer(spark):
    docs = make_corpus(spark, [" " * 1_200_000 + "x"])
    assert section_token_counts(docs).first().n_tokens == 1_200_000
