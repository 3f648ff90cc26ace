"""Tests for detecting and removing benchmark contamination."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import decontamination
from riskloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from riskloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    make_corpus,
    fold,
    generate_text,
    retained_row_counts,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def brute_force_contamination(text, items, ngram_size):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        length = min(len(item_words), ngram_size)
        ngrams = [
            item_words[i : i + length]
            for i in range(len(item_words) - length + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("setting", ["plain", "broadcast in parts", "colliding hashes"])
def test_matches_brute_force(spark, monkeypatch, setting):
    rng = random.Random(3)

    def make_random_text(max_words):
        words = rng.choices("aAbcéÉ9", k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [
        (i, item)
        for i in range(25)
        if len(tokenize_words(item := make_random_text(8))) > 2
    ]
    items += [items[0], (None, "9 9"), (90, None), (91, "?!")]
    texts = [make_random_text(25) for _ in range(200)]
    if setting == "colliding hashes":
        monkeypatch.setattr(decontamination, "HASH_MULTIPLIER", np.uint64(1))
    broadcast_limit = 25 if setting == "broadcast in parts" else 10_000
    benchmark = create_local_dataframe(spark, items, ITEM_SCHEMA)
    rows = sorted(
        find_contamination(
            make_corpus(spark, texts), benchmark, 4, broadcast_limit
        ).collect()
    )
    assert [row[1:4] for row in rows] == [
        brute_force_contamination(text, items, 4) for text in texts
    ]
    assert 0 < sum(row.n_hit > 0 for row in rows) < len(rows)


def test_span_removal_preserves_surrounding_text(spark):
    question = "What is the café's 2nd dish"
    docs = make_corpus(
        spark, [f"🙂 Ünd {question.title()}? Yes: {question}.", "Nothing here.", None]
    )
    benchmark = create_local_dataframe(spark, [(1, question)], ITEM_SCHEMA)
    cleaned = sorted(remove_contaminated_spans(docs, benchmark, 4, "…").collect())
    assert [row.text for row in cleaned] == ["🙂 Ünd …? Yes: ….", "Nothing here.", None]


def test_edge_case_rows(spark, odd):
    items = [
        (1, generate_text(6, 12)),
        (2, generate_text(1399, 100)[-150:]),
        (3, generate_text(8, 3)),
    ]
    benchmark = create_local_dataframe(spark, items, ITEM_SCHEMA)
    expected = {
        row[:2]: brute_force_contamination(row[1], items, 10)[:2]
        for row in EDGE_CASE_ROWS
    }
    actual = row_counts(
        find_contamination(odd, benchmark), "doc_id", "n_words", "n_hit"
    )
    assert actual == Counter((row[0], *expected[row[:2]]) for row in EDGE_CASE_ROWS)
    clean_rows = Counter(row[:2] for row in EDGE_CASE_ROWS if not expected[row[:2]][1])
    assert (
        retained_row_counts(drop_contaminated(odd, benchmark), odd) == clean_rows
        and clean_rows.total() == 8
    )


def test_empty_tables(spark, odd, nothing):
    assert (
        find_contamination(
            nothing, create_local_dataframe(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(odd, create_local_dataframe(spark, [], ITEM_SCHEMA))
    assert row_counts(result_df, "n_hit") == {(0,): len(EDGE_CASE_ROWS)}
