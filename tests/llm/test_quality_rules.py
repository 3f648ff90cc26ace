"""Tests for quality rules with statistically certified thresholds."""

import math
import random
import re
from collections import Counter
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from riskloom.llm.quality_rules import (
    STRICTNESS_LEVELS,
    apply_quality_rules,
    binomial_cdf,
    compute_text_counts,
)
from riskloom.sources.tables import create_local_dataframe
from tests.helpers import collect_by_key, final_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    row_counts,
    make_corpus,
    generate_text,
    split_words,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
LABEL_SCHEMA = "doc_id long, quality int"


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        num_duplicate_lines,
        len(repeated_positions),
    )


def exact_binomial_tail(successes, trials, percent):
    terms = (
        math.comb(trials, k) * percent**k * (100 - percent) ** (trials - k)
        for k in range(successes + 1)
    )
    return sum(terms) / 100**trials


def make_text_with_symbols(seed, num_symbols):
    return f"{generate_text(seed, 60)} {'#' * num_symbols}"


def test_counts_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = random.Random(4)
    fragments = [
        "a b c d ",
        "a b c d\n",
        "A ",
        "é🙂 ",
        "#| ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(300)]
    texts += [row[1] for row in EDGE_CASE_ROWS] + [
        "x " * 9,
        "x " * 8,
        "again " * 30_000,
    ]
    counts_df = compute_text_counts(make_corpus(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert [row[1:] for row in sorted(counts_df.collect())] == list(
        map(brute_force, texts)
    )
    assert not any(
        node in final_plan(counts_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (200, 200), (700, 16_000)]
    df = create_local_dataframe(spark, cases, "k long, n long")
    tails = df.select(binomial_cdf(col("k"), col("n"), 0.05)).collect()
    expected = [exact_binomial_tail(*case, 5) for case in cases]
    assert [tail for (tail,) in tails] == pytest.approx(expected, rel=1e-9)


def test_binomial_cdf_handles_ten_billion_trials(spark):
    trials, successes = 10**10, 499_950_000
    df = create_local_dataframe(
        spark, [(successes, trials), (0, trials)], "k long, n long"
    )
    tails = df.select(binomial_cdf(col("k"), col("n"), 0.05)).collect()
    normal_approx = NormalDist(0.05 * trials, math.sqrt(0.05 * 0.95 * trials))
    assert [tail for (tail,) in tails] == pytest.approx(
        [normal_approx.cdf(successes + 0.5), 0], rel=1e-3
    )


def test_selects_strictest_certified_level_per_stratum(spark):
    rng = random.Random(5)
    doc_specs = (
        [("prose", 0, 1)] * 900 + [("prose", 60, 0)] * 1500 + [("rare", 0, 1)] * 30
    )
    doc_specs += [("rare", 60, 0)] * 10 + [(None, 600, 0)] * 40
    doc_specs += [(None, rng.randint(0, 90), 1) for _ in range(400)]
    rows = [
        (i, make_text_with_symbols(i, n), lang, "web")
        for i, (lang, n, _) in enumerate(doc_specs)
    ]
    labels = create_local_dataframe(
        spark, [(i, spec[2]) for i, spec in enumerate(doc_specs)], LABEL_SCHEMA
    )
    result = apply_quality_rules(create_local_dataframe(spark, rows, SCHEMA), labels)

    strata = collect_by_key(result.strata, "stratum")
    assert strata["prose"].level == STRICTNESS_LEVELS and strata["rare"].level == 0
    symbol_heavy = strata[None]
    assert (
        0 < symbol_heavy.level < STRICTNESS_LEVELS
        and symbol_heavy.cutoffs.keys() == {"symbols"}
    )
    assert symbol_heavy.p_value == pytest.approx(
        exact_binomial_tail(symbol_heavy.n_rejected, symbol_heavy.n_good, 5)
    )
    assert symbol_heavy.p_value <= 0.05 / 3

    rejected = result.documents.filter("NOT kept").collect()
    rejection_counts = Counter(
        (doc_specs[row.doc_id][0], doc_specs[row.doc_id][2]) for row in rejected
    )
    assert rejection_counts.pop((None, 1), 0) <= 0.05 * 400
    assert rejection_counts.pop(("prose", 0)) >= 0.99 * 1500
    assert rejection_counts == {(None, 0): 40}


def test_edge_case_rows_and_labels_fall_back_to_base_rules(spark, odd, nothing):
    labels = create_local_dataframe(
        spark, [(6, 1), (6, 1), (7, 0), (7, 1), (5, None), (None, 0)], LABEL_SCHEMA
    )
    is_short = {row[:2]: len(split_words(row[1])) < 20 for row in EDGE_CASE_ROWS}
    expected = Counter(
        (row[0], is_short[row[:2]], not is_short[row[:2]]) for row in EDGE_CASE_ROWS
    )
    evaluated_df = apply_quality_rules(odd, labels).documents
    assert row_counts(evaluated_df, "doc_id", "base_failed", "kept") == expected
    empty_result = apply_quality_rules(nothing, labels)
    assert empty_result.documents.collect() == empty_result.strata.collect() == []
