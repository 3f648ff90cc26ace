"""Tests for the rule-ensemble quality classifier."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.llm.documents import sample_labelled_documents
from riskloom.llm.quality_classifier import (
    Rule,
    RuleEnsemble,
    drop_low_quality,
    fit_rule_ensemble,
    score_quality,
    generate_tree_rules,
)
from riskloom.llm.text_statistics import STATISTICS, text_statistics
from riskloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    make_corpus,
    generate_text,
    retained_row_counts,
)

LABEL_SCHEMA = "doc_id long, quality int"


def example(number: int) -> str:
    """Generate synthetic prose for even numbers and one of three kinds of low-quality text for odd ones."""
    words = generate_text(number, 30 + number % 200).split()
    low_quality_texts = {
        1: " $$ ".join(words),
        3: " ".join(words).upper(),
        5: " ".join(words[:4] * 20),
    }
    return low_quality_texts.get(number % 6, " ".join(words))


def test_text_statistics_match_hand_computed_values(spark):
    docs = make_corpus(spark, ["Go go go go 12!\n#extraordinarily", None])
    rows = docs.select("doc_id", text_statistics(col("text")).alias("all")).collect()
    text_stats, null_stats = (row.all.asDict() for row in sorted(rows))
    assert text_stats == pytest.approx(
        {
            "upper_case_share": 1 / 32,
            "digit_share": 2 / 32,
            "symbol_share": 1 / 32,
            "exclamation_share": 1 / 32,
            "punctuation_share": 0,
            "line_break_share": 1 / 32,
            "log_words": math.log(7),
            "mean_word_bytes": 27 / 6,
            "short_word_share": 5 / 6,
            "long_word_share": 1 / 6,
            "distinct_word_share": 3 / 6,
            "top_word_share": 3 / 6,
            "echoed_word_share": 3 / 6,
            "repeated_trigram_share": 1 / 6,
        },
        abs=0.00051,
    )
    assert set(null_stats.values()) == {0}


def test_generates_one_rule_per_tree_path():
    values = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]
    labels = [0, 1, 1, 0, 0, 0]
    columns = [labels] + [values] * len(STATISTICS)
    examples = np.rec.fromarrays(columns, names=["label", *STATISTICS])
    rules = generate_tree_rules(examples, 4, np.random.default_rng(0))
    matched_indices = [np.flatnonzero(rule.holds(examples)).tolist() for rule in rules]
    assert matched_indices == [[0, 1, 2], [0], [1, 2], [3, 4, 5]]
    narrowed_rule = (
        Rule().narrowed("x", "<=", 5).narrowed("x", ">", 1).narrowed("x", "<=", 3)
    )
    assert narrowed_rule.conditions == (("x", "<=", 3), ("x", ">", 1))


def test_sparse_ensemble_classifies_held_out_documents(spark):
    docs = make_corpus(spark, map(example, range(600)))
    labels = create_local_dataframe(
        spark, [(i, 1 - i % 2) for i in range(400)], LABEL_SCHEMA
    )
    model = fit_rule_ensemble(docs, labels, max_training_rows=300)
    assert 0 < len(model.weights) <= 40
    held_out_rows = score_quality(docs, model).filter("doc_id >= 400").collect()
    assert (
        sum((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in held_out_rows) >= 197
    )


def test_compiled_rules_score_and_filter_edge_case_rows(odd, nothing):
    model = RuleEnsemble(
        -1.0, {Rule((("log_words", ">", 1.0), ("symbol_share", "<=", 0.1))): 3.0}
    )
    multiword_rows = Counter(
        row[:2] for row in EDGE_CASE_ROWS if len((row[1] or "").split()) > 1
    )
    scores = row_counts(
        score_quality(odd, model).withColumn("score", F.round("score", 3)), "score"
    )
    assert scores == {
        (0.881,): multiword_rows.total(),
        (0.269,): len(EDGE_CASE_ROWS) - multiword_rows.total(),
    }
    assert retained_row_counts(drop_low_quality(odd, model), odd) == multiword_rows
    assert score_quality(nothing, model).collect() == []


def test_samples_only_documents_with_consistent_labels(spark, odd):
    label_rows = [
        (1, 0),
        (6, 1),
        (6, 1),
        (7, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (None, 1),
        (404, 1),
    ]
    sample_df = sample_labelled_documents(
        odd, create_local_dataframe(spark, label_rows, LABEL_SCHEMA), "quality", 10
    )
    assert row_counts(sample_df, "doc_id", "label") == {(1, 0): 1, (6, 1): 1, (7, 1): 1}


@pytest.mark.parametrize(
    "marks, odds",
    [([], 1), ([(6, 1), (7, 1)], 3), ([(1, 0), (2, 1)], 1)],
    ids=["no labels", "one class", "equal texts"],
)
def test_uninformative_labels_produce_intercept_only_model(spark, odd, marks, odds):
    model = fit_rule_ensemble(odd, create_local_dataframe(spark, marks, LABEL_SCHEMA))
    assert model == RuleEnsemble(math.log(odds), {})
