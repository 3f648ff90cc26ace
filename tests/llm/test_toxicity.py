"""Tests for the string-kernel toxicity classifier. All toxic sentences are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskloom.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, LandmarkKernel
from riskloom.llm.toxicity import (
    fit_on_documents,
    fit_on_sentences,
    normalise_sentences,
    score_toxicity,
)
from riskloom.sources.tables import create_local_dataframe
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, generate_text

INSULTS = ["idiot", "blockhead", "nitwit", "scoundrel"]
LOOKALIKES = ["idiom", "block", "ahead", "sound"]


def subsequence_weights(word):
    padded, weights = f"^{word}$", Counter()
    for i, j, k in combinations(range(len(padded)), 3):
        if k - i - 2 <= MAX_SKIPPED:
            weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
    return weights


def brute_force_kernel(left, right):
    def dot(a, b):
        return sum(
            weight * subsequence_weights(b)[subseq]
            for subseq, weight in subsequence_weights(a).items()
        )

    return (dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))) ** DEGREE


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        (f"{generate_text(i, 4)} {INSULTS[i % 4]} {generate_text(-i, 3)}", 1)
        for i in range(1, 121)
    ]
    sentences += [(generate_text(1000 + i, 9), 0) for i in range(600)]
    sentences += [
        (f"{generate_text(2000 + i, 5)} {LOOKALIKES[i % 4]}", 0) for i in range(40)
    ]
    sentences += [(None, 1), ("", 0), ("123", 1), ("idiot", None), sentences[0]]
    return fit_on_sentences(
        create_local_dataframe(spark, sentences, "text string, label int")
    )


def test_kernel_matches_brute_force():
    landmarks = ["idiot", "banana", "é", "日本語"]
    words = ["idxiot", "bandana", "aaaaaa", "é", "日本"]
    actual = LandmarkKernel(landmarks).times(words * 120, np.eye(4))
    expected = [
        [brute_force_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    assert actual == pytest.approx(np.array(expected * 120))


def test_normalise_sentences(spark):
    text = "You I.D.I.O.T! Such an i d i o t, 42$$$ Ärger. " + "x" * 45
    normalised = spark.range(1).select(normalise_sentences(lit(text))).first()[0]
    assert normalised == f"you idiot\nsuch an idiot  ärger\n{'x' * 40} xxxxx"


def test_detects_obfuscated_insults_at_any_position(spark, model):
    variants = [
        "IDIOT",
        "i.d.i.o.t",
        "n i t w i t",
        "block-head",
        "idiiot",
        "scounxdrel",
    ]
    variants += ["bloockhead", "nitwiit", "scoundrels", "idi0ot"]
    toxic = [
        f"{generate_text(i, 30)} {word} {generate_text(-i, 30)}"
        for i, word in enumerate(variants, 5000)
    ]
    toxic.append(f"{LONG_TEXT} you nitwit")
    clean = [generate_text(6000 + i, 200) for i in range(40)] + [
        "An idiom about the block ahead. Sound!"
    ]
    rows = sorted(score_toxicity(make_corpus(spark, toxic + clean), model).collect())
    assert [row.score >= 0.5 for row in rows] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert [row.n_toxic_sentences for row in rows] == [1] * len(toxic) + [0] * len(
        clean
    )


def test_edge_case_rows_score_as_non_toxic(odd, nothing, model):
    rows = score_toxicity(odd, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score < 0.5 and (row.score == 0) == (row.n_sentences == 0)
        for row in rows
    )
    assert score_toxicity(nothing, model).collect() == []


def test_model_trained_without_toxic_words_predicts_non_toxic(spark, odd):
    labels = [(1, 1), (6, 0), (7, None), (None, 1), (4, 0), (4, 1)]
    model = fit_on_documents(
        odd, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert score_toxicity(make_corpus(spark, ["idiot"]), model).first().score < 0.5


def test_document_model_does_not_flag_single_insult_in_long_text(spark):
    def make_text(seed, n_sentences, n_insults):
        suffixes = [
            INSULTS[(seed + i) % 4] if i < n_insults else "" for i in range(n_sentences)
        ]
        return ". ".join(
            f"{generate_text(1000 * seed + i, 8)} {suffix}"
            for i, suffix in enumerate(suffixes)
        )

    texts = [make_text(i, 6, 3) for i in range(40)] + [
        make_text(i, 40, i % 15 == 0) for i in range(40, 160)
    ]
    labels = create_local_dataframe(
        spark, [(i, int(i < 40)) for i in range(160)], "doc_id long, toxic int"
    )
    model = fit_on_documents(
        make_corpus(spark, texts), labels, max_documents_per_class=100
    )
    holdout_df = make_corpus(
        spark, [make_text(500, 5, 3), make_text(501, 60, 1), make_text(502, 5, 0)]
    )
    toxic, single_insult, clean = sorted(score_toxicity(holdout_df, model).collect())
    assert toxic.score > 0.5 > single_insult.score and clean.score < 0.5
    assert toxic.toxic_mass > single_insult.toxic_mass >= clean.toxic_mass == 0
    assert min(model.pooling) >= 0
