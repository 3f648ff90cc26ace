"""Tests for gradient boosting on large training sets, compared with MLlib on synthetic data."""

import gc
import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from riskloom.ml import classifiers
from riskloom.ml.classifiers import CHALLENGER, FINAL_MODEL, TrainingSet
from riskloom.ml.explanation import split_importance
from riskloom.ml.validation import Experiment, StratifiedFolds

ROW_COUNT = 80_000
FEATURES = ["rating", "amount", "children", "rare", "constant", "kind", "firm"]


@pytest.fixture(scope="module")
def rows(spark):
    features = spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        "id AS sk_id_curr",
        "randn(1) AS rating",
        "if(rand(2) < 0.3, NULL, exp(randn(3))) AS amount",
        "int(rand(4) * 5) AS children",
        "int(id % 3000 = 0) AS rare",
        "7 AS constant",
        "elt(1 + int(rand(5) * 5), 'a', 'b', 'c', 'd', NULL) AS kind",
        "'firm ' || int(pow(rand(6), 3) * 150) AS firm",
    )
    risk = "rating + sin(nvl(amount, 0)) + children / 4 + int(kind <=> 'b') + int(firm = 'firm 1')"
    return features.selectExpr(
        "*", f"int({risk} + 3 * randn(7) > 4) AS target"
    ).localCheckpoint()


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet(rows, FEATURES)


@pytest.fixture
def without_vectors(monkeypatch):
    """Fail any fit that materializes feature vectors or calls MLlib's ``GBTClassifier.fit``."""
    monkeypatch.setattr(classifiers, "cut_lineage", None)
    monkeypatch.setattr(classifiers.GBTClassifier, "fit", None)


def fit_with_mllib(candidate, training) -> PipelineModel:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(classifiers, "_MIN_ROWS_TO_BIN", ROW_COUNT + 1)
        return candidate.fit(training)


def predict_probabilities(model, rows) -> np.ndarray:
    scored = model.transform(rows).select("sk_id_curr", "probability").toPandas()
    return scored.sort_values("sk_id_curr").probability.to_numpy()


@pytest.mark.parametrize(
    "candidate", [FINAL_MODEL, CHALLENGER], ids=["final", "challenger"]
)
def test_binned_fit_probabilities_match_mllib(rows, training, candidate):
    candidate = replace(candidate, tree_count=6, min_leaf_rows=200)
    expected = predict_probabilities(fit_with_mllib(candidate, training), rows)
    assert (
        np.abs(predict_probabilities(candidate.fit(training), rows) - expected).max()
        < 1e-8
    )


def test_large_folds_are_fitted_without_vectors(rows, few_trees, without_vectors):
    predictions = StratifiedFolds(rows, fold_count=3).predict(
        {"trees": Experiment(few_trees, FEATURES)}
    )
    assert predictions.where("probability BETWEEN 0 AND 1").count() == ROW_COUNT
    assert predictions.corr("probability", "target") > 0.2


def test_binned_fit_save_load_round_trip(
    rows, training, few_trees, without_vectors, tmp_path
):
    model = few_trees.fit(training)
    model.save(f"{tmp_path}/model")
    reloaded = PipelineModel.load(f"{tmp_path}/model")
    assert reloaded.transform(rows).columns == [*rows.columns, "probability"]
    assert np.array_equal(
        predict_probabilities(reloaded, rows.drop("target")),
        predict_probabilities(model, rows),
    )


def test_binned_fit_split_gains_match_mllib(spark, training, few_trees):
    expected, actual = (
        split_importance(spark, model).toPandas().sort_values("slot_name")
        for model in (fit_with_mllib(few_trees, training), few_trees.fit(training))
    )
    assert list(actual.split_count) == list(expected.split_count)
    assert list(actual.gain) == pytest.approx(list(expected.gain))
