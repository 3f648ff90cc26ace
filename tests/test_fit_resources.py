"""Tests for memory and core allocation across concurrent model fits."""

import time
from itertools import pairwise

import pytest
from pyspark import SparkContext

from riskloom.concurrency import WeightedSemaphore, map_concurrently
from riskloom.ml import classifiers, memory
from riskloom.ml.preprocessing import NumericRule, PreprocessorModel
from riskloom.ml.validation import Experiment, StratifiedFolds
from riskloom.operators.splitting import ClassSizes


def make_applicants(spark, count: int):
    return spark.range(count).selectExpr(
        "id AS sk_id_curr", "id % 2 AS target", "id % 6 AS x"
    )


@pytest.fixture(scope="module")
def folds(spark):
    return StratifiedFolds(make_applicants(spark, 300), fold_count=3)


def assert_fits_run_sequentially(folds, candidate, estimator, monkeypatch) -> None:
    intervals, original_fit = [], estimator.fit

    def timed_fit(self, df):
        start_time = time.monotonic()
        model = original_fit(self, df)
        intervals.append((start_time, time.monotonic()))
        return model

    monkeypatch.setattr(estimator, "fit", timed_fit)
    monkeypatch.setattr(memory, "cache_bytes", lambda spark: 1000)
    assert folds.predict({"model": Experiment(candidate, ["x"])}).count() == 300
    assert len(intervals) == 3
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(sorted(intervals)))


def test_weighted_semaphore_limits_concurrency_and_queues_excess(spark):
    semaphore, holders = WeightedSemaphore(), []

    def worker(_) -> tuple[int, float]:
        with semaphore.hold(0.4):
            holders.append(1)
            time.sleep(0.5)
            holder_count = len(holders)
            holders.pop()
        return holder_count, semaphore.seconds_queued()

    with pytest.raises(ValueError), semaphore.hold(3):
        raise ValueError
    holder_counts, wait_times = zip(*map_concurrently(spark, worker, range(4)))
    assert max(holder_counts) == 2 and max(wait_times) > 0.1


def test_cache_budget_is_fraction_of_heap(spark):
    assert 2**30 < memory.cache_bytes(spark) < 3 * 2**30


def test_gbt_fits_run_sequentially_when_cache_is_limited(folds, few_trees, monkeypatch):
    assert_fits_run_sequentially(
        folds, few_trees, classifiers.GBTClassifier, monkeypatch
    )


def test_logistic_fits_run_sequentially_when_cache_is_limited(folds, monkeypatch):
    candidate = classifiers.Logistic()
    assert_fits_run_sequentially(
        folds, candidate, classifiers.LogisticRegression, monkeypatch
    )


def test_parallelism_is_split_across_folds(spark, monkeypatch):
    layouts = []

    class SpyBaseline(classifiers.PriorBaseline):
        def fit(self, training):
            _, encoded = training.prepared()
            layouts.append((encoded.rdd.getNumPartitions(), encoded.count()))
            return super().fit(training)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    StratifiedFolds(make_applicants(spark, 48_000), fold_count=3).predict(
        {"model": Experiment(SpyBaseline(), ["x"])}
    )
    assert layouts == [(2, 32_000)] * 3


@pytest.mark.parametrize("row_count, slot_count", [(8_000_000, 270), (2_000_000, 600)])
def test_partition_size_is_bounded_for_large_training_sets(
    spark, row_count, slot_count
):
    preprocessor = PreprocessorModel([NumericRule("x", 0.0, 1.0)] * slot_count)
    declared_sizes = ClassSizes(row_count // 2, row_count // 2)
    training = classifiers.TrainingSet(
        make_applicants(spark, 500), ["x"], declared_sizes, lambda: preprocessor
    )
    _, encoded = training.prepared()
    assert 4 * slot_count * row_count / encoded.rdd.getNumPartitions() <= 128 * 2**20
    assert encoded.count() == 500


def test_folds_compute_sample_weights_without_reading_features(spark):
    outcome_pairs = []

    class SpyBaseline(classifiers.PriorBaseline):
        def fit(self, training):
            standalone = classifiers.TrainingSet(
                training.rows, ["income"], learn=training.preprocessor
            )
            outcome_pairs.append(
                (training.weighted_outcomes(), standalone.weighted_outcomes())
            )
            return super().fit(training)

    applicants = make_applicants(spark, 300).withColumnRenamed("x", "income")
    StratifiedFolds(applicants, fold_count=3).predict(
        {"model": Experiment(SpyBaseline(), ["income"])}
    )
    assert len(outcome_pairs) == 3
    for pruned_df, expected_df in outcome_pairs:
        assert (
            "income" not in pruned_df._jdf.queryExecution().optimizedPlan().toString()
        )
        assert pruned_df.rdd.glom().collect() == expected_df.rdd.glom().collect()
