"""Cross-validation without data leakage: no stage is fitted on its validation rows."""

import logging
import time
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, stddev_samp

from riskloom.concurrency import map_concurrently, lazy_once
from riskloom.defaults import FOLD_COUNT, SEED
from riskloom.loan_schema import APPLICANT_ID, LABEL
from riskloom.ml.classifiers import PROBABILITY, Candidate, TrainingSet
from riskloom.ml.memory import FIT_CACHE
from riskloom.ml.preprocessing import Preprocessor
from riskloom.operators.frames import union_all
from riskloom.operators.ranking import ranking_metrics
from riskloom.operators.splitting import ClassSizes, stratified_folds
from riskloom.sources.scratch import cut_lineage

log = logging.getLogger(__name__)


class Experiment(NamedTuple):
    """A candidate model and the features it may use."""

    candidate: Candidate
    features: list[str]


class StratifiedFolds:
    """A labelled dataset split into stratified folds shared by all experiments.

    Preprocessing and class weights are fitted per fold and feature set on the training folds, in
    one pass for all folds. MLlib's ``CrossValidator`` would repeat that for each fold and parameter
    combination, and would discard the predictions.
    """

    def __init__(self, pool: DataFrame, fold_count: int = FOLD_COUNT, seed: int = SEED):
        assignment = stratified_folds(pool, APPLICANT_ID, LABEL, fold_count, seed).drop(
            LABEL
        )
        self.rows = cut_lineage(pool.join(assignment, APPLICANT_ID))
        self._outcomes = cut_lineage(self.rows.select(APPLICANT_ID, LABEL, "fold"))
        self.fold_count = fold_count
        self.run_seconds: dict[str | int, float] = {}
        self._training_sets: dict[tuple, list[TrainingSet]] = {}

    @cached_property
    def _sizes(self) -> list[ClassSizes]:
        """Class counts of each fold's training set."""
        counts = [
            count_if((col("fold") != fold) & (col(LABEL) == label))
            for fold in range(self.fold_count)
            for label in (0, 1)
        ]
        return [
            ClassSizes(*pair)
            for pair in batched(self._outcomes.agg(*counts).first(), 2)
        ]

    def _without_each_fold(self, features: list[str]) -> list[TrainingSet]:
        if tuple(features) not in self._training_sets:
            preprocessor = Preprocessor(features)
            fit_preprocessors = lazy_once(
                lambda: preprocessor.fit_per_fold(self.rows, self.fold_count)
            )

            def build_training_set(fold: int) -> TrainingSet:
                is_train = col("fold") != fold
                return TrainingSet(
                    self.rows.filter(is_train),
                    features,
                    self._sizes[fold],
                    lambda: fit_preprocessors()[fold],
                    self.fold_count,
                    self._outcomes.filter(is_train),
                )

            self._training_sets[tuple(features)] = list(
                map(build_training_set, range(self.fold_count))
            )
        return self._training_sets[tuple(features)]

    def predict(self, experiments: Mapping[str | int, Experiment]) -> DataFrame:
        """Return out-of-fold predictions: ``experiment``, ID, label, ``fold`` and ``probability``.

        Each fit is a distributed job of many short passes, so several run concurrently.
        ``run_seconds`` splits each time interval evenly among the fits running during it, so the
        timings sum to wall-clock time and are not inflated by concurrency. A fit's timing excludes
        time spent waiting for memory.
        """

        def fit_and_score(
            task: tuple[str | int, int],
        ) -> tuple[DataFrame, tuple[float, float]]:
            name, fold = task
            start_time = time.monotonic()
            queued_before = FIT_CACHE.seconds_queued()
            model = experiments[name].candidate.fit(training_sets[name][fold])
            start_time += FIT_CACHE.seconds_queued() - queued_before
            scored = model.transform(self.rows.filter(col("fold") == fold)).select(
                lit(name).alias("experiment"), APPLICANT_ID, LABEL, "fold", PROBABILITY
            )
            return cut_lineage(scored), (start_time, time.monotonic())

        training_sets = {
            name: self._without_each_fold(features)
            for name, (_, features) in experiments.items()
        }
        tasks = [
            (name, fold) for name in experiments for fold in range(self.fold_count)
        ]
        predictions, intervals = zip(
            *map_concurrently(self.rows.sparkSession, fit_and_score, tasks)
        )
        for name, seconds in zip(
            experiments, batched(apportion_elapsed_seconds(intervals), self.fold_count)
        ):
            self.run_seconds[name] = sum(seconds)
            log.info("cross-validated %s in %.1f s", name, self.run_seconds[name])
        return union_all(predictions)


def apportion_elapsed_seconds(intervals: Sequence[tuple[float, float]]) -> list[float]:
    """Return each interval's duration, splitting overlapping time evenly among the intervals."""
    seconds = [0.0] * len(intervals)
    for left, right in pairwise(
        sorted({bound for interval in intervals for bound in interval})
    ):
        active_indices = [
            i for i, (start, end) in enumerate(intervals) if start <= left < end
        ]
        for i in active_indices:
            seconds[i] += (right - left) / len(active_indices)
    return seconds


def fold_scores(predictions: DataFrame) -> DataFrame:
    """Compute ranking metrics for each experiment and fold."""
    return ranking_metrics(predictions, ["experiment", "fold"], LABEL, PROBABILITY)


def aggregate_fold_scores(scores: DataFrame) -> DataFrame:
    """Return each experiment's unweighted fold means and ROC-AUC sample standard deviation."""
    return scores.groupBy("experiment").agg(
        avg("roc_auc").alias("mean_roc_auc"),
        stddev_samp("roc_auc").alias("std_roc_auc"),
        avg("average_precision").alias("mean_average_precision"),
    )


def cross_validate(
    folds: StratifiedFolds, experiments: Mapping[str | int, Experiment]
) -> DataFrame:
    """Cross-validate the experiments and summarize them with ``aggregate_fold_scores``."""
    return aggregate_fold_scores(fold_scores(folds.predict(experiments)))
