"""End-to-end modelling study, from candidate comparison to final model and threshold selection."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskloom.concurrency import run_concurrently
from riskloom.defaults import OPERATING_THRESHOLD
from riskloom.jobs import evaluation, experiments
from riskloom.jobs.training import ModellingData
from riskloom.ml.classifiers import BoostedTrees, Candidate, Logistic, TrainingSet
from riskloom.ml.explanation import coefficients
from riskloom.ml.persistence import save_model
from riskloom.ml.search import THOROUGH_SEARCH, SearchResult, SearchSpace, random_search
from riskloom.operators.splitting import POOL
from riskloom.sources.csv_files import store_csv

log = logging.getLogger(__name__)

TUNED_ID = "E05"
# The best score of many trials is optimistically biased, so smaller gains are treated as noise.
MIN_TUNING_GAIN = 0.005
# Tuning may widen the gap between in-sample and cross-validated ROC-AUC by at most this.
MAX_OVERFIT_GAP_INCREASE = 0.05


class Finalist(NamedTuple):
    """A candidate for the final model, fitted on the pool, with its cross-validation results."""

    id: str
    candidate: Candidate
    model: PipelineModel
    cv_roc_auc: float
    out_of_fold: DataFrame


def _fit_best_untuned(
    data: ModellingData,
    entries: Mapping[str, experiments.Entry],
    comparison: experiments.Comparison,
) -> Finalist:
    best = comparison.scores.filter("candidate_rank = 1").first()
    candidate, features = entries[best.id].experiment(data)
    pool = (
        data.pool
        if features == data.features
        else TrainingSet(data.pool.rows, features)
    )
    oof_predictions = comparison.predictions.filter(col("experiment") == best.id)
    return Finalist(
        best.id, candidate, candidate.fit(pool), best.mean_roc_auc, oof_predictions
    )


def _get_best_tuned(search_result: SearchResult) -> Finalist:
    cv_roc_auc = search_result.trials.filter("is_best").first().mean_roc_auc
    return Finalist(
        TUNED_ID,
        search_result.best,
        search_result.model,
        cv_roc_auc,
        search_result.predictions,
    )


def should_use_tuned_model(
    untuned: tuple[float, float], tuned: tuple[float, float]
) -> bool:
    """Return whether tuning improves cross-validated ROC-AUC enough without much more overfitting.

    Each argument is a model's (in-sample, cross-validated) ROC-AUC pair.
    """
    in_sample_gain, cv_gain = (after - before for before, after in zip(untuned, tuned))
    return (
        cv_gain >= MIN_TUNING_GAIN
        and in_sample_gain - cv_gain <= MAX_OVERFIT_GAP_INCREASE
    )


def _select_and_save_model(
    data: ModellingData, untuned: Finalist, tuned: Finalist, output_dir: str
) -> Finalist:
    """Select the untuned model unless tuning clearly helps; save it and the overfitting report."""
    spark = data.rows.sparkSession
    roc_aucs = {
        finalist.id: (data.quality(finalist.model, POOL).roc_auc, finalist.cv_roc_auc)
        for finalist in (untuned, tuned)
    }
    store_csv(experiments.gap_report(spark, roc_aucs), f"{output_dir}/overfit_gaps")
    selected = tuned if should_use_tuned_model(*roc_aucs.values()) else untuned
    save_model(spark, selected.model, f"{output_dir}/model")
    log.info("froze %s: %s", selected.id, selected.candidate)
    return selected


def _write_model_explanation(
    data: ModellingData, selected: Finalist, output_dir: str
) -> None:
    if isinstance(selected.candidate, BoostedTrees):
        evaluation.importance_report(data, selected.model, f"{output_dir}/importance")
    elif isinstance(selected.candidate, Logistic):
        store_csv(
            coefficients(data.rows.sparkSession, selected.model),
            f"{output_dir}/coefficients",
        )


def _choose_threshold(selected: Finalist, output_dir: str) -> float | None:
    sweep = store_csv(
        evaluation.threshold_report(selected.out_of_fold), f"{output_dir}/thresholds"
    )
    chosen_row = sweep.filter("is_chosen").first()
    return chosen_row.threshold if chosen_row else None


def run_study(
    spark: SparkSession,
    tables_dir: str,
    split_path: str,
    ledger_path: str,
    output_dir: str,
    space: SearchSpace = THOROUGH_SEARCH,
    entries: Mapping[str, experiments.Entry] = experiments.CANDIDATES,
) -> DataFrame:
    """Compare and tune candidates, select a model and threshold, and evaluate once on the holdout.

    All selection uses the development pool, before the holdout is scored. The selected model and
    all reports are written to ``output_dir``. Returns the updated experiment ledger, in which that
    model has status 'final', its holdout ROC-AUC and its threshold, if any met the minimum recall.
    """
    data = ModellingData.load(spark, tables_dir, split_path)
    comparison = experiments.compare_on_folds(data, entries)
    untuned, search_result = run_concurrently(
        spark,
        lambda: _fit_best_untuned(data, entries, comparison),
        lambda: random_search(data.folds, data.pool, space),
    )
    store_csv(search_result.trials, f"{output_dir}/trials")
    selected = _select_and_save_model(
        data, untuned, _get_best_tuned(search_result), output_dir
    )
    threshold = _choose_threshold(selected, output_dir)
    _write_model_explanation(data, selected, output_dir)
    holdout_summary = evaluation.holdout_report(
        data,
        selected.model,
        selected.cv_roc_auc,
        f"{output_dir}/holdout",
        threshold or OPERATING_THRESHOLD,
    ).first()

    tuned_row = search_result.trials.filter("is_best").selectExpr(
        f"'{TUNED_ID}' AS id",
        "'tuned boosted' AS model",
        "'engineered' AS features",
        f"'{data.folds.fold_count}-fold CV' AS validation",
        "mean_roc_auc AS roc_auc",
        "std_roc_auc",
    )
    is_selected = col("id") == selected.id
    results = (
        experiments.ledger_rows(comparison.scores)
        .unionByName(tuned_row, allowMissingColumns=True)
        .withColumns(
            {
                "status": when(is_selected, "final").otherwise("not chosen"),
                "holdout_roc_auc": when(
                    is_selected, lit(holdout_summary.roc_auc).cast("double")
                ),
                "threshold": when(is_selected, lit(threshold).cast("double")),
            }
        )
    )
    return experiments.record(results, ledger_path)
