"""Queries that evaluate external scores against ground-truth labels, per model.

An evaluation case is an external score that has a probability and belongs to a labelled applicant.
Scores are not deduplicated: an applicant scored several times counts once per score.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.defaults import STANDARD_THRESHOLD
from riskloom.features.application import with_application_features
from riskloom.loan_schema import APPLICANT_ID, LABEL, LABELLED
from riskloom.ml import error_analysis
from riskloom.ml.classifiers import PROBABILITY
from riskloom.operators import cohorts, ranking, thresholds
from riskloom.operators.backtesting import weekly_backtest
from riskloom.operators.calibration import reliability_table
from riskloom.operators.thresholds import RATE_COLUMNS
from riskloom.plans.workspace import OUTSIDE_SCORES
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import read_tables

MODEL = "model_name"


def _load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df, labelled_df = read_tables(
        spark, data_dir, (OUTSIDE_SCORES, LABELLED)
    ).values()
    return error_analysis.join_scores_with_labels(scores_df, labelled_df)


def _load_cases_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_application_features(_load_cases(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC."""
    metrics_df = ranking.ranking_metrics(
        _load_cases(spark, data_dir), [MODEL], LABEL, PROBABILITY
    )
    return metrics_df.drop("average_precision")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision."""
    metrics_df = ranking.ranking_metrics(
        _load_cases(spark, data_dir), [MODEL], LABEL, PROBABILITY
    )
    return metrics_df.drop("roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC in one pass, with lower and upper bounds on the exact value."""
    return ranking.estimate_roc_auc(
        _load_cases(spark, data_dir), [MODEL], LABEL, PROBABILITY
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and F1 at the standard threshold."""
    cases_df = _load_cases(spark, data_dir)
    return thresholds.compute_confusion_metrics(
        cases_df, [MODEL], LABEL, PROBABILITY, STANDARD_THRESHOLD
    ).select(MODEL, "tn", "fp", "fn", "tp", "precision", "recall", "f1")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and flagged rate at thresholds from 5% to 95%."""
    cases_df = _load_cases(spark, data_dir)
    grid = thresholds.OVERVIEW_GRID
    return thresholds.threshold_sweep(
        cases_df, [MODEL], LABEL, PROBABILITY, grid
    ).selectExpr(
        MODEL,
        "tick AS threshold_pct",
        "threshold",
        "flagged_count",
        "tp",
        *RATE_COLUMNS,
    )


def recall_floor_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's highest threshold that meets the minimum recall, or null if none does."""
    cases_df = _load_cases(spark, data_dir)
    grid = thresholds.OPERATING_GRID
    sweep_df = thresholds.threshold_sweep(cases_df, [MODEL], LABEL, PROBABILITY, grid)
    columns = ("threshold", *RATE_COLUMNS)
    return (
        thresholds.mark_recall_floor(sweep_df, [MODEL])
        .groupBy(MODEL)
        .agg(*(expr(f"max(if(is_chosen, {name}, NULL)) AS {name}") for name in columns))
    )


def prediction_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every evaluation case with the applicant features used for error analysis."""
    scores_df, labelled_df = read_tables(
        spark, data_dir, (OUTSIDE_SCORES, LABELLED)
    ).values()
    enriched_df = error_analysis.join_scores_with_labels(
        scores_df, with_application_features(labelled_df)
    )
    predictions_df = error_analysis.build_prediction_table(
        enriched_df, [MODEL, APPLICANT_ID, "scored_at"]
    )
    cases_df = error_analysis.join_scores_with_labels(
        scores_df, labelled_df, "left_semi"
    )
    return error_analysis.write_prediction_table(
        predictions_df, cases_df, new_scratch_path(spark, "predictions")
    )


def false_positive_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature profiles of false positives and true negatives."""
    return error_analysis.false_positive_profile(
        _load_cases_with_features(spark, data_dir), [MODEL]
    )


def false_negative_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature profiles of false negatives and true positives."""
    return error_analysis.false_negative_profile(
        _load_cases_with_features(spark, data_dir), [MODEL]
    )


def error_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractions of errors that threshold tuning could and could not fix."""
    cases_df = cohorts.with_cohort(_load_cases(spark, data_dir), LABEL, PROBABILITY)
    return cohorts.error_confidence_bands(cases_df, [MODEL], PROBABILITY)


def cohort_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the main external rating per outcome cohort and of scores for errors."""
    return error_analysis.cohort_histograms(
        _load_cases_with_features(spark, data_dir), [MODEL]
    )


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ranking and classification metrics by gender."""
    return error_analysis.gender_metrics(_load_cases(spark, data_dir), [MODEL])


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ten-bin reliability table and Brier score."""
    return reliability_table(_load_cases(spark, data_dir), [MODEL], LABEL, PROBABILITY)


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a weekly backtest of each model's ranking and of a threshold tuned on earlier weeks."""
    return weekly_backtest(
        _load_cases(spark, data_dir), [MODEL], LABEL, PROBABILITY, "scored_at"
    )
