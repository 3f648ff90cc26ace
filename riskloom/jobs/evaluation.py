"""Evaluate the final model: holdout metrics, error analysis, feature importance and threshold."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.defaults import OPERATING_THRESHOLD, STANDARD_THRESHOLD
from riskloom.errors import DataCheckError
from riskloom.functions.columns import columns_except
from riskloom.jobs.training import ModellingData
from riskloom.loan_schema import APPLICANT_ID, LABEL
from riskloom.ml import error_analysis
from riskloom.ml.classifiers import FINAL_MODEL, PROBABILITY, Candidate
from riskloom.ml.explanation import split_importance
from riskloom.ml.validation import fold_scores, aggregate_fold_scores
from riskloom.operators.cohorts import (
    error_confidence_bands,
    group_metrics,
    with_cohort,
)
from riskloom.operators.correlation import label_correlation
from riskloom.operators.integrity import require_grain
from riskloom.operators.thresholds import (
    OPERATING_GRID,
    RATE_COLUMNS,
    mark_recall_floor,
    threshold_sweep,
)
from riskloom.sources.csv_files import store_csv
from riskloom.sources.scratch import cut_lineage

TOP_FEATURE_COUNT = 15


def mean_roc_auc(oof_predictions: DataFrame) -> float | None:
    """Return the mean ROC-AUC across folds for a single experiment."""
    return aggregate_fold_scores(fold_scores(oof_predictions)).first().mean_roc_auc


def holdout_report(
    data: ModellingData,
    model: PipelineModel,
    cv_roc_auc: float | None,
    output_dir: str,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Score the holdout once, write the error analysis reports, and return the summary row."""
    if columns_except(data.holdout, APPLICANT_ID, LABEL, "split") != data.pool.features:
        raise DataCheckError(
            "the holdout's features differ from the pool's in name or order"
        )
    base_columns = [APPLICANT_ID, LABEL, PROBABILITY, "code_gender"]
    predictions = cut_lineage(
        model.transform(data.holdout).select(
            *base_columns, *error_analysis.EXPLANATORY_COLUMNS
        )
    )
    require_grain(predictions, data.holdout, APPLICANT_ID, "the holdout's predictions")

    def build_summary() -> DataFrame:
        cv_roc_auc_col = lit(cv_roc_auc).cast("double")
        return group_metrics(
            predictions, [], LABEL, PROBABILITY, STANDARD_THRESHOLD
        ).select(
            col("case_count").alias("holdout_rows"),
            "positive_count",
            "positive_rate",
            "roc_auc",
            "average_precision",
            cv_roc_auc_col.alias("cv_roc_auc"),
            (col("roc_auc") - cv_roc_auc_col).alias("gap"),
            "tn",
            "fp",
            "fn",
            "tp",
        )

    builders = {
        "summary": build_summary,
        "predictions": lambda: error_analysis.build_prediction_table(
            predictions, [APPLICANT_ID]
        ),
        "false_positives": lambda: error_analysis.false_positive_profile(predictions),
        "false_negatives": lambda: error_analysis.false_negative_profile(predictions),
        "confidence_bands": lambda: error_confidence_bands(
            with_cohort(predictions, LABEL, PROBABILITY), [], PROBABILITY
        ),
        "histograms": lambda: error_analysis.cohort_histograms(predictions),
        "genders": lambda: error_analysis.gender_metrics(
            predictions, threshold=threshold
        ),
    }
    stored_summary, *_ = map_concurrently(
        predictions.sparkSession,
        lambda name: store_csv(builders[name](), f"{output_dir}/{name}"),
        builders,
    )
    return stored_summary


def evaluate_on_holdout(
    spark: SparkSession,
    tables_dir: str,
    split_path: str,
    output_dir: str,
    candidate: Candidate = FINAL_MODEL,
) -> DataFrame:
    """Test the final model on the holdout, compare with cross-validation, and analyse errors."""
    data = ModellingData.load(spark, tables_dir, split_path)
    model, cv_roc_auc = run_concurrently(
        spark,
        lambda: data.fit(candidate),
        lambda: mean_roc_auc(data.out_of_fold(candidate)),
    )
    return holdout_report(data, model, cv_roc_auc, output_dir)


def importance_report(
    data: ModellingData, model: PipelineModel, output_dir: str
) -> DataFrame:
    """Write a boosted model's feature importances and the label correlations of its top features.

    Gain measures a feature's importance but not the direction of its effect, so the top numeric
    features are also correlated with the label.
    """
    importance = store_csv(
        split_importance(data.rows.sparkSession, model), f"{output_dir}/inputs"
    )
    top_numeric = importance.filter(
        f"is_numeric AND importance_rank <= {TOP_FEATURE_COUNT}"
    )
    features = [row.feature for row in top_numeric.collect()]
    store_csv(
        label_correlation(data.pool.rows, features, LABEL), f"{output_dir}/directions"
    )
    return importance


def explain_model(
    spark: SparkSession,
    tables_dir: str,
    split_path: str,
    output_dir: str,
    candidate: Candidate = FINAL_MODEL,
) -> DataFrame:
    """Fit the final model and report its split-based feature importances."""
    data = ModellingData.load(spark, tables_dir, split_path)
    return importance_report(data, data.fit(candidate), output_dir)


def threshold_report(oof_predictions: DataFrame) -> DataFrame:
    """Sweep the operating thresholds over out-of-fold predictions and flag the selected one."""
    sweep = threshold_sweep(oof_predictions, [], LABEL, PROBABILITY, OPERATING_GRID)
    return mark_recall_floor(sweep, []).selectExpr(
        "tick AS threshold_milli",
        "threshold",
        "flagged_count",
        "tp",
        *RATE_COLUMNS,
        "is_chosen",
    )


def choose_threshold(
    spark: SparkSession,
    tables_dir: str,
    split_path: str,
    output_path: str,
    candidate: Candidate = FINAL_MODEL,
) -> DataFrame:
    """Find the highest threshold at which the final model still meets the minimum recall."""
    data = ModellingData.load(spark, tables_dir, split_path)
    return store_csv(threshold_report(data.out_of_fold(candidate)), output_path)
