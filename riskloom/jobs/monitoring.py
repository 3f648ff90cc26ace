"""Monitor features and predictions for drift, and retrain on prediction drift.

The baseline is the labelled population, unless a job restricts it to the development pool.
Prediction drift triggers retraining; drift in many features at once is an early warning that
needs manual review.
"""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from riskloom.concurrency import run_concurrently
from riskloom.features.application import with_application_features
from riskloom.features.forms import BATCH
from riskloom.features.matrix import (
    applicant_ids,
    feature_columns,
    build_feature_matrix,
)
from riskloom.functions.columns import columns_except
from riskloom.functions.dates import week_start
from riskloom.jobs.evaluation import mean_roc_auc
from riskloom.jobs.feature_store import read_feature_store
from riskloom.jobs.splits import read_split
from riskloom.jobs.training import ModellingData
from riskloom.loan_schema import APPLICANT_ID, LABEL, LABELLED, LOAN_TABLES, UNLABELLED
from riskloom.ml.classifiers import FINAL_MODEL, PROBABILITY, Candidate
from riskloom.ml.registry import ModelRegistry
from riskloom.operators import drift
from riskloom.operators.frames import union_all
from riskloom.operators.splitting import HOLDOUT, POOL
from riskloom.operators.upsert import upsert
from riskloom.operators.weekly import compare_by_week, collect_distinct_weeks
from riskloom.sources.csv_files import store_csv
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.snapshots import load_table, store_table
from riskloom.sources.tables import Tables, create_local_dataframe, read_tables

log = logging.getLogger(__name__)

PREDICTION = "predicted_probability"
REVIEW_ALERT_SHARE = 0.3

_WEEKLY_REPORT_SCHEMA = (
    "week_start date, column_name string, baseline_count bigint, current_count bigint, "
    "method string, distance double, drift_score double, is_drifted boolean"
)


def _with_prediction(features: DataFrame, model: Transformer) -> DataFrame:
    return model.transform(features).withColumnRenamed(PROBABILITY, PREDICTION)


def _score_applicants(
    tables: Tables, model: Transformer, store_path: str | None = None
) -> DataFrame:
    """Score all applicants, weighting each row as baseline (labelled) or current (unlabelled).

    If ``store_path`` is given, read from the feature store instead of re-aggregating history.
    """
    applications = drift.union_populations(
        tables[LABELLED].drop(LABEL), tables[UNLABELLED]
    )
    if store_path is None:
        return _with_prediction(build_feature_matrix(applications, tables), model)
    weights = applications.select(APPLICANT_ID, drift.BASELINE, drift.CURRENT)
    features = read_feature_store(applications.sparkSession, store_path).join(
        weights, APPLICANT_ID
    )
    return _with_prediction(with_application_features(features), model)


def _monitored_columns(tables: Tables) -> list[str]:
    return [*feature_columns(tables[LABELLED]), PREDICTION]


def check_prediction_drift(
    spark: SparkSession,
    tables_dir: str,
    registry_path: str,
    store_path: str | None = None,
) -> DataFrame:
    """Compare the production model's score distributions for new and labelled applications."""
    registry = ModelRegistry(spark, registry_path)
    version = registry.production_version()
    tables = read_tables(spark, tables_dir, LOAN_TABLES)
    scored = _score_applicants(tables, registry.load(version), store_path)
    scores = scored.select(
        col(PREDICTION).alias("value"), drift.BASELINE, drift.CURRENT
    )
    return (
        drift.compare_distributions(scores, by=[])
        .fillna(0, ["baseline_count", "current_count"])
        .select(
            lit(version).cast("bigint").alias("model_version"),
            "baseline_count",
            "current_count",
            "baseline_mean",
            "current_mean",
            "distance",
            col(drift.WASSERSTEIN).alias("drift_score"),
            drift.is_drifted(drift.WASSERSTEIN).alias("is_drifted"),
        )
    )


class DriftReport(NamedTuple):
    """Per-column drift results and a single-row dataset summary."""

    columns: DataFrame
    verdict: DataFrame


def _write_drift_report(
    scored: DataFrame, columns: Sequence[str], weights: DataFrame, output_dir: str
) -> DriftReport:
    """Write per-column drift and the dataset summary. ``weights`` holds only the row weights."""

    def write_column_drift() -> DataFrame:
        report = drift.with_drift_rank(drift.column_drift(scored, columns))
        return store_csv(report.drop("population"), f"{output_dir}/columns")

    row_counts = weights.agg(
        *(count_if(col(c) == 1) for c in (drift.BASELINE, drift.CURRENT))
    )
    report, (baseline_rows, current_rows) = run_concurrently(
        scored.sparkSession, write_column_drift, row_counts.first
    )
    summary = drift.summarize_dataset_drift(report, PREDICTION).selectExpr(
        "*", f"{baseline_rows}L AS baseline_rows", f"{current_rows}L AS current_rows"
    )
    return DriftReport(report, store_table(summary, f"{output_dir}/verdict"))


def write_drift_report(
    spark: SparkSession,
    tables_dir: str,
    registry_path: str,
    output_dir: str,
    store_path: str | None = None,
) -> DriftReport:
    """Write a drift report for the new applications, covering all features and the prediction."""
    tables = read_tables(spark, tables_dir, LOAN_TABLES)
    scored = _score_applicants(
        tables, ModelRegistry(spark, registry_path).load(), store_path
    )
    weights = drift.union_populations(
        tables[LABELLED].select(), tables[UNLABELLED].select()
    )
    return _write_drift_report(scored, _monitored_columns(tables), weights, output_dir)


def write_pool_drift_report(
    spark: SparkSession,
    store_path: str,
    split_path: str,
    registry_path: str,
    output_dir: str,
) -> DriftReport:
    """Write a feature and prediction drift report against the production model's training data.

    The baseline is the development pool of the stored split. The current population is every
    applicant in the feature store who is not in the split. The holdout is excluded from both.
    """
    weight_columns = {
        drift.BASELINE: col("split").eqNullSafe(POOL).cast("int"),
        drift.CURRENT: col("split").isNull().cast("int"),
    }
    features = with_application_features(read_feature_store(spark, store_path))
    weighted = (
        features.join(read_split(spark, split_path), APPLICANT_ID, "left")
        .filter(~col("split").eqNullSafe(HOLDOUT))
        .withColumns(weight_columns)
    )
    scored = _with_prediction(weighted, ModelRegistry(spark, registry_path).load())
    columns = [*columns_except(features, APPLICANT_ID), PREDICTION]
    return _write_drift_report(
        scored, columns, weighted.select(*weight_columns), output_dir
    )


def _count_weekly_requests(
    spark: SparkSession, requests_path: str, tables: Tables
) -> DataFrame:
    """Count batch scoring requests per known applicant and week."""
    return (
        load_table(spark, requests_path, "requests")
        .filter(col("endpoint") == BATCH)
        .groupBy(APPLICANT_ID, week_start("received_at").alias("week_start"))
        .count()
        .join(applicant_ids(tables), APPLICANT_ID)
    )


def _build_weekly_report(
    requests: DataFrame, scored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute drift per column and week, weighting each applicant by request count."""
    spark = requests.sparkSession
    requests = cut_lineage(requests)

    def compute_drift(weighted: DataFrame, week_columns: list[str]) -> DataFrame:
        weights = weighted.groupBy(APPLICANT_ID).agg(
            *(F.sum(w).alias(w) for w in week_columns)
        )
        joined = scored.join(weights, APPLICANT_ID, "left").fillna(0, week_columns)
        has_weight = " + ".join([drift.BASELINE, *week_columns]) + " > 0"
        return drift.column_drift(joined.filter(has_weight), columns, week_columns)

    empty = create_local_dataframe(spark, [], _WEEKLY_REPORT_SCHEMA)
    return union_all(
        [
            empty,
            *compare_by_week(requests, collect_distinct_weeks(requests), compute_drift),
        ]
    )


def _build_weekly_alerts(report: DataFrame) -> DataFrame:
    def get_prediction_metric(column: str) -> Column:
        return F.max(when(col("column_name") == PREDICTION, col(column)))

    drifted_share = avg(col("is_drifted").cast("int"))
    return report.groupBy("week_start").agg(
        get_prediction_metric("current_count").alias("scored_count"),
        get_prediction_metric("drift_score").alias("prediction_drift_score"),
        count_if("is_drifted").alias("drifted_count"),
        drifted_share.alias("drifted_share"),
        get_prediction_metric("is_drifted").alias("retrain_alert"),
        (drifted_share >= REVIEW_ALERT_SHARE).alias("review_alert"),
    )


def monitor_weeks(
    spark: SparkSession,
    tables_dir: str,
    requests_path: str,
    registry_path: str,
    report_path: str,
    weeks: Sequence[date] = (),
    store_path: str | None = None,
) -> DataFrame:
    """Compare each week's batch-scored applicants with the labelled baseline and return alerts.

    ``weeks`` lists the week start dates (Mondays) to process; the default is all weeks. Per-column
    results are upserted into the stored report by week, leaving other weeks unchanged.
    """
    tables = read_tables(spark, tables_dir, LOAN_TABLES)
    scored = _score_applicants(
        tables, ModelRegistry(spark, registry_path).load(), store_path
    )
    week_filter = col("week_start").isin(*weeks) if weeks else lit(True)
    requests = _count_weekly_requests(spark, requests_path, tables).filter(week_filter)
    report = _build_weekly_report(requests, scored, _monitored_columns(tables))
    return _build_weekly_alerts(
        upsert(report, report_path, ["week_start"]).filter(week_filter)
    )


class RetrainingOutcome(NamedTuple):
    """Result of the retraining job. The last four fields are None if no model was trained."""

    week_start: date
    prediction_drift_score: float | None
    retrained: bool
    production_version: int
    candidate_version: int | None = None
    candidate_cv_auc: float | None = None
    candidate_holdout_auc: float | None = None
    production_holdout_auc: float | None = None


_OUTCOME_SCHEMA = (
    "week_start date, prediction_drift_score double, retrained boolean, production_version bigint, "
    "candidate_version bigint, candidate_cv_auc double, candidate_holdout_auc double, "
    "production_holdout_auc double"
)


def _retrain(
    data: ModellingData, registry: ModelRegistry, candidate: Candidate
) -> dict:
    model, cv_roc_auc, production_metrics = run_concurrently(
        data.rows.sparkSession,
        lambda: data.fit(candidate),
        lambda: mean_roc_auc(data.out_of_fold(candidate)),
        lambda: data.quality(registry.load(), HOLDOUT),
    )
    metrics = data.metrics(model) | {"cv_roc_auc": cv_roc_auc}
    version = registry.register(model, candidate.parameters(), metrics)
    log.info(
        "registered version %d; it needs a person's approval to be promoted", version
    )
    return {
        "candidate_version": version,
        "candidate_cv_auc": cv_roc_auc,
        "candidate_holdout_auc": metrics["holdout_roc_auc"],
        "production_holdout_auc": production_metrics.roc_auc,
    }


def retrain_on_drift(
    spark: SparkSession,
    tables_dir: str,
    requests_path: str,
    split_path: str,
    registry_path: str,
    output_path: str,
    candidate: Candidate = FINAL_MODEL,
) -> DataFrame:
    """If the latest week's predictions have drifted, train and register a new candidate.

    The candidate is never promoted automatically. The job compares it with the production model on
    the same holdout and writes the results for manual review.
    """
    tables = read_tables(spark, tables_dir, LOAN_TABLES)
    registry = ModelRegistry(spark, registry_path)
    requests = _count_weekly_requests(spark, requests_path, tables)
    outcomes = []
    if latest_week := requests.agg(F.max("week_start")).first()[0]:
        scored = _score_applicants(tables, registry.load())
        report = _build_weekly_report(
            requests.filter(col("week_start") == latest_week), scored, [PREDICTION]
        )
        drift_row = report.first()
        retrain_results = {}
        if drift_row.is_drifted:
            data = ModellingData.load(spark, tables_dir, split_path)
            retrain_results = _retrain(data, registry, candidate)
        registry.refresh()
        base_fields = (
            latest_week,
            drift_row.drift_score,
            drift_row.is_drifted,
            registry.production_version(),
        )
        outcomes.append(RetrainingOutcome(*base_fields, **retrain_results))
    return store_csv(
        create_local_dataframe(spark, outcomes, _OUTCOME_SCHEMA), output_path
    )
