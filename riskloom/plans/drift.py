"""Queries that measure feature and prediction drift between labelled and new applicants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.concurrency import run_concurrently
from riskloom.features.matrix import raw_columns
from riskloom.functions.columns import split_columns_by_type
from riskloom.jobs import monitoring
from riskloom.jobs.training import train_and_register
from riskloom.loan_schema import APPLICATION_TABLES, LABEL
from riskloom.ml.registry import ModelRegistry
from riskloom.operators import drift
from riskloom.plans.workspace import (
    OUTSIDE_SCORES,
    REQUESTS,
    create_feature_store,
    create_split,
    scorecard_registry_path,
)
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import read_tables, table_path
from riskloom.streaming import score_drift


def _load_populations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the union of labelled and new applications, and their raw column names."""
    labelled_df, unlabelled_df = read_tables(
        spark, data_dir, APPLICATION_TABLES
    ).values()
    return drift.union_populations(labelled_df.drop(LABEL), unlabelled_df), raw_columns(
        labelled_df
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Wasserstein drift for each high-cardinality numeric application column."""
    populations_df, columns = _load_populations(spark, data_dir)
    numeric_cols, _ = split_columns_by_type(populations_df, columns)
    drift_df = drift.column_drift(populations_df, numeric_cols).filter(
        col("method") == drift.WASSERSTEIN
    )
    return drift_df.drop("population", "method")


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``numeric_drift`` without sorting the rows."""
    populations_df, columns = _load_populations(spark, data_dir)
    numeric_cols, _ = split_columns_by_type(populations_df, columns)
    return drift.approx_wasserstein_drift(populations_df, numeric_cols)


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jensen-Shannon drift for each string or low-cardinality application column."""
    drift_df = drift.category_drift(*_load_populations(spark, data_dir))
    return drift_df.drop("population", "method", "distance")


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the production model's scores have drifted on new applications."""
    return monitoring.check_prediction_drift(
        spark, data_dir, scorecard_registry_path(data_dir)
    )


def _build_drift_report(spark: SparkSession, data_dir: str) -> monitoring.DriftReport:
    registry_path = scorecard_registry_path(data_dir)
    output_dir = new_scratch_path(spark, "drift")
    return monitoring.write_drift_report(spark, data_dir, registry_path, output_dir)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all model inputs and the prediction by drift score."""
    return _build_drift_report(spark, data_dir).columns.select(
        "column_name", "method", "drift_score", "is_drifted", "drift_rank"
    )


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise dataset-level drift for new applications, listing the most drifted columns."""
    return _build_drift_report(spark, data_dir).verdict.drop(
        "baseline_rows", "current_rows"
    )


def training_pool_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and promote the final model, then measure drift against its training set."""
    split_path = create_split(spark, data_dir)
    output_dir = new_scratch_path(spark, "pool-drift")
    registry_path = f"{output_dir}/registry"
    store_path, _ = run_concurrently(
        spark,
        lambda: create_feature_store(spark, data_dir),
        lambda: train_and_register(spark, data_dir, split_path, registry_path),
    )
    paths = store_path, split_path, registry_path, output_dir
    report = monitoring.write_pool_drift_report(spark, *paths)
    return report.columns.select(
        "column_name",
        "method",
        "baseline_count",
        "current_count",
        "drift_score",
        "is_drifted",
        "drift_rank",
    )


def weekly_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift for batch-scored applicants, with retraining and review alerts."""
    requests_path = table_path(data_dir, REQUESTS)
    registry_path = scorecard_registry_path(data_dir)
    output_dir = new_scratch_path(spark, "weekly-drift")
    return monitoring.monitor_weeks(
        spark, data_dir, requests_path, registry_path, output_dir
    )


def stream_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all external scores and return each model's weekly drift."""
    scores_path = table_path(data_dir, OUTSIDE_SCORES)
    output_dir = new_scratch_path(spark, "score-drift")
    baseline_path = f"{output_dir}/baseline"
    score_drift.fix_baseline(spark, scores_path, data_dir, baseline_path)
    query = score_drift.track_score_drift(
        spark, scores_path, data_dir, baseline_path, output_dir
    )
    query.awaitTermination()
    return score_drift.read_weekly_drift(spark, output_dir)


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a new candidate model in a copy of the registry if predictions have drifted."""
    output_dir = new_scratch_path(spark, "retraining")
    registry = ModelRegistry(spark, scorecard_registry_path(data_dir)).copy_to(
        f"{output_dir}/registry"
    )
    return monitoring.retrain_on_drift(
        spark,
        data_dir,
        table_path(data_dir, REQUESTS),
        create_split(spark, data_dir),
        registry.location,
        f"{output_dir}/comparison",
    )
