"""Queries that profile and audit the labelled applications and their features before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, desc

from riskloom.features import application, history
from riskloom.features.matrix import (
    feature_columns,
    build_feature_matrix,
    build_labelled_matrix,
)
from riskloom.functions.columns import split_columns_by_type
from riskloom.jobs.feature_audit import audit_features, find_near_duplicate_features
from riskloom.loan_schema import (
    APPLICANT_ID,
    HISTORY_TABLES,
    HISTORY_TIME_COLUMNS,
    LABEL,
    LABELLED,
    NOT_APPLICABLE_DAYS,
)
from riskloom.operators import integrity, splitting
from riskloom.operators.correlation import label_correlation
from riskloom.operators.distributions import describe
from riskloom.plans.workspace import create_split
from riskloom.sources.tables import read_table, read_tables

CLOSEST_PAIR_COUNT = 10


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications with the "not employed" sentinel value, by income type."""
    applications_df = read_table(spark, data_dir, LABELLED)
    return integrity.sentinel_breakdown(
        applications_df, "days_employed", NOT_APPLICABLE_DAYS, group="name_income_type"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and imbalance ratio of the label."""
    return splitting.class_balance(read_table(spark, data_dir, LABELLED), LABEL)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each row-level feature."""
    features_df = application.with_application_features(
        read_table(spark, data_dir, LABELLED)
    )
    return describe(features_df, application.APPLICATION_FEATURES).selectExpr(
        "column_name AS feature",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
    )


def feature_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row-level features for infinite values and unmasked employment sentinels."""
    return application.with_application_features(
        read_table(spark, data_dir, LABELLED)
    ).agg(
        count("*").alias("row_count"),
        application.count_infinite_values(application.APPLICATION_FEATURES).alias(
            "infinite_count"
        ),
        avg("is_employment_unknown").alias("unknown_employment_rate"),
        application.count_sentinel_leaks().alias("sentinel_leak_count"),
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of labelled applicants missing each type of history."""
    table_names = (LABELLED, "bureau", "previous_application", "installments_payments")
    tables = read_tables(spark, data_dir, table_names)
    return history.history_coverage(tables[LABELLED].select(APPLICANT_ID), tables)


def future_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows dated after the application, which would cause temporal leakage."""
    tables = read_tables(spark, data_dir, list(HISTORY_TIME_COLUMNS))
    return integrity.future_values(tables, HISTORY_TIME_COLUMNS)


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten near-duplicate pairs of engineered features by absolute correlation."""
    tables = read_tables(spark, data_dir, (LABELLED, *HISTORY_TABLES))
    return (
        find_near_duplicate_features(build_feature_matrix(tables[LABELLED], tables))
        .orderBy(desc("abs_correlation"), "feature_a", "feature_b")
        .limit(CLOSEST_PAIR_COUNT)
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with the label."""
    tables = read_tables(spark, data_dir, (LABELLED, *HISTORY_TABLES))
    matrix_df = build_labelled_matrix(tables[LABELLED], tables)
    numeric_cols, _ = split_columns_by_type(
        matrix_df, feature_columns(tables[LABELLED])
    )
    return label_correlation(matrix_df, numeric_cols, LABEL)


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all structural and leakage checks on the features and return their violation counts."""
    return audit_features(spark, data_dir, create_split(spark, data_dir))
