"""Feature engineering queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import history, matrix
from riskloom.features.application import (
    APPLICATION_FEATURES,
    SOURCE_COLUMNS,
    with_application_features,
)
from riskloom.functions.columns import columns_except
from riskloom.jobs.feature_store import build_feature_store
from riskloom.loan_schema import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    LOAN_TABLES,
    SERVICING_TABLES,
)
from riskloom.operators.frames import union_all
from riskloom.operators.integrity import require_grain
from riskloom.plans.layout import feature_array_exprs
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import read_table, read_tables

_BUREAU_TABLES = ("bureau", "bureau_balance")


def applicant_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct applicant IDs across labelled and unlabelled applications."""
    return matrix.applicant_ids(read_tables(spark, data_dir, APPLICATION_TABLES))


def union_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all applications, with a null label for unlabelled rows."""
    return union_all(read_tables(spark, data_dir, APPLICATION_TABLES).values())


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affordability, age and employment features with their source columns."""
    applications = matrix.all_applications(
        read_tables(spark, data_dir, APPLICATION_TABLES)
    )
    return with_application_features(applications.select(APPLICANT_ID, *SOURCE_COLUMNS))


def delinquent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delinquent months in each applicant's bureau history, omitting those with none."""
    return history.delinquent_months(**read_tables(spark, data_dir, _BUREAU_TABLES))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit bureau exposure, debt and delinquency per applicant."""
    return history.bureau_features(**read_tables(spark, data_dir, _BUREAU_TABLES))


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refusals and credit amounts from each applicant's previous applications."""
    applications = read_table(spark, data_dir, "previous_application")
    return history.previous_application_features(applications)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-payment and payment-ratio features from each applicant's instalments."""
    return history.installment_features(
        read_table(spark, data_dir, "installments_payments")
    )


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's maximum days past due and mean utilisation on credit cards."""
    return history.credit_card_features(
        read_table(spark, data_dir, "credit_card_balance")
    )


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's maximum days past due on point-of-sale and cash loans."""
    return history.pos_cash_features(read_table(spark, data_dir, "pos_cash_balance"))


def payment_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine instalment, point-of-sale and credit card features into one row per applicant."""
    return history.payment_behavior_features(
        read_tables(spark, data_dir, SERVICING_TABLES)
    )


def historical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history features for every applicant.

    For applicants without history, counts are 0 and other features are null.
    """
    tables = read_tables(spark, data_dir, LOAN_TABLES)
    applicants = matrix.applicant_ids(tables)
    features = history.with_history_features(applicants, tables)
    return require_grain(features, applicants, APPLICANT_ID, "the history features")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix of raw columns, ratios and history for all applications."""
    tables = read_tables(spark, data_dir, LOAN_TABLES)
    applications = matrix.all_applications(tables)
    features = matrix.build_feature_matrix(applications, tables)
    require_grain(features, applications, APPLICANT_ID, "the feature matrix")
    numeric_expr, string_expr, history_expr = feature_array_exprs(
        features, matrix.raw_columns(applications)
    )
    return features.selectExpr(
        APPLICANT_ID, numeric_expr, string_expr, *APPLICATION_FEATURES, history_expr
    )


def materialize_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature store and return its contents."""
    store = build_feature_store(
        spark, data_dir, new_scratch_path(spark, "feature-store")
    )
    raw_columns = columns_except(store, APPLICANT_ID, *history.HISTORY_FEATURES)
    return store.selectExpr(APPLICANT_ID, *feature_array_exprs(store, raw_columns))
