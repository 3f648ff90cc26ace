"""Queries that validate requests and score applicants with the registered scorecards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features import forms
from riskloom.features.history import HISTORY_FEATURES
from riskloom.features.matrix import standard_store_schema
from riskloom.functions.columns import columns_except
from riskloom.jobs import decision_review
from riskloom.jobs import scoring as jobs
from riskloom.jobs.feature_store import open_feature_store
from riskloom.loan_schema import APPLICANT_ID, APPLICATION_SCHEMA
from riskloom.ml.classifiers import PROBABILITY
from riskloom.ml.scoring import look_up_features
from riskloom.operators.thresholds import apply_threshold
from riskloom.plans.layout import feature_array_exprs
from riskloom.plans.workspace import (
    OUTSIDE_SCORES,
    REQUESTS,
    create_feature_store,
    scorecard_registry_path,
)
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming.request_scoring import read_responses, serve_requests


def _read_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS).filter(col("endpoint") == endpoint)


def risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the high-risk threshold to external scores; a missing score gives a null decision."""
    scores = read_table(spark, data_dir, OUTSIDE_SCORES)
    return apply_threshold(
        scores.select(APPLICANT_ID, "model_name", "scored_at", PROBABILITY)
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against its schema and list any invalid fields."""
    requests = read_table(spark, data_dir, REQUESTS)
    validated = jobs.validate_and_quarantine_requests(
        requests, new_scratch_path(spark, "rejects")
    )
    return validated.select("request_id", "endpoint", "is_valid", "bad_fields")


def application_form_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map valid application forms to the raw columns that models were trained on."""
    validated = forms.validate_requests(_read_requests(spark, data_dir, forms.APPLY))
    return forms.forms_to_raw_columns(validated.filter("is_valid"), ["request_id"])


def new_applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align valid application forms to the feature store schema, as applicants without history."""
    raw_applications = application_form_to_raw(spark, data_dir)
    features = forms.align_to_store_schema(
        raw_applications, standard_store_schema(), ["request_id"]
    )
    return features.selectExpr(
        "request_id", *feature_array_exprs(features, APPLICATION_SCHEMA.names)
    )


def score_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each application form, returning a decision or an error."""
    requests_path = table_path(data_dir, REQUESTS)
    output_dir = new_scratch_path(spark, "forms")
    return jobs.score_forms(
        spark, requests_path, scorecard_registry_path(data_dir), output_dir
    )


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored features for each requested applicant ID, returning nulls for unknown IDs."""
    requests = _read_requests(spark, data_dir, forms.BATCH).select(
        "request_id", APPLICANT_ID
    )
    store = open_feature_store(spark, create_feature_store(spark, data_dir)).near(
        requests
    )
    array_exprs = feature_array_exprs(
        store, columns_except(store, APPLICANT_ID, *HISTORY_FEATURES), "is_found"
    )
    return look_up_features(requests, store).selectExpr(
        "request_id", APPLICANT_ID, "is_found", *array_exprs
    )


def score_all_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every applicant in the feature store with the production model."""
    store_path = create_feature_store(spark, data_dir)
    output_dir = new_scratch_path(spark, "decisions")
    return jobs.score_store(
        spark, store_path, scorecard_registry_path(data_dir), output_dir
    )


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests through the model that was in production when each was received."""
    store_path = create_feature_store(spark, data_dir)
    output_dir = new_scratch_path(spark, "answers")
    requests_path = table_path(data_dir, REQUESTS)
    registry_path = scorecard_registry_path(data_dir)
    serve_requests(
        spark, requests_path, store_path, registry_path, output_dir
    ).awaitTermination()
    return read_responses(spark, output_dir)


def promotion_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered version's metrics and the decisions it would change if promoted."""
    return jobs.review_versions(spark, data_dir, scorecard_registry_path(data_dir))


def explain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions per applicant, with ranked reasons for each high-risk flag."""
    store_path = create_feature_store(spark, data_dir)
    registry_path = scorecard_registry_path(data_dir)
    return decision_review.explain_decisions(spark, data_dir, store_path, registry_path)


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the production model's disparate impact, equalised odds and calibration by group."""
    return decision_review.audit_fairness(
        spark, data_dir, scorecard_registry_path(data_dir)
    )
