"""Per-applicant reason codes and group fairness audits for the production model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.defaults import OPERATING_THRESHOLD
from riskloom.errors import DataCheckError
from riskloom.features.application import with_application_features
from riskloom.features.matrix import build_labelled_matrix
from riskloom.jobs.feature_store import read_feature_store
from riskloom.loan_schema import APPLICANT_ID, HISTORY_TABLES, LABEL, LABELLED
from riskloom.ml.classifiers import PROBABILITY
from riskloom.ml.explanation import reason_codes
from riskloom.ml.registry import ModelRegistry
from riskloom.ml.scorecard import Scorecard
from riskloom.operators.fairness import fairness_table
from riskloom.sources.tables import read_table, read_tables

# Grouping attributes for the fairness audit, as SQL expressions over the feature columns.
AUDITED_ATTRIBUTES = {
    "code_gender": "code_gender",
    "name_education_type": "name_education_type",
    "name_family_status": "name_family_status",
    "age_decade": "10 * floor(age_years / 10)",
}


def explain_decisions(
    spark: SparkSession,
    tables_dir: str,
    store_path: str,
    registry_path: str,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Compute feature contributions for stored applicants and rank reason codes for flagged ones.

    Contributions are relative to the average labelled applicant. The production model must be
    a scorecard.
    """
    registry = ModelRegistry(spark, registry_path)
    scorecard = registry.load()
    if not isinstance(scorecard, Scorecard):
        raise DataCheckError(
            f"production version {registry.production_version()} is no scorecard"
        )
    features = with_application_features(read_feature_store(spark, store_path))
    labelled_ids = read_table(spark, tables_dir, LABELLED).select(APPLICANT_ID)
    return reason_codes(
        scorecard,
        features,
        features.join(labelled_ids, APPLICANT_ID, "left_semi"),
        threshold,
    )


def audit_fairness(
    spark: SparkSession,
    tables_dir: str,
    registry_path: str,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Compare the production model's decisions across gender, education, family status and age."""
    tables = read_tables(spark, tables_dir, (LABELLED, *HISTORY_TABLES))
    model = ModelRegistry(spark, registry_path).load()
    predictions = model.transform(build_labelled_matrix(tables[LABELLED], tables))
    attributes = {name: expr(sql) for name, sql in AUDITED_ATTRIBUTES.items()}
    return fairness_table(predictions, attributes, LABEL, PROBABILITY, threshold)
