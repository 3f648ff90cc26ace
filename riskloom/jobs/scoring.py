"""Batch scoring with the production model, and comparison of model versions before promotion."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    when,
)

from riskloom.defaults import OPERATING_THRESHOLD
from riskloom.errors import MissingInputError
from riskloom.features.forms import APPLY, validate_requests
from riskloom.features.matrix import build_labelled_matrix, standard_store_schema
from riskloom.functions.columns import require_columns
from riskloom.jobs.feature_store import open_feature_store, read_feature_store
from riskloom.loan_schema import APPLICANT_ID, HISTORY_TABLES, LABEL, LABELLED
from riskloom.ml.classifiers import PROBABILITY
from riskloom.ml.registry import ModelRegistry
from riskloom.ml.scoring import (
    ANSWER_COLUMNS,
    answer_forms,
    answer_ids,
    score_stored,
    with_version_scores,
)
from riskloom.operators.cohorts import group_metrics
from riskloom.operators.thresholds import apply_threshold
from riskloom.sources.csv_files import read_csv_text, store_csv
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.snapshots import current_path, load_table, store_table
from riskloom.sources.tables import read_tables

log = logging.getLogger(__name__)


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of applicant ids. Non-integer ids become null."""
    df = read_csv_text(spark, current_path(spark, path, "id list"), strict=False)
    require_columns(df, [APPLICANT_ID], path)
    # Spreadsheets export ids as "123.0" when the column has missing values.
    digits = regexp_extract(APPLICANT_ID, r"^\s*([+-]?[0-9]+)(\.0*)?\s*$", 1)
    return df.withColumn(APPLICANT_ID, digits.try_cast("bigint")).drop(*ANSWER_COLUMNS)


def score_id_list(
    spark: SparkSession,
    input_csv: str,
    store_path: str,
    registry_path: str,
    output_path: str,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Score a CSV of applicant ids and write one result per input row, including unknown ids.

    Other input columns are passed through.
    """
    # Add a unique row id so duplicate applicant ids get different salts in the lookup join.
    id_rows = read_id_list(spark, input_csv).withColumn(
        "_line", monotonically_increasing_id()
    )
    requests = cut_lineage(id_rows)
    model = ModelRegistry(spark, registry_path).load()
    features = open_feature_store(spark, store_path).near(requests)
    results = store_csv(
        answer_ids(requests, features, model, threshold).drop("_line"), output_path
    )
    scored_count, total_count = results.agg(count(PROBABILITY), count("*")).first()
    log.info("scored %d of %d rows", scored_count, total_count)
    return results


def score_store(
    spark: SparkSession,
    store_path: str,
    registry_path: str,
    output_path: str,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Score every applicant in the feature store and write the decisions."""
    registry = ModelRegistry(spark, registry_path)
    version = registry.production_version()
    scored = score_stored(
        read_feature_store(spark, store_path), registry.load(version)
    ).select(
        APPLICANT_ID, lit(version).cast("bigint").alias("model_version"), PROBABILITY
    )
    return store_table(apply_threshold(scored, threshold), output_path)


def validate_and_quarantine_requests(
    requests: DataFrame, rejects_path: str
) -> DataFrame:
    """Validate requests and quarantine the invalid ones with their payload and failing fields.

    Returns all validated requests, including invalid ones, without parsing them again.
    """
    invalid_payload = when(~col("is_valid"), col("payload"))
    validated = cut_lineage(
        validate_requests(requests).withColumn("payload", invalid_payload)
    )
    store_table(validated.filter("NOT is_valid").drop("form", "is_valid"), rejects_path)
    return validated.drop("payload")


def score_forms(
    spark: SparkSession,
    requests_path: str,
    registry_path: str,
    output_dir: str,
    threshold: float = OPERATING_THRESHOLD,
    store_path: str | None = None,
) -> DataFrame:
    """Validate and score application forms from applicants with no stored history.

    Forms are padded to the standard schema, or to the feature store's if ``store_path`` is given.
    """
    schema = (
        read_feature_store(spark, store_path).schema
        if store_path
        else standard_store_schema()
    )
    model = ModelRegistry(spark, registry_path).load()
    forms = load_table(spark, requests_path, "requests").filter(
        col("endpoint") == APPLY
    )
    validated = validate_and_quarantine_requests(forms, f"{output_dir}/rejects")
    results = answer_forms(validated, schema, model, threshold)
    return store_table(results, f"{output_dir}/answers")


def review_versions(
    spark: SparkSession,
    tables_dir: str,
    registry_path: str,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Compare every registered version with the production model on the labelled applications.

    All versions are scored in one pass. ``newly_flagged`` and ``newly_passed`` count the decisions
    that a promotion would change, and are null if no version is in production.
    """
    registry = ModelRegistry(spark, registry_path)
    if not registry.versions:
        raise MissingInputError(f"no model is registered in {registry_path}")
    production_version = (
        registry.production_version() if registry.promotions() else None
    )
    tables = read_tables(spark, tables_dir, (LABELLED, *HISTORY_TABLES))
    scored = with_version_scores(
        build_labelled_matrix(tables[LABELLED], tables), registry.load_all()
    )
    production_score = col("scores")[lit(production_version).cast("bigint")]
    predictions = cut_lineage(scored.select(LABEL, "scores")).select(
        LABEL,
        (production_score >= threshold).alias("was_flagged"),
        explode("scores").alias("model_version", PROBABILITY),
    )
    is_flagged = (col(PROBABILITY) >= threshold).cast("int")
    was_flagged = col("was_flagged").cast("int")
    decision_changes = predictions.groupBy("model_version").agg(
        F.sum(is_flagged * (1 - was_flagged)).alias("newly_flagged"),
        F.sum(was_flagged * (1 - is_flagged)).alias("newly_passed"),
    )
    return (
        group_metrics(predictions, ["model_version"], LABEL, PROBABILITY, threshold)
        .join(decision_changes, "model_version")
        .select(
            "model_version",
            col("model_version").eqNullSafe(production_version).alias("is_production"),
            "roc_auc",
            "precision",
            "recall",
            "flagged_rate",
            "newly_flagged",
            "newly_passed",
        )
    )
