"""Structural and leakage checks of the engineered features, to run before any training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from riskloom.concurrency import run_concurrently
from riskloom.errors import DataCheckError
from riskloom.features.application import count_infinite_values, count_sentinel_leaks
from riskloom.features.matrix import ENGINEERED_FEATURES, build_feature_matrix
from riskloom.jobs.splits import read_split, recompute_split
from riskloom.loan_schema import (
    APPLICANT_ID,
    HISTORY_TABLES,
    HISTORY_TIME_COLUMNS,
    LABELLED,
)
from riskloom.operators.correlation import pairwise_correlation
from riskloom.operators.frames import union_all
from riskloom.operators.integrity import future_values, grain_check
from riskloom.operators.splitting import join_splits
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.tables import read_tables

NEAR_DUPLICATE_CORRELATION = 0.85


def find_near_duplicate_features(matrix: DataFrame) -> DataFrame:
    """Return the pairs of engineered features that are highly correlated."""
    return (
        pairwise_correlation(matrix, ENGINEERED_FEATURES)
        .withColumn("abs_correlation", F.abs("correlation"))
        .filter(col("abs_correlation") > NEAR_DUPLICATE_CORRELATION)
        .drop("correlation")
    )


def _run_checks(df: DataFrame, **violation_counts: Column) -> DataFrame:
    check_results = (
        struct(lit(name).alias("check_name"), count.alias("violations"))
        for name, count in violation_counts.items()
    )
    return df.select(array(*check_results).alias("findings")).select(inline("findings"))


def audit_features(
    spark: SparkSession, tables_dir: str, split_path: str, strict: bool = False
) -> DataFrame:
    """Build the features of the labelled applications and run every check on them.

    Returns ``check_name``, ``violations`` and ``passed``. All checks always run. With ``strict``,
    any violation then raises ``DataCheckError``, which stops the workflow before training.
    """
    tables = read_tables(spark, tables_dir, (LABELLED, *HISTORY_TABLES))
    applications = tables[LABELLED]
    stored_split = read_split(spark, split_path)
    audit_columns = [APPLICANT_ID, "days_employed", *ENGINEERED_FEATURES]
    matrix, joined_splits = run_concurrently(
        spark,
        lambda: cut_lineage(
            build_feature_matrix(applications, tables).selectExpr(*audit_columns)
        ),
        lambda: join_splits(stored_split, recompute_split(applications), APPLICANT_ID),
    )
    check_results = union_all(
        [
            _run_checks(
                joined_splits,
                split_reproduces=expr("count_if(NOT stored <=> recomputed)"),
            ),
            _run_checks(
                grain_check(matrix, applications, APPLICANT_ID),
                row_count_kept=col("row_count_difference"),
                id_unique=col("repeated_keys"),
            ),
            _run_checks(
                matrix,
                no_infinite_values=count_infinite_values(ENGINEERED_FEATURES),
                sentinel_masked=count_sentinel_leaks(),
            ),
            _run_checks(
                future_values(tables, HISTORY_TIME_COLUMNS),
                no_future_values=F.sum("positive_rows"),
            ),
            _run_checks(
                find_near_duplicate_features(matrix), no_near_duplicates=F.count("*")
            ),
        ]
    )
    audit = cut_lineage(check_results.withColumn("passed", col("violations") == 0))
    if strict and (failed_checks := get_failed_checks(audit)):
        raise DataCheckError(
            f"the features fail these checks: {', '.join(failed_checks)}"
        )
    return audit


def get_failed_checks(audit: DataFrame) -> list[str]:
    """Return the sorted names of the failed checks. Training can proceed if there are none."""
    return sorted(row.check_name for row in audit.filter("NOT passed").collect())
