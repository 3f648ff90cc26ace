"""Error analysis: misclassified cohorts, error confidence and subgroup metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, try_divide, when

from riskloom.defaults import STANDARD_THRESHOLD
from riskloom.functions import sql_text
from riskloom.operators.ranking import ranking_metrics
from riskloom.operators.thresholds import with_rates

# Error type -> (cohort, borderline score condition, confident score condition).
_ERROR_BANDS = {
    "false_positive": ("fp", "< 0.6D", ">= 0.8D"),
    "false_negative": ("fn", ">= 0.4D", "< 0.2D"),
}


def with_cohort(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Add ``cohort``: 'tp', 'fp', 'fn' or 'tn' at the standard threshold."""
    positive = col(label_col) == 1
    flagged = col(score_col) >= STANDARD_THRESHOLD
    cohort = (
        when(flagged & positive, "tp")
        .when(flagged, "fp")
        .when(positive, "fn")
        .otherwise("tn")
    )
    return df.withColumn("cohort", cohort)


def compare_cohorts(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    wrong: str,
    right: str,
) -> DataFrame:
    """Compare a misclassified cohort with the correctly classified cohort of the same class.

    Returns one row per group and feature, with both cohorts' sizes and means, the error rate and
    the difference in means. Columns are named after the cohorts, such as ``fp_mean``.
    """

    def build_means_struct(feature: str) -> Column:
        value = sql_text.as_double(feature)
        return expr(f"""struct({sql_text.text_literal(feature)} AS feature,
                avg(if(cohort = '{wrong}', {value}, NULL)) AS {wrong}_mean,
                avg(if(cohort = '{right}', {value}, NULL)) AS {right}_mean)""")

    counts = [
        count_if(col("cohort") == name).alias(f"{name}_count")
        for name in (wrong, right)
    ]
    return (
        df.groupBy(*group_cols)
        .agg(*counts, array(*map(build_means_struct, features)).alias("means"))
        .select("*", inline("means"))
        .selectExpr(
            *sql_text.names(group_cols),
            "feature",
            f"{wrong}_count",
            f"{right}_count",
            f"try_divide({wrong}_count, {wrong}_count + {right}_count) AS {wrong}_rate",
            f"{wrong}_mean",
            f"{right}_mean",
            f"{wrong}_mean - {right}_mean AS difference",
        )
    )


def error_confidence_bands(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Return the shares of borderline and high-confidence errors per group and error type."""
    bands = (
        expr(
            f"""struct('{error_type}' AS error_type, count_if(cohort = '{cohort}') AS error_count,
                avg(if(cohort = '{cohort}', int({score_col} {borderline}), NULL)) AS borderline_share,
                avg(if(cohort = '{cohort}', int({score_col} {confident}), NULL)) AS confident_share)"""
        )
        for error_type, (cohort, borderline, confident) in _ERROR_BANDS.items()
    )
    return (
        df.groupBy(*group_cols)
        .agg(array(*bands).alias("bands"))
        .select(*group_cols, inline("bands"))
    )


def group_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    score_col: str,
    threshold: float,
) -> DataFrame:
    """Compute ranking and threshold metrics for each group in a single pass."""

    def sum_flagged(count_sql: str) -> Column:
        return F.sum(when(col("score") >= threshold, expr(count_sql)).otherwise(0))

    threshold_aggs = sum_flagged("pos + neg").alias("flagged_count"), sum_flagged(
        "pos"
    ).alias("tp")
    metrics = with_rates(
        ranking_metrics(df, group_cols, label_col, score_col, *threshold_aggs)
    )
    return metrics.withColumn(
        "positive_rate", try_divide("positive_count", "case_count")
    )
