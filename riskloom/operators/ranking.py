"""Ranking metrics (ROC-AUC and average precision) for arbitrary grouping columns.

MLlib's evaluator is not used because it bins the scores, interpolates the precision-recall curve
and handles one group at a time. Input rows need a 0/1 label and a non-null, non-NaN score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    percentile_approx,
)

from riskloom.operators.running_totals import running_totals

_SKETCH_POINTS = 1000
_SKETCH_ACCURACY = 10_000
# Each class's approximate CDF is off by at most half a point's weight plus the sketch's rank
# error. The two errors sum to 0.0012; the rest is a safety margin.
APPROX_AUC_ERROR = 0.002


def ranking_metrics(
    df: DataFrame,
    by: Sequence[str],
    label_col: str,
    score_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``case_count``, ``positive_count`` and exact ``roc_auc`` and ``average_precision``.

    Tied scores get half credit in the ROC-AUC and share one point on the precision-recall curve.
    ROC-AUC is null unless both classes are present; average precision is null without positives.

    ``extra_aggs`` are additional aggregations over each distinct ``score`` and its positive and
    negative counts, ``pos`` and ``neg``.
    """
    return ranking_metrics_from_counts(
        score_counts(df, by, label_col, score_col), by, *extra_aggs
    )


def score_counts(
    df: DataFrame, by: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Count positives (``pos``) and negatives (``neg``) per group and distinct ``score``."""
    return df.groupBy(*by, col(score_col).alias("score")).agg(
        count_if(col(label_col) == 1).alias("pos"),
        count_if(col(label_col) == 0).alias("neg"),
    )


def ranking_metrics_from_counts(
    counts_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``ranking_metrics`` from the output of ``score_counts``."""
    true_positives = "(pos_total - pos_before)"
    precision = f"{true_positives} / ({true_positives} + neg_total - neg_before)"
    u_statistic = "sum(pos * (neg_before + neg / 2))"
    return (
        running_totals(counts_df, by, ["score"], ["pos", "neg"])
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(pos + neg), 0) AS case_count"),
            expr("coalesce(sum(pos), 0) AS positive_count"),
            expr(f"try_divide({u_statistic}, double(sum(pos)) * sum(neg)) AS roc_auc"),
            expr(f"try_divide(sum(pos * {precision}), sum(pos)) AS average_precision"),
            *extra_aggs,
        )
    )


def estimate_roc_auc(
    df: DataFrame, by: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Compute ``approx_auc``, ``auc_low`` and ``auc_high`` in one pass, without sorting the input.

    A quantile sketch summarises each class as equally weighted points, and the ROC-AUC is computed
    over those. The error bound holds regardless of the score distribution or ties.
    """
    percentiles = f"array({', '.join(f'{(i + 0.5) / _SKETCH_POINTS}D' for i in range(_SKETCH_POINTS))})"
    sketches_df = df.groupBy(*by, (col(label_col) == 1).alias("is_positive")).agg(
        count("*").alias("class_size"),
        percentile_approx(score_col, expr(percentiles), _SKETCH_ACCURACY).alias(
            "points"
        ),
    )
    # Each group now has at most 2 * _SKETCH_POINTS rows, so a regular window is sufficient.
    window = Window.partitionBy(lit(0), *by).orderBy("point")
    negative_count = count_if(~col("is_positive"))
    negatives_below = (
        negative_count.over(window) - negative_count.over(window.rangeBetween(0, 0)) / 2
    )
    approx_auc = col("approx_auc")
    return (
        sketches_df.select(
            *by, "is_positive", "class_size", explode("points").alias("point")
        )
        .withColumn("beaten", negatives_below)
        .groupBy(*by)
        .agg(
            expr("max(if(is_positive, class_size, 0)) AS positives"),
            expr("max(if(is_positive, 0, class_size)) AS negatives"),
            expr(
                """try_divide(sum(if(is_positive, beaten, 0)),
                    count_if(is_positive) * count_if(NOT is_positive)) AS approx_auc"""
            ),
        )
        .select(
            *by,
            expr("positives + negatives AS case_count"),
            col("positives").alias("positive_count"),
            approx_auc,
            (approx_auc - least(approx_auc, lit(APPROX_AUC_ERROR))).alias("auc_low"),
            (approx_auc + least(1 - approx_auc, lit(APPROX_AUC_ERROR))).alias(
                "auc_high"
            ),
        )
    )
