"""Weekly walk-forward backtesting of ranking metrics and decision thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, struct, when

from riskloom.functions.dates import week_start
from riskloom.operators import thresholds
from riskloom.operators.joins import join_group_stats
from riskloom.operators.ranking import ranking_metrics_from_counts, score_counts
from riskloom.sources.scratch import cut_lineage

WEEK_COLUMN = "week_start"


def weekly_backtest(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    score_col: str,
    timestamp_col: str,
) -> DataFrame:
    """Compare each group's weekly ROC-AUC with prior weeks and backtest a decision threshold.

    ``threshold`` is the highest threshold that met the recall floor on prior weeks only, so later
    data never changes a row. ``floor_held`` indicates whether it met the floor in the week itself.
    """
    weekly_keys = [*group_cols, WEEK_COLUMN]
    with_week = df.withColumn(WEEK_COLUMN, week_start(timestamp_col))
    counts = cut_lineage(score_counts(with_week, weekly_keys, label_col, score_col))
    return join_group_stats(
        _weekly_ranking_metrics(counts, group_cols),
        _weekly_threshold_metrics(counts, group_cols),
        weekly_keys,
    )


def _weekly_ranking_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's row count and ROC-AUC per week and for all prior weeks combined."""
    group_weeks = counts.groupBy(*group_cols).agg(
        collect_set(WEEK_COLUMN).alias("weeks")
    )
    pooled_counts = (
        join_group_stats(counts, group_weeks, group_cols)
        .withColumn(
            "judged", explode(F.filter("weeks", lambda week: week >= col(WEEK_COLUMN)))
        )
        .groupBy(
            *group_cols,
            "judged",
            (col("judged") == col(WEEK_COLUMN)).alias("is_own"),
            "score",
        )
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    return (
        ranking_metrics_from_counts(pooled_counts, [*group_cols, "judged", "is_own"])
        .groupBy(*group_cols, col("judged").alias(WEEK_COLUMN))
        .agg(
            expr("sum(if(is_own, case_count, 0)) AS case_count"),
            expr("max(if(is_own, roc_auc, NULL)) AS roc_auc"),
            expr("sum(if(is_own, 0, case_count)) AS earlier_count"),
            expr("max(if(is_own, NULL, roc_auc)) AS earlier_roc_auc"),
        )
    )


def _weekly_threshold_metrics(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    weekly_keys = [*group_cols, WEEK_COLUMN]
    sweep = thresholds.threshold_sweep_from_counts(
        counts, weekly_keys, thresholds.OPERATING_GRID
    )
    has_positives = col("positive_count") > 0
    meets_floor = when(has_positives, thresholds.meets_recall_floor()).alias(
        "floor_held"
    )
    week_window = Window.partitionBy(*group_cols, "tick").orderBy(WEEK_COLUMN)
    prior_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    with_prior_counts = sweep.select(
        *weekly_keys,
        "tick",
        struct("threshold", "precision", "recall", "flagged_rate", meets_floor).alias(
            "outcome"
        ),
        *(
            F.sum(column).over(prior_window).alias(column)
            for column in ("tp", "positive_count")
        ),
    )
    return (
        thresholds.mark_recall_floor(with_prior_counts, weekly_keys)
        .groupBy(*weekly_keys)
        .agg(expr("max(if(is_chosen, outcome, NULL)) AS outcome"))
        .select(*weekly_keys, "outcome.*")
    )
