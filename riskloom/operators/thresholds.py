"""Score thresholding, classification metrics and threshold selection.

A row is flagged (predicted positive) when its score is at or above the threshold.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from riskloom.defaults import OPERATING_THRESHOLD, MIN_RECALL
from riskloom.functions.numeric import number, ratio_or_zero

RATE_COLUMNS = ("precision", "recall", "f1", "flagged_rate")


class ThresholdGrid(NamedTuple):
    """A grid of thresholds ``tick / scale``. Integer ticks avoid cumulative rounding error."""

    first: int
    last: int
    step: int
    scale: int


OVERVIEW_GRID = ThresholdGrid(5, 95, 1, scale=100)
OPERATING_GRID = ThresholdGrid(300, 550, 5, scale=1000)


def apply_threshold(df: DataFrame, threshold: float = OPERATING_THRESHOLD) -> DataFrame:
    """Add ``is_high_risk`` and ``threshold``. The flag is null if ``probability`` is missing."""
    probability = number("probability")
    return df.withColumns(
        {
            "probability": probability,
            "is_high_risk": probability >= threshold,
            "threshold": lit(float(threshold)),
        }
    )


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Derive the confusion matrix and rates from the total, positive, flagged and ``tp`` counts."""
    tp, flagged, positives, total = map(
        col, ("tp", "flagged_count", "positive_count", "case_count")
    )
    return counts_df.withColumns(
        {
            "tn": total - positives - flagged + tp,
            "fp": flagged - tp,
            "fn": positives - tp,
            "precision": ratio_or_zero(tp, flagged),
            "recall": ratio_or_zero(tp, positives),
            "f1": ratio_or_zero(2 * tp, flagged + positives),
            "flagged_rate": ratio_or_zero(flagged, total),
        }
    )


def compute_confusion_metrics(
    df: DataFrame, by: Sequence[str], label_col: str, score_col: str, threshold: float
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and flagged rate per group."""
    is_positive = col(label_col) == 1
    is_flagged = col(score_col) >= threshold
    return with_rates(
        df.groupBy(*by).agg(
            count("*").alias("case_count"),
            count_if(is_positive).alias("positive_count"),
            count_if(is_flagged).alias("flagged_count"),
            count_if(is_flagged & is_positive).alias("tp"),
        )
    )


def _highest_tick_reached(score_col: str, grid: ThresholdGrid) -> Column:
    """Return the highest tick whose threshold the score meets, or ``grid.first - 1`` if none."""
    nearest_tick = floor(col(score_col) * grid.scale + 0.5)
    highest_tick = nearest_tick - (col(score_col) < nearest_tick / grid.scale).cast(
        "int"
    )
    return least(greatest(highest_tick, lit(grid.first - 1)), lit(grid.last))


def threshold_sweep(
    df: DataFrame,
    by: Sequence[str],
    label_col: str,
    score_col: str,
    grid: ThresholdGrid,
) -> DataFrame:
    """Return the ``compute_confusion_metrics`` output for each grid ``tick`` and ``threshold``.

    The input is scanned once and aggregated per tick; only those counts are exploded over the grid.
    """
    is_positive = col(label_col).eqNullSafe(1).cast("int")
    count_cols = (
        col(score_col).alias("score"),
        is_positive.alias("pos"),
        (1 - is_positive).alias("neg"),
    )
    return threshold_sweep_from_counts(df.select(*by, *count_cols), by, grid)


def threshold_sweep_from_counts(
    counts_df: DataFrame, by: Sequence[str], grid: ThresholdGrid
) -> DataFrame:
    """Compute ``threshold_sweep`` from rows of ``score`` with class counts ``pos`` and ``neg``."""
    per_tick_df = counts_df.groupBy(
        *by, _highest_tick_reached("score", grid).alias("reached")
    ).agg(expr("sum(pos + neg) AS cases"), F.sum("pos").alias("positives"))
    ticks = sequence(lit(grid.first), lit(grid.last), lit(grid.step))
    counts_df = (
        per_tick_df.withColumn("tick", explode(ticks))
        .groupBy(*by, "tick")
        .agg(
            expr("sum(cases) AS case_count"),
            expr("sum(positives) AS positive_count"),
            expr("sum(if(reached >= tick, cases, 0)) AS flagged_count"),
            expr("sum(if(reached >= tick, positives, 0)) AS tp"),
        )
    )
    return with_rates(counts_df).withColumn("threshold", col("tick") / grid.scale)


def meets_recall_floor(min_recall: Fraction = MIN_RECALL) -> Column:
    """Check whether a sweep row has positives and meets ``min_recall``, in integer arithmetic."""
    tp = col("tp")
    positives = col("positive_count")
    return (positives > 0) & (
        tp * min_recall.denominator >= positives * min_recall.numerator
    )


def mark_recall_floor(
    sweep_df: DataFrame, by: Sequence[str], min_recall: Fraction = MIN_RECALL
) -> DataFrame:
    """Add ``is_chosen``, marking each group's highest threshold that meets ``min_recall``.

    No row is marked in a group that has no qualifying threshold or no positives.
    """
    eligible_tick = when(meets_recall_floor(min_recall), col("tick"))
    best_tick = F.max(eligible_tick).over(Window.partitionBy(lit(0), *by))
    return sweep_df.withColumn("is_chosen", col("tick").eqNullSafe(best_tick))
