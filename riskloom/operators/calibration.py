"""Calibration of predicted probabilities against observed positive rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
)

from riskloom.functions.sql_text import double_literal, name

BIN_COUNT = 10


def reliability_table(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    score_col: str,
    bins: int = BIN_COUNT,
) -> DataFrame:
    """Return the row count, mean score and positive rate per group and equal-width score ``bin``.

    A score on a bin edge falls in the upper bin, and empty bins are included. Each row also has two
    group-level metrics: the Brier score and the expected calibration error, which is the absolute
    difference between mean score and positive rate, averaged over bins and weighted by row count.
    """
    edges = (double_literal(edge / bins) for edge in range(1, bins))
    bin_index = F.expr(
        " + ".join(["0", *(f"int({name(score_col)} >= {edge})" for edge in edges)])
    )
    aggregates = {
        "case_count": count("*"),
        "positive_count": count_if(col(label_col) == 1),
        "mass": F.sum(score_col),
        "squares": F.sum(F.pow(col(score_col) - col(label_col), 2)),
    }
    per_bin = (
        df.groupBy(*group_cols, bin_index.alias("place"))
        .agg(*(expr.alias(metric) for metric, expr in aggregates.items()))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .groupBy(*group_cols, "bin")
        .agg(
            *(
                F.expr(f"sum(if(place = bin, {metric}, 0)) AS {metric}")
                for metric in aggregates
            )
        )
    )
    group_window = Window.partitionBy(lit(0), *group_cols)
    total_count = F.sum("case_count").over(group_window)
    total_abs_error = F.sum(F.expr("abs(mass - positive_count)")).over(group_window)
    return per_bin.select(
        *group_cols,
        "bin",
        "case_count",
        "positive_count",
        try_divide("mass", "case_count").alias("mean_probability"),
        try_divide("positive_count", "case_count").alias("positive_rate"),
        (F.sum("squares").over(group_window) / total_count).alias("brier_score"),
        (total_abs_error / total_count).alias("calibration_error"),
    )
