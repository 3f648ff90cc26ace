"""Pearson correlations with pairwise deletion of missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from riskloom.operators.cells import (
    column_name_at,
    resolve_column_names,
    columns_to_array_sql,
    unpivot_as_type,
)


def _correlation(x: str, y: str) -> Column:
    """Return the correlation aggregate over complete pairs, or null if either column is constant.

    Constant columns are detected with min and max, because floating-point error can leave their
    variance slightly off zero. Spark's built-in ``corr`` raises an error on a constant column.
    """
    return expr(f"""CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN
            try_divide(covar_pop({x}, {y}),
                       greatest(abs(covar_pop({x}, {y})), stddev_pop({x}) * stddev_pop({y})))
        END AS correlation""")


def label_correlation(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Return ``pair_rows`` and the signed ``correlation`` with the label for each ``feature``."""
    summary = (
        unpivot_as_type(df, features, "double", keep=[label_col])
        .dropna()
        .groupBy("position")
        .agg(count("*").alias("pair_rows"), _correlation("value", label_col))
    )
    return resolve_column_names(summary, features, "feature").fillna(0, ["pair_rows"])


def pairwise_correlation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``pair_rows`` and ``correlation`` per feature pair, with ``feature_a < feature_b``.

    Each task partially aggregates the pairs into running moments, so only one small row per pair
    and task is shuffled, regardless of the input size.
    """
    features = sorted(features)
    return (
        df.selectExpr(f"{columns_to_array_sql(df, features, 'double')} AS values")
        .selectExpr("values", "posexplode(values) AS (a, x)")
        .dropna(subset="x")
        .selectExpr(
            "a", "x", "posexplode(slice(values, a + 2, size(values))) AS (later, y)"
        )
        .dropna(subset="y")
        .groupBy("a", expr("a + 1 + later AS b"))
        .agg(count("*").alias("pair_rows"), _correlation("x", "y"))
        .select(
            column_name_at(features, "a").alias("feature_a"),
            column_name_at(features, "b").alias("feature_b"),
            "pair_rows",
            "correlation",
        )
    )
