"""Exact summary statistics for numeric distributions, including quartiles.

Spark's exact ``percentile`` collects all of a group's distinct values in one task, and
``percentile_approx`` does not interpolate. These operators compute value counts, run a distributed
sort on them and select the values at the target ranks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, posexplode

from riskloom.operators.cells import resolve_column_names, unpivot_as_type
from riskloom.operators.running_totals import running_totals
from riskloom.sources.scratch import cut_lineage

COUNT_COLUMNS = ("value_count", "null_count", "distinct_count")

# Order-preserving log-scale bands, about 0.1% wide. Fewer than 1.5 million cover all doubles.
_BAND = "rint(signum(value) * log1p(abs(value)) * 1024)"
# Below this many distinct values, sorting them all is faster than compacting them first.
_MIN_VALUES_TO_THIN = 300_000


def _with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], **extra_weights: str
) -> DataFrame:
    """Add running totals of non-null counts (``present``) and extra weights, ordered by value."""
    weights = {"present": "if(value IS NULL, 0, count)", **extra_weights}
    tie_breakers = [c for c in counts.columns if c not in (*by, "value", "count")]
    weighted = counts.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in weights.items())
    )
    return running_totals(weighted, by, ["value", *tie_breakers], list(weights))


def _value_at_rank_sql(rank: str) -> str:
    """Build a SQL aggregate for the value at a zero-based rank in a group's sorted values."""
    return f"max(CASE WHEN present_before <= {rank} THEN value END)"


def _quantile_sql(
    quantile: float, size: str, value_at: Callable[[str], str] = _value_at_rank_sql
) -> str:
    """Build a SQL aggregate that interpolates linearly at rank ``quantile * (size - 1)``."""
    rank = f"{quantile}D * ({size} - 1)"
    lower = value_at(f"floor({rank})")
    upper = value_at(f"ceil({rank})")
    return f"({lower} + max({rank} - floor({rank})) * ({upper} - {lower}))"


def summarize_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and quartiles per group.

    ``counts`` has the ``by`` columns, a nullable double ``value`` and its ``count``. Additional
    columns distinguish values that are equal as doubles, such as very large IDs.
    """
    sum_of_squares = (
        "sum(present * pow(value - try_divide(mass_total, present_total), 2))"
    )
    aggregates = {
        "value_count": "sum(present)",
        "null_count": "sum(count - present)",
        "distinct_count": "count(value)",
        "mean_value": "if(count(value) = 1, min(value), try_divide(sum(mass), sum(present)))",
        "std_value": f"""CASE WHEN sum(present) < 2 THEN NULL WHEN count(value) = 1 THEN 0
                              ELSE sqrt({sum_of_squares} / (sum(present) - 1)) END""",
        "min_value": "min(value)",
        "q1": _quantile_sql(0.25, "present_total"),
        "median_value": _quantile_sql(0.5, "present_total"),
        "q3": _quantile_sql(0.75, "present_total"),
        "max_value": "max(value)",
    }
    ranked = _with_cumulative_counts(counts, by, mass="coalesce(value * count, 0)")
    return ranked.groupBy(*by).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def imputed_quartiles(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's median, and its quartiles after imputing nulls with that median.

    The imputed values would form a contiguous block in the middle of the sorted column. Ranks below
    the block map directly to the original values and ranks above it are offset by the block size,
    so only one sort is needed.
    """
    median = _quantile_sql(0.5, "present_total")
    block_start = "(present_total + 1) DIV 2"

    def imputed_value_at(rank: str) -> str:
        original_rank = f"""CASE WHEN {rank} < {block_start} THEN {rank}
            WHEN {rank} >= {block_start} + missing_total THEN {rank} - missing_total END"""
        return f"coalesce({_value_at_rank_sql(original_rank)}, {median})"

    size = "present_total + missing_total"
    return (
        _with_cumulative_counts(counts, by, missing="if(value IS NULL, count, 0)")
        .groupBy(*by)
        .agg(
            expr(_quantile_sql(0.25, size, imputed_value_at)).alias("q1"),
            expr(median).alias("median_value"),
            expr(_quantile_sql(0.75, size, imputed_value_at)).alias("q3"),
        )
    )


def explode_part_counts(counts: DataFrame) -> DataFrame:
    """Explode the ``counts`` array into one (``part``, ``count``) row per non-zero entry."""
    exploded = counts.select("*", posexplode("counts").alias("part", "count"))
    return exploded.filter("count > 0").drop("counts")


def compact_quartile_counts(counts: DataFrame, part_count: int) -> DataFrame:
    """Return a compacted ``explode_part_counts`` result with the same ``imputed_quartiles``.

    ``counts`` has ``position``, ``value`` and the ``counts`` array. Values are binned into narrow
    bands, whose totals identify the bands containing a quartile rank. Those retain all their values.
    For other bands only the total count matters, so each is collapsed to its minimum value.
    """
    counts = cut_lineage(counts)
    if counts.count() < _MIN_VALUES_TO_THIN:
        return explode_part_counts(counts)
    banded = counts.withColumn("band", expr(_BAND))
    part_sums = array(
        *(F.sum(col("counts")[part]) for part in range(part_count))
    ).alias("counts")
    band_totals = banded.groupBy("position", "band").agg(
        F.min("value").alias("value"), part_sums
    )

    # The number of bands is bounded, so one window partition per part and column is safe.
    column_window = Window.partitionBy("part", "position")
    non_null_count = expr("if(value IS NULL, 0, count)")
    rank_columns = {
        "through": F.sum(non_null_count).over(column_window.orderBy("band")),
        "known": F.sum(non_null_count).over(column_window),
        "size": F.sum("count").over(column_window),
    }
    quartile_ranks = (
        "0.25D * (size - 1)",
        "0.5D * (known - 1)",
        "0.75D * (size - 1) - (size - known)",
    )
    contains_quartile = " OR ".join(
        f"({rank} > through - count - 1 AND {rank} < through)"
        for rank in quartile_ranks
    )
    bands = explode_part_counts(band_totals).withColumns(rank_columns)
    bands = cut_lineage(
        bands.withColumn("is_kept", expr(f"band IS NOT NULL AND ({contains_quartile})"))
    )

    join_keys = ["part", "position", "band"]
    columns = ["part", "position", "value", "count"]
    quartile_counts = explode_part_counts(banded).join(
        broadcast(bands.filter("is_kept").select(join_keys)), join_keys
    )
    return quartile_counts.select(columns).union(
        bands.filter("NOT is_kept").select(columns)
    )


def value_counts(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Return ``position``, ``value`` and ``count`` per column and distinct value, including null."""
    return unpivot_as_type(df, columns, data_type).groupBy("position", "value").count()


def aggregate_count_stats(
    counts: DataFrame, by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute non-null, null and distinct counts per group without sorting."""
    return counts.groupBy(*by).agg(
        expr("sum(if(value IS NULL, 0, count)) AS value_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        count("value").alias("distinct_count"),
        *extra_aggregates,
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of ``summarize_counts`` statistics for each of the numeric ``columns``."""
    summary = summarize_counts(value_counts(df, columns, "double"), ["position"])
    return resolve_column_names(summary, columns).fillna(0, COUNT_COLUMNS)
