"""Exact Wasserstein distances from a large baseline that is sorted once and reused for lookups.

The area between two CDFs equals the area between their quantile functions. Each current value
spans the cumulative probabilities from ``low`` to ``high`` in its population. The baseline's
quantiles lie below that value up to a crossing point and above it afterwards. The value's
contribution to the area therefore follows from the integral of the baseline's quantile function
at three probabilities: ``low``, ``high`` and the crossing point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, sqrt, struct, when

from riskloom.functions.arrays import count_at_or_below
from riskloom.operators.frames import union_all
from riskloom.operators.joins import join_group_stats
from riskloom.operators.running_totals import running_totals

POINTS_PER_PAGE = 128


def build_cdf_pages(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build each group's CDF as pages of points, from a ``count`` per distinct ``value``."""
    weighted = counts.selectExpr("*", "value * count AS mass", "1 AS point")
    point_sql = """struct(value, count_before / count_total AS low,
        (count_before + count) / count_total AS high, mass_before / count_total AS area)"""
    variance_sql = "sum(count / count_total * pow(value - mass_total / count_total, 2))"
    return (
        running_totals(weighted, group_cols, ["value"], ["count", "mass", "point"])
        .groupBy(*group_cols, expr(f"point_before DIV {POINTS_PER_PAGE} AS page"))
        .agg(
            expr(f"sort_array(collect_list({point_sql})) AS points"),
            expr(f"{variance_sql} AS spread"),
        )
        .selectExpr(
            "*", "points[0].value AS first_value", "points[0].low AS first_share"
        )
    )


def distances_from_cdf(
    pages: DataFrame, counts: DataFrame, group_cols: Sequence[str], population_col: str
) -> DataFrame:
    """Compute the Wasserstein distance from the baseline for each group and population.

    ``counts`` has a ``count`` per distinct ``value``. Returns ``current_count``, ``current_mean``,
    ``distance`` and ``deviation`` (the baseline's standard deviation). The last two are null for a
    group with no pages from ``build_cdf_pages``.
    """
    keys = [*group_cols, population_col]
    low = "count_before / count_total"
    high = "(count_before + count) / count_total"
    probes = running_totals(counts, keys, ["value"], ["count"]).selectExpr(
        *keys,
        "value",
        "count",
        f"stack(3, 'own', value, 'low', {low}, 'high', {high}) AS (role, at)",
    )
    cdf_steps = (
        _lookup_cdf(
            pages, probes.withColumn("is_share", col("role") != "own"), group_cols
        )
        .groupBy(*keys, "value", "count")
        .pivot("role", ["own", "low", "high"])
        .agg(F.max("share").alias("share"), F.max("area").alias("area"))
    )
    crossing_share, crossing_area = (
        f"""CASE WHEN own_share <= low_share THEN low_{metric}
            WHEN own_share >= high_share THEN high_{metric} ELSE own_{metric} END"""
        for metric in ("share", "area")
    )
    area_below = (
        f"value * ({crossing_share} - low_share) - ({crossing_area} - low_area)"
    )
    area_above = (
        f"high_area - {crossing_area} - value * (high_share - {crossing_share})"
    )
    distance = F.sum(expr(f"({area_below}) + ({area_above})"))
    distances = cdf_steps.groupBy(*keys).agg(
        F.sum("count").alias("current_count"),
        expr("sum(value * count) / sum(count) AS current_mean"),
        when(distance < 0, 0.0).otherwise(distance).alias("distance"),
    )
    baseline_stddevs = pages.groupBy(*group_cols).agg(
        sqrt(F.sum("spread")).alias("deviation")
    )
    return join_group_stats(distances, baseline_stddevs, group_cols)


def _lookup_cdf(
    pages: DataFrame, probes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the CDF's ``share`` and ``area`` at each probe, a value or a cumulative probability.

    Probes are assigned to pages by sorting them together with only the first point of each page.
    """
    page_starts_sql = (
        "stack(2, false, first_value, true, first_share) AS (is_share, at)"
    )
    starts_and_probes = union_all(
        [
            pages.selectExpr(*group_cols, page_starts_sql, "1 AS mark"),
            probes.selectExpr("*", "0 AS mark"),
        ]
    )
    ranked_probes = running_totals(
        starts_and_probes, [*group_cols, "is_share"], ["at", "role"], ["mark"]
    ).filter("mark = 0")
    page_key = struct(*group_cols, expr("greatest(mark_before - 1, 0) AS page")).alias(
        "page"
    )
    joined = ranked_probes.select(*probes.columns, page_key).join(
        pages.select(struct(*group_cols, "page").alias("page"), "points").hint(
            "shuffle_hash"
        ),
        "page",
        "left",
    )
    insertion_index = count_at_or_below(col("axis"), col("at"), POINTS_PER_PAGE)
    share_sql = "if(is_share, at, coalesce(point.high, 0))"
    area_sql = f"coalesce(point.area + point.value * ({share_sql} - point.low), nvl2(points, 0, NULL))"
    return (
        # explode evaluates the search array once; a projection would do so at every search step.
        joined.selectExpr(
            "*", "explode(array(if(is_share, points.low, points.value))) AS axis"
        )
        .withColumn("point", get("points", insertion_index - 1))
        .selectExpr(*probes.columns, f"{share_sql} AS share", f"{area_sql} AS area")
    )
