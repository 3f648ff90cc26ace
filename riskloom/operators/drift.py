"""Distribution drift metrics relative to a baseline.

Continuous numeric columns are scored by Wasserstein distance (the area between the two CDFs),
normalized by the baseline standard deviation. All other columns are scored by the Jensen-Shannon
distance between their relative frequencies. Missing and infinite values are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lead,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskloom.functions.columns import split_columns_by_type
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.cells import (
    unpivot_mixed_types,
    resolve_column_names,
    unpivot_as_type,
)
from riskloom.operators.running_totals import running_totals
from riskloom.sources.tables import create_local_dataframe

DRIFT_THRESHOLD = 0.1
DATASET_DRIFT_SHARE = 0.5
# Numeric columns with at most this many distinct values are treated as categorical.
MAX_CATEGORY_VALUES = 5
# Floor on the standard deviation, so a constant baseline cannot produce an infinite score.
MIN_DEVIATION = 0.001

WASSERSTEIN = "wasserstein"
JENSEN_SHANNON = "jensen_shannon"
BASELINE, CURRENT = "baseline", "current"

# An approximate distinct count above this safely implies more than MAX_CATEGORY_VALUES values.
_HIGH_CARDINALITY_THRESHOLD = 64
# Quantization step used by ``approx_wasserstein_drift``.
_GRID_STEP = 0.005


def is_drifted(score_column: str) -> Column:
    """Return whether a drift score meets the threshold. A null score yields false."""
    return coalesce(col(score_column) >= DRIFT_THRESHOLD, lit(False))


def normalized_distance() -> Column:
    """Normalize ``distance`` by the baseline standard ``deviation``."""
    return expr(f"distance / greatest(deviation, {MIN_DEVIATION}D)")


def union_populations(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Union both DataFrames, adding the 0/1 weight columns ``baseline`` and ``current``."""
    return baseline.selectExpr("*", f"1 AS {BASELINE}", f"0 AS {CURRENT}").unionByName(
        current.selectExpr("*", f"0 AS {BASELINE}", f"1 AS {CURRENT}")
    )


def compare_distributions(
    observations: DataFrame, by: Sequence[str], populations: Sequence[str] = (CURRENT,)
) -> DataFrame:
    """Compute exact distances from the baseline, with one row per group and ``population``.

    An observation is a double ``value``, or a ``category`` if that column exists. Its weight
    columns, ``baseline`` and one per population, give its frequency in each. All populations share
    a single sort, and the baseline is not replicated per population.
    """
    sort_columns = [
        column for column in ("value", "category") if column in observations.columns
    ]
    weights = [BASELINE, *populations]
    counts = (
        observations.groupBy(*by, *sort_columns)
        .agg(*(expr(f"sum({weight}) AS {weight}") for weight in weights))
        .withColumn("mass", expr(f"coalesce(value * {BASELINE}, 0)"))
    )
    cdfs = running_totals(counts, by, sort_columns, [*weights, "mass"]).selectExpr(
        *by,
        *weights,
        "value",
        "coalesce(next_value - value, 0) AS gap",
        f"value - try_divide(mass_total, {BASELINE}_total) AS offset",
        *(
            f"try_divide({weight}, {weight}_total) AS {weight}_share"
            for weight in weights
        ),
        *(
            f"try_divide({weight}_before + {weight}, {weight}_total) AS {weight}_cdf"
            for weight in weights
        ),
    )
    comparisons = ", ".join(map(_comparison_sql, populations))
    return (
        cdfs.groupBy(*by)
        .agg(
            expr(f"sqrt(sum({BASELINE}_share * offset * offset)) AS deviation"),
            expr(f"array({comparisons}) AS comparisons"),
        )
        .select(*by, "deviation", inline("comparisons"))
        .withColumn(WASSERSTEIN, normalized_distance())
        .withColumn(JENSEN_SHANNON, expr("sqrt(if(divergence < 0, 0, divergence))"))
        .drop("deviation", "divergence")
    )


def _comparison_sql(population: str) -> str:
    p, q = f"{BASELINE}_share", f"{population}_share"
    kl_terms = " + ".join(
        f"if({s} = 0, 0, {s} * ln(2 * {s} / ({p} + {q})))" for s in (p, q)
    )
    return f"""struct('{population}' AS population,
        sum({BASELINE}) AS baseline_count, sum({population}) AS current_count,
        sum(value * {p}) AS baseline_mean, sum(value * {q}) AS current_mean,
        count_if({BASELINE} + {population} > 0) AS distinct_count,
        sum(abs({BASELINE}_cdf - {population}_cdf) * gap) AS distance,
        sum({kl_terms}) / 2 AS divergence)"""


def column_drift(
    df: DataFrame, columns: Sequence[str], populations: Sequence[str] = (CURRENT,)
) -> DataFrame:
    """Compute ``method``, ``drift_score`` and ``is_drifted`` for each column and population.

    ``df`` must have the weight columns described in ``compare_distributions``.
    """
    numeric_columns, text_columns = split_columns_by_type(df, columns)
    unpivoted = unpivot_mixed_types(
        df, numeric_columns, text_columns, keep=[BASELINE, *populations]
    ).filter(finite_or_null(col("value")).isNotNull() | col("category").isNotNull())
    column_populations = create_local_dataframe(
        df.sparkSession,
        [
            (i, name, population)
            for i, name in enumerate(numeric_columns + text_columns)
            for population in populations
        ],
        "position int, column_name string, population string",
    )
    distances = compare_distributions(unpivoted, ["position"], populations)
    is_continuous = expr(
        f"position < {len(numeric_columns)} AND distinct_count > {MAX_CATEGORY_VALUES}"
    )
    method = when(is_continuous, WASSERSTEIN).otherwise(JENSEN_SHANNON)
    score = when(is_continuous, col(WASSERSTEIN)).otherwise(col(JENSEN_SHANNON))
    return (
        column_populations.join(
            broadcast(distances), ["position", "population"], "left"
        )
        .fillna(0, ["baseline_count", "current_count"])
        .select(
            "population",
            "column_name",
            "baseline_count",
            "current_count",
            method.alias("method"),
            when(is_continuous, col("distance")).alias("distance"),
            score.alias("drift_score"),
        )
        .withColumn("is_drifted", is_drifted("drift_score"))
    )


def _unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = unpivot_as_type(df, columns, "double", keep=[BASELINE, CURRENT])
    return unpivoted.filter(finite_or_null(col("value")).isNotNull())


def _is_high_cardinality() -> Column:
    return (
        approx_count_distinct("value", rsd=0.1) > _HIGH_CARDINALITY_THRESHOLD
    ).alias("has_many")


def category_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Jensen-Shannon rows of ``column_drift`` without sorting continuous columns.

    A cheap approximate distinct count first filters out high-cardinality numeric columns.
    """
    numeric_columns, _ = split_columns_by_type(df, columns)
    cardinality_flags = (
        _unpivot_finite_values(df, numeric_columns)
        .groupBy("position")
        .agg(_is_high_cardinality())
        .collect()
    )
    continuous_columns = {
        numeric_columns[position]
        for position, is_high_cardinality in cardinality_flags
        if is_high_cardinality
    }
    candidates = [column for column in columns if column not in continuous_columns]
    return column_drift(df, candidates).filter(col("method") == JENSEN_SHANNON)


def approx_wasserstein_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the Wasserstein scores in two scans that shuffle only small histograms.

    Standardized values ``z`` are quantized to a grid that is uniform in ``asinh(z)``: fine near the
    mean and coarser in the tails. The quantization error is at most ``step / 2 * sqrt(1 + z^2)``,
    which keeps ``approx_score`` within 0.0071 plus 0.25% of the exact score.
    """
    unpivoted = _unpivot_finite_values(df, columns)
    baseline_value = when(col(BASELINE) == 1, col("value"))
    column_stats = unpivoted.groupBy("position").agg(
        coalesce(avg(baseline_value), lit(0.0)).alias("mean"),
        greatest(stddev_pop(baseline_value), lit(MIN_DEVIATION)).alias("deviation"),
        _is_high_cardinality(),
    )
    # Skip quantization for low-cardinality columns so their distinct counts stay exact.
    bin_sql = (
        f"if(has_many, rint(asinh((value - mean) / deviation) / {_GRID_STEP}D), value)"
    )
    histogram = (
        unpivoted.join(broadcast(column_stats), "position")
        .groupBy("position", "has_many", "deviation", expr(bin_sql).alias("cell"))
        .agg(F.sum(BASELINE).alias(BASELINE), F.sum(CURRENT).alias(CURRENT))
        .withColumn(
            "z", expr(f"if(has_many, sinh(cell * {_GRID_STEP}D), cell / deviation)")
        )
    )
    # Fewer than 300,000 bins cover all doubles, so one window partition per column is safe.
    column_window = Window.partitionBy("position")
    ordered_window = column_window.orderBy("cell")
    baseline_cdf, current_cdf = (
        try_divide(
            F.sum(weight).over(ordered_window), F.sum(weight).over(column_window)
        )
        for weight in (BASELINE, CURRENT)
    )
    gap = coalesce(lead("z").over(ordered_window) - col("z"), lit(0.0))
    scores = (
        histogram.withColumn("area", F.abs(baseline_cdf - current_cdf) * gap)
        .groupBy("position")
        .agg(
            F.sum(BASELINE).alias("baseline_count"),
            F.sum(CURRENT).alias("current_count"),
            F.sum("area").alias("approx_score"),
            expr(
                f"bool_or(has_many) OR count(*) > {MAX_CATEGORY_VALUES} AS is_continuous"
            ),
        )
    )
    return (
        resolve_column_names(scores, columns)
        .filter("is_continuous")
        .drop("is_continuous")
        .withColumn("is_drifted", is_drifted("approx_score"))
    )


def with_drift_rank(report: DataFrame) -> DataFrame:
    """Rank a ``column_drift`` report by descending score. Scores equal to six decimals tie."""
    rank_window = Window.partitionBy("population").orderBy(
        F.round("drift_score", 6).desc()
    )
    rank = when(col("drift_score").isNotNull(), F.rank().over(rank_window))
    return report.withColumn("drift_rank", rank)


def summarize_dataset_drift(
    ranked_report: DataFrame, prediction: str, top_n: int = 10
) -> DataFrame:
    """Aggregate a ranked report into one row that lists the ``top_n`` most drifted columns."""
    drifted = col("is_drifted")
    drifted_share = avg(drifted.cast("int"))
    ranked_names = collect_list(when(drifted, struct("drift_rank", "column_name")))
    return ranked_report.agg(
        count("*").alias("column_count"),
        count_if(drifted).alias("drifted_count"),
        drifted_share.alias("drifted_share"),
        (drifted_share >= DATASET_DRIFT_SHARE).alias("is_dataset_drifted"),
        bool_or(drifted & (col("column_name") == prediction)).alias(
            "is_prediction_drifted"
        ),
        F.slice(sort_array(ranked_names)["column_name"], 1, top_n).alias(
            "worst_columns"
        ),
    )
