"""Group fairness metrics for model decisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    when,
)

from riskloom.operators import thresholds
from riskloom.operators.joins import join_group_stats
from riskloom.sources.scratch import cut_lineage

_GROUP_COLUMNS = ["attribute", "group_value"]


def fairness_table(
    predictions: DataFrame,
    attributes: Mapping[str, Column],
    label: str,
    score: str,
    threshold: float,
) -> DataFrame:
    """Compute metrics per attribute and value, benchmarked against the attribute's largest group.

    ``impact_ratio`` is the group's unflagged rate divided by the benchmark's (disparate impact).
    ``odds_gap`` is the larger absolute difference from the benchmark in recall or false positive
    rate (equalized odds). Compare ``mean_probability`` with ``positive_rate`` to assess calibration.
    ``group_threshold`` is the highest threshold that meets the recall floor within the group.
    Metrics with a zero denominator are null. There is no minimum group size.
    """
    attribute_values = array(*(value.cast("string") for value in attributes.values()))
    attribute_map = map_from_arrays(lit(list(attributes)), "values")
    exploded = (
        cut_lineage(predictions.select(label, score, attribute_values.alias("values")))
        .select(label, score, explode(attribute_map).alias(*_GROUP_COLUMNS))
        .filter("group_value IS NOT NULL")
    )
    flagged = (col(score) >= threshold).cast("int")
    is_positive = col(label) == 1
    group_metrics = cut_lineage(
        exploded.groupBy(*_GROUP_COLUMNS).agg(
            count("*").alias("applicant_count"),
            avg(is_positive.cast("int")).alias("positive_rate"),
            avg(score).alias("mean_probability"),
            avg(flagged).alias("flagged_rate"),
            avg(when(is_positive, flagged)).alias("recall"),
            avg(when(~is_positive, flagged)).alias("false_positive_rate"),
        )
    )
    rates_sql = "flagged_rate, recall, false_positive_rate"
    largest_group_sql = f"min(struct(-applicant_count, group_value, {rates_sql}))"
    benchmarks = group_metrics.groupBy("attribute").agg(
        expr(largest_group_sql).alias("benchmark")
    )
    group_thresholds = (
        thresholds.threshold_sweep(
            exploded, _GROUP_COLUMNS, label, score, thresholds.OPERATING_GRID
        )
        .filter(thresholds.meets_recall_floor())
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.max("threshold").alias("group_threshold"))
    )
    gaps = [
        expr(f"abs({rate} - benchmark.{rate})")
        for rate in ("recall", "false_positive_rate")
    ]
    with_benchmarks = group_metrics.join(broadcast(benchmarks), "attribute")
    return join_group_stats(with_benchmarks, group_thresholds, _GROUP_COLUMNS).select(
        *group_metrics.columns,
        expr("group_value = benchmark.group_value AS is_benchmark"),
        expr(
            "try_divide(1 - flagged_rate, 1 - benchmark.flagged_rate) AS impact_ratio"
        ),
        when((gaps[0] + gaps[1]).isNotNull(), greatest(*gaps)).alias("odds_gap"),
        "group_threshold",
    )
