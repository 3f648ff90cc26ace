"""Distributed cumulative sums over sorted groups of any size.

Exact quantiles, ROC curves, distribution distances and stratified ranks all need a cumulative sum
in sort order. A regular window would sort each group in a single task. Instead, the rows are
range-partitioned at fixed bounds, and each range is processed in its own task, offset by the sum of
the preceding ranges. The rows are shuffled once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, get, lit, struct, to_json, when
from pyspark.sql.types import ArrayType

from riskloom.functions.sql_text import names
from riskloom.sources.scratch import cut_lineage

# With this many sampled keys per range, the largest range is within about 1.5 times the mean.
_SAMPLES_PER_RANGE = 50
_ROWS_PER_COALESCED_RANGE = 50_000


def running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total`` for each weight, and ``next_<order[0]>``.

    ``_before`` is the sum over the group's preceding rows, and ``_total`` over the whole group.
    ``next_`` is the following row's first sort column, null on a group's last row.

    Rows tied on ``by`` and ``order`` go to the same task, in nondeterministic order. Pre-aggregate
    equal values to avoid skew: this reduces a hot key to one row.
    """
    df = cut_lineage(df)
    sort_key = struct(*names([*by, *order]))
    bounds = _range_bounds(df, sort_key)
    ranged_df = _with_range_id(df, sort_key, bounds)
    # Prepend each range's offsets as an extra row to avoid a join and its sort.
    unioned_df = ranged_df.withColumn("_is_data", lit(True)).unionByName(
        _range_offsets(ranged_df, by, order[0], weights), allowMissingColumns=True
    )
    partition_by, order_by = (
        ", ".join(names(cols)) for cols in (["_range", *by], ["_is_data", *order])
    )
    window = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    over_preceding = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    next_value = f"coalesce(lead({order[0]}) OVER ({window}), first(_next_start) {over_preceding})"
    return (
        unioned_df.repartitionById(len(bounds) + 1, "_range")
        .selectExpr(
            *names(df.columns),
            "_is_data",
            *(
                f"sum({weight}) {over_preceding} AS {weight}_before"
                for weight in weights
            ),
            *(
                f"first({weight}_total) {over_preceding} AS {weight}_total"
                for weight in weights
            ),
            f"{next_value} AS next_{order[0]}",
        )
        .filter("_is_data")
        .drop("_is_data")
    )


def _range_count(spark: SparkSession, row_count: int) -> int:
    """Return the range count: one per shuffle partition, or fewer if AQE would coalesce them."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return min(shuffle_partitions, math.ceil(row_count / _ROWS_PER_COALESCED_RANGE))
    return min(shuffle_partitions, row_count)


def _range_bounds(df: DataFrame, sort_key: Column) -> list[str]:
    """Return JSON-encoded boundary keys that split the rows into ranges of roughly equal size.

    The sample size scales with the range count, not the row count. Sampling only affects load
    balancing: any bounds give the same totals.
    """
    row_count = df.count()
    range_count = _range_count(df.sparkSession, row_count)
    if range_count <= 1:
        return []
    fraction = min(1.0, _SAMPLES_PER_RANGE * range_count / row_count)
    sample_df = df.sample(fraction, seed=0).select(sort_key.alias("key")).repartition(1)
    keys = sample_df.sortWithinPartitions("key").select(to_json("key")).collect()
    return [keys[len(keys) * i // range_count][0] for i in range(1, range_count)]


def _with_range_id(df: DataFrame, sort_key: Column, bounds: list[str]) -> DataFrame:
    """Add ``_range``, the number of sorted bounds less than or equal to the sort key.

    Each binary search step is a separate projection so that the search stays within codegen.
    """
    key_type = df.select(sort_key).schema[0].dataType.toNullable()
    df = df.withColumns({"_key": sort_key.cast(key_type), "_range": lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = ",".join(bounds[(1 << bit) - 1 :: 2 << bit])
        pivot = get(from_json(lit(f"[{pivots}]"), ArrayType(key_type)), "_range")
        is_at_or_above = when(pivot <= col("_key"), 1).otherwise(0)
        df = df.withColumn("_range", 2 * col("_range") + is_at_or_above)
    return df.drop("_key")


def _range_offsets(
    ranged_df: DataFrame, by: Sequence[str], first_sort_col: str, weights: Sequence[str]
) -> DataFrame:
    """Return one offset row per group and range. Window size is bounded by the partition count."""
    range_sums_df = ranged_df.groupBy("_range", *by).agg(
        F.min(first_sort_col).alias("_start"),
        *(expr(f"sum({w}) AS _{w}") for w in weights),
    )
    partition_clause = f"PARTITION BY {', '.join(names(by)) or 'true'}"
    over_preceding = f"OVER ({partition_clause} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return range_sums_df.selectExpr(
        "_range",
        *names(by),
        "false AS _is_data",
        *(
            f"coalesce(sum(_{weight}) {over_preceding}, 0) AS {weight}"
            for weight in weights
        ),
        *(
            f"sum(_{weight}) OVER ({partition_clause}) AS {weight}_total"
            for weight in weights
        ),
        f"lead(_start) OVER ({partition_clause} ORDER BY _range) AS _next_start",
    )
