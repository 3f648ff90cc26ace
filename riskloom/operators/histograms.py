"""Equal-width histograms over each group's value range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, map_from_entries, struct

from riskloom.functions import sql_text
from riskloom.functions.numeric import number
from riskloom.operators.joins import join_group_stats


def histogram(
    df: DataFrame, by: Sequence[str], column: str, bins: int = 30
) -> DataFrame:
    """Return each ``bin``, its edges, ``case_count`` and ``density`` per group, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A group with one
    distinct value gets a range of width 1 centered on it. Missing values are excluded.
    """
    values = df.select(*by, number(column).alias("value")).filter("value IS NOT NULL")
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = (
        values.groupBy(*by)
        .agg(
            expr(f"min(value) - {padding} AS low"),
            expr(f"max(value) + {padding} AS high"),
        )
        .withColumn("width", expr(f"(high - low) / {bins}"))
    )
    # Dividing by the width can round a value on a bin edge into the previous bin, so compare it
    # against the reported edges instead.
    bin_index_sql = " + ".join(
        ["0", *(f"int(value >= low + {i} * width)" for i in range(1, bins))]
    )
    group_columns = [*by, "low", "high", "width"]
    return (
        join_group_stats(values, ranges, by)
        .groupBy(*group_columns, expr(bin_index_sql).alias("bin"))
        .count()
        .groupBy(*group_columns)
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            *sql_text.names(by),
            "bin",
            "low + bin * width AS bin_low",
            f"if(bin = {bins - 1}, high, low + (bin + 1) * width) AS bin_high",
            "coalesce(counts[bin], 0) AS case_count",
            "try_divide(coalesce(counts[bin], 0), width * total) AS density",
        )
    )
