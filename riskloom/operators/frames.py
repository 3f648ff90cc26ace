"""Union and window helpers for DataFrames and reports."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import lit, row_number


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpartitioned_window() -> WindowSpec:
    """Return a window over all rows, which runs in a single task.

    Use it only when the schema or configuration bounds the row count, e.g. one row per column, fold
    or trial. Use ``running_totals`` when the row count grows with the data.
    """
    return Window.partitionBy(lit(0))


def global_row_number(*order_by: Column | str) -> Column:
    """Assign one-based row numbers in the given order. Use only when the row count is bounded."""
    return row_number().over(unpartitioned_window().orderBy(*order_by))
