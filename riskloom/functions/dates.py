"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc


def week_start(timestamp_col: str) -> Column:
    """Truncate a timezone-naive timestamp to its week's Monday, regardless of session time zone."""
    return trunc(col(timestamp_col).cast("date"), "week")
