"""Schema inspection and validation helpers. None of them scans any data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskloom.errors import MissingInputError


def split_columns_by_type(
    df: DataFrame, columns: Iterable[str] | None = None
) -> tuple[list[str], list[str]]:
    """Split ``columns`` (default: all) into numeric and non-numeric lists, preserving order."""
    schema = df.schema
    numeric_cols, non_numeric_cols = [], []
    for column in schema.names if columns is None else columns:
        is_numeric = isinstance(schema[column].dataType, NumericType)
        (numeric_cols if is_numeric else non_numeric_cols).append(column)
    return numeric_cols, non_numeric_cols


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names not in ``excluded``. Matching is case-insensitive, as in Spark."""
    excluded_lower = {column.lower() for column in excluded}
    return [column for column in df.columns if column.lower() not in excluded_lower]


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise ``MissingInputError`` listing any ``required`` columns missing from ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    missing_cols = [
        column for column in required if column.lower() not in existing_cols
    ]
    if missing_cols:
        raise MissingInputError(
            f"{source} lacks the column(s) {', '.join(missing_cols)}"
        )
