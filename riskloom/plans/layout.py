"""SQL expressions that pack the feature store's columns into three arrays."""

from pyspark.sql import DataFrame

from riskloom.features.history import HISTORY_FEATURES
from riskloom.functions import sql_text
from riskloom.functions.columns import split_columns_by_type


def feature_array_exprs(
    df: DataFrame, raw_columns: list[str], condition: str = "true"
) -> list[str]:
    """Build SQL expressions for ``raw_numbers``, ``raw_texts`` and ``history_numbers``.

    Each array is null unless ``condition`` is true.
    """
    numeric_columns, string_columns = split_columns_by_type(df, raw_columns)
    array_exprs = {
        "raw_numbers": sql_text.array(
            (f"double({sql_text.name(c)})" for c in numeric_columns), "double"
        ),
        "raw_texts": sql_text.array(map(sql_text.text, string_columns), "string"),
        "history_numbers": sql_text.array(
            (f"double({c})" for c in HISTORY_FEATURES), "double"
        ),
    }
    return [
        f"if({condition}, {expr}, NULL) AS {name}" for name, expr in array_exprs.items()
    ]
