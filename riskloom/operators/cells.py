"""Unpivot wide tables to one row per cell so a single aggregation covers every column.

One aggregate per column would make the query plan grow with the table's width, and one exact
distinct count per column would duplicate each full row once per column. Unpivoted rows identify
their column by ``position`` in the given list, which is cheaper to hash and shuffle than its name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.functions import sql_text
from riskloom.functions.numeric import number
from riskloom.sources.tables import create_local_dataframe


def columns_to_array_sql(df: DataFrame, columns: Sequence[str], data_type: str) -> str:
    """Return SQL that combines the columns into an array of ``data_type``."""
    dtypes = dict(df.dtypes)
    exprs = (
        (
            sql_text.name(c)
            if dtypes.get(c) == data_type
            else f"{data_type}({sql_text.name(c)})"
        )
        for c in columns
    )
    return sql_text.array(exprs, data_type)


def unpivot_as_type(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``keep``, ``position`` and a bigint, double or string ``value`` (NaN as null)."""
    keep = sql_text.names(keep)
    arrays = df.selectExpr(
        *keep, f"{columns_to_array_sql(df, columns, data_type)} AS _values"
    )
    # With plain posexplode, Spark builds each array a second time just to check it is non-empty.
    explode_fn = "posexplode_outer" if columns else "posexplode"
    unpivoted = arrays.selectExpr(*keep, f"{explode_fn}(_values) AS (position, value)")
    return (
        unpivoted.withColumn("value", number("value"))
        if data_type == "double"
        else unpivoted
    )


def unpivot_mixed_types(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot both column types in one pass, to a double ``value`` or a string ``category``.

    Positions index the numeric columns first, followed by the categorical columns.
    """
    keep = sql_text.names(keep)
    arrays = df.selectExpr(
        *keep,
        f"{columns_to_array_sql(df, numeric_cols, 'double')} AS _numbers",
        f"{columns_to_array_sql(df, categorical_cols, 'string')} AS _texts",
    )
    positions = sql_text.array(
        map(str, range(len(numeric_cols) + len(categorical_cols))), "int"
    )
    return arrays.selectExpr("*", f"explode({positions}) AS position").selectExpr(
        *keep,
        "position",
        "nanvl(get(_numbers, position), NULL) AS value",
        f"get(_texts, position - {len(numeric_cols)}) AS category",
    )


def column_name_at(columns: Sequence[str], position_col: str = "position") -> Column:
    """Return an expression that maps a position to its column name."""
    return expr(
        f"{sql_text.array(map(sql_text.text_literal, columns), 'string')}[{position_col}]"
    )


def resolve_column_names(
    summary: DataFrame, columns: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Replace ``position`` with the column name in a summary that has one row per position.

    A column missing from the summary because it had no unpivoted rows gets a row of nulls.
    """
    names = create_local_dataframe(
        summary.sparkSession, enumerate(columns), f"position int, {output_col} string"
    )
    return names.join(broadcast(summary), "position", "left").drop("position")
