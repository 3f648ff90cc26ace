"""Column profiling for any set of tables. Each operator handles all tables in one query plan."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    row_number,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NumericType

from riskloom.concurrency import map_concurrently
from riskloom.functions import sql_text
from riskloom.operators.cells import unpivot_as_type
from riskloom.operators.distributions import (
    COUNT_COLUMNS,
    summarize_counts,
    aggregate_count_stats,
)
from riskloom.operators.frames import union_all
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.tables import Tables, create_local_dataframe

TOP_VALUE_COUNT = 10
# Above this cardinality, a column's most frequent values are not informative.
MAX_CARDINALITY_FOR_TOP_VALUES = 100

# Cap the columns per scan to stay within Spark's limits for code generation and in-memory
# sketches. With columnar files, column pruning avoids reading any data twice.
_COLUMNS_PER_SCAN = 48
# The equivalent limit for scans with up to four aggregates per column.
_COLUMNS_PER_AGGREGATE = 24
# 2^14 HyperLogLog registers give a standard error of 0.8% in distinct counts.
_SKETCH_BITS = 14
# The approximate median has a relative rank error of at most 1 / _MEDIAN_ACCURACY.
_MEDIAN_ACCURACY = 1000

_WHOLE, _FRACTIONAL, _TEXT = _KINDS = ("bigint", "double", "string")


class _TableColumn(NamedTuple):
    column_id: int
    table_name: str
    column_name: str
    ordinal: int
    data_type: str
    kind: str


def _columns(tables: Tables) -> Iterator[_TableColumn]:
    fields = (
        (name, ordinal, field)
        for name, table in tables.items()
        for ordinal, field in enumerate(table.schema, start=1)
    )
    for column_id, (name, ordinal, field) in enumerate(fields):
        data_type = field.dataType
        kind = _TEXT
        if isinstance(data_type, NumericType):
            kind = _WHOLE if isinstance(data_type, IntegralType) else _FRACTIONAL
        yield _TableColumn(
            column_id, name, field.name, ordinal, data_type.simpleString(), kind
        )


def _unpivot_tables(tables: Tables, kind: str) -> DataFrame:
    """Unpivot all columns of the given ``kind`` into (``column_id``, ``value``) rows."""
    spark = next(iter(tables.values())).sparkSession
    scans = []
    matching_columns = (column for column in _columns(tables) if column.kind == kind)
    for name, group in groupby(matching_columns, key=lambda column: column.table_name):
        columns = list(group)
        for start in range(0, len(columns), _COLUMNS_PER_SCAN):
            batch = columns[start : start + _COLUMNS_PER_SCAN]
            ids = sql_text.array((str(column.column_id) for column in batch), "int")
            unpivoted = unpivot_as_type(
                tables[name], [column.column_name for column in batch], kind
            )
            scans.append(unpivoted.selectExpr(f"{ids}[position] AS column_id", "value"))
    return union_all(
        scans or [create_local_dataframe(spark, [], f"column_id int, value {kind}")]
    )


def _value_counts(tables: Tables, kind: str) -> DataFrame:
    return _unpivot_tables(tables, kind).groupBy("column_id", "value").count()


class ValueCounts:
    """Value counts for every column, materialized once and reused across reports."""

    def __init__(self, tables: Tables):
        spark = next(iter(tables.values())).sparkSession
        counts = map_concurrently(
            spark, lambda kind: cut_lineage(_value_counts(tables, kind)), _KINDS
        )
        self._by_kind = dict(zip(_KINDS, counts))
        self._columns = {
            (c.table_name, c.column_name.lower()): c for c in _columns(tables)
        }

    def of_kind(self, kind: str) -> DataFrame:
        """Return ``column_id``, ``value`` and ``count`` for all columns of the given ``kind``."""
        return self._by_kind[kind]

    def of_column(self, table_name: str, column_name: str) -> DataFrame:
        """Return ``value`` and ``count`` for one column."""
        column = self._columns[table_name, column_name.lower()]
        column_counts = self._by_kind[column.kind].filter(
            col("column_id") == column.column_id
        )
        return column_counts.drop("column_id")


def list_columns(tables: Tables) -> DataFrame:
    """List each column's table, name, one-based ordinal and type, using only the schemas."""
    return create_local_dataframe(
        next(iter(tables.values())).sparkSession,
        [(*column[:-1], column.kind != _TEXT) for column in _columns(tables)],
        "column_id int, table_name string, column_name string, ordinal int, data_type string, "
        "is_numeric boolean",
    )


def _with_column_metadata(tables: Tables, summaries: Iterable[DataFrame]) -> DataFrame:
    """Join per-column summaries to the column metadata and add ``row_count`` and ``null_pct``."""
    summary = union_all(summaries)
    count_columns = [
        name for name in (*COUNT_COLUMNS, "approx_distinct") if name in summary.columns
    ]
    row_count = col("value_count") + col("null_count")
    null_pct = F.round(try_divide(100.0 * col("null_count"), row_count), 4)
    return (
        list_columns(tables)
        .join(broadcast(summary), "column_id", "left")
        .fillna(0, count_columns)
        .withColumns({"row_count": row_count, "null_pct": null_pct})
        .drop("column_id")
    )


def _completeness_aggregates() -> list[Column]:
    return [
        count("value").alias("value_count"),
        expr("count_if(value IS NULL) AS null_count"),
    ]


def column_profile(tables: Tables, counts: ValueCounts | None = None) -> DataFrame:
    """Compute exact counts for all columns, plus exact moments and quartiles for numeric ones."""
    get_counts = counts.of_kind if counts else partial(_value_counts, tables)
    # Keep the original integer alongside the double so IDs above 2^53 stay distinct.
    integer_counts = get_counts(_WHOLE).selectExpr(
        "column_id", "double(value) AS value", "value AS exact_value", "count"
    )
    numeric_counts = union_all([integer_counts, get_counts(_FRACTIONAL)])
    text_counts = get_counts(_TEXT)
    return _with_column_metadata(
        tables,
        [
            summarize_counts(numeric_counts, ["column_id"]),
            aggregate_count_stats(text_counts, ["column_id"]),
        ],
    )


def text_cardinality(tables: Tables) -> DataFrame:
    """Compute exact counts for text columns only. Numeric columns are not read."""
    summary = aggregate_count_stats(_value_counts(tables, _TEXT), ["column_id"])
    return _with_column_metadata(tables, [summary]).filter(~col("is_numeric"))


def column_completeness(tables: Tables) -> DataFrame:
    """Compute null counts, total ``text_length`` in code points and ``is_constant`` per column.

    A column is constant when its min equals its max, so values are neither unpivoted nor shuffled.
    """

    def build_aggregates(column: _TableColumn) -> dict[str, str]:
        value = f"{column.kind}({sql_text.name(column.column_name)})"
        if column.kind == _FRACTIONAL:
            value = sql_text.as_double(column.column_name)
        return {
            "column_id": str(column.column_id),
            "value_count": f"count({value})",
            "null_count": f"count(*) - count({value})",
            "is_constant": f"min({value}) <=> max({value})",
            "text_length": (
                f"sum(length({value}))" if column.kind == _TEXT else "bigint(NULL)"
            ),
        }

    def summarize_batch(columns: tuple[_TableColumn, ...]) -> DataFrame:
        # Use one array per metric so Spark can prune the metrics that the caller does not select.
        aggregates = list(map(build_aggregates, columns))
        arrays = (
            f"array({', '.join(exprs[name] for exprs in aggregates)}) AS {name}"
            for name in aggregates[0]
        )
        return (
            tables[columns[0].table_name]
            .selectExpr(*arrays)
            .selectExpr("*", f"explode(sequence(0, {len(columns) - 1})) AS position")
            .selectExpr(*(f"{name}[position] AS {name}" for name in aggregates[0]))
        )

    summaries = (
        summarize_batch(batch)
        for _, columns in groupby(
            _columns(tables), key=lambda column: column.table_name
        )
        for batch in batched(columns, _COLUMNS_PER_AGGREGATE)
    )
    return (
        _with_column_metadata(tables, summaries)
        .fillna(True, ["is_constant"])
        .withColumn(
            "text_length", expr("if(is_numeric, NULL, coalesce(text_length, 0))")
        )
    )


def sketched_column_profile(tables: Tables) -> DataFrame:
    """Profile columns in a single pass that shuffles only fixed-size sketches.

    ``approx_distinct`` and ``approx_median`` are estimates; the other metrics are exact.
    """

    def summarize_kind(kind: str) -> DataFrame:
        hll_sketch = hll_sketch_agg(
            when(col("value").isNotNull(), xxhash64("value")), _SKETCH_BITS
        )
        aggregates = [
            *_completeness_aggregates(),
            hll_sketch_estimate(hll_sketch).alias("approx_distinct"),
        ]
        if kind != _TEXT:
            value = col("value").cast("double")
            aggregates += [
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                avg(value).alias("mean_value"),
                percentile_approx(value, 0.5, _MEDIAN_ACCURACY).alias("approx_median"),
            ]
        return _unpivot_tables(tables, kind).groupBy("column_id").agg(*aggregates)

    return _with_column_metadata(tables, map(summarize_kind, _KINDS))


def top_values(tables: Tables, counts: ValueCounts | None = None) -> DataFrame:
    """Return the most frequent values, including null, of each low-cardinality text column.

    Keeping the first ``limit + 2`` ranks reveals whether a column exceeds the cardinality limit,
    even if one of them is null. Spark applies that rank filter before the shuffle, so a column of
    unique strings is never collected in a single task.
    """
    column_window = Window.partitionBy("column_id")
    rank = row_number().over(
        column_window.orderBy(desc("count"), asc_nulls_last("value"))
    )
    return (
        (counts.of_kind(_TEXT) if counts else _value_counts(tables, _TEXT))
        .withColumn("value_rank", rank)
        .filter(col("value_rank") <= MAX_CARDINALITY_FOR_TOP_VALUES + 2)
        .withColumn("distinct_count", count("value").over(column_window))
        .filter(is_low_cardinality() & (col("value_rank") <= TOP_VALUE_COUNT))
        .join(broadcast(list_columns(tables)), "column_id")
        .selectExpr(
            "table_name",
            "column_name",
            "value_rank",
            "value AS category",
            "count AS row_count",
        )
    )


def is_low_cardinality() -> Column:
    """Return whether a text column's ``distinct_count`` qualifies it for ``top_values``."""
    return col("distinct_count").between(1, MAX_CARDINALITY_FOR_TOP_VALUES)
