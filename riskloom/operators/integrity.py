"""Data quality checks for key constraints, table grain, sentinel values and future dates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from riskloom.errors import DataCheckError
from riskloom.functions import sql_text
from riskloom.operators.frames import union_all
from riskloom.operators.profiling import ValueCounts
from riskloom.operators.running_totals import running_totals
from riskloom.sources.tables import Tables


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``table.column`` to the column of the same name in ``parent``."""

    table: str
    column: str
    parent: str


@dataclass(frozen=True)
class DeclaredKeys:
    """Primary and foreign key constraints. ``unions`` defines parents that span several tables."""

    primary: Mapping[str, str] = field(default_factory=dict)
    foreign: Sequence[ForeignKey] = ()
    unions: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def parent_tables(self, parent: str) -> Sequence[str]:
        """Return the names of the tables that contain a parent's keys."""
        return self.unions.get(parent, (parent,))

    def among(self, tables: Tables) -> "DeclaredKeys":
        """Return the constraints that can be checked using only the given tables."""
        return DeclaredKeys(
            {table: key for table, key in self.primary.items() if table in tables},
            [
                fk
                for fk in self.foreign
                if {fk.table, *self.parent_tables(fk.parent)} <= tables.keys()
            ],
            self.unions,
        )


def primary_key_check(
    tables: Tables, keys: Mapping[str, str], counts: ValueCounts | None = None
) -> DataFrame:
    """Count the primary key values that occur in more than one row of each table.

    Pass precomputed ``counts`` to avoid rescanning the tables.
    """

    def get_key_counts(name: str, key: str) -> DataFrame:
        if counts:
            return counts.of_column(name, key)
        return _select_key_values(tables[name], key).groupBy("value").count()

    duplicate_key_count = count_if(col("count") > 1)
    return union_all(
        get_key_counts(name, key).select(
            lit(name).alias("table_name"),
            lit(key).alias("key_column"),
            duplicate_key_count.alias("duplicate_key_count"),
            (duplicate_key_count == 0).alias("is_unique"),
        )
        for name, key in keys.items()
    )


def _select_key_values(table: DataFrame, column: str) -> DataFrame:
    return table.selectExpr(f"{sql_text.name(column)} AS value")


def foreign_key_orphans(
    tables: Tables, keys: DeclaredKeys, counts: ValueCounts | None = None
) -> DataFrame:
    """Count distinct orphaned child keys per foreign key. All null keys count as one orphan.

    Foreign keys to the same parent share one shuffle and need no join: keys are grouped once, with
    a flag for each table they appear in. Pass precomputed ``counts`` to avoid rescanning the tables.
    """
    get_key_values = (
        counts.of_column
        if counts
        else lambda name, column: _select_key_values(tables[name], column)
    )
    children_by_parent: dict[tuple[str, str], list[str]] = {}
    for fk in keys.foreign:
        children_by_parent.setdefault((fk.parent, fk.column), []).append(fk.table)

    def count_orphans(parent: str, column: str, children: list[str]) -> DataFrame:
        sources = [(-1, name) for name in keys.parent_tables(parent)] + list(
            enumerate(children)
        )
        tagged_keys = union_all(
            get_key_values(name, column).selectExpr(
                "value AS key", f"{source_id} AS source"
            )
            for source_id, name in sources
        )
        key_flags = tagged_keys.groupBy("key").agg(
            expr("bool_or(source = -1 AND key IS NOT NULL) AS has_parent"),
            *(
                expr(f"bool_or(source = {i}) AS in_child_{i}")
                for i in range(len(children))
            ),
        )
        child_stats = (
            struct(
                lit(child).alias("table_name"),
                lit(column).alias("column_name"),
                lit(parent).alias("parent_table"),
                expr(f"count_if(in_child_{i} AND key IS NOT NULL) AS child_key_count"),
                expr(f"count_if(in_child_{i} AND NOT has_parent) AS orphan_key_count"),
            )
            for i, child in enumerate(children)
        )
        return key_flags.agg(array(*child_stats).alias("links")).select(inline("links"))

    counts = union_all(
        count_orphans(*parent_key, children)
        for parent_key, children in children_by_parent.items()
    )
    return counts.withColumn(
        "orphan_rate", try_divide("orphan_key_count", "child_key_count")
    )


def grain_check(result: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return one row with ``result``'s row count difference from ``source`` and duplicate key count.

    Only the key column is read. Spark eliminates joins that provably cannot add rows, so checking a
    feature table does not compute its features.
    """
    key_counts = (
        result.groupBy(key).count().selectExpr("count AS built", "0L AS expected")
    )
    expected = source.selectExpr("0L AS built", "count(*) AS expected")
    return key_counts.unionByName(expected).selectExpr(
        "abs(sum(built) - sum(expected)) AS row_count_difference",
        "count_if(built > 1) AS repeated_keys",
    )


def require_grain(
    result: DataFrame, source: DataFrame, key: str, description: str
) -> DataFrame:
    """Return ``result``, or raise if it has duplicate keys or a different row count from ``source``."""
    [(row_count_difference, duplicate_key_count)] = grain_check(
        result, source, key
    ).collect()
    if row_count_difference or duplicate_key_count:
        raise DataCheckError(
            f"{description}: {duplicate_key_count} value(s) of {key} repeat and the row count is off by {row_count_difference}"
        )
    return result


def future_values(
    tables: Tables, time_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report each time offset column's range and its number of future (positive) values."""

    def build_audit_sql(name: str, column: str) -> str:
        value = sql_text.as_double(column)
        return f"""struct({sql_text.text_literal(name)} AS table_name,
            {sql_text.text_literal(column)} AS column_name,
            min({value}) AS min_value, max({value}) AS max_value,
            count_if({value} > 0) AS positive_rows)"""

    audits = union_all(
        tables[name].selectExpr(
            f"inline(array({', '.join(build_audit_sql(name, c) for c in columns)}))"
        )
        for name, columns in time_columns.items()
    )
    return audits.withColumn("passed", col("positive_rows") == 0)


def sentinel_breakdown(
    df: DataFrame, column: str, sentinel: int, group: str
) -> DataFrame:
    """Rank the groups that contain a sentinel value by its count, and add the overall totals."""
    counts = df.groupBy(group).agg(
        count("*").alias("all_rows"),
        count_if(col(column) == sentinel).alias("sentinel_rows"),
    )
    ranked = running_totals(
        counts.selectExpr(
            "*",
            "-sentinel_rows AS most_first",
            f"{group} IS NULL AS null_last",
            "1 AS place",
        ),
        by=[],
        order=["most_first", "null_last", group],
        weights=["place", "sentinel_rows", "all_rows"],
    )
    return ranked.filter("sentinel_rows > 0").selectExpr(
        "int(place_before + 1) AS group_rank",
        group,
        "sentinel_rows",
        "sentinel_rows_total AS total_sentinel_rows",
        "100D * sentinel_rows_total / all_rows_total AS total_sentinel_pct",
    )
