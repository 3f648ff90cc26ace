"""The profiling queries in DuckDB SQL."""

from collections.abc import Iterable, Sequence

from riskloom.loan_schema import APPLICATION_TABLES, LOAN_KEYS, LOAN_TABLES


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(statements)


_COLUMNS = """(
    SELECT table_name, column_name, ordinal_position::INT AS ordinal,
        replace(lower(data_type), 'varchar', 'string') AS data_type
    FROM information_schema.columns)"""


def unpivot_tables(tables: Sequence[str]) -> str:
    """Build a subquery that unpivots ``tables`` to one row per cell, with its column metadata.

    Each value is returned as ``text`` and, for numeric columns, also as ``number``.
    An empty table yields one row per column, with a null ``is_cell``.
    """
    unpivoted = _union_all(
        f"""SELECT '{table}' AS table_name, true AS is_cell, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""
        for table in tables
    )
    return f"""(
        SELECT table_name, column_name, ordinal, data_type, is_cell,
            if(data_type = 'string', NULL, nullif(try_cast(cell AS DOUBLE), 'nan')) AS number,
            if(data_type = 'double', if(number = 0, '0', number::VARCHAR), cell) AS text
        FROM {_COLUMNS} LEFT JOIN ({unpivoted}) USING (table_name, column_name)
        WHERE table_name IN {list(tables)})"""


PROFILE_TABLES = f"""
SELECT table_name, column_name, ordinal, data_type, count(is_cell) AS row_count,
    row_count - count(text) AS null_count,
    ((2000000 * null_count + row_count) // nullif(2 * row_count, 0)) / 10000 AS null_pct,
    count(DISTINCT text) AS distinct_count, min(number) AS min_value, max(number) AS max_value,
    avg(number) AS mean_value, median(number) AS median_value
FROM {unpivot_tables(LOAN_TABLES)} GROUP BY table_name, column_name, ordinal, data_type"""

TOP_VALUES = f"""
SELECT table_name, column_name,
    row_number() OVER (same_column ORDER BY row_count DESC, category NULLS LAST)::INT AS value_rank,
    category, row_count
FROM (
    SELECT table_name, column_name, text AS category, count(*) AS row_count
    FROM {unpivot_tables(LOAN_TABLES)} WHERE data_type = 'string' GROUP BY ALL)
WINDOW same_column AS (PARTITION BY table_name, column_name)
QUALIFY value_rank <= 10 AND count(category) OVER same_column BETWEEN 1 AND 100"""

DUPLICATE_ROWS = _union_all(
    f"""SELECT *, row_count - distinct_row_count AS duplicate_row_count FROM (
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
            count(*) AS distinct_row_count
        FROM (
            SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan',
                NULL, COLUMNS(*))
            FROM {table}))""" for table in LOAN_TABLES
)

PRIMARY_KEY_CHECK = _union_all(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS duplicate_key_count,
        count(*) = 0 AS is_unique
    FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"""
    for table, key in LOAN_KEYS.primary.items()
)

FOREIGN_KEY_ORPHANS = _union_all(
    f"""SELECT '{fk.table}' AS table_name, '{fk.column}' AS column_name,
        '{fk.parent}' AS parent_table, count(child.key) AS child_key_count,
        count(*) - count(parent.key) AS orphan_key_count,
        orphan_key_count / nullif(child_key_count, 0) AS orphan_rate
    FROM (SELECT DISTINCT {fk.column} AS key FROM {fk.table}) child
    LEFT JOIN (SELECT DISTINCT * FROM ({parent_keys_sql})) parent ON child.key = parent.key"""
    for fk in LOAN_KEYS.foreign
    for parent_tables in [LOAN_KEYS.parent_tables(fk.parent)]
    for parent_keys_sql in [
        _union_all(f"SELECT {fk.column} AS key FROM {table}" for table in parent_tables)
    ]
)

QUALITY_SCORECARD = f"""
SELECT table_name, row_count, duplicate_row_count, key_column, duplicate_key_count,
    applicant_orphans, parent_orphans, worst_column, worst_null_pct, constant_column_count
FROM ({DUPLICATE_ROWS})
LEFT JOIN ({PRIMARY_KEY_CHECK}) USING (table_name)
LEFT JOIN (
    SELECT table_name, max(orphan_key_count) FILTER (parent_table = 'spine') AS applicant_orphans,
        max(orphan_key_count) FILTER (parent_table <> 'spine') AS parent_orphans
    FROM ({FOREIGN_KEY_ORPHANS}) GROUP BY ALL) USING (table_name)
JOIN (
    SELECT table_name,
        first(column_name ORDER BY null_pct DESC, ordinal) FILTER (null_pct > 0) AS worst_column,
        nullif(max(null_pct), 0) AS worst_null_pct,
        count(*) FILTER (distinct_count <= 1) AS constant_column_count
    FROM ({PROFILE_TABLES}) GROUP BY ALL) USING (table_name)"""

CONSTANT_COLUMNS = f"""
SELECT table_name, column_name, distinct_count, null_count
FROM ({PROFILE_TABLES}) WHERE distinct_count <= 1"""

TOP_MISSING_COLUMNS = f"""
SELECT table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY null_pct DESC, column_name)::INT
        AS missing_rank,
    column_name, null_pct
FROM ({PROFILE_TABLES}) WHERE null_pct > 0 QUALIFY missing_rank <= 3"""

CATEGORICAL_CARDINALITY = f"""
SELECT row_number() OVER (ORDER BY distinct_count DESC, table_name, column_name)::INT
        AS cardinality_rank,
    table_name, column_name, distinct_count, distinct_count BETWEEN 1 AND 100 AS has_top_values
FROM ({PROFILE_TABLES}) WHERE data_type = 'string' QUALIFY cardinality_rank <= 15"""

TABLE_INVENTORY = f"""
SELECT table_name, row_number() OVER (ORDER BY row_count DESC, table_name)::INT AS size_rank,
    row_count, column_count, column_count - categorical_count AS numeric_count, categorical_count,
    key_column, is_unique, duplicate_row_count
FROM ({DUPLICATE_ROWS})
LEFT JOIN ({PRIMARY_KEY_CHECK}) USING (table_name)
JOIN (
    SELECT table_name, count(*) AS column_count,
        count(*) FILTER (data_type = 'string') AS categorical_count
    FROM {_COLUMNS} GROUP BY ALL) USING (table_name)"""

SCHEMA_DIFF = f"""
WITH train AS (FROM {_COLUMNS} WHERE table_name = 'application_train'),
    test AS (FROM {_COLUMNS} WHERE table_name = 'application_test')
SELECT column_name,
    CASE WHEN train.ordinal IS NULL THEN 'test_only' WHEN test.ordinal IS NULL THEN 'train_only'
        ELSE 'both' END AS presence,
    train.ordinal AS train_ordinal, test.ordinal AS test_ordinal,
    train.data_type AS train_type, test.data_type AS test_type,
    (SELECT list(a.column_name ORDER BY a.ordinal) FROM train a WHERE a.column_name <> 'target')
    = (SELECT list(b.column_name ORDER BY b.ordinal) FROM test b WHERE b.column_name <> 'target')
        AS features_align
FROM train FULL JOIN test USING (column_name)"""

_SIDE_FIGURES = {
    "count": "count(text)",
    "nulls": "count(if(text IS NULL, is_cell, NULL))",
    "distinct": "count(DISTINCT text)",
    "mean": "avg(number)",
    # Subtract the minimum first: DuckDB's single-pass stddev loses precision on large IDs.
    "std": "stddev_samp(number - lowest)",
    "min": "min(number)",
    "q1": "quantile_cont(number, 0.25)",
    "median": "median(number)",
    "q3": "quantile_cont(number, 0.75)",
    "max": "max(number)",
}
_BOTH_SIDES = ", ".join(
    f"{agg_expr} FILTER (table_name = 'application_{split}') AS {split}_{name}"
    for split in ("train", "test")
    for name, agg_expr in _SIDE_FIGURES.items()
)
COMPARE_TRAIN_TEST = f"""
SELECT column_name, data_type, {_BOTH_SIDES}
FROM (
    SELECT *, min(number) OVER (PARTITION BY column_name) AS lowest
    FROM {unpivot_tables(APPLICATION_TABLES)} WHERE column_name <> 'target')
GROUP BY ALL"""

CATEGORY_SHARE_COMPARISON = f"""
SELECT *, train_rows / nullif(sum(train_rows) OVER same_column, 0) AS train_share,
    test_rows / nullif(sum(test_rows) OVER same_column, 0) AS test_share,
    train_rows = 0 AS is_unseen
FROM (
    SELECT column_name, text AS category,
        count(*) FILTER (table_name = 'application_train') AS train_rows,
        count(*) FILTER (table_name = 'application_test') AS test_rows
    FROM {unpivot_tables(APPLICATION_TABLES)} WHERE data_type = 'string' AND text IS NOT NULL GROUP BY ALL)
WINDOW same_column AS (PARTITION BY column_name)"""
