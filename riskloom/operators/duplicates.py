"""Exact counts of full-row duplicates.

A row with a unique hash cannot be a duplicate, so only its hash is shuffled. The remaining rows
are compared on all columns, so hash collisions do not affect the counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from riskloom.concurrency import map_concurrently
from riskloom.functions import sql_text
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.tables import Tables, create_local_dataframe

# Above this many duplicate hashes, skip the broadcast and compare every row on all columns.
MAX_BROADCAST_HASHES = 1_000_000
# With fewer columns, shuffling the full row costs little more than shuffling its hash.
_MIN_HASHED_COLUMNS = 5


def _prefilter_unique_rows(df: DataFrame) -> tuple[int, DataFrame]:
    """Return the number of rows known to be unique and the remaining duplicate candidates."""
    # Maps and collated strings can be equal without having the same bytes.
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "collate" not in dtype
    ]
    if len(hashable_columns) < _MIN_HASHED_COLUMNS:
        return 0, df
    row_hash = xxhash64(*hashable_columns)
    # Group all unique hashes under a null key to count them in the same pass.
    hash_counts = cut_lineage(
        df.groupBy(row_hash.alias("hash"))
        .count()
        .groupBy(F.expr("if(count > 1, hash, NULL) AS shared_hash"))
        .count()
    )
    unique_count, duplicate_hash_count = hash_counts.selectExpr(
        "nvl(sum(count) FILTER (WHERE shared_hash IS NULL), 0)", "count(shared_hash)"
    ).first()
    if duplicate_hash_count > MAX_BROADCAST_HASHES:
        return 0, df
    if duplicate_hash_count == 0:
        return unique_count, df.limit(0)
    return unique_count, df.join(
        broadcast(hash_counts), row_hash == col("shared_hash"), "left_semi"
    )


def _count_total_and_distinct(table: DataFrame) -> tuple[int, int]:
    """Count total and distinct rows. Duplicates are combined map-side before the shuffle."""
    column_exprs = (
        (
            sql_text.as_double(column)
            if dtype in ("float", "double")
            else sql_text.name(column)
        )
        for column, dtype in table.dtypes
    )
    normalized = table.selectExpr(
        *(f"{expr} AS c{i}" for i, expr in enumerate(column_exprs))
    )
    unique_count, candidates = _prefilter_unique_rows(normalized)
    row_counts = candidates.groupBy(*candidates.columns).count()
    total, distinct = row_counts.selectExpr("nvl(sum(count), 0)", "count(*)").first()
    return unique_count + total, unique_count + distinct


def count_duplicate_rows(tables: Tables) -> DataFrame:
    """Count total, distinct and duplicate rows per table. NaN is treated as null."""
    spark = next(iter(tables.values())).sparkSession
    counts = map_concurrently(spark, _count_total_and_distinct, tables.values())
    return create_local_dataframe(
        spark,
        [
            (name, total, distinct, total - distinct)
            for name, (total, distinct) in zip(tables, counts)
        ],
        "table_name string, row_count bigint, "
        "distinct_row_count bigint, duplicate_row_count bigint",
    )
