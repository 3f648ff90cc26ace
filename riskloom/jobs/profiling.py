"""Profile the tables once and build reports from the stored profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riskloom.concurrency import map_concurrently, lazy_once, run_concurrently
from riskloom.functions.columns import require_columns
from riskloom.loan_schema import APPLICANT_ID, APPLICATION_TABLES, LOAN_KEYS
from riskloom.operators import integrity
from riskloom.operators.comparison import compare_category_shares, compare_columns
from riskloom.operators.duplicates import count_duplicate_rows
from riskloom.operators.profiling import ValueCounts, column_profile, top_values
from riskloom.sources.csv_files import read_csv_text, store_csv
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.snapshots import current_path, new_snapshot
from riskloom.sources.tables import Tables, read_tables, table_names

PROFILE_SCHEMA = """
    table_name string, row_count bigint, distinct_row_count bigint, duplicate_row_count bigint,
    primary_key struct<key_column string, duplicate_key_count bigint, is_unique boolean>,
    foreign_keys array<struct<
        column_name string, parent_table string,
        child_key_count bigint, orphan_key_count bigint, orphan_rate double>>,
    columns array<struct<
        ordinal int, column_name string, data_type string,
        null_count bigint, null_pct double, distinct_count bigint,
        min_value double, max_value double, mean_value double, median_value double,
        top_values array<struct<value_rank int, category string, row_count bigint>>>>
"""
NUMERIC_STATISTICS = ("min_value", "max_value", "mean_value", "median_value")

# The column descriptions list both application tables under this one label.
_APPLICATION_LABEL = "application_{train|test}.csv"


def _collect_sorted_structs(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def build_profiles(tables: Tables, keys: integrity.DeclaredKeys) -> DataFrame:
    """Build one nested profile row per table. Array sizes scale with column count, not row count.

    Each column is scanned twice: once for the value counts, which feed all statistics and key
    checks, and once to find duplicate rows.
    """
    spark = next(iter(tables.values())).sparkSession
    keys, get_value_counts = keys.among(tables), lazy_once(lambda: ValueCounts(tables))

    def profile_columns() -> DataFrame:
        most_frequent = (
            top_values(tables, get_value_counts())
            .groupBy("table_name", "column_name")
            .agg(
                _collect_sorted_structs("value_rank", "category", "row_count").alias(
                    "top_values"
                )
            )
        )
        field_names = StructType.fromDDL(PROFILE_SCHEMA)[
            "columns"
        ].dataType.elementType.names
        return (
            column_profile(tables, get_value_counts())
            .join(most_frequent, ["table_name", "column_name"], "left")
            .groupBy("table_name")
            .agg(_collect_sorted_structs(*field_names).alias("columns"))
        )

    def profile_primary_keys() -> DataFrame:
        return integrity.primary_key_check(
            tables, keys.primary, get_value_counts()
        ).selectExpr(
            "table_name",
            "struct(key_column, duplicate_key_count, is_unique) AS primary_key",
        )

    def profile_foreign_keys() -> DataFrame:
        orphan_stats = integrity.foreign_key_orphans(tables, keys, get_value_counts())
        stats_array = _collect_sorted_structs(*orphan_stats.drop("table_name").columns)
        return orphan_stats.groupBy("table_name").agg(stats_array.alias("foreign_keys"))

    builders = [lambda: count_duplicate_rows(tables), profile_columns]
    builders += [profile_primary_keys] if keys.primary else []
    builders += [profile_foreign_keys] if keys.foreign else []
    profiles, *sections = map_concurrently(
        spark, lambda build: cut_lineage(build()), builders
    )
    for section in sections:
        profiles = profiles.join(broadcast(section), "table_name", "left")
    return profiles


def profile_tables(
    spark: SparkSession,
    tables_dir: str,
    profile_path: str,
    names: Sequence[str] = (),
    keys: integrity.DeclaredKeys = LOAN_KEYS,
) -> DataFrame:
    """Compute exact profiles of the ingested tables and write one JSON document per table.

    Profiles all tables in ``tables_dir`` unless ``names`` is given. A rerun replaces the profiles.
    """
    tables = read_tables(spark, tables_dir, names or table_names(spark, tables_dir))
    profiles = build_profiles(tables, keys).withColumn("table", col("table_name"))
    with new_snapshot(spark, profile_path) as path:
        profiles.write.partitionBy("table").json(path, ignoreNullFields=False)
    return read_profiles(spark, profile_path)


def read_profiles(spark: SparkSession, profile_path: str) -> DataFrame:
    """Read the stored profiles, one row per table."""
    path = current_path(
        spark, profile_path, "table profiles (run the profiling job first)"
    )
    return spark.read.schema(PROFILE_SCHEMA).json(path, recursiveFileLookup=True)


def write_scorecard(
    spark: SparkSession, profile_path: str, output_path: str
) -> DataFrame:
    """Write a scorecard of duplicates, key violations and nulls, one row per profiled table."""

    def orphan_count_expr(condition: str) -> str:
        return f"get(filter(foreign_keys, link -> {condition}), 0).orphan_key_count"

    has_max_null_pct = "c.null_pct > 0 AND c.null_pct = array_max(columns.null_pct)"
    scorecard = (
        read_profiles(spark, profile_path)
        .withColumn("worst", expr(f"get(filter(columns, c -> {has_max_null_pct}), 0)"))
        .selectExpr(
            "table_name",
            "row_count",
            "duplicate_row_count",
            "primary_key.key_column",
            "primary_key.duplicate_key_count",
            orphan_count_expr(f"link.column_name = '{APPLICANT_ID}'")
            + " AS applicant_orphans",
            orphan_count_expr(f"link.column_name != '{APPLICANT_ID}'")
            + " AS parent_orphans",
            "worst.column_name AS worst_column",
            "worst.null_pct AS worst_null_pct",
            "bigint(size(filter(columns, c -> c.distinct_count <= 1))) AS constant_column_count",
        )
    )
    return store_csv(scorecard.coalesce(1), output_path)


def read_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Read column descriptions from a Latin-1 CSV file."""
    df = read_csv_text(spark, path, encoding="ISO-8859-1")
    require_columns(df, ["line_no", "table_label", "column_name", "description"], path)
    return df.withColumn("line_no", col("line_no").cast("bigint"))


def build_data_dictionary(profiles: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return one row per profiled column, with its last description and key check results."""
    latest_descriptions = descriptions.groupBy("table_label", "column_name").agg(
        max_by("description", "line_no").alias("description")
    )
    is_application = col("table_name").isin(*APPLICATION_TABLES)
    label = when(is_application, _APPLICATION_LABEL).otherwise(
        expr("table_name || '.csv'")
    )
    foreign_key = expr(
        "get(filter(foreign_keys, link -> link.column_name = column_name), 0)"
    )
    return (
        profiles.select("*", label.alias("table_label"), inline("columns"))
        .join(latest_descriptions, ["table_label", "column_name"], "left")
        .withColumn("link", foreign_key)
        .selectExpr(
            "table_name",
            "row_count AS table_rows",
            "size(columns) AS table_columns",
            "ordinal",
            "column_name",
            "coalesce(description, '') AS description",
            "data_type",
            "null_pct",
            "distinct_count",
            *NUMERIC_STATISTICS,
            """array_join(transform(slice(top_values, 1, 5),
                top -> concat(coalesce(top.category, 'None'), '=', top.row_count)), ', ')
               AS top_five""",
            """if(primary_key.key_column = column_name, primary_key.duplicate_key_count, NULL)
               AS duplicate_key_count""",
            "link.parent_table",
            "link.orphan_key_count",
        )
    )


def write_dictionary(
    spark: SparkSession, profile_path: str, descriptions_csv: str, output_path: str
) -> DataFrame:
    """Join the stored profiles with the column descriptions and write a data dictionary.

    Means are rounded to four decimal places in the file; the returned rows keep full precision.
    """
    profiles = read_profiles(spark, profile_path)
    dictionary = build_data_dictionary(
        profiles, read_descriptions(spark, descriptions_csv)
    )
    rounded = dictionary.withColumn("mean_value", F.round("mean_value", 4))
    store_csv(
        rounded.repartition(1).sortWithinPartitions("table_name", "ordinal"),
        output_path,
    )
    return dictionary


def compare_applications(
    spark: SparkSession, tables_dir: str, output_dir: str
) -> DataFrame:
    """Compare labelled with unlabelled applications, by column and by category."""
    train, test = read_tables(spark, tables_dir, APPLICATION_TABLES).values()
    column_comparison, _ = run_concurrently(
        spark,
        lambda: store_csv(compare_columns(train, test), f"{output_dir}/columns"),
        lambda: store_csv(
            compare_category_shares(train, test), f"{output_dir}/category_shares"
        ),
    )
    return column_comparison
