"""Profiling and data quality queries for the loan tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, desc, inline, row_number

from riskloom.jobs import profiling as jobs
from riskloom.loan_schema import APPLICATION_TABLES, LABEL, LOAN_KEYS, LOAN_TABLES
from riskloom.operators import comparison, duplicates, integrity, profiling
from riskloom.operators.frames import global_row_number
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import Tables, read_tables

EMPTIEST_COLUMN_COUNT = 3
WIDEST_CATEGORY_COUNT = 15


def _read_loan_tables(spark: SparkSession, data_dir: str) -> Tables:
    return read_tables(spark, data_dir, LOAN_TABLES)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact profile of each loan table and return its column statistics."""
    profiles = jobs.profile_tables(
        spark, data_dir, new_scratch_path(spark, "profiles"), LOAN_TABLES
    )
    return profiles.select("table_name", "row_count", inline("columns")).select(
        "table_name",
        "column_name",
        "ordinal",
        "data_type",
        "row_count",
        "null_count",
        "null_pct",
        "distinct_count",
        *jobs.NUMERIC_STATISTICS,
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each table's duplicates, key violations, highest null rate and constant columns."""
    output_dir = new_scratch_path(spark, "scorecard")
    jobs.profile_tables(spark, data_dir, f"{output_dir}/profiles", LOAN_TABLES)
    return jobs.write_scorecard(
        spark, f"{output_dir}/profiles", f"{output_dir}/scorecard"
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each low-cardinality string column."""
    return profiling.top_values(_read_loan_tables(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each table."""
    return duplicates.count_duplicate_rows(_read_loan_tables(spark, data_dir))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each declared primary key is unique."""
    tables = read_tables(spark, data_dir, list(LOAN_KEYS.primary))
    return integrity.primary_key_check(tables, LOAN_KEYS.primary)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned child keys for each declared foreign key."""
    return integrity.foreign_key_orphans(_read_loan_tables(spark, data_dir), LOAN_KEYS)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns with at most one distinct value, which have no predictive power."""
    return (
        profiling.column_completeness(_read_loan_tables(spark, data_dir))
        .filter("is_constant")
        .selectExpr(
            "table_name",
            "column_name",
            "least(value_count, 1) AS distinct_count",
            "null_count",
        )
    )


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three columns with the highest null rate in each table."""
    null_pct_window = Window.partitionBy("table_name").orderBy(
        desc("null_pct"), "column_name"
    )
    return (
        profiling.column_completeness(_read_loan_tables(spark, data_dir))
        .filter("null_pct > 0")
        .withColumn("missing_rank", row_number().over(null_pct_window))
        .filter(col("missing_rank") <= EMPTIEST_COLUMN_COUNT)
        .select("table_name", "missing_rank", "column_name", "null_pct")
    )


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-cardinality string columns, which widen the encoded feature vector."""
    rank = global_row_number(desc("distinct_count"), "table_name", "column_name")
    return (
        profiling.text_cardinality(_read_loan_tables(spark, data_dir))
        .select(
            rank.alias("cardinality_rank"),
            "table_name",
            "column_name",
            "distinct_count",
            profiling.is_low_cardinality().alias("has_top_values"),
        )
        .filter(col("cardinality_rank") <= WIDEST_CATEGORY_COUNT)
    )


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tables by row count, with their column counts by type, key uniqueness and duplicates."""
    tables = _read_loan_tables(spark, data_dir)
    columns = profiling.list_columns(tables)
    column_counts = columns.groupBy("table_name").agg(
        count("*").alias("column_count"),
        count_if("is_numeric").alias("numeric_count"),
        count_if(~col("is_numeric")).alias("categorical_count"),
    )
    return (
        duplicates.count_duplicate_rows(tables)
        .join(column_counts, "table_name")
        .join(
            integrity.primary_key_check(tables, LOAN_KEYS.primary), "table_name", "left"
        )
        .select(
            "table_name",
            global_row_number(desc("row_count"), "table_name").alias("size_rank"),
            "row_count",
            "column_count",
            "numeric_count",
            "categorical_count",
            "key_column",
            "is_unique",
            "duplicate_row_count",
        )
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile columns in a single pass, using approximate distinct counts and medians."""
    return profiling.sketched_column_profile(_read_loan_tables(spark, data_dir)).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "approx_distinct",
        "min_value",
        "max_value",
        "mean_value",
        "approx_median",
    )


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the train and test applications have the same columns, excluding the label."""
    train, test = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    return comparison.schema_diff(train, test, LABEL)


def compare_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact column statistics between the train and test applications."""
    return jobs.compare_applications(
        spark, data_dir, new_scratch_path(spark, "comparison")
    )


def category_share_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test category distributions, flagging categories unseen in training."""
    train, test = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    return comparison.compare_category_shares(train, test)
