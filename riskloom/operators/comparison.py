"""Compare the schemas, column statistics and category distributions of two datasets.

The datasets are called ``train`` and ``test`` in the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lit

from riskloom.functions.columns import columns_except, split_columns_by_type
from riskloom.operators.cells import column_name_at, unpivot_as_type
from riskloom.operators.frames import union_all
from riskloom.operators.profiling import column_profile
from riskloom.sources.tables import create_local_dataframe

_DATASETS = ("train", "test")

# Maps each column suffix in the comparison report to its profile column.
_STAT_COLUMNS = {
    "count": "value_count",
    "nulls": "null_count",
    "distinct": "distinct_count",
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    "q1": "q1",
    "median": "median_value",
    "q3": "q3",
    "max": "max_value",
}


def schema_diff(train: DataFrame, test: DataFrame, label_col: str) -> DataFrame:
    """Compare column positions and types, and report whether the non-label columns align."""
    train_columns, test_columns = (
        {
            name: (ordinal, dtype)
            for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
        }
        for df in (train, test)
    )
    aligned = columns_except(train, label_col) == columns_except(test, label_col)
    records = []
    for name in train_columns | test_columns:
        train_ordinal, train_type = train_columns.get(name, (None, None))
        test_ordinal, test_type = test_columns.get(name, (None, None))
        presence = (
            "test_only" if not train_type else "both" if test_type else "train_only"
        )
        records.append(
            (
                name,
                presence,
                train_ordinal,
                test_ordinal,
                train_type,
                test_type,
                aligned,
            )
        )
    return create_local_dataframe(
        train.sparkSession,
        records,
        "column_name string, presence string, train_ordinal int, test_ordinal int, "
        "train_type string, test_type string, features_align boolean",
    )


def compare_columns(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row per column of ``test`` with its exact statistics in both datasets."""
    profile = column_profile({"train": train.select(*test.columns), "test": test})
    return profile.groupBy("column_name").agg(
        expr("max(if(table_name = 'test', data_type, NULL)) AS data_type"),
        *(
            expr(
                f"max(if(table_name = '{dataset}', {stat_col}, NULL)) AS {dataset}_{suffix}"
            )
            for dataset in _DATASETS
            for suffix, stat_col in _STAT_COLUMNS.items()
        ),
    )


def compare_category_shares(
    train: DataFrame, test: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return category counts and shares in both datasets, by default for all string columns."""
    if columns is None:
        _, columns = split_columns_by_type(test)
    unpivoted = union_all(
        unpivot_as_type(df, columns, "string").withColumn("side", lit(dataset))
        for dataset, df in zip(_DATASETS, (train, test))
    ).filter("value IS NOT NULL")
    counts = unpivoted.groupBy("position", "value").agg(
        *(
            count_if(col("side") == dataset).alias(f"{dataset}_rows")
            for dataset in _DATASETS
        )
    )
    totals = counts.groupBy("position").agg(
        *(F.sum(f"{dataset}_rows").alias(f"{dataset}_total") for dataset in _DATASETS)
    )
    named_counts = counts.withColumn("column_name", column_name_at(columns))
    return named_counts.join(broadcast(totals), "position").selectExpr(
        "column_name",
        "value AS category",
        *(f"{dataset}_rows" for dataset in _DATASETS),
        *(
            f"try_divide({dataset}_rows, {dataset}_total) AS {dataset}_share"
            for dataset in _DATASETS
        ),
        "train_rows = 0 AS is_unseen",
    )
