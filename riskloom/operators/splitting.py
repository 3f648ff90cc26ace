"""Class sizes, class weights, and stratified splits and folds for a 0/1 label.

Rows are assigned in the order of a seeded hash of their key. Unlike ``randomSplit`` and
``sampleBy``, this gives exact per-class counts and does not depend on row order or partitioning.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskloom.defaults import FOLD_COUNT, HOLDOUT_FRACTION, SEED
from riskloom.errors import DataCheckError
from riskloom.operators.running_totals import running_totals

POOL, HOLDOUT = "train", "valid"


class ClassSizes(NamedTuple):
    """Row counts for the negative (0) and positive (1) classes."""

    negatives: int
    positives: int

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def positive_rate(self) -> float | None:
        return self.positives / self.total if self.total else None

    def balanced_weight(self, label_col: str) -> Column:
        """Return sample weights such that each class sums to half the row count."""
        class_size = when(col(label_col) == 1, self.positives).otherwise(self.negatives)
        return try_divide(lit(self.total / 2), class_size)

    def positive_only_weight(self, label_col: str) -> Column:
        """Return sample weights of 1 for negatives and ``negatives / positives`` for positives."""
        positive_weight = try_divide(lit(self.negatives), lit(self.positives))
        return when(col(label_col) == 1, positive_weight).otherwise(1.0)

    def holdout_quotas(self, fraction: Fraction) -> "ClassSizes":
        """Allocate ``ceil(fraction * total)`` rows by largest remainder; ties go to negatives."""
        if not self.total:
            return self
        holdout_size = math.ceil(fraction * self.total)
        positives, remainder = divmod(holdout_size * self.positives, self.total)
        if 2 * remainder > self.total:
            positives += 1
        return ClassSizes(holdout_size - positives, positives)


def class_sizes(df: DataFrame, label_col: str) -> ClassSizes:
    """Count rows per class. Raise ``DataCheckError`` if any label is null or not 0/1."""
    [(total, negatives, positives)] = df.agg(
        count("*"), count_if(col(label_col) == 0), count_if(col(label_col) == 1)
    ).collect()
    if invalid_count := total - negatives - positives:
        raise DataCheckError(
            f"{label_col} is neither 0 nor 1 in {invalid_count} row(s)"
        )
    return ClassSizes(negatives, positives)


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's row count and percentage, and the negative-to-positive ratio."""
    counts_df = df.agg(
        count("*").alias("total"),
        array(*(count_if(col(label_col) == value) for value in (0, 1))).alias("sizes"),
    )
    return (
        counts_df.select("*", posexplode("sizes").alias("class", "row_count"))
        .filter("row_count > 0")
        .select(
            col("class").cast("bigint").alias(label_col),
            "row_count",
            expr("100D * row_count / total AS class_pct"),
            expr("try_divide(sizes[0], sizes[1]) AS imbalance_ratio"),
        )
    )


def _with_random_class_rank(
    df: DataFrame, key_col: str, label_col: str, seed: str
) -> DataFrame:
    """Return key, label and ``place_before``, a zero-based pseudo-random rank within the class."""
    hashed_df = df.select(
        key_col,
        label_col,
        xxhash64(lit(seed), key_col).alias("draw"),
        lit(1).alias("place"),
    )
    return running_totals(hashed_df, [label_col], ["draw", key_col], ["place"])


def stratified_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    holdout_fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return key, label and ``split`` (training or holdout). Keys must be unique."""
    quotas = class_sizes(df, label_col).holdout_quotas(holdout_fraction)
    quota = when(col(label_col) == 1, quotas.positives).otherwise(quotas.negatives)
    split = when(col("place_before") < quota, HOLDOUT).otherwise(POOL)
    return _with_random_class_rank(df, key_col, label_col, f"split:{seed}").select(
        key_col, label_col, split.alias("split")
    )


def stratified_folds(
    df: DataFrame,
    key_col: str,
    label_col: str,
    fold_count: int = FOLD_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Return key, label and a zero-based ``fold``. Per-class fold sizes differ by at most one."""
    fold = (col("place_before") % fold_count).cast("int")
    return _with_random_class_rank(df, key_col, label_col, f"folds:{seed}").select(
        key_col, label_col, fold.alias("fold")
    )


def join_splits(
    stored_df: DataFrame, recomputed_df: DataFrame, key_col: str
) -> DataFrame:
    """Full outer join the ``stored`` and ``recomputed`` split assignments on the key."""
    return stored_df.select(key_col, col("split").alias("stored")).join(
        recomputed_df.withColumnRenamed("split", "recomputed"), key_col, "full"
    )


def compare_splits(
    stored_df: DataFrame, recomputed_df: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Count each stored split's rows, positives and key mismatches against the recomputed split."""

    def summarise_split(split_name: str) -> Column:
        in_stored = col("stored").eqNullSafe(split_name)
        in_recomputed = col("recomputed").eqNullSafe(split_name)
        return struct(
            lit(split_name).alias("split"),
            count_if(in_stored & col(label_col).isNotNull()).alias("row_count"),
            count_if(in_stored & (col(label_col) == 1)).alias("positive_count"),
            avg(when(in_stored, col(label_col))).alias("positive_rate"),
            count_if(in_stored & ~in_recomputed).alias("only_stored"),
            count_if(in_recomputed & ~in_stored).alias("only_recomputed"),
        )

    return (
        join_splits(stored_df, recomputed_df, key_col)
        .agg(array(summarise_split(POOL), summarise_split(HOLDOUT)).alias("sides"))
        .select(inline("sides"))
        .withColumn("is_same", expr("only_stored = 0 AND only_recomputed = 0"))
    )
