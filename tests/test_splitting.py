"""Tests for stratified splits, folds and class weights."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rand

from riskloom.errors import DataCheckError, MissingInputError
from riskloom.jobs.splits import read_split, store_split, verify_split
from riskloom.operators.splitting import (
    ClassSizes,
    class_balance,
    class_sizes,
    stratified_folds,
    stratified_split,
)
from riskloom.plans import preparation
from tests.helpers import collect_by_key


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(2003).selectExpr("id", "bigint(id % 12 = 0) AS y")


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ((90, 10), (18, 2)),
        ((9, 2), (2, 1)),
        ((10, 1), (3, 0)),
        ((2, 2), (1, 0)),
        ((0, 0), (0, 0)),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(sizes, quotas):
    assert ClassSizes(*sizes).holdout_quotas(Fraction(1, 5)) == quotas


def test_split_meets_quotas_regardless_of_row_order_and_partitioning(
    labelled, many_partitions
):
    split = collect_by_key(stratified_split(labelled, "id", "y"), "id")
    holdout_rows = [row for row in split.values() if row["split"] == "valid"]
    assert Counter(row.y for row in holdout_rows) == {0: 368, 1: 33}
    assert sum(row.id for row in holdout_rows) / 401 == pytest.approx(1001, abs=90)
    reordered_df = labelled.orderBy(rand(1)).coalesce(1)
    assert collect_by_key(stratified_split(reordered_df, "id", "y"), "id") == split


def test_different_seed_changes_assignments_but_preserves_counts(labelled):
    first, second = (
        stratified_split(labelled, "id", "y", seed=s).collect() for s in (1, 2)
    )
    assert set(first) != set(second)
    assert Counter(row[1:] for row in first) == Counter(row[1:] for row in second)


def test_folds_are_balanced_and_independent_of_split(labelled, many_partitions):
    folds_df = stratified_folds(labelled, "id", "y")
    rows = folds_df.join(stratified_split(labelled, "id", "y"), ["id", "y"]).collect()
    for label in (0, 1):
        sizes = Counter(row.fold for row in rows if row.y == label)
        assert (
            sizes.keys() == set(range(5))
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    holdout_counts = Counter(row.fold for row in rows if row["split"] == "valid")
    assert all(55 < count < 105 for count in holdout_counts.values())


def test_split_and_fold_queries_cover_every_labelled_applicant(spark, tiny_data):
    applicant_ids = collect_by_key(
        preparation.class_weights(spark, tiny_data), "sk_id_curr"
    ).keys()
    for query in (preparation.stratified_split, preparation.stratified_folds):
        assert (
            collect_by_key(query(spark, tiny_data), "sk_id_curr").keys()
            == applicant_ids
        )


def test_both_weighting_schemes_balance_classes(labelled):
    sizes = class_sizes(labelled, "y")
    totals_df = labelled.groupBy("y").agg(
        F.sum(sizes.balanced_weight("y")), F.sum(sizes.positive_only_weight("y"))
    )
    assert [row[1:] for row in totals_df.collect()] == [
        pytest.approx((2003 / 2, 1836))
    ] * 2


def test_rejects_non_binary_labels(spark):
    with pytest.raises(DataCheckError, match="neither 0 nor 1 in 1 row"):
        class_sizes(spark.range(3), "id")


def test_class_balance_with_single_class(labelled):
    assert class_balance(labelled.filter("y = 0"), "y").collect() == [
        (0, 1836, 100.0, None)
    ]


def test_verify_split_detects_seed_mismatch(spark, tiny_data, tmp_path):
    store_split(spark, tiny_data, str(tmp_path), seed=7)
    for row in verify_split(spark, tiny_data, str(tmp_path)).collect():
        assert row.only_stored == row.only_recomputed > 0 and not row.is_same


def test_read_split_fails_on_missing_column(spark, tmp_path):
    (tmp_path / "split.csv").write_text("sk_id_curr,side\n1,train\n")
    with pytest.raises(MissingInputError, match="lacks the column.* split"):
        read_split(spark, str(tmp_path / "split.csv"))
