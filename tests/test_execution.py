"""Tests for physical plan properties that affect scalability: shuffles, skew and join strategy."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, xxhash64

from riskloom.features.history import (
    HISTORY_INPUT_TYPES,
    bureau_features,
    delinquent_months,
)
from riskloom.features.matrix import build_feature_matrix
from riskloom.loan_schema import LABELLED, LOAN_KEYS, LOAN_TABLES
from riskloom.ml.error_analysis import join_scores_with_labels
from riskloom.operators.integrity import (
    foreign_key_orphans,
    grain_check,
    primary_key_check,
)
from riskloom.operators.joins import join_group_stats, prepare_hash_join, salted_lookup
from riskloom.operators.profiling import ValueCounts, column_profile, top_values
from riskloom.operators.running_totals import running_totals
from riskloom.plans import evaluation, features, profiling, scoring
from riskloom.sources.tables import read_tables
from tests.helpers import final_plan

ROW_COUNT = 90_000


@pytest.fixture
def hot_keys(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and another third are null."""
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def low_skew_limits(configure, many_partitions):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def largest_share(df) -> float:
    sizes = df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash(*df.columns)))
    counts = [row[1] for row in sizes.collect()]
    return max(counts) / sum(counts)


def test_salted_lookup_distributes_hot_and_null_keys(spark, hot_keys, many_partitions):
    lookup_df = spark.range(0, ROW_COUNT, 2).selectExpr("id AS key", "id + 1 AS answer")
    joined_df = salted_lookup(hot_keys, lookup_df, ["key"])
    assert joined_df.count() == ROW_COUNT
    assert joined_df.exceptAll(hot_keys.join(lookup_df, "key", "left")).isEmpty()
    assert largest_share(joined_df) < 0.15


def test_group_stats_are_broadcast_only_within_group_limit(hot_keys, many_partitions):
    stats_df = hot_keys.groupBy("key").count()
    broadcast_df = join_group_stats(hot_keys, stats_df, ["key"])
    shuffled_df = join_group_stats(hot_keys, stats_df, ["key"], max_broadcast_groups=10)
    assert "BroadcastHashJoin" in final_plan(
        broadcast_df
    ) and "Broadcast" not in final_plan(shuffled_df)
    assert (
        broadcast_df.exceptAll(shuffled_df).isEmpty()
        and shuffled_df.filter("count IS NULL").isEmpty()
    )


def test_prepare_hash_join_avoids_sort(spark, hot_keys, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    small_join, large_join = (
        hot_keys.join(prepare_hash_join(spark.range(n).toDF("key")), "key")
        for n in (10, ROW_COUNT)
    )
    assert "hashpartitioning" not in final_plan(
        small_join
    ) and "Sort" not in final_plan(large_join)
    assert (small_join.count(), large_join.count()) == (
        ROW_COUNT // 3 + 3,
        2 * ROW_COUNT // 3,
    )


def test_single_group_running_totals_use_one_balanced_shuffle(
    spark, many_partitions, configure
):
    configure({"spark.sql.shuffle.partitions": "64"})
    totals = running_totals(
        spark.range(ROW_COUNT).withColumn("n", lit(1)), [], ["id"], ["n"]
    )
    mismatched_df = totals.filter("n_before != id")
    shuffles = re.findall(r"Exchange .*\n(.*)", final_plan(mismatched_df))
    assert sum("Aggregate" not in source for source in shuffles) == 1
    assert mismatched_df.isEmpty() and largest_share(totals) < 2 / 64


@pytest.mark.parametrize("roll_up", [delinquent_months, bureau_features])
def test_hot_bureau_id_triggers_skew_join(spark, hot_keys, low_skew_limits, roll_up):
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in HISTORY_INPUT_TYPES["bureau"].items()
    }
    keys = {"sk_id_curr": xxhash64("id"), "sk_id_bureau": col("key")}
    balance_df = spark.range(1000).selectExpr(
        "id % 999 AS sk_id_bureau", "'2' AS status"
    )
    plan = final_plan(roll_up(hot_keys.withColumns(null_columns | keys), balance_df))
    assert "skew=true" in plan and "RoundRobin" not in plan


def test_profiles_and_key_checks_reuse_counts_without_rescanning(spark, tiny_data):
    tables = read_tables(spark, tiny_data, ["bureau", "bureau_balance"])
    keys = LOAN_KEYS.among(tables)
    counts = ValueCounts(tables)
    reports = [column_profile(tables, counts), top_values(tables, counts)]
    reports += [primary_key_check(tables, keys.primary, counts)]
    reports += [foreign_key_orphans(tables, keys, counts)]
    assert not any(report.inputFiles() for report in reports)


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_hot_applicant_id_triggers_skew_join(spark, hot_keys, low_skew_limits, how):
    scores = hot_keys.selectExpr("key AS sk_id_curr", "sin(id) AS probability")
    applicants = spark.range(ROW_COUNT).selectExpr(
        "id AS sk_id_curr", "id % 2 AS target"
    )
    assert "skew=true" in final_plan(join_scores_with_labels(scores, applicants, how))


def test_duplicate_probe_rows_trigger_skew_join(spark, hot_keys, low_skew_limits):
    probe_df = hot_keys.selectExpr("if(id < 200, id, 0) AS key")
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS key", "id + 1 AS answer")
    assert "skew=true" in final_plan(salted_lookup(probe_df, lookup_df, ["key"]))


def test_history_scans_push_down_filters_and_prune_columns(spark, tiny_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(features.historical_features(spark, tiny_data))
    assert "In(status, [1,2,3,4,5])" in plan
    assert (
        max(schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan)) == 7
    )


def test_wide_applications_are_joined_once(spark, tiny_data, many_partitions):
    plan = final_plan(features.feature_matrix(spark, tiny_data))
    assert len(re.findall(r"Join \[sk_id_curr", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(sk_id_curr", plan)) == 6


def test_grain_check_skips_history_joins(spark, tiny_data):
    tables = read_tables(spark, tiny_data, LOAN_TABLES)
    matrix = build_feature_matrix(tables[LABELLED], tables)
    assert "Join" not in final_plan(grain_check(matrix, tables[LABELLED], "sk_id_curr"))


def test_top_values_applies_group_limit_before_shuffle(spark, tiny_data):
    plan = final_plan(profiling.top_values(spark, tiny_data))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_payloads_are_parsed_in_one_step_without_shuffle(spark, tiny_data):
    plan = final_plan(scoring.application_form_to_raw(spark, tiny_data))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "Exchange" not in plan and "EqualTo(endpoint,apply)" in plan


@pytest.mark.parametrize(
    "query",
    [
        features.feature_matrix,
        evaluation.cohort_histogram,
        evaluation.recall_floor_threshold,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, tiny_data, query):
    assert not re.search(
        "Python|Cartesian|NestedLoop", final_plan(query(spark, tiny_data))
    )
