"""Check that every query with a SQL equivalent matches DuckDB on the sample data."""

import pytest

from riskloom.loan_schema import LOAN_TABLES
from riskloom.plans import (
    audits,
    audits_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)
from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    near,
    queries_with_sql,
    run_sql,
)

QUERIES = [
    *queries_with_sql(features, features_sql),
    *queries_with_sql(profiling, profiling_sql),
    *queries_with_sql(audits, audits_sql),
    *queries_with_sql(preparation, preparation_sql),
    *queries_with_sql(evaluation, evaluation_sql),
    *queries_with_sql(scoring, scoring_sql),
    *queries_with_sql(drift, drift_sql),
]


@pytest.mark.parametrize("query, sql", QUERIES)
def test_query_matches_sql(spark, small_data, query, sql):
    assert_matches_sql(query(spark, small_data), sql, small_data)


def test_approx_profile_is_within_error_bounds(spark, small_data):
    profile_df = profiling.approx_column_profile(spark, small_data)
    estimates = collect_by_key(profile_df, "table_name", "column_name")
    bounds_sql = f"""
        SELECT * FROM ({profiling_sql.PROFILE_TABLES}) JOIN (
            SELECT table_name, column_name, quantile_disc(number, [0.49, 0.51]) AS middle
            FROM {profiling_sql.unpivot_tables(LOAN_TABLES)} GROUP BY ALL) USING (table_name, column_name)"""
    exact_rows = run_sql(bounds_sql, small_data).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        row = estimates[exact["table_name"], exact["column_name"]]
        for metric in (
            "row_count",
            "null_count",
            "min_value",
            "max_value",
            "mean_value",
        ):
            assert row[metric] == near(exact[metric], rel=1e-9)
        assert row.approx_distinct == pytest.approx(
            exact["distinct_count"], rel=0.05, abs=2
        )
        if exact["median_value"] is None:
            assert row.approx_median is None
        else:
            assert exact["middle"][0] <= row.approx_median <= exact["middle"][1]


def test_approx_roc_auc_bounds_contain_exact_value(spark, small_data):
    estimates = collect_by_key(
        evaluation.approx_roc_auc(spark, small_data), "model_name"
    )
    exact_rows = run_sql(evaluation_sql.ROC_AUC, small_data).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        row = estimates[exact["model_name"]]
        assert row.case_count == exact["case_count"]
        assert row.positive_count == exact["positive_count"]
        assert row.auc_low <= exact["roc_auc"] <= row.auc_high <= row.auc_low + 0.005


def test_approx_drift_matches_exact_score_within_tolerance(spark, small_data):
    estimates = collect_by_key(
        drift.approx_numeric_drift(spark, small_data), "column_name"
    )
    exact_rows = run_sql(drift_sql.NUMERIC_DRIFT, small_data).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        row = estimates[exact["column_name"]]
        assert row.baseline_count == exact["baseline_count"]
        assert row.current_count == exact["current_count"]
        assert row.approx_score == near(exact["drift_score"], rel=0.05, abs=0.01)
