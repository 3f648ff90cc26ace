"""Tests for row-level and history features using hand-written fixtures."""

import math

import pytest
from pyspark.sql.functions import lit

from riskloom.features.application import (
    APPLICATION_FEATURES,
    with_application_features,
)
from riskloom.features.history import (
    HISTORY_COUNT_FEATURES,
    HISTORY_FEATURE_TYPES,
    delinquent_months,
    history_coverage,
    payment_behavior_features,
    with_history_features,
)
from riskloom.features.matrix import feature_columns, build_feature_matrix
from riskloom.functions.numeric import safe_divide
from riskloom.sources.tables import create_local_dataframe
from tests.helpers import collect_by_key

NAN = math.nan


@pytest.fixture(scope="module")
def applications(spark):
    return create_local_dataframe(
        spark,
        [
            (1, 0, 40_000.0, 120_000.0, 8_000.0, 90_000.0, -14_610, -1_461),
            (2, 1, 0.0, 50_000.0, NAN, 50_000.0, -18_000, 365_243),
            (3, 0, 30_000.0, 0.0, None, 10.0, 0, None),
            (4, 1, 1e-300, 1e300, -0.0, None, None, -10),
        ],
        "sk_id_curr bigint, target bigint, amt_income_total double, amt_credit double, "
        "amt_annuity double, amt_goods_price double, days_birth bigint, days_employed bigint",
    )


@pytest.fixture(scope="module")
def history(spark):
    return {
        "bureau": create_local_dataframe(
            spark,
            [
                (1, 10, "Active", 800.0, 300.0, 4, 1),
                (1, 10, "Active", 800.0, 300.0, 4, 1),
                (1, 11, "ACTIVE", NAN, -200.0, None, None),
                (2, 12, None, 0.0, 70.0, None, None),
                (77, 13, "Active", 5.0, 5.0, 0, 0),
            ],
            "sk_id_curr bigint, sk_id_bureau bigint, credit_active string, amt_credit_sum double, "
            "amt_credit_sum_debt double, credit_day_overdue bigint, cnt_credit_prolong bigint",
        ),
        "bureau_balance": create_local_dataframe(
            spark,
            [
                (10, "1"),
                (10, "5"),
                (10, "0"),
                (11, "3"),
                (11, " 2"),
                (12, None),
                (99, "4"),
            ],
            "sk_id_bureau bigint, status string",
        ),
        "previous_application": create_local_dataframe(
            spark,
            [
                (1, "Refused", 30.0, 60.0),
                (1, "refused", 90.0, 30.0),
                (1, None, 10.0, 0.0),
            ],
            "sk_id_curr bigint, name_contract_status string, amt_application double, "
            "amt_credit double",
        ),
        "installments_payments": create_local_dataframe(
            spark,
            [
                (1, -30.0, -20.0, 100.0, 50.0),
                (1, -60.0, -60.0, 100.0, 100.0),
                (1, -90.0, NAN, 100.0, None),
                (1, -5.0, None, 0.0, 10.0),
                (2, -5.0, -1.0, 0.0, 10.0),
            ],
            "sk_id_curr bigint, days_instalment double, days_entry_payment double, "
            "amt_instalment double, amt_payment double",
        ),
        "pos_cash_balance": create_local_dataframe(
            spark, [(1, 3), (1, 21), (3, None)], "sk_id_curr bigint, sk_dpd bigint"
        ),
        "credit_card_balance": create_local_dataframe(
            spark,
            [(1, 300.0, 200, 0), (1, -100.0, 200, 9), (1, 50.0, 0, None)],
            "sk_id_curr bigint, amt_balance double, amt_credit_limit_actual bigint, sk_dpd bigint",
        ),
    }


def test_safe_divide_returns_null_for_undefined_quotient(spark):
    pairs = [
        (9.0, 2.0),
        (1.0, 0.0),
        (None, 2.0),
        (NAN, 2.0),
        (1e300, 1e-300),
        (-1e300, 1e-300),
    ]
    df = create_local_dataframe(spark, pairs, "a double, b double").select(
        safe_divide("a", "b")
    )
    assert [quotient for (quotient,) in df.collect()] == [
        4.5,
        None,
        None,
        None,
        None,
        None,
    ]


def test_row_level_features(applications):
    rows = collect_by_key(with_application_features(applications), "sk_id_curr")
    derived = {
        key: [row[name] for name in APPLICATION_FEATURES] for key, row in rows.items()
    }
    assert derived[1] == [3.0, 0.2, 15.0, 0.75, 40.0, 4.0, 0, 0.1]
    assert derived[2] == [None, None, None, 1.0, 18_000 / 365.25, None, 1, None]
    assert derived[3] == [0.0, None, None, None, 0.0, None, 0, None]
    assert derived[4] == [None, 0.0, None, None, None, 10 / 365.25, 0, None]
    assert rows[2].days_employed == 365_243


def test_history_features_count_duplicates_and_match_strings_exactly(
    applications, history
):
    rows = collect_by_key(
        with_history_features(applications.select("sk_id_curr"), history), "sk_id_curr"
    )
    assert rows.keys() == {1, 2, 3, 4}
    assert rows[1].asDict() == pytest.approx(
        {
            "sk_id_curr": 1,
            "bureau_credit_count": 3,
            "bureau_active_credit_count": 2,
            "bureau_total_credit_sum": 1600,
            "bureau_total_debt_sum": 400,
            "bureau_max_days_overdue": 4,
            "bureau_credit_prolong_count": 2,
            "bureau_balance_bad_month_count": 5,
            "bureau_debt_to_credit_ratio": 0.25,
            "prev_application_count": 3,
            "prev_refused_count": 1,
            "prev_mean_credit": 30,
            "prev_max_credit": 60,
            "prev_application_to_credit_ratio": 1.75,
            "prev_refused_rate": 1 / 3,
            "installment_count": 4,
            "late_payment_count": 1,
            "mean_payment_ratio": 0.75,
            "late_payment_rate": 0.25,
            "pos_max_dpd": 21,
            "cc_max_dpd": 9,
            "cc_mean_utilization": 0.5,
        }
    )
    assert (
        rows[2].bureau_debt_to_credit_ratio,
        rows[2].bureau_credit_prolong_count,
    ) == (None, 0)


def test_missing_history_defaults_counts_to_zero_and_other_features_to_null(
    applications, history
):
    row = with_history_features(applications, history).filter("sk_id_curr = 4").first()
    assert len(HISTORY_COUNT_FEATURES) == 8
    assert all(
        row[name] == (0 if name in HISTORY_COUNT_FEATURES else None)
        for name in HISTORY_FEATURE_TYPES
    )


def test_delinquent_months_drops_orphan_balance_rows(history):
    assert delinquent_months(
        history["bureau"], history["bureau_balance"]
    ).collect() == [(1, 5)]


def test_payment_behavior_includes_applicants_from_any_source_table(history):
    rows = collect_by_key(payment_behavior_features(history), "sk_id_curr")
    assert rows.keys() == {1, 2, 3}
    assert set(rows[3][1:]) == {None}


def test_coverage_treats_invalid_payments_as_missing(applications, history):
    assert history_coverage(applications, history).first() == (4, 0.5, 0.75, 0.75)


def test_feature_matrix_has_no_label_or_cross_row_leakage(applications, history):
    matrix = build_feature_matrix(applications, history)
    assert matrix.columns == ["sk_id_curr", *feature_columns(applications)]
    assert "target" not in matrix.columns
    single_row_df = applications.filter("sk_id_curr = 1").withColumn("target", lit(1))
    assert (
        build_feature_matrix(single_row_df, history).first()
        == matrix.filter("sk_id_curr = 1").first()
    )
