"""Tests for scorecards, the registry, batch scoring and streaming on a synthetic two-row store."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.errors import MissingInputError
from riskloom.jobs.scoring import score_forms, score_id_list, score_store
from riskloom.sources.snapshots import load_table, store_table
from riskloom.sources.tables import create_local_dataframe, table_path
from riskloom.streaming import request_scoring, score_drift
from tests.helpers import VALID_FORM, collect_by_key

MARCH = datetime(2025, 3, 1)
APRIL = datetime(2025, 4, 1)
FUTURE = datetime(2999, 1, 1)


def approx_sigmoid(z: float):
    return pytest.approx(1 / (1 + math.exp(-z)))


def append(spark, records: list, schema: str, path: Path) -> None:
    create_local_dataframe(spark, records, schema).coalesce(1).write.mode(
        "append"
    ).parquet(str(path))


def fail_once_after(monkeypatch, module, name: str) -> None:
    """Patch a function to raise after its next call completes, simulating a late job failure."""
    original = getattr(module, name)

    def call_then_fail(*args):
        original(*args)
        monkeypatch.setattr(module, name, original)
        raise OSError("made-up outage")

    monkeypatch.setattr(module, name, call_then_fail)


@pytest.fixture(scope="module")
def store_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store"))
    applicants_df = create_local_dataframe(
        spark,
        [
            (1, 100.0, 200.0, 1.0, 1.0, -9000, -10),
            (2, 0.0, None, None, None, None, None),
        ],
        "sk_id_curr bigint, amt_income_total double, amt_credit double, amt_annuity double, "
        "amt_goods_price double, days_birth bigint, days_employed bigint",
    )
    store_table(applicants_df, path)
    return path


@pytest.fixture(scope="module")
def scorecards(spark, tmp_path_factory):
    """Write four model versions: 1 promoted in March, 2 and 3 in April, and 4 never promoted."""
    path = tmp_path_factory.mktemp("scorecards") / "versions"
    terms = [
        {"feature": "credit_to_income", "center": 0.0, "spread": 1.0, "weight": 1.0}
    ]
    append(
        spark,
        [
            (1, MARCH, 1.0, []),
            (3, APRIL, -1.0, terms),
            (2, APRIL, 2.0, []),
            (4, None, 4.0, []),
        ],
        "model_version bigint, promoted_at timestamp_ntz, intercept double, "
        "numeric_terms array<struct<feature string, center double, spread double, weight double>>",
        path,
    )
    return str(path)


def test_score_id_list_returns_one_result_per_input_row(
    spark, store_path, scorecards, tmp_path
):
    ids_path = tmp_path / "ids.csv"
    ids_path.write_text("amt_credit,SK_ID_CURR\na,1\nb,1.0\nc,2\nd,7\ne,\nf,one\n")
    results_df = score_id_list(
        spark, str(ids_path), store_path, scorecards, f"{tmp_path}/out"
    )
    assert sorted(results_df.collect()) == [
        ("a", 1, approx_sigmoid(1), True, 0.485, None),
        ("b", 1, approx_sigmoid(1), True, 0.485, None),
        ("c", 2, approx_sigmoid(-1), False, 0.485, None),
        ("d", 7, None, None, None, "not_found"),
        ("e", None, None, None, None, "invalid"),
        ("f", None, None, None, None, "invalid"),
    ]
    ids_path.write_text("applicant\n1\n")
    with pytest.raises(MissingInputError, match="sk_id_curr"):
        score_id_list(spark, str(ids_path), store_path, scorecards, f"{tmp_path}/out")


def test_scoring_fails_without_production_model(spark, store_path, tmp_path):
    with pytest.raises(MissingInputError, match="no model has been promoted"):
        score_store(spark, store_path, f"{tmp_path}/registry", f"{tmp_path}/out")


def test_invalid_forms_return_errors_and_are_quarantined(spark, scorecards, tmp_path):
    records = [(1, MARCH, "apply", json.dumps(VALID_FORM)), (2, MARCH, "apply", "{")]
    append(spark, records, request_scoring.REQUEST_SCHEMA, tmp_path / "requests")
    results_df = score_forms(spark, f"{tmp_path}/requests", scorecards, str(tmp_path))
    assert sorted(results_df.collect()) == [
        (1, approx_sigmoid(1.5), True, 0.485, None),
        (2, None, None, None, "invalid"),
    ]
    [reject] = load_table(spark, f"{tmp_path}/rejects").collect()
    assert (reject.request_id, reject.payload, reject.bad_fields) == (
        2,
        "{",
        ["payload"],
    )


def test_drift_stream_counts_late_and_replayed_scores_once(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "scores"
    baseline = f"{tmp_path}/baseline"
    output = f"{tmp_path}/out"
    sunday = datetime(2025, 3, 9, 23, 59, 59)
    monday = datetime(2025, 3, 10)
    labelled_df = spark.range(1).selectExpr("id AS sk_id_curr")
    labelled_df.write.parquet(table_path(str(tmp_path), "application_train"))

    def append_scores(*records) -> None:
        append(spark, list(records), score_drift.SCORE_SCHEMA, source)

    def process_available_scores() -> None:
        query = score_drift.track_score_drift(
            spark, str(source), str(tmp_path), baseline, output
        )
        query.awaitTermination()

    append_scores(
        (0, "m", MARCH, 0.2),
        (0, "m", MARCH, 0.4),
        (5, "m", sunday, 0.2),
        (5, "m", monday, 0.5),
    )
    score_drift.fix_baseline(spark, str(source), str(tmp_path), baseline)
    fail_once_after(monkeypatch, score_drift, "write_once")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        process_available_scores()
    append_scores(
        (6, "m", sunday, 0.4), (6, "m", sunday, math.nan), (6, "new", sunday, 0.9)
    )
    process_available_scores()

    weekly_drift = collect_by_key(
        score_drift.read_weekly_drift(spark, output), "model_name", "week_start"
    )
    assert {key: row[2:] for key, row in weekly_drift.items()} == {
        ("m", date(2025, 3, 3)): (2, pytest.approx(0.3), 0, False),
        ("m", date(2025, 3, 10)): (1, 0.5, pytest.approx(2), True),
        ("new", date(2025, 3, 3)): (1, 0.9, None, False),
    }
