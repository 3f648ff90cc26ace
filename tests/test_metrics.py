"""Tests for ranking and threshold metrics against brute-force reference calculations."""

from fractions import Fraction

import numpy as np
import pytest

from riskloom.operators.cohorts import (
    compare_cohorts,
    error_confidence_bands,
    group_metrics,
    with_cohort,
)
from riskloom.operators.ranking import ranking_metrics, estimate_roc_auc
from riskloom.operators.thresholds import (
    OPERATING_GRID,
    OVERVIEW_GRID,
    apply_threshold,
    mark_recall_floor,
    threshold_sweep,
)
from riskloom.sources.tables import create_local_dataframe
from tests.helpers import brute_force_auc, collect_by_key, near

pytestmark = pytest.mark.usefixtures("many_partitions")

CASE_SCHEMA = "model string, label bigint, p double"


@pytest.fixture(scope="module")
def models() -> dict[str | None, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(2)
    scores = rng.random(3000)
    labels = (rng.random(3000) < scores / 3).astype(int)
    return {
        "smooth": (labels, scores),
        "coarse": (labels, scores.round(2)),
        "narrow": (labels, 0.4 + scores * 1e-9),
        "constant": (labels, np.full(3000, 0.485)),
        "no_positives": (np.zeros(5, int), scores[:5]),
        "no_negatives": (np.ones(5, int), scores[:5]),
        "perfect": (np.array([0, 1]), np.array([0.0, 1.0])),
        None: (np.array([0, 0, 1, 1]), np.array([0.1, 0.4, 0.35, 0.8])),
    }


@pytest.fixture(scope="module")
def cases(spark, models):
    records = [
        (name, *case) for name, columns in models.items() for case in zip(*columns)
    ]
    return create_local_dataframe(spark, records, CASE_SCHEMA)


def test_ranking_metrics_match_brute_force(cases, models):
    metrics = collect_by_key(ranking_metrics(cases, ["model"], "label", "p"), "model")
    for name, (labels, scores) in models.items():
        precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
        avg_precision = np.mean(precisions) if precisions else None
        expected = (
            len(labels),
            labels.sum(),
            brute_force_auc(labels, scores),
            avg_precision,
        )
        assert metrics[name][1:] == tuple(near(value, rel=1e-12) for value in expected)
    assert metrics["constant"].roc_auc == 0.5
    assert metrics[None][3:] == pytest.approx((0.75, 5 / 6))


def test_ranking_metrics_on_empty_input(cases):
    assert ranking_metrics(cases.filter("false"), [], "label", "p").collect() == [
        (0, 0, None, None)
    ]


def test_approx_auc_bounds_contain_exact_value_across_score_distributions(
    cases, models
):
    estimates = collect_by_key(
        estimate_roc_auc(cases, ["model"], "label", "p"), "model"
    )
    for name, (labels, scores) in models.items():
        row = estimates[name]
        exact = brute_force_auc(labels, scores)
        assert (row.case_count, row.positive_count) == (len(labels), labels.sum())
        if exact is None:
            assert (row.approx_auc, row.auc_low, row.auc_high) == (None, None, None)
        else:
            assert 0 <= row.auc_low <= min(exact, row.approx_auc)
            assert (
                max(exact, row.approx_auc)
                <= row.auc_high
                <= min(1, row.auc_low + 0.005)
            )


def test_approx_auc_bounds_hold_after_sketch_compaction(spark):
    df = (
        spark.range(400_000)
        .selectExpr("rand(1) AS p")
        .selectExpr("p", "int(rand(2) < p) AS y")
    )
    row = estimate_roc_auc(df, [], "y", "p").first()
    assert (
        row.auc_low <= ranking_metrics(df, [], "y", "p").first().roc_auc <= row.auc_high
    )


@pytest.mark.parametrize("grid, size", [(OVERVIEW_GRID, 91), (OPERATING_GRID, 51)])
def test_threshold_sweep_matches_brute_force_for_boundary_scores(
    cases, models, grid, size
):
    sweep = collect_by_key(
        threshold_sweep(cases, ["model"], "label", "p", grid), "model", "tick"
    )
    assert len(sweep) == size * len(models)
    for (name, tick), row in sweep.items():
        labels, scores = models[name]
        flagged = scores >= tick / grid.scale
        assert (row.flagged_count, row.tp) == (flagged.sum(), labels[flagged].sum())
        assert row.precision == pytest.approx(
            labels[flagged].mean() if flagged.any() else 0
        )
        assert row.tn + row.fp + row.fn + row.tp == len(labels)


def test_selects_highest_threshold_meeting_minimum_recall(spark):
    records = [("exact", 1, 0.42)] * 7 + [("exact", 1, 0.1)] * 3
    records += [("too_low", 1, 0.29), ("no_positives", 0, 0.9)]
    df = create_local_dataframe(spark, records, CASE_SCHEMA)
    sweep_df = threshold_sweep(df, ["model"], "label", "p", OPERATING_GRID)

    def select_thresholds(min_recall: Fraction) -> list:
        marked_df = mark_recall_floor(sweep_df, ["model"], min_recall)
        return marked_df.filter("is_chosen").select("model", "threshold").collect()

    assert select_thresholds(Fraction(7, 10)) == [("exact", 0.42)]
    assert select_thresholds(Fraction(71, 100)) == []


def test_apply_threshold_is_inclusive_and_returns_null_for_missing_scores(spark):
    scores = create_local_dataframe(
        spark, [(0.485,), (0.484,), (np.nan,), (None,)], "probability double"
    )
    assert [row.is_high_risk for row in apply_threshold(scores).collect()] == [
        True,
        False,
        None,
        None,
    ]
    assert apply_threshold(scores, 0.2).collect()[1:3] == [
        (0.484, True, 0.2),
        (None, None, 0.2),
    ]


def test_group_metrics_include_all_groups(cases, models):
    rows = collect_by_key(group_metrics(cases, ["model"], "label", "p", 0.4), "model")
    assert rows.keys() == models.keys()
    row = rows[None]
    assert (row.tn, row.fp, row.fn, row.tp, row.f1, row.roc_auc) == (
        1,
        1,
        1,
        1,
        0.5,
        0.75,
    )


def test_error_cohorts(spark):
    records = [("m", 0, p) for p in (0.1, 0.5, 0.6, 0.8, 0.9)] + [("m", 1, 0.7)]
    cohorts = with_cohort(
        create_local_dataframe(spark, records, CASE_SCHEMA), "label", "p"
    )
    bands = collect_by_key(error_confidence_bands(cohorts, [], "p"), "error_type")
    assert bands["false_positive"][1:] == (4, 0.25, 0.5)
    assert bands["false_negative"][1:] == (0, None, None)
    false_positives = compare_cohorts(cohorts, [], ["p"], "fp", "tn").first()
    assert false_positives[1:] == pytest.approx((4, 1, 0.8, 0.7, 0.1, 0.6))
    false_negatives = compare_cohorts(cohorts, [], ["p"], "fn", "tp").first()
    assert false_negatives[1:] == (0, 1, 0, None, 0.7, None)
