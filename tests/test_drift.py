"""Tests comparing distribution drift metrics with reference implementations."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from riskloom.operators import drift
from riskloom.operators.curves import build_cdf_pages, distances_from_cdf
from riskloom.operators.frames import union_all
from riskloom.operators.weekly import WEEKS_PER_PASS, compare_by_week
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.tables import create_local_dataframe
from tests.helpers import collect_by_key, final_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_populations(spark, schema: str, **columns: tuple):
    """Build and union two DataFrames from each column's ``(baseline values, current values)``."""
    baseline, current = (
        create_local_dataframe(
            spark, zip(*(pair[i] for pair in columns.values())), schema
        )
        for i in (0, 1)
    )
    return drift.union_populations(baseline, current)


@pytest.fixture(scope="module")
def samples() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(3)
    baseline = rng.normal(size=2000)
    current = rng.normal(size=500)
    return {
        "steady": (baseline, current),
        "shifted": (baseline, current + 0.3),
        "far_away": (baseline, 1e6 + 1e4 * current),
        "heavy_tails": (np.exp(3 * baseline), np.exp(3 * current)),
        "placeholder": (
            np.where(baseline > 1, 365243, baseline),
            np.where(current > 0, 365243, current),
        ),
        "constant_before": (np.full(2000, 5.0), 5 + current / 1000),
        "six_values": (np.floor(baseline) % 6, np.floor(current * 3) % 6),
        "five_values": (np.floor(baseline) % 5, np.floor(current * 3) % 5),
    }


def make_numeric_populations(spark, samples):
    return make_populations(
        spark, ", ".join(f"{name} double" for name in samples), **samples
    )


def reference_wasserstein_score(baseline: np.ndarray, current: np.ndarray) -> float:
    """Compute the normalized Wasserstein distance by pairing sorted samples of equal size."""
    diffs = np.sort(baseline) - np.sort(current).repeat(len(baseline) // len(current))
    return np.abs(diffs).mean() / max(baseline.std(), 0.001)


def test_wasserstein_score_matches_optimal_transport(spark, samples):
    report = collect_by_key(
        drift.column_drift(make_numeric_populations(spark, samples), list(samples)),
        "column_name",
    )
    assert report.pop("five_values").method == drift.JENSEN_SHANNON
    for name, row in report.items():
        assert row.method == drift.WASSERSTEIN
        assert row.drift_score == pytest.approx(
            reference_wasserstein_score(*samples[name]), rel=1e-9
        )
    assert report["shifted"].is_drifted and not report["steady"].is_drifted


def test_approx_wasserstein_score_is_within_error_bound(spark, samples):
    df = make_numeric_populations(spark, samples)
    report = collect_by_key(
        drift.approx_wasserstein_drift(df, list(samples)), "column_name"
    )
    assert report.keys() == samples.keys() - {"five_values"}
    for name, row in report.items():
        exact = reference_wasserstein_score(*samples[name])
        assert abs(row.approx_score - exact) <= 0.0071 + 0.0025 * exact


def test_category_drift_reports_only_low_cardinality_columns(spark, samples):
    report = drift.category_drift(
        make_numeric_populations(spark, samples), list(samples)
    )
    assert [row.column_name for row in report.collect()] == ["five_values"]


def test_drift_handles_edge_case_columns(spark):
    df = make_populations(
        spark,
        "ramp double, disjoint string, same string, one_sided double, blank string",
        ramp=([*range(10), math.inf, None], [*range(1, 11), math.nan]),
        disjoint=(["a", ""] * 6, ["A"] * 11),
        same=(["x", "y"] * 6, ["x", "y"] * 5 + [None]),
        one_sided=(range(12), [None] * 11),
        blank=([None] * 12, [None] * 11),
    )
    ranked = drift.with_drift_rank(drift.column_drift(df, df.columns[:5]))
    report = collect_by_key(ranked, "column_name")
    assert report["ramp"].distance == pytest.approx(1)
    assert report["ramp"].drift_score == pytest.approx(1 / math.sqrt(8.25))
    assert report["disjoint"].drift_score == pytest.approx(math.sqrt(math.log(2)))
    assert report["same"].drift_score == 0
    for name in ("one_sided", "blank"):
        row = report[name]
        assert (row.drift_score, row.is_drifted, row.drift_rank) == (None, False, None)
    summary = drift.summarize_dataset_drift(ranked, prediction="ramp").first()
    assert summary == (5, 2, 0.4, False, True, ["disjoint", "ramp"])
    approx_report = collect_by_key(
        drift.approx_wasserstein_drift(df, ["one_sided"]), "column_name"
    )
    assert approx_report["one_sided"][1:] == (12, 0, None, False)


def test_compare_by_week_covers_all_weeks_across_batches(spark):
    weeks = [date(2025, 1, 6) + timedelta(weeks=i) for i in range(WEEKS_PER_PASS + 2)]
    counts = create_local_dataframe(
        spark,
        [(week, float(i), 3) for i, week in enumerate(weeks)],
        "week_start date, value double, count bigint",
    )
    baseline = create_local_dataframe(
        spark, [(0.0, 1)], "value double, baseline bigint"
    )

    def compare(weighted, columns):
        return drift.compare_distributions(
            union_all([baseline, weighted]).fillna(0), [], columns
        )

    report = collect_by_key(
        union_all(compare_by_week(counts, weeks, compare)), "week_start"
    )
    assert [report[week].distance for week in weeks] == list(range(len(weeks)))


def test_distances_from_stored_cdf_match_reference(spark):
    def area_between_cdfs(left: np.ndarray, right: np.ndarray) -> float:
        grid = np.unique(np.r_[left, right])
        cdfs = [
            np.searchsorted(np.sort(xs), grid, "right") / len(xs)
            for xs in (left, right)
        ]
        return np.abs(cdfs[0] - cdfs[1])[:-1] @ np.diff(grid)

    def make_value_counts(values_by_week: dict, model: str | None):
        records = [
            (model, week, x) for week, values in values_by_week.items() for x in values
        ]
        df = create_local_dataframe(
            spark, records, "model string, week int, value double"
        )
        return df.groupBy(*df.columns).count()

    rng = np.random.default_rng(8)
    baseline = np.r_[rng.normal(size=900).round(3), np.zeros(450)]
    weeks = dict(
        enumerate([baseline, rng.normal(1, 3, 400), [-99.0], [0.0, 0.0, 99.0]])
    )
    pages = cut_lineage(
        build_cdf_pages(make_value_counts({0: baseline}, None).drop("week"), ["model"])
    )
    current = make_value_counts(weeks, None).union(
        make_value_counts({0: [1.0]}, "unknown")
    )
    distances_df = distances_from_cdf(pages, current, ["model"], "week")
    assert "SortMergeJoin" not in final_plan(distances_df)
    actual = collect_by_key(distances_df, "model", "week")
    assert actual.pop(("unknown", 0))[2:] == (1, 1.0, None, None)
    for week, values in weeks.items():
        expected = (
            len(values),
            np.mean(values),
            area_between_cdfs(baseline, values),
            baseline.std(),
        )
        assert actual[None, week][2:] == pytest.approx(expected)
