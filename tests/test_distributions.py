"""Tests comparing distributed running totals, quantiles, histograms and correlations with NumPy."""

import math

import numpy as np
import pytest

from riskloom.ml.preprocessing import Preprocessor, fit_numeric_rules
from riskloom.operators import distributions
from riskloom.operators.correlation import label_correlation, pairwise_correlation
from riskloom.operators.distributions import describe, imputed_quartiles, value_counts
from riskloom.operators.histograms import histogram
from riskloom.operators.running_totals import running_totals
from riskloom.sources.tables import create_local_dataframe
from tests.helpers import collect_by_key

pytestmark = pytest.mark.usefixtures("many_partitions")

SIZE = 600


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    gaussian = rng.normal(size=SIZE)

    def with_nans(values: np.ndarray, n_valid: int) -> np.ndarray:
        return np.where(rng.permutation(SIZE) < n_valid, values, np.nan)

    return {
        "smooth": gaussian,
        "far_from_zero": 3e9 + rng.integers(0, 50, SIZE) + gaussian,
        "one_hot_value": np.where(rng.random(SIZE) < 0.6, 0.0, gaussian),
        "constant": np.full(SIZE, 0.1),
        "rare_flag": (rng.random(SIZE) < 0.05).astype(float),
        **{
            f"kept_{n_valid}": with_nans(np.exp(gaussian), n_valid)
            for n_valid in (0, 1, 2, 299, 302, 451)
        },
    }


@pytest.fixture(scope="module")
def table(spark, columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_local_dataframe(spark, zip(*columns.values()), schema)


def drop_nans(values: np.ndarray) -> np.ndarray:
    return values[~np.isnan(values)]


def test_running_totals_across_partition_boundaries(spark):
    sizes = {"hot": 500, "small": 3, "single": 1, None: 40}
    records = [
        (group, i * 0.5, i % 7) for group, size in sizes.items() for i in range(size)
    ]
    df = create_local_dataframe(
        spark, records[::-1], "`our team` string, value double, n bigint"
    )
    totals = collect_by_key(
        running_totals(df, ["our team"], ["value"], ["n"]), "our team", "value"
    )
    assert len(totals) == len(records)
    for (group, value), row in totals.items():
        position, size = int(value * 2), sizes[group]
        assert row.n_before == sum(i % 7 for i in range(position))
        assert row.n_total == sum(i % 7 for i in range(size))
        assert row.next_value == (value + 0.5 if position + 1 < size else None)


def test_describe_matches_numpy(table, columns):
    summary = collect_by_key(describe(table, list(columns)), "column_name")
    for name, row in summary.items():
        values = drop_nans(columns[name])
        counts = (row.value_count, row.null_count, row.distinct_count)
        assert counts == (len(values), SIZE - len(values), len(set(values)))
        stats = [
            row.min_value,
            row.q1,
            row.median_value,
            row.q3,
            row.max_value,
            row.mean_value,
        ]
        if len(values):
            expected = [*np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), values.mean()]
            assert stats == pytest.approx(expected, rel=1e-12)
        else:
            assert stats == [None] * 6
        assert row.std_value == (
            pytest.approx(values.std(ddof=1)) if len(values) > 1 else None
        )


def test_describe_reports_every_column_for_empty_input(table):
    summary = describe(table.where("false"), ["smooth"]).collect()
    assert summary == [("smooth", 0, 0, 0, *[None] * 7)]


def test_imputed_quartiles_match_numpy(table, columns):
    counts = value_counts(table, list(columns), "double")
    quartiles = collect_by_key(imputed_quartiles(counts, ["position"]), "position")
    for position, values in enumerate(columns.values()):
        if len(drop_nans(values)):
            imputed = np.where(np.isnan(values), np.nanmedian(values), values)
            expected = np.quantile(imputed, [0.25, 0.5, 0.75])
            assert quartiles[position][1:] == pytest.approx(expected, rel=1e-12)
        else:
            assert quartiles[position][1:] == (None, None, None)


def test_histogram_matches_numpy(spark):
    groups = {
        "on_the_bounds": [round(0.01 * i, 2) for i in range(10, 71)],
        "single": [0.3, 0.3],
        None: [-5.0, 2.5, 2.5, 40.0],
    }
    records = [
        (g, v) for g, values in groups.items() for v in (*values, None, math.nan)
    ]
    df = create_local_dataframe(
        spark, [*records, ("empty", None)], "team string, score double"
    )
    bins = collect_by_key(histogram(df, ["team"], "score"), "team", "bin")
    assert len(bins) == 30 * len(groups)
    for group, values in groups.items():
        counts, edges = np.histogram(values, 30)
        actual = [bins[group, i] for i in range(30)]
        assert [row.case_count for row in actual] == list(counts)
        assert [row.bin_low for row in actual] + [actual[-1].bin_high] == pytest.approx(
            edges
        )
        assert sum(
            row.density * (row.bin_high - row.bin_low) for row in actual
        ) == pytest.approx(1)


def expected_correlation(x: np.ndarray, y: np.ndarray):
    valid = ~np.isnan(x) & ~np.isnan(y)
    if len(set(x[valid])) < 2 or len(set(y[valid])) < 2:
        return valid.sum(), None
    return valid.sum(), pytest.approx(np.corrcoef(x[valid], y[valid])[0, 1], abs=1e-7)


def test_pairwise_correlation_drops_missing_values_per_pair(table, columns):
    pairs = collect_by_key(
        pairwise_correlation(table, list(columns)), "feature_a", "feature_b"
    )
    assert len(pairs) > 40
    for (feature_a, feature_b), row in pairs.items():
        assert feature_a < feature_b
        assert row[2:] == expected_correlation(columns[feature_a], columns[feature_b])


def test_label_correlation_handles_constant_and_empty_features(table, columns):
    rows = collect_by_key(
        label_correlation(table, list(columns), "rare_flag"), "feature"
    )
    for name, values in columns.items():
        assert rows[name][1:] == expected_correlation(values, columns["rare_flag"])
    assert rows["rare_flag"].correlation <= 1


def test_compacting_value_counts_preserves_quartiles(table, monkeypatch):
    df = table.selectExpr(
        "*",
        "smooth * 1e-9 AS tiny",
        "round(smooth) * 1e300 AS huge",
        "if(abs(smooth) > 1, smooth * double('inf'), smooth) AS unbounded",
    )
    expected = fit_numeric_rules(df, df.columns)
    monkeypatch.setattr(distributions, "_MIN_VALUES_TO_THIN", 0)
    assert fit_numeric_rules(df, df.columns) == expected


def test_exact_quartiles_on_large_folds_avoid_full_sort(spark, monkeypatch):
    df = spark.range(400_000, numPartitions=4).selectExpr(
        "int(id % 3) AS fold", "if(rand(1) < 0.2, NULL, randn(2) + id % 3) AS x"
    )
    sorted_row_counts = []

    def running_totals_spy(counts, *args):
        sorted_row_counts.append(counts.count())
        return running_totals(counts, *args)

    monkeypatch.setattr(distributions, "running_totals", running_totals_spy)
    pandas_df = df.toPandas()
    for fold, model in enumerate(Preprocessor(["x"]).fit_per_fold(df, 3)):
        values = pandas_df.x[pandas_df.fold != fold]
        q1, median, q3 = values.fillna(values.median()).quantile([0.25, 0.5, 0.75])
        assert model.numeric_rules[0][1:] == pytest.approx((median, q3 - q1), rel=1e-12)
    assert sum(sorted_row_counts) < 20_000
