"""Shared test data and helpers for comparing results with DuckDB."""

import inspect
import math
from collections.abc import Callable
from operator import itemgetter
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame

# A synthetic application form.
VALID_FORM = {
    "amt_income_total": 84_000,
    "amt_credit": 210_000.0,
    "amt_annuity": 11_500.5,
    "amt_goods_price": 190_000,
    "age_years": 41,
    "is_employed": True,
    "years_employed": 6,
    "cnt_children": 2,
    "code_gender": "F",
    "name_education_type": "Higher education",
    "name_family_status": "Civil marriage",
    "name_housing_type": "Rented apartment",
    "flag_own_car": "Y",
    "flag_own_realty": "N",
    "credit_standing": "good",
}


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict, checking that the keys are unique."""
    rows = df.collect()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def near(expected: float | None, **tolerance: float):
    """Return ``pytest.approx`` with the given tolerance, or None if ``expected`` is None."""
    return None if expected is None else pytest.approx(expected, **tolerance)


def brute_force_auc(labels, scores) -> float | None:
    """Compute ROC-AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(pairwise_diffs).mean() + 1) / 2 if pairwise_diffs.size else None


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def queries_with_sql(module: ModuleType, sql_module: ModuleType) -> list:
    """Build pytest parameters for each query with a matching constant in ``sql_module``."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in public_functions(module).items()
        if hasattr(sql_module, name.upper())
    ]


def run_sql(sql: str, data_dir: str):
    """Run DuckDB SQL against a directory of Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the SQL output within float tolerance, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name]) for name in actual_row
        }
        mismatches = {
            name: pair for name, pair in mismatches.items() if not _same(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sorted_rows(table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if "double" in str(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]

    def sort_key(row: dict) -> list[str]:
        numbers = [
            row[name] if isinstance(row[name], float) else math.inf
            for name in float_columns
        ]
        float_keys = (
            f"{number:.{digits}g}" for digits in (6, 17) for number in numbers
        )
        return [*(repr(row[name]) for name in exact_columns), *float_keys]

    return sorted(table.to_pylist(), key=sort_key)


def _same(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_same, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
