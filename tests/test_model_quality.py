"""Holdout performance tests for full-size models on the largest sample. Run with ``-m slow``."""

import os

import pandas as pd
import pytest

from riskloom.jobs.study import run_study
from riskloom.plans import drift
from tests.helpers import brute_force_auc

pytestmark = pytest.mark.slow

POOL_ROWS, HOLDOUT_ROWS = 12_800, 3_200


@pytest.fixture(scope="module")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def run(spark, data_dir):
    return lambda query: query(spark, data_dir).toPandas()


def auc_for_split(predictions: pd.DataFrame, split_name: str) -> float:
    split_df = predictions[predictions["split"] == split_name]
    assert len(split_df) == {"train": POOL_ROWS, "valid": HOLDOUT_ROWS}[split_name]
    assert split_df.probability.between(0, 1).all()
    return brute_force_auc(split_df.target, split_df.probability)


def test_retrained_candidate_is_evaluated_but_not_promoted(run):
    [row] = run(drift.retrain_on_drift).itertuples()
    assert (row.retrained, row.production_version, row.candidate_version) == (
        True,
        4,
        6,
    )
    assert (
        min(row.candidate_cv_auc, row.candidate_holdout_auc, row.production_holdout_auc)
        >= 0.70
    )


def test_training_pool_drift_flags_shifted_columns(run):
    drifted = run(drift.training_pool_drift).set_index("column_name").is_drifted
    assert (
        drifted[["amt_credit", "credit_to_annuity", "flag_email"]].all()
        and drifted.mean() < 0.5
    )
