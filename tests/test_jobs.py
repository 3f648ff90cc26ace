"""Tests for modelling and monitoring job outputs, using the smallest sample and small models."""

import csv
import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from riskloom import cli
from riskloom.errors import DataCheckError
from riskloom.features.matrix import build_feature_matrix
from riskloom.jobs import monitoring
from riskloom.jobs.feature_audit import audit_features
from riskloom.jobs.scoring import review_versions, score_forms
from riskloom.jobs.splits import read_split
from riskloom.jobs.study import should_use_tuned_model, run_study
from riskloom.jobs.training import train_final_model
from riskloom.loan_schema import HISTORY_TABLES, LABELLED
from riskloom.ml.classifiers import PriorBaseline
from riskloom.sources.snapshots import load_table, store_table
from riskloom.sources.tables import create_local_dataframe, read_table, table_path
from riskloom.streaming.request_scoring import REQUEST_SCHEMA, serve_requests
from tests.helpers import collect_by_key


def read_stored_csv_rows(location: Path) -> list[dict]:
    parts = location.glob("snapshot-000001/*.csv")
    return [
        row for part in parts for row in csv.DictReader(part.open(encoding="utf-8"))
    ]


def test_strict_audit_fails_on_non_reproducible_split(spark, tiny_data, tmp_path):
    (tmp_path / "split.csv").write_text("sk_id_curr,split\n1,train\n")
    with pytest.raises(DataCheckError, match="split_reproduces"):
        audit_features(spark, tiny_data, f"{tmp_path}/split.csv", strict=True)


def test_holdout_labels_do_not_leak_into_saved_model(
    spark, tiny_data, tiny_split, few_trees, tmp_path
):
    for name in HISTORY_TABLES:
        shutil.copyfile(table_path(tiny_data, name), table_path(str(tmp_path), name))
    flipped_df = (
        read_table(spark, tiny_data, LABELLED)
        .join(read_split(spark, tiny_split), "sk_id_curr")
        .withColumn("target", expr("if(split = 'valid', 1 - target, target)"))
    )
    flipped_df.drop("split").write.parquet(table_path(str(tmp_path), LABELLED))
    expected_df, actual_df = (
        train_final_model(spark, tables_dir, tiny_split, f"{tmp_path}/model", few_trees)
        for tables_dir in (tiny_data, str(tmp_path))
    )
    assert sorted(expected_df.drop("target").collect()) == sorted(
        actual_df.drop("target").collect()
    )


def test_tuned_model_requires_minimum_gain_and_limited_overfitting():
    assert should_use_tuned_model((0.82, 0.77), (0.85, 0.78))
    assert not should_use_tuned_model((0.82, 0.77), (0.82, 0.773))
    assert not should_use_tuned_model((0.82, 0.77), (0.95, 0.78))


def test_monitoring_rerun_overwrites_only_requested_week(spark, tiny_data, tmp_path):
    week1, week2 = date(2025, 3, 3), date(2025, 3, 10)
    stale_df = create_local_dataframe(
        spark, [(week1, "x"), (week2, "x")], "week_start date, column_name string"
    )
    store_table(stale_df, str(tmp_path))
    requests, registry = (
        table_path(tiny_data, t) for t in ("scoring_requests", "model_versions")
    )
    alerts = monitoring.monitor_weeks(
        spark, tiny_data, requests, registry, str(tmp_path), [week2]
    )
    assert collect_by_key(alerts, "week_start").keys() == {week2}
    counts_df = load_table(spark, str(tmp_path)).groupBy("week_start").count()
    assert dict(counts_df.collect()) == {week1: 1, week2: 150}


def test_cli_runs_jobs_and_reports_failures(spark, tmp_path, capsys):
    (tmp_path / "scores.csv").write_text("id,score\n1,0.25\n")
    tables_dir = f"{tmp_path}/tables"
    merged_dir = f"{tmp_path}/merged"
    assert cli.main(["land", str(tmp_path), tables_dir]) == 0
    assert cli.main(["merge", table_path(tables_dir, "scores"), merged_dir, "id"]) == 0
    assert "0.25" in capsys.readouterr().out
    assert cli.main(["split", tables_dir, f"{tmp_path}/split", "--seed", "3"]) == 1
    assert "application_train has not been landed" in capsys.readouterr().err


def test_cli_parses_typed_options():
    parse = cli.build_parser().parse_args
    assert parse("monitor t q r out --weeks 2025-03-03".split()).weeks == [
        date(2025, 3, 3)
    ]
    assert parse("tune t s out --space compact".split()).space.trial_count == 4
    assert parse("register t s r".split()).promote
    assert not parse("register t s r --no-promote".split()).promote
