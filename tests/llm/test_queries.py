"""Tests for the predefined corpus queries against the sample tables."""

import hashlib

import pandas as pd
import pytest

from riskloom.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, brute_force_auc, queries_with_sql
from tests.llm import test_line_dedup, test_quality_rules, test_secret_scan


@pytest.fixture
def result(spark, small_data):
    """Return a function that runs a query, joins its output to documents and labels, and sorts by doc_id."""

    def run_query(query):
        docs = pd.read_parquet(f"{small_data}/documents.parquet")
        labels = pd.read_parquet(f"{small_data}/labels.parquet")
        pdf = query(spark, small_data).toArrow().to_pandas()
        assert sorted(pdf.doc_id) == sorted(docs.doc_id)
        docs_with_labels = docs.merge(labels, how="left")
        return pdf.merge(
            docs_with_labels, on="doc_id", suffixes=("", "_before")
        ).sort_values("doc_id")

    return run_query


@pytest.mark.parametrize("query, sql", queries_with_sql(queries, queries_sql))
def test_query_matches_sql(spark, small_data, query, sql):
    assert_matches_sql(query(spark, small_data), sql, small_data)


def test_source_mix_meets_every_target(result):
    pdf = result(queries.source_mix)
    source_totals = pdf.groupby("source").agg(
        {"taken": "sum", "size": "sum", "target": "first"}
    )
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
    assert source_totals.target.sum() == pytest.approx(pdf["size"].sum())
    assert (pdf.taken <= 3 * pdf["size"]).all()


def test_line_dedup_matches_brute_force(result):
    pdf = result(queries.line_dedup)
    assert list(pdf.text) == test_line_dedup.brute_force_line_dedup(
        pdf.text_before, 3, 100
    )


def test_detects_licences_in_documents_with_notices(result):
    pdf = result(queries.licences)
    assert list(pdf.licences.map(len) > 0) == list(
        pdf.text.str.contains("Licen|rights reserved")
    )


def test_secret_digests_match_brute_force(result):
    pdf = result(queries.secrets)
    spans = pdf.text.map(test_secret_scan.brute_force)
    serialised_spans = [
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in doc_spans)
        for doc_spans in spans
    ]
    assert list(pdf.base_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in serialised_spans
    ]
    assert list(pdf.n_assign + pdf.n_access + pdf.n_hex) == list(spans.map(len))


def test_quality_rules_retain_high_quality_documents(result):
    pdf = result(queries.quality_verdicts)
    counts = pdf[list(test_quality_rules.COUNT_COLUMNS)].itertuples(index=False)
    assert list(map(tuple, counts)) == list(
        map(test_quality_rules.brute_force, pdf.text)
    )
    retention_rates = pdf[~pdf.base_failed].groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.95 and retention_rates[0] < retention_rates[1]


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(result, query, label):
    pdf = result(query).query("held_out").dropna(subset=label)
    assert (pdf.predicted == pdf[label]).mean() >= 0.95
    assert brute_force_auc(pdf[label], pdf.score) >= 0.97
