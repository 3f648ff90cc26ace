"""End-to-end tests for the corpus pipeline, from raw documents to token blocks."""

from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, length, lit

import corpus_pipeline
from riskloom.sources.tables import create_local_dataframe
from tests.llm.corpus import SCHEMA, generate_text, split_words

PASSAGE = generate_text(-1, 60)
QUESTION = generate_text(-2, 15)
ORIGINAL = generate_text(-3, 300)
# Synthetic test cases, one for each filtering stage.
INJECTED_DOCS = {
    900: " $$ ".join(generate_text(900, 50).split()),
    901: f"{generate_text(901, 50)}\n{PASSAGE}",
    902: f"{PASSAGE}\n{generate_text(902, 50)}",
    903: ORIGINAL,
    904: f"{ORIGINAL} edited",
    905: f"{generate_text(905, 50)} {QUESTION}",
}


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    high_quality = {
        i: generate_text(i, 1 + (i - 100) ** 2 // 2) for i in range(100, 160)
    }
    low_quality = {
        i: " $$ ".join(generate_text(i, 2 + (i - 200) ** 2).split())
        for i in range(200, 240)
    }
    rows = [
        (i, text, "en", f"site{i % 3}")
        for i, text in (high_quality | low_quality | INJECTED_DOCS).items()
    ]
    docs = odd.unionByName(
        create_local_dataframe(spark, rows, SCHEMA), allowMissingColumns=True
    )
    input_tables = {
        "documents": docs.withColumn("n_chars", length("text").cast("long")),
        "labels": create_local_dataframe(
            spark,
            [(i, int(i in high_quality)) for i in high_quality | low_quality],
            "doc_id long, quality int",
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, QUESTION), (None, None)], "item_id long, text string"
        ),
    }
    for name, df in input_tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tables, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, data_dir):
            stage_inputs[name] = docs
            return stage(spark, docs, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    blocks = corpus_pipeline.run(spark, tables).collect()
    assert len({tuple(docs.dtypes) for docs in stage_inputs.values()}) == 1
    raw, quality_filtered, line_deduped, near_deduped, decontaminated = (
        Counter((row.doc_id, row.text) for row in docs.collect())
        for docs in stage_inputs.values()
    )

    def get_affected_ids(before, after):
        return {doc_id for doc_id, _ in before - after}

    assert get_affected_ids(raw, quality_filtered) - {None, *range(10)} == {
        900,
        *range(200, 240),
    }
    assert (
        get_affected_ids(quality_filtered, line_deduped) == {902, 8, None}
        and (902, generate_text(902, 50)) in line_deduped
    )
    assert (
        get_affected_ids(line_deduped, near_deduped) == {904, 6}
        and (6, generate_text(6, 60)) in near_deduped
    )
    assert get_affected_ids(near_deduped, decontaminated) == {905}
    assert stage_inputs["source_mix"].filter("n_chars != length(text)").isEmpty()
    total_words = sum(len(split_words(text)) for _, text in decontaminated.elements())
    assert sum(len(split_words(block.text)) for block in blocks) == pytest.approx(
        total_words, abs=4
    )
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= {
        row[0] for row in decontaminated
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_accepts_empty_table(spark, tables, nothing, stage):
    assert stage(spark, nothing, tables).collect() == []


def test_resumes_from_failed_stage(spark, tables, tmp_path, monkeypatch):
    calls = []

    def select_injected_docs(spark, docs, data_dir):
        calls.append("planted")
        return docs.filter("doc_id >= 900")

    def fails_once(spark, docs, data_dir):
        calls.append("fails_once")
        return docs.filter(assert_true(lit(calls.count("fails_once") > 1)).isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", select_injected_docs), ("two", fails_once)]
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.resume_pipeline(spark, tables, str(tmp_path))
    rows = corpus_pipeline.resume_pipeline(spark, tables, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in rows} == INJECTED_DOCS
    assert calls == ["planted", "fails_once", "fails_once"]
