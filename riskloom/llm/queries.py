"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from riskloom.llm.decontamination import find_contamination
from riskloom.llm.licence_scan import fit_licence_model, scan_licences
from riskloom.llm.line_dedup import deduplicate_lines
from riskloom.llm.mixing import mix_sources, assign_cyclic_weights
from riskloom.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from riskloom.llm.quality_classifier import fit_rule_ensemble, score_quality
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    fit_character_models,
    label_tokens,
    scan_secrets,
)
from riskloom.llm.token_counts import section_token_counts
from riskloom.llm.toxicity import fit_on_documents, score_toxicity
from riskloom.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix of up to 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    usage = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count byte-level BPE tokens per document and per line."""
    return section_token_counts(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus from each document."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% word-bigram similarity and flag each group's representative."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2)).select(
        "doc_id",
        "n_shingles",
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document's paragraphs, with the evidence."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a rule ensemble, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = fit_rule_ensemble(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(score_quality(docs, model), is_held_out)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest for known patterns."""
    docs = read_table(spark, data_dir, "documents")
    scan_results = scan_secrets(docs, fit_character_models(label_tokens(docs)))

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scan_results.select(
        "doc_id",
        *(
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        sha2(
            format_spans(F.filter("spans", lambda s: s["kind"] != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language's risk-controlled rules."""
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.documents.select("doc_id", *count_cols, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a kernel machine, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_on_documents(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _select_predictions(score_toxicity(docs, model), is_held_out)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
