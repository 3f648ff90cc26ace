"""Five-stage pipeline that turns raw documents into source-mixed training blocks.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the
last preserve the input columns. Every stage handles empty input, nulls in any column, duplicate
rows and extra columns; see ``riskloom.llm.documents`` for the shared conventions.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER [--work FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.line_dedup import remove_repeated_runs
from riskloom.llm.mixing import mix_sources, assign_cyclic_weights, write_shards
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.quality_classifier import drop_low_quality, fit_rule_ensemble
from riskloom.llm.queries import SOURCE_WEIGHTS
from riskloom.session import build_session
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.snapshots import latest_snapshot, load_table, store_table
from riskloom.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a rule ensemble on the labelled data in ``sf_dir`` and drop documents scoring below 0.5.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, fit_rule_ensemble(training_docs, labels))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts are left unchanged.
    """
    deduped_docs = remove_repeated_runs(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping each group's lowest id.

    Documents without words never match other documents and are each kept once.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word-level 10-gram or an entire item from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into blocks and assign them to shards, with cyclic source weights 5, 2, 1, ...

    The null source sorts last. Documents without words are excluded.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).blocks


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each as Parquet in shared scratch storage."""
    return resume_pipeline(spark, sf_dir, new_scratch_path(spark, "corpus"))


def resume_pipeline(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Run the pipeline, skipping stages that already have a complete snapshot in ``work_folder``.

    An interrupted stage reruns from scratch and leaves its partial output in place. Completed
    stages are not revalidated, so a work folder is only valid for one version of the input tables.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{work_folder}/{name}"
        if not latest_snapshot(spark, output_path):
            store_table(stage(spark, docs, sf_dir), output_path)
        docs = load_table(spark, output_path)
    return docs


def main() -> None:
    """Run the pipeline and write one folder of blocks per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--work", help="folder for the stages' outputs; name it again to resume"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    work_folder = args.work or new_scratch_path(spark, "corpus")
    write_shards(resume_pipeline(spark, args.tables, work_folder), args.output)


if __name__ == "__main__":
    main()
