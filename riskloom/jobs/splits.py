"""Write, read and verify the pool/holdout split, so every experiment excludes the same holdout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from riskloom.defaults import SEED
from riskloom.functions.columns import require_columns
from riskloom.loan_schema import APPLICANT_ID, LABEL, LABELLED
from riskloom.operators.splitting import compare_splits, stratified_split
from riskloom.sources.csv_files import CSV_OPTIONS, store_csv
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.snapshots import current_path
from riskloom.sources.tables import read_table


def store_split(
    spark: SparkSession, tables_dir: str, split_path: str, seed: int = SEED
) -> DataFrame:
    """Split the labelled applications into a pool and a holdout, and write the assignments."""
    split = stratified_split(
        read_table(spark, tables_dir, LABELLED), APPLICANT_ID, LABEL, seed=seed
    )
    store_csv(split.drop(LABEL), split_path)
    return split


def read_split(spark: SparkSession, split_path: str) -> DataFrame:
    """Read the stored split assignment for each applicant id."""
    df = spark.read.options(**CSV_OPTIONS).csv(
        current_path(spark, split_path, "stored split")
    )
    require_columns(df, [APPLICANT_ID, "split"], f"the split at {split_path}")
    return df.select(col(APPLICANT_ID).cast("bigint").alias(APPLICANT_ID), "split")


def recompute_split(applications: DataFrame, seed: int = SEED) -> DataFrame:
    """Recompute the split on reordered rows, so matching the stored split can't depend on order."""
    repartitioned = applications.select(APPLICANT_ID, LABEL).repartition(APPLICANT_ID)
    reordered = repartitioned.sortWithinPartitions(desc(APPLICANT_ID))
    return stratified_split(cut_lineage(reordered), APPLICANT_ID, LABEL, seed=seed)


def verify_split(
    spark: SparkSession, tables_dir: str, split_path: str, seed: int = SEED
) -> DataFrame:
    """Check that the stored split is reproducible, and report split sizes and class balance."""
    recomputed = recompute_split(read_table(spark, tables_dir, LABELLED), seed)
    return compare_splits(
        read_split(spark, split_path), recomputed, APPLICANT_ID, LABEL
    )
