"""Helpers that stage job inputs in scratch storage for queries."""

from pyspark.sql import SparkSession

from riskloom.jobs.feature_store import build_feature_store
from riskloom.jobs.splits import store_split
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import table_path

REQUESTS = "scoring_requests"
OUTSIDE_SCORES = "outside_scores"
MODEL_VERSIONS = "model_versions"


def create_split(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset split to scratch storage and return its path."""
    path = new_scratch_path(spark, "split")
    store_split(spark, data_dir, path)
    return path


def create_feature_store(spark: SparkSession, data_dir: str) -> str:
    """Build the feature store in scratch storage and return its path."""
    path = new_scratch_path(spark, "feature-store")
    build_feature_store(spark, data_dir, path)
    return path


def scorecard_registry_path(data_dir: str) -> str:
    """Return the path of the scorecard table, which serves as a read-only model registry."""
    return table_path(data_dir, MODEL_VERSIONS)
