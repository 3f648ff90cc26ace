"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os

import pytest

from riskloom.jobs.splits import store_split
from riskloom.ml.classifiers import BoostedTrees
from riskloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "riskloom-tests",
        master="local[*]",
        settings={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tiny_split(spark, tiny_data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("split"))
    store_split(spark, tiny_data, path)
    return path


@pytest.fixture(scope="session")
def few_trees():
    """Return a small boosted-tree model for testing job outputs and return values."""
    return BoostedTrees(num_leaves=4, tree_count=3, min_leaf_rows=5)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate large datasets."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "11",
        }
    )
