"""Atomic writes using versioned snapshots.

Spark's overwrite mode deletes the old table before the new one exists, so a failed job loses the
data and concurrent readers break. Each run instead writes to a versioned directory, such as
``store/snapshot-000002``, and readers use the latest version with a completion marker. Older
snapshots remain until the storage retention policy expires them. Concurrent writers to the same
location are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.sources import files

_SNAPSHOT_NAME_PATTERN = re.compile(r"snapshot-(\d{6,})")
_COMPLETION_MARKER = "_COMPLETE"


def _list_snapshot_versions(spark: SparkSession, location: str) -> list[int]:
    matches = map(
        _SNAPSHOT_NAME_PATTERN.fullmatch, files.list_child_names(spark, location)
    )
    return sorted(int(match[1]) for match in matches if match)


def _snapshot_path(location: str, version: int) -> str:
    return f"{location}/snapshot-{version:06d}"


@contextmanager
def new_snapshot(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new snapshot path and commit the snapshot if the block exits without an error."""
    path = _snapshot_path(
        location, max(_list_snapshot_versions(spark, location), default=0) + 1
    )
    yield path
    files.create_marker(spark, f"{path}/{_COMPLETION_MARKER}")


def latest_snapshot(spark: SparkSession, location: str) -> str | None:
    """Return the path of the latest committed snapshot, or None if there is none."""
    paths = (
        _snapshot_path(location, version)
        for version in reversed(_list_snapshot_versions(spark, location))
    )
    return next(
        (path for path in paths if files.exists(spark, f"{path}/{_COMPLETION_MARKER}")),
        None,
    )


def has_unversioned_data(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file or directory of unversioned data from another tool."""
    names = [
        name for name in files.list_child_names(spark, location) if name[0] not in "_."
    ]
    if names:
        return not any(map(_SNAPSHOT_NAME_PATTERN.fullmatch, names))
    return files.is_file(spark, location)


def find_current_path(spark: SparkSession, location: str) -> str | None:
    """Return the latest snapshot path, ``location`` if it holds unversioned data, or None."""
    if snapshot := latest_snapshot(spark, location):
        return snapshot
    return location if has_unversioned_data(spark, location) else None


def current_path(spark: SparkSession, location: str, description: str) -> str:
    """Return the current data path, or raise ``MissingInputError`` mentioning ``description``."""
    if path := find_current_path(spark, location):
        return path
    raise MissingInputError(f"no {description} at {location}")


def store_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``location`` and read it back."""
    spark = df.sparkSession
    with new_snapshot(spark, location) as path:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_table(
    spark: SparkSession, location: str, description: str = "stored table"
) -> DataFrame:
    """Read the current Parquet table at ``location``."""
    return spark.read.parquet(current_path(spark, location, description))


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> bool:
    """Run ``write_fn`` on a staging directory and rename it to ``path``, unless ``path`` exists.

    Return whether anything was written. An interrupted attempt leaves only the hidden staging
    directory, which Spark readers ignore, so retries are safe.
    """
    if files.exists(spark, path):
        return False
    parent = path.rpartition("/")[0]
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    write_fn(staging_dir)
    files.rename(spark, staging_dir, path)
    return True
