"""Readers for Parquet tables, each stored as a file or directory named ``<name>.parquet``."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.concurrency import map_concurrently
from riskloom.errors import MissingInputError
from riskloom.sources import files

Tables = Mapping[str, DataFrame]

_SUFFIX = ".parquet"


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{tables_dir}/{name}{_SUFFIX}"


def table_names(spark: SparkSession, tables_dir: str) -> list[str]:
    """List the names of all tables in ``tables_dir``."""
    children = files.list_child_names(spark, tables_dir)
    return [
        child.removesuffix(_SUFFIX) for child in children if child.endswith(_SUFFIX)
    ]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table by case-insensitive name and lowercase its column names.

    Case is normalized because extracts often use uppercase names.
    """
    path = table_path(tables_dir, name)
    if not files.exists(spark, path):
        actual_names = {
            table_name.lower(): table_name
            for table_name in table_names(spark, tables_dir)
        }
        if name.lower() not in actual_names:
            raise MissingInputError(f"table {name} has not been landed in {tables_dir}")
        path = table_path(tables_dir, actual_names[name.lower()])
    df = spark.read.parquet(path)
    lowercase_columns = [column.lower() for column in df.columns]
    return df if lowercase_columns == df.columns else df.toDF(*lowercase_columns)


def read_tables(
    spark: SparkSession, tables_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read multiple tables, fetching their schemas concurrently."""
    dfs = map_concurrently(
        spark, lambda name: read_table(spark, tables_dir, name), names
    )
    return dict(zip(names, dfs))


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, ingesting new files as they arrive."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of fitted parameters) via Arrow, avoiding Python workers."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )
