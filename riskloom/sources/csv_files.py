"""CSV I/O with headers, preserving commas, quotes, newlines, padding and microseconds."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    left,
    lit,
    posexplode_outer,
    raise_error,
    size,
    when,
)

from riskloom.errors import DataCheckError
from riskloom.functions import sql_text
from riskloom.sources.csv_records import (
    Records,
    fields,
    is_well_quoted,
    line_fields,
    read_records,
    typed_fields,
    without_values,
)
from riskloom.sources.snapshots import new_snapshot

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Column types from narrowest to widest, followed by the regexes for the numeric types.
_TYPES = ("bigint", "double", "string")
_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN|nan"
_DOUBLE = rf"^(?:{_NUMBER})\z"
# Patterns for values guaranteed to fit each type. Integers near the 64-bit limit need a full check.
_SURELY_HELD = (
    "[+-]?(?:[0-8][0-9]?|9)[0-9]{0,17}",
    r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|nan",
    None,
)
_FIRST_LOOK_RECORDS = 1_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV part files with headers to a new directory. Nulls become empty fields."""
    rows.write.options(**CSV_OPTIONS).csv(path)


def store_csv(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` as a new CSV snapshot at ``location`` and read it back."""
    spark = rows.sparkSession
    with new_snapshot(spark, location) as path:
        write_csv(rows, path)
    # A custom nullValue lets the reader distinguish an empty field from a quoted empty string.
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue="\0")
    return reader.schema(rows.schema).csv(path)


def read_csv_text(
    spark: SparkSession, path: str, encoding: str = "UTF-8", strict: bool = True
) -> DataFrame:
    """Read a CSV file or directory as string columns, converting empty strings to null.

    See ``csv_records`` for the parsing rules. With ``strict``, a record with the wrong field count
    is an error. Otherwise, extra fields are ignored and missing ones are null. Multiline records
    must be well-formed in both modes, because stray quotes may have merged several records.
    """
    return _parse_text_columns(read_records(spark, path, encoding), path, strict)


def _require_line_feeds(header: list[str], path: str) -> None:
    if any("\r" in name.replace("\r\n", "") for name in header):
        raise DataCheckError(f"the lines of {path} must end with a line feed")


def _parse_text_columns(source: Records, path: str, strict: bool = True) -> DataFrame:
    header, records = source.header, source.rows
    _require_line_feeds(header, path)
    record, values = col("text"), col("values")
    field_count_matches = size(values) == len(header)
    is_valid = when(
        record.contains("\n"), field_count_matches & is_well_quoted(record)
    ).otherwise(field_count_matches | lit(not strict))
    excerpt = left(record, lit(200))
    parse_error = raise_error(concat(lit(f"MALFORMED record in {path}: "), excerpt))
    # Generators split and validate each record once; a projection would do so for every column.
    return (
        records.withColumn("values", explode_outer(array(fields(record))))
        .select(
            explode_outer(array(when(is_valid, values).otherwise(parse_error))).alias(
                "row"
            )
        )
        .selectExpr(
            *(f"nullif(get(row, {position}), '')" for position in range(len(header)))
        )
        .toDF(*_deduplicate_column_names(header))
    )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Return the column names, appending the column index to empty or duplicate names."""
    name_counts = Counter(name.lower() for name in header)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{position}"
        for position, name in enumerate(header)
    ]


def infer_types(source: Records, path: str) -> dict[str, str] | None:
    """Infer the narrowest type that fits each column, defaulting to string for empty columns.

    Candidate types come from a small sample and may be too narrow. Every record is then checked
    against them with a single regex match, and only mismatches are inspected field by field. The
    sample therefore affects performance, but never the result.

    The same pass checks that unverified lines are complete records, and returns None otherwise.
    """
    header = source.header
    _require_line_feeds(header, path)

    def infer_ranks(rows: DataFrame) -> dict[int, int] | None:
        if source.unverified is not None:
            return _widths(line_fields(rows, len(header)))
        text_df = _parse_text_columns(Records(header, rows), path)
        values = sql_text.array(map(sql_text.name, text_df.columns), "string")
        return _widths(text_df.selectExpr(f"{values} AS values"))

    # Coalesce to one partition so the limit stops early instead of opening every input split.
    sample_ranks = infer_ranks(source.rows.coalesce(1).limit(_FIRST_LOOK_RECORDS))
    if sample_ranks is None:
        return None
    patterns = (
        _SURELY_HELD[sample_ranks[i]] if i in sample_ranks else ""
        for i in range(len(header))
    )
    unmatched_ranks = infer_ranks(without_values(source, patterns))
    if unmatched_ranks is None:
        return None
    ranks = sample_ranks | {
        i: max(rank, sample_ranks.get(i, 0)) for i, rank in unmatched_ranks.items()
    }
    return {
        column: _TYPES[ranks.get(i, 2)]
        for i, column in enumerate(_deduplicate_column_names(header))
    }


def _widths(rows: DataFrame) -> dict[int, int] | None:
    """Map each non-empty column's position to the rank (``_TYPES`` index) of its required type.

    Return None if any row is missing its ``values`` array.
    """
    value = col("value")
    type_rank = (
        when(value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull(), 0)
        .when(value.rlike(_DOUBLE), 1)
        .otherwise(2)
    )
    ranks = dict(
        rows.select(posexplode_outer("values").alias("position", "value"))
        .filter("position IS NULL OR value != ''")
        .groupBy("position")
        .agg(F.max(type_rank))
        .collect()
    )
    return None if None in ranks else ranks


def read_csv_typed(
    spark: SparkSession, path: str, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV with a schema inferred from all rows; ``overrides`` sets types by column name.

    Spark's schema inference is not used because it trims padded numbers, converts strings to
    booleans and dates, and picks 32-bit integers that the next extract may overflow.
    """
    source = read_records(spark, path, "UTF-8", verify=False)
    inferred = infer_types(source, path)
    if inferred is None:
        source = source.joined(path)
        inferred = infer_types(source, path)
    if not inferred:
        return _parse_text_columns(source, path)
    declared = {
        column.lower(): data_type for column, data_type in (overrides or {}).items()
    }
    target_types = {
        column: declared.get(column.lower(), dtype)
        for column, dtype in inferred.items()
    }

    def build_cast_expr(column: str, data_type: str) -> str:
        name = sql_text.name(column)
        value = (
            sql_text.as_double(column)
            if data_type == "double"
            else f"CAST({name} AS {data_type})"
        )
        return f"{value} AS {name}"

    # If an override differs from the inferred type, parse the column as a string for Spark to cast.
    parse_types = [
        dtype if dtype == target_types[column] else "string"
        for column, dtype in inferred.items()
    ]
    rows = typed_fields(source.rows, parse_types).toDF(*target_types)
    return rows.selectExpr(*(build_cast_expr(*pair) for pair in target_types.items()))
