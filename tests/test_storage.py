"""Tests for snapshots, CSV I/O, ingestion and merging, including partial failures."""

import csv
import math
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from riskloom.concurrency import map_concurrently
from riskloom.errors import DataCheckError, MissingInputError
from riskloom.sources import csv_files
from riskloom.sources.csv_files import read_csv_text, read_csv_typed, store_csv
from riskloom.sources.scratch import new_scratch_path, get_checkpoint_dir
from riskloom.sources.snapshots import load_table, store_table
from riskloom.sources.tables import create_local_dataframe
from tests.helpers import final_plan

# Synthetic strings that cover CSV quoting, escaping and encoding edge cases.
EDGE_CASE_TEXTS = [
    'a, "quoted"\nline',
    "windows\r\nbreak",
    " padded ",
    "back\\slash\\",
    '\\"',
    "#hash",
    "Café 工房 🙂",
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    timestamp = datetime(2025, 3, 30, 2, 30, 1, 123456)
    texts = [*EDGE_CASE_TEXTS, "", None]
    records = [
        (2**62 + i, text, 0.1 + 0.2, timestamp, True) for i, text in enumerate(texts)
    ]
    df = create_local_dataframe(
        spark, records, "i bigint, s string, d double, t timestamp_ntz, b boolean"
    )
    assert sorted(store_csv(df, str(tmp_path)).collect()) == records


def test_schema_inference_uses_all_rows(spark, tmp_path):
    header = "whole,late_fraction,late_text,padded,huge,empty,yes_no,with nan.,code\n"
    lines = ["1,1,1,1,1,,Yes,1.5,007\n"] * 2000 + [
        f'-3,2.5E3,1x, 2,{2**63},"",No,NaN,008\n'
    ]
    (tmp_path / "t.csv").write_text(header + "".join(lines))
    df = read_csv_typed(spark, str(tmp_path / "t.csv"), overrides={"CODE": "string"})
    expected_types = (
        "bigint double string string double string string double string".split()
    )
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert df.tail(1) == [(-3, 2500.0, "1x", " 2", 2.0**63, None, "No", None, "008")]


def test_schema_inference_parses_only_type_widening_candidates(
    spark, tmp_path, monkeypatch
):
    typical = ["1", "-1", '"1"', "1.5", "", "", "9", '"a, ""b"""']
    outliers = [
        str(2**63),
        str(-(2**63)),
        '"1,0"',
        "1.5d",
        "7",
        '""',
        "+",
        '"so" called',
    ]
    lines = [typical] * 20_000 + [
        [*typical[:i], v, *typical[i + 1 :]] for i, v in enumerate(outliers)
    ]
    (tmp_path / "t.csv").write_text("\n".join(map(",".join, ["abcdefgh", *lines])))
    parsed_row_counts = []
    original_widths = csv_files._widths

    def spy_widths(records_df):
        parsed_row_counts.append(records_df.count())
        return original_widths(records_df)

    monkeypatch.setattr(csv_files, "_widths", spy_widths)
    df = read_csv_typed(spark, str(tmp_path))
    expected_types = "double bigint string string bigint string string string".split()
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert df.count() == len(lines) and sum(parsed_row_counts) < len(lines) / 10


def test_batch_parsing_matches_per_field_casts(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    # Synthetic values that CSV and numeric parsers often handle inconsistently.
    texts = [
        "\ufeffmark",
        "bare\rreturn",
        '"so" called',
        '5" pipe',
        '"a\r\nb"',
        "NULL",
        '""',
        " ",
    ]
    integers = ["+7", "-0", "0" * 30 + "1", str(-(2**63)), str(2**63 - 1), '"12"', ""]
    doubles = [
        "+.5",
        "5.",
        "-0.0",
        "1e999",
        "-1E-999",
        "4.9e-324",
        "nan",
        "9007199254740993",
        "",
    ]
    lines = map(",".join, product(texts, integers, doubles, ["007"]))
    (tmp_path / "t.csv").write_bytes("\n".join(["s,i,d,code", *lines]).encode())
    actual_df = read_csv_typed(spark, str(tmp_path), overrides={"code": "int"})
    expected_df = read_csv_text(spark, str(tmp_path)).selectExpr(
        "s", "bigint(i) AS i", "nanvl(double(d), NULL) AS d", "int(code) AS code"
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert "Generate" not in final_plan(actual_df)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", []),
        ("a\n", []),
        ('a\n""\n1\n""', [(None,), (1,), (None,)]),
        ("a,b\n,", [(None, None)]),
    ],
)
def test_reads_empty_files_and_preserves_all_null_records(
    spark, tmp_path, text, expected
):
    (tmp_path / "t.csv").write_text(text)
    assert read_csv_typed(spark, str(tmp_path)).collect() == expected


def test_csv_without_multiline_fields_is_read_in_parallel(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "flat.csv").write_text("a,b\n" + '1,"x, ""y"""\n' * 1000)
    (tmp_path / "broken.csv").write_text("a,b\n" + '1,"x\ny"\n' * 1000)
    single_line_df, multiline_df = (
        read_csv_text(spark, f"{tmp_path}/{name}.csv") for name in ("flat", "broken")
    )
    assert single_line_df.select(spark_partition_id()).distinct().count() > 5
    assert single_line_df.groupBy("b").count().collect() == [('x, "y"', 1000)]
    assert multiline_df.groupBy("b").count().collect() == [("x\ny", 1000)]


@pytest.fixture(params=["128m", "24"], ids=["one split", "many splits"])
def split_size(request, configure):
    configure({"spark.sql.files.maxPartitionBytes": request.param})


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_with_multiline_fields_is_read_in_parallel(
    spark, tmp_path, configure, many_partitions, line_end
):
    texts = [*EDGE_CASE_TEXTS, "\n\n", 'x\n1,"looks like",a record\ny', None]
    records = [(str(i), texts[i % len(texts)], texts[i // 30]) for i in range(300)]
    records[7] = ("7", "a field that fills several splits\n" * 60, "\r")
    for part in (0, 1):
        with open(
            tmp_path / f"part{part}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerows([("id", "a", "b.c"), *records[part::2]])
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    df = read_csv_text(spark, str(tmp_path))
    assert df.columns == ["id", "a", "b.c"]
    assert sorted(df.collect(), key=lambda row: int(row.id)) == records
    assert df.select(spark_partition_id()).distinct().count() > 5


@pytest.mark.parametrize("last", ["x", '"a\r\nb"'], ids=["whole lines", "joined lines"])
def test_csv_parsing_is_consistent_across_read_modes(spark, tmp_path, split_size, last):
    notes = ['5" pipe', "plain", '"so" called', "note", '7" pipe', last]
    lines = ["id,note", *(f"{i},{note}" for i, note in enumerate(notes)), ""]
    (tmp_path / "one.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig") + b"\r\n")
    expected = [(str(i), note) for i, note in enumerate([*notes[:-1], last.strip('"')])]
    for strict in (True, False):
        assert (
            sorted(read_csv_text(spark, str(tmp_path), strict=strict).collect())
            == expected
        )

    (tmp_path / "two.csv").write_text("note,id\nswapped,9\n")
    with pytest.raises(DataCheckError, match="different headers"):
        read_csv_text(spark, str(tmp_path), strict=False)


def test_unclosed_quotes_raise_instead_of_merging_records(spark, tmp_path, split_size):
    (tmp_path / "open.csv").write_text('a,b\n1,"open\n' + "2,x\n" * 20)
    (tmp_path / "pair.csv").write_text('a,b\n1,"open\n' + "2,x\n" * 20 + '3,"again\n')
    with pytest.raises(DataCheckError, match="never closed"):
        read_csv_text(spark, f"{tmp_path}/open.csv", strict=False)
    with pytest.raises(PySparkException, match="MALFORMED"):
        read_csv_text(spark, f"{tmp_path}/pair.csv", strict=False).collect()


@pytest.fixture
def read_parts(spark, tmp_path, configure, monkeypatch):
    """Return a helper that writes and reads CSV parts with a one-record initial schema sample."""
    monkeypatch.setattr(csv_files, "_FIRST_LOOK_RECORDS", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})

    def write_and_read(parts: list[str]) -> list[tuple]:
        for index, part in enumerate(parts):
            (tmp_path / f"{index}.csv").write_bytes(part.encode())
        return sorted(
            map(tuple, read_csv_typed(spark, str(tmp_path)).collect()), key=repr
        )

    return write_and_read


@pytest.mark.parametrize(
    "parts, expected",
    [
        (['a,b\n1,x\n2,"y\nword,z"\n'], [(1, "x"), (2, "y\nword,z")]),
        (['a,"b\n1,c"\n2,x\n'], [(2, "x")]),
        (["a,b\nx,y\na,b\n"], [("a", "b"), ("x", "y")]),
        (["a,b\n1,x\n", "\na,b\n2,y\n"], [(1, "x"), (2, "y")]),
        (['a,b\n1,x\n\n1,x\n,""\n', "a,b\n", ""], [(1, "x"), (1, "x"), (None, None)]),
    ],
)
def test_schema_inference_respects_record_boundaries_beyond_initial_sample(
    read_parts, parts, expected
):
    assert read_parts(parts) == expected


@pytest.mark.parametrize(
    "parts, message",
    [
        (["a,b\nx,y\nx,y\n", "b,a\ny,x\n"], "different headers"),
        (["a,b\n" + "x,y\n" * 20, "\n" * 30 + "b,a\n"], "different headers"),
        (['a,b\nx,y\nx,"open\n'], "never closed"),
        (["a,b\rx,y\r"], "line feed"),
    ],
)
def test_schema_inference_rejects_malformed_files(
    read_parts, split_size, parts, message
):
    with pytest.raises(DataCheckError, match=message):
        read_parts(parts)


def test_only_first_record_is_treated_as_header(spark, tmp_path):
    (tmp_path / "t.csv").write_text("\nx,,X\n1,2,3\nx,,X\n")
    df = read_csv_text(spark, str(tmp_path))
    assert df.columns == ["x0", "_c1", "X2"]
    assert df.collect() == [("1", "2", "3"), ("x", None, "X")]


def test_extra_fields_raise_malformed_record_error(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv_typed(spark, str(tmp_path))


def test_failed_write_keeps_previous_snapshot_current(spark, tmp_path):
    location = str(tmp_path)
    previous_df = store_table(spark.range(3), location)
    with pytest.raises(PySparkException):
        store_table(spark.range(9).filter("assert_true(id < 8) IS NULL"), location)
    assert load_table(spark, location).count() == 3
    store_table(spark.range(5), location)
    assert (load_table(spark, location).count(), previous_df.count()) == (5, 3)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second and first.startswith(get_checkpoint_dir(spark))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "risk")
    results = map_concurrently(
        spark, lambda i: (i, context.getLocalProperty("team")), range(30)
    )
    assert results == [(i, "risk") for i in range(30)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda i: 1 / i, range(3))
