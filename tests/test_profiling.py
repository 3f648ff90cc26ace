"""Tests for table profiling, key integrity checks and derived reports on edge-case data."""

import csv
import json
import math

import pytest

from riskloom.errors import DataCheckError, MissingInputError
from riskloom.jobs.profiling import profile_tables, write_dictionary, write_scorecard
from riskloom.operators import comparison, duplicates, integrity, profiling
from riskloom.operators.duplicates import count_duplicate_rows
from riskloom.operators.integrity import DeclaredKeys, ForeignKey
from riskloom.sources.tables import create_local_dataframe, table_path
from tests.helpers import collect_by_key, final_plan

LARGE_INT = 2**60
KEYS = DeclaredKeys(
    primary={"people": "id", "loans": "id", "not_landed": "id"},
    foreign=[ForeignKey("loans", "id", "people"), ForeignKey("empty", "id", "people")],
)


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "people": create_local_dataframe(
            spark,
            [
                (LARGE_INT, 1.0, "a", None, 7.0, True),
                (LARGE_INT + 1, 2.0, "A", None, math.nan, False),
                (LARGE_INT + 2, 3.0, "", None, 7.0, True),
                (LARGE_INT + 3, 10.00001, None, None, None, True),
            ],
            "id bigint, amount double, grade string, blank string, fixed double, active boolean",
        ),
        "loans": create_local_dataframe(
            spark,
            [
                (LARGE_INT, 0.0),
                (LARGE_INT, -0.0),
                (9, None),
                (9, math.nan),
                (9, 1.0),
                (None, 1.0),
            ],
            "id bigint, rate double",
        ),
        "empty": create_local_dataframe(spark, [], "id bigint, note string"),
    }


@pytest.fixture(scope="module")
def profile_path(spark, tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("profiled")
    for name, df in tables.items():
        df.write.parquet(table_path(str(folder), name))
    profile_tables(
        spark, str(folder), f"{folder}/profiles", names=["loans"], keys=DeclaredKeys()
    )
    profile_tables(spark, str(folder), f"{folder}/profiles", keys=KEYS)
    return folder / "profiles"


def test_column_profile(tables):
    profile = collect_by_key(
        profiling.column_profile(tables), "table_name", "column_name"
    )

    def get_stats(table: str, column: str) -> tuple:
        row = profile[table, column]
        return row.row_count, row.null_pct, row.distinct_count, row.median_value

    assert get_stats("people", "id") == (4, 0.0, 4, float(LARGE_INT))
    assert get_stats("people", "amount") == (4, 0.0, 4, 2.5)
    assert get_stats("people", "grade") == (4, 25.0, 3, None)
    assert get_stats("people", "blank") == (4, 100.0, 0, None)
    assert get_stats("people", "active") == (4, 0.0, 2, None)
    assert get_stats("loans", "rate") == (6, 33.3333, 2, 0.5)
    assert get_stats("empty", "id") == (0, None, 0, None)


def test_column_completeness_flags_constant_columns(tables):
    constant_df = profiling.column_completeness(tables).filter("is_constant")
    expected = {
        ("people", "blank"),
        ("people", "fixed"),
        ("empty", "id"),
        ("empty", "note"),
    }
    assert collect_by_key(constant_df, "table_name", "column_name").keys() == expected


def test_approx_distinct_is_exact_at_low_cardinality(tables):
    exact, estimates = (
        collect_by_key(profile_fn(tables), "table_name", "column_name")
        for profile_fn in (profiling.column_profile, profiling.sketched_column_profile)
    )
    assert all(
        estimates[key].approx_distinct == exact[key].distinct_count for key in exact
    )


def test_top_values_skips_columns_above_cardinality_limit(spark):
    df = spark.range(500).selectExpr(
        "if(id < 50, NULL, string(id % 100)) AS just_enough",
        "if(id < 50, NULL, string(id % 101)) AS one_too_many",
        "string(NULL) AS blank",
    )
    top_values = collect_by_key(
        profiling.top_values({"t": df}), "column_name", "value_rank"
    )
    assert top_values.keys() == {("just_enough", rank) for rank in range(1, 11)}
    top_three = [top_values["just_enough", rank][3:] for rank in (1, 2, 3)]
    assert top_three == [(None, 50), ("50", 5), ("51", 5)]


def test_counts_duplicate_rows(spark, tables):
    hash_collision_df = create_local_dataframe(
        spark, [(1, None), (None, 1)], "a bigint, b bigint"
    )
    counts_df = count_duplicate_rows({**tables, "same_hash": hash_collision_df})
    assert sorted(counts_df.collect()) == [
        ("empty", 0, 0, 0),
        ("loans", 6, 4, 2),
        ("people", 4, 4, 0),
        ("same_hash", 2, 2, 0),
    ]


def test_full_row_shuffle_is_limited_to_duplicate_candidates(spark, monkeypatch):
    ids_df = spark.range(10_000).union(spark.range(10))
    wide_df = ids_df.selectExpr(
        *(f"id + {offset} AS plus_{offset}" for offset in range(8))
    )
    grouped_row_counts = []
    original_group_by = type(wide_df).groupBy

    def spy_group_by(df, *keys):
        if len(keys) == len(wide_df.columns):
            grouped_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(wide_df), "groupBy", spy_group_by)
    assert count_duplicate_rows({"t": wide_df}).collect() == [("t", 10_010, 10_000, 10)]
    assert grouped_row_counts == [20]


@pytest.mark.parametrize("limit", [1, 100], ids=["too many hashes", "few hashes"])
def test_duplicate_count_compares_wide_rows_by_value(spark, monkeypatch, limit):
    monkeypatch.setattr(duplicates, "MAX_BROADCAST_HASHES", limit)
    hash_collisions = [(1, None, None, None, None), (None, 1, None, None, None)]
    duplicate_pairs = [
        (2, 2, number, "a", "b") for number in (0.0, -0.0, None, math.nan)
    ]
    string_variants = [(3, 3, 1.0, text, None) for text in ("a", "A", "a ", "", None)]
    records = [*hash_collisions, *duplicate_pairs, *string_variants, *[(None,) * 5] * 3]
    df = create_local_dataframe(
        spark, records, "a bigint, b bigint, c double, d string, e string"
    )
    collated_df = df.selectExpr(
        "a", "b", "c", "collate(d, 'UTF8_LCASE')", "e", "0", "map(1, a) AS m"
    )
    tables = {
        "odd": df,
        "caseless": collated_df,
        "empty": df.limit(0),
        "lone": df.filter("a = 3"),
    }
    assert count_duplicate_rows(tables).collect() == [
        ("odd", 14, 10, 4),
        ("caseless", 14, 9, 5),
        ("empty", 0, 0, 0),
        ("lone", 5, 5, 0),
    ]
    _, candidates_df = duplicates._prefilter_unique_rows(df)
    assert ("Broadcast" in final_plan(candidates_df)) == (limit > 1)


def test_primary_and_foreign_keys(tables):
    pk_checks = collect_by_key(
        integrity.primary_key_check(tables, KEYS.among(tables).primary), "table_name"
    )
    assert (pk_checks["people"][2:], pk_checks["loans"][2:]) == ((0, True), (2, False))
    fk_checks = collect_by_key(
        integrity.foreign_key_orphans(tables, KEYS), "table_name"
    )
    assert (fk_checks["loans"][3:], fk_checks["empty"][3:]) == (
        (2, 2, 1.0),
        (0, 0, None),
    )


def test_join_fan_out_fails_grain_check(tables):
    people = tables["people"]
    assert integrity.require_grain(people, people, "id", "people") is people
    with pytest.raises(
        DataCheckError, match="1 value.* repeat and the row count is off by 1"
    ):
        integrity.require_grain(
            people.join(tables["loans"], "id", "left"), people, "id", "joined"
        )


def test_sentinel_breakdown_ranks_nulls_last(spark, many_partitions):
    records = [
        (9, None),
        (9, "b"),
        (9, "a"),
        (9, "z"),
        (9, "z"),
        (1, "c"),
        (None, "a"),
        (1, "a"),
    ]
    df = create_local_dataframe(spark, records, "days bigint, kind string")
    assert sorted(integrity.sentinel_breakdown(df, "days", 9, "kind").collect()) == [
        (1, "z", 2, 5, 62.5),
        (2, "a", 1, 5, 62.5),
        (3, "b", 1, 5, 62.5),
        (4, None, 1, 5, 62.5),
    ]
    assert integrity.sentinel_breakdown(df, "days", 8, "kind").isEmpty()


def test_schema_diff_detects_missing_and_reordered_columns(tables):
    people = tables["people"]
    reordered_df = people.selectExpr("amount", "id", "1 AS extra")
    diff = collect_by_key(
        comparison.schema_diff(people, reordered_df, "active"), "column_name"
    )
    assert diff["id"][1:] == ("both", 1, 2, "bigint", "bigint", False)
    assert (diff["grade"].presence, diff["extra"].presence) == (
        "train_only",
        "test_only",
    )
    assert (
        comparison.schema_diff(people, people.drop("active"), "active")
        .first()
        .features_align
    )


def test_writes_one_json_profile_per_table(profile_path):
    files = list(profile_path.glob("snapshot-000002/*/*.json"))
    documents = {
        document["table_name"]: document
        for document in map(json.load, map(open, files))
    }
    assert len(files) == len(documents) == 3
    assert documents["loans"]["primary_key"]["duplicate_key_count"] == 2
    assert documents["loans"]["foreign_keys"][0]["orphan_key_count"] == 2
    assert documents["people"]["columns"][2]["top_values"][0]["category"] == ""


def test_scorecard_requires_only_stored_profiles(spark, profile_path, tmp_path):
    scorecard = collect_by_key(
        write_scorecard(spark, str(profile_path), str(tmp_path)), "table_name"
    )
    assert scorecard["people"][1:] == (4, 0, "id", 0, None, None, "blank", 100.0, 2)
    assert scorecard["empty"][1:] == (0, 0, None, None, None, 0, None, None, 2)
    with pytest.raises(MissingInputError, match="run the profiling job first"):
        write_scorecard(spark, str(tmp_path / "nowhere"), str(tmp_path))


def test_data_dictionary_uses_description_from_last_exact_match(
    spark, profile_path, tmp_path
):
    (tmp_path / "notes.csv").write_text(
        "line_no,table_label,column_name,description\n"
        "9,people.csv,amount,superseded\n"
        '10,people.csv,amount," Größe, ""net""\n§ 4½"\n'
        "11,people.csv,GRADE,wrong case\n",
        encoding="latin-1",
    )
    df = write_dictionary(
        spark, str(profile_path), f"{tmp_path}/notes.csv", f"{tmp_path}/out"
    )
    dictionary = collect_by_key(df, "table_name", "column_name")
    assert dictionary["people", "amount"].description == ' Größe, "net"\n§ 4½'
    assert dictionary["people", "grade"].description == ""
    assert dictionary["people", "grade"].top_five == "=1, A=1, a=1, None=1"
    assert dictionary["loans", "id"][-3:] == (2, "people", 2)
    [csv_path] = tmp_path.glob("out/*/*.csv")
    with open(csv_path, encoding="utf-8", newline="") as file:
        means = {row["column_name"]: row["mean_value"] for row in csv.DictReader(file)}
    assert means["amount"] == "4.0"
