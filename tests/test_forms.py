"""Tests for raw request validation. All payloads are synthetic; some are deliberately malformed."""

import json
import random

import pytest

from riskloom.features.forms import (
    forms_to_raw_columns,
    validate_requests,
    align_to_store_schema,
)
from riskloom.features.history import HISTORY_COUNT_FEATURES
from riskloom.features.matrix import standard_store_schema
from riskloom.sources.tables import create_local_dataframe
from tests.helpers import VALID_FORM, collect_by_key

REQUEST_SCHEMA = "request_id bigint, endpoint string, payload string"


def make_form_payload(**overrides: str | None) -> str:
    """Build a payload from ``VALID_FORM`` with raw JSON overrides. ``None`` omits the field."""
    fields = {name: json.dumps(value) for name, value in VALID_FORM.items()} | overrides
    return (
        "{"
        + ", ".join(f'"{name}": {text}' for name, text in fields.items() if text)
        + "}"
    )


def validate(spark, endpoint: str, payloads) -> list:
    requests = create_local_dataframe(
        spark, [(i, endpoint, p) for i, p in enumerate(payloads)], REQUEST_SCHEMA
    )
    rows = collect_by_key(validate_requests(requests), "request_id")
    return [rows[i] for i in range(len(payloads))]


def test_payload_must_be_single_valid_json_object(spark):
    payloads = [
        *(None, "", " ", "null", "7", '"text"', "[]", '[{"sk_id_curr": 1}]'),
        *(
            '{"sk_id_curr": 1',
            '{"sk_id_curr": 1,}',
            "{'sk_id_curr': 1}",
            "{sk_id_curr: 1}",
        ),
        *(
            '{"sk_id_curr": 1} x',
            '{"sk_id_curr": 1}]',
            '{"sk_id_curr": 1}, {"sk_id_curr": 2}',
        ),
        *(
            '{"sk_id_curr": 01}',
            '{"sk_id_curr": NaN}',
            '{"sk_id_curr": 1, "note": [1,}',
        ),
        *(
            '{"sk_id_curr": 1, 2: 3}',
            '{"sk_id_curr": 1.}',
            '{"sk_id_curr": -}',
            '{"a": 1 2}',
        ),
        '{"sk_id_curr": 1},{"_end_of_payload": 0}]',
    ]
    for payload, row in zip(payloads, validate(spark, "score", payloads)):
        assert (row.bad_fields, row.is_valid) == (["payload"], False), payload


def test_fuzzed_payload_validation_matches_python_json_parser(spark):
    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    rng = random.Random(5)
    valid_payload = make_form_payload(origin='{"tags": ["a\\n", 1.5e3, null]}')
    payloads = []
    for _ in range(5000):
        offset = rng.choice(
            [0, len(valid_payload), *rng.sample(range(len(valid_payload)), 8)]
        )
        noise = "".join(rng.choices('{}[]",:\\ \n0.e-+/x\0é', k=rng.randint(0, 2)))
        payloads.append(
            valid_payload[:offset] + noise + valid_payload[offset + rng.randint(0, 2) :]
        )
    for row in validate(spark, "apply", payloads):
        assert (row.bad_fields != ["payload"]) == is_json_object(
            row.payload
        ), row.payload


def test_integer_field_parsing(spark):
    cases = {
        **{"7": 7, "7.0": 7, '"7"': 7, '"-7.00"': -7, "7e2": 700, "0.7E1": 7},
        **{"9223372036854775807": 2**63 - 1, "9223372036854775808": None, "1e19": None},
        **{
            "1e-400": None,
            "9.223372036854775808e18": None,
            "9007199254740993e0": 2**53 + 1,
        },
        **{"-9.223372036854775808E+18": -(2**63), "700e-2": 7, f"7.{'0' * 50}1": None},
        **{"1e99999999999": None, f"7.{'0' * 1200}": 7},
        **dict.fromkeys(
            ["7.5", '"7e2"', '" 7"', '"7\\n"', '""', "true", "null", "[7]", "{}"]
        ),
    }
    rows = validate(spark, "score", [f'{{"sk_id_curr": {text}}}' for text in cases])
    for (text, expected), row in zip(cases.items(), rows):
        assert row.form.sk_id_curr == expected, text
        assert row.bad_fields == ([] if expected else ["sk_id_curr"]), text


def test_field_names_match_exactly_and_duplicate_keys_use_last_value(spark):
    payloads = [
        '{"SK_ID_CURR": 1}',
        "{}",
        '{"sk_id_curr": 1, "sk_id_curr": null}',
        '{"sk_id_curr": "x", "sk_id_curr": 2}',
        '\n{"other": {"sk_id_curr": 9, "a": 1, "a": 2}, "sk\\u005fid_curr": 3}\t',
    ]
    rows = validate(spark, "score", payloads)
    assert [row.form.sk_id_curr for row in rows] == [None, None, None, 2, 3]
    assert [row.bad_fields for row in rows] == [["sk_id_curr"]] * 3 + [[]] * 2


def test_reports_all_invalid_fields(spark):
    cases = [
        (make_form_payload(), []),
        (
            make_form_payload(amt_credit='"-12.5"', age_years="0", amt_annuity="1.5e3"),
            [],
        ),
        (
            make_form_payload(
                name_housing_type='"House \\/ apartment"', remark='"extra"'
            ),
            [],
        ),
        (make_form_payload(serial="9" * 1200, is_employed="1.0"), []),
        (
            make_form_payload(amt_credit='"12,5"', age_years=None),
            ["age_years", "amt_credit"],
        ),
        (
            make_form_payload(amt_credit='"NaN"', amt_annuity="true"),
            ["amt_annuity", "amt_credit"],
        ),
        (make_form_payload(amt_credit='{"a": 1, "a": 2}'), ["amt_credit"]),
        (
            make_form_payload(code_gender='"f"', flag_own_car='"Y "'),
            ["code_gender", "flag_own_car"],
        ),
        (
            make_form_payload(code_gender='"\\"F\\""', cnt_children="1.5"),
            ["cnt_children", "code_gender"],
        ),
        (make_form_payload(years_employed=None), ["years_employed"]),
        (make_form_payload(is_employed='"OFF"', years_employed=None), []),
        (make_form_payload(is_employed="0", years_employed="null"), []),
        (
            make_form_payload(is_employed="false", years_employed='"some"'),
            ["years_employed"],
        ),
        (make_form_payload(is_employed="2", years_employed=None), ["is_employed"]),
    ]
    rows = validate(spark, "apply", [payload for payload, _ in cases])
    assert [row.bad_fields for row in rows] == [expected for _, expected in cases]


def test_filters_out_unsupported_endpoints(spark):
    assert validate_requests(
        create_local_dataframe(spark, [(1, "batch", None)], REQUEST_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    "is_employed, days", [('"Yes"', -2.5 * 365.25), ("false", 365_243)]
)
def test_form_maps_to_store_schema_with_empty_history(spark, is_employed, days):
    payload = make_form_payload(
        is_employed=is_employed, years_employed="2.5", age_years="33.3"
    )
    validated = validate_requests(
        create_local_dataframe(spark, [(1, "apply", payload)], REQUEST_SCHEMA)
    )
    raw = forms_to_raw_columns(validated, ["request_id"])
    row = (
        align_to_store_schema(raw, standard_store_schema(), ["request_id"])
        .first()
        .asDict()
    )
    assert list(row) == ["request_id", *standard_store_schema().names]
    assert (row["days_birth"], row["days_employed"]) == (-33.3 * 365.25, days)
    assert row["ext_source_1"] == row["ext_source_2"] == row["ext_source_3"] == 0.65
    for name in row.keys() - set(raw.columns):
        assert row[name] == (0 if name in HISTORY_COUNT_FEATURES else None)
