"""Validate JSON scoring requests and convert application forms to features.

Each request has an ``endpoint`` and a raw JSON ``payload``. A 'score' request identifies an
existing applicant; an 'apply' request describes a new applicant with no stored data.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, size, struct
from pyspark.sql.types import StructType

from riskloom.features.history import HISTORY_COUNT_FEATURES
from riskloom.functions import json_fields, sql_text
from riskloom.loan_schema import APPLICANT_ID, DAYS_PER_YEAR, NOT_APPLICABLE_DAYS

BATCH, SCORE, APPLY = "batch", "score", "apply"

# External score imputed for each self-reported credit standing.
CREDIT_STANDING_SCORES = {"poor": 0.15, "fair": 0.35, "good": 0.65, "excellent": 0.85}
EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")

AMOUNT_FIELDS = ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price")
# Allowed values for categorical fields that map to model inputs of the same name.
CATEGORY_OPTIONS = {
    "code_gender": ("F", "M"),
    "name_education_type": (
        "Secondary / secondary special",
        "Higher education",
        "Incomplete higher",
        "Lower secondary",
        "Academic degree",
    ),
    "name_family_status": (
        "Married",
        "Single / not married",
        "Civil marriage",
        "Separated",
        "Widow",
    ),
    "name_housing_type": (
        "House / apartment",
        "With parents",
        "Municipal apartment",
        "Rented apartment",
        "Office apartment",
        "Co-op apartment",
    ),
    "flag_own_car": ("Y", "N"),
    "flag_own_realty": ("Y", "N"),
}

# Form fields and their parsers, keyed by endpoint.
FORM_FIELD_PARSERS: Mapping[str, Mapping[str, Callable[[Column], Column]]] = {
    SCORE: {APPLICANT_ID: json_fields.whole_number},
    APPLY: {
        **dict.fromkeys(
            (*AMOUNT_FIELDS, "age_years", "years_employed"), json_fields.number
        ),
        "cnt_children": json_fields.whole_number,
        "is_employed": json_fields.truth_value,
        **{
            field: partial(json_fields.choice, options=options)
            for field, options in {
                **CATEGORY_OPTIONS,
                "credit_standing": CREDIT_STANDING_SCORES,
            }.items()
        },
    },
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return 'score' and 'apply' requests with a typed ``form``, ``bad_fields`` and ``is_valid``.

    ``bad_fields`` lists the missing, null or invalid fields, or just 'payload' if the payload is
    not a JSON object. Extra fields are ignored and value ranges are not checked. Malformed
    payloads never raise an error.
    """
    parsers = {
        field: parse
        for form in FORM_FIELD_PARSERS.values()
        for field, parse in form.items()
    }
    tokens = json_fields.extract_json_tokens(col("payload"), list(parsers))
    form = struct(
        *(parse(col(f"_tokens.{f}")).alias(f) for f, parse in parsers.items())
    )
    when_clauses = " ".join(
        f"WHEN endpoint = '{endpoint}' THEN {_invalid_fields_sql(fields)}"
        for endpoint, fields in FORM_FIELD_PARSERS.items()
    )
    bad_fields = expr(
        f"CASE WHEN _tokens IS NULL THEN array('payload') {when_clauses} END"
    )
    return (
        requests.filter(col("endpoint").isin(*FORM_FIELD_PARSERS))
        # The explode generator blocks predicate pushdown, so filters don't re-parse the payload.
        .withColumn("_tokens", explode(array(tokens)))
        .withColumn("form", explode(array(form)))
        .withColumn("bad_fields", bad_fields)
        .withColumn("is_valid", size("bad_fields") == 0)
        .drop("_tokens")
    )


def _invalid_fields_sql(fields: Mapping[str, object]) -> str:
    conditions = {field: f"form.{field} IS NULL" for field in sorted(fields)}
    if "years_employed" in conditions:
        is_provided = "coalesce(_tokens.years_employed, 'null') != 'null'"
        conditions["years_employed"] += f" AND (form.is_employed OR {is_provided})"
    checks_sql = ", ".join(
        f"if({cond}, '{field}', NULL)" for field, cond in conditions.items()
    )
    return f"array_compact(array({checks_sql}))"


def forms_to_raw_columns(valid_forms: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Map valid 'apply' forms to raw application columns, passing through ``keep_cols``.

    Years are converted to day offsets without rounding, so they round-trip to the submitted values.
    """
    scores_sql = ", ".join(
        f"'{standing}', {score}D" for standing, score in CREDIT_STANDING_SCORES.items()
    )
    return valid_forms.selectExpr(
        *keep_cols,
        *(f"form.{field}" for field in AMOUNT_FIELDS),
        f"-form.age_years * {DAYS_PER_YEAR}D AS days_birth",
        f"""if(form.is_employed, -form.years_employed * {DAYS_PER_YEAR}D, {NOT_APPLICABLE_DAYS}D)
            AS days_employed""",
        *(f"form.{field}" for field in ("cnt_children", *CATEGORY_OPTIONS)),
        *(
            f"map({scores_sql})[form.credit_standing] AS {column}"
            for column in EXTERNAL_SCORE_COLUMNS
        ),
    )


def align_to_store_schema(
    df: DataFrame, store_schema: StructType, keep_cols: list[str]
) -> DataFrame:
    """Align ``df`` to the feature store schema, treating each row as an applicant with no history.

    Missing history counts default to 0 and other missing columns to null. Existing columns keep
    their values and types.
    """
    existing_cols = set(df.columns)

    def build_column_sql(name: str, data_type: str) -> str:
        if name in existing_cols:
            return sql_text.name(name)
        default = "0" if name in HISTORY_COUNT_FEATURES else "NULL"
        return f"CAST({default} AS {data_type}) AS {sql_text.name(name)}"

    feature_fields = (
        field for field in store_schema if field.name not in (APPLICANT_ID, *keep_cols)
    )
    return df.selectExpr(
        *keep_cols,
        *(
            build_column_sql(field.name, field.dataType.simpleString())
            for field in feature_fields
        ),
    )
