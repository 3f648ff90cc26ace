"""The validation and scoring queries in DuckDB SQL."""

from riskloom.features.forms import (
    AMOUNT_FIELDS,
    CATEGORY_OPTIONS,
    CREDIT_STANDING_SCORES,
)
from riskloom.features.history import HISTORY_FEATURES
from riskloom.plans.evaluation_sql import (
    rank_sum_auc,
    threshold_metrics,
    recall_floor_thresholds,
)
from riskloom.plans.features_sql import (
    ENGINEERED,
    HISTORY_LIST,
    MATERIALIZE_FEATURE_STORE,
    MATRIX,
    RAW_NUMBER_LIST,
    RAW_NUMBERS,
    RAW_TEXT_LIST,
    known,
    unpivot_numeric,
    unpivot_text,
    with_ratios,
)

PRODUCTION_VERSION = """(
    SELECT model_version FROM model_versions WHERE promoted_at IS NOT NULL
    ORDER BY promoted_at DESC, model_version DESC LIMIT 1)"""

_DECISION = """probability, probability >= 0.485::DOUBLE AS is_high_risk,
    if(probability IS NULL, NULL, 0.485::DOUBLE) AS threshold"""


def _version_scores(source: str, key: str) -> str:
    """Build a subquery of ``key``, ``model_version`` and ``probability`` per row and scorecard."""
    return f"""(
    WITH scored_rows AS (FROM {source})
    SELECT {key}, model_version, 1 / (1 + exp(-sum(term ORDER BY term))) AS probability FROM (
        SELECT {key}, unnest((
            SELECT list(struct_pack(model_version, term := intercept)) FROM model_versions),
            recursive := true)
        FROM scored_rows
        UNION ALL SELECT {key}, model_version,
            {known("(weight * (value - center) / if(spread = 0, 1, spread))")}
        FROM ({unpivot_numeric("scored_rows", RAW_NUMBERS + ENGINEERED, key)})
        JOIN (SELECT model_version, unnest(numeric_terms, recursive := true) FROM model_versions)
        USING (feature)
        UNION ALL SELECT {key}, model_version, {known("weight")}
        FROM ({unpivot_text("scored_rows", key)})
        JOIN (SELECT model_version, unnest(category_terms, recursive := true) FROM model_versions)
        USING (feature)
        WHERE value = category OR (value IS NULL AND is_default))
    GROUP BY ALL)"""


def _parse_number(field: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(body->>'{field}', '[+-]?[0-9]+([.][0-9]+)?')
        THEN (body->>'{field}')::DOUBLE END"""


def _parse_integer(field: str) -> str:
    return f"CASE WHEN ({_parse_number(field)}) % 1 = 0 THEN try_cast(body->>'{field}' AS BIGINT) END"


def _parse_enum(field: str, options: list[str]) -> str:
    return f"CASE WHEN list_contains({options}, body->>'{field}') THEN body->>'{field}' END"


_APPLY_FIELDS = {
    **{
        field: _parse_number(field)
        for field in (*AMOUNT_FIELDS, "age_years", "years_employed")
    },
    **{
        field: _parse_enum(field, list(options))
        for field, options in CATEGORY_OPTIONS.items()
    },
    "credit_standing": _parse_enum("credit_standing", list(CREDIT_STANDING_SCORES)),
    "cnt_children": _parse_integer("cnt_children"),
    "is_employed": """CASE
        WHEN lower(body->>'is_employed') IN ('true', 'yes', 'on', 't', 'y', '1') THEN true
        WHEN lower(body->>'is_employed') IN ('false', 'no', 'off', 'f', 'n', '0') THEN false END""",
}
_EXCUSED = {
    "years_employed": "is_employed IS NOT TRUE AND (body->>'years_employed') IS NULL"
}
_TYPED_FIELDS = ", ".join(
    f"{value} AS {field}" for field, value in _APPLY_FIELDS.items()
)
_FAULTS = ", ".join(
    f"if({field} IS NULL AND NOT ({_EXCUSED.get(field, 'false')}), '{field}', NULL)"
    for field in _APPLY_FIELDS
)

_FORMS = f"""(
    SELECT *, list_sort(list_distinct(CASE WHEN body IS NULL THEN ['payload']
            WHEN endpoint = 'score' THEN [if(applicant IS NULL, 'sk_id_curr', NULL)]
            ELSE [{_FAULTS}] END)) AS bad_fields,
        len(bad_fields) = 0 AS is_valid
    FROM (
        SELECT *, {_parse_integer("sk_id_curr")} AS applicant, {_TYPED_FIELDS}
        FROM (
            SELECT request_id, received_at, endpoint,
                CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]')
                    THEN payload END AS body
            FROM scoring_requests WHERE endpoint IN ('score', 'apply'))))"""

RISK_DECISIONS = f"""
SELECT sk_id_curr, model_name, scored_at, {known("probability")} AS probability,
    {known("probability")} >= 0.485::DOUBLE AS is_high_risk, 0.485::DOUBLE AS threshold
FROM outside_scores"""

VALIDATE_REQUESTS = f"SELECT request_id, endpoint, is_valid, bad_fields FROM {_FORMS}"

APPLICATION_FORM_TO_RAW = f"""
SELECT request_id, {", ".join(AMOUNT_FIELDS)}, -age_years * 365.25 AS days_birth,
    if(is_employed, -years_employed * 365.25, 365243) AS days_employed,
    cnt_children, {", ".join(CATEGORY_OPTIONS)},
    (MAP {CREDIT_STANDING_SCORES})[credit_standing]::DOUBLE AS ext_source_1,
    ext_source_1 AS ext_source_2, ext_source_1 AS ext_source_3
FROM {_FORMS} WHERE endpoint = 'apply' AND is_valid"""

_NO_HISTORY = ", ".join(
    f"{0 if name.endswith('_count') else 'NULL'}::DOUBLE AS {name}"
    for name in HISTORY_FEATURES
)
_WIDENED_FORMS = f"""(
    SELECT *, {_NO_HISTORY}
    FROM ({APPLICATION_FORM_TO_RAW} UNION ALL BY NAME FROM application_test WHERE false))"""

NEW_APPLICANT_FEATURES = f"""
SELECT request_id, {RAW_NUMBER_LIST} AS raw_numbers, {RAW_TEXT_LIST} AS raw_texts,
    {HISTORY_LIST} AS history_numbers
FROM {_WIDENED_FORMS}"""

_FORM_SCORES = _version_scores(f"({with_ratios(_WIDENED_FORMS)})", "request_id")
_APPLICANT_SCORES = _version_scores(MATRIX, "sk_id_curr")

SCORE_NEW_APPLICANTS = f"""
SELECT request_id, {_DECISION}, if(is_valid, NULL, 'invalid') AS error
FROM {_FORMS}
LEFT JOIN (FROM {_FORM_SCORES} WHERE model_version = {PRODUCTION_VERSION}) USING (request_id)
WHERE endpoint = 'apply'"""

FEATURE_LOOKUP = f"""
SELECT request_id, sk_id_curr, raw_numbers IS NOT NULL AS is_found,
    raw_numbers, raw_texts, history_numbers
FROM scoring_requests LEFT JOIN ({MATERIALIZE_FEATURE_STORE}) USING (sk_id_curr)
WHERE endpoint = 'batch'"""

SCORE_ALL_APPLICANTS = f"""
SELECT sk_id_curr, model_version, {_DECISION}
FROM {_APPLICANT_SCORES} WHERE model_version = {PRODUCTION_VERSION}"""

SCORE_REQUEST_STREAM = f"""
WITH requests AS (
    SELECT request_id, endpoint, is_valid, if(endpoint = 'score', applicant, NULL) AS sk_id_curr,
        model_version
    FROM {_FORMS} ASOF LEFT JOIN (
        SELECT promoted_at, max(model_version) AS model_version FROM model_versions
        WHERE promoted_at IS NOT NULL GROUP BY ALL) ON received_at >= promoted_at)
SELECT request_id, endpoint, sk_id_curr, if(error IS NULL, model_version, NULL) AS model_version,
    {_DECISION}, error
FROM (
    SELECT requests.*, coalesce(stored.probability, form.probability) AS probability,
        CASE WHEN NOT is_valid THEN 'invalid'
            WHEN sk_id_curr NOT IN (SELECT sk_id_curr FROM {MATRIX}) THEN 'not_found'
            WHEN model_version IS NULL THEN 'no_model' END AS error
    FROM requests
    LEFT JOIN {_APPLICANT_SCORES} stored USING (sk_id_curr, model_version)
    LEFT JOIN {_FORM_SCORES} form USING (request_id, model_version))"""

PROMOTION_REVIEW = f"""
WITH cases AS (
    SELECT model_version, probability, target, probability >= 0.485::DOUBLE AS flagged,
        bool_or(flagged) FILTER (model_version = {PRODUCTION_VERSION})
            OVER (PARTITION BY sk_id_curr) AS was_flagged
    FROM {_APPLICANT_SCORES} JOIN application_train USING (sk_id_curr))
SELECT model_version, model_version IS NOT DISTINCT FROM {PRODUCTION_VERSION} AS is_production,
    roc_auc, "precision", recall, flagged_rate, newly_flagged, newly_passed
FROM ({rank_sum_auc("cases", "model_version")})
JOIN (
    SELECT model_version, {threshold_metrics("0.485::DOUBLE")},
        sum((flagged > was_flagged)::INT)::BIGINT AS newly_flagged,
        sum((flagged < was_flagged)::INT)::BIGINT AS newly_passed
    FROM cases GROUP BY model_version) USING (model_version)"""

EXPLAIN_DECISIONS = f"""
WITH matrix AS (FROM {MATRIX}),
scorecard AS (FROM model_versions WHERE model_version = {PRODUCTION_VERSION}),
effects AS (
    SELECT sk_id_curr, is_labelled, feature, coalesce(sum(term), 0) AS effect FROM (
        SELECT sk_id_curr, is_labelled, feature,
            {known("(weight * (value - center) / if(spread = 0, 1, spread))")} AS term
        FROM ({unpivot_numeric("matrix", RAW_NUMBERS + ENGINEERED, "sk_id_curr, is_labelled")})
        JOIN (SELECT unnest(numeric_terms, recursive := true) FROM scorecard) USING (feature)
        UNION ALL SELECT sk_id_curr, is_labelled, feature,
            if(value = category OR (value IS NULL AND is_default), {known("weight")}, 0)
        FROM ({unpivot_text("matrix", "sk_id_curr, is_labelled")})
        JOIN (SELECT unnest(category_terms, recursive := true) FROM scorecard) USING (feature))
    GROUP BY ALL),
means AS (SELECT feature, avg(effect) AS mean FROM effects WHERE is_labelled GROUP BY feature)
SELECT sk_id_curr, feature, effect - mean AS contribution,
    (SELECT intercept FROM scorecard) + (SELECT sum(mean) FROM means) AS base_value, is_high_risk,
    if(is_high_risk AND round(effect - mean, 6) > 0, row_number() OVER (
        PARTITION BY sk_id_curr ORDER BY round(effect - mean, 6) DESC, feature), NULL)::INT
        AS reason_rank
FROM effects JOIN means USING (feature) JOIN ({SCORE_ALL_APPLICANTS}) USING (sk_id_curr)"""

FAIRNESS_AUDIT = f"""
WITH members AS (
    UNPIVOT (
        SELECT target, probability, is_high_risk::INT AS flagged, code_gender, name_education_type,
            name_family_status, (10 * floor(age_years / 10))::BIGINT::VARCHAR AS age_decade
        FROM ({with_ratios("application_train")}) JOIN ({SCORE_ALL_APPLICANTS}) USING (sk_id_curr))
    ON code_gender, name_education_type, name_family_status, age_decade
    INTO NAME attribute VALUE group_value),
figures AS (
    SELECT attribute, group_value, count(*) AS applicant_count, avg(target) AS positive_rate,
        avg(probability) AS mean_probability, avg(flagged) AS flagged_rate,
        avg(flagged) FILTER (target = 1) AS recall,
        avg(flagged) FILTER (target = 0) AS false_positive_rate,
        row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, group_value) = 1
            AS is_benchmark
    FROM members GROUP BY attribute, group_value)
SELECT own.*, (1 - own.flagged_rate) / nullif(1 - largest.flagged_rate, 0) AS impact_ratio,
    list_sort([abs(own.recall - largest.recall),
        abs(own.false_positive_rate - largest.false_positive_rate)], 'DESC', 'NULLS FIRST')[1]
        AS odds_gap,
    threshold AS group_threshold
FROM figures own
LEFT JOIN ({recall_floor_thresholds("members", "attribute, group_value")}) USING (attribute, group_value)
JOIN figures largest ON largest.attribute = own.attribute AND largest.is_benchmark"""
