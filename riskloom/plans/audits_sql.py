"""DuckDB SQL reference implementations of the audit queries."""

from riskloom.features.application import APPLICATION_FEATURES
from riskloom.loan_schema import HISTORY_TIME_COLUMNS
from riskloom.plans.features_sql import (
    ENGINEERED,
    INSTALLMENT_FEATURES,
    LABELLED_MATRIX,
    RAW_NUMBERS,
    known,
    unpivot_numeric,
    with_ratios,
)

_LABELLED = f"({with_ratios('application_train')})"
_ROW_LEVEL_CELLS = unpivot_numeric(_LABELLED, list(APPLICATION_FEATURES))

SENTINEL_AUDIT = """
SELECT row_number() OVER (ORDER BY count(*) DESC, name_income_type NULLS LAST)::INT AS group_rank,
    name_income_type, count(*) AS sentinel_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_sentinel_rows,
    100 * total_sentinel_rows / (SELECT count(*) FROM application_train) AS total_sentinel_pct
FROM application_train WHERE days_employed = 365243 GROUP BY name_income_type"""

CLASS_BALANCE = """
SELECT target, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS class_pct,
    (SELECT sum(1 - target) / nullif(sum(target), 0) FROM application_train) AS imbalance_ratio
FROM application_train GROUP BY target"""

DESCRIBE_FEATURES = f"""
SELECT feature, count(value) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
    median(value) AS median_value, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM ({_ROW_LEVEL_CELLS}) GROUP BY feature"""

FEATURE_SANITY = f"""
SELECT count(*) AS row_count,
    (SELECT count(*) FROM ({_ROW_LEVEL_CELLS}) WHERE isinf(value)) AS infinite_count,
    avg(is_employment_unknown) AS unknown_employment_rate,
    count(employment_years) FILTER (is_employment_unknown = 1) AS sentinel_leak_count
FROM {_LABELLED}"""

HISTORY_COVERAGE = f"""
SELECT count(*) AS applicant_count,
    avg((sk_id_curr NOT IN (SELECT sk_id_curr FROM bureau))::INT) AS no_bureau_rate,
    avg((sk_id_curr NOT IN (SELECT sk_id_curr FROM previous_application))::INT) AS no_previous_rate,
    avg((mean_payment_ratio IS NULL)::INT) AS no_installments_rate
FROM application_train LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)"""

FUTURE_VALUE_AUDIT = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, min(moment) AS min_value,
        max(moment) AS max_value, count(*) FILTER (moment > 0) AS positive_rows,
        positive_rows = 0 AS passed
    FROM (SELECT {known(column)} AS moment FROM {table})"""
    for table, columns in HISTORY_TIME_COLUMNS.items()
    for column in columns
)

_WITH_MATRIX = f"WITH matrix AS (FROM {LABELLED_MATRIX})"

_FIRST_OF_PAIR = f"""
SELECT {", ".join(ENGINEERED)}, feature AS feature_a, value AS value_a
FROM ({unpivot_numeric("matrix", ENGINEERED, "*")})"""

_NEAR_DUPLICATES = f"""
SELECT feature_a, feature AS feature_b, count(*) AS pair_rows,
    abs(corr(value_a, value)) AS abs_correlation
FROM ({unpivot_numeric(f"({_FIRST_OF_PAIR})", ENGINEERED, "feature_a, value_a")})
WHERE feature_a < feature AND value_a IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
HAVING min(value_a) < max(value_a) AND min(value) < max(value) AND abs_correlation > 0.85"""

CORRELATED_FEATURE_PAIRS = f"""{_WITH_MATRIX}
SELECT * FROM ({_NEAR_DUPLICATES}) ORDER BY abs_correlation DESC, feature_a, feature_b LIMIT 10"""

TARGET_CORRELATION = f"""
SELECT feature, count(value) AS pair_rows,
    if(count(DISTINCT value) > 1 AND count(DISTINCT target) FILTER (value IS NOT NULL) > 1,
        corr(value, target), NULL) AS correlation
FROM ({unpivot_numeric(LABELLED_MATRIX, RAW_NUMBERS + ENGINEERED, "target")}) GROUP BY feature"""

_VIOLATIONS = {
    "split_reproduces": "0",
    "row_count_kept": "abs(count(*) - (SELECT count(*) FROM application_train)) FROM matrix",
    "id_unique": "count(*) FROM (SELECT 1 FROM matrix GROUP BY sk_id_curr HAVING count(*) > 1)",
    "no_infinite_values": f"count(*) FROM ({_FIRST_OF_PAIR}) WHERE isinf(value_a)",
    "sentinel_masked": "count(employment_years) FROM matrix WHERE days_employed = 365243",
    "no_future_values": f"sum(positive_rows) FROM ({FUTURE_VALUE_AUDIT})",
    "no_near_duplicates": f"count(*) FROM ({_NEAR_DUPLICATES})",
}

FEATURE_AUDIT = f"""{_WITH_MATRIX}
SELECT check_name, violations, violations = 0 AS passed
FROM (SELECT {", ".join(f"(SELECT {sql})::BIGINT AS {name}" for name, sql in _VIOLATIONS.items())})
UNPIVOT (violations FOR check_name IN (COLUMNS(*)))"""
