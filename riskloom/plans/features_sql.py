"""The feature queries in DuckDB SQL."""

from pyspark.sql.types import StringType

from riskloom.features.application import APPLICATION_FEATURES, SOURCE_COLUMNS
from riskloom.features.history import HISTORY_FEATURES
from riskloom.loan_schema import APPLICATION_SCHEMA

RAW_TEXTS = [
    field.name for field in APPLICATION_SCHEMA if field.dataType == StringType()
]
RAW_NUMBERS = [name for name in APPLICATION_SCHEMA.names if name not in RAW_TEXTS]
ENGINEERED = [*APPLICATION_FEATURES, *HISTORY_FEATURES]


def known(column: str) -> str:
    """Build a SQL expression that casts ``column`` to double and replaces NaN with null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def unpivot_numeric(source: str, columns: list[str], keep: str = "sk_id_curr") -> str:
    """Build a query that unpivots numeric columns to long format.

    Each row has the ``keep`` columns, ``feature``, ``place`` (1-based position) and ``value``.
    """
    return _unpivot(source, columns, [known(column) for column in columns], keep)


def unpivot_text(source: str, keep: str = "sk_id_curr") -> str:
    """Build a query that unpivots the raw string columns to the ``unpivot_numeric`` layout."""
    return _unpivot(source, RAW_TEXTS, RAW_TEXTS, keep)


def _unpivot(source: str, columns: list[str], value_exprs: list[str], keep: str) -> str:
    return f"""SELECT {keep}, unnest({columns}) AS feature,
        unnest(range(1, {len(columns) + 1})) AS place, unnest([{", ".join(value_exprs)}]) AS value
        FROM {source}"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"CASE WHEN isfinite({numerator} / {denominator}) THEN {numerator} / {denominator} END"


def with_ratios(source: str) -> str:
    """Build a query that adds the row-level application features to ``source``."""
    return f"""SELECT *,
        {_safe_divide("amt_credit", "amt_income_total")} AS credit_to_income,
        {_safe_divide("amt_annuity", "amt_income_total")} AS annuity_to_income,
        {_safe_divide("amt_credit", "amt_annuity")} AS credit_to_annuity,
        {_safe_divide("amt_goods_price", "amt_credit")} AS goods_price_to_credit,
        -days_birth / 365.25::DOUBLE AS age_years,
        -nullif(days_employed, 365243) / 365.25::DOUBLE AS employment_years,
        coalesce(days_employed = 365243, false)::INT AS is_employment_unknown,
        {_safe_divide("employment_years", "age_years")} AS employment_to_age_ratio
    FROM {source}"""


RAW_NUMBER_LIST = f"[{', '.join(RAW_NUMBERS)}]::DOUBLE[]"
RAW_TEXT_LIST = f"[{', '.join(RAW_TEXTS)}]"
HISTORY_LIST = f"[{', '.join(HISTORY_FEATURES)}]::DOUBLE[]"

APPLICATIONS = """(
    SELECT * EXCLUDE (target), true AS is_labelled FROM application_train
    UNION ALL BY NAME SELECT *, false AS is_labelled FROM application_test)"""

APPLICANT_SPINE = f"SELECT DISTINCT sk_id_curr FROM {APPLICATIONS}"

UNION_APPLICATIONS = "FROM application_train UNION ALL BY NAME FROM application_test"

BASIC_FEATURES = with_ratios(
    f"(SELECT sk_id_curr, {', '.join(SOURCE_COLUMNS)} FROM {APPLICATIONS})"
)

DELINQUENT_MONTHS = """
SELECT sk_id_curr, count(*) AS bureau_balance_bad_month_count
FROM bureau JOIN bureau_balance USING (sk_id_bureau)
WHERE regexp_full_match(status, '[1-5]') GROUP BY ALL"""

BUREAU_FEATURES = f"""
SELECT * REPLACE (coalesce(bureau_balance_bad_month_count, 0) AS bureau_balance_bad_month_count),
    {_safe_divide("bureau_total_debt_sum", "bureau_total_credit_sum")} AS bureau_debt_to_credit_ratio
FROM (
    SELECT sk_id_curr, count(*) AS bureau_credit_count,
        count(*) FILTER (credit_active = 'Active') AS bureau_active_credit_count,
        sum({known("amt_credit_sum")}) AS bureau_total_credit_sum,
        sum({known("amt_credit_sum_debt")}) AS bureau_total_debt_sum,
        max(credit_day_overdue) AS bureau_max_days_overdue,
        sum(cnt_credit_prolong)::BIGINT AS bureau_credit_prolong_count
    FROM bureau GROUP BY ALL
) LEFT JOIN ({DELINQUENT_MONTHS}) USING (sk_id_curr)"""

PREVIOUS_APPLICATION_FEATURES = f"""
SELECT sk_id_curr, count(*) AS prev_application_count,
    count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count,
    avg({known("amt_credit")}) AS prev_mean_credit, max({known("amt_credit")}) AS prev_max_credit,
    avg({_safe_divide("amt_application", "amt_credit")}) AS prev_application_to_credit_ratio,
    prev_refused_count / prev_application_count AS prev_refused_rate
FROM previous_application GROUP BY sk_id_curr"""

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr, count(*) AS installment_count,
    count(*) FILTER ({known("days_entry_payment")} > days_instalment) AS late_payment_count,
    avg({_safe_divide("amt_payment", "amt_instalment")}) AS mean_payment_ratio,
    late_payment_count / installment_count AS late_payment_rate
FROM installments_payments GROUP BY sk_id_curr"""

CREDIT_CARD_FEATURES = f"""
SELECT sk_id_curr, max(sk_dpd) AS cc_max_dpd,
    avg({_safe_divide("amt_balance", "amt_credit_limit_actual")}) AS cc_mean_utilization
FROM credit_card_balance GROUP BY ALL"""

POS_FEATURES = """
SELECT sk_id_curr, max(sk_dpd) AS pos_max_dpd FROM pos_cash_balance GROUP BY ALL"""

PAYMENT_BEHAVIOR_FEATURES = f"""
SELECT * FROM ({INSTALLMENT_FEATURES})
FULL JOIN ({POS_FEATURES}) USING (sk_id_curr)
FULL JOIN ({CREDIT_CARD_FEATURES}) USING (sk_id_curr)"""

_ZERO_FILLED = ", ".join(
    f"coalesce({name}, 0) AS {name}" if name.endswith("_count") else name
    for name in HISTORY_FEATURES
)
HISTORICAL_FEATURES = f"""
SELECT sk_id_curr, {_ZERO_FILLED}
FROM ({APPLICANT_SPINE})
LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({PREVIOUS_APPLICATION_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({PAYMENT_BEHAVIOR_FEATURES}) USING (sk_id_curr)"""

# One row per application, with a column per feature and an ``is_labelled`` flag.
MATRIX = f"""(
    SELECT * FROM ({with_ratios(APPLICATIONS)}) JOIN ({HISTORICAL_FEATURES}) USING (sk_id_curr))"""
LABELLED_MATRIX = f"""(
    SELECT * FROM ({with_ratios("application_train")})
    LEFT JOIN ({HISTORICAL_FEATURES}) USING (sk_id_curr))"""

FEATURE_MATRIX = f"""
SELECT sk_id_curr, {RAW_NUMBER_LIST} AS raw_numbers, {RAW_TEXT_LIST} AS raw_texts,
    {", ".join(APPLICATION_FEATURES)}, {HISTORY_LIST} AS history_numbers
FROM {MATRIX}"""

MATERIALIZE_FEATURE_STORE = f"""
SELECT sk_id_curr, raw_numbers, raw_texts, history_numbers FROM ({FEATURE_MATRIX})"""
