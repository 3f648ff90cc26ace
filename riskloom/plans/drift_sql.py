"""DuckDB SQL reference implementations of the drift queries."""

from riskloom.plans.features_sql import (
    APPLICATIONS,
    ENGINEERED,
    MATRIX,
    RAW_NUMBERS,
    unpivot_numeric,
    unpivot_text,
)
from riskloom.plans.scoring_sql import PRODUCTION_VERSION, SCORE_ALL_APPLICANTS


def _value_shares(relation: str, by: str) -> str:
    """Build SQL for each value's count and proportion per population, split on ``is_baseline``."""
    return f"""(
        SELECT *, before / nullif(sum(before) OVER (PARTITION BY {by}), 0) AS p,
            after / nullif(sum(after) OVER (PARTITION BY {by}), 0) AS q
        FROM (
            SELECT {by}, value, count(value) FILTER (is_baseline) AS before,
                count(value) FILTER (NOT is_baseline) AS after
            FROM {relation} GROUP BY ALL))"""


def _wasserstein(relation: str, by: str) -> str:
    return f"""(
        SELECT *, distance / greatest(deviation, 0.001) AS drift_score FROM (
            SELECT {by}, count(value) AS distinct_count, sum(before)::BIGINT AS baseline_count,
                sum(after)::BIGINT AS current_count, sum(abs(lead_of_p) * step) AS distance
            FROM (
                SELECT *, sum(p - q) OVER upward AS lead_of_p,
                    coalesce(lead(value) OVER upward - value, 0) AS step
                FROM {_value_shares(relation, by)} WINDOW upward AS (PARTITION BY {by} ORDER BY value))
            GROUP BY ALL)
        JOIN (
            SELECT {by}, stddev_pop(value) FILTER (is_baseline) AS deviation,
                avg(value) FILTER (is_baseline) AS baseline_mean,
                avg(value) FILTER (NOT is_baseline) AS current_mean
            FROM {relation} GROUP BY ALL) USING ({by}))"""


def _jensen_shannon(relation: str, by: str) -> str:
    return f"""(
        SELECT {by}, count(value) AS distinct_count, sum(before)::BIGINT AS baseline_count,
            sum(after)::BIGINT AS current_count,
            sqrt(abs(sum(p * ln(if(p > 0, 2 * p / (p + q), 1))
                + q * ln(if(q > 0, 2 * q / (p + q), 1))) / 2)) AS drift_score
        FROM {_value_shares(relation, by)} GROUP BY ALL)"""


def _column_drift(source_sql: str, numeric_cols: list[str]) -> str:
    """Build SQL for drift per ``period`` and column, from rows flagged with ``is_baseline``."""
    id_cols = "period, is_baseline"
    by = "period, feature"
    return f"""(
    WITH compared AS ({source_sql}), numbers AS ({unpivot_numeric("compared", numeric_cols, id_cols)}),
        texts AS ({unpivot_text("compared", id_cols)})
    SELECT *, feature AS column_name, coalesce(drift_score >= 0.1::DOUBLE, false) AS is_drifted
    FROM (
        SELECT *, 'wasserstein' AS method FROM {_wasserstein("numbers", by)}
        WHERE distinct_count > 5
        UNION ALL BY NAME SELECT *, 'jensen_shannon' AS method FROM {_jensen_shannon("numbers", by)}
        WHERE distinct_count <= 5
        UNION ALL BY NAME SELECT *, 'jensen_shannon' AS method FROM {_jensen_shannon("texts", by)}
    ))"""


_SCORED = f"""(
    SELECT *, probability AS predicted_probability
    FROM {MATRIX} JOIN ({SCORE_ALL_APPLICANTS}) USING (sk_id_curr))"""
_MONITORED = [*RAW_NUMBERS, *ENGINEERED, "predicted_probability"]
_ONE_PERIOD = "SELECT *, 0 AS period, is_labelled AS is_baseline FROM "
_RAW_DRIFT = _column_drift(_ONE_PERIOD + APPLICATIONS, RAW_NUMBERS)

NUMERIC_DRIFT = f"""
SELECT column_name, baseline_count, current_count, distance, drift_score, is_drifted
FROM {_RAW_DRIFT} WHERE method = 'wasserstein'"""

CATEGORICAL_DRIFT = f"""
SELECT column_name, baseline_count, current_count, drift_score, is_drifted
FROM {_RAW_DRIFT} WHERE method = 'jensen_shannon'"""

PREDICTION_DRIFT = f"""
WITH scores AS (SELECT 0 AS period, is_labelled AS is_baseline, probability AS value FROM {_SCORED})
SELECT {PRODUCTION_VERSION} AS model_version, baseline_count, current_count, baseline_mean,
    current_mean, distance, drift_score, coalesce(drift_score >= 0.1::DOUBLE, false) AS is_drifted
FROM {_wasserstein("scores", "period")}"""

DRIFT_REPORT = f"""
SELECT column_name, method, drift_score, is_drifted,
    if(drift_score IS NULL, NULL, rank() OVER (ORDER BY round(drift_score, 6) DESC NULLS LAST))::INT
        AS drift_rank
FROM {_column_drift(_ONE_PERIOD + _SCORED, _MONITORED)}"""

DATASET_DRIFT = f"""
SELECT count(*) AS column_count, count(*) FILTER (is_drifted) AS drifted_count,
    drifted_count / column_count AS drifted_share, drifted_share >= 0.5 AS is_dataset_drifted,
    bool_or(is_drifted) FILTER (column_name = 'predicted_probability') AS is_prediction_drifted,
    coalesce(list(column_name ORDER BY drift_rank, column_name) FILTER (is_drifted), [])[:10]
        AS worst_columns
FROM ({DRIFT_REPORT})"""

_WEEKLY_ROWS = f"""
    WITH scored AS (FROM {_SCORED}),
        asked AS (
            SELECT scored.*, date_trunc('week', received_at)::DATE AS period, false AS is_baseline
            FROM scoring_requests JOIN scored USING (sk_id_curr) WHERE endpoint = 'batch')
    FROM asked UNION ALL
    SELECT *, unnest((SELECT list(DISTINCT period) FROM asked)), true FROM scored WHERE is_labelled
"""

WEEKLY_DRIFT_MONITOR = f"""
SELECT period AS week_start,
    max(current_count) FILTER (column_name = 'predicted_probability') AS scored_count,
    max(drift_score) FILTER (column_name = 'predicted_probability') AS prediction_drift_score,
    count(*) FILTER (is_drifted) AS drifted_count, drifted_count / 150 AS drifted_share,
    coalesce(prediction_drift_score >= 0.1::DOUBLE, false) AS retrain_alert,
    drifted_share >= 0.3::DOUBLE AS review_alert
FROM {_column_drift(_WEEKLY_ROWS, _MONITORED)} GROUP BY period"""

STREAM_PREDICTION_DRIFT = f"""
WITH usable AS (
        SELECT model_name, date_trunc('week', scored_at)::DATE AS week_start, probability AS value,
            sk_id_curr IN (SELECT sk_id_curr FROM application_train) AS is_baseline
        FROM outside_scores WHERE NOT isnan(probability)),
    scores AS (
        FROM usable WHERE NOT is_baseline
        UNION ALL SELECT model_name, weeks.week_start, value, true
        FROM usable JOIN (SELECT DISTINCT model_name, week_start FROM usable WHERE NOT is_baseline)
            AS weeks USING (model_name)
        WHERE is_baseline)
SELECT model_name, week_start, current_count, current_mean, drift_score,
    coalesce(drift_score >= 0.1::DOUBLE, false) AS is_drifted
FROM {_wasserstein("scores", "model_name, week_start")}"""
