"""The evaluation queries in DuckDB SQL."""

from riskloom.ml.error_analysis import EXPLANATORY_COLUMNS
from riskloom.plans.features_sql import known, unpivot_numeric, with_ratios

_CASES = f"""(
    SELECT *, probability AS y_probability,
        if(probability >= 0.5, if(target = 1, 'tp', 'fp'), if(target = 1, 'fn', 'tn')) AS cohort
    FROM outside_scores JOIN ({with_ratios("application_train")}) USING (sk_id_curr)
    WHERE NOT isnan(probability))"""


def rank_sum_auc(source: str, by: str) -> str:
    """Build a query for ROC-AUC per group, using the mid-ranks of the positive class."""
    return f"""
    SELECT {by}, count(*) AS case_count, sum(target)::BIGINT AS positive_count,
        (sum(target * mid_rank) - positive_count * (positive_count + 1) / 2)
            / nullif(positive_count * (case_count - positive_count), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {by} ORDER BY probability)
            + (count(*) OVER (PARTITION BY {by}, probability) - 1) / 2 AS mid_rank
        FROM {source})
    GROUP BY {by}"""


def threshold_metrics(threshold: str) -> str:
    """Build SQL aggregate expressions for the classification metrics at ``threshold``."""
    return f"""count(*) FILTER (probability >= {threshold}) AS flagged_count,
        count(*) FILTER (probability >= {threshold} AND target = 1) AS tp,
        coalesce(tp / nullif(flagged_count, 0), 0) AS "precision",
        coalesce(tp / nullif(sum(target), 0), 0) AS recall,
        coalesce(2 * tp / nullif(flagged_count + sum(target), 0), 0) AS f1,
        flagged_count / count(*) AS flagged_rate"""


def _compare_cohorts(wrong: str, right: str) -> str:
    features = [*EXPLANATORY_COLUMNS, "y_probability"]
    return f"""
    SELECT model_name, feature, count(*) FILTER (cohort = '{wrong}') AS {wrong}_count,
        count(*) FILTER (cohort = '{right}') AS {right}_count,
        {wrong}_count / nullif({wrong}_count + {right}_count, 0) AS {wrong}_rate,
        avg(value) FILTER (cohort = '{wrong}') AS {wrong}_mean,
        avg(value) FILTER (cohort = '{right}') AS {right}_mean,
        {wrong}_mean - {right}_mean AS difference
    FROM ({unpivot_numeric(_CASES, features, "model_name, cohort")}) GROUP BY model_name, feature"""


ROC_AUC = rank_sum_auc(_CASES, "model_name")

AVERAGE_PRECISION = f"""
SELECT model_name, count(*) AS case_count, sum(target)::BIGINT AS positive_count,
    avg(precision_here) FILTER (target = 1) AS average_precision
FROM (
    SELECT *, avg(target) OVER (PARTITION BY model_name ORDER BY probability DESC) AS precision_here
    FROM {_CASES})
GROUP BY model_name"""

CONFUSION_METRICS = f"""
SELECT model_name, tn, fp, fn, tp, "precision", recall, f1 FROM (
    SELECT model_name, count(*) FILTER (cohort = 'tn') AS tn, count(*) FILTER (cohort = 'fp') AS fp,
        count(*) FILTER (cohort = 'fn') AS fn, {threshold_metrics("0.5")}
    FROM {_CASES} GROUP BY model_name)"""

THRESHOLD_SWEEP = f"""
SELECT model_name, tick::INT AS threshold_pct, tick / 100 AS threshold, {threshold_metrics("tick / 100")}
FROM (SELECT *, unnest(range(5, 96)) AS tick FROM {_CASES}) GROUP BY model_name, tick"""

RECALL_FLOOR_THRESHOLD = f"""
WITH sweep AS (
    SELECT model_name, tick / 1000 AS threshold, sum(target) AS positives, {threshold_metrics("tick / 1000")}
    FROM (SELECT *, unnest(range(300, 551, 5)) AS tick FROM {_CASES}) GROUP BY model_name, tick)
SELECT model_name, threshold, "precision", recall, f1, flagged_rate
FROM (SELECT DISTINCT model_name FROM sweep)
LEFT JOIN (
    FROM sweep WHERE positives > 0 AND 10 * tp >= 7 * positives
    QUALIFY threshold = max(threshold) OVER (PARTITION BY model_name)
) USING (model_name)"""

PREDICTION_ANALYSIS = f"""
SELECT model_name, sk_id_curr, scored_at, target AS y_true, y_probability,
    (probability >= 0.5)::INT AS y_pred, {", ".join(EXPLANATORY_COLUMNS)}
FROM {_CASES}"""

FALSE_POSITIVE_ANALYSIS = _compare_cohorts("fp", "tn")

FALSE_NEGATIVE_ANALYSIS = _compare_cohorts("fn", "tp")

ERROR_CONFIDENCE_BANDS = "\nUNION ALL ".join(
    f"""SELECT model_name, '{error_type}' AS error_type,
        count(*) FILTER (cohort = '{cohort}') AS error_count,
        avg((probability {borderline}::DOUBLE)::INT) FILTER (cohort = '{cohort}')
            AS borderline_share,
        avg((probability {confident}::DOUBLE)::INT) FILTER (cohort = '{cohort}') AS confident_share
    FROM {_CASES} GROUP BY model_name"""
    for error_type, cohort, borderline, confident in [
        ("false_positive", "fp", "< 0.6", ">= 0.8"),
        ("false_negative", "fn", ">= 0.4", "< 0.2"),
    ]
)

COHORT_HISTOGRAM = f"""
WITH observed AS (
    FROM (
        SELECT model_name, cohort, 'ext_source_2' AS feature, {known("ext_source_2")} AS value
        FROM {_CASES}
        UNION ALL SELECT model_name, cohort, 'y_probability', probability
        FROM {_CASES} WHERE cohort IN ('fp', 'fn'))
    WHERE value IS NOT NULL),
bins AS (
    SELECT model_name, cohort, feature, count(*) AS total,
        if(min(value) = max(value), min(value) - 0.5, min(value)) AS lo,
        if(min(value) = max(value), max(value) + 0.5, max(value)) AS hi,
        (hi - lo) / 30 AS width, unnest(range(30))::INT AS bin
    FROM observed GROUP BY model_name, cohort, feature),
bounds AS (
    SELECT *, lo + bin * width AS bin_low, if(bin = 29, hi, lo + (bin + 1) * width) AS bin_high
    FROM bins)
SELECT model_name, cohort, feature, bin, bin_low, bin_high,
    count(*) FILTER (value >= bin_low AND (value < bin_high OR bin = 29)) AS case_count,
    case_count / max(width * total) AS density
FROM bounds JOIN observed USING (model_name, cohort, feature)
GROUP BY model_name, cohort, feature, bin, bin_low, bin_high"""

SUBGROUP_METRICS = f"""
SELECT model_name, code_gender, case_count, positive_count / case_count AS positive_rate, roc_auc,
    "precision", recall, flagged_rate
FROM ({rank_sum_auc(_CASES, "model_name, code_gender")})
JOIN (
    SELECT model_name, code_gender, {threshold_metrics("0.485::DOUBLE")}
    FROM {_CASES} GROUP BY model_name, code_gender) USING (model_name, code_gender)
WHERE code_gender IN ('M', 'F')"""

CALIBRATION_REPORT = f"""
WITH binned AS (
    SELECT *, len(list_filter(range(1, 10), lambda edge: probability >= edge / 10)) AS own_bin,
        unnest(range(10))::INT AS bin
    FROM {_CASES}),
bins AS (
    SELECT model_name, bin, count(*) FILTER (bin = own_bin) AS case_count,
        count(*) FILTER (bin = own_bin AND target = 1) AS positive_count,
        avg(probability) FILTER (bin = own_bin) AS mean_probability,
        avg(target) FILTER (bin = own_bin) AS positive_rate,
        avg(pow(probability - target, 2)) AS brier_score
    FROM binned GROUP BY model_name, bin)
SELECT *, sum(case_count * abs(mean_probability - positive_rate)) OVER model
    / sum(case_count) OVER model AS calibration_error
FROM bins WINDOW model AS (PARTITION BY model_name)"""


def recall_floor_thresholds(source: str, by: str) -> str:
    """Build a query for the highest ``threshold`` per group with at least 70% recall.

    Groups with no qualifying threshold are omitted.
    """
    return f"""
    SELECT {by}, max(tick) / 1000 AS threshold FROM (
        SELECT {by}, tick FROM (SELECT *, unnest(range(300, 551, 5)) AS tick FROM {source})
        WHERE target = 1 GROUP BY {by}, tick
        HAVING 10 * count(*) FILTER (probability >= tick / 1000) >= 7 * count(*))
    GROUP BY {by}"""


_WEEKLY = "model_name, week_start"

OUT_OF_TIME_BACKTEST = f"""
WITH own AS (
    SELECT model_name, date_trunc('week', scored_at)::DATE AS week_start, probability, target
    FROM {_CASES}),
earlier AS (
    SELECT model_name, weeks.week_start, probability, target
    FROM (SELECT DISTINCT {_WEEKLY} FROM own) weeks JOIN own USING (model_name)
    WHERE own.week_start < weeks.week_start)
SELECT {_WEEKLY}, now.case_count, now.roc_auc, coalesce(past.case_count, 0) AS earlier_count,
    past.roc_auc AS earlier_roc_auc, threshold, "precision", recall, flagged_rate,
    10 * tp >= 7 * nullif(now.positive_count, 0) AS floor_held
FROM ({rank_sum_auc("own", _WEEKLY)}) now
LEFT JOIN ({rank_sum_auc("earlier", _WEEKLY)}) past USING ({_WEEKLY})
LEFT JOIN (
    SELECT {_WEEKLY}, threshold, {threshold_metrics("threshold")}
    FROM own JOIN ({recall_floor_thresholds("earlier", _WEEKLY)}) USING ({_WEEKLY})
    GROUP BY {_WEEKLY}, threshold) USING ({_WEEKLY})"""
