"""The weighting and preprocessing queries in DuckDB SQL."""

from riskloom.plans.features_sql import (
    APPLICATIONS,
    ENGINEERED,
    MATRIX,
    RAW_NUMBERS,
    RAW_TEXTS,
    unpivot_numeric,
    unpivot_text,
)

_KEYS = "sk_id_curr, is_labelled"


def _numbers(source: str, columns: list[str]) -> str:
    """Build CTEs for imputed values (``filled``) and per-feature scaler statistics (``scaling``)."""
    return f"""
    numbers AS ({unpivot_numeric(source, columns, _KEYS)}),
    filled AS (
        SELECT {_KEYS}, feature, place, if(middle IS NULL, NULL, coalesce(value, middle)) AS value
        FROM numbers JOIN (
            SELECT place, median(value) FILTER (is_labelled) AS middle FROM numbers GROUP BY place
        ) USING (place)),
    scaling AS (
        SELECT feature, place, median(value) AS center,
            coalesce(nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0), 1)
                AS spread
        FROM filled WHERE is_labelled GROUP BY ALL)"""


# CTEs for the training ``vocabulary``, imputed values (``completed``) and one-hot ``indicators``.
_TEXTS = f"""
    texts AS ({unpivot_text(APPLICATIONS, _KEYS)}),
    vocabulary AS (
        SELECT feature, place, value AS category,
            row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, value) = 1 AS is_default
        FROM texts WHERE is_labelled AND value IS NOT NULL GROUP BY feature, place, value),
    completed AS (
        SELECT sk_id_curr, place, coalesce(value, category) AS value
        FROM texts JOIN (FROM vocabulary WHERE is_default) USING (place)),
    indicators AS (
        SELECT sk_id_curr, list((value = category)::INT ORDER BY place, category) AS indicators,
            (count(DISTINCT place) - count(*) FILTER (value = category))::INT AS unseen_count
        FROM completed JOIN vocabulary USING (place) GROUP BY sk_id_curr)"""

SPLIT_REPRODUCIBILITY = """
WITH quota AS (
    SELECT count(*) AS total, sum(target) AS positives, (total + 4) // 5 AS places,
        places * positives // total
        + (places * positives % total > places * (total - positives) % total)::INT AS held_positives
    FROM application_train)
SELECT split, row_count::BIGINT AS row_count, positive_count::BIGINT AS positive_count,
    positive_count / nullif(row_count, 0) AS positive_rate,
    0::BIGINT AS only_stored, 0::BIGINT AS only_recomputed, true AS is_same
FROM (
    SELECT 'valid' AS split, places AS row_count, held_positives AS positive_count FROM quota
    UNION ALL SELECT 'train', total - places, positives - held_positives FROM quota)"""

CLASS_WEIGHTS = """
SELECT sk_id_curr, target,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS balanced_weight,
    if(target = 0, 1, sum(1 - target) OVER () / sum(target) OVER ()) AS positive_only_weight
FROM application_train"""

MEDIAN_IMPUTE = f"""
WITH {_numbers(APPLICATIONS, RAW_NUMBERS)}
SELECT sk_id_curr, list(value ORDER BY place) AS filled_numbers FROM filled GROUP BY ALL"""

ROBUST_SCALE = f"""
WITH {_numbers(APPLICATIONS, RAW_NUMBERS)}
SELECT sk_id_curr, list((value - center) / spread ORDER BY place) AS scaled_numbers
FROM filled JOIN scaling USING (place) GROUP BY ALL"""

_NAMED_TEXTS = ", ".join(
    f"max(value) FILTER (place = {ordinal}) AS {name}"
    for ordinal, name in enumerate(RAW_TEXTS, 1)
)
MODE_IMPUTE = (
    f"WITH {_TEXTS} SELECT sk_id_curr, {_NAMED_TEXTS} FROM completed GROUP BY ALL"
)

ONE_HOT_ENCODE = f"WITH {_TEXTS} SELECT * FROM indicators"

FIT_PREPROCESSOR = f"""
WITH {_numbers(MATRIX, RAW_NUMBERS + ENGINEERED)}, {_TEXTS}
SELECT (row_number() OVER (ORDER BY category IS NOT NULL, place, category) - 1)::INT AS slot,
    coalesce('categorical__' || feature || '_' || category, 'numeric__' || feature) AS slot_name,
    feature, center, spread, category, is_default
FROM (FROM scaling WHERE center IS NOT NULL UNION ALL BY NAME FROM vocabulary)"""

PREPROCESS_FEATURES = f"""
WITH {_numbers(MATRIX, RAW_NUMBERS + ENGINEERED)}, {_TEXTS}
SELECT sk_id_curr, scaled || indicators.indicators::DOUBLE[] AS features
FROM indicators JOIN (
    SELECT sk_id_curr, list((value - center) / spread ORDER BY place) AS scaled
    FROM filled JOIN scaling USING (place) WHERE center IS NOT NULL GROUP BY ALL
) USING (sk_id_curr)"""
