"""Error analysis of predictions joined with labels and applicant features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.concurrency import run_concurrently
from riskloom.defaults import OPERATING_THRESHOLD, STANDARD_THRESHOLD
from riskloom.errors import DataCheckError
from riskloom.functions.columns import require_columns
from riskloom.functions.numeric import number
from riskloom.loan_schema import APPLICANT_ID, LABEL
from riskloom.ml.classifiers import PROBABILITY
from riskloom.operators.cohorts import compare_cohorts, group_metrics, with_cohort
from riskloom.operators.histograms import histogram
from riskloom.sources.csv_files import store_csv

EXPLANATORY_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "credit_to_income",
    "age_years",
    "employment_years",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
)


def join_scores_with_labels(
    scores: DataFrame, applicants: DataFrame, how: str = "inner"
) -> DataFrame:
    """Drop scores with a missing probability and join the rest to the labelled applicants.

    Both sides feed the join directly from their scans, so adaptive query execution (AQE) can split
    the skewed partitions caused by frequently scored applicants.
    """
    return scores.filter(number(PROBABILITY).isNotNull()).join(
        applicants, APPLICANT_ID, how
    )


def build_prediction_table(
    scored_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols``, label, probability, prediction and ``EXPLANATORY_COLUMNS``."""
    require_columns(scored_df, EXPLANATORY_COLUMNS, "the table of scored applicants")
    return scored_df.select(
        *passthrough_cols,
        col(LABEL).alias("y_true"),
        col(PROBABILITY).alias("y_probability"),
        (col(PROBABILITY) >= STANDARD_THRESHOLD).cast("int").alias("y_pred"),
        *EXPLANATORY_COLUMNS,
    )


def write_prediction_table(
    predictions: DataFrame, expected_df: DataFrame, location: str
) -> DataFrame:
    """Write a prediction table as CSV after checking that its row count matches ``expected_df``."""
    n_rows, n_expected = run_concurrently(
        predictions.sparkSession, predictions.count, expected_df.count
    )
    if n_rows != n_expected:
        raise DataCheckError(
            f"the prediction table has {n_rows} rows for {n_expected} cases"
        )
    return store_csv(predictions, location)


def _assign_cohorts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return with_cohort(
        build_prediction_table(scored_df, group_cols), "y_true", "y_probability"
    )


def false_positive_profile(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare the features of false positives with those of true negatives."""
    features = (*EXPLANATORY_COLUMNS, "y_probability")
    return compare_cohorts(
        _assign_cohorts(scored_df, group_cols),
        group_cols,
        features,
        wrong="fp",
        right="tn",
    )


def false_negative_profile(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare the features of false negatives with those of true positives."""
    features = (*EXPLANATORY_COLUMNS, "y_probability")
    return compare_cohorts(
        _assign_cohorts(scored_df, group_cols),
        group_cols,
        features,
        wrong="fn",
        right="tp",
    )


def cohort_histograms(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute histograms of ``ext_source_2`` for all cohorts and of the score for error cohorts."""
    unpivoted_df = _assign_cohorts(scored_df, group_cols).selectExpr(
        *group_cols,
        "cohort",
        """stack(2, 'ext_source_2', double(ext_source_2),
                    'y_probability', if(cohort IN ('fp', 'fn'), y_probability, NULL)
           ) AS (feature, value)""",
    )
    return histogram(unpivoted_df, [*group_cols, "cohort", "feature"], "value")


def gender_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Compute ROC AUC and classification metrics separately for male and female applicants."""
    group_keys = [*group_cols, "code_gender"]
    filtered_df = scored_df.filter(col("code_gender").isin("M", "F"))
    return group_metrics(filtered_df, group_keys, LABEL, PROBABILITY, threshold).select(
        *group_keys,
        "case_count",
        "positive_rate",
        "roc_auc",
        "precision",
        "recall",
        "flagged_rate",
    )
