"""Credit history features, aggregated to one row per applicant.

Each history table is aggregated before it is joined. Map-side partial aggregation limits skew, as
even a hot key shuffles only one row per task. All aggregates end up partitioned by applicant, and
downstream steps reuse that partitioning.

Rows are not deduplicated. Mean ratios are averages of the non-null per-row ratios.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit

from riskloom.functions.columns import columns_except
from riskloom.functions.numeric import number, safe_divide
from riskloom.loan_schema import APPLICANT_ID, BUREAU_CREDIT_ID
from riskloom.operators.frames import union_all
from riskloom.operators.joins import prepare_skew_join
from riskloom.sources.tables import Tables

# Monthly status codes for delinquent credits, from under a month past due to written off.
DELINQUENT_STATUSES = ("1", "2", "3", "4", "5")

_APPLICANT_KEY = {APPLICANT_ID: "bigint"}
_CREDIT_KEY = {BUREAU_CREDIT_ID: "bigint"}
# Source columns and types that the features require from each history table.
HISTORY_INPUT_TYPES = {
    "bureau": {
        **_APPLICANT_KEY,
        **_CREDIT_KEY,
        "credit_active": "string",
        **dict.fromkeys(["credit_day_overdue", "cnt_credit_prolong"], "bigint"),
        **dict.fromkeys(["amt_credit_sum", "amt_credit_sum_debt"], "double"),
    },
    "bureau_balance": {**_CREDIT_KEY, "status": "string"},
    "previous_application": {
        **_APPLICANT_KEY,
        "name_contract_status": "string",
        **dict.fromkeys(["amt_application", "amt_credit"], "double"),
    },
    "pos_cash_balance": {**_APPLICANT_KEY, "sk_dpd": "bigint"},
    "credit_card_balance": {
        **_APPLICANT_KEY,
        **dict.fromkeys(["sk_dpd", "amt_credit_limit_actual"], "bigint"),
        "amt_balance": "double",
    },
    "installments_payments": {
        **_APPLICANT_KEY,
        **dict.fromkeys(["days_instalment", "days_entry_payment"], "double"),
        **dict.fromkeys(["amt_instalment", "amt_payment"], "double"),
    },
}

HISTORY_FEATURE_TYPES = {
    "bureau_credit_count": "bigint",
    "bureau_active_credit_count": "bigint",
    "bureau_total_credit_sum": "double",
    "bureau_total_debt_sum": "double",
    "bureau_max_days_overdue": "bigint",
    "bureau_credit_prolong_count": "bigint",
    "bureau_balance_bad_month_count": "bigint",
    "bureau_debt_to_credit_ratio": "double",
    "prev_application_count": "bigint",
    "prev_refused_count": "bigint",
    "prev_mean_credit": "double",
    "prev_max_credit": "double",
    "prev_application_to_credit_ratio": "double",
    "prev_refused_rate": "double",
    "installment_count": "bigint",
    "late_payment_count": "bigint",
    "mean_payment_ratio": "double",
    "late_payment_rate": "double",
    "pos_max_dpd": "bigint",
    "cc_max_dpd": "bigint",
    "cc_mean_utilization": "double",
}
HISTORY_FEATURES = tuple(HISTORY_FEATURE_TYPES)
# For applicants with no history, counts are 0, while sums, means and maximums stay null.
HISTORY_COUNT_FEATURES = tuple(
    name for name in HISTORY_FEATURES if name.endswith("_count")
)

RowFilter = Callable[[DataFrame], DataFrame]


def _all_rows(rows: DataFrame) -> DataFrame:
    return rows


def _as_bigint(column: str) -> Column:
    return expr(f"bigint({column})")


def _mean_ratio(numerator: str, denominator: str) -> Column:
    return avg(safe_divide(number(numerator), number(denominator)))


def _count_delinquent_months(bureau_balance: DataFrame) -> DataFrame:
    """Count delinquent months per credit to avoid join fan-out. Balances have no applicant id."""
    return prepare_skew_join(
        bureau_balance.filter(col("status").cast("string").isin(*DELINQUENT_STATUSES))
        .groupBy(BUREAU_CREDIT_ID)
        .agg(count("*").alias("bad_months"))
    )


def delinquent_months(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Count delinquent months at other lenders per applicant, omitting applicants with none."""
    return (
        bureau.join(_count_delinquent_months(bureau_balance), BUREAU_CREDIT_ID)
        .groupBy(APPLICANT_ID)
        .agg(F.sum("bad_months").alias("bureau_balance_bad_month_count"))
    )


def bureau_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Aggregate exposure, debt and delinquency for credits held at other lenders."""
    credits = bureau.join(
        _count_delinquent_months(bureau_balance), BUREAU_CREDIT_ID, "left"
    )
    total_credit = F.sum(number("amt_credit_sum"))
    total_debt = F.sum(number("amt_credit_sum_debt"))
    return credits.groupBy(APPLICANT_ID).agg(
        count("*").alias("bureau_credit_count"),
        count_if(col("credit_active") == "Active").alias("bureau_active_credit_count"),
        total_credit.alias("bureau_total_credit_sum"),
        total_debt.alias("bureau_total_debt_sum"),
        F.max(_as_bigint("credit_day_overdue")).alias("bureau_max_days_overdue"),
        F.sum(_as_bigint("cnt_credit_prolong")).alias("bureau_credit_prolong_count"),
        F.sum(coalesce("bad_months", lit(0))).alias("bureau_balance_bad_month_count"),
        safe_divide(total_debt, total_credit).alias("bureau_debt_to_credit_ratio"),
    )


def previous_application_features(previous_application: DataFrame) -> DataFrame:
    """Aggregate refusals and credit amounts for previous applications to this lender."""
    application_count = count("*")
    refused_count = count_if(col("name_contract_status") == "Refused")
    credit = number("amt_credit")
    return previous_application.groupBy(APPLICANT_ID).agg(
        application_count.alias("prev_application_count"),
        refused_count.alias("prev_refused_count"),
        avg(credit).alias("prev_mean_credit"),
        F.max(credit).alias("prev_max_credit"),
        _mean_ratio("amt_application", "amt_credit").alias(
            "prev_application_to_credit_ratio"
        ),
        (refused_count / application_count).alias("prev_refused_rate"),
    )


def installment_features(
    installments: DataFrame, row_filter: RowFilter = _all_rows
) -> DataFrame:
    """Aggregate late payments and payment ratios. Unpaid installments do not count as late."""
    # row_filter may shuffle, so first project to the key and the two columns being aggregated.
    payments = installments.select(
        APPLICANT_ID,
        (number("days_entry_payment") > number("days_instalment")).alias("is_late"),
        safe_divide(number("amt_payment"), number("amt_instalment")).alias(
            "paid_ratio"
        ),
    )
    installment_count = count("*")
    late_count = count_if("is_late")
    return (
        row_filter(payments)
        .groupBy(APPLICANT_ID)
        .agg(
            installment_count.alias("installment_count"),
            late_count.alias("late_payment_count"),
            avg("paid_ratio").alias("mean_payment_ratio"),
            (late_count / installment_count).alias("late_payment_rate"),
        )
    )


def pos_cash_features(pos_cash_balance: DataFrame) -> DataFrame:
    """Compute each applicant's maximum days past due on point-of-sale (POS) and cash loans."""
    return pos_cash_balance.groupBy(APPLICANT_ID).agg(
        F.max(_as_bigint("sk_dpd")).alias("pos_max_dpd")
    )


def credit_card_features(credit_card_balance: DataFrame) -> DataFrame:
    """Compute each applicant's maximum days past due and mean utilization on credit cards."""
    return credit_card_balance.groupBy(APPLICANT_ID).agg(
        F.max(_as_bigint("sk_dpd")).alias("cc_max_dpd"),
        _mean_ratio("amt_balance", "amt_credit_limit_actual").alias(
            "cc_mean_utilization"
        ),
    )


def _servicing_features(
    history: Tables, row_filter: RowFilter = _all_rows
) -> list[DataFrame]:
    return [
        installment_features(history["installments_payments"], row_filter),
        pos_cash_features(row_filter(history["pos_cash_balance"])),
        credit_card_features(row_filter(history["credit_card_balance"])),
    ]


def _side_by_side(feature_dfs: list[DataFrame]) -> DataFrame:
    """Full outer join per-applicant aggregates via union and groupBy, with no sort or reshuffle."""
    union_df = union_all(feature_dfs)
    feature_cols = columns_except(union_df, APPLICANT_ID)
    return union_df.groupBy(APPLICANT_ID).agg(
        *(expr(f"max({name}) AS {name}") for name in feature_cols)
    )


def payment_behavior_features(history: Tables) -> DataFrame:
    """Combine installment, POS/cash and credit card features for applicants with any of them."""
    return _side_by_side(_servicing_features(history))


def with_history_features(
    applicants: DataFrame, history: Tables, row_filter: RowFilter = _all_rows
) -> DataFrame:
    """Left join ``HISTORY_FEATURES`` onto ``applicants`` by id, ignoring unmatched history.

    The narrow aggregates are combined first, so the wide application rows are joined only once.
    ``row_filter`` can drop other applicants' rows from each table before aggregation.
    """
    features = _side_by_side(
        [
            bureau_features(row_filter(history["bureau"]), history["bureau_balance"]),
            previous_application_features(row_filter(history["previous_application"])),
            *_servicing_features(history, row_filter),
        ]
    )
    return applicants.join(features, APPLICANT_ID, "left").fillna(
        0, HISTORY_COUNT_FEATURES
    )


def compact_history(tables: Tables) -> Tables:
    """Compact the monthly balance tables without affecting features, even after later appends.

    Keeps only delinquent bureau months and each applicant's maximum POS/cash days past due.
    """
    compacted = dict(tables)
    if (balances := tables.get("bureau_balance")) is not None:
        is_delinquent = col("status").cast("string").isin(*DELINQUENT_STATUSES)
        compacted["bureau_balance"] = balances.filter(is_delinquent)
    if (balances := tables.get("pos_cash_balance")) is not None:
        compacted["pos_cash_balance"] = pos_cash_features(balances).toDF(
            APPLICANT_ID, "sk_dpd"
        )
    return compacted


def history_coverage(applicants: DataFrame, history: Tables) -> DataFrame:
    """Return one row of missing rates for bureau, previous application and usable payment data."""

    def flag_applicants_in(table: str) -> DataFrame:
        return (
            history[table].select(APPLICANT_ID).distinct().withColumn(table, lit(True))
        )

    def null_rate(column: str) -> Column:
        return avg(col(column).isNull().cast("int"))

    return (
        applicants.join(flag_applicants_in("bureau"), APPLICANT_ID, "left")
        .join(flag_applicants_in("previous_application"), APPLICANT_ID, "left")
        .join(
            installment_features(history["installments_payments"]), APPLICANT_ID, "left"
        )
        .agg(
            count("*").alias("applicant_count"),
            null_rate("bureau").alias("no_bureau_rate"),
            null_rate("previous_application").alias("no_previous_rate"),
            null_rate("mean_payment_ratio").alias("no_installments_rate"),
        )
    )
