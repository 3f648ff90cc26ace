"""Row-level features: affordability ratios, age and employment.

These are cheap to compute, so they are derived on demand and never stored. Both training and
scoring use ``with_application_features``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from riskloom.functions import sql_text
from riskloom.functions.numeric import finite_or_null, number, safe_divide
from riskloom.loan_schema import DAYS_PER_YEAR, NOT_APPLICABLE_DAYS

SOURCE_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_birth",
    "days_employed",
)
APPLICATION_FEATURES = (
    "credit_to_income",
    "annuity_to_income",
    "credit_to_annuity",
    "goods_price_to_credit",
    "age_years",
    "employment_years",
    "is_employment_unknown",
    "employment_to_age_ratio",
)


def with_application_features(applications: DataFrame) -> DataFrame:
    """Add ``APPLICATION_FEATURES``, leaving the source columns unchanged.

    The "not applicable" sentinel in ``days_employed`` would convert to a thousand years of
    employment, so it maps to a null duration and an indicator flag.
    """
    income, credit, annuity, goods_price, days_birth, days_employed = map(
        number, SOURCE_COLUMNS
    )
    is_sentinel = days_employed.eqNullSafe(NOT_APPLICABLE_DAYS)
    age_years = finite_or_null(-days_birth / DAYS_PER_YEAR)
    employment_years = when(
        ~is_sentinel, finite_or_null(-days_employed / DAYS_PER_YEAR)
    )
    return applications.withColumns(
        {
            "credit_to_income": safe_divide(credit, income),
            "annuity_to_income": safe_divide(annuity, income),
            "credit_to_annuity": safe_divide(credit, annuity),
            "goods_price_to_credit": safe_divide(goods_price, credit),
            "age_years": age_years,
            "employment_years": employment_years,
            "is_employment_unknown": is_sentinel.cast("int"),
            "employment_to_age_ratio": safe_divide(employment_years, age_years),
        }
    )


def count_infinite_values(columns: tuple[str, ...]) -> Column:
    """Return an aggregate that counts positive and negative infinities across ``columns``."""
    infinity = sql_text.double_literal(math.inf)
    return expr(
        " + ".join(
            f"count_if(abs({sql_text.as_double(c)}) = {infinity})" for c in columns
        )
    )


def count_sentinel_leaks() -> Column:
    """Return an aggregate that counts rows whose "not applicable" sentinel became a duration."""
    return expr(
        f"count_if(days_employed = {NOT_APPLICABLE_DAYS} AND employment_years IS NOT NULL)"
    )
