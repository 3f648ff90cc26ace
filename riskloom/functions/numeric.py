"""Numeric expressions that represent missing values as null and never return NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from riskloom.functions import sql_text


def number(column: str) -> Column:
    """Cast a column to double and replace NaN with null, as Spark sorts NaN above every number."""
    return expr(sql_text.as_double(column))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null on a missing operand, division by zero or overflow."""
    return finite_or_null(try_divide(numerator, denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 on nulls or division by zero, as is usual for precision and recall."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
