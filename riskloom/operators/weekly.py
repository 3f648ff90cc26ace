"""Compare multiple weeks against one baseline without duplicating the baseline per week."""

from collections.abc import Callable, Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

WEEKS_PER_PASS = 13


def collect_distinct_weeks(counts_df: DataFrame) -> list[date]:
    """Collect the distinct ``week_start`` dates. Bounded by the date range, not the data volume."""
    return sorted(
        week for (week,) in counts_df.select("week_start").distinct().collect()
    )


def compare_by_week(
    counts_df: DataFrame,
    weeks: Iterable[date],
    compare_fn: Callable[[DataFrame, list[str]], DataFrame],
) -> Iterator[DataFrame]:
    """Run a drift comparison with one population per week, in batches of ``WEEKS_PER_PASS``.

    ``counts_df`` must have ``week_start`` and ``count``. ``compare_fn`` receives the batch's rows
    with one weight column per week, and the names of those columns. The ``population`` column in
    its result is converted back to ``week_start``.
    """
    weeks = sorted(weeks)
    for start in range(0, len(weeks), WEEKS_PER_PASS):
        week_cols = {
            week: f"week_{week:%Y%m%d}"
            for week in weeks[start : start + WEEKS_PER_PASS]
        }
        weight_exprs = (
            f"if(week_start = DATE '{week}', count, 0) AS {week_cols[week]}"
            for week in week_cols
        )
        weighted_df = counts_df.filter(col("week_start").isin(*week_cols)).selectExpr(
            "*", *weight_exprs
        )
        yield (
            compare_fn(weighted_df, list(week_cols.values()))
            .withColumn("week_start", expr("to_date(right(population, 8), 'yyyyMMdd')"))
            .drop("population")
        )
