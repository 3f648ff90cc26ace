"""Model explainability: global feature importance and per-applicant reason codes."""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from riskloom.functions import sql_text
from riskloom.loan_schema import APPLICANT_ID
from riskloom.ml.scorecard import Scorecard
from riskloom.operators.cells import column_name_at
from riskloom.operators.frames import global_row_number, unpartitioned_window
from riskloom.operators.thresholds import apply_threshold
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import create_local_dataframe


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a logistic model's ``coefficient`` per ``slot_name``, followed by its intercept."""
    preprocessor, logistic_model, _ = model.stages
    coefficient_rows = enumerate(logistic_model.coefficients.toArray())
    coefficients_df = preprocessor.slots(spark).join(
        create_local_dataframe(spark, coefficient_rows, "slot int, coefficient double"),
        "slot",
    )
    intercept = [(logistic_model.numFeatures, "intercept", logistic_model.intercept)]
    return (
        create_local_dataframe(
            spark, intercept, "slot int, slot_name string, coefficient double"
        )
        .union(coefficients_df.select("slot", "slot_name", "coefficient"))
        .orderBy("slot")
        .drop("slot")
    )


def reason_codes(
    scorecard: Scorecard, df: DataFrame, baseline_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the log-odds ``contribution`` and ``reason_rank`` for each applicant and feature.

    A contribution is the feature's effect minus its mean effect over ``baseline_df``, which equals
    its Shapley value in an additive model. Contributions plus ``base_value`` sum to the log-odds.
    Ranks are assigned only for high-risk applicants, to contributions that are positive when
    rounded to six decimal places, in descending order with ties broken by feature name. Ranking
    sorts an array within each row to avoid a shuffle.
    """
    effects = scorecard.effects()
    means_sql = sql_text.array(
        (f"nvl(avg({sql}), 0D)" for sql in effects.values()), "double"
    )
    means = baseline_df.selectExpr(means_sql).first()[0]
    contribution_exprs = map(
        "{} - {}".format, effects.values(), map(sql_text.double_literal, means)
    )
    entries = transform(
        expr(sql_text.array(contribution_exprs, "double")),
        lambda value, index: struct(
            (-F.round(value, 6)).alias("order"),
            index.alias("position"),
            value.alias("contribution"),
        ),
    )
    return (
        apply_threshold(scorecard.transform(df), threshold)
        .select(
            APPLICANT_ID,
            "is_high_risk",
            posexplode(sort_array(entries)).alias("at", "entry"),
        )
        .select(
            APPLICANT_ID,
            column_name_at(list(effects), "entry.position").alias("feature"),
            "entry.contribution",
            lit(math.fsum([scorecard.intercept, *means])).alias("base_value"),
            "is_high_risk",
            expr("if(is_high_risk AND entry.order < 0, at + 1, NULL) AS reason_rank"),
        )
    )


def split_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the split count, total gain, gain percentage and gain rank for each GBT model input.

    A split's gain is its reduction in weighted squared error. MLlib exposes only normalised
    importances, so the statistics are read from the node table it writes when saving the model.
    """
    preprocessor, gbt_model, _ = model.stages
    model_path = new_scratch_path(spark, "trees")
    gbt_model.save(model_path)
    split_stats = (
        spark.read.parquet(f"{model_path}/data")
        .select("nodeData.*")
        .filter("leftChild >= 0")
        .groupBy(col("split.featureIndex").alias("slot"))
        .agg(
            count("*").alias("split_count"),
            expr("sum(gain * impurityStats[0]) AS gain"),
        )
    )
    gain_pct = try_divide(100 * col("gain"), F.sum("gain").over(unpartitioned_window()))
    top_gain_pct = when(col("importance_rank") <= 20, col("gain_pct"))
    return (
        preprocessor.slots(spark)
        .join(split_stats, "slot", "left")
        .fillna(0, ["split_count", "gain"])
        .select(
            "slot_name",
            "feature",
            col("category").isNull().alias("is_numeric"),
            global_row_number(desc("gain"), "slot_name").alias("importance_rank"),
            "split_count",
            "gain",
            gain_pct.alias("gain_pct"),
        )
        .withColumn("top_twenty_pct", F.sum(top_gain_pct).over(unpartitioned_window()))
    )
