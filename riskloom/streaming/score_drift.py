"""Incremental monitoring of each model's weekly prediction drift.

An exact distance requires a week's full distribution, and scores can arrive arbitrarily late.
Keeping every week in streaming state would grow it without bound, and a watermark would drop late
scores. Each batch therefore writes its score counts partitioned by week, and only affected weeks
are recomputed. The baseline is sorted once, when it is built; batches only perform lookups on it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from riskloom.concurrency import map_concurrently
from riskloom.functions.dates import week_start
from riskloom.functions.numeric import number
from riskloom.loan_schema import APPLICANT_ID, LABELLED
from riskloom.ml.error_analysis import join_scores_with_labels
from riskloom.operators import drift
from riskloom.operators.curves import build_cdf_pages, distances_from_cdf
from riskloom.operators.joins import salted_lookup
from riskloom.operators.upsert import upsert
from riskloom.operators.weekly import collect_distinct_weeks
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.snapshots import (
    find_current_path,
    load_table,
    store_table,
    write_once,
)
from riskloom.sources.tables import create_local_dataframe, read_table, stream_table
from riskloom.streaming.batches import start_foreach_batch

SCORE_SCHEMA = (
    "sk_id_curr bigint, model_name string, scored_at timestamp_ntz, probability double"
)
WEEKLY_DRIFT_SCHEMA = (
    "model_name string, week_start date, current_count bigint, current_mean double, "
    "drift_score double, is_drifted boolean"
)
_COUNTS_SCHEMA = (
    "model_name string, value double, count bigint, week_start date, batch bigint"
)


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.withColumn("value", number("probability")).filter("value IS NOT NULL")


def fix_baseline(
    spark: SparkSession, scores_path: str, tables_dir: str, baseline_path: str
) -> DataFrame:
    """Compute and store each model's baseline score CDF over the labelled applicants."""
    labelled = read_table(spark, tables_dir, LABELLED).select(APPLICANT_ID)
    labelled_scores = join_scores_with_labels(
        load_table(spark, scores_path, "scores"), labelled, "left_semi"
    )
    counts = (
        _filter_valid_scores(labelled_scores).groupBy("model_name", "value").count()
    )
    return store_table(build_cdf_pages(counts, ["model_name"]), baseline_path)


def _weekly_drift(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    merged = counts.groupBy("model_name", "week_start", "value").agg(
        F.sum("count").alias("count")
    )
    return (
        distances_from_cdf(baseline, merged, ["model_name"], "week_start")
        .withColumn("drift_score", drift.normalized_distance())
        .withColumn("is_drifted", drift.is_drifted("drift_score"))
        .drop("distance", "deviation")
    )


def track_score_drift(
    spark: SparkSession,
    scores_path: str,
    tables_dir: str,
    baseline_path: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream the score table and upsert drift metrics for each model and week.

    Scores of labelled applicants belong to the baseline and are skipped. Counts are written once
    per batch ID, so a batch replayed after a restart is not double-counted.
    """
    baseline = load_table(spark, baseline_path, "score baseline (fix it first)")
    labelled = read_table(spark, tables_dir, LABELLED).selectExpr(
        APPLICANT_ID, "true AS is_labelled"
    )
    counts_dir = f"{output_dir}/counts"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = cut_lineage(
            salted_lookup(_filter_valid_scores(batch_df), labelled, [APPLICANT_ID])
            .filter("is_labelled IS NULL")
            .groupBy("model_name", week_start("scored_at").alias("week_start"), "value")
            .count()
        )
        partition_dirs = {
            week: f"{counts_dir}/week_start={week}"
            for week in collect_distinct_weeks(counts)
        }

        def write_partition(week: date) -> None:
            week_counts = counts.filter(col("week_start") == week).drop("week_start")
            write_once(
                spark,
                f"{partition_dirs[week]}/batch={batch_id}",
                week_counts.write.parquet,
            )

        if partition_dirs:
            map_concurrently(spark, write_partition, partition_dirs)
            counts_reader = spark.read.schema(_COUNTS_SCHEMA).option(
                "basePath", counts_dir
            )
            results = _weekly_drift(
                counts_reader.parquet(*partition_dirs.values()), baseline
            )
            upsert(results, f"{output_dir}/weeks", ["model_name", "week_start"])

    scores = stream_table(spark, scores_path, SCORE_SCHEMA, files_per_batch)
    return start_foreach_batch(scores, process_batch, output_dir, interval)


def read_weekly_drift(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest drift metrics for each model and week with scores."""
    path = find_current_path(spark, f"{output_dir}/weeks")
    return (
        spark.read.parquet(path)
        if path
        else create_local_dataframe(spark, [], WEEKLY_DRIFT_SCHEMA)
    )
