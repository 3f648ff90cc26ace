"""Streaming inference for scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.defaults import OPERATING_THRESHOLD
from riskloom.features.forms import validate_requests
from riskloom.jobs.feature_store import open_feature_store
from riskloom.loan_schema import APPLICANT_ID
from riskloom.ml.registry import ModelRegistry
from riskloom.ml.scoring import answer_requests
from riskloom.sources import files
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.snapshots import write_once
from riskloom.sources.tables import create_local_dataframe, stream_table
from riskloom.streaming.batches import start_foreach_batch

REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, endpoint string, payload string"
)
RESPONSE_SCHEMA = (
    "request_id bigint, endpoint string, sk_id_curr bigint, model_version bigint, "
    "probability double, is_high_risk boolean, threshold double, error string"
)


def serve_requests(
    spark: SparkSession,
    requests_path: str,
    store_path: str,
    registry_path: str,
    output_dir: str,
    threshold: float = OPERATING_THRESHOLD,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream the request table and append exactly one response per 'score' or 'apply' request.

    Each request is scored by the model version in production when it was received, so late arrival
    and batch boundaries do not affect the response. Each batch reloads the registry and the
    feature store buckets it needs, picking up promotions and rebuilds without a restart.
    The query is stateless, and writes are idempotent when a batch is replayed after a restart.
    """
    registry = ModelRegistry(spark, registry_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        registry.refresh()
        validated = cut_lineage(
            validate_requests(batch_df)
            .withColumn("model_version", registry.version_in_force("received_at"))
            .drop("payload")
        )
        required_versions = (
            validated.select("model_version").dropna().distinct().collect()
        )
        models = {version: registry.load(version) for (version,) in required_versions}
        store = open_feature_store(spark, store_path).near(
            validated.select(f"form.{APPLICANT_ID}")
        )
        return answer_requests(validated, store, models, threshold)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{output_dir}/answers/batch={batch_id}"
        write_once(
            spark, batch_path, lambda path: score_batch(batch_df).write.parquet(path)
        )

    requests = stream_table(spark, requests_path, REQUEST_SCHEMA, files_per_batch)
    return start_foreach_batch(requests, process_batch, output_dir, interval)


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all responses written so far."""
    path = f"{output_dir}/answers"
    if not files.exists(spark, path):
        return create_local_dataframe(spark, [], RESPONSE_SCHEMA)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path).drop("batch")
