"""Save and load fitted pipelines outside the registry. Each save replaces the previous model."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from riskloom.sources.snapshots import current_path, new_snapshot


def save_model(spark: SparkSession, model: PipelineModel, location: str) -> None:
    """Save ``model`` as the current snapshot at ``location``."""
    with new_snapshot(spark, location) as path:
        model.save(path)


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the model from the current snapshot at ``location``."""
    return PipelineModel.load(current_path(spark, location, "saved model"))
