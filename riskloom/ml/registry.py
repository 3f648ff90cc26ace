"""Model registry that tracks numbered versions and which one is in production.

The registry is a Parquet table with one row per version. A row either stores a scorecard's terms
or references a pipeline saved next to the table. The production model is the most recently
promoted version. An external table of scorecards can be read as a registry without conversion.
"""

import uuid
from datetime import UTC, datetime, timedelta

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import DataCheckError, MissingInputError
from riskloom.sources.snapshots import (
    find_current_path,
    has_unversioned_data,
    store_table,
)
from riskloom.sources.tables import create_local_dataframe

PRODUCTION = "production"

_COLUMN_TYPES = {
    "model_version": "bigint",
    "registered_at": "timestamp_ntz",
    "promoted_at": "timestamp_ntz",
    "earlier_promotions": "array<timestamp_ntz>",
    "intercept": "double",
    "numeric_terms": "array<struct<feature string, center double, spread double, weight double>>",
    "category_terms": (
        "array<struct<feature string, category string, is_default boolean, weight double>>"
    ),
    "artifact": "string",
    "parameters": "map<string, string>",
    "metrics": "map<string, double>",
}


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
