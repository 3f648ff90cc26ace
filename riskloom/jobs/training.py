"""Train the final model and save or register it."""

import logging
import time
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from riskloom.concurrency import map_concurrently
from riskloom.features.matrix import feature_columns, build_feature_matrix, raw_columns
from riskloom.jobs.splits import read_split
from riskloom.loan_schema import APPLICANT_ID, HISTORY_TABLES, LABEL, LABELLED
from riskloom.ml.classifiers import FINAL_MODEL, PROBABILITY, Candidate, TrainingSet
from riskloom.ml.persistence import load_model, save_model
from riskloom.ml.registry import ModelRegistry
from riskloom.ml.validation import Experiment, StratifiedFolds
from riskloom.operators.integrity import require_grain
from riskloom.operators.ranking import ranking_metrics
from riskloom.operators.splitting import HOLDOUT, POOL
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.tables import read_tables

log = logging.getLogger(__name__)


class ModellingData:
    """Feature matrix for the labelled applications, built once and tagged with the stored split."""

    def __init__(self, df: DataFrame, features: list[str], raw_features: list[str]):
        self.rows = df
        self.features = features
        self.raw_features = raw_features
        self.pool = TrainingSet(self._side(POOL), features)

    @classmethod
    def load(
        cls, spark: SparkSession, tables_dir: str, split_path: str
    ) -> "ModellingData":
        """Build the feature matrix.

        Applications missing from the stored split belong to neither the pool nor the holdout set.
        """
        tables = read_tables(spark, tables_dir, (LABELLED, *HISTORY_TABLES))
        applications = tables[LABELLED]
        split_df = read_split(spark, split_path)
        labels_df = applications.select(APPLICANT_ID, LABEL).join(
            split_df, APPLICANT_ID, "left"
        )
        df = cut_lineage(
            build_feature_matrix(applications, tables).join(
                labels_df, APPLICANT_ID, "left"
            )
        )
        require_grain(df, applications, APPLICANT_ID, "the labelled feature matrix")
        return cls(df, feature_columns(applications), raw_columns(applications))

    def _side(self, split_name: str) -> DataFrame:
        return self.rows.filter(col("split") == split_name)

    @cached_property
    def folds(self) -> StratifiedFolds:
        """Stratified cross-validation folds of the development pool."""
        return StratifiedFolds(self.pool.rows)

    @property
    def holdout(self) -> DataFrame:
        """The holdout set, which must not be used for training or model selection."""
        return self._side(HOLDOUT)

    def fit(self, candidate: Candidate) -> PipelineModel:
        """Fit a candidate on the whole development pool, with all features."""
        start_time = time.monotonic()
        model = candidate.fit(self.pool)
        elapsed = time.monotonic() - start_time
        log.info(
            "fitted %s on %d rows in %.1f s", candidate, self.pool.sizes.total, elapsed
        )
        return model

    def out_of_fold(self, candidate: Candidate) -> DataFrame:
        """Return a candidate's out-of-fold predictions for the development pool."""
        return self.folds.predict(
            {candidate.kind: Experiment(candidate, self.features)}
        )

    def predictions(self, model: Transformer) -> DataFrame:
        """Return the id, label, split and predicted probability of every labelled application."""
        return model.transform(self.rows).select(
            APPLICANT_ID, LABEL, "split", PROBABILITY
        )

    def quality(self, model: Transformer, split: str) -> Row:
        """Compute ``roc_auc`` and ``average_precision``, scoring only the given split."""
        return ranking_metrics(
            model.transform(self._side(split)), [], LABEL, PROBABILITY
        ).first()

    def metrics(self, model: Transformer) -> dict[str, float | None]:
        """Return the pool and holdout metrics in the format stored by the model registry."""
        splits = {"pool": POOL, "holdout": HOLDOUT}
        results = map_concurrently(
            self.rows.sparkSession,
            lambda split: self.quality(model, split),
            splits.values(),
        )
        return {
            f"{name}_{metric}": split_metrics[metric]
            for name, split_metrics in zip(splits, results)
            for metric in ("roc_auc", "average_precision")
        }


def train_final_model(
    spark: SparkSession,
    tables_dir: str,
    split_path: str,
    model_path: str,
    candidate: Candidate = FINAL_MODEL,
) -> DataFrame:
    """Fit the final model on the development pool and save it with its preprocessing.

    Returns predictions from the model reloaded from ``model_path``.
    """
    data = ModellingData.load(spark, tables_dir, split_path)
    save_model(spark, data.fit(candidate), model_path)
    return data.predictions(load_model(spark, model_path))


def register_candidate(
    data: ModellingData, registry: ModelRegistry, candidate: Candidate, promote: bool
) -> int:
    """Fit a candidate, register it with its evaluation metrics, and return its version."""
    model = data.fit(candidate)
    version = registry.register(model, candidate.parameters(), data.metrics(model))
    if promote:
        registry.promote(version)
    log.info(
        "registered model version %d%s", version, " as production" if promote else ""
    )
    return version


def train_and_register(
    spark: SparkSession,
    tables_dir: str,
    split_path: str,
    registry_path: str,
    promote: bool = True,
    candidate: Candidate = FINAL_MODEL,
) -> int:
    """Train the final model, register it as a new version and, by default, promote it."""
    data = ModellingData.load(spark, tables_dir, split_path)
    return register_candidate(
        data, ModelRegistry(spark, registry_path), candidate, promote
    )


def promote_version(spark: SparkSession, registry_path: str, version: int) -> None:
    """Promote a registered version to production, or roll back to it."""
    ModelRegistry(spark, registry_path).promote(version)
