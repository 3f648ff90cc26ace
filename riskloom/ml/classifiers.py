"""Candidate classifiers and their training on preprocessed data.

Fitting a candidate returns a ``PipelineModel`` that takes feature rows and adds a ``probability``
column: the probability of payment difficulties. It is saved and loaded like any MLlib pipeline.
"""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskloom.concurrency import lazy_once
from riskloom.defaults import SEED
from riskloom.errors import DataCheckError
from riskloom.loan_schema import APPLICANT_ID, LABEL
from riskloom.ml.boosting import fit_binned
from riskloom.ml.memory import reserve_cache_memory
from riskloom.ml.preprocessing import VECTOR_COLUMN, Preprocessor, PreprocessorModel
from riskloom.operators.splitting import ClassSizes, class_sizes
from riskloom.sources.scratch import cut_lineage

log = logging.getLogger(__name__)

PROBABILITY = "probability"
BALANCED = "balanced_weight"
POSITIVE_ONLY = "positive_only_weight"

# Training makes hundreds of passes, and every task sends a full set of statistics on each pass.
# Keep the task count low: one per core, unless tasks would be nearly idle or too large to cache.
_MIN_ROWS_PER_TASK = 5_000
_MAX_CACHED_BYTES_PER_TASK = 256 * 2**20
_ROW_OVERHEAD_BYTES, _SPARSE_ENTRY_BYTES = 100, 12
# Below this row count, task startup overhead dominates each pass and binning gives no speedup.
_MIN_ROWS_TO_BIN = 50_000

# Disable MLlib's prediction column because we apply our own decision threshold.
_MLLIB_COLUMNS = {"featuresCol": VECTOR_COLUMN, "labelCol": LABEL, "predictionCol": ""}


class PositiveProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that extracts the positive-class probability and drops intermediate columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        positive_prob = vector_to_array(col(PROBABILITY))[1]
        return dataset.withColumn(PROBABILITY, positive_prob).drop(
            VECTOR_COLUMN, "rawPrediction"
        )


class ConstantProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that assigns the same probability to every row."""

    rate = Param(Params._dummy(), "rate", "the probability, or None if it is unknown")

    def __init__(self, rate: float | None = None):
        super().__init__()
        self._set(rate=rate)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            PROBABILITY, lit(self.getOrDefault(self.rate)).cast("double")
        )


def _binned_row_bytes(preprocessor: PreprocessorModel) -> int:
    """Estimate the cached bytes per row during tree training.

    MLlib stores a four-byte bin index for every vector slot, including zeros, in two datasets that
    each count towards storage memory.
    """
    return 2 * (4 * preprocessor.slot_count + _ROW_OVERHEAD_BYTES)


class TrainingSet:
    """Labelled training data, with class counts and preprocessing derived only from that data.

    Candidates fitted on the same set, even concurrently, share one encoded copy: ``prepared()``
    returns the fitted preprocessor and the feature vectors with both class weight columns.
    ``class_counts`` and ``learn`` supply counts and preprocessing computed for several sets at once.
    ``parallelism`` is the number of sets that are fitted concurrently and share the cluster's cores.
    ``labels_df`` holds only the ids and labels, which avoids scanning the feature columns.
    """

    def __init__(
        self,
        df: DataFrame,
        features: list[str],
        class_counts: ClassSizes | None = None,
        learn: Callable[[], PreprocessorModel] | None = None,
        parallelism: int = 1,
        labels_df: DataFrame | None = None,
    ):
        self.rows = df
        self.features = features
        self._side_by_side = parallelism
        self._outcomes = labels_df or df
        self.sizes = class_counts or class_sizes(self._outcomes, LABEL)
        self._learn = learn or (lambda: Preprocessor(features).fit(df))
        self.preprocessor = lazy_once(self._fit_preprocessor)
        self.prepared = lazy_once(self._prepare)

    @property
    def own_cores(self) -> int:
        """Number of cluster cores allocated to this training set."""
        total_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return math.ceil(total_cores / self._side_by_side)

    def weights(self) -> list[Column]:
        """Return the balanced and positive-only class weight columns."""
        return [
            self.sizes.balanced_weight(LABEL).alias(BALANCED),
            self.sizes.positive_only_weight(LABEL).alias(POSITIVE_ONLY),
        ]

    def weighted_outcomes(self) -> DataFrame:
        """Return ids, labels and class weights, partitioned and sorted like ``prepared()``."""
        return self._laid_out(self._outcomes).select(
            APPLICANT_ID, LABEL, *self.weights()
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition and sort by applicant id so training is independent of the storage layout."""
        repartitioned_df = df.repartition(
            self._task_count(self.preprocessor()), APPLICANT_ID
        )
        return repartitioned_df.sortWithinPartitions(APPLICANT_ID)

    def _fit_preprocessor(self) -> PreprocessorModel:
        if not (self.sizes.negatives and self.sizes.positives):
            raise DataCheckError(
                f"a classifier needs rows of both classes, but got {self.sizes}"
            )
        return self._learn()

    def _prepare(self) -> tuple[PreprocessorModel, DataFrame]:
        preprocessor = self.preprocessor()
        encoded_df = preprocessor.transform(self._laid_out(self.rows))
        return preprocessor, cut_lineage(
            encoded_df.select(VECTOR_COLUMN, LABEL, *self.weights())
        )

    def _task_count(self, preprocessor: PreprocessorModel) -> int:
        total_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        allocated_cores = self.own_cores
        max_rows_per_task = _MAX_CACHED_BYTES_PER_TASK // _binned_row_bytes(
            preprocessor
        )
        min_tasks = math.ceil(
            self.sizes.total / max(max_rows_per_task, _MIN_ROWS_PER_TASK)
        )
        if min_tasks > allocated_cores:
            # A job this large may have to run alone, so round up to use all cores in each task wave.
            return total_cores * math.ceil(min_tasks / total_cores)
        return max(
            min_tasks, min(allocated_cores, self.sizes.total // _MIN_ROWS_PER_TASK)
        )


@dataclass(frozen=True)
class Candidate(ABC):
    """A model type and its hyperparameters."""

    kind: ClassVar[str]

    @abstractmethod
    def fit(self, training_set: TrainingSet) -> PipelineModel:
        """Fit on the training set and return the model together with its preprocessing."""

    def parameters(self) -> dict[str, str]:
        """Return the model type and hyperparameters as strings for the model registry."""
        return {"model": self.kind} | {
            name: str(value) for name, value in asdict(self).items()
        }


@dataclass(frozen=True)
class PriorBaseline(Candidate):
    """Baseline that always predicts the positive rate of the training set."""

    kind = "prior"

    def fit(self, training_set: TrainingSet) -> PipelineModel:
        return PipelineModel([ConstantProbability(training_set.sizes.positive_rate)])


@dataclass(frozen=True)
class Logistic(Candidate):
    """Class-balanced logistic regression with a ridge penalty.

    It minimises the weighted sum of losses plus ``penalty / 2`` times the squared coefficients.
    """

    kind = "logistic"
    max_iterations: int = 1_000
    penalty: float = 1.0

    def fit(self, training_set: TrainingSet) -> PipelineModel:
        preprocessor, encoded_df = training_set.prepared()
        estimator = LogisticRegression(
            **_MLLIB_COLUMNS,
            weightCol=BALANCED,
            maxIter=self.max_iterations,
            # MLlib divides the loss by the sum of the weights, which equals the row count.
            regParam=self.penalty / training_set.sizes.total,
            standardization=False,
        )
        [nonzero_counts] = encoded_df.select(
            Summarizer.numNonZeros(col(VECTOR_COLUMN))
        ).first()
        with reserve_cache_memory(
            encoded_df.sparkSession,
            _SPARSE_ENTRY_BYTES * nonzero_counts.toArray().sum(),
        ):
            model = estimator.fit(encoded_df)
        iterations = model.summary.totalIterations
        status = "converged" if iterations < self.max_iterations else "did not converge"
        log.info("logistic regression %s in %d iterations", status, iterations)
        return PipelineModel([preprocessor, model, PositiveProbability()])


@dataclass(frozen=True)
class BoostedTrees(Candidate):
    """Gradient-boosted trees with logistic loss.

    Trees grow level-wise, so ``num_leaves`` is converted to the smallest depth that allows that
    many leaves. Large datasets use ``fit_binned``, unless row or column subsampling is enabled.
    """

    kind = "boosted"
    num_leaves: int = 31
    tree_count: int = 100
    min_leaf_rows: int = 20
    learning_rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    weighting: str = BALANCED
    seed: int = SEED

    @property
    def depth(self) -> int:
        return math.ceil(math.log2(self.num_leaves))

    def fit(self, training_set: TrainingSet) -> PipelineModel:
        preprocessor = training_set.preprocessor()
        estimator = GBTClassifier(
            **_MLLIB_COLUMNS,
            weightCol=self.weighting,
            maxIter=self.tree_count,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.column_share == 1 else str(self.column_share)
            ),
            seed=self.seed,
        )
        is_large = (
            training_set.sizes.total >= _MIN_ROWS_TO_BIN and preprocessor.slot_count > 0
        )
        if is_large and self.row_share == self.column_share == 1:
            labels_df = training_set.weighted_outcomes()
            model = fit_binned(
                estimator,
                preprocessor,
                training_set.rows,
                labels_df,
                training_set.own_cores,
            )
        else:
            _, encoded_df = training_set.prepared()
            cached_bytes = training_set.sizes.total * _binned_row_bytes(preprocessor)
            with reserve_cache_memory(encoded_df.sparkSession, cached_bytes):
                model = estimator.fit(encoded_df)
        return PipelineModel([preprocessor, model, PositiveProbability()])


# The production model and the two boosted challengers it is evaluated against.
FINAL_MODEL = BoostedTrees()
CHALLENGER = BoostedTrees(
    num_leaves=64, min_leaf_rows=1, learning_rate=0.3, weighting=POSITIVE_ONLY
)
TUNED_MODEL = BoostedTrees(
    num_leaves=106,
    tree_count=430,
    min_leaf_rows=93,
    learning_rate=0.0192,
    row_share=0.743,
    column_share=0.783,
)
