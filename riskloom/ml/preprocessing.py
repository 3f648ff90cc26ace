"""Imputation, robust scaling and one-hot encoding as a single persistable MLlib stage.

MLlib's own ``Imputer`` and ``RobustScaler`` use approximate quantiles, and the scaler zeroes a
column whose IQR is zero, which would erase every rare flag. This stage computes exact statistics
and applies them as plain column expressions.

Categorical features may have any cardinality. Low-cardinality features store their categories in
the rule. The rest use a vocabulary table, which is joined to the input and saved with the model.
"""

from collections.abc import Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    posexplode,
    row_number,
)

from riskloom.concurrency import run_concurrently
from riskloom.functions import sql_text
from riskloom.functions.columns import require_columns, split_columns_by_type
from riskloom.loan_schema import APPLICANT_ID, LABEL
from riskloom.operators.cells import column_name_at, unpivot_as_type
from riskloom.operators.distributions import (
    explode_part_counts,
    imputed_quartiles,
    compact_quartile_counts,
    value_counts,
)
from riskloom.operators.joins import join_group_stats
from riskloom.operators.running_totals import running_totals
from riskloom.sources.scratch import cut_lineage
from riskloom.sources.tables import create_local_dataframe

VECTOR_COLUMN = "features"
# Features with more categories than this store them in the vocabulary table.
MAX_INLINE_CATEGORIES = 100


class NumericRule(NamedTuple):
    """Imputes missing values with ``center``, then scales as ``(value - center) / spread``."""

    feature: str
    center: float
    spread: float

    def filled(self) -> str:
        return f"coalesce({sql_text.as_double(self.feature)}, {sql_text.double_literal(self.center)})"

    def scaled(self) -> str:
        center, spread = map(sql_text.double_literal, (self.center, self.spread))
        return f"({self.filled()} - {center}) / {spread}"


class CategoryRule(NamedTuple):
    """Imputes missing values with ``default``, then one-hot encodes into ``size`` indicators.

    ``categories`` is sorted by code point, or None if the categories are in the vocabulary table.
    """

    feature: str
    categories: list[str] | None
    default: str
    size: int

    def filled(self) -> str:
        return f"coalesce({sql_text.text(self.feature)}, {sql_text.text_literal(self.default)})"

    def place(self) -> str:
        """Return SQL for the zero-based category index, or ``size`` for an unseen category."""
        if self.categories is None:
            return f"coalesce({sql_text.name(self.looked_up)}, {self.size})"
        categories = sql_text.array(
            map(sql_text.text_literal, self.categories), "string"
        )
        return f"pmod(int(array_position({categories}, {self.filled()})) - 1, {self.size + 1})"

    def indicators(self) -> str:
        """Return SQL for the one-hot array, sliced from a constant so it needs only one lookup."""
        size = self.size
        template = (
            f"concat(array_repeat(0D, {size}), array(1D), array_repeat(0D, {size - 1}))"
        )
        return f"slice({template}, {size + 1} - {self.place()}, {size})"

    @property
    def looked_up(self) -> str:
        """Name of the index column that ``with_places`` adds for a vocabulary feature."""
        return f"_place_of_{self.feature}"


def _count_values(
    df: DataFrame, columns: Sequence[str], data_type: str, folds: int
) -> DataFrame:
    """Return ``position``, ``value`` and per-split ``counts``, computed in a single pass.

    If ``folds`` is 0, split 0 contains all rows. Otherwise split ``k`` excludes ``fold`` k.
    """
    if not folds:
        counts = value_counts(df, columns, data_type)
        return counts.select("position", "value", array("count").alias("counts"))
    return (
        unpivot_as_type(df, columns, data_type, keep=["fold"])
        .groupBy("position", "value")
        .agg(array(*(count_if(col("fold") != k) for k in range(folds))).alias("counts"))
    )


def _fit_numeric_rules_by_split(
    df: DataFrame, columns: Sequence[str], folds: int
) -> list[list[NumericRule]]:
    rules = [[] for _ in range(folds or 1)]
    if columns:
        counts = compact_quartile_counts(
            _count_values(df, columns, "double", folds), len(rules)
        )
        quartiles = imputed_quartiles(counts, ["part", "position"])
        for split, position, q1, median, q3 in sorted(quartiles.collect()):
            if median is not None:
                rules[split].append(
                    NumericRule(columns[position], median, q3 - q1 or 1.0)
                )
    return rules


def _fit_category_rules_by_split(
    df: DataFrame, columns: Sequence[str], folds: int
) -> tuple[list[list[CategoryRule]], DataFrame | None]:
    """Return each split's rules, and the vocabulary for all splits if any feature needs one."""
    counts = explode_part_counts(_count_values(df, columns, "string", folds)).filter(
        "value IS NOT NULL"
    )
    frequency_window = Window.partitionBy("part", "position").orderBy(
        desc("count"), "value"
    )
    rank = row_number().over(frequency_window).alias("rank")
    top_values = counts.select("part", "position", rank, "value")
    top_values = sorted(
        top_values.filter(col("rank") <= MAX_INLINE_CATEGORIES + 1).collect()
    )
    per_feature = groupby(top_values, lambda row: (row.part, row.position))
    categories = {key: [row.value for row in group] for key, group in per_feature}

    high_cardinality = {
        pos
        for (_, pos), values in categories.items()
        if len(values) > MAX_INLINE_CATEGORIES
    }
    vocabulary, sizes = None, {}
    if high_cardinality:
        vocabulary = _build_vocabulary(
            counts.filter(col("position").isin(high_cardinality)), columns
        )
        sizes = {
            row[:2]: row[2]
            for row in vocabulary.groupBy("part", "feature").count().collect()
        }
    rules = [[] for _ in range(folds or 1)]
    for (split, position), values in categories.items():
        feature = columns[position]
        inline_categories = None if position in high_cardinality else sorted(values)
        size = sizes.get((split, feature), len(values))
        rules[split].append(CategoryRule(feature, inline_categories, values[0], size))
    return rules, vocabulary


def _build_vocabulary(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    with_ones = counts.withColumn("one", lit(1))
    ranked = running_totals(with_ones, ["part", "position"], ["value"], ["one"])
    return cut_lineage(
        ranked.select(
            "part",
            column_name_at(columns).alias("feature"),
            col("value").alias("category"),
            col("one_before").cast("int").alias("place"),
        )
    )


def _get_split_vocabulary(vocabulary: DataFrame, split: int) -> DataFrame:
    return vocabulary.filter(col("part") == split).drop("part")


def fit_numeric_rules(df: DataFrame, columns: Sequence[str]) -> list[NumericRule]:
    """Compute the median and post-imputation IQR of each column that has non-missing values."""
    return _fit_numeric_rules_by_split(df, columns, folds=0)[0]


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column with non-null values; the lowest value wins ties."""
    counts = value_counts(df, columns, "string").filter("value IS NOT NULL")
    modes = counts.groupBy("position").agg(F.expr("min(struct(-count, value)).value"))
    return {columns[position]: mode for position, mode in modes.collect()}


class Preprocessor(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits preprocessing rules for its input columns, always excluding the ID and label."""

    def __init__(self, features: Sequence[str] = ()):
        super().__init__()
        self._set(
            inputCols=[
                name for name in features if name.lower() not in (APPLICANT_ID, LABEL)
            ]
        )

    def _fit(self, dataset: DataFrame) -> "PreprocessorModel":
        return self.fit_per_fold(dataset, 0)[0]

    def fit_per_fold(self, df: DataFrame, folds: int) -> list["PreprocessorModel"]:
        """Fit one model per ``fold`` on the rows outside it, sharing the work across folds."""
        numeric_cols, categorical_cols = split_columns_by_type(df, self.getInputCols())
        numeric_rules, (category_rules, vocabulary) = run_concurrently(
            df.sparkSession,
            lambda: _fit_numeric_rules_by_split(df, numeric_cols, folds),
            lambda: _fit_category_rules_by_split(df, categorical_cols, folds),
        )
        return [
            PreprocessorModel(
                *rules, vocabulary and _get_split_vocabulary(vocabulary, split)
            )
            for split, rules in enumerate(zip(numeric_rules, category_rules))
        ]


class PreprocessorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the imputed ``features`` vector: scaled numeric values, then one-hot indicators.

    The vector is sparse whenever that is smaller, so storage grows with the number of features
    rather than the number of categories.
    """

    numericRules = Param(Params._dummy(), "numericRules", "feature, center and spread")
    categoryRules = Param(
        Params._dummy(), "categoryRules", "feature, categories, default and size"
    )

    def __init__(
        self,
        numeric_rules: Sequence[NumericRule] = (),
        category_rules: Sequence[CategoryRule] = (),
        vocabulary: DataFrame | None = None,
    ):
        super().__init__()
        self._set(numericRules=list(numeric_rules), categoryRules=list(category_rules))
        self.vocabulary = vocabulary

    @property
    def numeric_rules(self) -> list[NumericRule]:
        return [NumericRule(*rule) for rule in self.getOrDefault(self.numericRules)]

    @property
    def category_rules(self) -> list[CategoryRule]:
        return [CategoryRule(*rule) for rule in self.getOrDefault(self.categoryRules)]

    @property
    def slot_count(self) -> int:
        """Length of the feature vector."""
        return len(self.numeric_rules) + sum(rule.size for rule in self.category_rules)

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return metadata for each vector entry, including its ``slot`` index and ``slot_name``."""
        numeric = self.numeric_rules
        categorical = self.category_rules
        offsets = accumulate((rule.size for rule in categorical), initial=len(numeric))
        rules_df = create_local_dataframe(
            spark,
            [(offset, *rule, [None], None) for offset, rule in enumerate(numeric)]
            + [
                (offset, rule[0], None, None, *rule[1:3])
                for offset, rule in zip(offsets, categorical)
            ],
            "first int, feature string, center double, spread double, "
            "listed array<string>, mode string",
        )
        slots_df = rules_df.select("*", posexplode("listed").alias("place", "category"))
        if self.vocabulary:
            slots_df = slots_df.unionByName(
                self.vocabulary.join(broadcast(rules_df), "feature")
            )
        return slots_df.selectExpr(
            "first + place AS slot",
            "if(category IS NULL, 'numeric__' || feature, "
            "'categorical__' || feature || '_' || category) AS slot_name",
            "feature",
            "center",
            "spread",
            "category",
            "category = mode AS is_default",
        )

    def with_places(self, df: DataFrame) -> DataFrame:
        """Join category indices from the vocabulary table, as required by ``encoded``."""
        rules = (*self.numeric_rules, *self.category_rules)
        require_columns(df, (rule.feature for rule in rules), "the model's input")
        for rule in self.category_rules:
            if rule.categories is None:
                lookup_df = self.vocabulary.filter(
                    col("feature") == rule.feature
                ).select(
                    col("category").alias("_category"),
                    col("place").alias(rule.looked_up),
                )
                imputed_df = df.withColumn("_category", F.expr(rule.filled()))
                df = join_group_stats(imputed_df, lookup_df, ["_category"]).drop(
                    "_category"
                )
        return df

    def encoded(self) -> Column:
        """Return the feature vector as a dense array of doubles."""
        array_exprs = [
            self._scaled(),
            *(rule.indicators() for rule in self.category_rules),
        ]
        return F.expr(f"concat({', '.join(array_exprs)})")

    def compact(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select ``keep`` plus one column per feature with its scaled value or category index."""
        exprs = [rule.scaled() for rule in self.numeric_rules]
        exprs += [rule.place() for rule in self.category_rules]
        aliased_exprs = (f"{expr} AS _feature_{i}" for i, expr in enumerate(exprs))
        return self.with_places(df).selectExpr(*sql_text.names(keep), *aliased_exprs)

    def _scaled(self) -> str:
        return sql_text.array((rule.scaled() for rule in self.numeric_rules), "double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Pass the sizes as column metadata so neither MLlib stage has to scan the data.
        numeric_vector = array_to_vector(F.expr(self._scaled())).alias(
            "_numbers", metadata={"ml_attr": {"num_attrs": len(self.numeric_rules)}}
        )
        rules = {f"_place_{i}": rule for i, rule in enumerate(self.category_rules)}
        index_cols = (
            F.expr(rule.place()).alias(
                name,
                metadata={"ml_attr": {"type": "nominal", "num_vals": rule.size + 1}},
            )
            for name, rule in rules.items()
        )
        df = self.with_places(dataset).select("*", numeric_vector, *index_cols)
        one_hot_cols = [f"{name}_indicators" for name in rules]
        if rules:
            encoder = OneHotEncoder(
                inputCols=list(rules), outputCols=one_hot_cols, dropLast=True
            )
            df = encoder.fit(df).transform(df)
        assembler = VectorAssembler(
            inputCols=["_numbers", *one_hot_cols], outputCol="_vector"
        )
        vector = col("_vector").alias(VECTOR_COLUMN, metadata={"ml_attr": {}})
        return assembler.transform(df).select(*sql_text.names(dataset.columns), vector)

    def write(self) -> DefaultParamsWriter:
        return _PreprocessorModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _PreprocessorModelReader(cls)


class _PreprocessorModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.vocabulary:
            self.instance.vocabulary.write.parquet(f"{path}/vocabulary")


class _PreprocessorModelReader(DefaultParamsReader):
    def load(self, path: str) -> PreprocessorModel:
        model = super().load(path)
        if any(rule.categories is None for rule in model.category_rules):
            model.vocabulary = self.sparkSession.read.parquet(f"{path}/vocabulary")
        return model
