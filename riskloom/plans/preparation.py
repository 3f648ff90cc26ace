"""Queries that split, weight and encode applications for modelling.

Statistics are always fitted on the labelled applications and applied to all applications.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.matrix import (
    all_applications,
    feature_columns,
    build_feature_matrix,
    build_labelled_matrix,
    raw_columns,
)
from riskloom.functions import sql_text
from riskloom.functions.columns import split_columns_by_type
from riskloom.jobs.splits import store_split, verify_split
from riskloom.loan_schema import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    HISTORY_TABLES,
    LABEL,
    LABELLED,
    LOAN_TABLES,
    UNLABELLED,
)
from riskloom.ml import preprocessing
from riskloom.ml.preprocessing import NumericRule, Preprocessor, PreprocessorModel
from riskloom.operators import splitting
from riskloom.operators.frames import union_all
from riskloom.plans.workspace import create_split
from riskloom.sources.scratch import cut_lineage, new_scratch_path
from riskloom.sources.tables import read_table, read_tables


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified 80/20 split and return each applicant's assignment."""
    return store_split(spark, data_dir, new_scratch_path(spark, "split"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled applicant to one of five stratified folds."""
    return splitting.stratified_folds(
        read_table(spark, data_dir, LABELLED), APPLICANT_ID, LABEL
    )


def split_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a stored split is reproducible, with each subset's size and positive rate."""
    return verify_split(spark, data_dir, create_split(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-only weights, each giving both classes equal total weight."""
    applications = read_table(spark, data_dir, LABELLED)
    sizes = splitting.class_sizes(applications, LABEL)
    return applications.select(
        APPLICANT_ID,
        LABEL,
        sizes.balanced_weight(LABEL).alias("balanced_weight"),
        sizes.positive_only_weight(LABEL).alias("positive_only_weight"),
    )


def _transform_numeric_fields(
    spark: SparkSession, data_dir: str, apply: Callable[[NumericRule], str], name: str
) -> DataFrame:
    """Transform the raw numeric columns with ``apply`` and pack them into the array ``name``.

    A column with no training values keeps its position in the array as null.
    """
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    labelled = tables[LABELLED]
    columns, _ = split_columns_by_type(labelled, raw_columns(labelled))
    exprs = {
        r.feature: apply(r) for r in preprocessing.fit_numeric_rules(labelled, columns)
    }
    array_expr = sql_text.array(
        (exprs.get(column, "NULL") for column in columns), "double"
    )
    return all_applications(tables).selectExpr(APPLICANT_ID, f"{array_expr} AS {name}")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in numeric application columns with the training median."""
    return _transform_numeric_fields(
        spark, data_dir, NumericRule.filled, "filled_numbers"
    )


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and centre numeric application columns, then scale by the interquartile range."""
    return _transform_numeric_fields(
        spark, data_dir, NumericRule.scaled, "scaled_numbers"
    )


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in categorical application columns with the training mode."""
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    _, columns = split_columns_by_type(tables[LABELLED])
    impute_exprs = {
        column: f"coalesce({sql_text.text(column)}, {sql_text.text_literal(mode)})"
        for column, mode in preprocessing.compute_modes(
            tables[LABELLED], columns
        ).items()
    }
    return all_applications(tables).selectExpr(
        APPLICANT_ID,
        *(
            f"{impute_exprs.get(c, 'string(NULL)')} AS {sql_text.name(c)}"
            for c in columns
        ),
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode categorical application columns and count values unseen in training."""
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    _, columns = split_columns_by_type(tables[LABELLED])
    model = Preprocessor(columns).fit(tables[LABELLED])
    rules = model.category_rules
    indicator_exprs = ", ".join(["array()", *(rule.indicators() for rule in rules)])
    unseen_count_expr = " + ".join(
        ["0", *(f"int({rule.place()} = {rule.size})" for rule in rules)]
    )
    return model.with_places(all_applications(tables)).selectExpr(
        APPLICANT_ID,
        f"CAST(concat({indicator_exprs}) AS array<int>) AS indicators",
        f"{unseen_count_expr} AS unseen_count",
    )


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the preprocessor, then return metadata for each feature vector slot."""
    tables = read_tables(spark, data_dir, (LABELLED, *HISTORY_TABLES))
    features = cut_lineage(build_feature_matrix(tables[LABELLED], tables))
    path = new_scratch_path(spark, "preprocessor")
    Preprocessor(feature_columns(tables[LABELLED])).fit(features).save(path)
    return PreprocessorModel.load(path).slots(spark)


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each application as a numeric feature vector with no missing values."""
    tables = read_tables(spark, data_dir, LOAN_TABLES)
    applications = union_all([tables[LABELLED], tables[UNLABELLED]])
    features = cut_lineage(build_labelled_matrix(applications, tables))
    model = Preprocessor(feature_columns(applications)).fit(
        features.filter(f"{LABEL} IS NOT NULL")
    )
    return model.with_places(features).select(
        APPLICANT_ID, model.encoded().alias("features")
    )
