"""Join applications with credit history to build stored features and the full feature matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.features.application import (
    APPLICATION_FEATURES,
    with_application_features,
)
from riskloom.features.history import (
    HISTORY_FEATURES,
    HISTORY_FEATURE_TYPES,
    with_history_features,
)
from riskloom.functions.columns import columns_except
from riskloom.loan_schema import (
    APPLICANT_ID,
    APPLICATION_SCHEMA,
    LABEL,
    LABELLED,
    UNLABELLED,
)
from riskloom.sources.tables import Tables

ENGINEERED_FEATURES = (*APPLICATION_FEATURES, *HISTORY_FEATURES)


def raw_columns(applications: DataFrame) -> list[str]:
    """Return the application column names, excluding the id and label."""
    return columns_except(applications, APPLICANT_ID, LABEL)


def feature_columns(applications: DataFrame) -> list[str]:
    """Return the model input columns produced by ``build_feature_matrix``, in order."""
    return [*raw_columns(applications), *ENGINEERED_FEATURES]


def all_applications(tables: Tables) -> DataFrame:
    """Union the labelled and unlabelled applications, dropping the label."""
    return tables[LABELLED].drop(LABEL).unionByName(tables[UNLABELLED])


def applicant_ids(tables: Tables) -> DataFrame:
    """Return the distinct ids of all labelled and unlabelled applicants."""
    return (
        tables[LABELLED]
        .select(APPLICANT_ID)
        .union(tables[UNLABELLED].select(APPLICANT_ID))
        .distinct()
    )


def build_feature_matrix(applications: DataFrame, history: Tables) -> DataFrame:
    """Build one row per application with the id, raw columns and ``ENGINEERED_FEATURES``.

    The label is dropped first and nothing is fitted, so there is no leakage from the target or
    from other applications. The matrix can be built once and reused across all folds.
    """
    return with_history_features(
        with_application_features(applications.drop(LABEL)), history
    )


def build_labelled_matrix(applications: DataFrame, history: Tables) -> DataFrame:
    """Build the feature matrix with the label retained, for evaluating features or scores."""
    return with_history_features(with_application_features(applications), history)


def standard_store_schema() -> StructType:
    """Return the feature store schema for the standard application fields, excluding the id."""
    history_schema = StructType.fromDDL(
        ", ".join(map(" ".join, HISTORY_FEATURE_TYPES.items()))
    )
    return StructType([*APPLICATION_SCHEMA, *history_schema])
