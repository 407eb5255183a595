"""Profiling of the wide survey table: missing values, types, roles, quantiles and cardinality."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams.tables import GRADE_COLUMN, RESPONSE_ID, load
from foldwise.operators import validation
from foldwise.operators.stats import sketches
from foldwise.operators.stats.correlation import pairwise_correlations
from foldwise.operators.validation import (
    CATEGORICAL,
    NUMERICAL,
    ColumnRoles,
    columns_of_kind,
)
from foldwise.runtime import local_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "survey_responses")


def _numerical_columns(responses_df: DataFrame) -> list[str]:
    return [
        name
        for name in columns_of_kind(responses_df.schema, NUMERICAL)
        if name != RESPONSE_ID
    ]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table size and each column's type and missing value count."""
    return validation.profile(_load_responses(spark, data_dir))


def missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values per column, omitting those that round to 0.00."""
    return validation.missing_percent(_load_responses(spark, data_dir))


def empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that contain only missing values, and log them as a warning."""
    report = validation.check_quality(
        _load_responses(spark, data_dir), "survey_responses"
    )
    rows = [(name, report.n_rows) for name in report.empty_columns]
    return local_table(spark, rows, "column_name string, n_rows bigint")


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's role, inferred from its type, and its encoded feature count."""
    roles = ColumnRoles(target_column=GRADE_COLUMN, id_column=RESPONSE_ID)
    return validation.role_report(_load_responses(spark, data_dir), roles)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of numeric columns over pairwise-complete rows."""
    responses_df = _load_responses(spark, data_dir)
    return pairwise_correlations(responses_df, _numerical_columns(responses_df))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every numeric column with a relative rank error of at most 0.001."""
    responses_df = _load_responses(spark, data_dir)
    return sketches.column_quantiles(
        responses_df, _numerical_columns(responses_df), PERCENTILES, 0.001
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to help choose an encoding before fitting."""
    responses_df = _load_responses(spark, data_dir)
    columns = columns_of_kind(responses_df.schema, NUMERICAL, CATEGORICAL)
    return sketches.column_cardinalities(responses_df, columns)
