"""Ingestion and validation of the Parquet tables and the CSV files uploaded by schools."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams.tables import (
    EXAM_ROLES,
    FEATURES,
    GRADE_COLUMN,
    NUMERICAL,
    RESPONSE_FEATURES,
    RESPONSE_ID,
    SCORE_COLUMN,
    load,
)
from foldwise.frames import union_with_source
from foldwise.operators.validation import ColumnRoles, validate_and_select
from foldwise.runtime import run_in_parallel, unique_shared_path
from foldwise.sources import uploads

STUDENT_UPLOAD_LAYOUT = uploads.UploadLayout(
    types={
        "id": "bigint",
        **{name: "double" if name in NUMERICAL else "string" for name in FEATURES},
        SCORE_COLUMN: "double",
    },
    required=FEATURES,
    target=SCORE_COLUMN,
)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and union both student tables, keeping id, features and score, with NaN as NULL."""

    def scan(table: str, has_target: bool) -> DataFrame:
        return validate_and_select(
            load(spark, data_dir, table), EXAM_ROLES, table, has_target
        )

    train_df, test_df = run_in_parallel(
        spark, [lambda: scan("exam_train", True), lambda: scan("exam_test", False)]
    )
    return union_with_source({"train": train_df, "test": test_df}, "dataset")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the survey's id, configured features and grade, converting NaN to NULL."""
    roles = ColumnRoles(RESPONSE_FEATURES, GRADE_COLUMN, RESPONSE_ID)
    return roles.select(load(spark, data_dir, "survey_responses"))


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploads into one typed table, quarantining invalid files and records."""
    uploads_df = load(spark, data_dir, "csv_uploads")
    return uploads.load_uploads(
        uploads_df,
        STUDENT_UPLOAD_LAYOUT,
        output_dir or unique_shared_path(spark, "uploads"),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types separately for each upload to expose schema mismatches."""
    return uploads.infer_column_types(load(spark, data_dir, "csv_uploads"))


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload's header has all features and, where expected, the score."""
    return uploads.check_headers(
        load(spark, data_dir, "csv_uploads"), STUDENT_UPLOAD_LAYOUT
    )


def csv_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uploaded numeric columns that contain non-numeric values, with an example of each."""
    uploads_df = load(spark, data_dir, "csv_uploads")
    return uploads.find_invalid_numbers(uploads_df, [*NUMERICAL, SCORE_COLUMN])
