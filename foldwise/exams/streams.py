"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output_dir`` resumes it and processes only new files.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams.tables import (
    CATEGORICAL,
    FEATURE_TYPES,
    NUMERICAL,
    SCORE_COLUMN,
    STANDARD_PREPROCESSOR,
    load,
    load_or_fit_baseline,
    table_path,
)
from foldwise.operators.features.fitted import FEATURES_DOCUMENT, FittedFeatures
from foldwise.operators.features.preprocessor import Preprocessor
from foldwise.operators.models.regressor import MODEL_DOCUMENT, Regressor
from foldwise.runtime import local_table, unique_shared_path
from foldwise.sources.storage import exists
from foldwise.streaming import monitoring, refit, scoring
from foldwise.streaming.feeds import read_parquet_stream

_FEATURE_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items()
)

STUDENT_SCHEMA = f"id bigint, {_FEATURE_FIELDS}, {SCORE_COLUMN} double"
REQUEST_SCHEMA = (
    "request_id bigint, id bigint, requested_at timestamp_ntz, queued_at timestamp_ntz,"
    f" {_FEATURE_FIELDS}"
)
FORECAST_SCHEMA = "forecast_id bigint, id bigint, forecaster string, forecast_at timestamp_ntz, forecast double"


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "score_requests"), REQUEST_SCHEMA
    )


def stream_score_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the request stream, producing exactly one prediction per distinct request."""
    output_path = output_dir or unique_shared_path(spark, "request-scores")
    model = load_or_fit_baseline(spark, data_dir, output_path)
    scoring.append_predictions(
        _read_request_stream(spark, data_dir), model, output_path
    ).awaitTermination()
    return scoring.read_all_predictions(spark, output_path)


def stream_score_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return the prediction for each student's latest request."""
    output_path = output_dir or unique_shared_path(spark, "current-scores")
    model = load_or_fit_baseline(spark, data_dir, output_path)
    scoring.upsert_predictions(
        _read_request_stream(spark, data_dir), model, output_path
    ).awaitTermination()
    return scoring.read_current_predictions(spark, output_path).select(
        "id", "request_id", "prediction"
    )


def stream_input_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values and unseen categories in the requests, per day and feature."""
    output_path = output_dir or unique_shared_path(spark, "input-quality")
    if not exists(spark, f"{output_path}/{FEATURES_DOCUMENT}"):
        train_df = load(spark, data_dir, "exam_train")
        Preprocessor(categorical_features=CATEGORICAL).fit(train_df).save(
            spark, output_path
        )
    fitted_features = FittedFeatures.load(spark, output_path)
    request_stream = _read_request_stream(spark, data_dir)
    monitoring.monitor_inputs(
        request_stream, NUMERICAL, fitted_features.categorical, output_path
    ).awaitTermination()
    return monitoring.daily_input_quality(spark, output_path)


def stream_prediction_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean, spread and range of the predictions for each day's requests."""
    output_path = output_dir or unique_shared_path(spark, "daily-predictions")
    model = load_or_fit_baseline(spark, data_dir, output_path)
    monitoring.monitor_predictions(
        _read_request_stream(spark, data_dir), model, output_path
    ).awaitTermination()
    return monitoring.daily_predictions(spark, output_path)


def stream_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute weekly error metrics for each external forecaster against the actual scores."""
    output_path = output_dir or unique_shared_path(spark, "weekly-errors")
    forecast_stream = read_parquet_stream(
        spark, table_path(data_dir, "outside_forecasts"), FORECAST_SCHEMA
    )
    actuals_df = load(spark, data_dir, "exam_train")
    monitoring.monitor_errors(
        forecast_stream, actuals_df, SCORE_COLUMN, output_path
    ).awaitTermination()
    return monitoring.weekly_errors(spark, output_path)


def stream_refit_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refit a ridge model as training rows arrive, and return its coefficients."""
    output_path = output_dir or unique_shared_path(spark, "current-ridge")
    train_stream = read_parquet_stream(
        spark, table_path(data_dir, "exam_train"), STUDENT_SCHEMA
    )
    preprocessor = replace(STANDARD_PREPROCESSOR, impute_strategy="mean")
    query = refit.start_incremental_refit(
        train_stream, preprocessor, Regressor("ridge"), SCORE_COLUMN, output_path
    )
    query.awaitTermination()
    if not exists(spark, f"{output_path}/model/{MODEL_DOCUMENT}"):
        return local_table(
            spark, [], "feature_name string, coefficient double, n_samples bigint"
        )
    model = refit.load_current_model(spark, output_path)
    n_samples_expr = f"bigint({model.metadata['n_samples']}) AS n_samples"
    return model.coefficients(spark).selectExpr("*", n_samples_expr)
