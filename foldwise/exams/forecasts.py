"""Evaluate external score forecasts from tutors, mock exams and apps, grouped by forecaster."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams.tables import SCORE_COLUMN, load
from foldwise.functions.metrics import metric_names
from foldwise.functions.sql import number
from foldwise.operators.evaluation import measures
from foldwise.operators.stats.sketches import group_quantiles

ERROR_PERCENTILES = (50, 90, 99)


def _load_labelled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = load(spark, data_dir, "outside_forecasts").select(
        "id", "forecaster", "forecast"
    )
    return measures.join_labels(
        forecasts_df, load(spark, data_dir, "exam_train"), "id", SCORE_COLUMN
    )


def evaluate_forecasts(
    spark: SparkSession, data_dir: str, metrics: Iterable[str] | None = None
) -> DataFrame:
    """Compute metrics per forecaster and count rows skipped for a missing label or forecast."""
    selected_metrics = metric_names(metrics)
    labelled_df = _load_labelled_forecasts(spark, data_dir)
    return measures.evaluate_complete_pairs(
        labelled_df, SCORE_COLUMN, "forecast", selected_metrics, by=["forecaster"]
    )


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecaster's mean, standard deviation and range as a label-free sanity check."""
    forecasts_df = load(spark, data_dir, "outside_forecasts")
    return measures.prediction_stats(forecasts_df, "forecast", by=["forecaster"])


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of the absolute error per forecaster, within 0.1% rank error."""
    errors_df = _load_labelled_forecasts(spark, data_dir).selectExpr(
        "forecaster", f"abs({number(SCORE_COLUMN)} - {number('forecast')}) AS error"
    )
    probabilities = [pct / 100 for pct in ERROR_PERCENTILES]
    quantile_exprs = [
        f"estimates[{i}] AS p{pct}_error" for i, pct in enumerate(ERROR_PERCENTILES)
    ]
    return (
        group_quantiles(
            errors_df, ["forecaster"], "error", probabilities, rank_error=0.001
        )
        .filter("n_values > 0")
        .selectExpr("forecaster", "n_values AS n_pairs", *quantile_exprs)
    )
