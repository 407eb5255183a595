"""Persistent reports for a deployed model: input quality, prediction drift and realized error.

Each batch adds its partial aggregates to a report, so late rows update their time period no matter
how late they arrive. Redelivered rows are counted once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldwise.frames import aggregate, melt, require_columns
from foldwise.functions.metrics import prediction_summary
from foldwise.functions.sql import number, literal_at
from foldwise.operators.evaluation.measures import join_labels
from foldwise.operators.features.vocabulary import Vocabulary, category_sql
from foldwise.operators.models.regressor import Model
from foldwise.runtime import materialize_bucketed, cached, local_table
from foldwise.streaming.batch_table import BatchTable
from foldwise.streaming.feeds import deduplicate_stream, start_table_updates, start

_FINE, _MISSING, _UNSEEN = 0, 1, 2
_ERROR_SUMS_SCHEMA = (
    "week_start date, forecaster string, n_pairs bigint,"
    " squared_error double, absolute_error double"
)


def _make_sum_merger(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    def merge(parts: DataFrame) -> DataFrame:
        sum_exprs = [
            f"sum({name}) AS {name}" for name in parts.columns if name not in keys
        ]
        return aggregate(parts, keys, *sum_exprs)

    return merge


def _input_quality_table(folder: str) -> BatchTable:
    return BatchTable(
        f"{folder}/report", _make_sum_merger(["queued_day", "column_name"])
    )


def monitor_inputs(
    requests: DataFrame,
    numeric_columns: Sequence[str],
    vocabularies: Sequence[Vocabulary],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count missing values and categories unseen in training; see :func:`daily_input_quality`."""
    feature_columns = [
        *numeric_columns,
        *(vocabulary.column for vocabulary in vocabularies),
    ]
    require_columns(requests, feature_columns, "feature")
    status_exprs = [
        f"IF({number(name)} IS NULL, {_MISSING}, {_FINE})" for name in numeric_columns
    ]
    for index, vocabulary in enumerate(vocabularies):
        requests = vocabulary.with_slot(requests, f"__found{index}")
        status_exprs.append(
            f"CASE WHEN {category_sql(vocabulary.column, vocabulary.data_type)} IS NULL"
            f" THEN {_MISSING} WHEN __found{index} IS NULL THEN {_UNSEEN} ELSE {_FINE} END"
        )
    status_columns = [f"finding{index}" for index in range(len(status_exprs))]
    status_df = requests.selectExpr("request_id", "date(queued_at)", *status_exprs)
    status_df = status_df.toDF("request_id", "queued_day", *status_columns)

    def count_quality_issues(batch_df: DataFrame) -> DataFrame:
        counts_df = aggregate(
            melt(batch_df, status_columns, "queued_day"),
            ["queued_day", "place"],
            f"{literal_at(feature_columns, 'place')} AS column_name",
            "count(*) AS n_requests",
            f"count_if(value = {_MISSING}) AS n_missing",
            f"count_if(value = {_UNSEEN}) AS n_unseen",
        )
        return counts_df.drop("place")

    stream_df = deduplicate_stream(status_df, "request_id")
    return start_table_updates(
        stream_df,
        {_input_quality_table(folder): count_quality_issues},
        folder,
        interval,
    )


def daily_input_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return request, missing-value and unseen-category counts per feature and ``queued_at`` day."""
    return _input_quality_table(folder).read(spark)


def _merge_daily_stats(parts: DataFrame) -> DataFrame:
    day_window = "OVER (PARTITION BY request_day)"
    pooled_mean = f"sum(n_requests * mean_prediction) {day_window} / sum(n_requests) {day_window} AS mean"
    squared_deviations = (
        "n_requests * (pow(std_prediction, 2) + pow(mean_prediction - mean, 2))"
    )
    is_constant = "min(min_prediction) = max(max_prediction)"
    return aggregate(
        parts.selectExpr("*", pooled_mean),
        ["request_day"],
        "sum(n_requests) AS n_requests",
        "max(mean) AS mean_prediction",
        f"IF({is_constant}, 0D, sqrt(sum({squared_deviations}) / sum(n_requests))) AS std_prediction",
        "min(min_prediction) AS min_prediction",
        "max(max_prediction) AS max_prediction",
    )


def _prediction_stats_table(folder: str) -> BatchTable:
    return BatchTable(f"{folder}/report", _merge_daily_stats)


def monitor_predictions(
    requests: DataFrame, model: Model, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Summarize the model's predictions by day; see :func:`daily_predictions`."""
    scored = model.predict(requests).selectExpr(
        "request_id",
        "date(coalesce(requested_at, queued_at)) AS request_day",
        "prediction",
    )
    agg_exprs = ["count(*) AS n_requests", *prediction_summary("prediction")]
    transforms = {
        _prediction_stats_table(folder): lambda df: aggregate(
            df, ["request_day"], *agg_exprs
        )
    }
    return start_table_updates(
        deduplicate_stream(scored, "request_id"), transforms, folder, interval
    )


def daily_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily count, mean, standard deviation and range of predictions.

    The day is taken from ``requested_at``, falling back to ``queued_at``.
    """
    return _prediction_stats_table(folder).read(spark)


def _error_table(folder: str) -> BatchTable:
    return BatchTable(
        f"{folder}/report", _make_sum_merger(["week_start", "forecaster"])
    )


def monitor_errors(
    forecasts: DataFrame,
    labelled_df: DataFrame,
    label: str,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate forecast errors by week and forecaster; see :func:`weekly_errors`.

    The stream has ``forecast_id``, ``id``, ``forecaster``, ``forecast_at`` and ``forecast``, and
    ``labelled_df`` has the label for each ``id``. Labels are bucketed by ``id`` at startup, so the
    lookup shuffles only the batch's distinct IDs. Hot keys are salted in the subsequent join.
    """
    valid_df = forecasts.selectExpr(
        "forecast_id",
        "id",
        "forecaster",
        "trunc(date(forecast_at), 'week') AS week_start",
        f"{number('forecast')} AS forecast",
    ).filter("id IS NOT NULL AND forecast IS NOT NULL")

    def compute_errors(
        batch_forecasts: DataFrame, batch_labels: DataFrame
    ) -> DataFrame:
        return join_labels(batch_forecasts, batch_labels, "id", "truth").selectExpr(
            "week_start",
            "forecaster",
            "bigint(truth IS NOT NULL) AS n_pairs",
            "(truth - forecast) * (truth - forecast) AS squared_error",
            "abs(truth - forecast) AS absolute_error",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.drop("forecast_id")) as batch_forecasts:
            with cached(lookup_batch_labels(batch_forecasts, labels)) as batch_labels:
                _error_table(folder).update(
                    compute_errors(batch_forecasts, batch_labels), batch_id
                )

    spark = forecasts.sparkSession
    labels = materialize_bucketed(
        labelled_df.selectExpr("id", f"{number(label)} AS truth"), "id", "labels"
    )
    _error_table(folder).create(local_table(spark, [], _ERROR_SUMS_SCHEMA))
    return start(
        deduplicate_stream(valid_df, "forecast_id"), process_batch, folder, interval
    )


def lookup_batch_labels(forecasts: DataFrame, labels: DataFrame) -> DataFrame:
    """Look up a batch's IDs in the bucketed ``labels`` without shuffling or sorting the labels."""
    return forecasts.select("id").distinct().hint("shuffle_hash").join(labels, "id")


def weekly_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return RMSE and MAE for each week and forecaster with at least one labelled forecast."""
    error_sums_df = _error_table(folder).read(spark).filter("n_pairs > 0")
    return error_sums_df.selectExpr(
        "week_start",
        "forecaster",
        "n_pairs",
        "sqrt(squared_error / n_pairs) AS rmse",
        "absolute_error / n_pairs AS mae",
    )
