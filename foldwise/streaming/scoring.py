"""Score a stream of requests with a saved model.

Each request has a ``request_id`` (shared by its redeliveries), an entity ``id``, a ``requested_at``
timestamp and the model's input columns. Rows are scored first so that only keys and predictions
are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldwise.frames import aggregate
from foldwise.operators.models.regressor import Model
from foldwise.streaming.batch_table import BatchTable
from foldwise.streaming.feeds import deduplicate_stream, start_table_updates


def _history_table(folder: str) -> BatchTable:
    return BatchTable(f"{folder}/predictions")


def append_predictions(
    requests: DataFrame, model: Model, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append one prediction per distinct request; see :func:`read_all_predictions`."""
    scored = model.predict(requests).select("request_id", "id", "prediction")
    transforms = {_history_table(folder): lambda df: df}
    return start_table_updates(
        deduplicate_stream(scored, "request_id"), transforms, folder, interval
    )


def read_all_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all predictions committed by :func:`append_predictions`."""
    return _history_table(folder).read(spark)


def _get_latest_predictions(scored: DataFrame) -> DataFrame:
    latest_df = aggregate(
        scored, ["id"], "max(struct(requested_at, request_id, prediction)) AS last"
    )
    return latest_df.select("id", "last.*")


def _current_table(folder: str) -> BatchTable:
    return BatchTable(f"{folder}/current", _get_latest_predictions)


def _unidentified_table(folder: str) -> BatchTable:
    return BatchTable(
        f"{folder}/unidentified", lambda df: df.dropDuplicates(["request_id"])
    )


def upsert_predictions(
    requests: DataFrame, model: Model, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the prediction for each entity's latest request; see :func:`read_current_predictions`.

    The latest request has the greatest ``requested_at`` (NULL is oldest), with ties broken by the
    greatest ``request_id``. Arrival order and duplicates do not affect a maximum, so the query is
    stateless. Requests without an ``id`` are quarantined; see :func:`read_unidentified_requests`.
    """
    output_columns = ["id", "requested_at", "request_id", "prediction"]
    transforms = {
        _current_table(folder): lambda df: df.filter("id IS NOT NULL").select(
            output_columns
        ),
        _unidentified_table(folder): lambda df: df.filter("id IS NULL"),
    }
    return start_table_updates(model.predict(requests), transforms, folder, interval)


def read_current_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest prediction per entity, as written by :func:`upsert_predictions`."""
    return _current_table(folder).read(spark)


def read_unidentified_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct requests that :func:`upsert_predictions` quarantined for a NULL ``id``."""
    return _unidentified_table(folder).read(spark)
