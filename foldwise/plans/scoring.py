"""Batch scoring jobs: load saved artifacts, predict, write predictions and validate the output."""

import logging
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import astuple, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldwise.frames import aggregate, require_columns, select, union_with_source
from foldwise.functions.metrics import prediction_summary
from foldwise.functions.sql import number, quote
from foldwise.operators.models.regressor import Model
from foldwise.operators.validation import observing_quality
from foldwise.plans.config import JobConfig
from foldwise.runtime import run_in_parallel, local_table
from foldwise.sources.csv_files import read_written_csv, write_csv
from foldwise.sources.tables import Source, read_table
from foldwise.sources.uploads import UploadLayout, load_uploads

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SubmissionReport:
    """Summary statistics for a prediction file and a shape check against the sample submission."""

    n_rows: int
    n_columns: int
    sample_rows: int | None
    sample_columns: int | None
    shape_matches: bool | None
    mean_prediction: float | None
    std_prediction: float | None
    min_prediction: float | None
    max_prediction: float | None

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame."""
        return local_table(
            spark,
            [astuple(self)],
            "n_rows bigint, n_columns int, sample_rows bigint, sample_columns int,"
            " shape_matches boolean, mean_prediction double, std_prediction double,"
            " min_prediction double, max_prediction double",
        )


@dataclass(frozen=True)
class ScoringRun:
    """Predictions read back from the output file, with their submission report."""

    predictions: DataFrame
    report: SubmissionReport


def score(
    spark: SparkSession,
    config: Mapping[str, Any],
    test_path: Source | None = None,
    artifacts_dir: str | None = None,
    output_path: str | None = None,
) -> ScoringRun:
    """Score a table with saved artifacts. Arguments override the configuration.

    The training data is not read; CSV input is parsed with the column types saved during training.
    The output is a CSV with the id and a prediction column named after the target.
    """
    job = JobConfig.parse(config)
    source = job.test_source if test_path is None else test_path
    id_column = job.roles.id_column
    target = job.roles.target_column or "prediction"
    if source is None or not id_column:
        raise ValueError("Scoring needs data.test_path and data.id_column")

    model = Model.load(spark, str(artifacts_dir or job.artifacts_dir))
    types = {
        id_column: model.metadata.get("id_type") or "string",
        **model.features.input_types,
    }
    test_df = read_table(spark, source, csv_types=types)
    require_columns(test_df, [id_column], "id")
    with (
        observing_quality(test_df, "test") if job.validate else nullcontext(test_df)
    ) as observed_df:
        predictions_df = select(model.predict(observed_df, target), [id_column, target])
        written_df = write_predictions(
            predictions_df, str(output_path or job.submission_file)
        )
    sample_df = (
        None if job.sample_source is None else read_table(spark, job.sample_source, {})
    )
    return ScoringRun(written_df, check_submission(written_df, target, sample_df))


def write_predictions(predictions_df: DataFrame, path: str) -> DataFrame:
    """Write predictions as CSV, overwriting existing output, and return the data read back."""
    write_csv(predictions_df, path)
    return read_written_csv(predictions_df.sparkSession, path, like=predictions_df)


def check_submission(
    predictions_df: DataFrame, column: str, sample_df: DataFrame | None = None
) -> SubmissionReport:
    """Summarize predictions and warn if their shape differs from the sample submission."""
    stats_df = predictions_df.selectExpr(
        "count(*)", *prediction_summary(number(column))
    )
    (n_rows, *summary), expected_shape = run_in_parallel(
        predictions_df.sparkSession,
        [
            stats_df.first,
            lambda: (
                None
                if sample_df is None
                else (sample_df.count(), len(sample_df.columns))
            ),
        ],
    )
    shape = (n_rows, len(predictions_df.columns))
    log.info(
        "%d predictions: mean %s, deviation %s, minimum %s, maximum %s",
        n_rows,
        *summary,
    )
    if expected_shape is None:
        return SubmissionReport(*shape, None, None, None, *summary)
    if shape != expected_shape:
        log.warning(
            "The predictions have shape %s, but the template has %s",
            shape,
            expected_shape,
        )
    return SubmissionReport(*shape, *expected_shape, shape == expected_shape, *summary)


def find_mismatched_ids(
    predictions_df: DataFrame, sample_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the ids whose row counts differ between the predictions and the sample submission.

    A shape check alone can miss these, for example when the sample submission is stale.
    """
    ids_by_source = {
        "file": select(predictions_df, [id_column]),
        "sample": select(sample_df, [id_column]),
    }
    return aggregate(
        union_with_source(ids_by_source, "__side"),
        [id_column],
        "count_if(__side = 'file') AS n_predictions",
        "count_if(__side = 'sample') AS n_expected",
    ).filter("n_predictions <> n_expected")


def score_uploads(
    uploads_df: DataFrame, model: Model, id_column: str, output_dir: str
) -> DataFrame:
    """Score the valid records in uploaded CSV files and write ``output_dir/predictions.csv``.

    Each file must have the model's input columns and an integer id, and each record must have a
    non-null id. Invalid files and records are quarantined by
    :func:`foldwise.sources.uploads.load_uploads`.
    """
    types = {id_column: "bigint", **model.features.input_types}
    layout = UploadLayout(types, required=list(types), filled=[id_column])
    scored_df = model.predict(load_uploads(uploads_df, layout, output_dir))
    predictions_df = scored_df.selectExpr(
        "upload_id", "record_no", quote(id_column), "prediction"
    )
    return write_predictions(predictions_df, f"{output_dir}/predictions.csv")
