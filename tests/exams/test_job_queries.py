"""End-to-end tests of batch and streaming linear model jobs against NumPy and pandas."""

import numpy as np
import pandas as pd

from foldwise.exams import jobs, streams
from foldwise.exams.tables import (
    CATEGORICAL,
    FEATURES,
    NUMERICAL,
    SCHOOL_COLUMN,
    SCORE_COLUMN,
)
from foldwise.functions.csv_text import NULL_TOKENS
from foldwise.streaming.scoring import read_unidentified_requests
from tests import brute_force as bf
from tests.support import assert_rows_equal, read


def test_full_run_job(spark, data_dir, students, tmp_path):
    fitted = bf.predict(bf.ridge(students.x, students.y), students.x)
    expected = [
        (
            name,
            *bf.mean_and_std(bf.ridge, students.x, students.y, students.folds, name),
            value,
        )
        for name, value in zip(
            ("rmse", "mae", "r2", "mape"), bf.metrics(students.y, fitted)
        )
    ]
    assert_rows_equal(jobs.full_run_job(spark, data_dir, str(tmp_path)), expected)

    cv_results = pd.read_csv(tmp_path / "cv_results.csv")
    fold_metrics = bf.fold_table(bf.ridge, students.x, students.y, students.folds)
    assert list(cv_results) == ["rmse", "mae", "r2", "mape", "fold"]
    assert_rows_equal(
        cv_results, [(*scores, fold) for fold, _, *scores in fold_metrics]
    )


def test_survey_train_job(spark, data_dir, responses, tmp_path):
    x = bf.Encoder(responses.rows, *responses.kinds)(responses.rows)
    y = responses.y
    fold_metrics = bf.fold_table(bf.ridge, x, y, responses.folds)
    fold_metrics.append((0, len(y), *bf.metrics(y, bf.predict(bf.ridge(x, y), x))))
    expected = [
        (fold, n_rows, x.shape[1], *scores[:3])
        for fold, n_rows, *scores in fold_metrics
    ]
    assert_rows_equal(jobs.survey_train_job(spark, data_dir, str(tmp_path)), expected)
    assert (
        spark.read.parquet(str(tmp_path / "unlabelled")).count()
        == responses.n_unlabelled
    )


def test_target_encoded_score_job(spark, data_dir, students, tmp_path):
    def target_encode(pdf, fit_pdf):
        prior = fit_pdf[SCORE_COLUMN].mean()
        scores = fit_pdf.groupby(SCHOOL_COLUMN)[SCORE_COLUMN]
        return (
            pdf[SCHOOL_COLUMN]
            .map((scores.sum() + 10 * prior) / (scores.size() + 10))
            .fillna(prior)
        )

    train = students.train
    test = students.test
    masks = [students.folds == k for k in range(1, 6)]
    oof_means = pd.concat(
        [target_encode(train[mask], train[~mask]) for mask in masks]
    ).sort_index()
    model = bf.least_squares(np.column_stack([students.x, oof_means]), students.y)
    x_test = np.column_stack([students.encode(test), target_encode(test, train)])
    result = jobs.target_encoded_score_job(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, zip(test.id, bf.predict(model, x_test)))
    assert list(pd.read_csv(next(tmp_path.glob("submission.csv/part-*")))) == [
        "id",
        SCORE_COLUMN,
    ]


def test_submission_id_check(spark, data_dir, students):
    scored = set(students.test.id)
    required = set(read(data_dir, "sample_submission").id)
    expected = [
        (key, int(key in scored), int(key in required)) for key in scored ^ required
    ]
    assert_rows_equal(jobs.submission_id_check(spark, data_dir), expected)


def test_upload_score_job(spark, data_dir, students, tmp_path):
    valid, invalid, rejected_files = [], [], []
    for upload in read(data_dir, "csv_uploads").itertuples():
        header, *records = bf.parse_csv_lines(upload.csv_text) or [[]]
        missing_columns = sorted({"id", *FEATURES} - set(header))
        if missing_columns:
            rejected_files.append((upload.upload_id, missing_columns))
            continue
        for record_no, fields in enumerate(records, 1):
            padded = [
                None if text in NULL_TOKENS else text
                for text in fields + [""] * len(header)
            ]
            row = {name: padded[header.index(name)] for name in ("id", *FEATURES)}
            is_numeric = all(
                row[name] is None or bf.is_number(row[name]) for name in NUMERICAL
            )
            if (
                len(fields) <= len(header)
                and bf.is_integer(row["id"] or "")
                and is_numeric
            ):
                valid.append({"upload": upload.upload_id, "number": record_no, **row})
            else:
                invalid.append((upload.upload_id, record_no))
    valid = pd.DataFrame(valid)
    expected = zip(
        valid.upload, valid.number, map(int, valid.id), students.score(valid)
    )
    assert_rows_equal(jobs.upload_score_job(spark, data_dir, str(tmp_path)), expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected_files")), rejected_files
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).dropna()
    assert_rows_equal(quarantine_df.select("upload_id", "record_no"), invalid)


def _scored_requests(data_dir, students):
    requests = read(data_dir, "score_requests").drop_duplicates("request_id")
    ids = [None if pd.isna(key) else int(key) for key in requests.id]
    return requests.assign(
        id=np.array(ids, object), prediction=students.score(requests)
    )


def test_stream_score_job(spark, data_dir, students):
    expected = _scored_requests(data_dir, students)[["request_id", "id", "prediction"]]
    assert_rows_equal(streams.stream_score_job(spark, data_dir), expected)


def test_stream_score_upsert(spark, data_dir, students, tmp_path):
    requests = _scored_requests(data_dir, students)
    ordered = requests.sort_values(["requested_at", "request_id"], na_position="first")
    latest = ordered.dropna(subset="id").drop_duplicates("id", keep="last")
    result = streams.stream_score_upsert(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, latest[["id", "request_id", "prediction"]])
    unidentified_df = read_unidentified_requests(spark, str(tmp_path)).select(
        "request_id"
    )
    assert_rows_equal(unidentified_df, requests[requests.id.isna()][["request_id"]])


def test_stream_prediction_stats(spark, data_dir, students):
    requests = _scored_requests(data_dir, students)
    by_day = requests.prediction.groupby(
        requests.requested_at.fillna(requests.queued_at).dt.date
    )
    expected = [
        (day, len(p), p.mean(), p.std(ddof=0), p.min(), p.max()) for day, p in by_day
    ]
    assert_rows_equal(streams.stream_prediction_stats(spark, data_dir), expected)


def test_stream_refit_ridge(spark, data_dir, students):
    encoder = bf.Encoder(students.train, NUMERICAL, CATEGORICAL, "mean")
    weights, intercept = bf.ridge(encoder(students.train), students.y)
    coefficients = [*zip(encoder.names, weights), ("intercept", intercept)]
    expected = [(*pair, len(students.y)) for pair in coefficients]
    assert_rows_equal(streams.stream_refit_ridge(spark, data_dir), expected)
