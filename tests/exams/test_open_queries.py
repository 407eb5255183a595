"""Check the invariants and error bounds of queries that have no single correct result."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from foldwise import FittedFeatures
from foldwise.exams import evaluation, features, forecasts, profiling
from foldwise.exams.tables import NUMERICAL, SCORE_COLUMN
from tests.support import assert_rows_equal, read


def assert_near_quantile(values, estimate, quantile):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + 0.001) * len(values) + 1


def test_table_profile(spark, data_dir):
    table = pq.read_table(f"{data_dir}/survey_responses.parquet")
    n_missing = [
        sum(column.is_null(nan_is_null=True).to_pylist()) for column in table.columns
    ]
    expected = [
        (name, i, n_missing[i], *table.shape)
        for i, name in enumerate(table.column_names)
    ]
    profile = profiling.table_profile(spark, data_dir)
    assert_rows_equal(profile.drop("data_type"), expected)

    type_pairs = {
        (row.data_type, table.schema.types[row.column_index])
        for row in profile.collect()
    }
    assert len(type_pairs) == len(set(table.schema.types)) == len(dict(type_pairs))


def test_approx_quantiles(spark, data_dir):
    responses = read(data_dir, "survey_responses")
    result = profiling.approx_quantiles(spark, data_dir).toPandas().sort_values("pct")
    assert len(result) == 34 * 7
    for name, group in result.groupby("column_name"):
        values = responses[name].astype(float).dropna()
        assert set(group.n_values) == {len(values)}
        if values.empty:
            assert group.estimate.isna().all()
            continue
        assert group.estimate.is_monotonic_increasing
        for row in group.itertuples():
            assert_near_quantile(values, row.estimate, row.pct / 100)


def test_approx_cardinality(spark, data_dir):
    responses = read(data_dir, "survey_responses")
    result = profiling.approx_cardinality(spark, data_dir).collect()
    assert len(result) == 42
    for name, n_values, estimate in result:
        assert n_values == responses[name].count()
        assert estimate == pytest.approx(responses[name].nunique(), rel=0.05, abs=2)
        assert (estimate == 0) == (n_values == 0)


def test_approx_error_quantiles(spark, data_dir):
    scores = read(data_dir, "exam_train").set_index("id")[SCORE_COLUMN]
    forecasts_pdf = read(data_dir, "outside_forecasts")
    errors = (forecasts_pdf.id.map(scores) - forecasts_pdf.forecast).abs().dropna()
    groups = dict(list(errors.groupby(forecasts_pdf.forecaster.map(repr))))
    result = forecasts.approx_error_quantiles(spark, data_dir).collect()
    assert {repr(row.forecaster): row.n_pairs for row in result} == {
        forecaster: len(values) for forecaster, values in groups.items()
    }
    for forecaster, _, *estimates in result:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_near_quantile(groups[repr(forecaster)], estimate, quantile)


def test_impute_median_approx(spark, data_dir, students):
    result = (
        features.impute_median_approx(spark, data_dir)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    original = students.test.set_index("id").sort_index()
    for name in NUMERICAL:
        values = students.train[name].dropna()
        null_mask = original[name].isna()
        (fill,) = set(result[name][null_mask])
        assert max((values < fill).sum(), (values > fill).sum()) <= 0.501 * len(values)
        assert result[name][~null_mask].equals(original[name][~null_mask])


def test_assign_folds(spark, data_dir, students):
    folds = evaluation.assign_folds(spark, data_dir).toPandas().sort_values("id")
    size, remainder = divmod(len(students.train), 5)
    assert list(folds.id) == sorted(students.train.id)
    assert list(folds.groupby("fold").size()) == [
        size + (fold < remainder) for fold in range(5)
    ]
    assert 0.14 < np.mean(np.diff(folds.fold) == 0) < 0.26


def test_domain_features_are_saved_and_imputed_from_train(
    spark, data_dir, students, tmp_path
):
    def derive_features(pdf):
        study = pdf.study_hours.where(pdf.study_hours.between(0, 24))
        sleep = pdf.sleep_hours.where(pdf.sleep_hours.between(1, 24))
        attendance = pdf.class_attendance.where(pdf.class_attendance.between(0, 100))
        bands = pd.cut(
            attendance, [0, 60, 85, 101], right=False, labels=["low", "regular", "high"]
        )
        return pdf[["id"]].assign(
            engaged_hours=study * attendance / 100,
            study_sleep_ratio=study / sleep,
            sleep_debt=(8 - sleep).clip(0),
            restful_sleep=sleep
            * pdf.sleep_quality.map({"poor": 0.5, "average": 0.75, "good": 1}),
            attendance_band=bands.astype(object),
        )

    result = features.domain_features(spark, data_dir, str(tmp_path))
    assert result.dropna().count() == len(students.train) + len(students.test)
    test_df = result.where("dataset = 'test'").drop("dataset")
    train_pdf = derive_features(students.train)
    fills = dict(
        train_pdf.median(numeric_only=True),
        attendance_band=train_pdf.iloc[:, -1].mode()[0],
    )
    assert_rows_equal(test_df, derive_features(students.test).fillna(fills))

    raw_df = spark.read.parquet(f"{data_dir}/exam_test.parquet")
    assert_rows_equal(
        FittedFeatures.load(spark, str(tmp_path)).clean(raw_df).select(test_df.columns),
        test_df,
    )
