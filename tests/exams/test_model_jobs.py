"""Test custom models, feature tables, retraining and per-school models against NumPy and pandas."""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from foldwise import FittedFeatures, Model, Preprocessor
from foldwise.exams import jobs, loading
from foldwise.exams.tables import (
    CATEGORICAL,
    FEATURES,
    NUMERICAL,
    SCHOOL_COLUMN,
    SCORE_COLUMN,
)
from foldwise.operators.evaluation import fold_scores
from foldwise.operators.features import preprocessor
from foldwise.operators.models import group_models, training_set
from foldwise.operators.models.group_models import GroupModels
from foldwise.plans import training
from foldwise.plans.feature_tables import write_feature_tables
from tests import brute_force as bf
from tests.support import assert_rows_equal, record_calls, get_physical_plan, read

METRICS = ("rmse", "mae", "r2")


def band_means(x, y, used):
    bands = pd.Series(np.floor(x[:, 1] / 0.5))
    means = pd.Series(y)[used].groupby(bands[used]).mean()
    return bands.map(means).fillna(y[used].mean()).to_numpy()


def strongest_ten(x, y, used):
    with np.errstate(invalid="ignore"):
        abs_corr = (
            pd.DataFrame(x[used]).corrwith(pd.Series(y[used])).abs().fillna(0).round(10)
        )
    return plain_ridge(x[:, np.argsort(-abs_corr, kind="stable")[:10]], y, used)


def plain_ridge(x, y, used):
    return bf.predict(bf.ridge(x[used], y[used]), x)


def test_custom_model_job(spark, data_dir, students, tmp_path):
    expected, y = [], students.y
    for name, fit in {
        "own": band_means,
        "chain": strongest_ten,
        "prefitted": plain_ridge,
    }.items():
        for fold in range(6):
            train_mask = students.folds != fold
            eval_mask = ~train_mask if fold else train_mask
            scores = bf.metrics(
                y[eval_mask], fit(students.x, y, train_mask)[eval_mask], METRICS
            )
            expected.append((name, fold, eval_mask.sum(), *scores))
    assert_rows_equal(
        jobs.custom_model_job(spark, data_dir, str(tmp_path)), expected, 1e-7
    )
    metadata = json.loads(
        (tmp_path / "own" / "artifacts" / "metadata.json").read_text()
    )
    assert metadata["model_params"] == {"feature": 1, "width": 0.5}
    assert len(pd.read_csv(tmp_path / "chain" / "artifacts" / "cv_results.csv")) == 5


def test_custom_models_share_preprocessing(spark, odd_dir, tmp_path, monkeypatch):
    fit_calls = record_calls(monkeypatch, Preprocessor, "fit")
    quality_calls = record_calls(monkeypatch, training, "check_quality")
    materialize_calls = record_calls(monkeypatch, training_set, "materialize")
    jobs.custom_model_job(spark, odd_dir, str(tmp_path))
    assert (len(fit_calls), len(quality_calls), len(materialize_calls)) == (1, 1, 1)

    config = jobs.build_exam_config(
        odd_dir, str(tmp_path / "alone"), data={"test_path": None}
    )
    standalone = training.train(spark, config)
    for name in ("own", "chain", "prefitted"):
        artifacts_dir = tmp_path / name / "artifacts"
        saved_features = FittedFeatures.load(spark, str(artifacts_dir))
        assert_rows_equal(
            saved_features.catalog(spark), standalone.model.features.catalog(spark)
        )
        quality = json.loads((artifacts_dir / "data_quality.json").read_text())
        assert quality == {"train": vars(standalone.quality["train"])}


def test_custom_models_are_validated_on_materialized_data(
    spark, odd_dir, tmp_path, monkeypatch
):
    score_calls = record_calls(monkeypatch, fold_scores, "aggregate")
    summary_calls = record_calls(monkeypatch, training_set, "summarize")
    product_calls = record_calls(monkeypatch, training_set, "design_products")
    jobs.custom_model_job(spark, odd_dir, str(tmp_path))
    assert len(score_calls) == 3
    assert not any(
        "md5(" in get_physical_plan(df)
        for df, *_ in score_calls + summary_calls + product_calls
    )


def test_reloaded_models_are_evaluated_in_one_scan(spark, odd_dir, tmp_path):
    result = jobs.custom_model_job(spark, odd_dir, str(tmp_path))
    assert get_physical_plan(result).count("FileScan") == 1
    keys = [("model_name", "string"), ("fold", "int"), ("n_rows", "bigint")]
    assert result.dtypes == keys + [(name, "double") for name in METRICS]


def test_feature_table_job(spark, data_dir, students, tmp_path):
    names, expected = students.encode.names, []
    for dataset, x in {
        "train": students.x,
        "test": students.encode(students.test),
    }.items():
        for index, (name, values) in enumerate(zip(names, x.T)):
            is_defined = dataset == "train" and np.ptp(values) > 0
            correlation = np.corrcoef(values, students.y)[0, 1] if is_defined else None
            stats = (
                len(values),
                values.min(),
                values.max(),
                np.abs(values).mean(),
                correlation,
            )
            expected.append((dataset, index, name, *stats))
    assert_rows_equal(jobs.feature_table_job(spark, data_dir, str(tmp_path)), expected)
    assert pq.read_table(tmp_path / "train").column_names == [
        "id",
        *names,
        SCORE_COLUMN,
    ]
    assert pq.read_table(tmp_path / "test").column_names == ["id", *names]
    assert (
        FittedFeatures.load(spark, str(tmp_path / "features")).feature_names() == names
    )


def test_feature_columns_may_differ_only_in_case(spark, table, tmp_path):
    df = table([(1, "a.`b"), (2, "A.`b")], "id int, c string")
    features = Preprocessor([], ["c"]).fit(df)
    tables = {"all": df, "none": df.limit(0)}
    result = write_feature_tables(features, tables, "id", "y", str(tmp_path))
    expected = [
        (name, *stats)
        for name in ("c_A.`b", "c_a.`b")
        for stats in [(2, 0.5), (0, None)]
    ]
    assert_rows_equal(result.select("column_name", "n_rows", "mean_abs"), expected)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def fit_reference_ridge(
    pdf, numerical=NUMERICAL, categorical=CATEGORICAL, label=SCORE_COLUMN
):
    column_groups = (
        [name for name in names if pdf[name].notna().any()]
        for names in (numerical, categorical)
    )
    encoder = bf.Encoder(pdf, *column_groups)
    model = bf.ridge(encoder(pdf), pdf[label])
    return len(encoder.names), lambda test_pdf: bf.predict(model, encoder(test_pdf))


def test_retrain_job(spark, data_dir, students, tmp_path):
    records = (
        loading.csv_scan(spark, data_dir).dropna(subset=["id", SCORE_COLUMN]).toPandas()
    )
    records = records.merge(read(data_dir, "csv_uploads"))
    records = records.sort_values(["uploaded_at", "upload_id", "record_no"])
    merged = pd.concat(
        [pdf[["id", *FEATURES, SCORE_COLUMN]] for pdf in (students.train, records)]
    )
    merged = merged.drop_duplicates("id", keep="last")
    holdout_pdf = merged[bf.assign_folds(merged.id) == 1]
    expected = []
    for name, pdf in {"current": students.train, "candidate": merged}.items():
        train_pdf = pdf[bf.assign_folds(pdf.id) != 1]
        n_features, predict = fit_reference_ridge(train_pdf)
        errors = bf.metrics(
            holdout_pdf[SCORE_COLUMN], predict(holdout_pdf), ["rmse", "mae"]
        )
        expected.append((name, len(train_pdf), n_features, len(holdout_pdf), *errors))
    best = min(expected, key=lambda row: row[4])
    result = jobs.retrain_job(spark, data_dir, str(tmp_path))
    assert_rows_equal(result, [(*row, row is best) for row in expected])
    assert sorted(pd.read_parquet(tmp_path / "merged").id) == sorted(merged.id)
    assert Model.load(spark, str(tmp_path / "model")).metadata["n_samples"] == best[1]


def test_retraining_computes_statistics_and_hashes_ids_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    stats_calls = record_calls(monkeypatch, preprocessor, "gather_statistics")
    product_calls = record_calls(monkeypatch, training_set, "design_products")
    jobs.retrain_job(spark, odd_dir, str(tmp_path))
    assert len(stats_calls) == 1
    assert not any(
        "md5(" in get_physical_plan(df) for df, *_ in stats_calls + product_calls
    )
    assert pq.read_table(tmp_path / "merged").column_names == [
        "id",
        *FEATURES,
        SCORE_COLUMN,
    ]


def test_school_models_job(spark, data_dir, students, tmp_path, monkeypatch):
    monkeypatch.setattr(group_models, "ROWS_PER_CHUNK", 40)
    test = students.test
    expected = test[["id"]].assign(scope="overall", n=len(students.y))
    expected["prediction"] = fit_reference_ridge(students.train)[1](test)
    for school, group in students.train.groupby(SCHOOL_COLUMN):
        if len(group) >= 20 and (school_mask := test[SCHOOL_COLUMN] == school).any():
            expected.loc[school_mask, ["scope", "n"]] = "school", len(group)
            expected.loc[school_mask, "prediction"] = fit_reference_ridge(group)[1](
                test[school_mask]
            )
    assert set(expected.scope) == {"school", "overall"}
    assert_rows_equal(
        jobs.school_models_job(spark, data_dir, str(tmp_path), min_rows=20), expected
    )
    submission = pd.concat(
        map(pd.read_csv, (tmp_path / "submission.csv").glob("*.csv"))
    )
    assert_rows_equal(submission[["id", SCORE_COLUMN]], expected[["id", "prediction"]])


def test_group_models_handle_duplicates_constants_and_all_null_features(table):
    data = [("copies", 1.0, "a", 3.0)] * 5
    data += [("copies", 4.0, None, 9.0), ("copies", None, "b", 1.0)]
    data += [
        ("gaps", None, None, 2.0),
        ("gaps", None, None, 4.0),
        ("one", 0.1, "a", 7.0),
    ]
    data = table(
        [*data, (None, 1.0, "a", 5.0)], "g string, x double, c string, y double"
    )
    result = GroupModels.fit(data, "g", ["x"], ["c"], "y", min_rows=1).predict(
        data, "p", "n"
    )
    group = data.where("g = 'copies'").toPandas()
    expected = [
        ("copies", 7, p)
        for p in fit_reference_ridge(group, ["x"], ["c"], "y")[1](group)
    ]
    expected += [
        ("gaps", 2, 3.0),
        ("gaps", 2, 3.0),
        ("one", 1, 7.0),
        (None, None, None),
    ]
    assert_rows_equal(result.select("g", "n", "p"), expected)
    assert GroupModels.fit(data, "g", ["x"], ["c"], "y", min_rows=99).table.count() == 0
