"""Tests for the training and scoring jobs, their configuration and the CLI."""

import json
import logging
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from foldwise import (
    EmptyFoldError,
    Model,
    load_config,
    prepare_training,
    runtime,
    score,
    train,
)
from foldwise.__main__ import main
from foldwise.exams import tuning
from foldwise.plans import sweep
from foldwise.plans.config import JobConfig
from tests import brute_force as bf
from tests.support import assert_rows_equal

FEATURE_COLUMNS = (["hours", "level"], ["kind"])
CODES = {"01": 10, "02": 20, "x": 60}


@pytest.fixture
def config(sample, tmp_path):
    pdf = sample.drop(columns=["shop", "clerk"])
    pdf[:700].to_csv(tmp_path / "train.csv", index=False)
    pdf[700:][["kind", "level", "id", "hours"]].to_csv(
        tmp_path / "test.csv", index=False
    )
    pdf[700:][["id", "y"]].to_csv(tmp_path / "template.csv", index=False)
    return {
        "data": {
            "train_path": str(tmp_path / "train.csv"),
            "test_path": str(tmp_path / "test.csv"),
            "sample_submission_path": str(tmp_path / "template.csv"),
            "target_column": "y",
            "id_column": "id",
        },
        "output": {
            "artifacts_dir": str(tmp_path / "artifacts"),
            "submission_file": str(tmp_path / "submission.csv"),
        },
    }


def test_cli_trains_and_scores(spark, sample, config, tmp_path, capsys):
    config_path = tmp_path / "job.json"
    config_path.write_text(json.dumps(config))
    main(["train", "--config", str(config_path)])
    config["data"]["train_path"] = str(tmp_path / "scoring must not need this.csv")
    config_path.write_text(json.dumps(config))
    main(
        ["score", "--config", str(config_path), "--output", str(tmp_path / "elsewhere")]
    )
    assert "shape_matches" in capsys.readouterr().out

    encoder = bf.Encoder(sample[:700], *FEATURE_COLUMNS)
    model = bf.least_squares(encoder(sample[:700]), sample.y[:700])
    output_pdf = pd.concat(map(pd.read_csv, tmp_path.glob("elsewhere/part-*")))
    assert list(output_pdf) == ["id", "y"]
    assert_rows_equal(
        output_pdf, zip(sample.id[700:], bf.predict(model, encoder(sample[700:])))
    )

    artifacts_dir = tmp_path / "artifacts"
    fold_metrics = pd.read_csv(artifacts_dir / "cv_results.csv").drop(columns="fold")
    summary = json.loads((artifacts_dir / "cv_summary.json").read_text())
    assert summary["mean_metrics"] == pytest.approx(fold_metrics.mean().to_dict())
    assert summary["std_metrics"] == pytest.approx(fold_metrics.std().to_dict())
    assert (
        json.loads((artifacts_dir / "data_quality.json").read_text())["test"]["n_rows"]
        == 200
    )


def test_rerun_overwrites_artifacts_and_predictions(
    spark, config, sample_rows, tmp_path, caplog
):
    train(spark, config)
    assert score(spark, config).report.shape_matches

    config |= {
        "model": {"type": "lasso"},
        "training": {"cv_folds": 3, "balanced_folds": True},
    }
    run = train(spark, config)
    assert [row.n_rows for row in run.scores.rows] == [700, 234, 233, 233]
    assert len(pd.read_csv(tmp_path / "artifacts" / "cv_results.csv")) == 3
    assert (
        Model.load(spark, str(tmp_path / "artifacts")).metadata["model_type"] == "lasso"
    )
    assert_rows_equal(
        run.predict_test().select("id", "prediction"), score(spark, config).predictions
    )

    with caplog.at_level(logging.WARNING, "foldwise"):
        rerun = score(spark, config, test_path=sample_rows.where("id < 10"))
    values = rerun.predictions.toPandas().y
    assert (len(values), rerun.report.shape_matches) == (
        10,
        False,
    ) and "template" in caplog.text
    assert rerun.report.std_prediction == pytest.approx(np.std(values))

    empty_report = score(spark, config, test_path=sample_rows.limit(0)).report
    assert (
        empty_report.n_rows,
        empty_report.n_columns,
        empty_report.mean_prediction,
    ) == (0, 2, None)
    with pytest.raises(ValueError, match="hours"):
        score(spark, config, test_path=sample_rows.drop("hours"))


def test_folds_use_all_columns_without_id_column(spark, sample_rows, tmp_path):
    df = sample_rows.select("hours", "y")
    config = {"data": {"target_column": "y"}}
    original_run = train(spark, config, df, artifacts_dir=str(tmp_path))
    repartitioned_run = train(
        spark, config, df.repartition(5), artifacts_dir=str(tmp_path)
    )
    assert_rows_equal(original_run.scores.rows, repartitioned_run.scores.rows)


def test_reusing_prepared_data_matches_separate_runs(spark, config, sample_rows):
    df = sample_rows.selectExpr("nullif(id, 7) AS id", "hours", "level", "kind", "y")
    df = df.union(df.where("id IS NULL OR id < 50"))
    prepared = prepare_training(spark, config, df)
    for model_type in ("ridge", "lasso"):
        run_config = config | {"model": {"type": model_type}}
        prepared_run = train(spark, run_config, df, prepared=prepared)
        assert_rows_equal(
            prepared_run.scores.rows, train(spark, run_config, df).scores.rows
        )
        assert prepared_run.model.metadata["id_type"] == "bigint"

    with pytest.raises(ValueError, match="preparation"):
        train(spark, config | {"training": {"cv_folds": 3}}, df, prepared=prepared)
    with pytest.raises(ValueError, match="preparation"):
        train(spark, config, sample_rows, prepared=prepared)


def test_invalid_input_fails_before_saving_artifacts(
    spark, config, sample_rows, tmp_path
):
    df = sample_rows.drop("shop", "clerk")
    with pytest.raises(ValueError, match="target"):
        train(spark, config, df.drop("y"), df)
    with pytest.raises(ValueError, match="kind"):
        train(spark, config, df, df.drop("kind"))
    with pytest.raises(ValueError, match="label has missing"):
        train(spark, config, df.selectExpr("id", "level", "hours AS y"), df)
    with pytest.raises(EmptyFoldError):
        train(spark, config, df.where("id < 4"), df)
    assert not (tmp_path / "artifacts").exists()


@pytest.mark.parametrize(
    "change",
    [
        {"model": {"type": "Ridge"}},
        {"model": {"params": {"depth": 3}}},
        {"evaluation": {"metrics": ["accuracy"]}},
        {"preprocessing": {"impute_stratgy": "mean"}},
        {"training": {"cv_folds": 1}},
        {"outputs": {}},
    ],
)
def test_invalid_config_is_rejected_before_using_spark(change):
    with pytest.raises(ValueError):
        train(None, {"data": {"train_path": "nowhere", "target_column": "y"}, **change})


def test_null_settings_use_defaults():
    job = JobConfig.parse({"preprocessing": {"impute_strategy": None}, "model": None})
    assert (job.validate, job.n_folds, job.seed, job.regressor.model_type) == (
        True,
        5,
        42,
        "lr",
    )
    assert (job.preprocessor.impute_strategy, job.preprocessor.scale_numerical) == (
        "median",
        True,
    )
    assert job.metrics == ("rmse", "mae", "r2", "mape")


def test_example_config_is_valid():
    example_path = Path(__file__).parents[1] / "examples" / "exam_scores.yaml"
    assert (
        JobConfig.parse(load_config(example_path)).roles.target_column == "exam_score"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[4]"])
def test_checkpoint_dir_is_required_outside_local_mode(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    if master == "local[4]":
        assert runtime.get_shared_folder(session).startswith("file:")
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert runtime.unique_shared_path(session, "job").startswith(
        "hdfs:///shared/foldwise/job-"
    )


def test_scoring_input_uses_training_column_types(spark, config, tmp_path):
    records = (
        f"{n},{code},{n % 2},{y}" for n, (code, y) in enumerate([*CODES.items()] * 9)
    )
    (tmp_path / "train.csv").write_text("\n".join(["id,code,hours,y", *records]))
    (tmp_path / "test.csv").write_text("id,code,hours\n1,01,0.5\n2,02,1\n")
    predictions_df = train(spark, config).predict_test().select("id", "prediction")
    assert_rows_equal(predictions_df, [(1, 10.0), (2, 20.0)])
    assert_rows_equal(score(spark, config).predictions, predictions_df)


def test_sweep_results_are_independent_of_batch_size(spark, odd_dir, monkeypatch):
    expected = tuning.linear_config_sweep(spark, odd_dir)
    monkeypatch.setattr(sweep, "RUNS_AT_A_TIME", 5)
    assert_rows_equal(tuning.linear_config_sweep(spark, odd_dir), expected)
