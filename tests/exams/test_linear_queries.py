"""Test linear model fitting, cross-validation and tuning against NumPy."""

import functools
import itertools
import json

import numpy as np
import pandas as pd
import pytest

from foldwise import Model
from foldwise.exams import evaluation, models, tuning
from foldwise.exams.tables import CATEGORICAL, NUMERICAL, SCHOOL_COLUMN, SCORE_COLUMN
from tests import brute_force as bf
from tests.support import assert_rows_equal, read


@pytest.mark.parametrize(
    ("query", "fit"), [(models.fit_ols, bf.least_squares), (models.fit_ridge, bf.ridge)]
)
def test_coefficients(spark, data_dir, students, tmp_path, query, fit):
    weights, intercept = fit(students.x, students.y)
    expected = [*zip(students.encode.names, weights), ("intercept", intercept)]
    assert_rows_equal(query(spark, data_dir, str(tmp_path)), expected)
    assert_rows_equal(Model.load(spark, str(tmp_path)).coefficients(spark), expected)


def test_fit_lasso(spark, data_dir, students):
    fitted = bf.predict(bf.lasso(students.x, students.y), students.x)
    assert_rows_equal(models.fit_lasso(spark, data_dir), zip(students.train.id, fitted))


def test_predict(spark, data_dir, students):
    expected = zip(students.test.id, students.score(students.test))
    assert_rows_equal(models.predict(spark, data_dir), expected)


def test_fit_ridge_schools(spark, data_dir, students, tmp_path):
    encoder = bf.Encoder(students.train, NUMERICAL, [*CATEGORICAL, SCHOOL_COLUMN])
    model = bf.ridge(encoder(students.train), students.y)
    expected = list(zip(students.test.id, bf.predict(model, encoder(students.test))))
    assert_rows_equal(
        models.fit_ridge_schools(spark, data_dir, str(tmp_path)), expected
    )

    test_df = spark.read.parquet(f"{data_dir}/exam_test.parquet")
    assert_rows_equal(
        Model.load(spark, str(tmp_path)).predict(test_df).select("id", "prediction"),
        expected,
    )


def test_holdout_evaluate(spark, data_dir, students):
    splits = {
        "train": students.train[students.folds != 1],
        "validation": students.train[students.folds == 1],
    }
    encoder = bf.Encoder(splits["train"], NUMERICAL, CATEGORICAL, "mean")
    model = bf.least_squares(encoder(splits["train"]), splits["train"][SCORE_COLUMN])
    expected = [
        (
            name,
            len(pdf),
            *bf.metrics(pdf[SCORE_COLUMN], bf.predict(model, encoder(pdf))),
        )
        for name, pdf in splits.items()
    ]
    assert_rows_equal(evaluation.holdout_evaluate(spark, data_dir), expected)


def test_cv_baseline(spark, data_dir, students):
    fold_metrics = bf.fold_table(
        bf.least_squares, students.x, students.y, students.folds
    )
    assert_rows_equal(
        evaluation.cv_baseline(spark, data_dir), [row[:-1] for row in fold_metrics]
    )


def test_cv_per_fold(spark, data_dir, students):
    folds = bf.assign_folds(students.train.id, 10)
    expected = bf.fold_table(
        functools.partial(bf.lasso, alpha=0.1), students.x, students.y, folds
    )
    assert_rows_equal(evaluation.cv_per_fold(spark, data_dir), expected)


def test_cv_score(spark, data_dir, students):
    def mean_squared_log_error(y, p):
        return (
            np.nan if min(*y, *p) <= -1 else np.mean((np.log1p(y) - np.log1p(p)) ** 2)
        )

    scorers = {
        "neg_mean_squared_error": ("RMSE", bf.rmse),
        "neg_root_mean_squared_error": ("ROOT_MEAN_SQUARED_ERROR", bf.rmse),
        "neg_mean_absolute_error": (
            "MEAN_ABSOLUTE_ERROR",
            lambda y, p: np.mean(abs(y - p)),
        ),
        "neg_median_absolute_error": (
            "MEDIAN_ABSOLUTE_ERROR",
            lambda y, p: np.median(abs(y - p)),
        ),
        "neg_mean_absolute_percentage_error": (
            "MEAN_ABSOLUTE_PERCENTAGE_ERROR",
            lambda y, p: np.mean(abs(y - p) / abs(y).clip(2.0**-52)),
        ),
        "neg_mean_squared_log_error": (
            "MEAN_SQUARED_LOG_ERROR",
            mean_squared_log_error,
        ),
        "r2": ("R2", lambda y, p: bf.metrics(y, p, ["r2"])[0]),
        "explained_variance": (
            "EXPLAINED_VARIANCE",
            lambda y, p: 1 - np.var(y - p) / np.var(y),
        ),
    }
    predicted = bf.out_of_fold(bf.least_squares, students.x, students.y, students.folds)
    masks = [students.folds == fold for fold in range(1, 6)]
    expected = []
    for name, (metric, scorer) in scorers.items():
        scores = np.array([scorer(students.y[mask], predicted[mask]) for mask in masks])
        summary = (scores.mean(), scores.std(), scores.min(), scores.max())
        expected += [
            (name, fold, metric, score, *summary)
            for fold, score in enumerate(scores, 1)
        ]
    assert_rows_equal(evaluation.cv_score(spark, data_dir), expected)


def test_cv_leak_free(spark, data_dir, responses):
    expected = []
    for fold in range(1, 6):
        val_mask = responses.folds == fold
        encoder = bf.Encoder(responses.rows[~val_mask], *responses.kinds)
        model = bf.ridge(encoder(responses.rows[~val_mask]), responses.y[~val_mask])
        scores = bf.metrics(
            responses.y[val_mask], bf.predict(model, encoder(responses.rows[val_mask]))
        )
        expected.append((fold, val_mask.sum(), len(encoder.names), *scores[:3]))
    assert_rows_equal(evaluation.cv_leak_free(spark, data_dir), expected)


def test_out_of_fold_predictions_and_errors_by_school(spark, data_dir, students):
    predicted = bf.out_of_fold(bf.least_squares, students.x, students.y, students.folds)
    expected = zip(students.train.id, students.folds, students.y, predicted)
    assert_rows_equal(evaluation.out_of_fold_predictions(spark, data_dir), expected)

    scored = students.train.assign(p=predicted, e=students.y - predicted)
    by_school = [
        (
            None if pd.isna(school) else int(school),
            len(group),
            group[SCORE_COLUMN].mean(),
            group.p.mean(),
        )
        + (np.sqrt((group.e**2).mean()), group.e.abs().mean())
        for school, group in scored.groupby(SCHOOL_COLUMN, dropna=False)
    ]
    assert_rows_equal(evaluation.errors_by_school(spark, data_dir), by_school)


def test_interaction_features_cv(spark, data_dir, students):
    pairs = itertools.combinations_with_replacement(students.x[:, :4].T, 2)
    feature_sets = {
        "base": students.x,
        "interactions": np.column_stack([students.x, *(a * b for a, b in pairs)]),
    }
    expected = [
        (
            name,
            x.shape[1],
            *bf.mean_and_std(bf.least_squares, x, students.y, students.folds),
        )
        for name, x in feature_sets.items()
    ]
    assert_rows_equal(tuning.interaction_features_cv(spark, data_dir), expected)


def test_compare_impute_strategies(spark, data_dir, responses):
    expected = []
    for strategy in ("mean", "median", "most_frequent", "constant"):
        x = bf.Encoder(responses.rows, *responses.kinds, strategy)(responses.rows)
        expected.append(
            (strategy, *bf.mean_and_std(bf.ridge, x, responses.y, responses.folds))
        )
    assert_rows_equal(tuning.compare_impute_strategies(spark, data_dir), expected)


def test_tune_ridge(spark, data_dir, students, tmp_path):
    solvers = {
        10.0**power: functools.partial(bf.ridge, alpha=10.0**power)
        for power in range(6)
    }
    cv_data = (students.x, students.y, students.folds)
    scores = {alpha: bf.mean_and_std(fit, *cv_data) for alpha, fit in solvers.items()}
    best_alpha = min(scores, key=scores.get)
    expected = [
        (n, alpha, *scores[alpha], alpha == best_alpha)
        for n, alpha in enumerate(scores, 1)
    ]
    assert_rows_equal(tuning.tune_ridge(spark, data_dir, str(tmp_path)), expected)

    metadata = json.loads((tmp_path / "model" / "metadata.json").read_text())
    assert (metadata["model_params"]["alpha"], metadata["n_samples"]) == (
        best_alpha,
        len(students.y),
    )


def test_lasso_path(spark, data_dir, students):
    def objective(model, alpha):
        mse = np.mean((students.y - bf.predict(model, students.x)) ** 2)
        return mse / 2 + alpha * np.abs(model[0]).sum()

    path = tuning.lasso_path(spark, data_dir).toPandas()
    assert list(path.groupby("path_step").alpha.first()) == [
        10,
        3,
        1,
        0.3,
        0.1,
        0.03,
        0.01,
    ]
    for alpha, step in path.groupby("alpha"):
        coefs = step.set_index("feature_name").coefficient
        weights = coefs[students.encode.names].to_numpy()
        optimum = objective(bf.lasso(students.x, students.y, alpha), alpha)
        assert step.objective.to_numpy() == pytest.approx(optimum, rel=1e-10)
        assert objective((weights, coefs["intercept"]), alpha) == pytest.approx(
            optimum, rel=1e-10
        )
        assert all(weight == 0 or abs(weight) > 1e-7 for weight in weights)


def test_drop_column_importance(spark, data_dir, students):
    def rmse_without(column):
        column_groups = (
            [name for name in names if name != column]
            for names in (NUMERICAL, CATEGORICAL)
        )
        x = bf.Encoder(students.train, *column_groups)(students.train)
        return bf.mean_and_std(bf.least_squares, x, students.y, students.folds)[0]

    errors = {name: rmse_without(name) for name in (*NUMERICAL, *CATEGORICAL)}
    expected = [
        (name, rmse, rmse - rmse_without(None)) for name, rmse in errors.items()
    ]
    assert_rows_equal(tuning.drop_column_importance(spark, data_dir), expected)


def test_learning_curve(spark, data_dir, students):
    val_mask = students.folds == 1
    buckets = (bf.assign_folds(students.train.id, 40) - 1) // 5
    expected = []
    for step in range(1, 9):
        train_mask = ~val_mask & (buckets < step)
        predicted = bf.predict(
            bf.ridge(students.x[train_mask], students.y[train_mask]), students.x
        )
        errors = (
            bf.rmse(students.y[mask], predicted[mask])
            for mask in (train_mask, val_mask)
        )
        expected.append((step, train_mask.sum(), *errors))
    assert_rows_equal(tuning.learning_curve(spark, data_dir), expected)


def test_linear_config_sweep(spark, data_dir, students, tmp_path):
    def coalesce(value, default):
        return default if value is None else value

    solvers = {
        "lr": lambda x, y, alpha: bf.least_squares(x, y),
        "ridge": bf.ridge,
        "lasso": bf.lasso,
    }
    all_metrics = ["rmse", "mae", "r2", "mape"]
    expected = []
    for run in spark.read.parquet(f"{data_dir}/run_configs.parquet").collect():
        fit = solvers.get(coalesce(run.model_type, "lr"))
        alpha = coalesce(run.alpha, 1.0)
        strategy = coalesce(run.impute_strategy, "median")
        n_folds = coalesce(run.cv_folds, 5)
        metrics = set(coalesce(run.metric_names, all_metrics))
        folds = bf.assign_folds(students.train.id, max(n_folds, 1))
        is_supported = fit and strategy in (
            "mean",
            "median",
            "most_frequent",
            "constant",
        )
        can_evaluate = (
            metrics and metrics <= set(all_metrics) and 2 <= n_folds == len(set(folds))
        )
        if not (is_supported and can_evaluate and alpha >= 0):
            expected.append((run.run_name, "rejected", None, None))
            continue
        scale = coalesce(run.scale_numerical, True)
        x = bf.Encoder(students.train, NUMERICAL, CATEGORICAL, strategy, scale)(
            students.train
        )
        fit = functools.partial(fit, alpha=alpha)
        for name in metrics:
            expected.append(
                (run.run_name, name, *bf.mean_and_std(fit, x, students.y, folds, name))
            )
    assert_rows_equal(
        tuning.linear_config_sweep(spark, data_dir, str(tmp_path)), expected
    )

    rejected = pd.read_csv(tmp_path / "rejected_runs.csv", keep_default_na=False)
    accepted = pd.read_csv(tmp_path / "cv_results.csv", keep_default_na=False)
    assert set(rejected.run_name) == {
        row[0] for row in expected if row[1] == "rejected"
    }
    assert all(rejected.reason)
    assert {*rejected.run_name, *accepted.run_name} == set(
        read(data_dir, "run_configs").run_name
    )
