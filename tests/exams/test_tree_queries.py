"""Boosted trees at their full settings, held to their accuracy beside least squares."""

import functools
import json

import numpy as np
import pandas as pd
import pytest

from foldwise import Model
from foldwise.exams import jobs, models, tuning
from foldwise.exams.tables import CATEGORICAL, NUMERICAL
from foldwise.runtime import run_in_parallel
from tests import brute_force as bf
from tests.exams.students import load_students

pytestmark = pytest.mark.slow

QUERIES = (
    models.fit_gbdt_regularized,
    models.fit_gbdt_leafwise,
    tuning.tune_gbdt,
    tuning.boosting_early_stop,
    jobs.boosted_train_score_job,
    tuning.compare_models,
    models.fit_by_name,
    models.model_roundtrip,
    models.fit_gbdt,
    models.fit_gbdt_absolute_loss,
    models.feature_importance,
    models.tree_parameter_audit,
)


@pytest.fixture(scope="module")
def students(given_dir):
    return load_students(given_dir)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("trees")


@pytest.fixture(scope="module")
def results(spark, given_dir, output):
    """Each query's result. They run side by side, as one small fit leaves most cores idle."""

    def run(query):
        folder = (
            [] if query is models.feature_importance else [str(output / query.__name__)]
        )
        return query(spark, given_dir, *folder).toPandas()

    found = run_in_parallel(spark, [functools.partial(run, query) for query in QUERIES])
    return {query.__name__: result for query, result in zip(QUERIES, found)}


@pytest.fixture(scope="module")
def linear_rmse(students):
    """Least squares on the holdout split: its error on the training and the held-out rows."""
    held = students.folds == 1
    predicted = bf.predict(
        bf.least_squares(students.x[~held], students.y[~held]), students.x
    )
    return [bf.rmse(students.y[side], predicted[side]) for side in (~held, held)]


def read_metadata(folder):
    return json.loads((folder / "metadata.json").read_text())


@pytest.mark.parametrize(
    ("name", "limit"),
    [("fit_gbdt", 1.05), ("fit_gbdt_leafwise", 1.1), ("fit_gbdt_regularized", 1.25)],
)
def test_squared_error_boosting(results, output, students, linear_rmse, name, limit):
    rows = results[name].set_index("id").loc[students.train.id]
    held = students.folds == 1
    assert list(rows.held_out) == list(held)
    assert bf.rmse(students.y[~held], rows.prediction[~held]) < linear_rmse[0]
    assert (
        0.65 < bf.rmse(students.y[held], rows.prediction[held]) / linear_rmse[1] < limit
    )

    metadata = read_metadata(output / name)
    assert (metadata["n_trees"], metadata["n_samples"]) == (100, (~held).sum())
    assert any("penalty" in note for note in metadata["notes"]) == (
        "regularized" in name
    )


def walk_trees(nodes, students, rows):
    encode = bf.Encoder(students.train, NUMERICAL, CATEGORICAL, scale=False)
    return bf.predict_with_trees(nodes, encode(rows), encode.names)


def test_every_leaf_has_its_twenty_training_rows(spark, results, output, students):
    nodes = (
        Model.load(spark, str(output / "fit_gbdt_leafwise"))
        .tree_nodes(spark)
        .toPandas()
    )
    training = students.train[students.folds != 1]
    predicted, reached = walk_trees(nodes, students, training)
    assert min(reached.values()) >= 20 and nodes.node_no.max() < 64
    returned = results["fit_gbdt_leafwise"].set_index("id").prediction[training.id]
    assert returned.to_numpy() == pytest.approx(predicted)


def test_tree_parameter_audit(results, output, students):
    nodes = results["tree_parameter_audit"]
    predicted, reached = walk_trees(nodes, students, students.train)
    assert reached == dict(zip(zip(nodes.tree_no, nodes.node_no), nodes.n_rows))
    assert (nodes.tree_no.max(), nodes.node_no.max()) == (
        20,
        31,
    ) and nodes.n_rows.min() >= 50
    linear = bf.rmse(students.y, students.score(students.train))
    assert 0.65 < bf.rmse(students.y, predicted) / linear < 1.05
    assert (
        read_metadata(output / "tree_parameter_audit")["model_params"][
            "min_samples_split"
        ]
        == 2
    )


def test_trees_on_odd_rows(spark, odd_dir):
    students = load_students(odd_dir)
    nodes = models.tree_parameter_audit(spark, odd_dir).toPandas()
    _, reached = walk_trees(nodes, students, students.train)
    assert reached == dict(zip(zip(nodes.tree_no, nodes.node_no), nodes.n_rows))
    rows = models.model_roundtrip(spark, odd_dir).toPandas()
    assert len(rows) == len(students.test) and np.isfinite(rows.gbdt_after).all()
    assert rows.gbdt_after.equals(rows.gbdt_before)


def test_absolute_error_boosting(results, students):
    rows = results["fit_gbdt_absolute_loss"].set_index("id").loc[students.train.id]
    held = students.folds == 1
    for side in (held, ~held):
        error = np.abs(students.y[side] - rows.prediction[side]).mean()
        assert (
            0.3
            < error / np.abs(students.y[side] - np.median(students.y[~held])).mean()
            < 0.8
        )


def test_boosted_train_score_job(results, output, students):
    rows = results["boosted_train_score_job"].set_index(["dataset", "id"])
    train = rows.loc["train"].loc[students.train.id]
    test = rows.loc["test"].loc[students.test.id]
    linear = bf.out_of_fold(bf.least_squares, students.x, students.y, students.folds)
    assert list(train.fold) == list(students.folds) and test.fold.isna().all()
    assert (
        0.65 < bf.rmse(students.y, train.prediction) / bf.rmse(students.y, linear) < 1
    )
    assert np.corrcoef(test.prediction, students.score(students.test))[0, 1] >= 0.8

    written = pd.read_csv(
        output / "boosted_train_score_job" / "artifacts" / "cv_results.csv"
    )
    first = students.folds == 1
    assert list(written) == ["rmse", "mae", "r2", "fold"]
    assert written.rmse[0] == pytest.approx(
        bf.rmse(students.y[first], train.prediction[first])
    )


def test_fit_by_name(results, output, students):
    rows = results["fit_by_name"].set_index("model_type")
    assert set(zip(rows.n_samples, rows.n_features)) == {students.x.shape}
    for name, fit in {
        "lr": bf.least_squares,
        "ridge": bf.ridge,
        "lasso": bf.lasso,
    }.items():
        optimum = bf.rmse(
            students.y, bf.predict(fit(students.x, students.y), students.x)
        )
        assert (rows.n_trees[name], rows.train_rmse[name]) == (
            0,
            pytest.approx(optimum),
        )
    for name in ("gbdt", "gbdt_leafwise", "gbdt_regularized"):
        assert (
            rows.n_trees[name] == 20 and rows.train_rmse[name] < 0.8 * students.y.std()
        )
        assert (
            read_metadata(output / "fit_by_name" / name)["model_params"]["n_estimators"]
            == 20
        )


def test_model_roundtrip(results, students):
    rows = results["model_roundtrip"].set_index("id").loc[students.test.id]
    ridge = bf.predict(bf.ridge(students.x, students.y), students.encode(students.test))
    assert rows.ridge_before.to_numpy() == pytest.approx(ridge)
    assert rows.ridge_after.equals(rows.ridge_before) and rows.gbdt_after.equals(
        rows.gbdt_before
    )
    assert rows.gbdt_after.corr(rows.ridge_after) >= 0.7


def test_feature_importance(results, students):
    rows = results["feature_importance"].sort_values("feature_index")
    strongest = np.argmax(
        [abs(np.corrcoef(column, students.y)[0, 1]) for column in students.x.T]
    )
    assert list(rows.feature_name) == students.encode.names
    assert rows.linear_importance.to_numpy() == pytest.approx(
        np.abs(students.baseline[0])
    )
    assert (
        rows.tree_importance.min() >= 0
        and rows.tree_importance.sum() == pytest.approx(1)
    )
    assert rows.tree_importance.argmax() == strongest


def test_compare_models(results, output, students):
    rows = results["compare_models"].set_index("model_type")
    for name, fit in {
        "lr": bf.least_squares,
        "ridge": bf.ridge,
        "lasso": bf.lasso,
    }.items():
        expected = bf.mean_and_std(fit, students.x, students.y, students.folds)
        assert (rows.rmse_mean[name], rows.rmse_std[name]) == pytest.approx(expected)
    assert 0.65 < rows.rmse_mean["gbdt"] / rows.rmse_mean["lr"] < 1
    assert list(rows.index[rows.is_best]) == ["gbdt"] and set(rows.n_rows) == {
        len(students.y)
    }
    assert len(list(output.glob("compare_models/candidates/*/cv_results.csv"))) == 4
    assert read_metadata(output / "compare_models" / "model")["n_samples"] == len(
        students.y
    )


def test_tune_gbdt(results, output, students, linear_rmse):
    rows = results["tune_gbdt"].set_index(["max_depth", "learning_rate"])
    best = rows.validation_rmse.idxmin()
    assert list(rows.sort_values("candidate").index) == [
        (3, 0.1),
        (3, 0.3),
        (5, 0.1),
        (5, 0.3),
    ]
    assert set(rows.n_validation) == {(students.folds == 1).sum()}
    assert all(rows.train_rmse[5] < rows.train_rmse[3]) and list(
        rows.index[rows.is_best]
    ) == [best]
    assert 0.65 < rows.validation_rmse[best] / linear_rmse[1] < 1.05

    saved = read_metadata(output / "tune_gbdt" / "model")
    assert (
        saved["model_params"]["max_depth"],
        saved["model_params"]["learning_rate"],
    ) == best
    assert saved["n_samples"] == len(students.y)


def test_boosting_early_stop(results, output, linear_rmse):
    rows = results["boosting_early_stop"].set_index("n_trees").sort_index()
    grown = rows.dropna()
    best = rows.validation_rmse.idxmin()
    assert list(rows.index) == list(range(1, 101)) and list(
        rows.index[rows.is_best]
    ) == [best]
    assert list(grown.index) == list(range(1, min(best + 10, 100) + 1))
    assert grown.train_rmse.is_monotonic_decreasing
    assert 0.65 < rows.validation_rmse[best] / linear_rmse[1] < 1.25
    assert read_metadata(output / "boosting_early_stop")["n_trees"] == best
