"""Tests that linear models give consistent results across vocabulary sizes and solvers."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from foldwise import Preprocessor, Regressor, TrainingSet, hashed_folds
from foldwise.operators.models import linear, moments
from foldwise.operators.stats import products
from foldwise.plans import diagnostics
from foldwise.streaming.refit import IncrementalFit, load_current_model
from tests import brute_force as bf
from tests.support import assert_rows_equal, column

FEATURE_COLUMNS = (["hours", "floor_space"], ["region", "shop", "kind"])


class ShopDataset:
    """Synthetic dataset in which region and floor space are constant within each shop."""

    def __init__(self, spark, n_shops):
        rng = np.random.default_rng(n_shops)
        n_rows = n_shops + 900
        shop_ids = np.append(np.arange(n_shops), rng.integers(0, 60, 900))
        self.pandas = pd.DataFrame(
            {
                "id": np.arange(n_rows),
                "hours": np.where(
                    rng.random(n_rows) < 0.05, np.nan, rng.normal(5, 2, n_rows)
                ),
                "floor_space": shop_ids % 7 * 100.0,
                "region": np.where(shop_ids % 2, "north", "south"),
                "shop": [*(f"s{shop_id}" for shop_id in shop_ids[:-9]), *[None] * 9],
                "kind": rng.choice(["a", "b", "c", None], n_rows),
            }
        )
        effect = (
            2 * self.pandas.hours.fillna(5)
            + 20 * (shop_ids % 2)
            + shop_ids % 7
            + 3 * (shop_ids % 5)
        )
        self.y = (40 + effect + rng.normal(0, 1, n_rows)).to_numpy()
        self.rows = spark.createDataFrame(
            pa.Table.from_pandas(self.pandas.assign(y=self.y))
        )
        self.encode = bf.Encoder(self.pandas, *FEATURE_COLUMNS)
        self.x, self.features = self.encode(self.pandas), Preprocessor(
            *FEATURE_COLUMNS
        ).fit(self.rows)

    def data(self, *folds):
        return TrainingSet(self.rows, self.features, "y", *folds)

    def named(self, model):
        return [*zip(self.encode.names, model[0]), ("intercept", model[1])]


@pytest.fixture(
    scope="module", params=[256, 257, pytest.param(2000, marks=pytest.mark.slow)]
)
def shops(spark, request):
    return ShopDataset(spark, request.param)


def quick_ridge(x, y):
    centered = x - x.mean(0)
    weights = np.linalg.solve(
        centered.T @ centered + np.eye(x.shape[1]), centered.T @ y
    )
    return weights, y.mean() - x.mean(0) @ weights


def test_least_squares_has_minimum_norm_and_scores_unseen_shops(spark, shops):
    model = Regressor("lr").fit(shops.data())
    expected = bf.least_squares(shops.x, shops.y)
    assert_rows_equal(model.coefficients(spark), shops.named(expected), 1e-7)
    assert shops.features.feature_names() == shops.encode.names
    unseen_pdf = shops.pandas[:2].assign(shop="new", kind="a")
    actual = column(
        model.predict(spark.createDataFrame(unseen_pdf)).orderBy("id"), "prediction"
    )
    assert actual == pytest.approx(bf.predict(expected, shops.encode(unseen_pdf)))


def test_lasso_path_satisfies_kkt_conditions(shops):
    lasso_path = diagnostics.compute_lasso_path(
        shops.data(), [30.0, 0.02, 0.001]
    ).toPandas()
    for alpha, step in lasso_path.set_index("feature_name").groupby("alpha"):
        weights = step.coefficient[shops.encode.names].to_numpy()
        residuals = shops.y - shops.x @ weights - step.coefficient["intercept"]
        neg_gradient = shops.x.T @ residuals / len(residuals)
        active_mask = weights != 0
        assert (
            abs(residuals.mean()) < 1e-7 and np.abs(neg_gradient).max() <= alpha + 1e-7
        )
        assert neg_gradient[active_mask] == pytest.approx(
            alpha * np.sign(weights[active_mask]), abs=1e-7
        )
        objective = np.mean(residuals**2) / 2 + alpha * np.abs(weights).sum()
        assert step.objective.to_numpy() == pytest.approx(objective)


def test_drop_column_importance(shops):
    folds = bf.assign_folds(shops.pandas.id, 2)
    names = pd.Series(shops.encode.names)
    rmse = {
        name: bf.mean_and_std(
            quick_ridge, shops.x[:, ~names.str.match(name)], shops.y, folds
        )[0]
        for name in ("nothing", *FEATURE_COLUMNS[0], *FEATURE_COLUMNS[1])
    }
    baseline_rmse = rmse.pop("nothing")
    data = shops.data(hashed_folds(["id"], 2))
    actual = diagnostics.compute_drop_column_importance(data, Regressor("ridge"))
    assert_rows_equal(
        actual, [(name, value, value - baseline_rmse) for name, value in rmse.items()]
    )


def test_learning_curve(shops):
    folds = bf.assign_folds(shops.pandas.id, 6)
    expected = []
    holdout_mask = folds % 3 == 1
    for step in (1, 2):
        train_mask = ~holdout_mask & (folds <= 3 * step)
        y_pred = bf.predict(
            quick_ridge(shops.x[train_mask], shops.y[train_mask]), shops.x
        )
        expected.append(
            (
                step,
                train_mask.sum(),
                *(bf.rmse(shops.y[m], y_pred[m]) for m in (train_mask, holdout_mask)),
            )
        )
    data = shops.data(hashed_folds(["id"], 6))
    assert_rows_equal(
        diagnostics.compute_learning_curve(data, Regressor("ridge"), 3), expected
    )


def test_incremental_fit_with_growing_vocabulary_matches_batch_fit(
    spark, shops, tmp_path
):
    preprocessor = Preprocessor(*FEATURE_COLUMNS, impute_strategy="mean")
    incremental_fit = IncrementalFit(
        preprocessor, Regressor("ridge"), "y", str(tmp_path)
    )
    for batch_id, condition in [(0, "id < 100"), (1, "id >= 100"), (1, "id >= 100")]:
        incremental_fit.update(shops.rows.where(condition), batch_id)
    expected = quick_ridge(
        bf.Encoder(shops.pandas, *FEATURE_COLUMNS, "mean")(shops.pandas), shops.y
    )
    assert_rows_equal(
        load_current_model(spark, str(tmp_path)).coefficients(spark),
        shops.named(expected),
    )


@pytest.mark.parametrize("fit_intercept", [True, False])
@pytest.mark.parametrize(
    ("name", "alpha"), [("ridge", 0.0), ("ridge", 3.0), ("lasso", 0.05)]
)
def test_all_solvers_produce_same_model(
    sample_rows, monkeypatch, name, alpha, fit_intercept
):
    features = Preprocessor(["hours", "level"], ["kind"]).fit(sample_rows)
    data = TrainingSet(sample_rows, features, "y")
    regressor = Regressor(name, alpha=alpha, fit_intercept=fit_intercept)
    expected = regressor.fit(data).predictor.row
    for max_width, expected_notes in [(2, []), (0, [linear.ITERATIVE_NOTE])]:
        monkeypatch.setattr(linear, "MAX_DENSE_WIDTH", max_width)
        model = regressor.fit(data)
        assert model.predictor.row == pytest.approx(expected, rel=1e-6, abs=1e-6)
        assert model.metadata["notes"] == expected_notes


@pytest.mark.parametrize("categorical", [["kind"], ["kind", "shop"]])
def test_lasso_reports_non_convergence_in_metadata(sample_rows, categorical):
    data = TrainingSet(
        sample_rows, Preprocessor(["hours"], categorical).fit(sample_rows), "y"
    )
    model = Regressor("lasso", alpha=0.001, max_iter=1).fit(data)
    assert model.metadata["notes"] == [linear.UNCONVERGED_NOTE]


def test_fold_products_match_when_tasks_buffer_one_matrix(sample_rows, monkeypatch):
    features = Preprocessor(["hours"], ["kind"]).fit(sample_rows)
    folds = hashed_folds(["id"], 9)
    expected = TrainingSet(sample_rows, features, "y", folds).products_by_fold()
    monkeypatch.setattr(moments, "MAX_SQL_COMBINATIONS", 0)
    monkeypatch.setattr(products, "MAX_HELD_SUMS", 1)
    actual = TrainingSet(sample_rows, features, "y", folds).products_by_fold()
    np.testing.assert_allclose(actual, expected, atol=1e-8)
