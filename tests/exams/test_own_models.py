"""Tests for the custom pipeline stages on array columns and MLlib vectors."""

import pytest
from pyspark.ml import Pipeline

from foldwise import (
    EmptyFoldError,
    Preprocessor,
    Regressor,
    TrainingSet,
    cross_validate,
)
from foldwise.exams import own_models
from foldwise.exams.own_models import BinnedMeanRegressor, Ridge, CorrelationSelector
from foldwise.operators.splitting import Folds, hashed_folds
from tests.support import assert_rows_equal, record_calls, column, get_physical_plan

MODELS = {
    "bands": lambda: BinnedMeanRegressor(feature=0, width=0.5),
    "chain": lambda: Pipeline(
        stages=[CorrelationSelector(count=3), Ridge(vector="strongest", alpha=1.0)]
    ),
}


@pytest.mark.parametrize("name", MODELS)
def test_array_and_vector_inputs_give_same_predictions(sample_rows, monkeypatch, name):
    preprocessor = Preprocessor(["hours", "level"], ["kind"]).fit(sample_rows)
    vector_df = preprocessor.transform(sample_rows).withColumnRenamed("y", "label")
    expected = column(
        MODELS[name]().fit(vector_df).transform(vector_df).orderBy("id"), "prediction"
    )

    monkeypatch.delattr(TrainingSet, "snapshot")
    model = Regressor(MODELS[name]()).fit(TrainingSet(sample_rows, preprocessor, "y"))
    scored_df = model.predict(sample_rows)
    assert column(scored_df.orderBy("id"), "prediction") == pytest.approx(
        expected, rel=1e-10
    )
    assert "UDF" not in get_physical_plan(scored_df)


def make_training_set(df, folds):
    return TrainingSet(
        df, Preprocessor(["hours", "level"], ["kind"]).fit(df), "y", folds
    )


def assert_no_fold_leakage(regressor, data):
    for fold in (*data.folds.numbers, None):
        shared_model = regressor.fit(data, fold).predictor.model
        standalone_model = regressor.learner.estimator.fit(
            data.arrays(fold).toDF("features", "label")
        )
        df = data.arrays().toDF("features", "label")
        actual, expected = (
            column(model.transform(df), "prediction")
            for model in (shared_model, standalone_model)
        )
        assert actual == pytest.approx(expected, rel=1e-9)


def test_all_folds_share_one_aggregation_per_stage(sample_rows, monkeypatch):
    data = make_training_set(sample_rows, hashed_folds(["id"]))
    scatter_calls = record_calls(monkeypatch, own_models, "_means_and_scatter")
    cross_validate(data, MODELS["chain"]())
    assert len(scatter_calls) == 2

    sum_calls = record_calls(monkeypatch, BinnedMeanRegressor, "sum_by_fold")
    regressor = Regressor(MODELS["bands"]())
    narrow_bin_rmse = column(cross_validate(data, regressor), "rmse")
    assert len(sum_calls) == 1
    wide_bin_rmse = column(
        cross_validate(data, regressor.set_params(width=4.0)), "rmse"
    )
    assert len(sum_calls) == 2 and sum(wide_bin_rmse) > sum(narrow_bin_rmse)


@pytest.mark.parametrize("name", MODELS)
def test_shared_aggregation_handles_nulls_duplicates_and_empty_fold(sample_rows, name):
    df = sample_rows.selectExpr("nullif(id, 7) AS id", "hours", "level", "kind", "y")
    df = df.union(df.filter("id IS NULL OR id < 50")).orderBy("id")
    data = make_training_set(
        df, Folds(4, "CASE WHEN id < 300 THEN 1 WHEN id < 600 THEN 3 ELSE 4 END")
    )
    assert_no_fold_leakage(Regressor(MODELS[name]()), data)
    with pytest.raises(EmptyFoldError):
        cross_validate(data, MODELS[name]())
    with pytest.raises(ValueError, match="no rows to train on"):
        Regressor(MODELS[name]()).fit(data.subset("id < 300", data.folds), 1)


def test_folds_selecting_different_features_are_aggregated_separately(sample_rows):
    label_expr = "IF(id % 2 = 0, nvl(hours, 5), nvl(level, 2)) AS y"
    data = make_training_set(
        sample_rows.drop("y").selectExpr("*", label_expr), Folds(2, "int(id % 2 + 1)")
    )
    regressor = Regressor(MODELS["chain"](), stage0__count=1)
    selectors = [regressor.fit(data, fold).predictor.model.stages[0] for fold in (1, 2)]
    assert [selector.getOrDefault("indices") for selector in selectors] == [[1], [0]]
    assert_no_fold_leakage(regressor, data)


@pytest.mark.parametrize("training", [[2], [2, 3], [2, 3, 4]])
def test_constant_feature_has_zero_weight_despite_held_out_outlier(table, training):
    data = [(1, [1e12, 3.0], 1e12)]
    data += [
        (fold, [0.1, float(n)], 2.0 * n) for fold in training for n in range(fold, 9)
    ]
    data = table(data, "fold int, features array<double>, label double")
    ridge = Ridge(vector="features", alpha=0.0)
    sums_by_fold = ridge.sum_by_fold(data, [1, *training])
    train_sums = [sums_by_fold[fold] for fold in training]
    assert not any(sums.scatter[0].any() for sums in train_sums)
    assert_rows_equal(
        [ridge.fit_sums(train_sums).getOrDefault("weights")], [(0.0, 2.0)], 1e-12
    )
