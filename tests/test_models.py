import functools
import json
import shutil
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import functions as F

from foldwise import (
    EmptyFoldError,
    FeatureEncoder,
    FittedFeatures,
    Model,
    NotFittedError,
    Preprocessor,
    Regressor,
    TrainingSet,
    cross_validate,
    cross_validation_scores,
    hashed_folds,
    out_of_fold_predictions,
)
from foldwise.operators.evaluation.cross_validation import cross_validate_many
from foldwise.operators.models import moments, training_set
from foldwise.plans.selection import cross_validate_without_leakage
from foldwise.sources.storage import ArtifactFolder
from tests import brute_force as bf
from tests.support import assert_rows_equal, column, get_physical_plan

FEATURE_COLUMNS = (["hours", "level"], ["kind"])
FOLDS = hashed_folds(["id"], 3)


@pytest.fixture(scope="module")
def data(sample_rows):
    return TrainingSet(
        sample_rows, Preprocessor(*FEATURE_COLUMNS).fit(sample_rows), "y", FOLDS
    )


@pytest.fixture(scope="module")
def x(sample):
    return bf.Encoder(sample, *FEATURE_COLUMNS)(sample)


def make_unscaled_training_set(df, folds=FOLDS):
    features = Preprocessor(scale_numerical=False).fit(df.drop("id", "y"))
    return TrainingSet(df, features, "y", folds)


def predictions(model, df):
    return column(model.predict(df).orderBy("id"), "prediction")


@pytest.mark.parametrize(
    ("name", "slope"), [("lr", 2.0), ("ridge", 4 / 3), ("lasso", 1.0)]
)
def test_regularization_uses_conventional_scaling(spark, table, name, slope):
    model = Regressor(name).fit(
        make_unscaled_training_set(
            table([(0, -1, 0), (1, 1, 4)], "id int, x int, y int")
        )
    )
    assert_rows_equal(model.coefficients(spark), [("x", slope), ("intercept", 2.0)])


def test_least_squares_returns_minimum_norm_solution_at_any_scale(spark):
    df = spark.range(200).selectExpr(
        "id",
        "id * 1e6 AS big",
        "id * 2e6 AS twice",
        "id % 7 * 1e-6 AS small",
        "0.1D AS fixed",
        "id * 5 + id % 7 + 3 AS y",
    )
    model = Regressor("lr").fit(make_unscaled_training_set(df))
    assert model.predictor.row == pytest.approx([3, 1e-6, 2e-6, 1e6, 0], rel=1e-7)


def test_handles_large_offset_and_constant_labels(spark):
    offset_df = spark.range(200).selectExpr(
        "id", "id % 10 AS x", "2e9 + id % 10 * 3 AS y"
    )
    assert Regressor("lr").fit(
        make_unscaled_training_set(offset_df)
    ).predictor.row == pytest.approx([2e9, 3])
    constant_df = spark.range(200).selectExpr("id", "sqrt(id) AS x", "50D AS y")
    assert set(
        column(
            cross_validate(make_unscaled_training_set(constant_df), Regressor("lr")),
            "r2",
        )
    ) == {1.0}


def test_fit_without_intercept(data, sample, x):
    predictor = Regressor("lr", fit_intercept=False).fit(data).predictor
    assert predictor.row == pytest.approx([0, *np.linalg.lstsq(x, sample.y)[0]])


def test_sql_and_batched_fold_products_match(sample_rows, monkeypatch):
    features = Preprocessor(["hours"], ["kind", "level"]).fit(
        sample_rows.where("kind <> 'a'")
    )
    sql_products = TrainingSet(sample_rows, features, "y", FOLDS).products_by_fold()
    monkeypatch.setattr(moments, "MAX_SQL_COMBINATIONS", 0)
    batched_products = TrainingSet(sample_rows, features, "y", FOLDS).products_by_fold()
    np.testing.assert_allclose(sql_products, batched_products, atol=1e-8)


@pytest.mark.parametrize(
    ("categorical", "name", "alpha", "tolerance"),
    [
        (["shop", "kind"], "ridge", 2.0, 1e-9),
        (["shop", "kind"], "ridge", 0.0, 1e-9),
        (["shop", "kind", "clerk"], "ridge", 2.0, 1e-9),
        (["shop", "kind"], "lasso", 0.01, 1e-7),
    ],
)
def test_linear_models_with_high_cardinality_features(
    spark, sample, sample_rows, tmp_path, categorical, name, alpha, tolerance
):
    features = Preprocessor(["hours"], categorical, scale_numerical=False).fit(
        sample_rows
    )
    fitted = Regressor(name, alpha=alpha).fit(
        TrainingSet(sample_rows, features, "y", FOLDS), 1
    )
    fitted.save(spark, str(tmp_path))
    model = Model.load(spark, str(tmp_path))

    encoder = bf.Encoder(sample, ["hours"], categorical, scale=False)
    train_mask = bf.assign_folds(sample.id, 3) != 1
    reference_model = getattr(bf, name)(
        encoder(sample)[train_mask], sample.y[train_mask], alpha
    )
    expected_coefficients = [
        *zip(encoder.names, reference_model[0]),
        ("intercept", reference_model[1]),
    ]
    assert_rows_equal(model.coefficients(spark), expected_coefficients, tolerance)
    expected_predictions = bf.predict(reference_model, encoder(sample))
    assert predictions(model, sample_rows) == pytest.approx(
        expected_predictions, rel=tolerance
    )


@pytest.mark.parametrize(
    "params",
    [
        {"n_estimators": 6, "max_depth": 2, "learning_rate": 0.1},
        {"n_estimators": 2, "max_depth": 6, "learning_rate": 0.3},
    ],
)
def test_boosting_matches_reference_implementation(sample, sample_rows, params):
    df = sample_rows.selectExpr("id", "floor(hours) AS hours", "level", "kind", "y")
    encoder = bf.Encoder(
        sample.assign(hours=np.floor(sample.hours)), *FEATURE_COLUMNS, scale=False
    )
    expected = bf.fit_gradient_boosting(
        encoder(sample.assign(hours=np.floor(sample.hours))), sample.y.values, **params
    )
    model = Regressor("gbdt", **params).fit(make_unscaled_training_set(df))
    assert predictions(model, df) == pytest.approx(expected, rel=1e-8)
    assert model.metadata["n_trees"] == params["n_estimators"]


def test_absolute_error_is_robust_to_outliers_at_any_scale(spark):
    label_expr = "IF(id % 50 = 1, 1e12, 1e4 * (id % 3)) AS y"
    df = spark.range(600).selectExpr("id", "id % 3 AS x", label_expr)
    regressor = Regressor("gbdt", loss="absolute_error", n_estimators=15, max_depth=2)
    actual = predictions(regressor.fit(make_unscaled_training_set(df)), df)
    assert actual[:3] == pytest.approx([0, 1e4, 2e4], abs=1500)


def test_subsampled_high_cardinality_trees_are_reproducible_after_reload(
    spark, sample_rows, tmp_path
):
    features = Preprocessor(["hours", "level"], ["shop"]).fit(sample_rows)
    wide_data = TrainingSet(sample_rows, features, "y")
    regressor = Regressor("xgboost", n_estimators=2, max_depth=2)
    regressor.set_params(subsample=0.5, colsample_bytree=0.9)
    regressor.fit(wide_data).save(spark, str(tmp_path))
    loaded = Model.load(spark, str(tmp_path))
    refit_predictions = predictions(regressor.fit(wide_data), sample_rows)
    assert predictions(loaded, sample_rows) == pytest.approx(refit_predictions)
    importance = (
        loaded.feature_importance(spark).toPandas().set_index("feature_name").importance
    )
    assert importance.idxmax() == "hours" and importance.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "params", [{"max_features": 2}, {"subsample": 0.2, "min_samples_leaf": 9}]
)
def test_boosting_reduces_error_with_row_or_feature_subsampling(
    data, sample, sample_rows, params
):
    model = Regressor("gbdt", n_estimators=6, learning_rate=0.5, **params).fit(data)
    assert bf.rmse(sample.y, predictions(model, sample_rows)) < 0.5 * sample.y.std()


def test_held_out_labels_do_not_affect_trees(data, sample_rows):
    altered_df = sample_rows.withColumn("y", F.expr(f"IF({FOLDS.held_out}, -id, y)"))
    regressor = Regressor("gbdt", n_estimators=2, subsample=0.5)
    original_model = regressor.fit(data, held_out=1)
    altered_model = regressor.fit(
        TrainingSet(altered_df, data.features, "y", FOLDS), held_out=1
    )
    assert predictions(original_model, sample_rows) == predictions(
        altered_model, sample_rows
    )


def test_trees_are_independent_of_partitioning_and_row_order(sample_rows, monkeypatch):
    monkeypatch.setattr(training_set, "MIN_ROWS_PER_TASK", 100)
    regressor = Regressor("gbdt", n_estimators=3, subsample=0.5, max_bin=8)
    df = sample_rows.drop("clerk")
    layouts = df.coalesce(1), df.repartition(7).sortWithinPartitions(F.desc("y"))
    first, second = (
        predictions(regressor.fit(make_unscaled_training_set(train_df)), df)
        for train_df in layouts
    )
    assert first == pytest.approx(second, rel=1e-12)


def test_no_op_params_do_not_change_model(data, sample_rows):
    no_op_params = {
        "gamma": 0,
        "reg_alpha": 0.0,
        "min_split_gain": 0,
        "min_samples_split": 2,
    }
    variants = {}, {"colsample_bytree": 1}, {"colsample_bytree": 1.0, **no_op_params}
    models = [
        Regressor("xgboost", n_estimators=2, max_depth=2, **v).fit(data)
        for v in variants
    ]
    assert len({tuple(predictions(model, sample_rows)) for model in models}) == 1
    assert no_op_params.items() <= models[-1].metadata["model_params"].items()
    assert Regressor("ridge", solver="auto").learner == Regressor("ridge").learner


def test_feature_importance_is_normalized_split_gain(spark):
    df = spark.range(400).selectExpr("id", "id % 2 AS a", "id DIV 2 % 2 AS b")
    data = make_unscaled_training_set(df.selectExpr("*", "4 * a + 2 * b AS y"))
    # The first stump reduces variance by 4. The second, with weight 0.5, removes 3/4 of the remaining 1.
    model = Regressor("gbdt", n_estimators=2, max_depth=1, learning_rate=0.5).fit(data)
    assert_rows_equal(
        model.feature_importance(spark), [(0, "a", 4 / 4.75), (1, "b", 0.75 / 4.75)]
    )


def test_constant_labels_produce_trees_without_splits(spark):
    df = spark.range(50).selectExpr("id", "id AS x", "7D AS y")
    model = Regressor("gbdt", n_estimators=2).fit(make_unscaled_training_set(df))
    assert set(predictions(model, df)) == {7.0}
    assert column(model.feature_importance(spark), "importance") == [0.0]


def test_early_stopping_keeps_best_iteration(
    spark, data, sample, sample_rows, tmp_path
):
    regressor = Regressor("gbdt", max_depth=5, learning_rate=1.0)
    model, stages = regressor.fit_with_early_stopping(data, held_out=1, patience=2)
    best_stage = min(stages, key=lambda stage: stage.validation_rmse)
    assert [stage.n_trees for stage in stages] == list(range(1, best_stage.n_trees + 3))

    model.save(spark, str(tmp_path))
    y_pred = np.array(predictions(Model.load(spark, str(tmp_path)), sample_rows))
    holdout_mask = bf.assign_folds(sample.id, 3) == 1
    rmse_values = [
        bf.rmse(sample.y[mask], y_pred[mask]) for mask in (~holdout_mask, holdout_mask)
    ]
    assert (model.metadata["n_trees"], *rmse_values) == pytest.approx(best_stage)


@pytest.mark.parametrize("name", ["lr", "gbdt"])
@pytest.mark.parametrize("gap", ["NULL", "double('NaN')"])
def test_fit_rejects_missing_labels(spark, name, gap):
    df = spark.range(20).selectExpr("id", "id AS x", f"IF(id = 3, {gap}, 1D) AS y")
    with pytest.raises(ValueError, match="label has missing"):
        Regressor(name).fit(make_unscaled_training_set(df))


def test_get_and_set_params():
    regressor = Regressor("lightgbm", min_child_samples=5).set_params(
        num_leaves=8, max_depth=-1
    )
    assert (
        regressor.get_params()["min_samples_leaf"] == 5 and regressor.learner.depth == 3
    )
    xgb_regressor = Regressor(
        "xgboost", objective="reg:absoluteerror", n_jobs=-1, random_state=7
    )
    assert (xgb_regressor.learner.loss, xgb_regressor.learner.random_state) == (
        "absolute_error",
        7,
    )
    assert (
        Regressor("ridge", random_state=7).get_params()
        == Regressor("ridge").get_params()
    )
    assert Regressor("gbdt_leafwise").get_params()["min_samples_leaf"] == 20


@pytest.mark.parametrize(
    ("name", "params", "message"),
    [
        ("forest", {}, "known ones are .*ridge"),
        ("lr", {"alpha": 1}, "Unknown parameters .*alpha"),
        ("lasso", {"alpha": -1}, "alpha"),
        ("gbdt", {"loss": "quantile"}, "loss"),
        ("gbdt", {"learning_rate": 0}, "learning_rate"),
        ("gbdt", {"min_samples_split": 9}, "min_samples_split=9 cannot be honoured"),
        ("xgboost", {"reg_lambda": 5}, "reg_lambda=5 cannot be honoured"),
        ("ridge", {"solver": "sag"}, "solver"),
        (7, {}, "something that can fit"),
    ],
)
def test_invalid_settings_are_rejected(name, params, message):
    with pytest.raises(ValueError, match=message):
        Regressor(name, **params)


@pytest.mark.parametrize("method", ["predict", "save", "feature_importance"])
def test_unfitted_model_raises_not_fitted_error(method):
    with pytest.raises(NotFittedError):
        getattr(Regressor("ridge"), method)(None)


def test_scoring_plan_prunes_columns_and_has_no_shuffle_or_udf(data, sample_rows):
    plan = get_physical_plan(
        Regressor("lr").fit(data).predict(sample_rows).select("id", "prediction")
    )
    assert not any(
        token in plan for token in ("Exchange", "Python", "Arrow", "UDF", "clerk")
    )


def test_save_overwrites_model_and_artifacts_are_relocatable(
    spark, data, sample_rows, tmp_path
):
    Regressor("lasso").fit(data).save(spark, str(tmp_path / "a"))
    model = Regressor("ridge", alpha=3).fit(data)
    model.save(spark, str(tmp_path / "a"))
    copied_dir = str(shutil.copytree(tmp_path / "a", tmp_path / "b"))

    loaded = Model.load(spark.newSession(), copied_dir)
    saved_metadata = json.loads((tmp_path / "b" / "metadata.json").read_text())
    assert loaded.metadata == model.metadata == saved_metadata
    assert (loaded.metadata["n_samples"], loaded.metadata["n_features"]) == (900, 5)
    assert FittedFeatures.load(spark, copied_dir) == model.features
    assert predictions(loaded, sample_rows) == predictions(model, sample_rows)


def test_repeated_save_removes_only_parts_written_by_current_process(
    spark, data, tmp_path
):
    (tmp_path / "parts" / "from-another-run").mkdir(parents=True)
    model = Regressor("gbdt", n_estimators=1).fit(data)
    for _ in range(4):
        model.save(spark, str(tmp_path))
    for _ in range(3):
        model.features.save(spark, str(tmp_path))
    prefixes = sorted(
        part.name.split("-")[0] for part in (tmp_path / "parts").iterdir()
    )
    assert prefixes == ["from", "model", "model"]
    assert Model.load(spark, str(tmp_path)).metadata == model.metadata


@pytest.mark.slow
def test_tree_model_loads_in_new_process(spark, data, sample_rows, tmp_path):
    model = Regressor("gbdt", n_estimators=2).fit(data)
    model.save(spark, str(tmp_path))
    script = f"""
from foldwise import Model, build_session
spark = build_session("local[1]")
rows = spark.read.parquet(*{sample_rows.inputFiles()})
scored = Model.load(spark, {str(tmp_path)!r}).predict(rows)
print([row.prediction for row in scored.orderBy("id").collect()])
"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    assert json.loads(stdout.splitlines()[-1]) == predictions(model, sample_rows)


def test_interrupted_save_preserves_previous_model(
    spark, data, sample_rows, tmp_path, monkeypatch
):
    original_model = Regressor("lr").fit(data)
    put_document = ArtifactFolder.put_document
    original_model.save(spark, str(tmp_path))

    def fail_on_model_write(folder, name, document):
        if name == "model.json":
            raise OSError("the disk went away")
        put_document(folder, name, document)

    monkeypatch.setattr(ArtifactFolder, "put_document", fail_on_model_write)
    with pytest.raises(OSError):
        Regressor().fit(
            make_unscaled_training_set(sample_rows.select("id", "level", "y"))
        ).save(spark, str(tmp_path))
    loaded = Model.load(spark, str(tmp_path))
    assert predictions(loaded, sample_rows) == predictions(original_model, sample_rows)


@pytest.mark.parametrize("metrics", [("r2", "rmse"), ("mape", "rmse")])
def test_metrics_from_fold_products_and_rows_match_numpy(data, sample, x, metrics):
    (result,) = cross_validate_many(
        data, [Regressor("ridge")], metrics, fit_all_rows=True
    )
    expected = bf.fold_table(
        bf.ridge, x, sample.y, bf.assign_folds(sample.id, 3), metrics
    )
    expected.append(
        (0, 900, *bf.metrics(sample.y, bf.predict(bf.ridge(x, sample.y), x), metrics))
    )
    assert_rows_equal(result.scores.rows, expected)


def test_cross_validation_with_over_100_columns(spark, tmp_path):
    rng = np.random.default_rng(1)
    wide_pdf = pd.DataFrame(rng.normal(size=(600, 102))).add_prefix("x.")
    y = wide_pdf.sum(axis=1).to_numpy()
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.05)
    wide_pdf.assign(id=range(600), y=y).to_parquet(tmp_path / "wide.parquet")
    data = make_unscaled_training_set(
        spark.read.parquet(str(tmp_path / "wide.parquet"))
    )
    (result,) = cross_validate_many(data, [Regressor("ridge")], ["mae"])
    x = bf.Encoder(wide_pdf, list(wide_pdf), [], scale=False)(wide_pdf)
    folds = bf.assign_folds(range(600), 3)
    assert_rows_equal(result.scores.rows, bf.fold_table(bf.ridge, x, y, folds, ["mae"]))


def test_perfect_fit_rmse_retains_full_precision(spark):
    df = spark.range(300).selectExpr("id", "sqrt(id) AS x", "1000 + 3 * sqrt(id) AS y")
    (result,) = cross_validate_many(
        make_unscaled_training_set(df), [Regressor("lr")], ["rmse"]
    )
    assert result.scores.mean("rmse") < 1e-10


def test_any_mllib_regressor_can_be_cross_validated_and_saved(
    spark, data, sample, x, tmp_path
):
    estimator = LinearRegression(tol=1e-12)
    expected = bf.fold_table(
        bf.least_squares, x, sample.y, bf.assign_folds(sample.id, 3)
    )
    assert_rows_equal(cross_validate(data, estimator), expected, tolerance=1e-5)
    assert not estimator.isSet("featuresCol")

    Regressor(RandomForestRegressor(numTrees=2, maxDepth=2)).fit(data).save(
        spark, str(tmp_path)
    )
    forest = Model.load(spark, str(tmp_path))
    assert (
        forest.metadata["n_trees"] == 2
        and forest.feature_importance(spark).count() == 5
    )


def test_feature_encoder_works_as_mllib_pipeline_stage(
    sample, sample_rows, x, tmp_path
):
    encoder = FeatureEncoder(Preprocessor(*FEATURE_COLUMNS), "x")
    stages = [encoder, LinearRegression(featuresCol="x", labelCol="y")]
    Pipeline(stages=stages).fit(sample_rows).save(str(tmp_path / "saved"))
    scored_df = (
        PipelineModel.load(str(tmp_path / "saved")).transform(sample_rows).orderBy("id")
    )
    expected = bf.predict(bf.least_squares(x, sample.y), x)
    assert column(scored_df, "prediction") == pytest.approx(expected, rel=1e-3)


class ShiftedMean:
    """Non-MLlib estimator that predicts the label mean plus a shift; `fit` mutates it in place."""

    shift = 0.0

    def get_params(self):
        return {"shift": self.shift}

    def set_params(self, shift):
        self.shift = shift

    def fit(self, df):
        self.level = df.agg(F.avg("label")).first()[0] + self.shift
        return self

    def predict(self, df):
        return df.withColumn("prediction", F.lit(self.level))


def test_custom_estimator_can_be_cross_validated_and_saved(
    spark, data, sample, x, tmp_path
):
    estimator = ShiftedMean()
    regressor = Regressor(estimator, shift=2.0)
    folds = bf.assign_folds(sample.id, 3)
    expected = bf.fold_table(
        lambda x, y: (np.zeros(5), y.mean() + 2), x, sample.y, folds
    )
    assert_rows_equal(cross_validate(data, regressor), expected)
    regressor.fit(data).save(spark, str(tmp_path))
    loaded = Model.load(spark, str(tmp_path))
    assert loaded.metadata["model_params"] == {"shift": 2.0} and vars(estimator) == {}
    assert_rows_equal(cross_validate(data, loaded), expected)


def test_pipeline_cross_validation_handles_column_name_collisions(
    sample, sample_rows, x
):
    df = sample_rows.selectExpr("*", "'a' AS features", "'b' AS label", "'c' AS few")
    data = TrainingSet(df, Preprocessor(*FEATURE_COLUMNS).fit(df), "y", FOLDS)
    slicer = VectorSlicer(inputCol="features", outputCol="few", names=["level"])
    pipeline = Pipeline(stages=[slicer, LinearRegression(featuresCol="few")])
    regressor = Regressor(pipeline, stage0__names=["hours", "kind_b.c"])
    expected = bf.fold_table(
        bf.least_squares, x[:, [0, 3]], sample.y, bf.assign_folds(sample.id, 3)
    )
    assert_rows_equal(cross_validate(data, regressor), expected)
    assert regressor.get_params()["stage1__regParam"] == 0 and slicer.getNames() == [
        "level"
    ]
    with pytest.raises(ValueError, match="stage2__names"):
        regressor.set_params(stage2__names=[])


def test_cross_validation_refits_fitted_model_without_mutating_it(
    data, sample, sample_rows, x
):
    model = Regressor("ridge", alpha=50).fit(data)
    original_predictions = predictions(model, sample_rows)
    oof_predictions = column(
        out_of_fold_predictions(data, model).orderBy("id"), "prediction"
    )
    fit = functools.partial(bf.ridge, alpha=50)
    assert oof_predictions == pytest.approx(
        bf.out_of_fold(fit, x, sample.y, bf.assign_folds(sample.id, 3))
    )
    assert predictions(model, sample_rows) == original_predictions != oof_predictions

    estimator = LinearRegression(regParam=0.5, featuresCol="x", labelCol="y")
    fitted = estimator.fit(data.features.transform(sample_rows, "x"))
    assert_rows_equal(cross_validate(data, fitted), cross_validate(data, estimator))


def test_materialized_training_set_preserves_scores_and_validation_errors(sample_rows):
    df = sample_rows.selectExpr("nullif(id, 7) AS id", "hours", "level", "kind", "y")
    df = df.union(df.where("id IS NULL OR id < 50"))
    features = Preprocessor(*FEATURE_COLUMNS).fit(df)
    for model in (Regressor("ridge"), ShiftedMean()):
        materialized_data = TrainingSet(df, features, "y", FOLDS).materialized()
        expected = cross_validate(TrainingSet(df, features, "y", FOLDS), model)
        assert_rows_equal(cross_validate(materialized_data, model), expected)
        with pytest.raises(ValueError, match="label has missing"):
            cross_validate(
                TrainingSet(df, features, "hours", FOLDS).materialized(), model
            )
        with pytest.raises(ValueError, match="no rows"):
            cross_validate(
                TrainingSet(df.limit(0), features, "y", FOLDS).materialized(), model
            )


def test_cross_validation_rejects_empty_fold(spark):
    df = spark.range(6).selectExpr("id", "id AS x", "id AS y")
    with pytest.raises(EmptyFoldError):
        cross_validate(
            make_unscaled_training_set(df, hashed_folds(["id"], 7)), Regressor("lr")
        )


def test_unknown_scoring_metric_is_rejected(data):
    with pytest.raises(ValueError, match="accuracy"):
        cross_validation_scores(data, Regressor("lr"), ["r2", "accuracy"])


def test_high_cardinality_vocabulary_is_refitted_per_fold(sample, sample_rows):
    feature_columns = (["hours"], ["clerk"])
    folds = bf.assign_folds(sample.id, 3)
    scores, _ = cross_validate_without_leakage(
        sample_rows,
        Preprocessor(*feature_columns),
        Regressor("ridge", alpha=5),
        "y",
        FOLDS,
        ["mae"],
    )
    fit = functools.partial(bf.ridge, alpha=5)
    expected = []
    for fold in (1, 2, 3):
        x = bf.Encoder(sample[folds != fold], *feature_columns)(sample)
        expected.append(bf.fold_table(fit, x, sample.y, folds, ["mae"])[fold - 1])
    assert_rows_equal(scores.rows, expected)
