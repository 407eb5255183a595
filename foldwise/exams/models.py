"""Training and inspection of each model type on the exam training data."""

import functools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams.tables import (
    CATEGORICAL,
    EXAM_FOLDS,
    SCHOOL_COLUMN,
    STANDARD_PREPROCESSOR,
    UNSCALED_PREPROCESSOR,
    build_exam_training_set,
    load,
)
from foldwise.operators.evaluation.cross_validation import evaluate_on_all_rows
from foldwise.operators.models.regressor import (
    LINEAR_TYPES,
    MODEL_TYPES,
    Model,
    Regressor,
)
from foldwise.operators.models.training_set import FOLD, TrainingSet
from foldwise.operators.splitting import VALIDATION_FOLD
from foldwise.runtime import run_in_parallel, local_table, unique_shared_path

QUICK_N_TREES = 20


def _fit_and_save(
    regressor: Regressor,
    data: TrainingSet,
    output_dir: str | None,
    holdout_fold: int | None = None,
) -> Model:
    model = regressor.fit(data, holdout_fold)
    model.save(
        data.spark, output_dir or unique_shared_path(data.spark, regressor.model_type)
    )
    return model


def fit_ols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the OLS baseline's coefficients; each column's one-hot coefficients sum to zero."""
    data = build_exam_training_set(spark, data_dir)
    return _fit_and_save(Regressor("lr"), data, output_dir).coefficients(spark)


def fit_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ridge regression with ``alpha=1`` and return its coefficients."""
    data = build_exam_training_set(spark, data_dir)
    return _fit_and_save(Regressor("ridge"), data, output_dir).coefficients(spark)


def fit_lasso(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit lasso regression with ``alpha=1`` and return its predictions on the training set."""
    data = build_exam_training_set(spark, data_dir)
    model = _fit_and_save(Regressor("lasso"), data, output_dir)
    return model.predict_encoded(data.rows).select("id", "prediction")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model and score the test set directly from its Parquet table."""
    model = Regressor("lr").fit(build_exam_training_set(spark, data_dir))
    return model.predict(load(spark, data_dir, "exam_test")).select("id", "prediction")


def fit_ridge_schools(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with a ridge model that also uses the one-hot encoded school ID."""
    preprocessor = replace(
        STANDARD_PREPROCESSOR, categorical_features=[*CATEGORICAL, SCHOOL_COLUMN]
    )
    data = build_exam_training_set(spark, data_dir, preprocessor)
    model = _fit_and_save(Regressor("ridge"), data, output_dir)
    return model.predict(load(spark, data_dir, "exam_test")).select("id", "prediction")


def _boost_with_holdout(
    spark: SparkSession, data_dir: str, regressor: Regressor, output_dir: str | None
) -> DataFrame:
    """Fit boosted trees with a 20% holdout, then score both the training and holdout rows."""
    data = build_exam_training_set(spark, data_dir, UNSCALED_PREPROCESSOR, EXAM_FOLDS)
    model = _fit_and_save(regressor, data, output_dir, VALIDATION_FOLD)
    holdout_expr = f"{FOLD} = {VALIDATION_FOLD} AS held_out"
    return model.predict_encoded(data.rows).selectExpr("id", holdout_expr, "prediction")


def fit_gbdt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 boosted trees of depth 3 with a 20% holdout and return their predictions."""
    return _boost_with_holdout(spark, data_dir, Regressor("gbdt"), output_dir)


def fit_gbdt_leafwise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`fit_gbdt`, with trees limited by leaf count and leaf size."""
    return _boost_with_holdout(spark, data_dir, Regressor("gbdt_leafwise"), output_dir)


def fit_gbdt_regularized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`fit_gbdt`, with deeper trees and a higher learning rate."""
    return _boost_with_holdout(
        spark, data_dir, Regressor("gbdt_regularized"), output_dir
    )


def fit_gbdt_absolute_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like :func:`fit_gbdt`, with L1 loss for robustness to outliers such as absentees' zeros."""
    regressor = Regressor("gbdt", loss="absolute_error")
    return _boost_with_holdout(spark, data_dir, regressor, output_dir)


def fit_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit every model type through one interface and return its metadata and training RMSE."""
    output_path = output_dir or unique_shared_path(spark, "models")
    data = build_exam_training_set(spark, data_dir)

    def fit(name: str) -> Model:
        regressor = Regressor(name)
        if name not in LINEAR_TYPES:
            regressor.set_params(n_estimators=QUICK_N_TREES)
        return _fit_and_save(regressor, data, f"{output_path}/{name}")

    models = run_in_parallel(
        spark, [functools.partial(fit, name) for name in MODEL_TYPES]
    )
    metadata_keys = ("model_type", "n_samples", "n_features", "n_trees")
    rows = [
        (*(model.metadata[key] for key in metadata_keys), scores.on_all_rows.rmse)
        for model, scores in zip(models, evaluate_on_all_rows(data, models, ["rmse"]))
    ]
    schema = "model_type string, n_samples bigint, n_features int, n_trees int, train_rmse double"
    return local_table(spark, rows, schema)


def model_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return ridge and GBDT predictions before and after a save/load round trip."""
    output_path = output_dir or unique_shared_path(spark, "models")
    data = build_exam_training_set(spark, data_dir)

    def fit_and_reload(regressor: Regressor) -> dict[str, Model]:
        name = regressor.model_type
        fitted = _fit_and_save(regressor, data, f"{output_path}/{name}")
        return {
            f"{name}_before": fitted,
            f"{name}_after": Model.load(spark, f"{output_path}/{name}"),
        }

    regressors = [Regressor("ridge"), Regressor("gbdt", n_estimators=QUICK_N_TREES)]
    ridge_models, gbdt_models = run_in_parallel(
        spark, [functools.partial(fit_and_reload, r) for r in regressors]
    )
    scored_df = load(spark, data_dir, "exam_test")
    for column, model in {**ridge_models, **gbdt_models}.items():
        scored_df = model.predict(scored_df, column)
    return scored_df.select("id", *ridge_models, *gbdt_models)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's absolute OLS coefficient and its share of the total GBDT gain."""
    data = build_exam_training_set(spark, data_dir)

    def compute_importance(model_type: str, prefix: str) -> DataFrame:
        importance_df = Regressor(model_type).fit(data).feature_importance(spark)
        return importance_df.withColumnRenamed("importance", f"{prefix}_importance")

    linear_df, tree_df = run_in_parallel(
        spark,
        [
            lambda: compute_importance("lr", "linear"),
            lambda: compute_importance("gbdt", "tree"),
        ],
    )
    return linear_df.join(tree_df, ["feature_index", "feature_name"])


def tree_parameter_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the nodes of a saved GBDT model so its depth and leaf-size limits can be verified."""
    regressor = Regressor(
        "gbdt",
        n_estimators=QUICK_N_TREES,
        learning_rate=0.3,
        max_depth=4,
        min_samples_leaf=50,
        min_samples_split=2,
        min_impurity_decrease=0,
    )
    output_path = output_dir or unique_shared_path(spark, "audited-trees")
    _fit_and_save(
        regressor,
        build_exam_training_set(spark, data_dir, UNSCALED_PREPROCESSOR),
        output_path,
    )
    return Model.load(spark, output_path).tree_nodes(spark)
