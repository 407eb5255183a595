"""Model selection, hyperparameter tuning and preprocessing comparisons."""

import itertools
from collections.abc import Sequence
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession

from foldwise.exams.tables import (
    EXAM_FOLDS,
    EXAM_ROLES,
    GRADE_COLUMN,
    RESPONSE_FEATURES,
    RESPONSE_FOLDS,
    SCORE_COLUMN,
    STANDARD_PREPROCESSOR,
    UNSCALED_PREPROCESSOR,
    build_exam_training_set,
    load,
)
from foldwise.operators.evaluation.fold_scores import FoldScores
from foldwise.operators.features.preprocessor import IMPUTE_STRATEGIES, Preprocessor
from foldwise.operators.models.regressor import Regressor
from foldwise.operators.splitting import VALIDATION_FOLD, hashed_folds
from foldwise.plans import diagnostics, selection
from foldwise.plans.sweep import sweep_linear_configs
from foldwise.plans.training import filter_labelled_rows
from foldwise.runtime import local_table, unique_shared_path

RIDGE_REG_PARAMS = (1.0, 10.0, 100.0, 1_000.0, 10_000.0, 100_000.0)
LASSO_REG_PARAMS = (10.0, 3.0, 1.0, 0.3, 0.1, 0.03, 0.01)
TREE_DEPTHS = (3, 5)
LEARNING_RATES = (0.1, 0.3)
SEARCH_N_TREES = 50
EARLY_STOPPING_PATIENCE = 10
LEARNING_STEPS = 8


def _rmse_mean_and_std(scores: FoldScores) -> tuple[float, float]:
    return scores.mean("rmse"), scores.std("rmse")


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_types: Sequence[str] = ("lr", "ridge", "lasso", "gbdt"),
) -> DataFrame:
    """Cross-validate each model type on the same folds, then refit and save the best model."""
    candidates = {name: Regressor(name) for name in model_types}
    data = build_exam_training_set(spark, data_dir, folds=EXAM_FOLDS)
    output_path = output_dir or unique_shared_path(spark, "comparison")
    cv_result = selection.select_by_cross_validation(data, candidates, output_path)
    return local_table(
        spark,
        [
            (name, data.n_rows(), *_rmse_mean_and_std(s), name == cv_result.best)
            for name, s in cv_result.scores.items()
        ],
        "model_type string, n_rows bigint, rmse_mean double, rmse_std double, is_best boolean",
    )


def tune_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cross-validated RMSE for each ridge alpha; refit and save the best model."""
    alphas = {f"alpha-{alpha:g}": alpha for alpha in RIDGE_REG_PARAMS}
    candidates = {
        name: Regressor("ridge", alpha=alpha) for name, alpha in alphas.items()
    }
    data = build_exam_training_set(spark, data_dir, folds=EXAM_FOLDS)
    output_path = output_dir or unique_shared_path(spark, "ridge-search")
    cv_result = selection.select_by_cross_validation(data, candidates, output_path)
    rows = [
        (
            candidate_id,
            alphas[name],
            *_rmse_mean_and_std(scores),
            name == cv_result.best,
        )
        for candidate_id, (name, scores) in enumerate(cv_result.scores.items(), 1)
    ]
    schema = "candidate int, alpha double, rmse_mean double, rmse_std double, is_best boolean"
    return local_table(spark, rows, schema)


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lasso coefficients for decreasing alpha to show which features are selected first."""
    return diagnostics.compute_lasso_path(
        build_exam_training_set(spark, data_dir), LASSO_REG_PARAMS
    )


def drop_column_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's drop-column importance to show which inputs are worth collecting."""
    data = build_exam_training_set(spark, data_dir, folds=EXAM_FOLDS)
    return diagnostics.compute_drop_column_importance(data, Regressor("lr"))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ridge holdout error as the training set grows to full size in eight equal steps."""
    folds = hashed_folds(["id"], EXAM_FOLDS.count * LEARNING_STEPS)
    data = build_exam_training_set(spark, data_dir, folds=folds)
    return diagnostics.compute_learning_curve(
        data, Regressor("ridge"), EXAM_FOLDS.count
    )


def tune_gbdt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search depth and learning rate by holdout error, then refit and save the best model."""
    grid = list(itertools.product(TREE_DEPTHS, LEARNING_RATES))
    candidates = [
        Regressor(
            "gbdt", n_estimators=SEARCH_N_TREES, max_depth=depth, learning_rate=rate
        )
        for depth, rate in grid
    ]
    data = build_exam_training_set(spark, data_dir, UNSCALED_PREPROCESSOR, EXAM_FOLDS)
    output_path = output_dir or unique_shared_path(spark, "tree-search")
    scores = selection.select_by_holdout(data, candidates, output_path)
    return local_table(
        spark,
        [
            (candidate_id, *params, *astuple(s))
            for candidate_id, (params, s) in enumerate(zip(grid, scores), 1)
        ],
        "candidate int, max_depth int, learning_rate double, n_validation bigint,"
        " train_rmse double, validation_rmse double, is_best boolean",
    )


def boosting_early_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the RMSE per boosting round, stopping after ten rounds without improvement.

    The best model is saved. Rounds skipped by early stopping have NULL errors.
    """
    regressor = Regressor("gbdt", max_depth=6, learning_rate=0.3)
    data = build_exam_training_set(spark, data_dir, UNSCALED_PREPROCESSOR, EXAM_FOLDS)
    model, stages = regressor.fit_with_early_stopping(
        data, VALIDATION_FOLD, EARLY_STOPPING_PATIENCE
    )
    model.save(spark, output_dir or unique_shared_path(spark, "early-stop"))
    rows = [(*stage, stage.n_trees == model.metadata["n_trees"]) for stage in stages]
    skipped_rounds = range(len(stages) + 1, regressor.get_params()["n_estimators"] + 1)
    rows += [(n_trees, None, None, False) for n_trees in skipped_rounds]
    schema = "n_trees int, train_rmse double, validation_rmse double, is_best boolean"
    return local_table(spark, rows, schema)


def interaction_features_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the baseline with and without squares and products of numerical features."""
    variants = {
        "base": STANDARD_PREPROCESSOR,
        "interactions": replace(STANDARD_PREPROCESSOR, interactions=True),
    }
    train_df = load(spark, data_dir, "exam_train")
    results = selection.compare_preprocessing(
        train_df,
        list(variants.values()),
        Regressor("lr"),
        SCORE_COLUMN,
        EXAM_FOLDS,
        ["rmse"],
    )
    return local_table(
        spark,
        [
            (name, features.width, *_rmse_mean_and_std(s))
            for name, (features, s) in zip(variants, results)
        ],
        "feature_set string, n_features int, rmse_mean double, rmse_std double",
    )


def compare_impute_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numerical imputers by ridge RMSE on the survey, which has many missing values."""
    labeled_df = filter_labelled_rows(
        load(spark, data_dir, "survey_responses"), GRADE_COLUMN
    )
    preprocessor = Preprocessor().with_kinds_detected(labeled_df, RESPONSE_FEATURES)
    variants = [
        replace(preprocessor, impute_strategy=strategy)
        for strategy in IMPUTE_STRATEGIES
    ]
    results = selection.compare_preprocessing(
        labeled_df, variants, Regressor("ridge"), GRADE_COLUMN, RESPONSE_FOLDS, ["rmse"]
    )
    return local_table(
        spark,
        [
            (strategy, *_rmse_mean_and_std(scores))
            for strategy, (_, scores) in zip(IMPUTE_STRATEGIES, results)
        ],
        "impute_strategy string, rmse_mean double, rmse_std double",
    )


def linear_config_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate each configuration in ``run_configs``, marking invalid ones as rejected."""
    train_df = load(spark, data_dir, "exam_train")
    configs_df = load(spark, data_dir, "run_configs")
    return sweep_linear_configs(
        train_df,
        EXAM_ROLES,
        configs_df,
        output_dir or unique_shared_path(spark, "sweep"),
    )
