"""Model diagnostics that require many fits: lasso path, feature importance and learning curve.

For linear models with low-cardinality categoricals, all fits in a diagnostic share one data pass.
"""

import functools
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from foldwise.frames import union
from foldwise.functions.sql import literal
from foldwise.operators.evaluation.cross_validation import (
    cross_validate_many,
    evaluate_on_all_rows,
)
from foldwise.operators.evaluation.fold_scores import (
    FoldScores,
    measure,
    score_linear_models,
)
from foldwise.operators.models.linear import LinearLearner
from foldwise.operators.models.moments import MAX_DENSE_WIDTH, Moments
from foldwise.operators.models.regressor import Regressor
from foldwise.operators.models.training_set import (
    FOLD,
    TrainingSet,
    require_non_empty_folds,
)
from foldwise.operators.splitting import (
    DEFAULT_FOLDS,
    VALIDATION_FOLD,
    Folds,
    validate_fold_count,
)
from foldwise.runtime import run_in_parallel, local_table


def _can_fit_from_products(data: TrainingSet, regressor: Regressor) -> bool:
    is_dense = not data.features.tabled and data.features.width <= MAX_DENSE_WIDTH
    return is_dense and isinstance(regressor.learner, LinearLearner)


def compute_lasso_path(data: TrainingSet, alphas: Sequence[float]) -> DataFrame:
    """Return the lasso coefficients and minimized objective for each alpha."""
    fit_tasks = [
        functools.partial(Regressor("lasso", alpha=alpha).fit, data) for alpha in alphas
    ]
    models = run_in_parallel(data.spark, fit_tasks)
    step_dfs = []
    for alpha, model, scores in zip(
        alphas, models, evaluate_on_all_rows(data, models, ["rmse"])
    ):
        l1_norm = np.abs(model.predictor.weights).sum()
        for effects_df in model.predictor.effects.values():
            l1_norm += effects_df.selectExpr("sum(abs(weight))").first()[0]
        step_df = model.coefficients(data.spark).selectExpr(
            f"{len(step_dfs) + 1} AS path_step",
            "feature_name",
            f"{literal(float(alpha))} AS alpha",
            "coefficient",
            f"{literal(scores.on_all_rows.rmse**2 / 2 + alpha * l1_norm)} AS objective",
        )
        step_dfs.append(step_df)
    return union(step_dfs)


def compute_drop_column_importance(
    data: TrainingSet, regressor: Regressor
) -> DataFrame:
    """Return the increase in cross-validated RMSE from refitting without each column.

    Unlike coefficients, this compares numerical and categorical columns on the same scale, and
    assigns no importance to information that other columns also provide.
    """
    validate_fold_count(data.folds.count)
    columns = [
        feature.column
        for feature in (*data.features.numerical, *data.features.categorical)
    ]
    if _can_fit_from_products(data, regressor) and not data.features.interactions:
        scores = _ablate_columns_from_products(data, regressor.learner)
    else:
        refit = functools.partial(_refit_without_column, data, regressor)
        scores = run_in_parallel(
            data.spark, [functools.partial(refit, c) for c in (None, *columns)]
        )
    baseline_rmse, *ablated_rmses = (fold_scores.mean("rmse") for fold_scores in scores)
    rows = [
        (name, rmse, rmse - baseline_rmse) for name, rmse in zip(columns, ablated_rmses)
    ]
    schema = "column_name string, rmse_without double, rmse_increase double"
    return local_table(data.spark, rows, schema)


def _refit_without_column(
    data: TrainingSet, regressor: Regressor, column: str | None
) -> FoldScores:
    features = replace(
        data.features,
        numerical=[
            feature for feature in data.features.numerical if feature.column != column
        ],
        categorical=[
            vocab for vocab in data.features.categorical if vocab.column != column
        ],
    )
    return cross_validate_many(data.with_features(features), [regressor], ["rmse"])[
        0
    ].scores


def _ablate_columns_from_products(
    data: TrainingSet, learner: LinearLearner
) -> list[FoldScores]:
    features = data.features
    products = data.products_by_fold()
    require_non_empty_folds(data.fold_sizes())
    fold_moments = [data.moments(fold) for fold in data.folds.numbers]
    feature_indices = {
        feature.column: [index] for index, feature in enumerate(features.numerical)
    }
    for vocab, start in zip(features.categorical, features.block_starts):
        feature_indices[vocab.column] = list(range(start, start + vocab.size))

    def fit_fold_models(dropped_indices: list[int]) -> np.ndarray:
        mask = np.diag(
            np.isin(range(features.width), dropped_indices, invert=True).astype(float)
        )
        offset = np.zeros(features.width)
        return np.array(
            [
                learner.solve(moments.mapped(mask, offset)).row
                for moments in fold_moments
            ]
        )

    entries = list(enumerate(map(fit_fold_models, [[], *feature_indices.values()])))
    return score_linear_models(data.rows, features.design, products, entries, ["rmse"])


def compute_learning_curve(
    data: TrainingSet, regressor: Regressor, holdout_every: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return training and validation RMSE by training set size, to show if more data would help.

    The folds of ``data`` are split into consecutive groups of ``holdout_every``. The first fold of
    each group is always held out, and step ``n`` trains on the rest of the first ``n`` groups.
    """
    if data.folds.count % holdout_every:
        raise ValueError(f"The number of folds must be a multiple of {holdout_every}")
    compute_point = (
        _learning_point_from_products
        if _can_fit_from_products(data, regressor)
        else _learning_point_from_rows
    )
    steps = range(1, data.folds.count // holdout_every + 1)
    tasks = [
        functools.partial(compute_point, data, regressor, holdout_every, step)
        for step in steps
    ]
    rows = [
        (step, *point) for step, point in zip(steps, run_in_parallel(data.spark, tasks))
    ]
    schema = "step int, n_train bigint, train_rmse double, validation_rmse double"
    return local_table(data.spark, rows, schema)


def _learning_point_from_products(
    data: TrainingSet, regressor: Regressor, holdout_every: int, step: int
) -> tuple[int, float, float]:
    products = data.products_by_fold()
    design = data.features.design
    fold_groups = products.reshape(-1, holdout_every, *products.shape[1:])
    train_moments = Moments.from_products(
        fold_groups[:step, 1:].sum(axis=(0, 1)), design
    )
    validation_moments = Moments.from_products(fold_groups[:, 0].sum(axis=0), design)
    fitted = regressor.learner.solve(train_moments)
    rmses = (
        np.sqrt(
            moments.squared_error(fitted.intercept, fitted.weights) / moments.n_rows
        )
        for moments in (train_moments, validation_moments)
    )
    return train_moments.n_rows, *rmses


def _learning_point_from_rows(
    data: TrainingSet, regressor: Regressor, holdout_every: int, step: int
) -> tuple[int, float, float]:
    is_validation = f"({FOLD} - 1) % {holdout_every} = 0"
    holdout_split = Folds(
        2, f"IF({is_validation}, {VALIDATION_FOLD}, {VALIDATION_FOLD + 1})"
    )
    subset = data.subset(
        f"{is_validation} OR {FOLD} <= {step * holdout_every}", holdout_split
    )
    scored_df = regressor.fit(subset, VALIDATION_FOLD).predict_encoded(
        subset.rows, "__fitted"
    )
    validation_scores, train_scores = measure(
        scored_df, [(0, FOLD, "__fitted")], ["rmse"]
    )[0].rows
    return train_scores.n_rows, train_scores.rmse, validation_scores.rmse
