"""Model selection across model types, hyperparameters and preprocessing settings."""

import functools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from foldwise.errors import EmptyFoldError
from foldwise.frames import melt, with_columns
from foldwise.operators.evaluation.cross_validation import cross_validate_many
from foldwise.operators.evaluation.fold_scores import FoldScores
from foldwise.operators.evaluation.measures import evaluate
from foldwise.operators.evaluation.trials import Trial, run_trials
from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.features.preprocessor import Preprocessor, fit_preprocessors
from foldwise.operators.models.regressor import Model, Regressor
from foldwise.operators.models.training_set import FOLD, LABEL, TrainingSet
from foldwise.operators.splitting import VALIDATION_FOLD, Folds
from foldwise.runtime import run_in_parallel


@dataclass(frozen=True)
class SelectionResult:
    """Fold scores per candidate, the best candidate's name, and its model fitted on all rows."""

    scores: Mapping[str, FoldScores]
    best: str
    model: Model


@dataclass(frozen=True)
class HoldoutScore:
    """Training and validation RMSE for one candidate on a holdout split."""

    n_validation: int
    train_rmse: float
    validation_rmse: float
    is_best: bool = False


def _non_label_columns(label: str, df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != label]


def select_by_cross_validation(
    data: TrainingSet, candidates: Mapping[str, Regressor], output_dir: str
) -> SelectionResult:
    """Select the candidate with the lowest mean RMSE on shared folds; ties go to the first.

    Each candidate is fitted on all rows alongside its fold models, so the best one needs no
    refit. Fold scores are written to ``output_dir/candidates/<name>`` and the best model is saved
    to ``output_dir/model``.
    """
    results = cross_validate_many(
        data, [*candidates.values()], ("rmse", "r2"), fit_all_rows=True
    )
    results_by_name = dict(zip(candidates, results))
    best_name = min(
        results_by_name, key=lambda name: results_by_name[name].scores.mean("rmse")
    )
    write_tasks = [
        functools.partial(
            result.scores.write, data.spark, f"{output_dir}/candidates/{name}"
        )
        for name, result in results_by_name.items()
    ]
    model = results_by_name[best_name].model
    run_in_parallel(
        data.spark,
        [lambda: model.save(data.spark, f"{output_dir}/model"), *write_tasks],
    )
    return SelectionResult(
        {name: result.scores for name, result in results_by_name.items()},
        best_name,
        model,
    )


def select_by_holdout(
    data: TrainingSet, candidates: Sequence[Regressor], output_dir: str
) -> list[HoldoutScore]:
    """Select the candidate with the lowest validation RMSE; ties go to the first.

    This is cheaper than cross-validation for expensive models. The best candidate is refitted on
    all rows and saved to ``output_dir/model``.
    """
    if not data.fold_sizes()[VALIDATION_FOLD - 1]:
        raise EmptyFoldError("The validation side has no rows")
    fit_tasks = [
        functools.partial(candidate.fit, data, VALIDATION_FOLD)
        for candidate in candidates
    ]
    scored_df = data.rows
    prediction_columns = [f"__candidate{index}" for index in range(len(candidates))]
    for model, column in zip(
        run_in_parallel(data.spark, fit_tasks), prediction_columns
    ):
        scored_df = model.predict_encoded(scored_df, column)
    melted_df = melt(
        scored_df, prediction_columns, LABEL, f"{FOLD} = {VALIDATION_FOLD} AS held_out"
    )
    metric_rows = sorted(
        evaluate(melted_df, LABEL, "value", ["rmse"], ["place", "held_out"]).collect()
    )
    scores = [
        HoldoutScore(validation.n_rows, train.rmse, validation.rmse)
        for train, validation in zip(metric_rows[0::2], metric_rows[1::2])
    ]
    best_index = min(
        range(len(scores)), key=lambda index: scores[index].validation_rmse
    )
    scores[best_index] = replace(scores[best_index], is_best=True)
    candidates[best_index].fit(data).save(data.spark, f"{output_dir}/model")
    return scores


def evaluate_on_holdout(
    df: DataFrame,
    preprocessor: Preprocessor,
    regressor: Regressor,
    label: str,
    folds: Folds,
) -> DataFrame:
    """Fit the features and model on the training split only, then evaluate on both splits."""
    train_df = df.filter(f"NOT ({folds.held_out})")
    features = preprocessor.fit(train_df, _non_label_columns(label, df))
    scored_df = regressor.fit(TrainingSet(train_df, features, label)).predict(df)
    split_expr = f"IF({folds.held_out}, 'validation', 'train')"
    return evaluate(
        with_columns(scored_df, {"split_name": split_expr}), label, by=["split_name"]
    )


def cross_validate_without_leakage(
    df: DataFrame,
    preprocessor: Preprocessor,
    regressor: Regressor,
    label: str,
    folds: Folds,
    metrics: Iterable[str] | None = None,
) -> tuple[FoldScores, list[FittedFeatures]]:
    """Cross-validate with features refitted per fold; return the scores and per-fold features."""
    fold_features = preprocessor.fit_without_each_fold(
        df, folds, _non_label_columns(label, df)
    )
    return (
        run_trials(df, label, folds, [Trial(regressor, fold_features)], metrics)[0],
        fold_features,
    )


def compare_preprocessing(
    df: DataFrame,
    preprocessors: Sequence[Preprocessor],
    regressor: Regressor,
    label: str,
    folds: Folds,
    metrics: Iterable[str] | None = None,
) -> list[tuple[FittedFeatures, FoldScores]]:
    """Cross-validate one model with different imputation, scaling or interaction settings."""
    fitted_features = fit_preprocessors(
        df, preprocessors, _non_label_columns(label, df)
    )
    trials = [
        Trial(regressor, [features] * folds.count) for features in fitted_features
    ]
    return list(zip(fitted_features, run_trials(df, label, folds, trials, metrics)))
