"""Cross-validation with per-candidate or per-fold feature preprocessing."""

import functools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from foldwise.frames import union, with_columns
from foldwise.functions.metrics import metric_names
from foldwise.functions.sql import number
from foldwise.operators.evaluation.cross_validation import cross_validate_many
from foldwise.operators.evaluation.fold_scores import (
    FoldScores,
    measure,
    score_linear_models,
)
from foldwise.operators.features.design import DesignMatrix
from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.features.open_encoding import OpenEncoding
from foldwise.operators.models.linear import LinearLearner
from foldwise.operators.models.moments import MAX_DENSE_WIDTH, Moments, design_products
from foldwise.operators.models.regressor import Regressor
from foldwise.operators.models.training_set import (
    FOLD,
    LABEL,
    TrainingSet,
    require_non_empty_folds,
)
from foldwise.operators.splitting import Folds, validate_fold_count
from foldwise.runtime import run_in_parallel


@dataclass(frozen=True)
class Trial:
    """A model to cross-validate. ``features[i]`` is used while fold ``i + 1`` is held out."""

    regressor: Regressor
    features: Sequence[FittedFeatures]

    @property
    def n_folds(self) -> int:
        """The number of folds in this trial."""
        return len(self.features)


@dataclass(frozen=True)
class _InteractionEncoding:
    """A shared encoding for feature sets that differ only in whether interactions are enabled."""

    widest: FittedFeatures

    @property
    def design(self) -> DesignMatrix:
        return self.widest.design

    def encode(self, rows: DataFrame) -> DataFrame:
        return self.widest.encode(rows)

    def map_to(self, features: FittedFeatures) -> tuple[np.ndarray, np.ndarray]:
        start = len(features.numerical)
        unused_interactions = range(start, start + self.widest.width - features.width)
        return np.delete(
            np.eye(self.widest.width), unused_interactions, axis=0
        ), np.zeros(features.width)


def run_trials(
    rows: DataFrame,
    label: str,
    folds: Folds,
    trials: Sequence[Trial],
    metrics: Iterable[str] | None = None,
) -> list[FoldScores]:
    """Cross-validate trials whose features come from the same raw columns.

    A trial may use fewer folds than ``folds`` if its fold count divides ``folds.count``. Linear
    trials share one pass for fitting and at most one for scoring; others are fitted separately.
    """
    metrics = metric_names(metrics)
    for trial in trials:
        validate_fold_count(trial.n_folds)
        if folds.count % trial.n_folds:
            raise ValueError(
                f"{folds.count} folds cannot be merged into {trial.n_folds}"
            )
    encoding = _find_shared_encoding(trials)
    if encoding is None or encoding.design.width > MAX_DENSE_WIDTH:
        tasks = [
            functools.partial(_run_single_trial, rows, label, folds, t, metrics)
            for t in trials
        ]
        return run_in_parallel(rows.sparkSession, tasks)

    encoded_df = encoding.encode(trials[0].features[0].derive(rows))
    encoded_df = with_columns(encoded_df, {LABEL: number(label), FOLD: folds.sql})
    products = design_products(
        encoded_df, encoding.design, LABEL, f"{FOLD} - 1", folds.count
    )
    trial_weights = list(
        enumerate(_fit_fold_weights(trial, encoding, products) for trial in trials)
    )
    return score_linear_models(
        encoded_df, encoding.design, products, trial_weights, metrics
    )


def _find_shared_encoding(
    trials: Sequence[Trial],
) -> OpenEncoding | _InteractionEncoding | None:
    """Return an encoding with an affine map to every trial's features, or ``None``."""
    variants = [features for trial in trials for features in trial.features]
    all_linear = all(
        isinstance(trial.regressor.learner, LinearLearner) for trial in trials
    )
    if not all_linear or any(v.tabled or v.target_encodings for v in variants):
        return None
    if not any(variant.interactions for variant in variants):
        return OpenEncoding.covering(variants)
    widest, *others = (replace(variant, interactions=True) for variant in variants)
    return (
        _InteractionEncoding(widest)
        if all(other == widest for other in others)
        else None
    )


def _fit_fold_weights(
    trial: Trial, encoding: OpenEncoding | _InteractionEncoding, products: np.ndarray
) -> np.ndarray:
    """Fit each fold's intercept and weights, and map them to the shared encoding's columns."""
    fold_products = [
        products[fold :: trial.n_folds].sum(axis=0) for fold in range(trial.n_folds)
    ]
    require_non_empty_folds([gram[0, 0] for gram in fold_products])
    total, fold_weights = products.sum(axis=0), []
    for features, held_out in zip(trial.features, fold_products):
        matrix, offset = encoding.map_to(features)
        moments = Moments.from_products(total - held_out, encoding.design).mapped(
            matrix, offset
        )
        model = trial.regressor.learner.solve(moments)
        fold_weights.append(
            [model.intercept + model.weights @ offset, *model.weights @ matrix]
        )
    return np.array(fold_weights)


def _run_single_trial(
    rows: DataFrame, label: str, finer: Folds, trial: Trial, metrics: Sequence[str]
) -> FoldScores:
    folds = Folds(trial.n_folds, f"(({finer.sql}) - 1) % {trial.n_folds} + 1")
    if all(features is trial.features[0] for features in trial.features):
        training_set = TrainingSet(rows, trial.features[0], label, folds)
        return cross_validate_many(training_set, [trial.regressor], metrics)[0].scores

    def predict_fold(fold: int) -> DataFrame:
        training_set = TrainingSet(rows, trial.features[fold - 1], label, folds)
        model = trial.regressor.fit(training_set, fold)
        require_non_empty_folds(training_set.fold_sizes())
        scored_df = model.predict_encoded(
            training_set.rows.filter(f"{FOLD} = {fold}"), "__held_out"
        )
        return scored_df.select(FOLD, LABEL, "__held_out")

    tasks = [functools.partial(predict_fold, fold) for fold in folds.numbers]
    predictions_df = union(run_in_parallel(rows.sparkSession, tasks))
    return measure(predictions_df, [(0, FOLD, "__held_out")], metrics)[0]
