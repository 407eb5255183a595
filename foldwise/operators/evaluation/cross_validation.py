"""K-fold cross-validation of models on pre-fitted features.

Fold models are fitted in parallel. Out-of-fold predictions are then scored for all folds and
candidates in a single pass.
"""

import functools
import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from foldwise.frames import aggregate, with_columns
from foldwise.functions import metrics as aggregates
from foldwise.operators.evaluation.fold_scores import (
    ALL_ROWS,
    FoldScores,
    measure,
    score_linear_models,
)
from foldwise.operators.evaluation.measures import evaluate
from foldwise.operators.features.design import WEIGHTS
from foldwise.operators.models.linear import LinearPredictor
from foldwise.operators.models.moments import MAX_DENSE_WIDTH
from foldwise.operators.models.regressor import Model, Regressor
from foldwise.operators.models.training_set import (
    FOLD,
    LABEL,
    TrainingSet,
    require_non_empty_folds,
)
from foldwise.operators.splitting import validate_fold_count
from foldwise.operators.stats.quantiles import grouped_histograms, quantiles
from foldwise.runtime import run_in_parallel, local_table, materialize

# Any other type accepted by Regressor is also a valid candidate.
Candidate = Regressor | Estimator | Model

_MEDIAN_ERROR = "neg_median_absolute_error"

# scikit-learn scoring names. Errors are not negated, and MSE is reported as RMSE.
SCORINGS: Mapping[str, aggregates.Metric | None] = {
    "neg_mean_squared_error": aggregates.rmse,
    "neg_root_mean_squared_error": aggregates.rmse,
    "neg_mean_absolute_error": aggregates.mae,
    _MEDIAN_ERROR: None,
    "neg_mean_absolute_percentage_error": aggregates.mean_relative_error,
    "neg_mean_squared_log_error": aggregates.mean_squared_log_error,
    "r2": aggregates.r2,
    "explained_variance": aggregates.explained_variance,
}


@dataclass(frozen=True)
class CrossValidationResult:
    """A candidate's scores, plus its full-data model and per-fold models if they were fitted."""

    scores: FoldScores
    model: Model | None = None
    fold_models: Sequence[Model] = ()


def _as_regressor(candidate: Candidate) -> Regressor:
    return candidate if isinstance(candidate, Regressor) else Regressor(candidate)


def _fit_candidates(
    data: TrainingSet, candidates: Sequence[Candidate], held_out: Sequence[int | None]
) -> list[list[Model]]:
    validate_fold_count(data.folds.count)
    pairs = itertools.product(map(_as_regressor, candidates), held_out)
    models = run_in_parallel(
        data.spark, [functools.partial(r.fit, data, fold) for r, fold in pairs]
    )
    require_non_empty_folds(data.fold_sizes())
    return [models[i : i + len(held_out)] for i in range(0, len(models), len(held_out))]


def _are_dense_linear(models: Sequence[Model]) -> bool:
    is_dense = (
        not models[0].features.tabled and models[0].features.width <= MAX_DENSE_WIDTH
    )
    return is_dense and all(
        isinstance(model.predictor, LinearPredictor) for model in models
    )


def _weight_matrix(models: Sequence[Model]) -> np.ndarray:
    return np.array([model.predictor.row for model in models])


def _predict_held_out(
    encoded: DataFrame, models: Sequence[Model], output_column: str
) -> DataFrame:
    if _are_dense_linear(models):
        design = models[0].features.design
        weighted = design.with_weights(encoded, _weight_matrix(models), f"{FOLD} - 1")
        return with_columns(weighted, {output_column: design.prediction}).drop(WEIGHTS)
    # Catalyst collapses these projections into the CASE, so only one model is evaluated per row.
    names = [f"__model{fold}" for fold in range(1, len(models) + 1)]
    for model, name in zip(models, names):
        encoded = model.predict_encoded(encoded, name)
    branches = " ".join(
        f"WHEN {fold} THEN {name}" for fold, name in enumerate(names, 1)
    )
    return with_columns(encoded, {output_column: f"CASE {FOLD} {branches} END"}).drop(
        *names
    )


def predict_with_fold_models(data: TrainingSet, models: Sequence[Model]) -> DataFrame:
    """Return the raw rows with their ``fold`` and out-of-fold ``prediction`` from ``models``."""
    predicted = with_columns(
        _predict_held_out(data.rows, models, "prediction"), {"fold": FOLD}
    )
    return data.features.without_encoding(predicted).drop(LABEL, FOLD)


def out_of_fold_predictions(data: TrainingSet, candidate: Candidate) -> DataFrame:
    """Fit the fold models and return the raw rows with ``fold`` and out-of-fold ``prediction``."""
    return predict_with_fold_models(
        data, _fit_candidates(data, [candidate], data.folds.numbers)[0]
    )


def _score_candidates(
    data: TrainingSet,
    entries: Sequence[tuple[int, Sequence[Model]]],
    metrics: Sequence[str],
) -> list[FoldScores]:
    """Score entries that pair a candidate index with its fold models or one full-data model."""
    if all(_are_dense_linear(models) for _, models in entries):
        weights = [(candidate, _weight_matrix(models)) for candidate, models in entries]
        design = data.features.design
        products = data.products_by_fold()
        return score_linear_models(data.rows, design, products, weights, metrics)
    rows, predictions = data.rows, []
    for index, (candidate, models) in enumerate(entries):
        name = f"__prediction{index}"
        is_refit = len(models) == 1
        if is_refit:
            rows = models[0].predict_encoded(rows, name)
        else:
            rows = _predict_held_out(rows, models, name)
        predictions.append((candidate, str(ALL_ROWS) if is_refit else FOLD, name))
    return measure(rows, predictions, metrics)


def evaluate_on_all_rows(
    data: TrainingSet, models: Sequence[Model], metrics: Iterable[str] | None = None
) -> list[FoldScores]:
    """Evaluate models fitted on ``data`` against the full training set, in at most one pass."""
    entries = [(index, [model]) for index, model in enumerate(models)]
    return _score_candidates(data, entries, aggregates.metric_names(metrics))


def cross_validate_many(
    data: TrainingSet,
    candidates: Sequence[Candidate],
    metrics: Iterable[str] | None = None,
    fit_all_rows: bool = False,
) -> list[CrossValidationResult]:
    """Cross-validate candidates on the same folds.

    With ``fit_all_rows``, each candidate is also fitted on the full training set, in parallel with
    its fold models, and its training scores are reported as fold 0.
    """
    metrics = aggregates.metric_names(metrics)
    held_out = [*data.folds.numbers, *([None] if fit_all_rows else [])]
    fitted = _fit_candidates(data, candidates, held_out)
    refit_models = [models.pop() if fit_all_rows else None for models in fitted]
    entries = [
        *enumerate(fitted),
        *((i, [model]) for i, model in enumerate(refit_models) if model),
    ]
    return list(
        map(
            CrossValidationResult,
            _score_candidates(data, entries, metrics),
            refit_models,
            fitted,
        )
    )


def cross_validate(
    data: TrainingSet, candidate: Candidate, metrics: Iterable[str] | None = None
) -> DataFrame:
    """Return one row per fold with its row count and out-of-fold metrics."""
    metrics = aggregates.metric_names(metrics)
    (models,) = _fit_candidates(data, [candidate], data.folds.numbers)
    predicted = _predict_held_out(data.rows, models, "__held_out")
    return evaluate(predicted, LABEL, "__held_out", metrics, [FOLD]).withColumnRenamed(
        FOLD, "fold"
    )


def cross_validation_scores(
    data: TrainingSet,
    candidate: Candidate,
    scorings: Sequence[str] = ("neg_mean_squared_error",),
) -> DataFrame:
    """Return per-fold scores for each scoring, with their mean, population stddev, min and max."""
    unknown = [name for name in scorings if name not in SCORINGS]
    if unknown:
        raise ValueError(
            f"Unknown scorings {unknown}; the known ones are {list(SCORINGS)}"
        )
    (models,) = _fit_candidates(data, [candidate], data.folds.numbers)
    predicted = _predict_held_out(data.rows, models, "__held_out").select(
        FOLD, LABEL, "__held_out"
    )
    if _MEDIAN_ERROR in scorings:
        predicted = materialize(predicted, "held-out")

    def compute_one_pass_scores() -> dict[str, Sequence[float]]:
        names = [name for name in scorings if name != _MEDIAN_ERROR]
        columns = [SCORINGS[name](LABEL, "__held_out") for name in names]
        _, _, *by_metric = zip(
            *sorted(aggregate(predicted, [FOLD], "count(*)", *columns).collect())
        )
        return dict(zip(names, by_metric))

    def compute_median_errors() -> dict[str, Sequence[float]]:
        if _MEDIAN_ERROR not in scorings:
            return {}
        by_fold = grouped_histograms(predicted, [f"abs({LABEL} - __held_out)"], FOLD)
        histograms = [by_fold[fold][0] for fold in data.folds.numbers]
        return {
            _MEDIAN_ERROR: [
                median for (median,) in quantiles(predicted, histograms, [0.5])
            ]
        }

    scores, medians = run_in_parallel(
        data.spark, [compute_one_pass_scores, compute_median_errors]
    )
    rows = []
    for name in dict.fromkeys(scorings):
        values = np.array({**scores, **medians}[name], float)
        metric = (
            "RMSE"
            if name == "neg_mean_squared_error"
            else name.removeprefix("neg_").upper()
        )
        summary = (values.mean(), values.std(), values.min(), values.max())
        rows += [
            (name, fold, metric, score, *summary)
            for fold, score in enumerate(values, 1)
        ]
    return local_table(
        data.spark,
        rows,
        "scoring string, fold int, metric string, score double,"
        " mean_score double, std_score double, min_score double, max_score double",
    )
