"""Per-fold scores and efficient batch scoring of multiple candidates."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from foldwise.frames import aggregate, melt, with_columns
from foldwise.functions.metrics import metric_columns
from foldwise.functions.sql import array
from foldwise.operators.features.design import DesignMatrix
from foldwise.operators.models.moments import Moments
from foldwise.operators.models.training_set import FOLD, LABEL
from foldwise.runtime import local_table
from foldwise.sources.storage import write_json, write_report

# Fold number reserved for the training scores of a model fitted on all rows.
ALL_ROWS = 0

# Below this fraction of the sum of squared labels, subtracting moments loses too much precision.
_CANCELLATION_TOLERANCE = 1e-6
_MAX_FUSED_COLUMNS = 100


@dataclass(frozen=True)
class FoldScores:
    """One candidate's scores: a row of ``fold``, ``n_rows`` and the ``metrics`` for each fold."""

    metrics: Sequence[str]
    rows: Sequence[Row]

    @property
    def held_out(self) -> list[Row]:
        """The score rows for the held-out folds."""
        return [row for row in self.rows if row.fold != ALL_ROWS]

    @property
    def on_all_rows(self) -> Row:
        """The score row for the model fitted and evaluated on the full training set."""
        return next(row for row in self.rows if row.fold == ALL_ROWS)

    def mean(self, metric: str) -> float:
        """Return the unweighted mean over the held-out folds."""
        return float(np.mean([row[metric] for row in self.held_out]))

    def std(self, metric: str) -> float:
        """Return the sample stddev over the held-out folds, or NaN if any score is not finite."""
        with np.errstate(invalid="ignore"):
            return float(np.std([row[metric] for row in self.held_out], ddof=1))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the scores as a DataFrame."""
        names = ["fold", "n_rows", *self.metrics]
        schema = ", ".join(
            ["fold int", "n_rows bigint", *(f"{m} double" for m in self.metrics)]
        )
        return local_table(
            spark, ([row[name] for name in names] for row in self.rows), schema
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write ``cv_results.csv`` (metric columns, then ``fold``) and ``cv_summary.json``."""
        header = [*self.metrics, "fold"]
        records = ([row[name] for name in header] for row in self.held_out)
        write_report(spark, f"{folder}/cv_results.csv", header, records)
        summary_metrics = self.metrics if self.held_out else ()
        summary = {
            "mean_metrics": {metric: self.mean(metric) for metric in summary_metrics},
            "std_metrics": {metric: self.std(metric) for metric in summary_metrics},
        }
        write_json(spark, f"{folder}/cv_summary.json", summary)


def _group_by_candidate(
    records: Iterable[Sequence], metrics: Sequence[str]
) -> list[FoldScores]:
    """Group ``(candidate, fold, n_rows, *scores)`` records by candidate."""
    make_row = Row("fold", "n_rows", *metrics)
    rows_by_candidate = {}
    for candidate, *values in sorted(map(tuple, records)):
        rows_by_candidate.setdefault(candidate, []).append(make_row(*values))
    return [FoldScores(metrics, fold_rows) for fold_rows in rows_by_candidate.values()]


def measure(
    rows: DataFrame, entries: Iterable[tuple[int, str, str]], metrics: Sequence[str]
) -> list[FoldScores]:
    """Score multiple prediction expressions against the labels in one pass.

    Each entry holds a zero-based candidate index and SQL expressions for the fold and prediction.
    """
    stacked = array(
        f"named_struct('candidate', {candidate}, 'fold', {fold}, 'prediction', {prediction})"
        for candidate, fold, prediction in entries
    )
    scores = aggregate(
        rows.selectExpr(LABEL, f"inline({stacked})"),
        ["candidate", "fold"],
        "count(*)",
        *metric_columns(LABEL, "prediction", metrics),
    )
    return _group_by_candidate(scores.collect(), metrics)


def score_linear_models(
    encoded: DataFrame,
    design: DesignMatrix,
    products: np.ndarray,
    entries: Sequence[tuple[int, np.ndarray]],
    metrics: Sequence[str],
) -> list[FoldScores]:
    """Score linear models sharing a design matrix, given per-fold Gram matrices in ``products``.

    Each entry pairs a candidate index with one row of intercept and weights per fold. The fold
    count must divide ``len(products)``; a single row denotes a full-data model. RMSE and R2 can be
    computed from ``products`` alone. Other metrics take one pass for any number of models.
    """
    keys, fold_grams, index_exprs = [], [], []
    for candidate, models in entries:
        n_folds = len(models)
        index_exprs.append(f"{len(keys)} + ({FOLD} - 1) % {n_folds}")
        keys += [
            (candidate, fold + 1 if n_folds > 1 else ALL_ROWS)
            for fold in range(n_folds)
        ]
        fold_grams += [products[fold::n_folds].sum(axis=0) for fold in range(n_folds)]
    models = np.vstack([models for _, models in entries])

    results = [
        _score_from_products(gram, design, model, metrics)
        for gram, model in zip(fold_grams, models)
    ]
    if None in results:
        melted = melt(encoded, index_exprs, LABEL, *design.numbers, *design.slots)
        melted = design.with_weights(melted, models, "value")
        # Inlining the prediction in the aggregates makes codegen emit it as a separate method, so
        # the stage stays small enough for the JVM to compile. Spark splits wider stages itself.
        prediction = design.prediction
        if len(design.numbers) + len(design.slots) > _MAX_FUSED_COLUMNS:
            melted = with_columns(melted, {"prediction": prediction})
            prediction = "prediction"
        columns = metric_columns(LABEL, prediction, metrics)
        scores = aggregate(melted, ["value"], "count(*)", *columns)
        results = [row[1:] for row in sorted(scores.collect())]
    return _group_by_candidate(
        ((*key, *result) for key, result in zip(keys, results)), metrics
    )


def _score_from_products(
    products: np.ndarray,
    design: DesignMatrix,
    model: np.ndarray,
    metrics: Sequence[str],
) -> tuple | None:
    """Return the row count and scores, or ``None`` on precision loss or an unsupported metric."""
    moments = Moments.from_products(products, design)
    residual_ss = moments.squared_error(model[0], model[1:])
    total_ss = moments.scatter[-1, -1]
    if min(residual_ss, total_ss) <= _CANCELLATION_TOLERANCE * products[-1, -1]:
        return None
    scores = {
        "rmse": math.sqrt(residual_ss / moments.n_rows),
        "r2": 1 - residual_ss / total_ss,
    }
    if not set(metrics) <= set(scores):
        return None
    return moments.n_rows, *(float(scores[name]) for name in metrics)
