"""Evaluation metrics and summary statistics for predictions, with or without labels."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from foldwise.frames import aggregate, melt, with_columns
from foldwise.functions.metrics import metric_columns, prediction_summary
from foldwise.functions.sql import literal, number, literal_at, quote
from foldwise.operators.lookup import lookup_join

_TRUTH, _GUESS = "__truth", "__guess"


def evaluate(
    rows: DataFrame,
    label: str,
    prediction: str = "prediction",
    metrics: Iterable[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` and the requested metrics in order, overall or per group.

    A missing label or prediction fails the job, since skipping it could overstate model quality.
    """

    def require_non_null(name: str) -> str:
        return f"coalesce({number(name)}, raise_error({literal(f'{name} has missing values')}))"

    columns = metric_columns(_TRUTH, _GUESS, metrics)
    pairs = with_columns(
        rows, {_TRUTH: require_non_null(label), _GUESS: require_non_null(prediction)}
    )
    return aggregate(pairs, by, "count(*) AS n_rows", *columns)


def evaluate_models(
    rows: DataFrame,
    label: str,
    predictions: Mapping[str, str],
    metrics: Iterable[str] | None = None,
) -> DataFrame:
    """Run :func:`evaluate` for several models in one pass, returning one row per ``model_name``.

    ``predictions`` maps model names to prediction columns. Empty input returns no rows.
    """
    melted = melt(rows, list(map(quote, predictions.values())), quote(label))
    pairs = melted.toDF("label", "place", "prediction")
    scores = evaluate(pairs, "label", metrics=metrics, by=["place"])
    return scores.selectExpr(
        f"{literal_at(predictions, 'place')} AS model_name", "*"
    ).drop("place")


def evaluate_complete_pairs(
    rows: DataFrame,
    label: str,
    prediction: str,
    metrics: Iterable[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the ``n_pairs`` rows with a label and prediction; ``n_skipped`` counts the rest."""
    columns = metric_columns(_TRUTH, _GUESS, metrics)
    y_true, y_pred = number(label), number(prediction)
    is_valid = f"{y_true} IS NOT NULL AND {y_pred} IS NOT NULL"
    pairs = with_columns(
        rows,
        {
            _TRUTH: f"IF({is_valid}, {y_true}, NULL)",
            _GUESS: f"IF({is_valid}, {y_pred}, NULL)",
        },
    )
    counts = [f"count({_TRUTH}) AS n_pairs", f"count(*) - count({_TRUTH}) AS n_skipped"]
    return aggregate(pairs, by, *counts, *columns)


def join_labels(
    predictions: DataFrame, labelled: DataFrame, key: str, label: str
) -> DataFrame:
    """Left join labels from a table with one row per join key; unmatched keys get NULL."""
    return lookup_join(
        predictions, labelled.selectExpr(quote(key), quote(label)), [key]
    )


def prediction_stats(
    rows: DataFrame, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return counts, mean, population stddev and range of predictions, overall or per group."""
    counts = [
        f"count({_GUESS}) AS n_values",
        f"count(*) - count({_GUESS}) AS n_missing",
    ]
    predictions = with_columns(rows, {_GUESS: number(prediction)})
    return aggregate(predictions, by, *counts, *prediction_summary(_GUESS))
