"""Regression metrics as SQL aggregates over a label and a prediction.

All metrics support partial aggregation, so any number of them can be computed in a single pass.
Label and prediction must be NULL in the same rows. Those rows are skipped, and a group with no
remaining rows yields NULL.
"""

import math
from collections.abc import Callable, Iterable, Mapping

from foldwise.functions.sql import literal

Metric = Callable[[str, str], str]

NAN = literal(math.nan)
MAPE_EPSILON = literal(2.0**-52)


def _mean_square(value: str) -> str:
    return f"avg(({value}) * ({value}))"


def _is_constant(value: str) -> str:
    return f"min({value}) = max({value})"


def _relative_error(label: str, prediction: str) -> str:
    return f"abs({label} - {prediction}) / greatest(abs({label}), {MAPE_EPSILON})"


def rmse(label: str, prediction: str) -> str:
    """Root mean squared error."""
    return f"sqrt({_mean_square(f'{label} - {prediction}')})"


def mae(label: str, prediction: str) -> str:
    """Mean absolute error."""
    return f"avg(abs({label} - {prediction}))"


def r2(label: str, prediction: str) -> str:
    """1 - SSE/SST. One row gives NaN; constant labels give 1 for a perfect fit and 0 otherwise."""
    mse = _mean_square(f"{label} - {prediction}")
    return (
        f"CASE WHEN count({label}) = 1 THEN {NAN}"
        f" WHEN {_is_constant(label)} THEN double({mse} = 0)"
        f" ELSE 1 - try_divide({mse}, var_pop({label})) END"
    )


def mape(label: str, prediction: str) -> str:
    """Mean relative error over nonzero labels, as a fraction; infinite if all labels are zero."""
    nonzero_mape = (
        f"avg(CASE WHEN {label} <> 0 THEN {_relative_error(label, prediction)} END)"
    )
    return f"CASE WHEN count({label}) > 0 THEN coalesce({nonzero_mape}, {literal(math.inf)}) END"


def mean_relative_error(label: str, prediction: str) -> str:
    """Mean relative error over all rows; a zero label can make the result extremely large."""
    return f"avg({_relative_error(label, prediction)})"


def mean_squared_log_error(label: str, prediction: str) -> str:
    """Mean squared difference of ln(1 + x); NaN if any label or prediction is -1 or less."""
    return (
        f"CASE WHEN min(least({label}, {prediction})) <= -1 THEN {NAN}"
        f" ELSE {_mean_square(f'log1p({label}) - log1p({prediction})')} END"
    )


def explained_variance(label: str, prediction: str) -> str:
    """1 - error variance / label variance. Constant labels give 1 for constant errors, else 0."""
    error = f"{label} - {prediction}"
    return (
        f"CASE WHEN {_is_constant(label)} THEN double({_is_constant(error)})"
        f" ELSE 1 - try_divide(var_pop({error}), var_pop({label})) END"
    )


METRICS: Mapping[str, Metric] = {"rmse": rmse, "mae": mae, "r2": r2, "mape": mape}


def metric_names(names: Iterable[str] | None = None) -> tuple[str, ...]:
    """Validate and deduplicate metric names, preserving order. Defaults to all metrics."""
    selected = tuple(dict.fromkeys(METRICS if names is None else names))
    unknown = [name for name in selected if name not in METRICS]
    if unknown:
        raise ValueError(
            f"Unknown metrics {unknown}; the known ones are {list(METRICS)}"
        )
    if not selected:
        raise ValueError("The list of metrics is empty")
    return selected


def metric_columns(
    label: str, prediction: str, names: Iterable[str] | None = None
) -> list[str]:
    """Build an aliased aggregate expression for each selected metric."""
    return [
        f"{METRICS[name](label, prediction)} AS {name}" for name in metric_names(names)
    ]


def prediction_summary(prediction: str) -> list[str]:
    """Build aliased aggregates for the mean, population stddev, min and max of predictions."""
    return [
        f"avg({prediction}) AS mean_prediction",
        f"IF({_is_constant(prediction)}, 0D, stddev_pop({prediction})) AS std_prediction",
        f"min({prediction}) AS min_prediction",
        f"max({prediction}) AS max_prediction",
    ]
