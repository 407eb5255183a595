"""Simple single-machine reference implementations of features, models and metrics."""

import csv
import hashlib
from collections import Counter

import numpy as np
import pandas as pd


def assign_folds(keys, count=5):
    digests = [hashlib.md5(f"42:{key}".encode()).hexdigest() for key in keys]
    return np.array([int(digest[:8], 16) % count + 1 for digest in digests])


def parse_csv_lines(text):
    lines = (text or "").removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    return list(csv.reader(line for line in lines if line))


def is_number(field):
    try:
        float(field)
    except ValueError:
        return False
    return set(field) <= set("0123456789+-.eE ")


def is_integer(field):
    return (
        is_number(field)
        and not set(field) & set(".eE")
        and -(2**63) <= int(field) < 2**63
    )


def mode_of(column):
    counts = Counter(column.dropna())
    return min(counts, key=lambda value: (-counts[value], value))


class Encoder:
    def __init__(self, train, numerical, categorical, strategy="median", scale=True):
        self.numbers, self.categories = {}, {}
        for name in numerical:
            values = train[name].astype(float)
            fill = {
                "mean": pd.Series.mean,
                "median": pd.Series.median,
                "most_frequent": mode_of,
                "constant": lambda _: 0.0,
            }[strategy](values)
            imputed = values.fillna(fill)
            divisor = imputed.std(ddof=0) if imputed.nunique() > 1 else 1.0
            self.numbers[name] = (
                (fill, imputed.mean(), divisor) if scale else (fill, 0.0, 1.0)
            )
        for name in categorical:
            self.categories[name] = (
                mode_of(train[name]),
                sorted(set(train[name].dropna())),
            )
        self.names = list(numerical) + [
            f"{name}_{value}"
            for name, (_, values) in self.categories.items()
            for value in values
        ]

    def __call__(self, rows):
        columns = [
            (rows[name].astype(float).fillna(fill) - center) / divisor
            for name, (fill, center, divisor) in self.numbers.items()
        ]
        for name, (mode, values) in self.categories.items():
            imputed = rows[name].where(rows[name].notna(), mode)
            columns += [imputed == value for value in values]
        return np.column_stack(columns).astype(float)


def ridge(x, y, alpha=1.0):
    """Return ridge weights and intercept; alpha=0 gives the minimum-norm least-squares solution."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    x_augmented = np.vstack([x - x.mean(0), np.sqrt(alpha) * np.eye(x.shape[1])])
    y_augmented = np.append(y - y.mean(), np.zeros(x.shape[1]))
    weights = np.linalg.lstsq(x_augmented, y_augmented, rcond=1e-11)[0]
    return weights, y.mean() - x.mean(0) @ weights


def least_squares(x, y):
    return ridge(x, y, 0.0)


def lasso(x, y, alpha=1.0):
    """Fit lasso by proximal gradient descent, a different solver from the library's."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    centered = x - x.mean(0)
    gram = centered.T @ centered / len(y)
    xty = centered.T @ (y - y.mean()) / len(y)
    step = 1 / np.linalg.eigvalsh(gram)[-1]
    weights = np.zeros(x.shape[1])
    for _ in range(500_000):
        updated = weights - step * (gram @ weights - xty)
        weights, prev_weights = (
            np.sign(updated) * (np.abs(updated) - step * alpha).clip(0),
            weights,
        )
        if np.abs(weights - prev_weights).max() < 1e-13:
            break
    return weights, y.mean() - x.mean(0) @ weights


def predict(model, x):
    return x @ model[0] + model[1]


def out_of_fold(fit, x, y, folds):
    y, predictions = np.asarray(y, float), np.empty(len(y))
    for fold in np.unique(folds):
        val_mask = folds == fold
        predictions[val_mask] = predict(fit(x[~val_mask], y[~val_mask]), x[val_mask])
    return predictions


def metrics(y, predictions, names=("rmse", "mae", "r2", "mape")):
    y = np.asarray(y, float)
    error = y - np.asarray(predictions)
    scores = {
        "rmse": np.sqrt(np.mean(error**2)),
        "mae": np.mean(np.abs(error)),
        "r2": 1 - np.sum(error**2) / np.sum((y - y.mean()) ** 2),
        "mape": np.mean(np.abs(error[y != 0] / y[y != 0])),
    }
    return [float(scores[name]) for name in names]


def rmse(y, predictions):
    return metrics(y, predictions, ["rmse"])[0]


def fold_table(fit, x, y, folds, names=("rmse", "mae", "r2", "mape")):
    """Return a (fold, row count, *metrics) tuple for each validation fold."""
    y, predictions = np.asarray(y, float), out_of_fold(fit, x, y, folds)
    masks = {int(fold): folds == fold for fold in np.unique(folds)}
    return [
        (f, int(m.sum()), *metrics(y[m], predictions[m], names))
        for f, m in masks.items()
    ]


def mean_and_std(fit, x, y, folds, name="rmse"):
    scores = [row[2] for row in fold_table(fit, x, y, folds, [name])]
    return float(np.mean(scores)), float(np.std(scores, ddof=1))


def _fit_predict_tree(x, residual, depth, min_samples_leaf):
    """Fit a greedy regression tree and return its predictions for the training rows."""
    best_split = None
    best_error = np.sum((residual - residual.mean()) ** 2) - 1e-12
    for column in x.T if depth else ():
        for left in (column <= threshold for threshold in np.unique(column)[:-1]):
            error = sum(
                np.sum((residual[m] - residual[m].mean()) ** 2) for m in (left, ~left)
            )
            if (
                error < best_error
                and min(left.sum(), (~left).sum()) >= min_samples_leaf
            ):
                best_split, best_error = left, error
    fitted = np.full(len(residual), residual.mean())
    for mask in () if best_split is None else (best_split, ~best_split):
        fitted[mask] = _fit_predict_tree(
            x[mask], residual[mask], depth - 1, min_samples_leaf
        )
    return fitted


def fit_gradient_boosting(
    x, y, n_estimators, max_depth, learning_rate, min_samples_leaf=1
):
    """Return fitted values of squared-error gradient boosting, initialized with the first tree."""
    fitted = _fit_predict_tree(x, y, max_depth, min_samples_leaf)
    for _ in range(n_estimators - 1):
        fitted += learning_rate * _fit_predict_tree(
            x, y - fitted, max_depth, min_samples_leaf
        )
    return fitted


def predict_with_trees(nodes, x, names):
    """Return predictions from a table of tree nodes, and the row count per (tree_no, node_no)."""
    predictions, masks = np.zeros(len(x)), {}
    for node in nodes.sort_values(["tree_no", "node_no"]).itertuples():
        in_node = masks.setdefault(
            (node.tree_no, node.node_no), np.full(len(x), node.node_no == 1)
        )
        if node.feature_name is None:
            predictions[in_node] += node.leaf_value
        else:
            is_left = x[:, names.index(node.feature_name)] <= node.threshold
            masks[node.tree_no, 2 * node.node_no] = in_node & is_left
            masks[node.tree_no, 2 * node.node_no + 1] = in_node & ~is_left
    return predictions, {node: int(mask.sum()) for node, mask in masks.items()}
