"""Custom application models, implemented as standard ``pyspark.ml`` pipeline stages."""

import itertools
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foldwise.frames import aggregate
from foldwise.functions.sql import literal
from foldwise.operators.models.moments import Moments

# Correlations equal to this many digits are tied, e.g. the one-hot columns of a binary feature.
_TIE_ROUNDING_DIGITS = 11
_ROWS_PER_SAMPLE = 100


def _is_array(dataset: DataFrame, column: str) -> bool:
    return isinstance(dataset.schema[column].dataType, ArrayType)


def _values(dataset: DataFrame, column: str) -> Column:
    return F.col(column) if _is_array(dataset, column) else vector_to_array(column)


def _estimate_center(rows: DataFrame, folds: Sequence[int]) -> np.ndarray:
    """Estimate the center of the features and label as the median of one row from each fold.

    With three or more folds, it stays within the training range whichever fold is held out.
    """
    samples = {}
    while missing_folds := set(folds).difference(samples):
        batch = rows.filter(F.col("fold").isin(missing_folds)).head(_ROWS_PER_SAMPLE)
        if not batch:
            raise ValueError("There are no rows to train on")
        samples |= {fold: np.append(x, label) for fold, x, label in batch}
    return np.median(list(samples.values()), axis=0)


def _means_and_scatter(
    dataset: DataFrame, column: str, folds: Sequence[int], between_features: bool = True
) -> dict[int, Moments]:
    """Compute each fold's means and scatter matrix in one pass, with the label after the features.

    If ``between_features`` is false, cross-products between different features are skipped.
    """
    rows = dataset.select("fold", _values(dataset, column).alias("x"), "label")
    if len(folds) != 2:
        return _compute_fold_moments(
            _estimate_center(rows, folds), rows, between_features
        )
    # Two folds may have no values in common, so center each on one of its own rows.
    fold_dfs = {fold: rows.filter(f"fold = {fold}") for fold in folds}
    return {
        fold: _compute_fold_moments(
            _estimate_center(fold_df, [fold]), fold_df, between_features
        )[fold]
        for fold, fold_df in fold_dfs.items()
    }


def _compute_fold_moments(
    origin: np.ndarray, rows: DataFrame, between_features: bool
) -> dict[int, Moments]:
    # Shifting by a typical value preserves precision and makes constant columns sum to exactly 0.
    n_columns = len(origin)
    input_exprs = [*(f"x[{i}]" for i in range(n_columns - 1)), "label"]
    pairs = itertools.combinations_with_replacement(range(n_columns), 2)
    pairs = [(a, b) for a, b in pairs if between_features or b in (a, n_columns - 1)]
    shifted_exprs = [
        f"{expr} - {literal(origin[i])} AS x{i}" for i, expr in enumerate(input_exprs)
    ]
    sum_exprs = [f"sum(x{i})" for i in range(n_columns)] + [
        f"sum(x{a} * x{b})" for a, b in pairs
    ]
    fold_sums_df = aggregate(
        rows.selectExpr("fold", *shifted_exprs), ["fold"], "count(*)", *sum_exprs
    )
    moments = {}
    for fold, n_rows, *sums in fold_sums_df.collect():
        scatter = np.zeros((n_columns, n_columns))
        for (a, b), product in zip(pairs, sums[n_columns:]):
            scatter[a, b] = scatter[b, a] = product - sums[a] * sums[b] / n_rows
        moments[fold] = Moments(
            n_rows, origin + np.array(sums[:n_columns]) / n_rows, scatter
        )
    return moments


def _merge_moments(fold_stats: Sequence[Moments]) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-fold moments into overall means and a scatter matrix."""
    origin = fold_stats[0].mean
    sizes = [stats.n_rows for stats in fold_stats]
    means = origin + np.average(
        [stats.mean - origin for stats in fold_stats], axis=0, weights=sizes
    )
    return means, sum(stats.products_around(means) for stats in fold_stats)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    takes_arrays = True

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class _SufficientStatsEstimator(Estimator):
    """Fits via ``sum_by_fold`` and ``fit_sums`` so that all folds share one pass over the data."""

    def _fit(self, dataset: DataFrame) -> Transformer:
        (stats,) = self.sum_by_fold(dataset.withColumn("fold", F.lit(1)), [1]).values()
        return self.fit_sums([stats])


class _BinningMixin(_Stage):
    feature = Param(
        Params._dummy(), "feature", "the index of the feature that is cut into bands"
    )
    width = Param(Params._dummy(), "width", "the width of a band")

    def _band(self, dataset: DataFrame) -> Column:
        value = _values(dataset, "features")[self.getOrDefault("feature")]
        return F.floor(value / self.getOrDefault("width"))


class BinnedMeanRegressor(_SufficientStatsEstimator, _BinningMixin):
    """Bins one feature and predicts the bin's mean label, or the global mean for unseen bins.

    The feature is standardized, so ``n`` rows occupy at most ``O(n^(1/3))`` bins.
    """

    def sum_by_fold(
        self, dataset: DataFrame, folds: Sequence[int]
    ) -> dict[int, list[Row]]:
        """Compute the label sum and row count per fold and bin."""
        binned_df = dataset.select("fold", self._band(dataset).alias("band"), "label")
        bin_stats = aggregate(
            binned_df, ["fold", "band"], "sum(label)", "count(*)"
        ).collect()
        return {fold: [row for row in bin_stats if row.fold == fold] for fold in folds}

    def fit_sums(self, fold_stats: Sequence[list[Row]]) -> "BandMeansModel":
        """Fit a model from per-fold bin statistics."""
        totals, counts = Counter(), Counter()
        for _, bin_id, total, count in itertools.chain(*fold_stats):
            totals[bin_id] += total
            counts[bin_id] += count
        bins = sorted(counts)
        means = [totals[bin_id] / counts[bin_id] for bin_id in bins]
        global_mean = totals.total() / counts.total()
        return self._copyValues(
            BandMeansModel(bands=bins, means=means, overall=global_mean)
        )


class BandMeansModel(Model, _BinningMixin):
    """Model fitted by :class:`BinnedMeanRegressor`."""

    bands = Param(Params._dummy(), "bands", "the bands that training saw")
    means = Param(Params._dummy(), "means", "the mean label of each")
    overall = Param(Params._dummy(), "overall", "the mean label of all training rows")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins, means, global_mean = map(self.getOrDefault, ("bands", "means", "overall"))
        bin_mean = F.try_element_at(
            F.map_from_arrays(F.lit(bins), F.lit(means)), self._band(dataset)
        )
        return dataset.withColumn(
            "prediction", F.coalesce(bin_mean, F.lit(global_mean))
        )


class CorrelationSelector(_SufficientStatsEstimator, _Stage):
    """Copies the features most correlated with the label to ``strongest``; breaks ties by index."""

    count = Param(Params._dummy(), "count", "the number of features to keep")

    def sum_by_fold(
        self, dataset: DataFrame, folds: Sequence[int]
    ) -> dict[int, Moments]:
        """Compute per-fold centered sums of squares and feature-label cross-products."""
        return _means_and_scatter(dataset, "features", folds, between_features=False)

    def fit_sums(self, fold_stats: Sequence[Moments]) -> "ChosenFeatures":
        """Select the top features by absolute correlation, using per-fold moments."""
        _, scatter = _merge_moments(fold_stats)
        norms = np.sqrt(scatter.diagonal().clip(0))
        norm_products = norms[:-1] * norms[-1]
        abs_corr = np.abs(scatter[-1, :-1]) / np.where(
            norm_products > 0, norm_products, np.inf
        )
        ranked = np.argsort(-abs_corr.round(_TIE_ROUNDING_DIGITS), kind="stable")
        return ChosenFeatures(
            indices=sorted(ranked[: self.getOrDefault("count")].tolist())
        )

    def _fit(self, dataset: DataFrame) -> "ChosenFeatures | VectorSlicer":
        model = super()._fit(dataset)
        if _is_array(dataset, "features"):
            return model
        indices = model.getOrDefault("indices")
        return VectorSlicer(inputCol="features", outputCol="strongest", indices=indices)


class ChosenFeatures(Model, _Stage):
    """Model fitted by :class:`CorrelationSelector` for array-typed features."""

    indices = Param(Params._dummy(), "indices", "the features to keep")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = _values(dataset, "features")
        selected = [values[index] for index in self.getOrDefault("indices")]
        return dataset.withColumn("strongest", F.array(*selected))


class _Linear(_Stage):
    vector = Param(Params._dummy(), "vector", "the column that holds the features")


class Ridge(_SufficientStatsEstimator, _Linear):
    """Minimizes ``SSE + alpha |w|^2``. Unlike in MLlib, the penalty is not scaled by row count."""

    alpha = Param(Params._dummy(), "alpha", "the penalty")

    def sum_by_fold(
        self, dataset: DataFrame, folds: Sequence[int]
    ) -> dict[int, Moments]:
        """Compute per-fold moments of the features and the label."""
        return _means_and_scatter(dataset, self.getOrDefault("vector"), folds)

    def fit_sums(self, fold_stats: Sequence[Moments]) -> "RidgeModel":
        """Fit a model from per-fold moments."""
        means, scatter = _merge_moments(fold_stats)
        penalty = self.getOrDefault("alpha") * np.eye(len(means) - 1)
        weights = np.linalg.lstsq(scatter[:-1, :-1] + penalty, scatter[-1, :-1])[0]
        intercept = float(means[-1] - weights @ means[:-1])
        return self._copyValues(
            RidgeModel(weights=weights.tolist(), intercept=intercept)
        )


class RidgeModel(Model, _Linear):
    """Model fitted by :class:`Ridge`."""

    weights = Param(Params._dummy(), "weights", "the weight of each feature")
    intercept = Param(
        Params._dummy(), "intercept", "the prediction where all features are zero"
    )

    @property
    def coefficients(self) -> DenseVector:
        """The model weights, named to match MLlib's linear models."""
        return DenseVector(self.extractParamMap().get(self.weights, []))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_col, weights, intercept = map(
            self.getOrDefault, ("vector", "weights", "intercept")
        )
        values = _values(dataset, features_col)
        terms = (weight * values[index] for index, weight in enumerate(weights))
        return dataset.withColumn("prediction", sum(terms, F.lit(intercept)))
