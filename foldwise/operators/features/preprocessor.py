"""Feature preprocessing configuration and fitting."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from foldwise.errors import NotFittedError, NoTrainingValueError
from foldwise.frames import require_columns, with_columns
from foldwise.operators.features.fitted import FittedFeatures, NumericalFeature
from foldwise.operators.features.statistics import (
    NumericStatistics,
    TableStatistics,
    gather_statistics,
)
from foldwise.operators.splitting import NO_FOLDS, Folds
from foldwise.operators.validation import CATEGORICAL, NUMERICAL, infer_feature_kind

IMPUTE_STRATEGIES = ("mean", "median", "most_frequent", "constant")
CONSTANT_FILL = 0.0


@dataclass(frozen=True)
class Preprocessor:
    """Configuration for transforming raw columns into features.

    Numerical columns are imputed using ``impute_strategy``, then standardized if
    ``scale_numerical`` is set. Categorical columns are imputed with the mode and one-hot encoded.
    If neither column list is given, feature kinds are inferred from the schema.

    ``derived_features`` maps new column names to SQL expressions over the raw columns; they are
    then treated like any other column. ``interactions`` adds the squares and pairwise products of
    the numerical features. ``median_rank_error`` is the relative rank error allowed for medians.
    """

    numerical_features: Sequence[str] = ()
    categorical_features: Sequence[str] = ()
    scale_numerical: bool = True
    impute_strategy: str = "median"
    median_rank_error: float = 0.0
    derived_features: Mapping[str, str] = field(default_factory=dict)
    interactions: bool = False

    def __post_init__(self) -> None:
        if self.impute_strategy not in IMPUTE_STRATEGIES:
            raise ValueError(
                f"Unknown impute strategy {self.impute_strategy!r};"
                f" the known ones are {list(IMPUTE_STRATEGIES)}"
            )
        if not 0 <= self.median_rank_error < 1:
            raise ValueError(
                f"median_rank_error must be in [0, 1), not {self.median_rank_error!r}"
            )

    def fit(
        self, rows: DataFrame, candidate_cols: Sequence[str] | None = None
    ) -> FittedFeatures:
        """Learn fill values, scaling parameters and vocabularies from ``rows``.

        ``candidate_cols`` limits feature kind inference to those columns; the default is all.
        """
        return fit_preprocessors(rows, [self], candidate_cols)[0]

    def fit_without_each_fold(
        self, rows: DataFrame, folds: Folds, candidate_cols: Sequence[str] | None = None
    ) -> list[FittedFeatures]:
        """Fit features with each fold held out in turn, sharing scans across all folds."""
        return _fit(rows, [self], candidate_cols, folds, folds.numbers)

    def with_kinds_detected(
        self, rows: DataFrame, candidate_cols: Sequence[str] | None = None
    ) -> "Preprocessor":
        """Return a copy with both column lists resolved and validated against ``rows``."""
        conflicts = [name for name in self.derived_features if name in rows.columns]
        if conflicts:
            raise ValueError(
                f"Derived features {conflicts} need names that the table does not use"
            )
        rows = with_columns(rows, self.derived_features)
        fields = {column.name: column for column in rows.schema}
        numerical = self.numerical_features
        categorical = self.categorical_features
        if not numerical and not categorical:
            names = [
                *(rows.columns if candidate_cols is None else candidate_cols),
                *self.derived_features,
            ]
            require_columns(rows, names, "feature")
            numerical = [
                name for name in names if infer_feature_kind(fields[name]) == NUMERICAL
            ]
            categorical = [
                name
                for name in names
                if infer_feature_kind(fields[name]) == CATEGORICAL
            ]
        names = [*numerical, *categorical]
        require_columns(rows, names, "feature")
        nested_cols = [
            name for name in names if not isinstance(fields[name].dataType, AtomicType)
        ]
        if nested_cols:
            raise ValueError(
                f"Columns {nested_cols} do not hold single values and cannot be features"
            )
        return replace(
            self,
            numerical_features=tuple(dict.fromkeys(numerical)),
            categorical_features=tuple(dict.fromkeys(categorical)),
        )

    def input_types(self, column_types: Mapping[str, str]) -> dict[str, str]:
        """Return the required raw columns and their types, with numerical features as doubles."""
        feature_cols = {*self.numerical_features, *self.categorical_features}
        derived_sql = " ".join(self.derived_features.values())
        return {
            name: "double" if name in self.numerical_features else data_type
            for name, data_type in column_types.items()
            if name in feature_cols or _references_column(derived_sql, name)
        }

    def from_statistics(
        self, statistics: TableStatistics, column_types: Mapping[str, str]
    ) -> FittedFeatures:
        """Build fitted features from precomputed statistics and raw column types."""
        resolved = replace(
            self,
            numerical_features=tuple(statistics.numerical),
            categorical_features=tuple(statistics.categorical),
        )
        return FittedFeatures(
            numerical=tuple(
                self._numerical(*entry) for entry in statistics.numerical.items()
            ),
            categorical=tuple(statistics.categorical.values()),
            input_types=resolved.input_types(column_types),
            derived=dict(self.derived_features),
            interactions=self.interactions,
        )

    def _numerical(
        self, column: str, statistics: NumericStatistics
    ) -> NumericalFeature:
        fill_value = {
            "mean": statistics.summary.mean,
            "median": statistics.median,
            "most_frequent": statistics.mode,
            "constant": CONSTANT_FILL,
        }[self.impute_strategy]
        imputed = (
            None if fill_value is None else statistics.summary.filled_with(fill_value)
        )
        if imputed is None or not imputed.n_values:
            raise NoTrainingValueError(column)
        return NumericalFeature(
            column, fill_value, imputed.mean, imputed.deviation(), self.scale_numerical
        )

    def _refuse(self, *_args, **_kwargs) -> NoReturn:
        """Raise :class:`NotFittedError`; call this method on the result of :meth:`fit` instead."""
        raise NotFittedError("The preprocessor is not fitted; use the result of fit()")

    transform = save = feature_names = _refuse


def _references_column(sql: str, column: str) -> bool:
    """Return whether ``column`` appears as a whole word, not a string literal or function name."""
    return bool(
        re.search(rf"(?<![\w']){re.escape(column)}(?![\w'(])", sql, re.IGNORECASE)
    )


def fit_preprocessors(
    rows: DataFrame,
    variants: Sequence[Preprocessor],
    candidate_cols: Sequence[str] | None = None,
) -> list[FittedFeatures]:
    """Fit preprocessors that differ in imputation, scaling or interactions, using shared scans."""
    return _fit(rows, variants, candidate_cols, NO_FOLDS, [None])


def _fit(
    rows: DataFrame,
    variants: Sequence[Preprocessor],
    candidate_cols: Sequence[str] | None,
    folds: Folds,
    held_out: Sequence[int | None],
) -> list[FittedFeatures]:
    resolved = variants[0].with_kinds_detected(rows, candidate_cols)
    subset_stats = gather_statistics(
        with_columns(rows, resolved.derived_features),
        resolved.numerical_features,
        resolved.categorical_features,
        strategies={variant.impute_strategy for variant in variants},
        median_rank_error=min(variant.median_rank_error for variant in variants),
        folds=folds,
        held_out=held_out,
    )
    dtypes = dict(rows.dtypes)
    return [
        variant.from_statistics(stats, dtypes)
        for variant in variants
        for stats in subset_stats
    ]
