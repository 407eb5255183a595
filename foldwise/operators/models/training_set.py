"""Encoded training data with labels, fold assignments and cached results shared across fits."""

import copy
import math
from collections.abc import Callable, Hashable, Sequence
from dataclasses import replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from foldwise.errors import EmptyFoldError
from foldwise.frames import require_columns, with_columns
from foldwise.functions.sql import number, quote
from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.features.target_encoding import (
    DEFAULT_SMOOTHING,
    TargetStatistics,
)
from foldwise.operators.models.moments import Moments, design_products
from foldwise.operators.splitting import NO_FOLDS, Folds
from foldwise.operators.stats.summaries import Summary, summarize
from foldwise.runtime import checkpoint, materialize, run_once

LABEL = "__label"
FOLD = "__fold"
VECTOR = "__vector"

# Iterative learners run hundreds of short stages, so avoid very small or very large partitions.
MIN_ROWS_PER_TASK = 8_000
MAX_ROWS_PER_TASK = 1_000_000


def require_non_empty_folds(sizes: Sequence[int]) -> None:
    """Raise ``EmptyFoldError`` if any fold has no rows."""
    empty = [fold for fold, size in enumerate(sizes, 1) if not size]
    if empty:
        raise EmptyFoldError(
            f"{len(empty)} of {len(sizes)} folds are empty, first fold {empty[0]}"
        )


class TrainingSet:
    """A dataset prepared for model fitting.

    ``rows`` contains the raw columns plus the encoded features, label and fold. Each column in
    ``target_encoded`` adds one feature. Training rows are encoded out of fold to prevent target
    leakage, while ``features`` uses statistics from all training rows to encode new data.

    Methods that accept ``held_out`` exclude that fold, or use all rows if it is ``None``.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: FittedFeatures,
        label: str,
        folds: Folds = NO_FOLDS,
        target_encoded: Sequence[str] = (),
        target_smoothing: float = DEFAULT_SMOOTHING,
    ):
        require_columns(rows, [label], "target")
        if target_encoded and folds.count < 2:
            raise ValueError(
                "Target encoding of training rows needs at least two folds"
            )
        encoded_df = features.encode(rows)
        for column in target_encoded:
            statistics = TargetStatistics(rows, column, label, folds, target_smoothing)
            features = replace(
                features,
                target_encodings=(*features.target_encodings, statistics.encoding()),
                input_types={**features.input_types, column: dict(rows.dtypes)[column]},
            )
            encoded_df = statistics.encode_out_of_fold(
                encoded_df, features.design.numbers[-1]
            )
        if not features.width:
            raise ValueError("There are no features to train on")

        self.spark = rows.sparkSession
        self.features = features
        self._source = rows, label, tuple(target_encoded), target_smoothing
        self._start(with_columns(encoded_df, {LABEL: number(label)}), folds)

    def _start(self, encoded_df: DataFrame, folds: Folds) -> None:
        self.folds = folds
        self.rows = folds.assign(encoded_df, FOLD)
        self._fold_sizes: list[int] | None = None
        self._labelled = self.rows
        self._products = run_once(self._sum_products)
        self._labels = run_once(self._summarize_labels)
        self._stored = run_once(self._store)
        self._snapshot = run_once(self._take_snapshot)
        self._shared: dict[Hashable, Callable[[], Any]] = {}

    def shared(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the result of ``compute``, memoized by ``key`` for reuse across fits."""
        return self._shared.setdefault(key, run_once(compute))()

    def with_features(self, features: FittedFeatures) -> "TrainingSet":
        """Return a training set with the same raw rows and folds, encoded with ``features``."""
        raw_df, label, *target_encoding_args = self._source
        base_features = replace(features, target_encodings=())
        return TrainingSet(
            raw_df, base_features, label, self.folds, *target_encoding_args
        )

    def subset(self, condition: str, folds: Folds) -> "TrainingSet":
        """Filter the encoded rows and reassign folds.

        Both ``condition`` and the new fold expression may reference the existing fold column.
        """
        filtered_set = copy.copy(self)
        filtered_set._start(self.rows.filter(condition), folds)
        return filtered_set

    def materialized(self) -> "TrainingSet":
        """Return a copy backed by the :meth:`stored` rows to avoid re-encoding on every pass.

        Its ``rows`` omit the raw columns, so it is intended for fitting and evaluating models.
        """
        materialized_set = copy.copy(self)
        materialized_set.rows = self.stored()
        materialized_set._products = run_once(materialized_set._sum_products)
        return materialized_set

    def _sum_products(self) -> np.ndarray:
        design = self.features.design
        products = design_products(
            self.rows, design, LABEL, f"{FOLD} - 1", self.folds.count
        )
        self._fold_sizes = [int(count) for count in products[:, 0, 0]]
        return products

    def _summarize_labels(self) -> list[Summary]:
        stats_by_fold = summarize(self._labelled, [LABEL], FOLD)
        summaries = [
            stats_by_fold.get(fold, [Summary()])[0] for fold in self.folds.numbers
        ]
        if any(summary.n_missing for summary in summaries):
            raise ValueError("The label has missing values")
        self._fold_sizes = [summary.n_values for summary in summaries]
        return summaries

    def _inputs(self) -> list[str]:
        design = self.features.design
        lookup_cols = [vocabulary.column for vocabulary in self.features.tabled]
        return list(
            map(quote, [*design.numbers, *design.slots, *lookup_cols, FOLD, LABEL])
        )

    def _store(self) -> DataFrame:
        self._labelled = materialize(self.rows.selectExpr(*self._inputs()), "encoded")
        return self._labelled

    def _take_snapshot(self) -> DataFrame:
        n_rows = self.labels().n_values
        n_tasks = math.ceil(
            max(math.sqrt(n_rows / MIN_ROWS_PER_TASK), n_rows / MAX_ROWS_PER_TASK)
        )
        raw_df, label, *_ = self._source
        atomic_cols = [
            col.name for col in raw_df.schema if isinstance(col.dataType, AtomicType)
        ]
        # Learners sample by row position, so partition and sort by a content hash to keep that
        # position independent of file layout, cluster configuration and held-out labels.
        hash_expr = f"xxhash64({', '.join(quote(col) for col in atomic_cols if col != label)}) AS __order"
        hashed_df = self.rows.selectExpr(*self._inputs(), hash_expr).repartition(
            n_tasks, "__order"
        )
        return checkpoint(
            hashed_df.sortWithinPartitions("__order", LABEL).drop("__order")
        )

    def products_by_fold(self) -> np.ndarray:
        """Return per-fold cross-product sums of the design matrix and label, using one pass."""
        return self._products()

    def products(self, held_out: int | None = None) -> np.ndarray:
        """Return the cross-product sums of the design matrix and label."""
        fold_products = self.products_by_fold()
        return fold_products[[fold != held_out for fold in self.folds.numbers]].sum(
            axis=0
        )

    def moments(self, held_out: int | None = None) -> Moments:
        """Return the moments of the design matrix and label."""
        return Moments.from_products(self.products(held_out), self.features.design)

    def labels(self, held_out: int | None = None) -> Summary:
        """Return label summary statistics, using the :meth:`stored` rows if already written."""
        fold_summaries = enumerate(self._labels(), 1)
        summary = Summary.merge(
            stats for fold, stats in fold_summaries if fold != held_out
        )
        if not summary.n_values:
            raise ValueError("There are no rows to train on")
        return summary

    def fold_sizes(self) -> list[int]:
        """Return the row count per fold, reusing counts from an earlier pass if available."""
        return self._fold_sizes or [summary.n_values for summary in self._labels()]

    def n_rows(self, held_out: int | None = None) -> int:
        """Return the number of training rows."""
        return sum(
            size for fold, size in enumerate(self.fold_sizes(), 1) if fold != held_out
        )

    def training_rows(self, held_out: int | None = None) -> DataFrame:
        """Return the encoded training rows."""
        return _exclude_fold(self.rows, held_out)

    def stored(self, held_out: int | None = None) -> DataFrame:
        """Return only the encoded features, label and fold, unordered and materialized once."""
        return _exclude_fold(self._stored(), held_out)

    def rereadable(self, held_out: int | None = None) -> DataFrame:
        """Return unordered encoded rows suitable for a small number of passes.

        The :meth:`stored` copy is used only with multiple folds, where it is worth the write to
        avoid repeating fold assignment and target encoding joins (which require folds).
        """
        return (
            self.stored(held_out)
            if self.folds.count > 1
            else self.training_rows(held_out)
        )

    def snapshot(self, held_out: int | None = None) -> DataFrame:
        """Return only the features, label and fold, evenly partitioned and checkpointed once.

        Iterative learners use this checkpoint, so recovering from executor loss only rereads it.
        """
        return _exclude_fold(self._snapshot(), held_out)

    def vectors(self, held_out: int | None = None) -> DataFrame:
        """Return the features as an MLlib vector column, along with the label."""
        return self.features.with_vector(self.snapshot(held_out), VECTOR).select(
            VECTOR, LABEL
        )

    def arrays(self, held_out: int | None = None, with_fold: bool = False) -> DataFrame:
        """Return unordered rows of feature arrays and labels. Raise if any label is missing."""
        self.labels(held_out)
        columns = [VECTOR, LABEL, FOLD] if with_fold else [VECTOR, LABEL]
        return self.features.with_array(self.stored(held_out), VECTOR).select(columns)


def _exclude_fold(rows: DataFrame, held_out: int | None) -> DataFrame:
    return rows if held_out is None else rows.filter(f"{FOLD} <> {held_out}")
