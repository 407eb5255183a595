"""Ordinary least squares, ridge and lasso regression."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from foldwise.frames import union, with_columns
from foldwise.functions.sql import chain
from foldwise.operators.features.design import WEIGHTS
from foldwise.operators.features.fitted import FittedFeatures
from foldwise.operators.features.vocabulary import Vocabulary
from foldwise.operators.models.category_sums import CategorySums
from foldwise.operators.models.moments import MAX_DENSE_WIDTH, Moments, design_products
from foldwise.operators.models.normal_equations import solve_lasso, solve_ridge
from foldwise.operators.models.training_set import LABEL, VECTOR, TrainingSet
from foldwise.runtime import run_in_parallel, local_table
from foldwise.sources.storage import ArtifactFolder

log = logging.getLogger(__name__)

ITERATIVE_NOTE = (
    "Solved by L-BFGS; of several optimal coefficient vectors, any may be returned"
)
UNCONVERGED_NOTE = "The solver did not converge within max_iter"


@dataclass(frozen=True)
class LinearPredictor:
    """A fitted linear model: an intercept and one weight per design matrix column.

    Weights for table-backed vocabularies are stored in ``effects``, which maps each column name
    to a DataFrame of ``value`` and ``weight``. ``notes`` holds caveats about inexact fits.
    """

    kind: ClassVar[str] = "linear"
    n_trees: ClassVar[int] = 0

    intercept: float
    weights: np.ndarray
    effects: Mapping[str, DataFrame] = field(default_factory=dict)
    notes: Sequence[str] = ()

    @property
    def row(self) -> np.ndarray:
        """The intercept followed by the weights."""
        return np.append(self.intercept, self.weights)

    def predict(
        self, encoded: DataFrame, features: FittedFeatures, output: str
    ) -> DataFrame:
        """Add a prediction column to the encoded rows. Unseen categories contribute zero."""
        effect_cols = [f"__effect{index}" for index in range(len(features.tabled))]
        for name, vocab in zip(effect_cols, features.tabled):
            encoded = vocab.attach(encoded, self.effects[vocab.column], "weight", name)
        terms = [
            features.design.prediction,
            *(f"coalesce({name}, 0)" for name in effect_cols),
        ]
        weighted = features.design.with_weights(encoded, self.row[None])
        return with_columns(weighted, {output: chain("+", terms)}).drop(
            WEIGHTS, *effect_cols
        )

    def coefficients(self, spark: SparkSession, features: FittedFeatures) -> DataFrame:
        """Return one row per feature, with columns ``feature_index`` and ``coefficient``."""
        indices = list(range(len(features.design.numbers)))
        tables = []
        for vocab, start in zip(features.categorical, features.block_starts):
            if vocab.is_listed:
                indices += range(start, start + vocab.size)
            else:
                weighted = vocab.table.join(self.effects[vocab.column], "value", "left")
                index_expr = f"int({start} + slot) AS feature_index"
                tables.append(
                    weighted.selectExpr(
                        index_expr, "coalesce(weight, 0) AS coefficient"
                    )
                )
        schema = "feature_index int, coefficient double"
        return union([local_table(spark, zip(indices, self.weights), schema), *tables])

    def importance(self, spark: SparkSession, features: FittedFeatures) -> DataFrame:
        """Return the absolute coefficient for each ``feature_index``."""
        coefficients = self.coefficients(spark, features)
        return coefficients.selectExpr(
            "feature_index", "abs(coefficient) AS importance"
        )

    def to_document(self, folder: ArtifactFolder) -> dict:
        """Serialize to a JSON-compatible dict, writing the ``effects`` tables to ``folder``."""
        effects = {
            name: folder.put_table("effects", rows)
            for name, rows in self.effects.items()
        }
        return {
            "intercept": self.intercept,
            "weights": self.weights.tolist(),
            "effects": effects,
        }

    @staticmethod
    def from_document(document: dict, folder: ArtifactFolder) -> "LinearPredictor":
        """Deserialize a predictor from the output of :meth:`to_document`."""
        effects = {
            name: folder.get_table(entry) for name, entry in document["effects"].items()
        }
        return LinearPredictor(
            document["intercept"], np.array(document["weights"]), effects
        )


@dataclass(frozen=True)
class LinearLearner:
    """Minimizes ``SSE + alpha |w|^2``, or ``SSE / (2n) + alpha |w|_1`` if ``sparse``.

    The intercept is never penalized. Without regularization, the minimum-norm solution is
    returned. ``max_iter`` and ``tol`` are the stopping criteria for the iterative solvers.
    """

    alpha: float = 0.0
    sparse: bool = False
    fit_intercept: bool = True
    max_iter: int = 10_000
    tol: float = 1e-11

    def __post_init__(self) -> None:
        if not self.alpha >= 0:
            raise ValueError(f"alpha must be zero or more, not {self.alpha!r}")

    def notes(self) -> list[str]:
        """Return metadata notes on how these settings are applied."""
        return []

    def solve(
        self, moments: Moments, eliminated: tuple[str, CategorySums] | None = None
    ) -> LinearPredictor:
        """Compute the exact solution from the sufficient statistics in ``moments``.

        ``eliminated`` holds the name and per-category sums of one additional categorical column,
        which may have any cardinality.
        """
        origin = moments.mean * self.fit_intercept
        products = moments.products_around(origin)
        n_rows = moments.n_rows
        gram = products[:-1, :-1]
        target = products[:-1, -1]
        is_lasso = self.sparse and self.alpha > 0
        stop_criteria = (self.max_iter, self.tol)
        offset, effects, converged = 0.0, {}, True
        if eliminated:
            column = eliminated[0]
            sums = eliminated[1].around(origin, self.fit_intercept)
            products = np.pad(products, (1, 0))
            products[0, 0] = n_rows * self.fit_intercept
            if math.isinf(self.alpha):
                solution = np.zeros(len(products) - 1)
                table = sums.table.selectExpr("value", "0D AS weight")
            elif is_lasso:
                penalty = float(n_rows * self.alpha)
                solution, table, converged = sums.solve_lasso(
                    products, penalty, *stop_criteria
                )
            else:
                solution, table = sums.solve_ridge(products, self.alpha)
            offset = solution[0]
            weights = solution[1:]
            effects = {column: table}
        elif is_lasso:
            weights, converged = solve_lasso(
                gram / n_rows, target / n_rows, self.alpha, *stop_criteria
            )
        else:
            weights = solve_ridge(gram, target, self.alpha)
        intercept = float(offset + origin[-1] - origin[:-1] @ weights)
        return LinearPredictor(
            intercept, weights, effects, _convergence_notes(converged)
        )

    def fit(self, data: TrainingSet, held_out: int | None = None) -> LinearPredictor:
        """Fit exactly, or with L-BFGS if the design is too wide even without its largest vocabulary."""
        features = data.features
        if not features.tabled and features.width <= MAX_DENSE_WIDTH:
            return self.solve(data.moments(held_out))
        largest_vocab = max(
            features.categorical, key=lambda vocab: vocab.size, default=None
        )
        if largest_vocab and features.width - largest_vocab.size <= MAX_DENSE_WIDTH:
            return self._fit_by_elimination(data, held_out, largest_vocab)
        return self._fit_iteratively(data, held_out)

    def _fit_by_elimination(
        self, data: TrainingSet, held_out: int | None, largest_vocab: Vocabulary
    ) -> LinearPredictor:
        other_vocabs = [
            vocab for vocab in data.features.categorical if vocab is not largest_vocab
        ]
        rows, slots = data.training_rows(held_out), [
            f"__rest{i}" for i in range(len(other_vocabs))
        ]
        for vocab, slot in zip(other_vocabs, slots):
            rows = with_columns(
                vocab.with_slot(rows, slot), {slot: f"int(coalesce({slot}, -1))"}
            )
        design = replace(
            data.features.design,
            slots=slots,
            sizes=[vocab.size for vocab in other_vocabs],
        )
        (products,), sums = run_in_parallel(
            data.spark,
            [
                lambda: design_products(rows, design, LABEL),
                lambda: CategorySums.from_rows(
                    rows, largest_vocab.filled, design, LABEL
                ),
            ],
        )
        fitted = self.solve(
            Moments.from_products(products, design), (largest_vocab.column, sums)
        )
        numeric_weights, *blocks = np.split(fitted.weights, design.block_starts)
        blocks = {vocab.column: block for vocab, block in zip(other_vocabs, blocks)}
        if largest_vocab.is_listed:
            effects = fitted.effects[largest_vocab.column].selectExpr(
                "string(value)", "weight"
            )
            weight_map = dict(effects.collect())
            fitted = replace(fitted, effects={})
            blocks[largest_vocab.column] = np.array(
                [weight_map.get(v, 0.0) for v in largest_vocab.values]
            )
        return _with_categorical_weights(
            replace(fitted, weights=numeric_weights), blocks, data
        )

    def _fit_iteratively(
        self, data: TrainingSet, held_out: int | None
    ) -> LinearPredictor:
        """Fit with MLlib's L-BFGS solver on sparse vectors, as the fallback for wide matrices."""
        label_stats = data.labels(held_out)
        # MLlib averages the loss and scales the label, which changes the meaning of an L2 penalty.
        label_std = label_stats.deviation(sample=True) or 0.0
        penalty = (
            self.alpha if self.sparse else self.alpha * label_std / label_stats.n_values
        )
        fitted = LinearRegression(
            featuresCol=VECTOR,
            labelCol=LABEL,
            solver="l-bfgs",
            standardization=False,
            regParam=penalty,
            elasticNetParam=float(self.sparse),
            fitIntercept=self.fit_intercept,
            maxIter=self.max_iter,
            # MLlib applies tol to the objective, which is quadratic in the coefficient error.
            tol=self.tol**2,
        ).fit(data.vectors(held_out))

        features = data.features
        coefficients = fitted.coefficients.toArray()
        intercept, blocks = fitted.intercept, {}
        numeric_weights, *categorical_weights = np.split(
            coefficients, features.block_starts
        )
        for vocab, block in zip(features.categorical, categorical_weights):
            if self.fit_intercept and not (self.sparse and self.alpha) and block.any():
                # A one-hot block sums to 1 in every row, so moving its mean weight into the
                # intercept reduces the coefficient norm without changing the fit.
                block_mean = block[block != 0].mean()
                intercept = intercept + block_mean
                block = block - block_mean * (block != 0)
            blocks[vocab.column] = block
        notes = _convergence_notes(fitted.summary.totalIterations < self.max_iter)
        predictor = LinearPredictor(
            float(intercept), numeric_weights, notes=(ITERATIVE_NOTE, *notes)
        )
        return _with_categorical_weights(predictor, blocks, data)


def _with_categorical_weights(
    predictor: LinearPredictor, blocks: Mapping[str, np.ndarray], data: TrainingSet
) -> LinearPredictor:
    """Add categorical weights: arrays for in-memory vocabularies, DataFrames for table-backed ones."""
    in_memory_blocks = [blocks[vocab.column] for vocab in data.features.listed]
    effects = dict(predictor.effects)
    for vocab in data.features.tabled:
        if vocab.column in blocks:
            weights = enumerate(blocks[vocab.column])
            weights_df = local_table(data.spark, weights, "slot bigint, weight double")
            effects[vocab.column] = vocab.table.join(weights_df, "slot").drop("slot")
    return replace(
        predictor,
        weights=np.concatenate([predictor.weights, *in_memory_blocks]),
        effects=effects,
    )


def _convergence_notes(converged: bool) -> tuple[str, ...]:
    if converged:
        return ()
    log.warning(UNCONVERGED_NOTE)
    return (UNCONVERGED_NOTE,)
