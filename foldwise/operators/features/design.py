"""Compact design matrix representation: double columns plus one index column per one-hot block."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.sql import array, chain, literals

WEIGHTS = "__weights"


@dataclass(frozen=True)
class DesignMatrix:
    """The columns that represent a design matrix without materializing its one-hot indicators.

    The numeric columns in ``numbers`` come first. Each column in ``slots`` represents a one-hot
    block, sized by ``sizes``, and holds the active index, or -1 if there is none. ``centers``
    holds a typical value per numeric column, used to center sums for numerical stability.
    """

    numbers: Sequence[str]
    centers: Sequence[float]
    slots: Sequence[str] = ()
    sizes: Sequence[int] = ()

    @property
    def width(self) -> int:
        """The number of columns in the matrix."""
        return len(self.numbers) + sum(self.sizes)

    @property
    def block_starts(self) -> list[int]:
        """The starting column index of each one-hot block."""
        return np.cumsum([len(self.numbers), *self.sizes])[:-1].tolist()

    def spelled_out(self) -> list[str]:
        """Return a SQL expression for each matrix column, expanding the one-hot blocks."""
        blocks = zip(self.slots, self.sizes)
        return [
            *self.numbers,
            *(f"double({c} = {i})" for c, size in blocks for i in range(size)),
        ]

    def with_weights(
        self, df: DataFrame, weights: np.ndarray, index_expr: str = "0"
    ) -> DataFrame:
        """Add the selected linear model's weights to each row, for use by :attr:`prediction`.

        Each row of ``weights`` holds one model's intercept followed by its coefficients, and the
        SQL expression ``index_expr`` selects the model. A zero is inserted before each one-hot
        block so that category index -1 contributes nothing.
        """
        padded = np.insert(
            weights, [1 + start for start in self.block_starts], 0.0, axis=1
        )
        weights_expr = array(
            f"array({literals(model_weights)})" for model_weights in padded
        )
        return df.selectExpr("*", f"{weights_expr}[{index_expr}] AS {WEIGHTS}")

    @property
    def prediction(self) -> str:
        """SQL for the linear prediction, using one lookup per one-hot block regardless of size."""
        terms = [f"{WEIGHTS}[0]"]
        terms += [
            f"{WEIGHTS}[{index}] * {name}" for index, name in enumerate(self.numbers, 1)
        ]
        for padding, (index_col, start) in enumerate(
            zip(self.slots, self.block_starts), 1
        ):
            terms.append(f"{WEIGHTS}[{1 + start + padding} + {index_col}]")
        return chain("+", terms)
