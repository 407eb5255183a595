"""Gram matrices (sums of column products), the sufficient statistics for a linear model.

A single pass computes the matrix for every fold. Combining folds is then a sum of small matrices,
so cross-validation, regularization searches and the final fit all share one table scan.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldwise.frames import aggregate, melt, with_columns
from foldwise.functions.sql import array, chain, literal, literal_at
from foldwise.operators.features.design import DesignMatrix
from foldwise.operators.stats.products import assemble_symmetric_matrices, sum_products

MAX_DENSE_WIDTH = 1024
MAX_SQL_COLUMNS = 8
MAX_SQL_COMBINATIONS = 2**16

# Centered sums of products below this fraction of the raw sums are treated as floating-point error.
_NOISE_TOLERANCE = 1e-12


def design_products(
    rows: DataFrame,
    design: DesignMatrix,
    label: str,
    group: str = "0",
    n_groups: int = 1,
) -> np.ndarray:
    """Compute the Gram matrix of ``[1, centered design, label]`` for each group.

    Narrow designs are aggregated in SQL and stay in the JVM. Wide designs have too many products
    for that and are multiplied in Arrow batches.
    """
    is_narrow = (
        max(len(design.numbers), len(design.slots)) <= MAX_SQL_COLUMNS
        and n_groups * math.prod(design.sizes) <= MAX_SQL_COMBINATIONS
    )
    method = _sum_products_in_sql if is_narrow else _sum_products_in_batches
    products = method(
        rows, design, f"coalesce({label}, {literal(math.nan)})", group, n_groups
    )
    if not np.isfinite(products[:, -1, -1]).all():
        raise ValueError("The label has missing or infinite values")
    if not np.isfinite(products).all():
        raise ValueError("A feature has missing or infinite values after encoding")
    return products


def _sum_products_in_batches(
    rows: DataFrame, design: DesignMatrix, label: str, group: str, n_groups: int
) -> np.ndarray:
    centers = list(design.centers)
    starts = design.block_starts
    width = design.width + 2

    def build_dense_matrix(columns: list[np.ndarray]) -> np.ndarray:
        matrix = np.zeros((width, len(columns[0])))
        matrix[0], matrix[-1] = 1.0, columns[-1]
        for index, center in enumerate(centers):
            matrix[1 + index] = columns[index] - center
        for start, slots in zip(starts, columns[len(centers) :]):
            valid_rows = np.flatnonzero(slots >= 0)
            matrix[1 + start + slots[valid_rows], valid_rows] = 1.0
        return matrix

    inputs = [*design.numbers, *design.slots, label]
    return sum_products(rows, inputs, build_dense_matrix, width, group, n_groups)


def _sum_products_in_sql(
    rows: DataFrame, design: DesignMatrix, label: str, group: str, n_groups: int
) -> np.ndarray:
    """Aggregate by category combination, then add each combination's sums to its matrix cells.

    Each row costs one hash lookup plus the products of its few numeric values, regardless of the
    number of one-hot columns.
    """
    centered = [
        f"{name} - {literal(c)}" for name, c in zip(design.numbers, design.centers)
    ]
    values = [
        f"{sql} AS v{index}" for index, sql in enumerate(["1D", *centered, label])
    ]
    pairs = list(itertools.combinations_with_replacement(range(len(values)), 2))
    # Pack the group and category indices into one mixed-radix integer, the fastest key to hash.
    bases = [size + 1 for size in design.sizes]
    strides = np.cumprod([n_groups, *bases]).tolist()
    key_terms = [
        group,
        *(f"({slot} + 1) * {stride}L" for slot, stride in zip(design.slots, strides)),
    ]
    combinations = aggregate(
        rows.selectExpr(f"{chain('+', key_terms)} AS code", *values),
        ["code"],
        f"{array(f'sum(v{a} * v{b})' for a, b in pairs)} AS sums",
    )

    width = design.width + 2
    dense_indices = [*range(len(values) - 1), width - 1]
    indicators = {
        f"one{index}": f"{start} + nullif(code DIV {stride} % {base}, 0)"
        for index, (start, stride, base) in enumerate(
            zip(design.block_starts, strides, bases)
        )
    }
    # Each entry is (matrix row, matrix column, index into the combination's sums).
    entries = [
        (dense_indices[a], dense_indices[b], sum_index)
        for sum_index, (a, b) in enumerate(pairs)
    ]
    for indicator in indicators:
        entries += [(index, indicator, index) for index in dense_indices[:-1]]
        entries.append((indicator, dense_indices[-1], len(dense_indices) - 1))
    entries += [
        (a, b, 0) for a, b in itertools.combinations_with_replacement(indicators, 2)
    ]
    cells = [f"{a} * {width} + {b}" for a, b, _ in entries]
    sum_index_expr = literal_at((sum_index for _, _, sum_index in entries), "place")
    contributions = melt(with_columns(combinations, indicators), cells, "code", "sums")
    partial_sums = contributions.filter("value IS NOT NULL").selectExpr(
        f"code % {n_groups} * {width**2} + value AS cell",
        f"sums[{sum_index_expr}] AS total",
    )
    return assemble_symmetric_matrices(partial_sums, (n_groups, width, width))


@dataclass(frozen=True)
class Moments:
    """Row count, column means and centered sums of products; the label is the last column."""

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def from_products(products: np.ndarray, design: DesignMatrix) -> "Moments":
        """Compute the moments from one Gram matrix returned by :func:`design_products`."""
        n_rows = int(products[0, 0])
        if not n_rows:
            raise ValueError("There are no rows to train on")
        sums = products[0, 1:]
        raw_products = products[1:, 1:]
        scatter = raw_products - np.outer(sums, sums) / n_rows
        norms = np.sqrt(np.diag(raw_products).clip(0))
        above_noise = np.abs(scatter) > _NOISE_TOLERANCE * np.outer(norms, norms)
        # The label is not centered, so a small variance may show only in its products with features.
        has_variance = np.append(np.diag(above_noise)[:-1], above_noise[-1].any())
        mean = sums / n_rows
        mean[: len(design.centers)] += design.centers
        return Moments(n_rows, mean, scatter * np.outer(has_variance, has_variance))

    def products_around(self, origin: np.ndarray) -> np.ndarray:
        """Return the Gram matrix of the columns after subtracting ``origin``."""
        return self.scatter + self.n_rows * np.outer(
            self.mean - origin, self.mean - origin
        )

    def mapped(self, matrix: np.ndarray, offset: np.ndarray) -> "Moments":
        """Return the moments of the transformed features ``matrix @ x + offset`` and the same label."""
        augmented = np.pad(matrix, [(0, 1), (0, 1)])
        augmented[-1, -1] = 1.0
        mean = augmented @ self.mean + np.append(offset, 0.0)
        return Moments(self.n_rows, mean, augmented @ self.scatter @ augmented.T)

    def squared_error(self, intercept: float, weights: np.ndarray) -> float:
        """Return a linear model's sum of squared errors over the summarized rows."""
        residual = np.append(np.negative(weights), 1.0)
        bias = residual @ self.mean - intercept
        return float(
            max(residual @ self.scatter @ residual, 0.0) + self.n_rows * bias**2
        )
