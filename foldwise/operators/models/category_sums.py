"""Exact linear model fitting with one categorical feature of unbounded cardinality.

One-hot indicators are mutually exclusive, so given the other weights, each category's weight
depends only on its own sums. The one-hot block can therefore be eliminated, leaving a small dense
problem. All data that scales with the vocabulary size stays on the executors.

In this module, dense vectors and matrices are ordered as intercept, other features, then label,
and ``r`` is a category's residual sum under the dense weights.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from foldwise.frames import aggregate
from foldwise.functions.sql import array, literal, literal_at
from foldwise.operators.features.design import DesignMatrix
from foldwise.operators.models.normal_equations import (
    solve_lasso,
    solve_reduced,
    solve_min_norm,
)
from foldwise.operators.stats.products import sum_products
from foldwise.runtime import materialize

_FIRST_DAMPING, _LEAST_DAMPING = 1e-2, 1e-6
# Relative steps and objective changes below these thresholds are lost in floating-point error.
_STEP_NOISE, _OBJECTIVE_NOISE = 1e-9, 1e-12


@dataclass(frozen=True)
class CategorySums:
    """Per-category aggregates: ``table`` has ``value``, row count ``n`` and a sparse sum vector.

    The vector is stored as ``places`` (indices) and ``totals``; ``basis`` maps it to a dense one.
    """

    table: DataFrame
    basis: np.ndarray

    @staticmethod
    def from_rows(
        df: DataFrame, category_expr: str, design: DesignMatrix, label: str
    ) -> "CategorySums":
        """Sum the design matrix and label, grouped by the SQL expression ``category_expr``."""
        centered_exprs = [
            f"{name} - {literal(c)}" for name, c in zip(design.numbers, design.centers)
        ]
        entries = [*enumerate(["1D", *centered_exprs]), (design.width + 1, label)]
        blocks = zip(design.slots, design.block_starts)
        entries += [
            (f"{1 + start} + nullif({slot}, -1)", "1D") for slot, start in blocks
        ]
        structs = array(
            f"struct(int({index}) AS place, {sql} AS total)" for index, sql in entries
        )
        exploded_df = df.selectExpr(f"{category_expr} AS value", f"inline({structs})")
        totals_df = aggregate(
            exploded_df.filter("place >= 0"), ["value", "place"], "sum(total) AS total"
        )
        return CategorySums.from_totals(totals_df, design)

    @staticmethod
    def from_totals(totals_df: DataFrame, design: DesignMatrix) -> "CategorySums":
        """Build from ``value``, ``place`` and ``total`` rows, centered on ``design.centers``."""
        sums_df = aggregate(
            totals_df,
            ["value"],
            "max(IF(place = 0, total, NULL)) AS n",
            "sort_array(collect_list(struct(place, total))) AS entries",
        ).selectExpr("value", "n", "entries.place AS places", "entries.total AS totals")
        basis = np.eye(design.width + 2)
        basis[1 : 1 + len(design.centers), 0] = design.centers
        return CategorySums(materialize(sums_df, "category-sums"), basis)

    def mapped(self, matrix: np.ndarray, offset: np.ndarray) -> "CategorySums":
        """Return the sums after the affine feature transform ``matrix @ x + offset``."""
        feature_basis = matrix @ self.basis[1:-1] + np.outer(offset, self.basis[0])
        return replace(
            self, basis=np.vstack([self.basis[0], feature_basis, self.basis[-1]])
        )

    def around(self, origin: np.ndarray, constant: float) -> "CategorySums":
        """Center features and label on ``origin``, and set the intercept column to ``constant``."""
        shift = np.append(1 - constant, origin)
        return replace(self, basis=self.basis - np.outer(shift, self.basis[0]))

    def solve_ridge(
        self, gram: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, DataFrame]:
        """Return dense weights and category weights ``r / (n + alpha)``; min-norm if not unique."""
        correction = self._products(lambda sums, n: sums / np.sqrt(n + alpha))
        if alpha:
            solution = solve_reduced(gram - correction, alpha)
        else:
            solution = solve_min_norm(
                gram, correction, self._products(lambda sums, n: sums / n)
            )
        return solution, self._effects(solution, f"r / (n + {literal(float(alpha))})")

    def solve_lasso(
        self, gram: np.ndarray, penalty: float, max_iter: int, tol: float
    ) -> tuple[np.ndarray, DataFrame, bool]:
        """Minimize ``SSE / 2 + penalty |w|_1``.

        A category's weight is its ``r``, soft-thresholded by the penalty, divided by ``n``. The
        reduced problem is convex and piecewise quadratic, and is solved in a few proximal Newton
        steps (Lee, Sun and Saunders 2014), each taking one pass over the sums. A step that
        increases the objective is retried with more damping.

        Returns the dense weights, the category weights and whether the solver converged.
        """

        def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            residual_coefs = np.append(-weights, 1.0)

            def scale_active_sums(sums: np.ndarray, n: np.ndarray) -> np.ndarray:
                r = residual_coefs @ sums
                thresholded = r - r.clip(-penalty, penalty)
                return np.vstack(
                    [sums[:-1] * (thresholded != 0), thresholded]
                ) / np.sqrt(n)

            correction = self._products(scale_active_sums)
            loss = (residual_coefs @ gram @ residual_coefs - correction[-1, -1]) / 2
            return loss + penalty * np.abs(weights[1:]).sum(), correction

        scale = np.sqrt(np.diag(gram))
        solution = np.zeros(len(gram) - 1)
        damping = _FIRST_DAMPING
        converged = False
        objective, correction = evaluate_objective(solution)
        for _ in range(max_iter):
            hessian = (gram - (1 - damping) * correction)[:-1, :-1]
            gradient = gram[:-1] @ np.append(solution, -1.0) + correction[:-1, -1]
            candidate, inner_converged = _solve_lasso_with_intercept(
                hessian, hessian @ solution - gradient, penalty, max_iter, tol, solution
            )
            step_norm = np.linalg.norm((candidate - solution) * scale[:-1])
            if step_norm <= max(tol, _STEP_NOISE) * scale[-1]:
                solution, converged = candidate, inner_converged
                break
            new_objective, new_correction = evaluate_objective(candidate)
            if (
                new_objective <= objective + _OBJECTIVE_NOISE * gram[-1, -1]
                or damping == 1
            ):
                solution, objective, correction = (
                    candidate,
                    new_objective,
                    new_correction,
                )
                damping = max(damping / 10, _LEAST_DAMPING)
            else:
                damping = min(damping * 10, 1)
        weight_sql = f"IF(abs(r) > {literal(penalty)}, (r - signum(r) * {literal(penalty)}) / n, 0)"
        return solution, self._effects(solution, weight_sql), converged

    def _products(
        self, weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the Gram matrix of ``weight_fn(sums, n)``; ``sums`` has a column per category."""
        basis = self.basis

        def densify_batch(columns: list[np.ndarray]) -> np.ndarray:
            n, indices, totals = columns
            dense_sums = np.zeros((basis.shape[1], len(n)))
            category_indices = np.repeat(np.arange(len(n)), list(map(len, indices)))
            dense_sums[np.concatenate(indices), category_indices] = np.concatenate(
                totals
            )
            return weight_fn(basis @ dense_sums, n)

        return sum_products(
            self.table, ["n", "places", "totals"], densify_batch, len(basis)
        )[0]

    def _effects(self, solution: np.ndarray, weight_sql: str) -> DataFrame:
        coef_sql = literal_at(np.append(-solution, 1.0) @ self.basis, "place")
        terms_sql = f"zip_with(places, totals, (place, total) -> total * {coef_sql})"
        residuals_df = self.table.selectExpr(
            "*", f"aggregate({terms_sql}, 0D, (a, b) -> a + b) AS r"
        )
        return residuals_df.selectExpr("value", f"{weight_sql} AS weight")


def _solve_lasso_with_intercept(
    gram: np.ndarray,
    rhs: np.ndarray,
    alpha: float,
    max_iter: int,
    tol: float,
    initial_weights: np.ndarray,
) -> tuple[np.ndarray, bool]:
    """Run :func:`solve_lasso` with an unpenalized first weight (0 if its column is all zeros)."""
    pivot = gram[0, 0] or 1.0
    projection = gram[0, 1:] / pivot
    centered_system = (
        gram[1:, 1:] - np.outer(projection, gram[0, 1:]),
        rhs[1:] - projection * rhs[0],
    )
    weights, converged = solve_lasso(
        *centered_system, alpha, max_iter, tol, initial_weights[1:]
    )
    return np.append(rhs[0] / pivot - projection @ weights, weights), converged
