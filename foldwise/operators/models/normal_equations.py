"""Regularized least squares solvers on Gram matrices; cost depends only on the feature count."""

import math

import numpy as np

# Thresholds, on the correlation scale, under which an eigenvalue or a loading counts as zero.
_ZERO_EIGENVALUE = 1e-11
_ZERO_LOADING = 1e-9
# A gradient this close to the penalty is a tie, e.g. between a binary feature's two one-hot columns.
_TIE_TOLERANCE = 1e-9


def solve_ridge(gram: np.ndarray, target: np.ndarray, alpha: float) -> np.ndarray:
    """Minimize ``w'Gw - 2w't + alpha |w|^2``; if ``alpha`` is 0, return the minimum-norm solution.

    Full one-hot blocks make the matrix singular. The desired solution has no component in its
    null space, so that component is constrained to zero rather than left to numerical noise.
    """
    weights = np.zeros(len(target))
    active = np.diag(gram) > 0
    if not active.any() or math.isinf(alpha):
        return weights
    gram = gram[np.ix_(active, active)]
    scale = np.sqrt(np.diag(gram))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    null_basis = eigenvectors[:, eigenvalues < _ZERO_EIGENVALUE * eigenvalues[-1]]
    null_basis[np.linalg.norm(null_basis, axis=1) < _ZERO_LOADING] = 0.0
    null_basis, _ = np.linalg.qr(null_basis / scale[:, None])
    null_penalty = (null_basis * (np.diag(gram) @ null_basis**2)) @ null_basis.T
    weights[active] = _solve_positive_definite(
        gram + null_penalty + alpha * np.eye(len(gram)), target[active]
    )
    return weights


def solve_reduced(reduced: np.ndarray, alpha: float) -> np.ndarray:
    """Solve for the ridge intercept and weights from the Schur complement of an eliminated block.

    The first column is the constant, which is all zero if there is no intercept, and the last is
    the label.
    """
    gram, target = reduced[:-1, :-1], reduced[:-1, -1]
    penalties = [float(not gram[0, 0]), *[alpha] * (len(gram) - 1)]
    return _solve_positive_definite(gram + np.diag(penalties), target)


def solve_min_norm(
    products: np.ndarray, correction: np.ndarray, means_gram: np.ndarray
) -> np.ndarray:
    """Return the unregularized minimum-norm solution of the reduced system ``products - correction``.

    The eliminated block is collinear with the intercept and with any feature that is constant
    within each category. Along those directions, the squared norms of the weights and of the
    block's weights are minimized jointly. The latter is derived from ``means_gram``, the Gram
    matrix of the per-category means.
    """
    reduced = products - correction
    scale = np.sqrt(np.diag(products)[:-1])
    active = np.flatnonzero(scale)
    gram = reduced[np.ix_(active, active)]
    scale = scale[active, None]
    eigenvalues, eigenvectors = np.linalg.eigh(gram / scale / scale.T)
    is_zero = eigenvalues < _ZERO_EIGENVALUE * len(active)
    range_basis = eigenvectors[:, ~is_zero] / scale
    null_basis = eigenvectors[:, is_zero]
    particular = range_basis @ (
        range_basis.T @ reduced[active, -1] / eigenvalues[~is_zero]
    )

    null_basis[np.linalg.norm(null_basis, axis=1) < _ZERO_LOADING] = 0.0
    null_basis, _ = np.linalg.qr(null_basis / scale)
    hessian = means_gram[np.ix_(active, active)] + np.diag(active > 0)
    rhs = means_gram[active, -1] - hessian @ particular
    solution = np.zeros(len(products) - 1)
    solution[active] = particular + null_basis @ _solve_positive_definite(
        null_basis.T @ hessian @ null_basis, null_basis.T @ rhs
    )
    return solution


def _solve_positive_definite(system: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve a positive definite system whose columns may differ widely in scale."""
    scale = np.sqrt(np.diag(system))
    return np.linalg.solve(system / np.outer(scale, scale), target / scale) / scale


def solve_lasso(
    gram: np.ndarray,
    target: np.ndarray,
    alpha: float,
    max_iter: int,
    tol: float,
    initial_weights: np.ndarray | None = None,
) -> tuple[np.ndarray, bool]:
    """Minimize ``w'Gw / 2 - w't + alpha |w|_1`` by coordinate descent (Friedman et al. 2010).

    Returns the weights, and whether they converged within ``max_iter`` sweeps.
    """
    weights = (
        np.zeros(len(target)) if initial_weights is None else initial_weights.copy()
    )
    curvature = np.diag(gram)
    active = np.flatnonzero(curvature > 0)
    scale = np.sqrt(curvature.clip(0))
    for _ in range(max_iter):
        prev_weights = weights.copy()
        for index in active:
            residual_corr = (
                target[index]
                - gram[index] @ weights
                + curvature[index] * weights[index]
            )
            excess = abs(residual_corr) - alpha
            thresholded = (
                math.copysign(excess, residual_corr)
                if excess > _TIE_TOLERANCE * alpha
                else 0.0
            )
            weights[index] = thresholded / curvature[index]
        if np.linalg.norm((weights - prev_weights) * scale) <= tol * np.linalg.norm(
            weights * scale
        ):
            return weights, True
    return weights, False
