"""Least squares, ridge and lasso regression from precomputed moments. The intercept is never penalised."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from deedworth.operators.clean import LABEL
from deedworth.operators.moments import Moments

INTERCEPT = "(intercept)"
RIDGE_ALPHA = 0.5

_LASSO_MAX_STEPS = 1_000


@dataclass(frozen=True)
class Linear:
    """A linear model in the original feature units. Features missing from ``weights`` have a weight of 0."""

    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def through(
        cls, features: Moments, weights: np.ndarray, mean_value: float
    ) -> "Linear":
        """Build a model with the given weights that predicts ``mean_value`` at the feature means."""
        return cls(
            dict(zip(features.names, weights.tolist(), strict=True)),
            float(mean_value - features.mean @ weights),
        )

    def terms(self) -> list[tuple[str, float]]:
        """Return a ``(feature, weight)`` pair for each feature and for the intercept."""
        return [*self.weights.items(), (INTERCEPT, self.intercept)]


@dataclass(frozen=True)
class _Standardised:
    """A regression problem on standardised features, which makes the normal equations much better conditioned."""

    features: Moments
    gram: np.ndarray
    target: np.ndarray
    label_mean: float
    label_variance: float

    @classmethod
    def of(
        cls, moments: Moments, features: Sequence[str], label: str
    ) -> "_Standardised":
        if not moments.rows:
            raise ValueError("There are no rows to fit a model on")
        joint = moments.select([*features, label])
        covariance = joint.scatter / joint.rows
        scale = joint.scale[:-1]
        gram = covariance[:-1, :-1] / np.outer(scale, scale)
        return cls(
            joint.select(features),
            gram,
            covariance[:-1, -1] / scale,
            joint.mean[-1],
            covariance[-1, -1],
        )

    def model(self, weights: np.ndarray) -> Linear:
        return Linear.through(
            self.features, weights / self.features.scale, self.label_mean
        )


def ridge(
    moments: Moments,
    features: Sequence[str],
    alpha: float = RIDGE_ALPHA,
    label: str = LABEL,
    standardise: bool = False,
) -> Linear:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights.

    With ``standardise``, the penalty applies to the weights of the standardised features. An ``alpha`` of 0 gives
    ordinary least squares, where collinear features share their weight and constant features get a weight of 0.
    """
    problem = _Standardised.of(moments, features, label)
    penalty = (
        alpha
        / moments.rows
        / (np.ones(len(features)) if standardise else problem.features.scale**2)
    )
    return problem.model(
        _solve_symmetric(problem.gram + np.diag(penalty), problem.target)
    )


def _solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive semi-definite system, discarding directions whose eigenvalues are numerically zero."""
    solution = np.zeros(len(rhs))
    # A decoupled variable with a zero right-hand side, such as a constant feature's weight, stays exactly 0.
    active = np.flatnonzero(
        (matrix.diagonal() > 0) & ((np.count_nonzero(matrix, axis=0) > 1) | (rhs != 0))
    )
    if active.size:
        scale = np.sqrt(matrix.diagonal()[active])
        eigvals, eigvecs = np.linalg.eigh(
            matrix[np.ix_(active, active)] / np.outer(scale, scale)
        )
        mask = eigvals > eigvals[-1] * active.size * np.finfo(float).eps
        solution[active] = (
            eigvecs[:, mask]
            @ (eigvecs[:, mask].T @ (rhs[active] / scale) / eigvals[mask])
            / scale
        )
    return solution


@dataclass(frozen=True)
class LassoFit:
    """A fitted lasso model, its weights on the standardised features, and the final objective value."""

    model: Linear
    standardised_weights: Mapping[str, float]
    objective: float


def lasso(
    moments: Moments, features: Sequence[str], alpha: float, label: str = LABEL
) -> LassoFit:
    """Minimise half the mean squared error plus ``alpha`` times the L1 norm of the weights, on standardised features.

    Uses an active-set method (Osborne, Presnell and Turlach, 2000). Unlike coordinate descent, it does not stall on
    nearly collinear features, such as a numeric column and its per-category mean. Unselected features have a weight
    of exactly 0.
    """
    problem = _Standardised.of(moments, features, label)
    tolerance = 16 * len(features) * np.finfo(float).eps
    # A ridge term on the order of the rounding error keeps the system solvable when features are collinear.
    gram = problem.gram + tolerance * np.eye(len(features))
    weights = np.zeros(len(features))
    for _ in range(_LASSO_MAX_STEPS):
        neg_grad = problem.target - gram @ weights
        entering = (weights == 0) & (
            np.abs(neg_grad) > alpha + tolerance * np.abs(weights).sum()
        )
        if not entering.any():
            mse = (
                problem.label_variance
                - 2 * weights @ problem.target
                + weights @ problem.gram @ weights
            )
            objective = float(mse / 2 + alpha * np.abs(weights).sum())
            return LassoFit(
                problem.model(weights),
                dict(zip(features, weights.tolist(), strict=True)),
                objective,
            )
        weights = _solve_with_fixed_signs(
            gram,
            problem.target,
            alpha,
            weights,
            np.sign(np.where(entering, neg_grad, weights)),
        )
    raise ArithmeticError(f"The lasso did not converge for alpha {alpha}")


def _solve_with_fixed_signs(
    gram: np.ndarray,
    target: np.ndarray,
    alpha: float,
    weights: np.ndarray,
    signs: np.ndarray,
) -> np.ndarray:
    """Step towards the optimal weights for ``signs``, removing features from the active set as they reach 0."""
    while True:
        active = np.flatnonzero(signs)
        candidate = np.zeros(len(weights))
        candidate[active] = np.linalg.solve(
            gram[np.ix_(active, active)], (target - alpha * signs)[active]
        )
        sign_changes = np.flatnonzero(candidate * signs < 0)
        if not sign_changes.size:
            return candidate
        step_sizes = weights[sign_changes] / (weights - candidate)[sign_changes]
        weights = weights + step_sizes.min() * (candidate - weights)
        dropped = sign_changes[step_sizes == step_sizes.min()]
        weights[dropped] = signs[dropped] = 0
