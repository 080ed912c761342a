"""Iterative ridge, lasso and PCA solvers that scale to any number of features using sparse covariance products.

Each solver takes a Sheet and returns it with a ``weights`` block, which applies to the features divided by ``scale``.
Multiple penalties are stored as columns of one block, so they share every matrix product.
"""

from collections.abc import Sequence

import numpy as np

from deedworth.operators.sheets import BlockTransform, Sheet

_MAX_STEPS = 100_000
# Convergence tolerance relative to the initial residual, close to the limit of floating-point precision.
_RESIDUAL_TOLERANCE = 1e-13
_DUALITY_GAP_TOLERANCE = 1e-7


def _with_covariance_product(sheet: Sheet, name: str, vectors: BlockTransform) -> Sheet:
    """Set block ``name`` to the covariance matrix of the scaled features multiplied by ``vectors``."""
    sheet = sheet.assign(**{name: lambda s: vectors(s) * s.varies / s.scale})
    mean = sheet.total(lambda s: s.share.T @ getattr(s, name))
    return sheet.multiply(name).assign(
        **{
            name: lambda s: (
                getattr(s, name) + s.square * vectors(s) / s.scale - s.share * mean
            )
            * s.varies
            / s.scale
        }
    )


def solve_ridge(sheet: Sheet, penalties: BlockTransform) -> Sheet:
    """Solve ``(covariances + penalties) weights = label covariances`` by preconditioned conjugate gradients.

    Without a penalty the system may be singular. Starting from 0, the solver then finds the minimum-norm solution.
    """
    sheet = sheet.assign(penalty=penalties).assign(
        weights=lambda s: 0 * s.penalty,
        direction=lambda s: 0 * s.penalty,
        residual=lambda s: s.label_covariance / s.scale + 0 * s.penalty,
    )
    initial_rho = prev_rho = None
    for _ in range(_MAX_STEPS):
        rho = sheet.total(lambda s: (s.residual**2 / (1 + s.penalty)).sum(axis=0))
        initial_rho, prev_rho = (
            (rho, rho) if initial_rho is None else (initial_rho, prev_rho)
        )
        active = rho > _RESIDUAL_TOLERANCE**2 * initial_rho
        if not active.any():
            return sheet
        beta, prev_rho = _masked_divide(rho, prev_rho, active), rho
        sheet = sheet.assign(
            direction=lambda s: s.residual / (1 + s.penalty) + beta * s.direction
        )
        sheet = _with_covariance_product(sheet, "pull", lambda s: s.direction)
        sheet = sheet.assign(pull=lambda s: s.pull + s.penalty * s.direction)
        step_size = _masked_divide(
            rho, sheet.total(lambda s: (s.direction * s.pull).sum(axis=0)), active
        )
        sheet = sheet.assign(
            weights=lambda s: s.weights + step_size * s.direction,
            residual=lambda s: s.residual - step_size * s.pull,
        )
    raise ArithmeticError("Ridge regression did not converge")


def _masked_divide(
    numerator: np.ndarray, denominator: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    return np.divide(numerator, denominator, out=np.zeros(len(numerator)), where=mask)


def find_components(sheet: Sheet, k: int) -> tuple[Sheet, np.ndarray]:
    """Compute the top ``k`` eigenvectors and eigenvalues of the covariance matrix by thick-restart block Lanczos."""
    block_size = k + 2
    frequencies = np.random.default_rng(0).uniform(1e4, 1e5, block_size)
    sheet = sheet.assign(
        basis=lambda s: s.seed[:, :0],
        images=lambda s: s.seed[:, :0],
        fresh=lambda s: np.sin(s.seed * frequencies),
    )
    for _ in range(_MAX_STEPS):
        sheet, num_added = _orthonormalise(_orthonormalise(sheet)[0])
        if not num_added:
            return sheet, np.maximum(
                sheet.total(lambda s: (s.weights * s.pull).sum(axis=0)), 0
            )
        sheet = _with_covariance_product(sheet, "pull", lambda s: s.fresh)
        sheet = sheet.assign(
            basis=lambda s: np.c_[s.basis, s.fresh],
            images=lambda s: np.c_[s.images, s.pull],
        )
        eigvals, eigvecs = np.linalg.eigh(sheet.total(lambda s: s.basis.T @ s.images))
        basis_size = 4 * block_size if len(eigvals) >= 8 * block_size else len(eigvals)
        eigvals, eigvecs = eigvals[::-1][:basis_size], eigvecs[:, ::-1][:, :basis_size]
        sheet = sheet.assign(
            basis=lambda s: s.basis @ eigvecs, images=lambda s: s.images @ eigvecs
        ).assign(
            weights=lambda s: s.basis[:, :k],
            pull=lambda s: s.images[:, :k],
            fresh=lambda s: (s.images - s.basis * eigvals)[:, :block_size],
        )
        unconverged = (
            np.sqrt(sheet.total(lambda s: (s.fresh**2).sum(axis=0)))
            > _RESIDUAL_TOLERANCE * eigvals[0]
        )
        sheet = sheet.assign(
            fresh=lambda s: s.fresh * (unconverged & unconverged[:k].any())
        )
    raise ArithmeticError("The principal components did not converge")


def _orthonormalise(sheet: Sheet) -> tuple[Sheet, int]:
    """Orthonormalise the ``fresh`` vectors against each other and ``basis``, dropping linearly dependent directions."""
    products = sheet.total(lambda s: np.c_[s.fresh, s.basis].T @ s.fresh)
    gram, projections = np.split(products, [products.shape[1]])
    inv_norms = _masked_divide(
        np.ones(len(gram)), np.sqrt(gram.diagonal()), gram.diagonal() > 0
    )
    eigvals, transform = np.linalg.eigh(
        (gram - projections.T @ projections) * np.outer(inv_norms, inv_norms)
    )
    transform = (
        inv_norms[:, None]
        * transform[:, eigvals > 1e-12]
        / np.sqrt(eigvals[eigvals > 1e-12])
    )
    return (
        sheet.assign(fresh=lambda s: (s.fresh - s.basis @ projections) @ transform),
        transform.shape[1],
    )


def solve_lasso(
    sheet: Sheet, alphas: Sequence[float], label_variance: float
) -> tuple[Sheet, np.ndarray]:
    """Compute lasso weights and objectives by accelerated proximal gradients with restarts (O'Donoghue and Candes).

    Stops when the duality gap is within tolerance for every alpha. Unselected features have a weight of exactly 0.
    """
    alpha = np.array(alphas, float)
    momentum_steps = np.ones(len(alphas))
    step_size = 1 / (find_components(sheet, 1)[1][0] or 1.0)
    sheet = sheet.assign(
        weights=lambda s: 0 * s.seed * alpha,
        pull=lambda s: s.label_covariance / s.scale + 0 * alpha,
    )
    sheet = sheet.assign(
        target=lambda s: s.pull, ahead=lambda s: s.weights, pull_ahead=lambda s: s.pull
    )
    for _ in range(_MAX_STEPS):
        sheet = sheet.assign(
            moved=lambda s: _soft_threshold(
                s.ahead + step_size * s.pull_ahead, step_size * alpha
            )
        )
        sheet = _with_covariance_product(sheet, "fitted", lambda s: s.moved)
        cross_term, quadratic_term, l1_norm, overshoot = sheet.total(
            lambda s: np.sum(
                [
                    s.moved * s.target,
                    s.moved * s.fitted,
                    abs(s.moved),
                    (s.ahead - s.moved) * (s.moved - s.weights),
                ],
                1,
            )
        )
        mse = label_variance - 2 * cross_term + quadratic_term
        dual_scale = alpha / np.maximum(
            sheet.total(lambda s: abs(s.target - s.fitted).max(axis=0), np.maximum),
            alpha,
        )
        primal = mse / 2 + alpha * l1_norm
        dual = dual_scale * (label_variance - cross_term) - dual_scale**2 * mse / 2
        if (
            primal - dual <= _DUALITY_GAP_TOLERANCE * primal + 1e-15 * label_variance
        ).all():
            return sheet.assign(weights=lambda s: s.moved), primal
        momentum_steps = np.where(overshoot > 0, 1, momentum_steps + 1)
        momentum = (momentum_steps - 1) / (momentum_steps + 2)
        sheet = sheet.assign(
            ahead=lambda s: s.moved + momentum * (s.moved - s.weights),
            pull_ahead=lambda s: (1 + momentum) * (s.target - s.fitted)
            - momentum * s.pull,
            weights=lambda s: s.moved,
            pull=lambda s: s.target - s.fitted,
        )
    raise ArithmeticError("The lasso did not converge")


def _soft_threshold(values: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return values - np.clip(values, -threshold, threshold)
