"""Principal component analysis (PCA) from precomputed moments."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from deedworth.operators.linear import Linear
from deedworth.operators.moments import Moments

COMPONENT_COUNT = 10

# Loadings whose magnitudes are within this tolerance are treated as tied when choosing a component's sign.
LOADING_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Components:
    """The leading principal components. ``loadings`` has one unit-norm row per component."""

    features: Moments
    scale: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        moments: Moments,
        features: Sequence[str],
        count: int = COMPONENT_COUNT,
        standardise: bool = True,
    ) -> "Components":
        """Fit up to ``count`` components, ordered by descending sample variance.

        Each component's largest-magnitude loading is made positive, with ties broken by the order of ``features``, so
        that the signs do not depend on the linear algebra library.
        """
        if not moments.rows:
            raise ValueError("There are no rows to find principal components in")
        feature_moments = moments.select(features)
        scale = feature_moments.scale if standardise else np.ones(len(features))
        covariance = (
            feature_moments.scatter
            / np.outer(scale, scale)
            / max(feature_moments.rows - 1, 1)
        )
        variances, eigenvectors = np.linalg.eigh(covariance)
        loadings = eigenvectors.T[::-1][:count]
        magnitude = np.abs(loadings)
        max_indices = (
            magnitude >= magnitude.max(axis=1, keepdims=True) - LOADING_TIE_TOLERANCE
        ).argmax(axis=1, keepdims=True)
        loadings = loadings * np.sign(np.take_along_axis(loadings, max_indices, axis=1))
        return cls(
            feature_moments,
            scale,
            loadings,
            np.maximum(variances[::-1][:count], 0.0),
            float(covariance.trace()),
        )

    def scores(self) -> list[Linear]:
        """Return each component's unwhitened score as a function of the raw features, including centring and scaling."""
        return [
            Linear.through(self.features, loading / self.scale, 0.0)
            for loading in self.loadings
        ]
