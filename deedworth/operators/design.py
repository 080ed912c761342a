"""Linear models and PCA on prepared data with any number of features.

A design aggregates the rows into moments once and reuses them to fit any number of models. If the covariance matrix
is small enough to store densely, a direct solver is used. Otherwise it stays sparse and an iterative solver reaches
the same accuracy. The intercept is never penalised.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, posexplode

from deedworth.operators.clean import LABEL
from deedworth.operators.components import (
    COMPONENT_COUNT,
    LOADING_TIE_TOLERANCE,
    Components,
)
from deedworth.operators.encode import Encoder
from deedworth.operators.features import MAX_DENSE_WIDTH, FeatureSpace
from deedworth.operators.iterative import find_components, solve_lasso, solve_ridge
from deedworth.operators.linear import RIDGE_ALPHA, Linear, lasso, ridge
from deedworth.operators.linear_map import LinearMap
from deedworth.operators.lookup import CategoryLookup
from deedworth.operators.moments import Moments
from deedworth.operators.sheets import Sheet, build_sheet
from deedworth.operators.sparse_moments import SparseMoments
from deedworth.sources.local import create_local_df

_WEIGHTS_SCHEMA = "feature string, weights array<double>"


@dataclass(frozen=True)
class LassoPath:
    """Lasso results per penalty: the models, their standardised ``(feature, weights)`` and their objective values."""

    models: LinearMap
    weights: DataFrame
    objectives: Sequence[float]


@dataclass(frozen=True)
class Projection:
    """Principal components, ordered by descending sample variance.

    ``scores`` maps the raw features to unwhitened component scores. ``loadings`` has columns ``(feature, weights)``.
    """

    scores: LinearMap
    loadings: DataFrame
    variances: np.ndarray
    total_variance: float
    rows: int
    label_mean: float
    label_covariances: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        """Explained variance ratio per component, relative to all features and not just the retained components."""
        return self.variances / (self.total_variance or 1.0)

    @property
    def cumulative_shares(self) -> np.ndarray:
        """The cumulative sum of :attr:`shares`."""
        return np.minimum(self.shares.cumsum(), 1.0)

    def contributions(self) -> DataFrame:
        """Return ``(feature, contribution)``: the sum of squared loadings, weighted by explained variance ratio."""
        terms = (
            ratio * F.pow(col("weights")[i], 2)
            for i, ratio in enumerate(self.shares.tolist())
        )
        return self.loadings.select("feature", sum(terms).alias("contribution"))

    def ridge(
        self, scores_col: str, count: int | None = None, alpha: float = RIDGE_ALPHA
    ) -> Column:
        """Return the ridge prediction from the first ``count`` component scores.

        The scores are uncorrelated, so each weight is computed independently.
        """
        weights = (
            self.rows
            * self.label_covariances
            / (self.variances * (self.rows - 1) + alpha)
        )
        terms = (
            weight * col(scores_col)[i]
            for i, weight in enumerate(weights[:count].tolist())
        )
        return sum(terms, lit(self.label_mean))


@dataclass(frozen=True)
class DenseDesign:
    """The moments of a small feature set and a label, stored as a dense matrix."""

    spark: SparkSession
    space: FeatureSpace
    moments: Moments
    label: str = LABEL

    def ridge(
        self, alphas: Sequence[float] = (RIDGE_ALPHA,), standardise: bool = False
    ) -> LinearMap:
        """Fit one model per penalty with :func:`deedworth.operators.linear.ridge`. A penalty of 0 is least squares."""
        models = [
            ridge(self.moments, self.space.names, alpha, self.label, standardise)
            for alpha in alphas
        ]
        return LinearMap.of(self.spark, self.space, models)

    def lasso(self, alphas: Sequence[float]) -> LassoPath:
        """Fit one model per penalty with :func:`deedworth.operators.linear.lasso`."""
        fits = [
            lasso(self.moments, self.space.names, alpha, self.label) for alpha in alphas
        ]
        weights = [
            (name, [fit.standardised_weights[name] for fit in fits])
            for name in self.space.names
        ]
        models = LinearMap.of(self.spark, self.space, [fit.model for fit in fits])
        return LassoPath(
            models,
            create_local_df(self.spark, weights, _WEIGHTS_SCHEMA),
            [fit.objective for fit in fits],
        )

    def components(
        self, count: int = COMPONENT_COUNT, standardise: bool = True
    ) -> Projection:
        """Compute up to ``count`` principal components.

        Each component's sign makes its largest-magnitude loading positive, with ties broken by feature name.
        """
        names = sorted(self.space.names)
        pca = Components.fit(self.moments, names, count, standardise)
        joint_moments = self.moments.select([*names, self.label])
        return Projection(
            LinearMap.of(self.spark, self.space, pca.scores()),
            create_local_df(
                self.spark, zip(names, pca.loadings.T, strict=True), _WEIGHTS_SCHEMA
            ),
            pca.variances,
            pca.total_variance,
            joint_moments.rows,
            float(joint_moments.mean[-1]),
            pca.loadings
            / pca.scale
            @ joint_moments.scatter[:-1, -1]
            / joint_moments.rows,
        )

    def label_correlations(self) -> DataFrame:
        """Return ``(feature, correlation)`` with the label. The correlation is null if either is constant."""
        correlations = self.moments.select(
            [self.label, *self.space.names]
        ).correlations()[0, 1:]
        rows = (
            (name, None if np.isnan(value) else value)
            for name, value in zip(self.space.names, correlations)
        )
        return create_local_df(self.spark, rows, "feature string, correlation double")


@dataclass(frozen=True)
class SparseDesign:
    """The sparse moments of any number of features and a label, with the same methods as :class:`DenseDesign`."""

    moments: SparseMoments

    def ridge(
        self, alphas: Sequence[float] = (RIDGE_ALPHA,), standardise: bool = False
    ) -> LinearMap:
        """Fit one ridge model per penalty."""
        sheet = self._sheet
        scaled_alphas = np.array(alphas, float) / self.moments.rows
        solution = solve_ridge(
            sheet, lambda s: scaled_alphas / s.scale ** (0 if standardise else 2)
        )
        return _to_linear_map(solution, self.moments.label_mean)

    def lasso(self, alphas: Sequence[float]) -> LassoPath:
        """Fit one lasso model per penalty."""
        sheet, objectives = solve_lasso(
            self._sheet, alphas, self.moments.label_variance
        )
        return LassoPath(
            _to_linear_map(sheet, self.moments.label_mean),
            sheet.to_table("weights"),
            objectives.tolist(),
        )

    def components(
        self, count: int = COMPONENT_COUNT, standardise: bool = True
    ) -> Projection:
        """Compute up to ``count`` principal components."""
        sheet = (
            self._sheet
            if standardise
            else self._sheet.assign(scale=lambda s: np.ones_like(s.scale))
        )
        sheet, variances = find_components(sheet, count)
        max_abs = sheet.total(lambda s: abs(s.weights).max(axis=0), np.maximum)
        flagged = sheet.assign(
            sign=lambda s: np.sign(s.weights)
            * (abs(s.weights) >= max_abs - LOADING_TIE_TOLERANCE)
        )
        signs = flagged.to_table("sign").select(
            "feature", posexplode("sign").alias("place", "sign")
        )
        component_signs_df = (
            signs.where("sign != 0").groupBy("place").agg(min_by("sign", "feature"))
        )
        signs = [sign for _, sign in sorted(component_signs_df.collect())]
        sheet = sheet.assign(weights=lambda s: s.weights * signs)

        row_count = self.moments.rows
        bessel_correction = row_count / max(row_count - 1, 1)
        return Projection(
            _to_linear_map(sheet, 0.0),
            sheet.to_table("weights"),
            variances * bessel_correction,
            sheet.total(
                lambda s: ((s.square - s.share**2) / s.scale**2).sum(axis=0)
            ).item()
            * bessel_correction,
            row_count,
            self.moments.label_mean,
            sheet.total(
                lambda s: (s.weights * s.label_covariance / s.scale).sum(axis=0)
            ),
        )

    def label_correlations(self) -> DataFrame:
        """Return ``(feature, correlation)`` with the label."""
        return self.moments.label_correlations()

    @cached_property
    def _sheet(self) -> Sheet:
        if not self.moments.rows:
            raise ValueError("There are no rows to fit a model on")
        return build_sheet(self.moments)


def _to_linear_map(sheet: Sheet, output_mean: float) -> LinearMap:
    """Build a linear map from a sheet's weights, with intercepts that map the feature means to ``output_mean``."""
    sheet = sheet.assign(value=lambda s: s.weights / s.scale)
    intercepts = output_mean - sheet.total(lambda s: (s.mean * s.value).sum(axis=0))
    coef_df = sheet.to_table("value")
    numeric_weights = sorted(
        coef_df.where("category IS NULL").select("feature", "value").collect()
    )
    numeric_models = [
        Linear({name: values[i] for name, values in numeric_weights}, intercept)
        for i, intercept in enumerate(intercepts.tolist())
    ]
    return LinearMap(
        numeric_models,
        CategoryLookup.measure(coef_df.dropna(subset="category").drop("feature")),
    )


Design = DenseDesign | SparseDesign


def design_of(prepared: DataFrame, encoder: Encoder, label: str = LABEL) -> Design:
    """Compute the moments of all encoded features and a label, as a dense or sparse design depending on width."""
    if encoder.width > MAX_DENSE_WIDTH:
        return SparseDesign(
            SparseMoments.gather(prepared, encoder.dense, list(encoder.one_hot), label)
        )
    space = encoder.space()
    return DenseDesign(
        prepared.sparkSession, space, space.moments(space.index(prepared), label), label
    )
