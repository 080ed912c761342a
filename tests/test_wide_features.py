"""Test all model jobs and their iterative solvers with too many features for a dense matrix."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_list, count, struct, when

from deedworth.operators.design import SparseDesign
from deedworth.operators.features import MAX_DENSE_WIDTH
from deedworth.operators.forest import ForestSettings
from deedworth.operators.sparse_moments import SparseMoments
from deedworth.operators.tables import blocked_cross_join
from deedworth.plans import (
    associations,
    evaluation,
    explanations,
    linear_models,
    reduction,
)
from deedworth.plans.inputs import TrainingSet
from tests import awkward_tables, brute_force
from tests.compare import assert_close, to_indexed_pandas, rows

TINY_FOREST = ForestSettings(trees=2, max_depth=3)


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    """Yield a data directory whose encoded feature count exceeds ``MAX_DENSE_WIDTH``.

    Addresses are unique, so they vary exactly as the rows do and each gets a one-hot column.
    Preprocessing is identical for all jobs in this module, so it is fitted once and shared.
    """
    directory = tmp_path_factory.mktemp("wide")
    deeds = [
        deed | {"address": f"{i} LANE", "sale_price": str(50 + i**2 % 997 * 200)}
        for i, deed in enumerate(
            awkward_tables.make_deeds(random.Random(2), MAX_DENSE_WIDTH + 50)
        )
    ]
    awkward_tables.write_table(
        directory, "deeds_train", awkward_tables.make_deed_table(deeds), files=2
    )
    awkward_tables.write_table(
        directory, "deeds_test", awkward_tables.make_deed_table(deeds[:12], "test")
    )
    training = TrainingSet.read(spark, str(directory)).pinned()
    assert training.encoder.width > MAX_DENSE_WIDTH
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TrainingSet, "of", lambda _: training)
        yield str(directory)


@pytest.fixture(scope="module")
def wide(wide_dir) -> brute_force.PreparedData:
    return brute_force.PreparedData(brute_force.read_deeds(wide_dir))


def leading_components(
    centred: pd.DataFrame, k: int = 10
) -> tuple[pd.DataFrame, pd.Series]:
    """Return the top ``k`` loadings and variance ratios, using a small Krylov subspace to avoid a full decomposition."""
    matrix = centred.to_numpy()
    basis = np.random.default_rng(0).normal(size=(matrix.shape[1], 80))
    for _ in range(3):
        basis = np.linalg.qr(np.c_[basis, matrix.T @ (matrix @ basis[:, -80:])])[0]
    eigenvalues, eigenvectors = np.linalg.eigh((matrix @ basis).T @ (matrix @ basis))
    loadings = pd.DataFrame(
        basis @ eigenvectors[:, ::-1][:, :k], centred.columns, range(1, k + 1)
    )
    variance_ratios = pd.Series(
        eigenvalues[::-1][:k] / (matrix**2).sum(), loadings.columns
    )
    return loadings * np.sign(loadings.max() + loadings.min()), variance_ratios


def ridge_weights(
    features: pd.DataFrame, label: pd.Series, alpha: float = 0.5
) -> pd.Series:
    """Compute ridge weights. One indicator per row reduces this to fitting the other features with penalty ``1 + alpha``."""
    indicators = features.filter(like="address_")
    weights = brute_force.ridge(
        features.drop(columns=indicators.columns), label, 1 + alpha
    )
    return pd.concat(
        [
            weights,
            indicators.T
            @ (label - brute_force.predict(weights, features))
            / (1 + alpha),
        ]
    )


@pytest.fixture(scope="module")
def pca(wide) -> tuple[pd.DataFrame, pd.Series, pd.DataFrame]:
    standardised = brute_force.standardise(wide.features)
    loadings, variance_ratios = leading_components(standardised)
    return loadings, variance_ratios, standardised @ loadings


def test_ridge_weights(spark, wide_dir, wide):
    weights = to_indexed_pandas(
        linear_models.ridge_coefficients(spark, wide_dir), "feature"
    ).weight
    assert_close(weights, ridge_weights(wide.features, wide.label))


def test_least_squares_fits_every_deed_exactly(spark, wide_dir, wide):
    assert_close(
        to_indexed_pandas(
            linear_models.least_squares_fit(spark, wide_dir), "row_id"
        ).prediction,
        wide.label,
        atol=1e-3,
    )


def test_penalty_sweep(spark, wide_dir, wide):
    is_holdout = to_indexed_pandas(
        evaluation.holdout_split(spark, wide_dir), "row_id"
    ).is_holdout
    for alpha, actual in to_indexed_pandas(
        evaluation.ridge_penalty_sweep(spark, wide_dir), "alpha"
    ).iterrows():
        weights = ridge_weights(
            wide.features[~is_holdout], wide.label[~is_holdout], alpha
        )
        rmse = brute_force.scores(
            brute_force.predict(weights, wide.features[is_holdout]),
            wide.label[is_holdout],
        ).rmse
        assert actual.holdout_rmse == pytest.approx(rmse)
        assert actual.weight_norm == pytest.approx(
            np.linalg.norm(weights.drop("(intercept)"))
        )


def test_outlier_rules(spark, wide_dir, wide):
    result = to_indexed_pandas(
        evaluation.outlier_rule_comparison(spark, wide_dir), "outlier_rule"
    )
    labels = {
        "keep": wide.label,
        "filter": wide.label[wide.label >= 100],
        "clip": wide.label.clip(100),
    }
    for rule, label in labels.items():
        predictions = brute_force.predict(
            ridge_weights(wide.features.loc[label.index], label), wide.features
        )
        expected = len(label), brute_force.scores(predictions, wide.label).rmse
        assert (result.fit_rows[rule], result.rmse[rule]) == pytest.approx(
            expected, rel=1e-9
        )


def test_lasso_satisfies_kkt_conditions(spark, wide_dir, wide):
    features = brute_force.standardise(wide.features)
    result = to_indexed_pandas(linear_models.lasso_path(spark, wide_dir))
    for alpha, fit in result.set_index("feature").groupby("alpha"):
        residual = wide.label - wide.label.mean() - features @ fit.weight
        neg_gradient = features.T @ residual / len(residual)
        active_weights = fit.weight[fit.weight != 0]
        assert neg_gradient.abs().max() <= alpha * (1 + 1e-5)
        assert_close(
            neg_gradient[active_weights.index],
            alpha * np.sign(active_weights),
            rtol=1e-4,
        )
        np.testing.assert_allclose(
            fit.objective, (residual**2).mean() / 2 + alpha * active_weights.abs().sum()
        )
    assert 0 < np.count_nonzero(result.weight) < len(features.columns)


def test_principal_components(spark, wide_dir, pca):
    loadings, variance_ratios, scores = pca
    assert_close(
        to_indexed_pandas(
            reduction.pca_loadings(spark, wide_dir), "feature", "component"
        ).loading.unstack(),
        loadings,
    )
    explained = to_indexed_pandas(
        reduction.pca_explained_variance(spark, wide_dir), "component"
    )
    assert_close(explained.variance_share, variance_ratios, atol=1e-12)
    projected = to_indexed_pandas(
        reduction.pca_project(spark, wide_dir), "dataset", "row_id"
    )
    assert_close(projected.loc["train"], scores.add_prefix("pc"))
    ranked = to_indexed_pandas(
        reduction.pca_feature_contribution(spark, wide_dir), "feature"
    )
    assert_close(ranked.contribution, loadings**2 @ variance_ratios, atol=1e-12)
    assert sorted(ranked.place) == list(range(1, len(loadings) + 1))


def test_ridge_on_components_and_selected_features(spark, wide_dir, wide, pca):
    def compute_rmse(features: pd.DataFrame) -> float:
        predictions = brute_force.predict(
            brute_force.ridge(features, wide.label), features
        )
        return brute_force.scores(predictions, wide.label).rmse

    pca_rmse = to_indexed_pandas(
        evaluation.ridge_on_components(spark, wide_dir), "components"
    ).rmse
    np.testing.assert_allclose(
        pca_rmse, [compute_rmse(pca[2].iloc[:, :k]) for k in range(1, 11)]
    )
    curve = to_indexed_pandas(
        evaluation.feature_selection_curve(spark, wide_dir), "ranking", "feature_count"
    )
    for _, steps in curve.groupby("ranking"):
        names = steps.added_feature.tolist()
        np.testing.assert_allclose(
            steps.rmse, [compute_rmse(wide.features[names[:k]]) for k in range(1, 11)]
        )


def test_projection_map(spark, wide_dir, wide):
    centred = wide.features - wide.features.mean()
    points = centred @ leading_components(centred, 2)[0]
    cells = (
        (100 * (points - points.min()) / (points.max() - points.min()))
        .astype(int)
        .clip(upper=99)
    )
    result = to_indexed_pandas(
        reduction.projection_map_2d(spark, wide_dir), "cell_x", "cell_y"
    ).deeds
    assert result.to_dict() == cells.value_counts().to_dict()


def test_pairwise_correlations(spark, wide_dir, wide):
    pdf = wide.features.assign(sale_price=wide.label)
    subset_corr = (
        pdf.drop(columns=pdf.filter(like="address_").columns[20:])
        .corr()
        .stack(future_stack=True)
    )
    names = list(subset_corr.index.levels[0])
    subset_row = when(
        col("feature_a").isin(names) & col("feature_b").isin(names), struct("*")
    )
    pairs = associations.correlation_after_cleaning(spark, wide_dir)
    pair_count, actual = pairs.agg(count("*"), collect_list(subset_row)).first()
    assert pair_count == len(pdf.columns) * (len(pdf.columns) - 1) // 2
    assert_close(
        pd.Series({(a, b): value for a, b, value in actual}),
        subset_corr[[a < b for a, b in subset_corr.index]],
        atol=1e-9,
    )


def test_explanations_cover_every_feature(spark, wide_dir, wide):
    explained = to_indexed_pandas(
        explanations.explain_test_predictions(spark, wide_dir, TINY_FOREST),
        "row_id",
        "feature",
    )
    assert_close(
        explained.feature_value.unstack(),
        wide.apply(brute_force.read_deeds(wide_dir, "test")),
    )
    by_deed = explained.groupby("row_id")
    assert_close(
        by_deed.attribution.sum() + by_deed.base_value.first(),
        by_deed.prediction.first(),
    )
    summary = to_indexed_pandas(
        explanations.explain_holdout_forest(spark, wide_dir, settings=TINY_FOREST),
        "feature",
    )
    assert sorted(summary.index) == sorted(wide.features.columns)
    np.testing.assert_allclose(
        summary.base_value + summary.mean_attribution.sum(), summary.mean_prediction
    )


def test_solvers_match_reference_with_distributed_vectors(spark, no_broadcasts):
    df = spark.range(12).selectExpr(
        "id", "double(id % 3) AS x", "if(id < 6, 'a', null) AS kind", "id * id AS label"
    )
    pdf = to_indexed_pandas(df, "id")
    features = pd.get_dummies(pdf.drop(columns="label")).astype(float)
    standardised = brute_force.standardise(features)
    design = SparseDesign(SparseMoments.gather(df, ["x"], ["kind"]))

    def get_first_vector(weights_df) -> pd.Series:
        return to_indexed_pandas(weights_df, "feature").weights.str[0]

    assert_close(
        get_first_vector(design.ridge().weights()),
        brute_force.ridge(features, pdf.label).drop("(intercept)"),
    )
    lasso_weights = brute_force.lasso(standardised, pdf.label, 10).drop("(intercept)")
    assert_close(get_first_vector(design.lasso([10]).weights), lasso_weights)
    assert_close(
        get_first_vector(design.components(1, False).loadings),
        brute_force.components(features - features.mean())[0][1],
    )


def test_blocked_cross_join_emits_each_pair_once(spark):
    pairs = blocked_cross_join(
        spark.range(7).toDF("a"), spark.range(5).toDF("b"), block_rows=2
    )
    assert rows(pairs) == [(a, b) for a in range(7) for b in range(5)]
