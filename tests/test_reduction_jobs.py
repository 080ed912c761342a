"""Test the PCA jobs against a singular value decomposition of the full feature matrix."""

import numpy as np
import pandas as pd

from deedworth.plans import associations, reduction
from tests import brute_force
from tests.compare import assert_close, to_indexed_pandas


def test_explained_variance(spark, data_dir, train):
    features = brute_force.standardise(train.features)
    loadings, variance_ratios = brute_force.components(features)
    expected = {
        "component_variance": (features @ loadings).var(),
        "variance_share": variance_ratios,
        "cumulative_share": variance_ratios.cumsum(),
    }
    result = to_indexed_pandas(
        reduction.pca_explained_variance(spark, data_dir), "component"
    )
    assert_close(result, pd.DataFrame(expected), rtol=0, atol=1e-9)


def test_loadings(spark, data_dir, train):
    loadings, _ = brute_force.components(brute_force.standardise(train.features))
    assert_close(
        to_indexed_pandas(
            reduction.pca_loadings(spark, data_dir), "feature", "component"
        ).loading.unstack(),
        loadings,
    )


def test_feature_contributions(spark, data_dir, train):
    loadings, variance_ratios = brute_force.components(
        brute_force.standardise(train.features)
    )
    contribution = loadings**2 @ variance_ratios
    expected = pd.DataFrame(
        {
            "contribution": contribution,
            "place": contribution.round(9).rank(method="first", ascending=False),
        }
    )
    assert_close(
        to_indexed_pandas(
            reduction.pca_feature_contribution(spark, data_dir), "feature"
        ),
        expected,
        rtol=0,
        atol=1e-9,
    )


def test_projects_train_and_test_onto_training_components(spark, data_dir, train):
    loadings, _ = brute_force.components(brute_force.standardise(train.features))
    features = pd.concat(
        {
            "train": train.features,
            "test": train.apply(brute_force.read_deeds(data_dir, "test")),
        }
    )
    expected = (
        brute_force.standardise(features, by=train.features) @ loadings
    ).add_prefix("pc")
    assert_close(
        to_indexed_pandas(reduction.pca_project(spark, data_dir), "dataset", "row_id"),
        expected,
    )


def test_pca_wide_vectors(spark, data_dir):
    vectors = (
        brute_force.read(data_dir, "embeddings").set_index("vec_id").embedding.dropna()
    )
    valid_vectors = vectors[
        [len(vector) == 64 and np.isfinite(vector).all() for vector in vectors]
    ]
    matrix = brute_force.standardise(
        pd.DataFrame(valid_vectors.tolist(), valid_vectors.index).astype(float)
    )
    result = to_indexed_pandas(
        reduction.pca_wide_vectors(spark, data_dir), "vec_id", "component"
    ).score.unstack()
    assert_close(result, matrix @ brute_force.components(matrix)[0])


def test_projection_map(spark, data_dir, train):
    centred = train.features - train.features.mean()
    points = centred @ brute_force.components(centred, 2)[0]
    cells = (
        np.floor(100 * (points - points.min()) / (points.max() - points.min()))
        .clip(upper=99)
        .astype(int)
    )
    expected = train.label.groupby([cells[1], cells[2]]).agg(
        deeds="size", mean_price="mean"
    )
    assert_close(
        to_indexed_pandas(
            reduction.projection_map_2d(spark, data_dir), "cell_x", "cell_y"
        ),
        expected,
    )


def test_correlation_after_cleaning(spark, data_dir, train):
    correlations = train.features.assign(sale_price=train.label).corr().stack()
    result = to_indexed_pandas(
        associations.correlation_after_cleaning(spark, data_dir),
        "feature_a",
        "feature_b",
    ).correlation
    assert_close(
        result, correlations[[a < b for a, b in correlations.index]], rtol=0, atol=1e-9
    )
