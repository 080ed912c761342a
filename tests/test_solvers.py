"""Test moments, moment-based solvers and tree kernels on synthetic data."""

import random
from unittest.mock import PropertyMock, patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import array, col, lit, sin, spark_partition_id

from deedworth.operators import trees as tree_kernels
from deedworth.operators.components import Components
from deedworth.operators.forest import Forest, ForestSettings, sparse_vector
from deedworth.operators.linear import lasso, ridge
from deedworth.operators.lookup import BROADCAST_LIMIT_SETTING
from deedworth.operators.moments import Moments, compute_moments
from deedworth.operators.ridge import RidgeModel
from deedworth.operators.trees import explain_with_trees, predict_with_trees
from deedworth.session import temporary_settings
from tests import awkward_tables, brute_force
from tests.compare import assert_close, to_indexed_pandas


def moments_of(pdf: pd.DataFrame) -> Moments:
    centred = (pdf - pdf.mean()).to_numpy()
    return Moments(
        tuple(pdf.columns), len(pdf), pdf.mean().to_numpy(), centred.T @ centred
    )


def as_feature_rows(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(
        pa.table({"id": pdf.index, "features": pdf.to_numpy(float).tolist()})
    )


def as_tree_table(spark, trees):
    rows = [{"tree_id": tree_id, "nodes": nodes} for tree_id, nodes in enumerate(trees)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, awkward_tables.TREE_SCHEMA))


@pytest.mark.parametrize("levels", [3, 900])
def test_moments_match_dense_one_hot_matrix(spark, levels):
    """With 900 levels, the matrix is too large to collect from every task and is merged in an extra stage."""
    df = spark.range(0, 3_000, 1, 9).selectExpr(
        "id % 4 = 0 AS flag",
        "1e9 + sin(id) AS far",
        "0.1D AS flat",
        f"int(id * id % {levels + 1}) AS a",
        "int(id % 3) AS b",
    )
    indicators = {
        "a": [f"a{level}" for level in range(1, levels + 1)],
        "b": ["b1", "b2"],
    }
    flagged = compute_moments(df.where("flag"), ["far", "flat"], indicators)
    unflagged = compute_moments(df.where("NOT flag"), ["far", "flat"], indicators)
    pdf = to_indexed_pandas(df)
    one_hot = {
        name: pdf[column] == level
        for column in "ab"
        for level, name in enumerate(indicators[column], start=1)
    }
    matrix = pd.DataFrame({"far": pdf.far, "flat": pdf.flat, **one_hot}).astype(float)
    for actual, expected in (
        (flagged, moments_of(matrix[pdf.flag])),
        (unflagged + flagged, moments_of(matrix)),
    ):
        assert (actual.names, actual.rows) == (expected.names, expected.rows)
        np.testing.assert_allclose(actual.mean, expected.mean, rtol=1e-12)
        np.testing.assert_allclose(actual.scatter, expected.scatter, atol=1e-4)
        assert not actual.scatter[1].any()


def test_ridge_rejects_empty_input(spark):
    moments = compute_moments(
        spark.range(0).selectExpr("id AS x", "id AS label"), ["x", "label"]
    )
    with pytest.raises(ValueError, match="no rows"):
        ridge(moments, ["x"])


def test_ridge_and_lasso_match_hand_computed_weights():
    moments = moments_of(
        pd.DataFrame({"x": [1.0, 2, 3], "flat": 7.0, "label": [2.0, 4, 6]})
    )
    assert dict(ridge(moments, ["x", "flat"]).terms()) == {
        "x": pytest.approx(1.6),
        "flat": 0,
        "(intercept)": pytest.approx(0.8),
    }
    assert lasso(moments, ["x", "flat"], 0.5).model.weights == {
        "x": pytest.approx(2 - 0.5 / np.sqrt(2 / 3)),
        "flat": 0,
    }
    assert lasso(moments, ["x", "flat"], 2.0).model.terms() == [
        ("x", 0),
        ("flat", 0),
        ("(intercept)", 4),
    ]


def test_collinear_features_share_their_weight():
    x = np.arange(50.0)
    moments = moments_of(pd.DataFrame({"x": x, "scaled": 1e6 * x, "label": 3 + 4 * x}))
    weights = dict(ridge(moments, ["x", "scaled"], alpha=0.0).terms())
    assert weights == pytest.approx({"x": 2, "scaled": 2e-6, "(intercept)": 3})


@pytest.mark.parametrize("noise", [0.0, 1e-6, 1e-4, 1e-2])
@pytest.mark.parametrize("alpha", [1e-6, 1e-3, 0.3])
def test_lasso_converges_on_nearly_collinear_features(noise, alpha):
    rng = np.random.default_rng(0)
    collinear = rng.normal(size=(200, 1)) + noise * rng.normal(size=(200, 4))
    features = brute_force.standardise(
        pd.DataFrame(np.c_[collinear, np.eye(5)[rng.integers(5, size=200)]]).add_prefix(
            "x"
        )
    )
    label = features @ rng.normal(size=9) + rng.normal(size=200)
    weights = pd.Series(
        lasso(
            moments_of(features.assign(label=label)), list(features), alpha
        ).standardised_weights
    )
    neg_gradient = features.T @ (label - features @ weights) / 200
    assert (neg_gradient.abs() <= alpha + 1e-7).all()
    assert_close(
        neg_gradient[weights != 0], alpha * np.sign(weights[weights != 0]), atol=1e-7
    )


def test_component_count_is_capped_at_feature_count():
    components = Components.fit(
        moments_of(pd.DataFrame({"a": [1.0, 2, 3], "b": [6.0, 4, 2]})), ["a", "b"]
    )
    np.testing.assert_allclose(
        components.loadings, np.array([[1, -1], [1, 1]]) / np.sqrt(2)
    )
    np.testing.assert_allclose(
        components.variances.cumsum() / components.total_variance, [1, 1]
    )


@pytest.mark.parametrize("matrix_width", [200, 20, 5, 1])
def test_one_hot_ridge_converges_with_up_to_three_high_cardinality_columns(
    spark, matrix_width
):
    df = spark.range(0, 150, 1, 3).selectExpr(
        "id",
        "1000 + sin(id) AS x",
        "string(nullif(id % 3, 0)) AS few",
        "string(id % 13) AS some",
        "CASE WHEN id < 50 THEN 'hot' WHEN id < 140 THEN string(id div 2) END AS many",
        "100 * sin(id) + 10 * (id % 13) + hash(id) % 50 AS label",
    )
    model, objective = RidgeModel.fit_one_hot(
        df, "id", ["x"], ["few", "some", "many"], matrix_width=matrix_width
    )
    pdf = to_indexed_pandas(df, "id")
    features = pd.get_dummies(pdf.drop(columns="label")).astype(float)

    def compute_objective(weights: pd.Series) -> float:
        return (
            (brute_force.predict(weights, features) - pdf.label) ** 2
        ).sum() + 0.5 * (weights[features.columns] ** 2).sum()

    weights = to_indexed_pandas(model.weights(), "feature").weight
    assert objective == pytest.approx(compute_objective(weights), rel=1e-9)
    assert objective == pytest.approx(
        compute_objective(brute_force.ridge(features, pdf.label)), rel=1e-10
    )
    assert_close(weights, brute_force.ridge(features, pdf.label), rtol=0, atol=1e-6)
    assert_close(
        to_indexed_pandas(model.predict(df, "id"), "id").prediction,
        brute_force.predict(weights, features),
    )


def test_attributions_for_single_split(spark):
    split = {
        "feature": "a",
        "threshold": 1.0,
        "left_child": 1,
        "right_child": 2,
        "node_value": -1.0,
        "cover": 4,
    }
    trees = as_tree_table(
        spark,
        [[split, {"node_value": 10.0, "cover": 3}, {"node_value": 30.0, "cover": 1}]],
    )
    inputs = as_feature_rows(spark, pd.DataFrame({"a": [1, 2], "b": 5}))
    result = to_indexed_pandas(
        explain_with_trees(inputs, "id", ["a", "b"], trees), "id", "feature"
    )
    assert result.attribution.tolist() == [pytest.approx(-5), 0, pytest.approx(15), 0]
    assert set(result.base_value) == {15}
    with pytest.raises(ValueError, match="lack: a"):
        predict_with_trees(inputs, "id", ["b", "c"], trees)


def test_attributions_for_path_with_too_many_features_for_lookup_table(spark):
    names = [f"x{i}" for i in range(13)]
    nodes = []
    for depth, name in enumerate(names):
        children = {"left_child": 2 * depth + 1, "right_child": 2 * depth + 2}
        nodes += [
            {
                "feature": name,
                "threshold": 0.2,
                **children,
                "node_value": 0.0,
                "cover": 14 - depth,
            }
        ]
        nodes += [{"node_value": float(depth**2), "cover": 1}]
    nodes += [{"node_value": -50.0, "cover": 1}]
    inputs = pd.DataFrame(np.random.default_rng(0).random((4, 13)), columns=names)
    result = explain_with_trees(
        as_feature_rows(spark, inputs), "id", names, as_tree_table(spark, [nodes])
    )
    assert_close(
        to_indexed_pandas(result, "id", "feature").attribution.unstack(),
        brute_force.shapley_values([nodes], inputs)[0],
        atol=1e-10,
    )


def test_attributions_deduplicate_equivalent_rows_per_subtree():
    rng = np.random.default_rng(0)
    names = ["a", "b", "c", "d"]
    nodes = [
        {"node_value": rng.normal(), "cover": int(rng.integers(1, 9))}
        for _ in range(127)
    ]
    for node_id in reversed(range(63)):
        left, right = 2 * node_id + 1, 2 * node_id + 2
        split = {
            "feature": names[rng.integers(4)],
            "threshold": rng.random(),
            "left_child": left,
            "right_child": right,
        }
        nodes[node_id] |= {
            **split,
            "cover": nodes[left]["cover"] + nodes[right]["cover"],
        }
    indexed_nodes = [
        node | {"feature": names.index(node["feature"])} if "feature" in node else node
        for node in nodes
    ]
    fields = (
        np.array([node.get(field, -1) for node in indexed_nodes])
        for field in tree_kernels.Tree._fields
    )
    inputs = pd.DataFrame(rng.random((5_000, 4)), columns=names)
    state = np.zeros((7, 5_000))
    with patch.object(
        tree_kernels, "_credit_leaves", wraps=tree_kernels._credit_leaves
    ) as credit_spy:
        tree_kernels._add_attributions(
            tree_kernels.Tree(*fields), inputs.to_numpy().T, state
        )
    np.testing.assert_allclose(
        state[:4].T, brute_force.shapley_values([nodes], inputs)[0], atol=1e-12
    )
    assert (
        max(
            len(leaf.misses)
            for call in credit_spy.call_args_list
            for leaf in call.args[0]
        )
        < 1_000
    )


def test_forest_over_broadcast_limit_is_applied_in_chunks(spark):
    rng = random.Random(0)
    trees = [
        awkward_tables.make_tree(rng, {"a": (0.3, 0.6), "b": (0.5,)}, 3)
        for _ in range(6)
    ]
    inputs = pd.DataFrame(np.random.default_rng(0).random((20, 2)), columns=["a", "b"])
    args = as_feature_rows(spark, inputs), "id", ["a", "b"], as_tree_table(spark, trees)
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        explained = to_indexed_pandas(explain_with_trees(*args), "id", "feature")
        predicted = to_indexed_pandas(predict_with_trees(*args), "id")
    tree_preds = pd.DataFrame(
        [brute_force.conditional_expectation(nodes, inputs) for nodes in trees]
    )
    assert_close(
        explained.attribution.unstack(), brute_force.shapley_values(trees, inputs)[0]
    )
    assert_close(
        predicted,
        pd.DataFrame(
            {"prediction": tree_preds.mean(), "tree_deviation": tree_preds.std(ddof=0)}
        ),
    )


def as_vectors(df):
    return df.withColumn("features", array_to_vector("features"))


def make_slot_table(spark, *names: str):
    return spark.createDataFrame(
        pa.table({"slot": range(len(names)), "feature": names})
    )


def test_exported_tree_table_matches_fitted_forest_predictions(spark):
    df = spark.range(400).selectExpr(
        "id",
        "array(sin(id), double(id % 7), 1D) AS features",
        "id % 7 * sin(id) AS label",
    )
    forest = Forest.fit(as_vectors(df), "id", ForestSettings(trees=5, max_depth=4))
    trees = forest.trees(make_slot_table(spark, "a", "b", "flat"))
    table_predictions = to_indexed_pandas(
        predict_with_trees(df, "id", ["a", "b", "flat"], trees), "id"
    ).prediction
    assert_close(
        table_predictions,
        to_indexed_pandas(forest.predict(as_vectors(df)), "id").prediction,
        atol=1e-12,
    )
    for _, nodes in trees.collect():
        assert 300 < nodes[0].cover < 500
        assert all(
            node.cover == nodes[node.left_child].cover + nodes[node.right_child].cover
            for node in nodes
            if node.feature
        )


def test_bootstrap_samples_are_non_empty_with_two_training_rows(spark):
    df = as_vectors(
        spark.range(2).selectExpr(
            "id", "array(double(id)) AS features", "100D + id AS label"
        )
    )
    forest = Forest.fit(df, "id", ForestSettings(trees=40))
    sample_sizes = [
        nodes[0].cover
        for _, nodes in forest.trees(make_slot_table(spark, "a")).collect()
    ]
    assert len(sample_sizes) == 40
    assert min(sample_sizes) == 1 < 2 < max(sample_sizes)
    assert (
        to_indexed_pandas(forest.predict(df))
        .prediction.between(100, 101, inclusive="neither")
        .all()
    )


def test_seeded_forest_is_deterministic_regardless_of_parallelism(spark):
    df = as_vectors(
        spark.range(2500).selectExpr(
            "id", "array(sin(id), cos(id)) AS features", "id % 9 AS label"
        )
    )
    predictions = []
    for cores in (2, 8):
        with patch.object(
            type(spark.sparkContext),
            "defaultParallelism",
            PropertyMock(return_value=cores),
        ):
            forest = Forest.fit(
                df.repartition(cores), "id", ForestSettings(trees=4, max_depth=3)
            )
        predictions.append(
            to_indexed_pandas(
                forest.predict(df).drop("features"), "id"
            ).prediction.tolist()
        )
    assert predictions[0] == predictions[1]


def test_training_partition_size_is_bounded_for_large_input(spark):
    df = as_vectors(
        spark.range(3_000_000).selectExpr(
            "id", "array(sin(id)) AS features", "id % 9 AS label"
        )
    )
    with patch.object(RandomForestRegressor, "fit", autospec=True) as mock_fit:
        mock_fit.return_value.toDebugString = ""
        Forest.fit(df, "id", ForestSettings())
    regressor, train_df = mock_fit.call_args.args
    partition_sizes = [
        size for _, size in train_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000_000
    assert max(partition_sizes) < 260_000
    assert not regressor.getCacheNodeIds()


@pytest.mark.parametrize(("width", "trees"), [(20_000, 110), (1, 20_000)])
def test_training_partitions_shrink_with_more_features_and_trees(spark, width, trees):
    vector = sparse_vector(width, array(col("id") % width), array(lit(1.0)))
    df = spark.range(60_000).withColumns({"features": vector, "label": col("id") % 9})
    with patch.object(RandomForestRegressor, "fit", autospec=True) as mock_fit:
        mock_fit.return_value.toDebugString = ""
        Forest.fit(df, "id", ForestSettings(trees=trees))
    partition_sizes = [
        size
        for _, size in mock_fit.call_args.args[1]
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) * 4 * (width + trees) < 300e6


def test_splitting_deep_levels_in_multiple_passes_produces_identical_trees(spark):
    features = array(*(sin(col("id") * frequency) for frequency in range(1, 11)))
    df = as_vectors(
        spark.range(900).withColumns({"features": features, "label": col("id") % 97})
    )
    with patch.object(
        RandomForestRegressor,
        "fit",
        autospec=True,
        side_effect=RandomForestRegressor.fit,
    ) as fit_spy:
        (model,) = Forest.fit(df, "id", ForestSettings()).models
    regressor, train_df = fit_spy.call_args.args
    assert regressor.getMaxMemoryInMB() <= 32
    high_memory_model = regressor.setMaxMemoryInMB(1024).fit(train_df)
    assert (
        model.toDebugString.splitlines()[1:]
        == high_memory_model.toDebugString.splitlines()[1:]
    )
