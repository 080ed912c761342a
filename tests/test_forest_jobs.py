"""Tests for random forest jobs, covering holdout accuracy and model invariants."""

import math
import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from deedworth.deeds import NUMERIC_FEATURES
from deedworth.operators.forest import ForestSettings
from deedworth.plans import evaluation, explanations, submitting
from deedworth.plans.inputs import TrainingSet
from deedworth.sources.outputs import Output
from tests import awkward_tables, brute_force
from tests.compare import assert_close, to_indexed_pandas

SMALL_FOREST = ForestSettings(trees=6, max_depth=4)


def test_large_materialized_training_set_has_bounded_partition_size(spark):
    preprocessor = SimpleNamespace(encoder=SimpleNamespace(rows=1_500_000))
    materialized_df = (
        TrainingSet(preprocessor, spark.range(0, 1_500_000, 1, 2).toDF("row_id"))
        .pinned()
        .rows
    )
    partition_sizes = [
        size
        for _, size in materialized_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_500_000
    assert max(partition_sizes) < 260_000


def test_forest_submission_correlates_with_closing_prices(spark, medium_dir):
    train = brute_force.PreparedData(brute_force.read_deeds(medium_dir))
    test = brute_force.read_deeds(medium_dir, "test")
    result = to_indexed_pandas(
        submitting.forest_submission(spark, medium_dir), "row_id"
    )
    assert result.index.equals(test.index)
    assert result.file_row.tolist() == list(range(len(test)))
    assert result.prediction.between(train.label.min(), train.label.max()).all()
    assert (
        result.prediction.groupby(test.astype(str).apply(tuple, axis=1)).nunique() == 1
    ).all()
    assert (
        brute_force.rank_correlation(
            result.prediction, brute_force.closing_prices(medium_dir)
        )
        >= 0.5
    )


def test_best_model_is_refitted_on_full_training_set(spark, tmp_path):
    """The synthetic prices are linear in floor area, so least squares must be selected and fit them exactly."""
    deeds = [
        deed | {"gross_sqft": str(500 + size), "sale_price": str(9000 * size + 7)}
        for size, deed in enumerate(awkward_tables.make_deeds(random.Random(5), 300))
    ]
    awkward_tables.write_table(
        tmp_path, "deeds_train", awkward_tables.make_deed_table(deeds)
    )
    awkward_tables.write_table(
        tmp_path, "deeds_test", awkward_tables.make_deed_table(deeds[:40], "test")
    )
    output = Output(spark, str(tmp_path / "output"))
    result = to_indexed_pandas(
        submitting.best_model_submission(
            spark, str(tmp_path), output.path, SMALL_FOREST
        ),
        "row_id",
    )
    report = output.read_report()
    assert set(result.model) == {report["model"]} == {"linear"}
    assert set(result.holdout_rmse) == {min(report["holdout_rmse"].values())}
    assert result.file_row.tolist() == list(range(40))
    assert_close(
        result.prediction,
        pd.Series({deed["row_id"]: deed["sale_price"] for deed in deeds[:40]}),
        atol=0.01,
    )
    assert report["r2"] == pytest.approx(1)


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def explained_dir(request) -> str:
    """Return a data directory with tables small enough to compute Shapley values by brute force."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored_forest(explained_dir) -> tuple[str, pd.DataFrame]:
    """Return a data directory and the brute-force Shapley values for its stored forest."""
    data_dir = explained_dir
    features = brute_force.typed(brute_force.read_deeds(data_dir, "test"))[
        list(NUMERIC_FEATURES)
    ]
    features = features.fillna(features.mean()).rename_axis(columns="feature")
    attributions, base_value = brute_force.shapley_values(
        brute_force.read_trees(data_dir), features
    )
    columns = {
        "feature_value": features.stack(),
        "attribution": attributions.stack(),
        "base_value": base_value,
    }
    return data_dir, pd.DataFrame(columns).rename_axis(["row_id", "feature"])


def test_stored_forest_attributions_are_shapley_values(spark, stored_forest):
    data_dir, expected = stored_forest
    assert_close(
        to_indexed_pandas(
            explanations.stored_forest_attributions(spark, data_dir),
            "row_id",
            "feature",
        ),
        expected,
        rtol=1e-12,
    )


def test_attribution_summary(spark, stored_forest):
    data_dir, reference = stored_forest
    attributions = reference.attribution.unstack()
    values = reference.feature_value.unstack()
    used_features = attributions.columns[attributions.nunique() > 1]
    expected = pd.DataFrame(
        {
            "deeds": attributions.count(),
            "mean_abs_attribution": attributions.abs().mean(),
            "min_attribution": attributions.min(),
            "max_attribution": attributions.max(),
            "deviation": attributions.std(ddof=0),
            "direction": attributions[used_features].corrwith(values[used_features]),
            "place": attributions.abs().mean().rank(ascending=False),
        }
    )
    assert_close(
        to_indexed_pandas(explanations.attribution_summary(spark, data_dir), "feature"),
        expected,
        rtol=1e-12,
    )


def test_attribution_bands(spark, stored_forest):
    data_dir, reference = stored_forest
    values = reference.feature_value.groupby("feature")
    binned = reference.assign(
        band=(10 * (values.rank(method="min") - 1) // values.transform("size")).astype(
            int
        )
    )
    expected = binned.groupby(["feature", "band"]).agg(
        deeds=("attribution", "size"),
        **{f"{stat}_value": ("feature_value", stat) for stat in ("min", "max")},
        **{
            f"{stat}_attribution": ("attribution", stat)
            for stat in ("mean", "min", "max")
        },
    )
    assert_close(
        to_indexed_pandas(
            explanations.attribution_by_value_band(spark, data_dir), "feature", "band"
        ),
        expected,
    )


def test_base_value_and_attributions_sum_to_prediction(spark, explained_dir, small_dir):
    train = brute_force.PreparedData(brute_force.read_deeds(explained_dir))
    features = train.apply(brute_force.read_deeds(explained_dir, "test"))
    result = to_indexed_pandas(
        explanations.explain_test_predictions(spark, explained_dir), "row_id", "feature"
    )
    attributions = result.attribution.unstack()
    predictions = result.prediction.groupby("row_id").first()
    assert_close(result.feature_value.unstack(), features)
    assert result.base_value.nunique() == 1
    assert_close(
        result.base_value.iloc[0] + attributions.sum(axis=1), predictions, rtol=1e-10
    )
    assert predictions.between(train.label.min(), train.label.max()).all()
    # In the edge-case dataset, a few randomly assigned price outliers mask the effect of floor area.
    if explained_dir == small_dir:
        assert attributions.gross_sqft.corr(features.gross_sqft) > 0


def test_holdout_feature_importance_ranking(spark, explained_dir, small_dir, tmp_path):
    train = brute_force.PreparedData(brute_force.read_deeds(explained_dir))
    is_holdout = to_indexed_pandas(
        evaluation.holdout_split(spark, explained_dir, seed=0), "row_id"
    ).is_holdout
    result = to_indexed_pandas(
        explanations.explain_holdout_forest(spark, explained_dir, str(tmp_path)),
        "feature",
    )
    written = to_indexed_pandas(
        (Output(spark, str(tmp_path)) / "attributions").read(), "row_id", "feature"
    )
    assert_close(written.feature_value.unstack(), train.features[is_holdout])
    assert_close(
        result.mean_abs_attribution, written.attribution.unstack().abs().mean()
    )
    assert (result.holdout_rows == math.ceil(len(is_holdout) / 5)).all()
    assert (
        result.place.tolist()
        == result.mean_abs_attribution.rank(method="first", ascending=False).tolist()
    )
    assert result.is_top.equals(result.place <= 20)
    np.testing.assert_allclose(
        result.base_value + result.mean_attribution.sum(), result.mean_prediction, 1e-10
    )
    if explained_dir == small_dir:
        assert result.direction["gross_sqft"] > 0
