"""Compare the linear price models against reference least-squares solutions on the full feature matrix."""

import random

import numpy as np
import pandas as pd
import pytest

from deedworth.deeds import CATEGORICALS, NUMERIC_FEATURES
from deedworth.plans import closings, linear_models
from deedworth.plans.inputs import raw_deeds
from deedworth.sources.outputs import Output
from tests import awkward_tables, brute_force
from tests.compare import assert_close, to_indexed_pandas


def test_ridge_weights(spark, data_dir, train):
    weights = to_indexed_pandas(
        linear_models.ridge_coefficients(spark, data_dir), "feature"
    ).weight
    assert_close(weights, brute_force.ridge(train.features, train.label), rtol=1e-8)


def test_training_report(spark, data_dir, train):
    test = brute_force.PreparedData(brute_force.read_deeds(data_dir, "test"))
    expected_dims = [*train.features.shape, *test.features.shape]
    predictions = brute_force.predict(
        brute_force.ridge(train.features, train.label), train.features
    )
    report = to_indexed_pandas(
        linear_models.ridge_training_report(spark, data_dir)
    ).iloc[0]
    assert (
        report[["train_rows", "train_features", "test_rows", "test_features"]].tolist()
        == expected_dims
    )
    assert_close(
        report[4:], brute_force.scores(predictions, train.label).drop("correlation")
    )


def test_saved_model_scores_test_set(spark, data_dir, train):
    features = train.apply(brute_force.read_deeds(data_dir, "test"))
    predictions = to_indexed_pandas(
        linear_models.ridge_train_save_score(spark, data_dir), "row_id"
    ).prediction
    assert_close(
        predictions,
        brute_force.predict(brute_force.ridge(train.features, train.label), features),
        atol=0.01,
    )


def test_rescoring_replaces_predictions_without_training_data(
    spark, awkward_dir, tmp_path
):
    initial = to_indexed_pandas(
        linear_models.ridge_train_save_score(spark, awkward_dir, str(tmp_path)),
        "row_id",
    ).prediction
    output = Output(spark, str(tmp_path))
    linear_models.score_with_saved_model(
        raw_deeds(spark, awkward_dir, "test").where("row_id < 0"), output
    )
    assert_close(
        to_indexed_pandas((output / "predictions").read(), "row_id").prediction,
        initial[initial.index < 0],
        rtol=0,
        atol=0,
    )


def test_scoring_error_names_missing_column(spark, tmp_path):
    deeds = awkward_tables.make_deeds(random.Random(1), 30)
    awkward_tables.write_table(
        tmp_path, "deeds_train", awkward_tables.make_deed_table(deeds)
    )
    awkward_tables.write_table(
        tmp_path,
        "deeds_test",
        awkward_tables.make_deed_table(deeds, "test").drop_columns("zip_code"),
    )
    with pytest.raises(ValueError, match="lacks these columns: zip_code"):
        linear_models.ridge_train_save_score(spark, str(tmp_path))


def test_least_squares_fitted_prices(spark, data_dir, train):
    fitted = to_indexed_pandas(
        linear_models.least_squares_fit(spark, data_dir), "row_id"
    )
    expected = brute_force.predict(
        brute_force.ridge(train.features, train.label, alpha=0), train.features
    )
    assert_close(
        fitted, pd.DataFrame({"label": train.label, "prediction": expected}), atol=0.01
    )


def test_lasso_satisfies_kkt_conditions(spark, data_dir, train):
    features = brute_force.standardise(train.features)
    path = to_indexed_pandas(
        linear_models.lasso_path(spark, data_dir), "alpha", "feature"
    )
    for alpha in linear_models.LASSO_ALPHAS:
        weights = path.weight[alpha]
        residual = train.label - train.label.mean() - features @ weights
        neg_gradient = features.T @ residual / len(residual)
        assert (neg_gradient.abs() <= alpha * (1 + 1e-4)).all()
        assert_close(
            neg_gradient[weights != 0],
            alpha * np.sign(weights[weights != 0]),
            rtol=1e-4,
        )
        np.testing.assert_allclose(
            path.objective[alpha],
            (residual**2).mean() / 2 + alpha * weights.abs().sum(),
            1e-9,
        )
    assert (path.weight[1_000_000] == 0).any()
    assert path.objective.is_monotonic_increasing


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "awkward_dir"])
def test_wide_ridge_converges_to_zero_gradient(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train = brute_force.PreparedData(brute_force.read_deeds(data_dir))
    numeric_features = brute_force.standardise(
        train.cleaned[list(NUMERIC_FEATURES)]
    ).fillna(0)
    indicators = pd.concat(
        [name + "_" + train.cleaned[name].dropna() for name in CATEGORICALS]
    )
    result = to_indexed_pandas(
        linear_models.ridge_wide_one_hot(spark, data_dir), "feature"
    )
    weights = result.weight.drop("(intercept)")

    categorical_term = (
        indicators.map(weights)
        .groupby("row_id")
        .sum()
        .reindex(numeric_features.index, fill_value=0)
    )
    residual = (
        train.label
        - result.weight["(intercept)"]
        - numeric_features @ weights[numeric_features.columns]
        - categorical_term
    )
    neg_gradient = pd.concat(
        [
            numeric_features.T @ residual,
            residual[indicators.index].groupby(indicators.to_numpy()).sum(),
        ]
    )
    assert_close(neg_gradient, 0.5 * weights, atol=1e-9 * residual.abs().sum())
    assert abs(residual.sum()) < 1e-9 * residual.abs().sum()
    np.testing.assert_allclose(
        result.objective, (residual**2).sum() + 0.5 * (weights**2).sum(), 1e-9
    )


def test_prediction_drift_between_train_and_test_fitted_preprocessing(
    spark, data_dir, train
):
    deeds = brute_force.read_deeds(data_dir, "test")
    weights = brute_force.ridge(train.features, train.label)
    test_features = brute_force.PreparedData(deeds).features
    fill_values = {
        name: train.means[name] if name in train.codes else 0.0
        for name in train.features
        if name not in test_features
    }
    train_stats_preds = brute_force.predict(weights, train.apply(deeds))
    test_stats_preds = brute_force.predict(weights, test_features.assign(**fill_values))
    neighborhood = brute_force.typed(deeds).neighborhood.fillna("(missing)")
    drift = test_stats_preds - train_stats_preds
    expected = {
        "deeds": drift.groupby(neighborhood).size(),
        "mean_train_price": train_stats_preds.groupby(neighborhood).mean(),
        "mean_own_price": test_stats_preds.groupby(neighborhood).mean(),
        "mean_drift": drift.groupby(neighborhood).mean(),
        "mean_abs_drift": drift.abs().groupby(neighborhood).mean(),
        "max_abs_drift": drift.abs().groupby(neighborhood).max(),
    }
    result = linear_models.preparation_price_drift(spark, data_dir).fillna(
        {"neighborhood": "(missing)"}
    )
    assert_close(
        to_indexed_pandas(result, "neighborhood"), pd.DataFrame(expected), atol=0.01
    )


def test_error_metrics_against_closing_prices(spark, data_dir, train):
    prices = brute_force.closing_prices(data_dir)
    features = train.apply(brute_force.read_deeds(data_dir, "test"))
    predictions = {
        "baseline": to_indexed_pandas(
            linear_models.single_feature_baseline(spark, data_dir), "row_id"
        ).prediction,
        "ridge": brute_force.predict(
            brute_force.ridge(train.features, train.label), features
        ),
    }
    expected = pd.DataFrame(
        {
            model: brute_force.scores(predicted, prices)
            for model, predicted in predictions.items()
        }
    ).T
    assert_close(
        to_indexed_pandas(closings.errors_against_closings(spark, data_dir), "model"),
        expected.assign(scored_rows=len(prices)),
    )


def test_retraining_adds_labelled_deeds_idempotently(spark, data_dir, tmp_path):
    prices = brute_force.closing_prices(data_dir)
    added_deeds = (
        brute_force.read_deeds(data_dir, "test")
        .loc[prices.index]
        .assign(sale_price=prices.map(repr))
    )
    combined = brute_force.PreparedData(
        pd.concat([brute_force.read_deeds(data_dir), added_deeds], ignore_index=True)
    )
    expected = brute_force.ridge(combined.features, combined.label).to_frame("weight")
    for _ in range(2):
        result = to_indexed_pandas(
            closings.retrain_with_closings(spark, data_dir, str(tmp_path)), "feature"
        )
        assert_close(
            result,
            expected.assign(fit_rows=len(combined.label), added_rows=len(added_deeds)),
        )


def test_retraining_upserts_price_corrections(spark, tmp_path):
    deeds = awkward_tables.make_deeds(random.Random(3), 60)
    output_dir = tmp_path / "output"
    batches = {
        "first": [(1, 0, "100", 5), (2, 3, "200", 5), (3, 6, "300", 5)],
        "second": [
            (4, 0, "150", 6),
            (5, 3, " -  ", 6),
            (6, 6, "1", 4),
            (7, 9, "400", 6),
        ],
        "third": [(8, 3, "250", 5)],
    }
    for name, notices in batches.items():
        awkward_tables.write_table(
            tmp_path / name, "deeds_train", awkward_tables.make_deed_table(deeds)
        )
        awkward_tables.write_table(
            tmp_path / name, "deeds_test", awkward_tables.make_deed_table(deeds, "test")
        )
        awkward_tables.write_table(
            tmp_path / name, "closing_prices", awkward_tables.make_notice_table(notices)
        )
        assert (
            closings.retrain_with_closings(spark, str(tmp_path / name), str(output_dir))
            .first()
            .added_rows
            == 3
        )
    assert len((Output(spark, str(output_dir)) / "base_deeds").versions()) == 1
    stored_df = (Output(spark, str(output_dir)) / "closed_deeds").read()
    assert to_indexed_pandas(stored_df, "row_id").sale_price.to_dict() == {
        0: "150",
        3: " -  ",
        6: "300",
        9: "400",
    }
