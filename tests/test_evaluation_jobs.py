"""Test holdout splits, and check linear model comparisons against reference models refitted on row-level data."""

import math

import numpy as np
import pandas as pd
import pytest

from deedworth.plans import evaluation
from tests import brute_force
from tests.compare import assert_close, to_indexed_pandas


def ridge_scores(features: pd.DataFrame, label: pd.Series) -> pd.Series:
    return brute_force.scores(
        brute_force.predict(brute_force.ridge(features, label), features), label
    )[["rmse", "mae"]]


def test_holdout_contains_exactly_one_fifth_of_rows(train, is_holdout):
    assert is_holdout.index.equals(train.label.index)
    assert is_holdout.sum() == math.ceil(len(train.label) / 5)


@pytest.mark.parametrize(
    "job", [evaluation.holdout_split, evaluation.approx_holdout_split]
)
def test_holdout_is_uniform_across_districts_and_row_ids(spark, data_dir, job):
    split = to_indexed_pandas(job(spark, data_dir), "row_id")
    deeds = brute_force.typed(brute_force.read_deeds(data_dir)).loc[split.index]
    assert split.label.equals(deeds.sale_price)
    for group_keys in (deeds.district, np.arange(len(split)) * 10 // len(split)):
        holdout_stats = split.is_holdout.groupby(group_keys).agg(["mean", "size"])
        assert (
            (holdout_stats["mean"] - 0.2).abs() <= 2 / np.sqrt(holdout_stats["size"])
        ).all()


def test_penalty_sweep(spark, data_dir, train, is_holdout):
    expected = {}
    for alpha in evaluation.RIDGE_ALPHAS:
        weights = brute_force.ridge(
            train.features[~is_holdout], train.label[~is_holdout], alpha
        )
        predicted = brute_force.predict(weights, train.features)
        expected[alpha] = {
            "fit_rows": (~is_holdout).sum(),
            "holdout_rows": is_holdout.sum(),
            "fit_rmse": brute_force.scores(predicted, train.label[~is_holdout]).rmse,
            "holdout_rmse": brute_force.scores(predicted, train.label[is_holdout]).rmse,
            "weight_norm": np.linalg.norm(weights.drop("(intercept)")),
        }
    expected_df = pd.DataFrame(expected).T.assign(
        is_best=lambda df: df.index == df.holdout_rmse.idxmin()
    )
    assert_close(
        to_indexed_pandas(evaluation.ridge_penalty_sweep(spark, data_dir), "alpha"),
        expected_df,
    )


def test_ridge_on_components(spark, data_dir, train):
    features = brute_force.standardise(train.features)
    loadings, variance_ratios = brute_force.components(features)
    expected = pd.DataFrame(
        {
            count: ridge_scores(features @ loadings.loc[:, :count], train.label)
            for count in loadings
        }
    ).T
    result = to_indexed_pandas(
        evaluation.ridge_on_components(spark, data_dir), "components"
    )
    assert_close(result, expected.assign(cumulative_share=variance_ratios.cumsum()))


def test_feature_selection_curve(spark, data_dir, train):
    loadings, variance_ratios = brute_force.components(
        brute_force.standardise(train.features)
    )
    importances = {
        "correlation": train.features.corrwith(train.label).abs(),
        "contribution": loadings**2 @ variance_ratios,
    }
    result = to_indexed_pandas(
        evaluation.feature_selection_curve(spark, data_dir), "ranking", "feature_count"
    )
    for ranking, importance in importances.items():
        top_features = (
            importance.round(9).sort_values(ascending=False, kind="stable").index[:10]
        )
        expected = {
            count: ridge_scores(train.features[top_features[:count]], train.label)
            for count in range(1, 11)
        }
        assert result.added_feature[ranking].tolist() == top_features.tolist()
        assert_close(result.loc[ranking, ["rmse", "mae"]], pd.DataFrame(expected).T)


def test_outlier_rules(spark, data_dir, train):
    inliers = train.label[train.label.between(100, 5e9)]
    expected = {}
    for rule, label in {
        "keep": train.label,
        "filter": inliers,
        "clip": train.label.clip(100, 5e9),
    }.items():
        predicted = brute_force.predict(
            brute_force.ridge(train.features.loc[label.index], label), train.features
        )
        overall_scores = brute_force.scores(predicted, train.label)[["rmse", "mae"]]
        expected[rule] = {
            "fit_rows": len(label),
            **overall_scores,
            "inside_rmse": brute_force.scores(predicted, inliers).rmse,
        }
    assert_close(
        to_indexed_pandas(
            evaluation.outlier_rule_comparison(spark, data_dir), "outlier_rule"
        ),
        pd.DataFrame(expected).T,
    )


def test_outlier_rule_without_training_rows_has_null_scores(spark, awkward_dir):
    result = to_indexed_pandas(
        evaluation.outlier_rule_comparison(spark, awkward_dir, bounds=(1e12, 2e12)),
        "outlier_rule",
    )
    assert result.fit_rows["filter"] == 0
    assert result.rmse.isna().to_dict() == {
        "clip": False,
        "filter": True,
        "keep": False,
    }
    assert result.inside_rmse.isna().all()


def test_errors_by_neighborhood(spark, data_dir, train):
    error = (
        brute_force.predict(
            brute_force.ridge(train.features, train.label), train.features
        )
        - train.label
    )
    expected = error.groupby(train.cleaned.neighborhood.fillna("(missing)")).agg(
        deeds="size",
        mean_error="mean",
        mae=lambda errors: errors.abs().mean(),
        rmse=lambda errors: (errors**2).mean() ** 0.5,
    )
    result = evaluation.ridge_errors_by_neighborhood(spark, data_dir).fillna(
        "(missing)"
    )
    assert_close(to_indexed_pandas(result, "neighborhood"), expected, atol=0.01)
