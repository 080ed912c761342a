"""Tests for imputation, encoding, scaling and profiling, using DataFrames small enough to verify by hand."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedworth.operators import associate, profile
from deedworth.operators.encode import Encoder
from deedworth.operators.features import FeatureSpace
from deedworth.operators.impute import (
    GroupFill,
    Mode,
    fill_as_doubles,
    find_modes,
    fit_means,
    fit_modes,
)
from deedworth.operators.metrics import regression_metrics
from deedworth.operators.prepare import Preparation, PreprocessingConfig
from deedworth.operators.scale import Scaler
from deedworth.sources.local import create_local_df
from tests.compare import rows


def test_mode_breaks_ties_by_smallest_value(spark):
    large_int = 2**60
    data = [
        (large_int + 3, "\U0001f3e0", None),
        (large_int + 1, "～", None),
        (None, None, None),
        (None, None, None),
    ]
    df = create_local_df(spark, data, "whole bigint, text string, nothing double")
    assert find_modes(df, df.columns) == {
        "whole": Mode(large_int + 1, 1, 2),
        "text": Mode("～", 1, 2),
        "nothing": Mode(),
    }
    with pytest.raises(ValueError, match="nothing"):
        fit_modes(df, df.columns)


def test_imputed_mean_is_not_truncated_in_integer_column(spark):
    df = create_local_df(
        spark, [(1, None), (2, None), (None, None)], "whole int, nothing int"
    )
    assert rows(fill_as_doubles(df, fit_means(df, df.columns))) == [
        (1.0, None),
        (1.5, None),
        (2.0, None),
    ]


def test_fallback_mode_is_computed_after_group_mean_imputation(spark):
    data = [
        (0, 1, 10.0),
        (1, 1, 20.0),
        (2, 1, None),
        (3, 1, None),
        (4, 2, None),
        (5, None, None),
    ]
    df = create_local_df(spark, data, "id int, homes int, area double")
    imputed_df = (
        GroupFill.fit(df, "area", "homes")
        .transform(df, "id", origin="origin")
        .drop("homes")
    )
    origins = ["given", "given", "group_mean", "group_mean", "mode", "mode"]
    assert rows(imputed_df) == list(zip(range(6), [10, 20, 15, 15, 15, 15], origins))
    with pytest.raises(ValueError, match="area"):
        GroupFill.fit(df.where("area IS NULL"), "area", "homes")


@pytest.mark.parametrize(
    ("skip", "sources"),
    [(True, {"a": "f", "c": "f"}), (False, {"a": "f", "b": "f", "c": "f"})],
)
def test_skip_after_match_skips_next_column_for_current_feature(spark, skip, sources):
    df = create_local_df(
        spark, [(1, *"xxx")] * 3 + [(9, *"yyy")], "f int, a string, b string, c string"
    )
    assert Encoder.fit(df, [], skip_after_match=skip).sources == sources


def test_unique_constant_and_all_null_columns_are_one_hot_encoded(spark):
    df = spark.range(0, 200, 1, 7).selectExpr(
        "id",
        "sqrt(id) AS f",
        "0.1D AS flat",
        "string(id) AS unique",
        "'x' AS constant",
        "string(null) AS nothing",
    )
    encoder = Encoder.fit(df.withColumn("few", (col("id") % 3).cast("string")), ["id"])
    assert encoder.one_hot == {"unique": 200, "constant": 1, "nothing": 0, "few": 3}
    assert encoder.width == len(encoder.space().names) == 206


@pytest.mark.parametrize("count", [2, 40])
def test_null_and_unseen_categories_encode_as_zeros(spark, count):
    space = FeatureSpace(("id",), {"kind": tuple(f"k{i}" for i in range(count))})
    df = create_local_df(
        spark,
        [(1, "k0"), (2, f"k{count - 1}"), (3, None), (4, "K0")],
        "id int, kind string",
    )
    zeros = [0.0] * (count - 1)
    expected = [
        ([1.0, 1.0, *zeros],),
        ([2.0, *zeros, 1.0],),
        ([3.0, 0.0, *zeros],),
        ([4.0, 0.0, *zeros],),
    ]
    assert rows(space.index(df).select(space.vector())) == expected


def test_preprocessing_supports_custom_schema_and_save_load(spark, tmp_path):
    config = PreprocessingConfig(
        "id", "rent", ["rent"], ["rooms"], "size", "rooms", dropped=["note"]
    )
    schema = "id int, rooms int, size double, street string, note string, rent string"
    rentals = [
        (0, 1, 30.0, "a", "", "400"),
        (1, 1, 0.0, "a", "", "500"),
        (2, 0, 50.0, "a", "", "6e2"),
        (3, 5, 200.0, "b", "", "900"),
    ]
    train_df = create_local_df(spark, [*rentals, (4, 1, 40.0, "c", "", " -  ")], schema)
    fitted = Preparation.fit(train_df, config)
    fitted.save(str(tmp_path / "saved"))

    test_df = create_local_df(
        spark, [(0, None, None, "b", "", None), (1, 7, None, "c", "", None)], schema
    ).drop("rent")
    for preprocessor in (fitted, Preparation.load(spark, str(tmp_path / "saved"))):
        assert rows(preprocessor.transform(test_df)) == [
            (0, 1.0, 40.0, 5.0),
            (1, 7.0, 40.0, 2.0),
        ]
        assert preprocessor.labelled(train_df).count() == 4
    numeric_preprocessor = Preparation.fit(
        train_df, replace(config, dropped=["note", "street"])
    )
    assert rows(numeric_preprocessor.transform(test_df)) == [
        (0, 1.0, 40.0),
        (1, 7.0, 40.0),
    ]


def test_scaler_uses_population_stddev(spark):
    df = create_local_df(
        spark,
        [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)],
        "a int, flat double, nothing int",
    )
    scaled_df = Scaler.fit(df, df.columns).transform(df)
    assert rows(scaled_df) == [(None, 0.0, None), (-1.0, 0.0, None), (1.0, 0.0, None)]


def test_regression_metrics_for_poor_fit_and_constant_labels(spark):
    pairs = {
        "bad": [(1, 1), (2, 2), (3, 6)],
        "exact": [(0.1, 0.1)] * 7,
        "off": [(0.1, 0.1), (0.1, 1.1)],
    }
    df = create_local_df(
        spark,
        [(name, *pair) for name in pairs for pair in pairs[name]],
        "fit string, label double, prediction double",
    )
    metrics = regression_metrics(df, ["fit"]).select(
        "fit", "mae", "mse", F.round("r2", 9), F.round("correlation", 4)
    )
    assert rows(metrics) == [
        ("bad", 1, 3, -3.5, 0.9449),
        ("exact", 0, 0, 1, None),
        ("off", 0.5, 0.5, 0, None),
    ]
    assert rows(regression_metrics(df.limit(0))) == [(0, *[None] * 6)]


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(spark):
    df = spark.range(0, 90, 1, 7).selectExpr(
        "if(id < 45, 0.1D, id) AS a", "if(id < 45, id, null) AS b"
    )
    assert ("a", "b", 45, None) in rows(associate.pairwise_correlations(df, ["a", "b"]))
    assert rows(
        associate.fit_grouped_regressions(df, [], "a", "b").select(
            "rows", "slope", "correlation"
        )
    ) == [(45, None, None)]
    assert rows(
        associate.fit_grouped_regressions(df, [], "b", "a").select(
            "rows", "slope", "correlation"
        )
    ) == [(45, 0.0, None)]


def test_reports_list_columns_for_empty_input(spark):
    empty_df = create_local_df(spark, [], "area double, street string")
    assert rows(profile.profile_columns(empty_df, ["area"])) == [
        ("area", 0, 0, 0, None, None, None, None)
    ]
    assert rows(profile.estimate_distinct(empty_df, ["street"])) == [("street", 0, 0)]
    assert rows(profile.estimate_quantiles(empty_df, ["area"], [50])) == [
        ("area", 50, 0, None)
    ]
    assert rows(profile.estimate_modes(empty_df, ["street"])) == [
        ("street", 0, None, 0)
    ]
    assert rows(associate.correlation_ratios(empty_df, ["street"], "area")) == [
        ("street", 0, None)
    ]
    assert rows(profile.compare_distributions({"train": empty_df}, ["area"], 15)) == []
