"""Explanation jobs: decompose forest predictions into exact additive feature attributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from deedworth.deeds import NUMERIC_FEATURES, ROW_ID
from deedworth.functions.aggregates import correlation
from deedworth.operators.feature_forest import FeatureForest
from deedworth.operators.forest import FEATURES, ForestSettings
from deedworth.operators.impute import fill_as_doubles, fit_means
from deedworth.operators.metrics import PREDICTION
from deedworth.operators.ordering import rank_features
from deedworth.operators.partitions import ensure_min_partitions
from deedworth.operators.profile import quantile_bands
from deedworth.operators.trees import explain_with_trees, predict_with_trees
from deedworth.plans.inputs import TrainingSet, raw_deeds, read_typed_deeds
from deedworth.sources.outputs import Output
from deedworth.sources.tables import read_table

EXPLANATION_FOREST_SETTINGS = ForestSettings(trees=100)
EXPLANATION_HOLDOUT_SEED = 0
NUM_TOP_FEATURES = 20


def stored_forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test deed prices with the forest in ``stored_trees``, including the standard deviation across trees."""
    trees = read_table(spark, data_dir, "stored_trees")
    return predict_with_trees(
        _prepare_stored_forest_inputs(spark, data_dir), ROW_ID, NUMERIC_FEATURES, trees
    )


def stored_forest_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each of the stored forest's test predictions into a base value and a Shapley value per feature."""
    trees = read_table(spark, data_dir, "stored_trees")
    return explain_with_trees(
        _prepare_stored_forest_inputs(spark, data_dir), ROW_ID, NUMERIC_FEATURES, trees
    ).drop(PREDICTION)


def _prepare_stored_forest_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the test deeds' numeric features, imputing nulls with the test mean, or 0 for an all-null column."""
    deeds = read_typed_deeds(spark, data_dir, "test")
    means = {
        name: mean or 0.0 for name, mean in fit_means(deeds, NUMERIC_FEATURES).items()
    }
    return ensure_min_partitions(
        fill_as_doubles(deeds, means).select(
            ROW_ID, array(*NUMERIC_FEATURES).alias(FEATURES)
        ),
        ROW_ID,
    )


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored forest's features by mean absolute attribution, with the spread and direction of their effect."""
    return _summarise_attributions(stored_forest_attributions(spark, data_dir)).drop(
        "mean_attribution"
    )


def attribution_by_value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored forest's attributions by feature and feature value decile."""
    bands = quantile_bands(
        stored_forest_attributions(spark, data_dir),
        "feature",
        "feature_value",
        "attribution",
    )
    renames = {
        f"{stat}_measure": f"{stat}_attribution" for stat in ("mean", "min", "max")
    }
    return bands.withColumnsRenamed({"rows": "deeds", **renames})


def explain_test_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = EXPLANATION_FOREST_SETTINGS,
) -> DataFrame:
    """Train a forest on the full training set and return each test deed's prediction and feature attributions."""
    deeds = ensure_min_partitions(raw_deeds(spark, data_dir, "test"), ROW_ID)
    training = TrainingSet.read(spark, data_dir).pinned()
    forest = FeatureForest.fit(training.rows, ROW_ID, training.encoder, settings)
    return forest.explain(training.preparation.transform(deeds), ROW_ID)


def explain_holdout_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = EXPLANATION_FOREST_SETTINGS,
) -> DataFrame:
    """Train a forest on 80% of the deeds, explain its holdout predictions, and rank the features.

    Writes each holdout deed's feature values and attributions to the ``attributions`` table.
    """
    training = TrainingSet.read(spark, data_dir).pinned()
    is_holdout = training.holdout(EXPLANATION_HOLDOUT_SEED)
    forest = FeatureForest.fit(
        training.rows.where(~is_holdout), ROW_ID, training.encoder, settings
    )
    attributions = forest.explain(
        ensure_min_partitions(training.rows.where(is_holdout), ROW_ID), ROW_ID
    )
    saved_attributions = (Output.at(spark, output_dir) / "attributions").write(
        attributions
    )
    base_value, mean_prediction = saved_attributions.agg(
        F.max("base_value"), avg(PREDICTION)
    ).first()
    return _summarise_attributions(saved_attributions).select(
        "feature",
        col("deeds").alias("holdout_rows"),
        "mean_abs_attribution",
        "mean_attribution",
        "direction",
        "place",
        (col("place") <= NUM_TOP_FEATURES).alias("is_top"),
        lit(base_value).alias("base_value"),
        lit(mean_prediction).alias("mean_prediction"),
    )


def _summarise_attributions(attributions: DataFrame) -> DataFrame:
    """Aggregate attributions by feature. ``direction`` is positive if higher values tend to raise the prediction."""
    attribution = col("attribution")
    summary = attributions.groupBy("feature").agg(
        count("*").alias("deeds"),
        avg(F.abs(attribution)).alias("mean_abs_attribution"),
        avg(attribution).alias("mean_attribution"),
        F.min(attribution).alias("min_attribution"),
        F.max(attribution).alias("max_attribution"),
        stddev_pop(attribution).alias("deviation"),
        correlation(col("feature_value"), attribution).alias("direction"),
    )
    return rank_features(summary, col("mean_abs_attribution"))
