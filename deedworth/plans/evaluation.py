"""Evaluation jobs: holdout splits and error metrics for candidate linear models and external valuers.

Each job fits all its candidates from one set of summary statistics and scores them in one additional pass.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, posexplode, sqrt

from deedworth.deeds import PRICE_RANGE, ROW_ID
from deedworth.functions.cells import clamp, unmarked_text
from deedworth.operators.associate import round_for_ranking
from deedworth.operators.clean import LABEL
from deedworth.operators.design import design_of
from deedworth.operators.linear import ridge
from deedworth.operators.linear_map import LinearMap
from deedworth.operators.lookup import Lookup
from deedworth.operators.metrics import (
    PREDICTION,
    METRICS,
    regression_metrics,
    rmse_where,
)
from deedworth.operators.ordering import add_row_number
from deedworth.operators.prepare import Preparation
from deedworth.operators.split import HOLDOUT_SEED, exact_holdout, stable_holdout
from deedworth.plans.inputs import (
    DEED_RECIPE,
    TrainingSet,
    read_labelled_deeds,
    raw_deeds,
    filter_valid_valuations,
)
from deedworth.plans.linear_models import fit_predict_ridge
from deedworth.session import run_concurrently
from deedworth.sources.local import create_local_df
from deedworth.sources.scratch import checkpoint
from deedworth.sources.tables import read_table, require_table

RIDGE_ALPHAS = (0.5, 5.0, 50.0, 500.0, 5_000.0, 50_000.0)
NUM_SELECTED_FEATURES = 10


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Hold out exactly 20% of the labelled deeds, rounded up. The split depends only on the seed and row ids."""
    labels = read_labelled_deeds(spark, data_dir).select(ROW_ID, LABEL)
    return labels.withColumn("is_holdout", exact_holdout(labels, ROW_ID, seed=seed))


def approx_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Hold out about 20% of the labelled deeds. Existing assignments stay stable as the table grows."""
    return read_labelled_deeds(spark, data_dir).select(
        ROW_ID, LABEL, stable_holdout(ROW_ID, seed=seed).alias("is_holdout")
    )


def ridge_penalty_sweep(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = RIDGE_ALPHAS
) -> DataFrame:
    """Evaluate each ridge penalty and flag the one with the lowest holdout RMSE."""
    training = TrainingSet.read(spark, data_dir).pinned()
    is_holdout = training.holdout()
    design = training.where(~is_holdout).design()
    models = design.ridge(alphas)
    fit_rows = design.moments.rows
    predictions = models.apply(training.rows, ROW_ID, "prices")
    scores = _compute_metrics(
        predictions,
        fit_rmse=rmse_where(~is_holdout),
        holdout_rmse=rmse_where(is_holdout),
    )
    weight_norms = (
        sqrt(F.sum(F.pow(col("weights")[index], 2))) for index in range(len(alphas))
    )
    _, best_alpha = min(
        (score.holdout_rmse, alpha) for alpha, score in zip(alphas, scores, strict=True)
    )
    rows = [
        (
            alpha,
            fit_rows,
            training.encoder.rows - fit_rows,
            score.fit_rmse,
            score.holdout_rmse,
            norm,
            alpha == best_alpha,
        )
        for alpha, score, norm in zip(
            alphas, scores, models.weights().agg(*weight_norms).first(), strict=True
        )
    ]
    schema = """
        alpha double, fit_rows bigint, holdout_rows bigint,
        fit_rmse double, holdout_rmse double, weight_norm double, is_best boolean
    """
    return create_local_df(spark, rows, schema)


def ridge_on_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ridge model's training error by number of principal components."""
    training = TrainingSet.read(spark, data_dir).pinned()
    pca = training.design().components()
    variance_ratios = dict(enumerate(pca.cumulative_shares, start=1))
    predictions = array(*(pca.ridge("scores", k) for k in variance_ratios))
    scores = _compute_metrics(
        pca.scores.apply(training.rows, ROW_ID, "scores").withColumn(
            "prices", predictions
        )
    )
    rows = [
        (k, variance_ratios[k], score.rmse, score.mae)
        for k, score in zip(variance_ratios, scores, strict=True)
    ]
    return create_local_df(
        spark, rows, "components int, cumulative_share double, rmse double, mae double"
    )


def feature_selection_curve(
    spark: SparkSession, data_dir: str, features: int = NUM_SELECTED_FEATURES
) -> DataFrame:
    """Compare feature selection by price correlation and by PCA contribution, refitting as each feature is added."""
    training = TrainingSet.read(spark, data_dir).pinned()
    design = training.design()

    def get_top_features(feature_scores: DataFrame, score: Column) -> list[str]:
        ranked = feature_scores.orderBy(
            round_for_ranking(score).desc_nulls_last(), "feature"
        )
        return [row.feature for row in ranked.limit(features).collect()]

    rankings = {
        "correlation": get_top_features(
            design.label_correlations(), F.abs("correlation")
        ),
        "contribution": get_top_features(
            design.components().contributions(), col("contribution")
        ),
    }
    feature_space = training.encoder.space(
        {name for top_features in rankings.values() for name in top_features}
    )
    moments = feature_space.moments(feature_space.index(training.rows))
    models = {
        (ranking, count, added_feature): ridge(moments, top_features[:count])
        for ranking, top_features in rankings.items()
        for count, added_feature in enumerate(top_features, start=1)
    }
    scores = _compute_metrics(
        LinearMap.of(spark, feature_space, list(models.values())).apply(
            training.rows, ROW_ID, "prices"
        )
    )
    rows = [
        (*step, score.rmse, score.mae)
        for step, score in zip(models, scores, strict=True)
    ]
    return create_local_df(
        spark,
        rows,
        "ranking string, feature_count int, added_feature string, rmse double, mae double",
    )


def outlier_rule_comparison(
    spark: SparkSession, data_dir: str, bounds: tuple[float, float] = PRICE_RANGE
) -> DataFrame:
    """Compare keeping, filtering and clipping price outliers before fitting, always scoring against actual prices."""
    training = TrainingSet.read(spark, data_dir).pinned()
    in_bounds = col(LABEL).between(*bounds)
    dfs_by_rule = {
        "keep": training.rows,
        "filter": training.rows.where(in_bounds),
        "clip": training.rows.withColumn(LABEL, clamp(col(LABEL), *bounds)),
    }
    designs = dict(
        zip(
            dfs_by_rule,
            run_concurrently(
                *(
                    partial(design_of, df, training.encoder)
                    for df in dfs_by_rule.values()
                )
            ),
        )
    )
    nonempty_rules = [rule for rule, design in designs.items() if design.moments.rows]
    predictions = training.rows
    for rule in nonempty_rules:
        predictions = designs[rule].ridge().apply(predictions, ROW_ID, rule)
    scores = (
        _compute_metrics(
            predictions.withColumn("prices", concat(*nonempty_rules)),
            inside_rmse=rmse_where(in_bounds),
        )
        if nonempty_rules
        else []
    )
    metrics = {
        rule: (score.rmse, score.mae, score.inside_rmse)
        for rule, score in zip(nonempty_rules, scores, strict=True)
    }
    report = [
        (rule, design.moments.rows, *metrics.get(rule, [None] * 3))
        for rule, design in designs.items()
    ]
    return create_local_df(
        spark,
        report,
        "outlier_rule string, fit_rows bigint, rmse double, mae double, inside_rmse double",
    )


def _compute_metrics(predictions: DataFrame, **extra_metrics: Column) -> list[Row]:
    """Return regression metrics for each model in the ``prices`` array column, in array order."""
    exploded = predictions.select(
        ROW_ID, LABEL, posexplode("prices").alias("model", PREDICTION)
    )
    scores = regression_metrics(exploded, ["model"], **extra_metrics)
    return sorted(scores.select("model", "rmse", "mae", *extra_metrics).collect())


def ridge_errors_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ridge model's mean error, MAE and RMSE by neighborhood."""
    deeds = raw_deeds(spark, data_dir)
    # Copy the neighborhood name to a separate column, since encoding may replace it with a number.
    with_place_name = deeds.withColumn("place_name", unmarked_text(col("neighborhood")))
    errors = regression_metrics(
        fit_predict_ridge(Preparation.fit(deeds, DEED_RECIPE), with_place_name),
        ["place_name"],
    )
    return errors.select(
        col("place_name").alias("neighborhood"),
        col("rows").alias("deeds"),
        "mean_error",
        "mae",
        "rmse",
    )


def read_recorded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(row_id, label)`` from the training table. Feeds reference its row ids, so there is no CSV fallback."""
    require_table(spark, data_dir, "deeds_train")
    return read_labelled_deeds(spark, data_dir).select(ROW_ID, LABEL)


def join_with_prices(valuations: DataFrame, prices: Lookup) -> DataFrame:
    """Inner-join already deduplicated valuations to each deed's ``label``, renaming ``estimate`` to ``prediction``."""
    joined = prices.attach(valuations, spread_by="valuation_id").dropna(subset=LABEL)
    return joined.withColumnRenamed("estimate", PREDICTION)


def valuer_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each external valuer's estimates against the actual prices, and rank the valuers by RMSE."""
    valuations = (
        filter_valid_valuations(read_table(spark, data_dir, "valuations"))
        .drop("issued_at")
        .distinct()
    )
    pairs = join_with_prices(
        valuations, Lookup.measure(read_recorded_prices(spark, data_dir), ROW_ID)
    )
    scores = regression_metrics(pairs, ["valuer"]).select(
        "valuer", col("rows").alias("pairs"), *METRICS
    )
    ranked = add_row_number(checkpoint(scores), ["rmse", "valuer"], "place")
    return ranked.withColumn("place", (col("place") + 1).cast("int"))
