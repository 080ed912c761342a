"""Dimensionality reduction jobs: PCA of the prepared deeds and a binned 2D projection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    forall,
    get,
    least,
    lit,
    posexplode,
    size,
)

from deedworth.deeds import ROW_ID
from deedworth.functions.cells import is_finite
from deedworth.operators.associate import round_for_ranking
from deedworth.operators.clean import LABEL
from deedworth.operators.components import COMPONENT_COUNT, Components
from deedworth.operators.features import evaluate_on_vectors
from deedworth.operators.moments import vector_moments
from deedworth.operators.ordering import rank_features
from deedworth.operators.tables import union_tables
from deedworth.plans.inputs import TrainingSet, raw_deeds
from deedworth.sources.local import create_local_df
from deedworth.sources.scratch import checkpoint
from deedworth.sources.tables import read_table

VECTOR_LENGTH = 64
MAP_CELLS = 100


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top component's explained variance, ratio and cumulative ratio for the standardised features."""
    components = TrainingSet.read(spark, data_dir).design().components()
    variance_stats = zip(
        components.variances,
        components.shares,
        components.cumulative_shares,
        strict=True,
    )
    rows = [
        (component_no, *values)
        for component_no, values in enumerate(variance_stats, start=1)
    ]
    return create_local_df(
        spark,
        rows,
        "component int, component_variance double, variance_share double, cumulative_share double",
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loading of each prepared feature on each of the top principal components."""
    components = TrainingSet.read(spark, data_dir).design().components()
    loadings_df = components.loadings.select(
        "feature", posexplode("weights").alias("place", "loading")
    )
    return loadings_df.select(
        (col("place") + 1).alias("component"), "feature", "loading"
    )


def pca_feature_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the prepared features by their contribution to the top principal components."""
    contributions = (
        TrainingSet.read(spark, data_dir).design().components().contributions()
    )
    return rank_features(contributions, round_for_ranking("contribution"))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the training and test deeds onto ten principal components fitted on the training set."""
    training_set = TrainingSet.read(spark, data_dir).pinned()
    test_df = training_set.preparation.transform(raw_deeds(spark, data_dir, "test"))
    deeds = union_tables({"train": training_set.rows, "test": test_df})
    score_cols = (
        get("scores", index).alias(f"pc{index + 1}") for index in range(COMPONENT_COUNT)
    )
    return (
        training_set.design()
        .components()
        .scores.apply(deeds, ROW_ID, "scores")
        .select("dataset", ROW_ID, *score_cols)
    )


def pca_wide_vectors(
    spark: SparkSession, data_dir: str, length: int = VECTOR_LENGTH
) -> DataFrame:
    """Standardise the vectors in the ``embeddings`` table and project them onto ten principal components.

    Vectors are dropped if their size differs from ``length`` or they contain a null or non-finite element.
    """
    is_valid = (size("embedding") == length) & forall("embedding", is_finite)
    vectors_df = read_table(spark, data_dir, "embeddings").where(is_valid)
    vector_col = col("embedding").cast("array<double>")
    feature_names = [f"element_{index}" for index in range(length)]
    moments = vector_moments(vectors_df, vector_col, feature_names)
    if not moments.rows:
        return create_local_df(spark, [], "vec_id bigint, component int, score double")
    scores = evaluate_on_vectors(
        vector_col, feature_names, Components.fit(moments, feature_names).scores()
    )
    scores_df = vectors_df.select("vec_id", posexplode(scores).alias("place", "score"))
    return scores_df.select("vec_id", (col("place") + 1).alias("component"), "score")


def projection_map_2d(
    spark: SparkSession, data_dir: str, cells: int = MAP_CELLS
) -> DataFrame:
    """Project the unscaled features onto the top two components and return deed count and mean price per grid cell."""
    training_set = TrainingSet.read(spark, data_dir).pinned()
    scores_df = (
        training_set.design()
        .components(count=2, standardise=False)
        .scores.apply(training_set.rows, ROW_ID, "scores")
    )
    points_df = checkpoint(
        scores_df.selectExpr("scores[0] AS x", "scores[1] AS y", LABEL)
    )
    min_x, max_x, min_y, max_y = points_df.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()

    def bin_axis(axis: str, min_value: float, max_value: float) -> Column:
        bin_index = floor(
            cells * (col(axis) - min_value) / (max_value - min_value or 1.0)
        )
        return least(bin_index, lit(cells - 1)).cast("int").alias(f"cell_{axis}")

    grid = points_df.groupBy(bin_axis("x", min_x, max_x), bin_axis("y", min_y, max_y))
    return grid.agg(count("*").alias("deeds"), avg(LABEL).alias("mean_price"))
