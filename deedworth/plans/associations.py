"""Association jobs: correlations and categorical associations between columns and with the sale price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from deedworth.deeds import DESCRIPTORS, MEASURES, NUMERIC_COLUMNS, PRICE
from deedworth.operators import associate
from deedworth.operators.clean import LABEL
from deedworth.operators.ordering import rank_features
from deedworth.operators.sparse_moments import SparseMoments
from deedworth.operators.tables import unpivot_numeric, fill_missing_keys
from deedworth.plans.inputs import (
    TrainingSet,
    read_labelled_deeds,
    read_typed_deeds,
    with_sale_day,
)

# A feature is considered weak if its absolute correlation with the price is below this threshold.
WEAK_CORRELATION_THRESHOLD = 0.1

# The models treat district as numeric, but it is a nominal location code.
_NOMINAL_COLUMNS = ("district", *DESCRIPTORS)


def correlation_before_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric training columns, including price, before imputation or filtering."""
    return associate.pairwise_correlations(
        read_typed_deeds(spark, data_dir), NUMERIC_COLUMNS
    )


def correlation_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the price and all preprocessed features, including one-hot indicators."""
    training = TrainingSet.read(spark, data_dir).pinned()
    moments = SparseMoments.gather(
        training.rows, training.encoder.dense, list(training.encoder.one_hot)
    )
    sorted_pair = least("feature", lit(PRICE)), greatest("feature", lit(PRICE))
    return moments.correlations().union(
        moments.label_correlations().select(*sorted_pair, "correlation")
    )


def select_by_correlation(
    spark: SparkSession, data_dir: str, threshold: float = WEAK_CORRELATION_THRESHOLD
) -> DataFrame:
    """Rank the numeric columns and sale day by absolute correlation with the price, and flag those meeting ``threshold``."""
    candidates = [*MEASURES, "sale_day"]
    unpivoted_df = unpivot_numeric(
        with_sale_day(read_labelled_deeds(spark, data_dir)), candidates, keep=[LABEL]
    )
    regressions = associate.fit_grouped_regressions(
        unpivoted_df, ["column_name"], "value", LABEL
    )
    report = regressions.select(
        col("column_name").alias("feature"),
        col("rows").alias("pair_rows"),
        "correlation",
    )
    abs_correlation = F.abs("correlation")
    ranked_df = rank_features(
        fill_missing_keys(report, "feature", candidates, ["pair_rows"]), abs_correlation
    )
    return ranked_df.withColumn(
        "is_kept", coalesce(abs_correlation >= threshold, lit(False))
    )


def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uncertainty coefficient (Theil's U) for each ordered pair of categorical columns."""
    return associate.uncertainty_coefficients(
        read_typed_deeds(spark, data_dir), _NOMINAL_COLUMNS
    )


def category_price_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation ratio (eta) between each categorical column and the price."""
    return associate.correlation_ratios(
        read_labelled_deeds(spark, data_dir), _NOMINAL_COLUMNS, LABEL
    )


def area_slope_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on floor area per neighborhood to estimate the marginal price per square foot at a fixed location."""
    deeds = read_labelled_deeds(spark, data_dir).dropna(subset="neighborhood")
    regressions = associate.fit_grouped_regressions(
        deeds, ["neighborhood"], "gross_sqft", LABEL
    )
    return regressions.drop("mean_x").withColumnRenamed("rows", "deeds")
