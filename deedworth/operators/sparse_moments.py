"""Sparse covariances of any number of features, stored as DataFrames.

Indicators of the same column are mutually exclusive, and most pairs from different columns never co-occur either.
So only non-zero products are stored, and centring is applied later as a correction:

    covariance(a, b) = product(a, b) - share(a) * share(b)

``product`` is averaged over the rows and ``share`` is an indicator's mean. Numeric columns are centred first, so
their share is 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    element_at,
    inline,
    lit,
    sqrt,
    stack,
    try_divide,
    zeroifnull,
)

from deedworth.functions.cells import clamp
from deedworth.functions.literals import array_literal
from deedworth.operators.clean import LABEL
from deedworth.operators.features import indicator_name
from deedworth.operators.moments import compute_moments
from deedworth.operators.tables import blocked_cross_join, unpivot_categorical
from deedworth.sources.local import create_local_df
from deedworth.sources.scratch import checkpoint

_FEATURE_SCHEMA = """
    feature string, column_name string, category string,
    mean double, share double, variance double, label_covariance double
"""


@dataclass(frozen=True)
class SparseMoments:
    """Per-feature statistics in ``features``; off-diagonal ``(a, b, product)`` rows in ``products``, in both orders."""

    rows: int
    label_mean: float
    label_variance: float
    features: DataFrame
    products: DataFrame

    @classmethod
    def gather(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        label_col: str = LABEL,
    ) -> "SparseMoments":
        """Compute the moments of non-null numeric columns and of one indicator per category."""
        spark = df.sparkSession
        dense_moments = compute_moments(df, [*numeric_cols, label_col])
        num_rows = max(dense_moments.rows, 1)
        covariance = (dense_moments.scatter / max(dense_moments.rows, 1)).tolist()
        numeric_stats = [
            (
                name,
                None,
                None,
                dense_moments.mean[i],
                0.0,
                covariance[i][i],
                covariance[i][-1],
            )
            for i, name in enumerate(numeric_cols)
        ]
        numeric_products = [
            (numeric_cols[a], numeric_cols[b], covariance[a][b])
            for a, b in combinations(range(len(numeric_cols)), 2)
        ]

        indicator_covariances = array(
            *(
                F.sum(col(name) - mean) / num_rows
                for name, mean in zip(dense_moments.names, dense_moments.mean.tolist())
            )
        )
        unpivoted_df = unpivot_categorical(
            df, categorical_cols, keep=dense_moments.names
        ).dropna(subset="category")
        agg_exprs = (
            (count("*") / num_rows).alias("share"),
            indicator_covariances.alias("sums"),
        )
        share = col("share")
        levels_df = checkpoint(
            unpivoted_df.groupBy("column_name", "category").agg(*agg_exprs)
        )
        features_df = create_local_df(spark, numeric_stats, _FEATURE_SCHEMA).union(
            levels_df.select(
                indicator_name(),
                "column_name",
                "category",
                share,
                share,
                share * (1 - share),
                element_at("sums", -1),
            )
        )

        cross_terms = inline(
            arrays_zip(
                array_literal(numeric_cols, "string"),
                F.slice("sums", 1, len(numeric_cols)),
            )
        )
        products_df = create_local_df(
            spark, numeric_products, "a string, b string, product double"
        )
        products_df = products_df.union(levels_df.select(indicator_name(), cross_terms))
        if column_pairs := list(combinations(categorical_cols, 2)):
            indicator_names = (
                indicator_name(lit(column), column)
                for pair in column_pairs
                for column in pair
            )
            cooccurrences_df = df.select(
                stack(lit(len(column_pairs)), *indicator_names).alias("a", "b")
            ).dropna()
            products_df = products_df.union(
                cooccurrences_df.groupBy("a", "b").agg(count("*") / num_rows)
            )
        products_df = products_df.selectExpr(
            "stack(2, a, b, b, a) AS (a, b)", "product"
        )
        return cls(
            dense_moments.rows,
            float(dense_moments.mean[-1]),
            covariance[-1][-1],
            features_df,
            checkpoint(products_df),
        )

    def label_correlations(self) -> DataFrame:
        """Return ``(feature, correlation)`` with the label. The correlation is null if either is constant."""
        correlation = _correlation(
            col("label_covariance"), col("variance"), lit(self.label_variance)
        )
        return self.features.select("feature", correlation)

    def correlations(self) -> DataFrame:
        """Return ``(feature_a, feature_b, correlation)`` for each feature pair where ``feature_a < feature_b``."""
        join_sides = (
            self.features.select("feature", "share", "variance").toDF(
                side, f"share_{side}", f"variance_{side}"
            )
            for side in "ab"
        )
        pairs_df = (
            blocked_cross_join(*join_sides)
            .where("a < b")
            .join(self.products, ["a", "b"], "left")
        )
        covariance = zeroifnull("product") - col("share_a") * col("share_b")
        correlation = _correlation(covariance, col("variance_a"), col("variance_b"))
        return pairs_df.select(
            col("a").alias("feature_a"), col("b").alias("feature_b"), correlation
        )


def _correlation(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    ratio = try_divide(covariance, sqrt(variance_a) * sqrt(variance_b))
    return clamp(ratio, -1.0, 1.0).alias("correlation")
