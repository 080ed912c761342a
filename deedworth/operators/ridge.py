"""Ridge regression on numeric columns and any number of one-hot indicators.

Indicator weights are stored in a DataFrame, so neither fitting nor scoring requires them to fit on one machine.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedworth.operators.clean import LABEL
from deedworth.operators.design import DenseDesign, SparseDesign
from deedworth.operators.encode import Encoder
from deedworth.operators.features import (
    MAX_DENSE_WIDTH,
    FeatureSpace,
    evaluate_on_columns,
    indicator_name,
)
from deedworth.operators.linear import INTERCEPT, RIDGE_ALPHA, Linear
from deedworth.operators.linear_map import LinearMap
from deedworth.operators.lookup import CategoryLookup
from deedworth.operators.metrics import PREDICTION
from deedworth.operators.sparse_moments import SparseMoments
from deedworth.operators.tables import unpivot_categorical
from deedworth.operators.wide_ridge import solve_with_wide_column
from deedworth.sources.files import read_json, write_json
from deedworth.sources.local import create_local_df
from deedworth.sources.scratch import checkpoint


@dataclass(frozen=True)
class RidgeModel:
    """A linear function of the numeric columns, plus a weight for the category in each one-hot column."""

    numeric: Linear
    level_weights: CategoryLookup

    @classmethod
    def fit(
        cls, prepared_df: DataFrame, encoder: Encoder, alpha: float = RIDGE_ALPHA
    ) -> "RidgeModel":
        """Fit on all features that ``encoder`` produces, without scaling them."""
        return cls._solve(
            prepared_df,
            encoder.dense,
            encoder.one_hot,
            encoder.codes.table,
            alpha,
            MAX_DENSE_WIDTH,
        )[0]

    @classmethod
    def fit_one_hot(
        cls,
        df: DataFrame,
        key: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        alpha: float = RIDGE_ALPHA,
        matrix_width: int = MAX_DENSE_WIDTH,
    ) -> tuple["RidgeModel", float]:
        """Fit on non-null numeric columns and one indicator per category. Return the model and its objective value."""
        levels_df = checkpoint(
            unpivot_categorical(df, categorical_cols).dropna().distinct()
        )
        cardinalities = dict(levels_df.groupBy("column_name").count().collect())
        model, objective = cls._solve(
            df, numeric_cols, cardinalities, levels_df, alpha, matrix_width
        )
        return model, (
            model.objective(df, key, alpha) if objective is None else objective
        )

    @classmethod
    def _solve(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        cardinalities: Mapping[str, int],
        levels_df: DataFrame,
        alpha: float,
        max_width: int,
    ) -> tuple["RidgeModel", float | None]:
        """Use the cheapest solver that the column cardinalities allow. All three produce the same weights."""
        narrow_cols, wide_cols = [], []
        for column in sorted(
            cardinalities, key=lambda name: (cardinalities[name], name)
        ):
            fits_dense = (
                len(numeric_cols)
                + sum(cardinalities[name] for name in narrow_cols)
                + cardinalities[column]
                <= max_width
            )
            (narrow_cols if fits_dense else wide_cols).append(column)
        if len(wide_cols) > 1:
            return (
                cls._of(
                    SparseDesign(
                        SparseMoments.gather(df, numeric_cols, list(cardinalities))
                    ).ridge([alpha])
                ),
                None,
            )
        spark = df.sparkSession
        space = FeatureSpace.collect(numeric_cols, narrow_cols, levels_df)
        if not wide_cols:
            return (
                cls._of(
                    DenseDesign(spark, space, space.moments(space.index(df))).ridge(
                        [alpha]
                    )
                ),
                None,
            )
        linear_model, wide_weights, objective = solve_with_wide_column(
            df, space, wide_cols[0], alpha
        )
        model = cls._of(LinearMap.of(spark, space, [linear_model]))
        return cls(model.numeric, model.level_weights.union(wide_weights)), objective

    @classmethod
    def _of(cls, linear_map: LinearMap) -> "RidgeModel":
        weights_df = linear_map.levels.table.withColumn("value", col("value")[0])
        return cls(linear_map.numeric[0], replace(linear_map.levels, table=weights_df))

    def predict(
        self, prepared_df: DataFrame, key: str, output_col: str = PREDICTION
    ) -> DataFrame:
        """Add a prediction column. Null or unseen categories contribute 0."""
        return self.level_weights.add_to(
            prepared_df.withColumn(output_col, evaluate_on_columns(self.numeric)),
            output_col,
            key,
        )

    def objective(
        self, prepared_df: DataFrame, key: str, alpha: float = RIDGE_ALPHA
    ) -> float:
        """Return the sum of squared errors plus ``alpha`` times the sum of squared weights, excluding the intercept."""
        errors_df = self.predict(prepared_df, key).select(
            F.pow(col(PREDICTION) - col(LABEL), 2).alias("term")
        )
        penalties_df = (
            self.weights()
            .where(col("feature") != INTERCEPT)
            .select(alpha * F.pow("weight", 2))
        )
        return errors_df.union(penalties_df).agg(F.sum("term")).first()[0]

    def weights(self) -> DataFrame:
        """Return ``(feature, weight)`` for every feature and for the intercept."""
        levels_df = self.level_weights.table
        numeric_df = create_local_df(
            levels_df.sparkSession,
            self.numeric.terms(),
            "feature string, weight double",
        )
        return numeric_df.union(levels_df.select(indicator_name(), "value"))

    def save(self, path: str) -> None:
        """Write the model to an unused directory."""
        self.level_weights.save(f"{path}/level_weights")
        write_json(
            self.level_weights.table.sparkSession,
            f"{path}/numeric.json",
            vars(self.numeric),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RidgeModel":
        """Load a saved model."""
        numeric_model = Linear(**read_json(spark, f"{path}/numeric.json"))
        return cls(numeric_model, CategoryLookup.load(spark, f"{path}/level_weights"))
