"""Evaluate multiple linear functions of the prepared features, such as candidate models or principal components."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, concat, lit

from deedworth.operators.batches import as_array
from deedworth.operators.features import (
    FeatureSpace,
    evaluate_on_vectors,
    indicator_name,
)
from deedworth.operators.linear import Linear
from deedworth.operators.lookup import CategoryLookup
from deedworth.sources.files import read_json, write_json
from deedworth.sources.local import create_local_df


@dataclass(frozen=True)
class LinearMap:
    """Linear functions stored as their numeric terms plus a lookup table with a weight array per one-hot indicator."""

    numeric: Sequence[Linear]
    levels: CategoryLookup

    @classmethod
    def of(
        cls, spark: SparkSession, space: FeatureSpace, functions: Sequence[Linear]
    ) -> "LinearMap":
        """Build a map from linear functions of the features in ``space``."""
        entries, sizes = [], {}
        for column, names in space.indicators.items():
            levels = space.levels[column]
            weights = [
                [func.weights.get(name, 0.0) for func in functions] for name in names
            ]
            entries += [(column, *entry) for entry in zip(levels, weights, strict=True)]
            variable_bytes = sum(
                len(level.encode()) + 8 * len(functions) for level in levels
            )
            sizes[column] = CategoryLookup.size_of(len(levels), variable_bytes)
        lookup_df = create_local_df(
            spark, entries, "column_name string, category string, value array<double>"
        )
        numeric = [
            Linear(
                {name: func.weights.get(name, 0.0) for name in space.numeric},
                func.intercept,
            )
            for func in functions
        ]
        return cls(numeric, CategoryLookup(lookup_df, sizes))

    def apply(self, prepared_df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the function outputs as an array column. Null and unseen categories contribute 0."""
        numeric_cols = list(self.numeric[0].weights)
        num_outputs = len(self.numeric)
        temp_cols = {column: f"_weights_{column}" for column in self.levels.size_bytes}
        zeros = array_repeat(lit(0.0), num_outputs)
        vector = concat(
            as_array(numeric_cols),
            *(coalesce(col, zeros) for col in temp_cols.values()),
        )
        names = [
            *numeric_cols,
            *(
                f"{col}[{index}]"
                for col in temp_cols.values()
                for index in range(num_outputs)
            ),
        ]
        funcs = [
            Linear(
                {
                    **func.weights,
                    **{f"{col}[{index}]": 1.0 for col in temp_cols.values()},
                },
                func.intercept,
            )
            for index, func in enumerate(self.numeric)
        ]
        joined_df = self.levels.attach(prepared_df, temp_cols, key)
        return joined_df.withColumn(
            output_col, evaluate_on_vectors(vector, names, funcs)
        ).drop(*temp_cols.values())

    def weights(self) -> DataFrame:
        """Return a ``(feature, weights)`` row for each feature, in the original feature units."""
        levels_df = self.levels.table
        numeric = [
            (name, [func.weights[name] for func in self.numeric])
            for name in self.numeric[0].weights
        ]
        numeric = create_local_df(
            levels_df.sparkSession, numeric, "feature string, weights array<double>"
        )
        return numeric.union(levels_df.select(indicator_name(), "value"))

    def save(self, path: str) -> None:
        """Write the map to a new directory."""
        self.levels.save(f"{path}/levels")
        functions = [vars(func) for func in self.numeric]
        write_json(
            self.levels.table.sparkSession,
            f"{path}/numeric.json",
            {"functions": functions},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearMap":
        """Load a saved map."""
        numeric = [
            Linear(**params)
            for params in read_json(spark, f"{path}/numeric.json")["functions"]
        ]
        return cls(numeric, CategoryLookup.load(spark, f"{path}/levels"))
