"""A compact feature matrix for prepared data: numeric columns plus one level index per one-hot column."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
)

from deedworth.functions.literals import array_literal, quote_identifier
from deedworth.operators.batches import as_array, to_lists, to_matrix
from deedworth.operators.clean import LABEL
from deedworth.operators.linear import Linear
from deedworth.operators.moments import Moments, compute_moments
from deedworth.sources.local import create_local_df

# A square matrix over this many features takes 128 MB, small enough for a single task and a direct solver.
MAX_DENSE_WIDTH = 4096

# Up to this many levels, searching an array literal is faster than a broadcast join.
_MAX_LINEAR_SEARCH_LEVELS = 32


def indicator_name(
    column: Column | str = "column_name", category: Column | str = "category"
) -> Column:
    """Build the indicator name ``<column>_<category>``, using the category value verbatim."""
    return concat(column, lit("_"), category)


def evaluate_on_columns(model: Linear) -> Column:
    """Evaluate a linear model on numeric columns."""
    terms = [
        f"{weight!r}D * {quote_identifier(name)}"
        for name, weight in model.weights.items()
    ]
    return expr(" + ".join([f"{model.intercept!r}D", *terms]))


def evaluate_on_vectors(
    vector: Column, feature_names: Sequence[str], models: Sequence[Linear]
) -> Column:
    """Evaluate several linear models on a feature array, using one matrix multiplication per batch.

    Equivalent column expressions would generate a method too large for the JVM to compile.
    """
    weights = np.array(
        [[model.weights.get(name, 0.0) for model in models] for name in feature_names]
    )
    intercepts = np.array([model.intercept for model in models])

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        # Unlike BLAS, einsum sums every row in the same order, so identical rows get identical results.
        return to_lists(
            np.einsum("rf,fv->rv", to_matrix(vectors), weights) + intercepts
        )

    return multiply(vector)


@dataclass(frozen=True)
class FeatureSpace:
    """The numeric features, followed by one indicator per level of each one-hot column."""

    numeric: tuple[str, ...]
    levels: Mapping[str, tuple[str, ...]]

    @classmethod
    def collect(
        cls, numeric: Sequence[str], one_hot_cols: Iterable[str], levels_df: DataFrame
    ) -> "FeatureSpace":
        """Collect the levels of ``one_hot_cols`` from a ``(column_name, category)`` DataFrame.

        The caller must ensure that the levels fit on the driver.
        """
        levels_by_column = {column: [] for column in one_hot_cols}
        filtered_df = levels_df.where(
            col("column_name").isin(list(levels_by_column))
        ).select("column_name", "category")
        for column, category in sorted(filtered_df.collect()):
            levels_by_column[column].append(category)
        return cls(
            tuple(numeric),
            {
                column: tuple(categories)
                for column, categories in levels_by_column.items()
            },
        )

    @property
    def indicators(self) -> dict[str, list[str]]:
        """The names of each one-hot column's indicators."""
        return {
            column: [f"{column}_{level}" for level in levels]
            for column, levels in self.levels.items()
        }

    @property
    def names(self) -> list[str]:
        """The names of all features, in order."""
        return [
            *self.numeric,
            *(name for names in self.indicators.values() for name in names),
        ]

    def index(self, df: DataFrame) -> DataFrame:
        """Replace each one-hot category with its one-based level index, or 0 if it is null or unseen.

        The other methods expect input in this indexed form.
        """
        for column, levels in self.levels.items():
            if len(levels) <= _MAX_LINEAR_SEARCH_LEVELS:
                index = array_position(array_literal(levels, "string"), col(column))
            else:
                lookup_df = create_local_df(
                    df.sparkSession,
                    enumerate(levels, start=1),
                    "_number int, _level string",
                )
                df = df.join(broadcast(lookup_df), col(column) == col("_level"), "left")
                index = col("_number")
            df = df.withColumn(column, coalesce(index, lit(0)).cast("int")).drop(
                "_number", "_level"
            )
        return df

    def moments(self, df: DataFrame, label: str = LABEL) -> Moments:
        """Compute the moments of all features and a label."""
        return compute_moments(df, [label, *self.numeric], self.indicators)

    def vector(self) -> Column:
        """Assemble all features into an array column, in the order of :attr:`names`."""
        arrays = [as_array(self.numeric)]
        for column, levels in self.levels.items():
            # One-hot encode by slicing a zero-padded array so that its single 1 lands at the level's index.
            zeros = [0.0] * (len(levels) + 1)
            start = len(zeros) + 2 - col(column)
            arrays.append(
                F.slice(
                    array_literal([*zeros, 1.0, *zeros], "double"), start, len(levels)
                )
            )
        return concat(*arrays)
