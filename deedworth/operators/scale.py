"""Standardisation of numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from deedworth.functions.aggregates import varies


@dataclass(frozen=True)
class Scaler:
    """Subtracts each column's mean and divides by its *population* standard deviation.

    MLlib's ``StandardScaler`` uses the sample standard deviation and cannot skip nulls. Here nulls are preserved, a
    constant column is only centred, and a column with no non-null values at fit time becomes null.
    """

    centre_and_scale: Mapping[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute each column's mean and standard deviation, ignoring nulls."""
        agg_exprs = (
            struct(varies(name), avg(name), stddev_pop(name), F.min(name))
            for name in columns
        )
        centre_and_scale = {}
        for name, (has_variance, mean, stddev, min_value) in zip(
            columns, df.agg(*agg_exprs).first(), strict=True
        ):
            centre_and_scale[name] = (
                (mean, stddev) if has_variance and stddev else (min_value, 1.0)
            )
        return cls(centre_and_scale)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardised values."""
        scaled_exprs = {
            name: (col(name).cast("double") - lit(centre)) / scale
            for name, (centre, scale) in self.centre_and_scale.items()
        }
        return df.withColumns(scaled_exprs)
