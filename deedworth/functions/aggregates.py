"""Aggregate expressions that safely handle constant and empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, sqrt, try_divide, var_pop, when

from deedworth.functions.cells import clamp


def varies(column: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Avoids variance, whose partial merges add rounding error."""
    return F.min(column) < F.max(column)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return try_divide(
        F.sum(value.cast("double") * weight), F.sum(when(value.isNotNull(), weight))
    )


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null in the same rows.

    The built-in ``corr`` raises a division error on a constant column in ANSI mode.
    """
    pearson_r = try_divide(covar_pop(x, y), sqrt(var_pop(x)) * sqrt(var_pop(y)))
    return when(varies(x) & varies(y), clamp(pearson_r, -1.0, 1.0))
