"""Measures of association between columns: correlations, linear regressions and their categorical counterparts."""

import math
from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    lit,
    log,
    sqrt,
    stack,
    try_divide,
    var_pop,
    when,
)

from deedworth.functions.aggregates import correlation, varies
from deedworth.operators.moments import pairwise_moments
from deedworth.operators.tables import unpivot_categorical, fill_missing_keys
from deedworth.session import temporary_settings
from deedworth.sources.local import create_local_df

_RANKING_DECIMALS = 9
# Each task counts values and value pairs in a hash table, using about 100 bytes per cell if all are distinct.
_CELLS_PER_TASK = 4_000_000


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, pair_rows, correlation)`` for each ordered pair, using pairwise-complete rows."""
    pair_stats = {}
    for (col_a, col_b), moments in pairwise_moments(df, columns).items():
        value = float(moments.correlations()[0, 1])
        pair_stats[col_a, col_b] = pair_stats[col_b, col_a] = (
            moments.rows,
            None if math.isnan(value) else value,
        )
    rows = [
        (col_a, col_b, *pair_stats[col_a, col_b])
        for col_a in columns
        for col_b in columns
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, pair_rows bigint, correlation double",
    )


def round_for_ranking(score: Column | str) -> Column:
    """Round a score so that floating-point summation order cannot break ties."""
    return F.round(score, _RANKING_DECIMALS)


def fit_grouped_regressions(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` for each group.

    Returns ``(*group_cols, rows, mean_x, slope, intercept, correlation)``, ignoring rows where ``x`` or ``y`` is null.
    The last three columns are null if ``x`` is constant. A constant ``y`` gives a slope of 0 and a null correlation.
    """
    raw_slope = when(varies(y), try_divide(covar_pop(x, y), var_pop(x))).otherwise(0.0)
    slope = when(varies(x), raw_slope)
    return (
        df.dropna(subset=[x, y])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("rows"),
            avg(x).alias("mean_x"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            correlation(col(x), col(y)).alias("correlation"),
        )
    )


def correlation_ratios(
    df: DataFrame, categorical_cols: Sequence[str], measure: str
) -> DataFrame:
    """Return ``(column_name, categories, correlation_ratio)`` for each categorical column.

    The ratio is the square root of the fraction of variance explained by the categories, or null if ``measure`` is
    constant. Null counts as a category.
    """
    mean, total_ss = df.agg(
        avg(measure), when(varies(measure), var_pop(measure) * count(measure))
    ).first()
    deviation = avg(col(measure) - lit(mean))
    explained = (
        unpivot_categorical(df, categorical_cols, keep=[measure])
        .groupBy("column_name", "category")
        .agg((count("*") * deviation * deviation).alias("between"))
    )
    ratio = (
        least(sqrt(F.sum("between") / total_ss), lit(1.0))
        if total_ss
        else lit(None).cast("double")
    )
    ratios = explained.groupBy("column_name").agg(
        count("*").alias("categories"), ratio.alias("correlation_ratio")
    )
    return fill_missing_keys(ratios, "column_name", categorical_cols, ["categories"])


def uncertainty_coefficients(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, value_pairs, uncertainty)`` for each ordered pair of distinct columns.

    ``uncertainty`` is Theil's U: the fraction of the entropy of ``column_a`` explained by ``column_b``. It is
    null if ``column_a`` has fewer than two categories. Null counts as a category.
    """
    entropies = _compute_entropies(df, columns)
    rows = []
    for col_a, col_b in permutations(columns, 2):
        (
            (cardinality_a, entropy_a),
            (cardinality_b, entropy_b),
            (pair_count, joint_entropy),
        ) = (
            entropies.get(frozenset(names), (0, 0.0))
            for names in ([col_a], [col_b], [col_a, col_b])
        )
        if cardinality_a < 2:
            uncertainty = None
        else:
            uncertainty = (
                1.0
                if pair_count == cardinality_b
                else min(
                    max((entropy_a + entropy_b - joint_entropy) / entropy_a, 0.0), 1.0
                )
            )
        rows.append((col_a, col_b, pair_count, uncertainty))
    return create_local_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, value_pairs bigint, uncertainty double",
    )


def _compute_entropies(
    df: DataFrame, columns: Sequence[str]
) -> dict[frozenset[str], tuple[int, float]]:
    """Compute the distinct count and entropy of every column and column pair in a single query."""
    subsets = [*((name,) for name in columns), *combinations(columns, 2)]
    string_cols = {name: col(name).cast("string") for name in columns}
    stack_args = []
    for index, names in enumerate(subsets):
        stack_args += [
            lit(index),
            string_cols[names[0]],
            string_cols[names[1]] if names[1:] else lit(""),
        ]
    # Pre-aggregate duplicate rows before expanding each row once per subset.
    distinct_rows = df.groupBy(*columns).agg(count("*").alias("_rows"))
    stacked = distinct_rows.select(
        "_rows",
        stack(lit(len(subsets)), *stack_args).alias("subset", "first", "second"),
    )
    counts = stacked.groupBy("subset", "first", "second").agg(
        F.sum("_rows").alias("rows")
    )
    # Group by frequency to sum a few exact products instead of millions of tiny terms.
    by_frequency = counts.groupBy("subset", "rows").agg(count("*").alias("values"))
    row_count = col("rows") * col("values")
    entropy = log(F.sum(row_count)) - F.sum(row_count * log("rows")) / F.sum(row_count)
    summary = by_frequency.groupBy("subset").agg(F.sum("values"), entropy)
    # Set the partition count explicitly: Spark would size tasks by the shuffled rows, ignoring the expansion by stack.
    spark = df.sparkSession
    num_partitions = max(
        math.ceil(df.count() * len(subsets) / _CELLS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        return {
            frozenset(subsets[index]): (cardinality, value)
            for index, cardinality, value in summary.collect()
        }
