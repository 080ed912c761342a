"""Closed-form ridge regression with one high-cardinality ("wide") column whose indicators do not fit in a dense matrix.

The remaining ("narrow") columns are solved for directly after eliminating the wide column from the normal equations
(a Schur complement). Its one-hot indicators are mutually exclusive, so each of its weights can be computed from sums
over that category's rows alone.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode_outer,
    isnotnull,
    lit,
    struct,
    when,
    zip_with,
)

from deedworth.functions.literals import array_literal
from deedworth.operators.batches import as_array, to_matrix
from deedworth.operators.clean import LABEL
from deedworth.operators.features import FeatureSpace
from deedworth.operators.impute import fit_means
from deedworth.operators.linear import Linear
from deedworth.operators.lookup import CategoryLookup
from deedworth.operators.partitions import get_max_summary_tasks
from deedworth.sources.scratch import checkpoint

_PRODUCTS_PER_STEP = 2**22


def solve_with_wide_column(
    df: DataFrame, space: FeatureSpace, wide_column: str, alpha: float
) -> tuple[Linear, CategoryLookup, float]:
    """Return the linear model for the narrow features in ``space``, the wide column's weights and the objective value."""
    means = fit_means(df, [LABEL, *space.numeric])
    centred_df = space.index(df).withColumns(
        {name: col(name) - mean for name, mean in means.items()}
    )
    narrow_model, category_weights, objective = _solve_centred(
        centred_df, space, wide_column, alpha
    )
    intercept_offset = means[LABEL] - sum(
        narrow_model.weights[name] * means[name] for name in space.numeric
    )
    return (
        Linear(narrow_model.weights, narrow_model.intercept + intercept_offset),
        category_weights,
        objective,
    )


def _solve_centred(
    df: DataFrame, space: FeatureSpace, wide_column: str, alpha: float
) -> tuple[Linear, CategoryLookup, float]:
    """Solve jointly for the narrow features and one wide column.

    Each row is a vector of the label, a constant 1 and the numeric features, followed by the narrow one-hot
    indicators. The indicators are stored sparsely, as the indices of their non-zero entries.
    """
    dense_columns = [col(LABEL), lit(1.0), *(col(name) for name in space.numeric)]
    size = 2 + len(space.names)
    index_columns, offset = [], len(dense_columns) - 1
    for column, levels in space.levels.items():
        # Null categories map to a sentinel index past the end, which is sliced off afterwards.
        index_columns.append(
            when(col(column) > 0, col(column) + offset).otherwise(size)
        )
        offset += len(levels)
    indices = array(*index_columns).cast("array<int>")

    vectors = df.select(
        lit(1.0),
        as_array(dense_columns),
        indices,
        array_literal([1] * len(index_columns), "bigint"),
    )
    category_sums = checkpoint(
        _sum_by_category(df, wide_column, dense_columns, indices, alpha)
    )
    vectors = vectors.union(
        category_sums.select(-col("shrinkage"), "dense", "slots", "counts")
    )
    gram = _sum_partition_outer_products(
        vectors.toDF("weight", "dense", "slots", "counts"), size + 1
    )[:size, :size]

    penalty = np.r_[0.0, np.full(size - 2, alpha)]
    solution = np.linalg.solve(gram[1:, 1:] + np.diag(penalty), gram[1:, 0])
    residual_coefs = np.r_[1.0, -solution]
    narrow_model = Linear(
        dict(zip(space.names, solution[1:].tolist(), strict=True)), float(solution[0])
    )
    objective = float(residual_coefs @ gram @ residual_coefs + penalty @ solution**2)
    return (
        narrow_model,
        _compute_category_weights(
            category_sums, wide_column, residual_coefs.tolist(), len(dense_columns)
        ),
        objective,
    )


def _compute_category_weights(
    category_sums: DataFrame,
    wide_column: str,
    residual_coefs: Sequence[float],
    dense_size: int,
) -> CategoryLookup:
    """Compute each category's weight as the sum of its residuals times its shrinkage factor."""
    coefs = array_literal([*residual_coefs, 0.0], "double")
    dense_term = sum(col("dense")[i] * residual_coefs[i] for i in range(dense_size))
    sparse_terms = zip_with(
        "slots", "counts", lambda index, count: coefs[index] * count
    )
    weight = aggregate(sparse_terms, dense_term, lambda acc, x: acc + x) * col(
        "shrinkage"
    )
    weights_df = category_sums.select(
        lit(wide_column).alias("column_name"), "category", weight.alias("value")
    )
    return CategoryLookup.measure(checkpoint(weights_df))


def _sum_by_category(
    df: DataFrame,
    wide_column: str,
    dense_columns: Sequence[Column],
    indices: Column,
    alpha: float,
) -> DataFrame:
    """Sum the row vectors per category and compute ``shrinkage`` as ``1 / (row count + alpha)``.

    Indices are counted before ``collect_list``, so even a heavily skewed category lists each index only once.
    """
    df = df.withColumn("category", col(wide_column).cast("string")).dropna(
        subset="category"
    )
    dense_sums = df.groupBy("category").agg(
        (1 / (F.count("*") + alpha)).alias("shrinkage"),
        as_array([F.sum(column) for column in dense_columns]).alias("dense"),
    )
    index_counts = (
        df.select("category", explode_outer(indices).alias("slot"))
        .groupBy("category", "slot")
        .count()
    )
    entries = collect_list(when(isnotnull("slot"), struct("slot", "count")))
    sparse_sums = index_counts.groupBy("category").agg(
        entries["slot"].alias("slots"), entries["count"].alias("counts")
    )
    return dense_sums.join(sparse_sums.hint("merge"), "category")


def _sum_partition_outer_products(vectors: DataFrame, size: int) -> np.ndarray:
    """Return the weighted sum of the vectors' outer products. At most ``size**2`` entries are collected to the driver."""
    coalesced_df = vectors.coalesce(get_max_summary_tasks(vectors.sparkSession))
    partial_sums = coalesced_df.mapInArrow(
        partial(_task_outer_products, size), "cell bigint, value double"
    )
    entries = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((size, size))
    upper.flat[entries["cell"].to_numpy()] = entries["value"].to_numpy()
    return upper + np.triu(upper, 1).T


def _task_outer_products(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one partition's weighted outer products and yield the non-zero entries of the upper triangle."""
    gram = np.zeros((size, size))
    for batch in batches:
        weights = batch["weight"].to_numpy()
        dense = to_matrix(batch["dense"])
        indices, counts = (
            batch[name].flatten().to_numpy().astype(np.int64)
            for name in ("slots", "counts")
        )
        lengths = batch["slots"].value_lengths().to_numpy()
        weighted = dense.T * weights
        gram[: len(weighted), : len(weighted)] += weighted @ dense
        for i, values in enumerate(weighted):
            gram[i] += np.bincount(indices, values.repeat(lengths) * counts, size)

        # Sparse vectors with the same number of entries form a 2D array, so their products can be vectorised.
        offsets = lengths.cumsum() - lengths
        for length in np.unique(lengths).tolist():
            row_indices = np.flatnonzero(lengths == length)
            for chunk in np.array_split(
                row_indices, 1 + len(row_indices) * length**2 // _PRODUCTS_PER_STEP
            ):
                positions = offsets[chunk, None] + np.arange(length)
                flat_indices = (
                    indices[positions][:, :, None] * size
                    + indices[positions][:, None, :]
                )
                products = (weights[chunk, None] * counts[positions])[
                    :, :, None
                ] * counts[positions][:, None, :]
                np.add.at(gram.reshape(-1), flat_indices.ravel(), products.ravel())
    flat_indices = np.flatnonzero(np.triu(gram))
    yield pa.record_batch({"cell": flat_indices, "value": gram.flat[flat_indices]})
