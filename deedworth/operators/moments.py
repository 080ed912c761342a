"""Means and centred cross products, computed in a single distributed pass.

These are sufficient statistics for least squares, ridge, lasso, PCA and correlations. One pass therefore supports any
number of such models, and the amount of data collected to the driver does not grow with the row count.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from deedworth.operators.batches import as_array, coalesce_batches, to_lists, to_matrix
from deedworth.operators.partitions import get_max_summary_tasks

_CHUNK_ROWS = 50_000
_COLLECT_BYTES = 64 * 2**20
_PARTIAL_SCHEMA = "group bigint, rows bigint, mean array<double>, scatter array<double>"


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (the summed cross products of the centred columns)."""

    names: tuple[str, ...]
    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, names: Sequence[str]) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(
            tuple(names), 0, np.zeros(len(names)), np.zeros((len(names), len(names)))
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments (Chan, Golub and LeVeque, 1979). Constant columns keep exactly zero variance."""
        if not self.rows or not other.rows:
            return self if self.rows else other
        n = self.rows + other.rows
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.rows * other.rows / n)
        return Moments(
            self.names,
            n,
            self.mean + delta * (other.rows / n),
            self.scatter + other.scatter + correction,
        )

    def select(self, names: Sequence[str]) -> "Moments":
        """Return the moments of the given columns."""
        index_by_name = {name: index for index, name in enumerate(self.names)}
        indices = [index_by_name[name] for name in names]
        return Moments(
            tuple(names),
            self.rows,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation of each column, or 1 for a constant column."""
        sum_squares = self.scatter.diagonal()
        return np.where(sum_squares > 0, np.sqrt(sum_squares / max(self.rows, 1)), 1.0)

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either column is constant."""
        norms = np.sqrt(self.scatter.diagonal())
        norms = np.where(norms > 0, norms, np.nan)
        return np.clip(self.scatter / np.outer(norms, norms), -1.0, 1.0)

    def to_dict(self) -> dict:
        """Convert to a JSON-serialisable dict."""
        return {
            "names": self.names,
            "rows": self.rows,
            "mean": self.mean.tolist(),
            "scatter": self.scatter.tolist(),
        }

    @classmethod
    def from_dict(cls, data: Mapping) -> "Moments":
        """Deserialise the output of :meth:`to_dict`."""
        return cls(
            tuple(data["names"]),
            data["rows"],
            np.array(data["mean"]),
            np.array(data["scatter"]),
        )


# Takes a transposed chunk (one matrix row per table column) and yields (group ID, moments) pairs.
Kernel = Callable[[np.ndarray], Iterable[tuple[int, Moments]]]


def compute_moments(
    df: DataFrame,
    numeric_cols: Sequence[str],
    indicators: Mapping[str, Sequence[str]] | None = None,
) -> Moments:
    """Compute the moments of non-null numeric columns, followed by one-hot indicators.

    ``indicators`` maps each column of level indices (1-based; 0 for no level) to the names of its levels.
    """
    indicators = indicators or {}
    names = (
        *numeric_cols,
        *(name for levels in indicators.values() for name in levels),
    )
    kernel = partial(
        _moments_with_levels, [len(levels) for levels in indicators.values()]
    )
    return _aggregate_moments(
        df, as_array([*indicators, *numeric_cols]), kernel, [names]
    )[0]


def vector_moments(df: DataFrame, vector: Column, names: Sequence[str]) -> Moments:
    """Compute the moments of the elements of an ``array<double>`` column, labelled by ``names``."""
    return _aggregate_moments(
        df, vector, lambda values: [(0, _chunk_moments(values))], [tuple(names)]
    )[0]


def pairwise_moments(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], Moments]:
    """Compute the moments of each unordered pair of columns over the rows where both are non-null."""
    pairs = list(combinations_with_replacement(columns, 2))
    return dict(
        zip(
            pairs,
            _aggregate_moments(df, as_array(columns), _moments_by_pair, pairs),
            strict=True,
        )
    )


def _aggregate_moments(
    df: DataFrame, row: Column, kernel: Kernel, names: Sequence[tuple[str, ...]]
) -> list[Moments]:
    """Apply ``kernel`` to all rows and merge the partial moments by group ID, which is an index into ``names``.

    Each task merges its own chunks. The results are then tree-aggregated until they are small enough to collect.
    """

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            to_matrix(chunk.column(0)).T.copy()
            for chunk in coalesce_batches(batches, _CHUNK_ROWS)
        )
        return _encode(_merge(result for chunk in chunks for result in kernel(chunk)))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode(_merge(_decode(batches)))

    num_tasks = get_max_summary_tasks(df.sparkSession)
    partials_df = (
        df.select(row.alias("row"))
        .coalesce(num_tasks)
        .mapInArrow(compute_partials, _PARTIAL_SCHEMA)
    )
    bytes_per_task = sum(8 * len(columns) ** 2 for columns in names)
    while num_tasks > 1 and num_tasks * bytes_per_task > _COLLECT_BYTES:
        num_tasks = math.isqrt(num_tasks)
        # Repartition by source partition ID rather than content, so rounding differences on retry cannot reroute a row.
        shuffled_df = partials_df.withColumn(
            "task", spark_partition_id()
        ).repartitionById(num_tasks, col("task"))
        partials_df = shuffled_df.drop("task").mapInArrow(
            merge_partials, _PARTIAL_SCHEMA
        )
    merged = _merge(_decode(partials_df.toArrow().to_batches()))
    return [
        (
            replace(merged[group_id], names=columns)
            if group_id in merged
            else Moments.empty(columns)
        )
        for group_id, columns in enumerate(names)
    ]


def _merge(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
    merged = {}
    for group_id, moments in partials:
        merged[group_id] = merged[group_id] + moments if group_id in merged else moments
    return merged


def _encode(merged: Mapping[int, Moments]) -> Iterator[pa.RecordBatch]:
    for group_id, moments in merged.items():
        mean = to_lists(moments.mean.reshape(1, -1))
        scatter = to_lists(moments.scatter.reshape(1, -1))
        yield pa.record_batch(
            {
                "group": [group_id],
                "rows": [moments.rows],
                "mean": mean,
                "scatter": scatter,
            }
        )


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        for group_id, num_rows, mean, scatter in zip(*batch.columns, strict=True):
            matrix = scatter.values.to_numpy().reshape(len(mean), len(mean))
            yield group_id.as_py(), Moments(
                (), num_rows.as_py(), mean.values.to_numpy(), matrix
            )


def _moments_with_levels(
    widths: Sequence[int], chunk: np.ndarray
) -> Iterator[tuple[int, Moments]]:
    levels, values = np.split(chunk, [len(widths)])
    yield 0, _chunk_moments(values, levels.astype(np.int64), widths)


def _moments_by_pair(values: np.ndarray) -> Iterator[tuple[int, Moments]]:
    not_null = ~np.isnan(values)
    for group_id, (i, j) in enumerate(
        combinations_with_replacement(range(len(values)), 2)
    ):
        both_not_null = not_null[i] & not_null[j]
        if both_not_null.any():
            yield group_id, _chunk_moments(
                values[[i, j]].compress(both_not_null, axis=1)
            )


def _chunk_moments(
    values: np.ndarray, levels: Sequence[np.ndarray] = (), widths: Sequence[int] = ()
) -> Moments:
    """Compute one chunk's moments, aggregating indicator products by level to avoid building a one-hot matrix."""
    num_numeric, num_rows = values.shape
    # Averaging the offsets from the first row keeps the mean of a constant column exact.
    mean = values[:, 0] + (values - values[:, :1]).mean(axis=1)
    centred = values - mean[:, None]
    bounds = list(accumulate(widths, initial=num_numeric))
    spans = [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]
    frequencies = [
        np.bincount(level, minlength=width + 1)[1:] / num_rows
        for level, width in zip(levels, widths)
    ]

    scatter = np.empty((bounds[-1], bounds[-1]))
    scatter[:num_numeric, :num_numeric] = centred @ centred.T
    for level, width, span, frequency in zip(levels, widths, spans, frequencies):
        sums = np.array([np.bincount(level, column, width + 1) for column in centred])
        scatter[:num_numeric, span] = sums[:, 1:] - np.outer(
            sums.sum(axis=1), frequency
        )
        scatter[span, :num_numeric] = scatter[:num_numeric, span].T
    for a, b in combinations_with_replacement(range(len(levels)), 2):
        shape = (widths[a] + 1, widths[b] + 1)
        crosstab = np.bincount(
            levels[a] * shape[1] + levels[b], minlength=math.prod(shape)
        ).reshape(shape)
        scatter[spans[a], spans[b]] = crosstab[1:, 1:] - num_rows * np.outer(
            frequencies[a], frequencies[b]
        )
        scatter[spans[b], spans[a]] = scatter[spans[a], spans[b]].T
    return Moments((), num_rows, np.concatenate([mean, *frequencies]), scatter)
