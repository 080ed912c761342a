"""Helpers for processing Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate Spark's small batches into chunks of about ``target_rows`` rows to amortise kernel setup costs."""
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        pending_rows += batch.num_rows
        if pending_rows >= target_rows:
            yield pa.concat_batches(pending)
            pending, pending_rows = [], 0
    if pending_rows:
        yield pa.concat_batches(pending)


def as_array(columns: Sequence[Column | str]) -> Column:
    """Pack numeric columns into one array of doubles to minimise Arrow's per-row, per-field transfer overhead."""
    return array(*columns).cast("array<double>")


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Nulls become NaN."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // len(lists))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
