"""Column expressions for documents, and Arrow wrappers for applying NumPy kernels to text columns."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    crc32,
    make_valid_utf8,
    xxhash64,
)

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

# Kernels use tens of bytes per character, so this slice size keeps their arrays in the CPU cache.
_SLICE_BYTES = 2**17
# A Python worker exceeds this object count only after importing a large library.
_GC_FREEZE_THRESHOLD = 20_000
# Amount of output a task buffers while it is still receiving input.
_MAX_BUFFER_BYTES = 96 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def _raise_mmap_threshold() -> None:
    """Allocate and free a large block so that malloc reuses memory for later arrays instead of calling mmap."""
    np.empty(2**24, np.uint8)


def slice_by_bytes(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``size`` bytes."""
    _raise_mmap_threshold()
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def valid_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences, which Spark strings may contain, with U+FFFD."""
    return make_valid_utf8(text)


def map_text(
    kernel: Callable[..., pa.Array],
    data_type: str,
    text: Column | str,
    *extra_cols: Column,
    size: int = _SLICE_BYTES,
) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` as an Arrow UDF, in slices of about ``size`` bytes of text."""
    limit_arrow_batch_size(SparkSession.active())

    def apply_kernel(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(array[rows] for array in arrays))
                for rows in slice_by_bytes(arrays[0], size)
            ]
        )

    return arrow_udf(apply_kernel, data_type)(valid_text(text), *extra_cols)


def map_batches(
    df: DataFrame, kernel: Callable[..., Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``kernel`` with ``mapInArrow``, tuned for jobs with many short tasks.

    Python workers run garbage collection after every task, and scanning objects from imported libraries takes about as
    long as a short task itself. Each worker therefore freezes them once; garbage from later tasks is still collected.

    Output is buffered because a worker socket that is full in both directions can hang on a dropped packet.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _raise_mmap_threshold()
        yield from _buffer_batches(kernel(batches))
        if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
            gc.collect()
            gc.freeze()

    return df.mapInArrow(process_partition, schema)


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _MAX_BUFFER_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine multiple kernel outputs into one Arrow struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and the text hash, to distinguish documents with null or duplicate ids."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
