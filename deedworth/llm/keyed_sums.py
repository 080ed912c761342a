"""Utilities for shuffling large numbers of small records by 64-bit hash key.

Storing such records as Spark rows costs several times their size, so tasks pack them into one binary value per key
range.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedworth.llm.arrays import KeyIndex, Ragged
from deedworth.llm.columns import map_batches
from deedworth.llm.text import to_utf8
from deedworth.operators.batches import coalesce_batches

REQUEST_SCHEMA = "range int, block bigint, keys binary, payload binary"

_RECORDS_PER_RANGE = 2**20
# Starting a Python task costs about as much as streaming a million records through it.
_RECORDS_PER_SCAN = 2**23
# A request identifies its row by an offset of this many bits within a block. The block is stored once per packed row.
_ROW_OFFSET_BITS = 12
# Pack the lookup table this many rows at a time, since a Spark batch would leave only a few records per binary value.
_SHUFFLE_BATCH_ROWS = 2**17


def pack(rows: Ragged) -> pa.Array:
    """Serialise each row's values into a single binary value."""
    buffers = (rows.offsets * rows.values.itemsize, rows.values.view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(rows), [None, *map(pa.py_buffer, buffers)]
    ).cast(pa.binary())


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | type) -> Ragged:
    """Deserialise the output of :func:`pack` back into rows."""
    data = to_utf8(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return Ragged(data.values.view(dtype), data.offsets // np.dtype(dtype).itemsize)


def choose_range_count(spark: SparkSession, num_records: int) -> int:
    """Choose enough key ranges to use every core and keep each range small."""
    return max(
        num_records // _RECORDS_PER_RANGE + 1, spark.sparkContext.defaultParallelism
    )


def coalesce_scan(df: DataFrame, num_records: int) -> DataFrame:
    """Coalesce a table scan to a multiple of the core count, with partitions large enough to amortise task startup."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(num_cores * (num_records // (num_cores * _RECORDS_PER_SCAN) + 1))


def assign_key_ranges(keys: np.ndarray, num_ranges: int) -> np.ndarray:
    """Return the range id of each key. Range ids are non-decreasing in key order."""
    return ((keys >> 32) * num_ranges >> 32).astype(np.min_scalar_type(num_ranges))


def pack_requests(
    rows: np.ndarray, keys: np.ndarray, num_ranges: int
) -> pa.RecordBatch:
    """Pack (row number, key) pairs into a ``REQUEST_SCHEMA`` batch. Ascending row numbers pack most compactly."""
    return _pack_by_range(
        keys,
        rows.astype(np.uint16) & 2**_ROW_OFFSET_BITS - 1,
        rows >> _ROW_OFFSET_BITS,
        num_ranges,
    )


def sum_matches(requests: DataFrame, table: DataFrame, num_ranges: int) -> DataFrame:
    """Join ``requests`` from :func:`pack_requests` to ``table`` on ``key``, and sum its other columns by ``row``.

    The results are partial sums of type double: a row may have several, which the caller must aggregate. Each task
    holds one key range of the table in memory and streams the requests, no matter how many of them have the same key.
    """
    value_cols = [name for name in table.columns if name != "key"]
    # Treat an entry's doubles as one opaque value so they are moved together.
    dtype = np.dtype(f"V{8 * len(value_cols)}")

    def pack_table(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _SHUFFLE_BATCH_ROWS):
            values = np.column_stack(
                [batch[name].to_numpy() for name in value_cols]
            ).astype(np.float64, copy=False)
            keys = batch["key"].to_numpy().astype(np.uint64)
            yield _pack_by_range(
                keys, values.view(dtype).ravel(), np.full(len(keys), -1), num_ranges
            )

    def sum_by(
        groups: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        encoded = pa.array(groups).dictionary_encode()
        cols = entries.view(np.float64).reshape(-1, len(value_cols)).T
        group_indices = encoded.indices.to_numpy().astype(np.int64)
        return encoded.dictionary.to_numpy(), [
            np.bincount(group_indices, col).astype(np.float64) for col in cols
        ]

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table_batches, index = [], None
        for batch in batches:
            first_request = np.count_nonzero(batch["block"].to_numpy() < 0)
            if index is None:
                table_batches.append(batch[:first_request])
                if first_request == len(batch):
                    continue
                packed = pa.Table.from_batches(table_batches)
                keys, sums = sum_by(
                    unpack(packed["keys"], np.uint64).values,
                    unpack(packed["payload"], dtype).values,
                )
                index = KeyIndex(keys)
                totals = np.column_stack(sums).view(dtype).ravel()
            request_batch = batch[first_request:]
            key_indices = index.find(unpack(request_batch["keys"], np.uint64).values)
            row_offsets = unpack(request_batch["payload"], np.uint16).where(
                key_indices >= 0
            )
            matched_values = row_offsets.with_values(
                totals.take(key_indices.compress(key_indices >= 0))
            )
            # Copy so that the output does not keep the whole request batch in memory.
            blocks = request_batch["block"].to_numpy().copy()
            yield pa.record_batch(
                {
                    "block": blocks,
                    "places": pack(row_offsets),
                    "answers": pack(matched_values),
                }
            )

    def sum_by_row(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offsets = unpack(batch["places"], np.uint16)
            rows = (
                np.repeat(
                    batch["block"].to_numpy() << _ROW_OFFSET_BITS, row_offsets.lengths
                )
                + row_offsets.values
            )
            rows, sums = sum_by(rows, unpack(batch["answers"], dtype).values)
            yield pa.record_batch([rows, *sums], ["row", *value_cols])

    # Packed table rows use block -1 so that they sort ahead of all requests.
    inputs = (
        map_batches(table, pack_table, REQUEST_SCHEMA)
        .union(requests)
        .repartitionById(num_ranges, F.col("range"))
    )
    matches = map_batches(
        inputs.sortWithinPartitions("block"),
        look_up,
        "block bigint, places binary, answers binary",
    )
    schema = ", ".join(["row bigint", *(f"{name} double" for name in value_cols)])
    return map_batches(matches.repartition("block"), sum_by_row, schema)


def _pack_by_range(
    keys: np.ndarray, payload: np.ndarray, blocks: np.ndarray, num_ranges: int
) -> pa.RecordBatch:
    """Sort records by key range and pack each run with the same range and block into one row."""
    range_ids = assign_key_ranges(keys, num_ranges)
    order = np.argsort(range_ids, kind="stable")
    range_ids = range_ids.take(order)
    blocks = blocks.take(order)
    is_start = np.ones(len(order), bool)
    is_start[1:] = (range_ids[1:] != range_ids[:-1]) | (blocks[1:] != blocks[:-1])
    starts = np.flatnonzero(is_start)
    keys, payload = (
        pack(Ragged(values.take(order), np.append(starts, len(order))))
        for values in (keys, payload)
    )
    group_cols = {"range": range_ids[starts].astype(np.int32), "block": blocks[starts]}
    return pa.record_batch({**group_cols, "keys": keys, "payload": payload})
