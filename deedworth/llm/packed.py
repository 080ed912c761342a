"""Large tables of small numeric records, packed into one binary cell per field for Spark to store and shuffle."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deedworth.llm.arrays import Ragged, lengths_to_offsets, sort_hashes
from deedworth.llm.columns import map_batches
from deedworth.llm.keyed_sums import coalesce_scan, pack, assign_key_ranges, unpack

# Records as parallel arrays, and the dtypes of those arrays. The first field is a hash used as the partition key.
Fields = dict[str, np.ndarray]
Layout = Mapping[str, type]

_MAX_RECORDS_PER_CELL = 2**15


@dataclass(frozen=True)
class Packed:
    """A packed table. Each row of ``cells`` holds ``size`` records from one key ``range`` of the first field."""

    cells: DataFrame
    layout: Layout

    def stored(
        self, write: Callable[[DataFrame, str], DataFrame], purpose: str
    ) -> tuple["Packed", int]:
        """Materialise the records with ``write`` and return the stored table and its record count."""
        cells = write(self.cells, purpose)
        num_records = cells.agg(F.sum("size")).first()[0] or 0
        return Packed(coalesce_scan(cells, num_records), self.layout), num_records

    def select(self, *names: str) -> "Packed":
        """Select a subset of fields so that the others are not read."""
        return Packed(self.cells, {name: self.layout[name] for name in names})

    def map(self, kernel: Callable[[Fields], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``kernel`` to each batch of records and return the resulting rows."""
        layout = self.layout
        cells = self.cells.select(*layout)
        return map_batches(
            cells,
            lambda batches: (kernel(from_cells(batch, layout)) for batch in batches),
            schema,
        )

    def deal(
        self, layout: Layout, num_ranges: int, kernel: Callable[[Fields], Fields] = dict
    ) -> "Packed":
        """Apply ``kernel`` to each batch and pack its output by key range, ready for a shuffle."""
        return Packed(
            self.map(
                lambda fields: pack_records(kernel(fields), layout, num_ranges),
                cell_schema(layout),
            ),
            layout,
        )

    def meet(
        self,
        tables: Sequence["Packed"],
        num_ranges: int,
        kernel: Callable[..., Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Cogroup by key range and apply ``kernel(batches, *tables)``. All sides must be packed into ``num_ranges``.

        Each task holds its range of ``tables`` in memory. This table's records are streamed, regardless of key skew.
        """
        stream_layout = self.layout
        layouts = [table.layout for table in tables]

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches, buffered = iter(batches), []
            for batch in batches:
                buffered.append(batch)
                if (batch["side"].to_numpy() == len(layouts)).any():
                    break
            if buffered:
                cells = pa.Table.from_batches(buffered)
                starts = np.searchsorted(
                    cells["side"].to_numpy(), np.arange(len(layouts) + 2)
                )
                *build_sides, stream_head = (
                    cells[start:end] for start, end in pairwise(starts)
                )
                streamed = (
                    from_cells(batch, stream_layout)
                    for batch in chain([stream_head], batches)
                )
                yield from kernel(streamed, *map(from_cells, build_sides, layouts))

        sides = (
            side.cells.withColumn("side", lit(index))
            for index, side in enumerate([*tables, self])
        )
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), sides
        )
        shuffled = unioned.repartitionById(num_ranges, col("range"))
        return map_batches(
            shuffled.sortWithinPartitions("side"), process_partition, schema
        )


def cell_schema(layout: Layout) -> str:
    """Return the DDL schema of the batches produced by :func:`pack_records`."""
    return ", ".join(
        ["range int", "size bigint", *(f"{name} binary" for name in layout)]
    )


def pack_records(fields: Fields, layout: Layout, num_ranges: int = 1) -> pa.RecordBatch:
    """Pack records into cells of bounded size, each within a single key range."""
    range_ids = assign_key_ranges(fields[next(iter(layout))], num_ranges)
    order = (
        np.argsort(range_ids, kind="stable")
        if (range_ids[1:] < range_ids[:-1]).any()
        else slice(None)
    )
    range_ids = range_ids[order]
    starts = np.union1d(
        _run_starts(range_ids), np.arange(0, len(range_ids), _MAX_RECORDS_PER_CELL)
    )
    offsets = np.append(starts, len(range_ids))
    cells = {
        name: pack(Ragged(fields[name][order].astype(dtype, copy=False), offsets))
        for name, dtype in layout.items()
    }
    return pa.record_batch(
        {"range": range_ids[starts].astype(np.int32), "size": np.diff(offsets), **cells}
    )


def from_cells(cells: pa.RecordBatch | pa.Table, layout: Layout) -> Fields:
    """Unpack cells into one array per field."""
    return {name: unpack(cells[name], dtype).values for name, dtype in layout.items()}


def take_records(fields: Fields, indices: np.ndarray) -> Fields:
    """Return the records at the given indices."""
    return {name: values.take(indices) for name, values in fields.items()}


def sum_by_key(fields: Fields, key_field: str, sum_fields: Sequence[str]) -> Fields:
    """Sum ``sum_fields`` per hash in ``key_field``, sorted by key. Other fields must be determined by the key."""
    keys, order = sort_hashes(fields[key_field])
    starts = _run_starts(keys)
    sums = {name: _run_sums(fields[name][order], starts) for name in sum_fields}
    other_fields = {
        name: values
        for name, values in fields.items()
        if name != key_field and name not in sum_fields
    }
    return {
        key_field: keys[starts],
        **take_records(other_fields, order[starts]),
        **sums,
    }


def count_by_key(fields: Fields, key_field: str, least: int = 1) -> Fields:
    """Sum the ``count`` field as in :func:`sum_by_key`, dropping keys whose total is below ``least``.

    If there is no ``count`` field, each record counts as 1.
    """
    keys, order = sort_hashes(fields[key_field])
    starts = _run_starts(keys)
    counts = (
        _run_sums(fields["count"].take(order), starts)
        if "count" in fields
        else np.diff(starts, append=len(keys))
    )
    if least > 1:
        frequent = np.flatnonzero(counts >= least)
        starts = starts[frequent]
        counts = counts[frequent]
    other_fields = {
        name: values
        for name, values in fields.items()
        if name not in (key_field, "count")
    }
    return {
        key_field: keys.take(starts),
        **take_records(other_fields, order.take(starts)),
        "count": counts,
    }


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(Ragged(values, np.array([0, len(values)])).run_starts())


def _run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each run. Differencing prefix sums is faster on short runs, but exact only for integers."""
    if values.dtype.kind == "f":
        return np.add.reduceat(values, starts)
    return np.diff(lengths_to_offsets(values)[np.append(starts, len(values))])
