"""In-memory or distributed state vectors for iterative solvers, with one row per feature.

A sheet is a set of named column blocks. Solvers express their steps as NumPy functions over any batch of its rows.
The size of the sparse covariances is measured once: within the broadcast limit the steps run in driver memory, and
above it as Spark jobs on a DataFrame. Both backends run the same steps and so produce the same results.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

from deedworth.operators.batches import to_lists, to_matrix
from deedworth.operators.lookup import Lookup, broadcast_limit
from deedworth.operators.partitions import get_max_summary_tasks
from deedworth.operators.sparse_moments import SparseMoments
from deedworth.sources.scratch import scratch_table

BlockTransform = Callable[[SimpleNamespace], np.ndarray]

_ID_COLUMNS = ("feature", "column_name", "category")


def build_sheet(moments: SparseMoments) -> "Sheet":
    """Build a sheet initialised with single-column blocks of feature statistics.

    Besides the moments, the blocks are ``square``, a feature's product with itself; ``scale``, its standard deviation
    (1 if constant); ``varies``, 0 if constant and 1 otherwise; and ``seed``, a hash of its name scaled to [0, 1).
    """
    has_variance = col("variance") > 0
    block_exprs = {
        "mean": col("mean"),
        "share": col("share"),
        "square": col("variance") + col("share") * col("share"),
        "scale": when(has_variance, sqrt("variance")).otherwise(1.0),
        "label_covariance": when(has_variance, col("label_covariance")).otherwise(0.0),
        "seed": shiftrightunsigned(xxhash64("feature"), 11) / 2.0**53,
        "varies": has_variance.cast("double"),
    }
    sheet_df = moments.features.select(
        *_ID_COLUMNS, *(array(expr).alias(name) for name, expr in block_exprs.items())
    )
    entries_df = moments.products.union(
        moments.features.select("feature", "feature", "variance")
    )
    if Lookup.measure(entries_df, "a").size_bytes > broadcast_limit(
        sheet_df.sparkSession
    ):
        return _TableSheet(sheet_df, moments.products)
    return _MemorySheet.collect(sheet_df, moments.products)


def _batch_to_blocks(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        name: to_matrix(batch[name])
        for name in batch.column_names
        if name not in _ID_COLUMNS
    }


def _apply_transforms(
    blocks: dict[str, np.ndarray], transforms: dict[str, BlockTransform]
) -> dict[str, np.ndarray]:
    return blocks | {
        name: transform(SimpleNamespace(**blocks))
        for name, transform in transforms.items()
    }


@dataclass(frozen=True)
class _MemorySheet:
    spark: SparkSession
    names: pa.RecordBatch
    blocks: dict[str, np.ndarray]
    products: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def collect(cls, sheet_df: DataFrame, products_df: DataFrame) -> "_MemorySheet":
        (batch,) = sheet_df.toArrow().sort_by("feature").combine_chunks().to_batches()
        entries = products_df.toArrow().sort_by(
            [("a", "ascending"), ("b", "ascending")]
        )
        row_idx, col_idx = (
            pc.index_in(entries[side], batch["feature"]).to_numpy().astype(np.int64)
            for side in "ab"
        )
        return cls(
            sheet_df.sparkSession,
            batch.select(_ID_COLUMNS),
            _batch_to_blocks(batch),
            (row_idx, col_idx, entries["product"].to_numpy()),
        )

    def assign(self, **transforms: BlockTransform) -> "_MemorySheet":
        """Add or replace blocks. Every transform is evaluated against the original sheet."""
        return replace(self, blocks=_apply_transforms(self.blocks, transforms))

    def total(self, transform: BlockTransform, merge: np.ufunc = np.add) -> np.ndarray:
        """Apply ``transform`` per batch and reduce the results with ``merge``. In memory there is only one batch."""
        return transform(SimpleNamespace(**self.blocks))

    def multiply(self, block_name: str) -> "_MemorySheet":
        """Replace a block with the result of left-multiplying it by the sparse ``products`` matrix."""
        row_idx, col_idx, values = self.products
        columns = [
            np.bincount(row_idx, values * column[col_idx], self.names.num_rows)
            for column in self.blocks[block_name].T.copy()
        ]
        return replace(
            self, blocks=self.blocks | {block_name: np.column_stack(columns)}
        )

    def to_table(self, *block_names: str) -> DataFrame:
        """Return a DataFrame of the feature identifiers and the requested blocks as array columns."""
        columns = dict(zip(_ID_COLUMNS, self.names.columns)) | {
            name: to_lists(self.blocks[name]) for name in block_names
        }
        return self.spark.createDataFrame(pa.table(columns))


@dataclass(frozen=True)
class _TableSheet:
    """Distributed version of :class:`_MemorySheet`. Each multiplication materialises the table to truncate lineage."""

    table: DataFrame
    products: DataFrame

    def assign(self, **transforms: BlockTransform) -> "_TableSheet":
        block_names = [
            name
            for name in dict.fromkeys([*self.table.columns, *transforms])
            if name not in _ID_COLUMNS
        ]

        def transform_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = _apply_transforms(_batch_to_blocks(batch), transforms)
                arrays = {name: to_lists(blocks[name]) for name in block_names}
                yield pa.record_batch(
                    {name: batch[name] for name in _ID_COLUMNS} | arrays
                )

        schema = [f"{name} string" for name in _ID_COLUMNS] + [
            f"{name} array<double>" for name in block_names
        ]
        return replace(
            self, table=self.table.mapInArrow(transform_batches, ", ".join(schema))
        )

    def total(self, transform: BlockTransform, merge: np.ufunc = np.add) -> np.ndarray:
        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_results = (
                transform(SimpleNamespace(**_batch_to_blocks(batch)))
                for batch in batches
            )
            for first in batch_results:
                merged = reduce(merge, batch_results, first)
                yield pa.record_batch(
                    {"shape": [merged.shape], "values": [merged.ravel()]}
                )

        coalesced_df = self.table.coalesce(
            get_max_summary_tasks(self.table.sparkSession)
        )
        partials = coalesced_df.mapInArrow(
            aggregate_partition, "shape array<bigint>, values array<double>"
        ).collect()
        return reduce(merge, (np.reshape(values, shape) for shape, values in partials))

    def multiply(self, block_name: str) -> "_TableSheet":
        sheet_df = scratch_table(self.table, "sheet")
        indices = range(sheet_df.select(size(block_name)).first()[0])
        block_lookup = Lookup.measure(
            sheet_df.select(col("feature").alias("b"), block_name), "b"
        )
        sums = array(
            *(F.sum(col("product") * col(block_name)[i]) for i in indices)
        ).alias(block_name)
        sums_df = (
            block_lookup.attach(self.products, spread_by="a")
            .groupBy(col("a").alias("feature"))
            .agg(sums)
        )
        joined_df = sheet_df.drop(block_name).join(sums_df, "feature", "left")
        filled_df = joined_df.withColumn(
            block_name, coalesce(block_name, array_repeat(lit(0.0), len(indices)))
        )
        return replace(self, table=scratch_table(filled_df, "sheet"))

    def to_table(self, *block_names: str) -> DataFrame:
        return scratch_table(self.table.select(*_ID_COLUMNS, *block_names), "weights")


Sheet = _MemorySheet | _TableSheet
