"""Benchmark contamination detection using size-partitioned MinHash containment search.

A document leaks a benchmark item if it contains a given fraction of the item's word shingles. MinHash only detects
containment between sets of similar size (Zhu et al., *LSH Ensemble*), so items are partitioned by size in powers of
two, and for each partition every document is split into windows of that size. A window and an item whose MinHash values
match under any permutation form a candidate pair, which is then verified exactly against the whole document.

Each contained shingle falls in some window, and is the minimum of both that window and the item with probability at
least ``1 / (item size + window size)``. This bound holds regardless of document length or how the item is scattered
across the document, and determines how many permutations each partition needs for a target false negative rate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, struct, xxhash64

from deedworth.llm.arrays import (
    KeyIndex,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from deedworth.llm.columns import map_text, row_key, struct_array, valid_text
from deedworth.llm.tables import materialise
from deedworth.llm.text import hash_shingles, hash_words
from deedworth.operators.lookup import Lookup

_LEAKS_SCHEMA = (
    "array<struct<item_id bigint, item_shingles bigint, shared_shingles bigint>>"
)


@dataclass(frozen=True)
class Decontaminator:
    """Finds documents that contain at least ``percent`` of a benchmark item's distinct ``width``-word shingles.

    The false negative rate is at most ``miss_chance``, and there are no false positives. An item with fewer than
    ``width`` words must appear in full. Items and documents that are null or have no words never match.

    The index is shipped to the executors, so documents are not shuffled. It covers about ``block_bytes`` of items at a
    time; a larger benchmark requires one pass over the documents per block.
    """

    width: int = 5
    percent: int = 80
    miss_chance: float = 1e-9
    block_bytes: int = 8 * 2**20

    def find_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``doc_id, item_id, item_shingles, shared_shingles, containment`` per document row and leaked item.

        ``items`` must have ``item_id`` and ``text`` columns. Duplicate item rows are counted once.
        """
        containment = col("shared_shingles") / col("item_shingles")
        return (
            self._search(docs, items)
            .drop("row_key")
            .withColumn("containment", containment)
        )

    def drop_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop the rows of ``docs`` that leak any item and return the rest unchanged."""
        leak_lookup = Lookup.build(
            self._search(docs, items).groupBy("row_key").count(), "row_key"
        )
        rows = docs.select(
            struct("*").alias("row"), "doc_id", row_key().alias("row_key")
        )
        return (
            leak_lookup.attach(rows, spread_by="doc_id")
            .where(col("count").isNull())
            .select("row.*")
        )

    def _search(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
        block_results = []
        for block in self._blocks(items):
            leaks = map_text(
                _ItemIndex(block, self).search, _LEAKS_SCHEMA, "text", size=2**19
            )
            block_results.append(
                materialise(
                    keyed_docs.select("doc_id", "row_key", inline(leaks)), "leaks"
                )
            )
        return reduce(DataFrame.unionByName, block_results)

    def _blocks(self, items: DataFrame) -> Iterator[pa.Table]:
        items = items.select(
            col("item_id").cast("bigint"), valid_text("text").alias("text")
        ).dropna(subset="text")
        num_blocks = (
            items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
        ) // self.block_bytes + 1
        for block in range(num_blocks):
            yield items.where(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
            ).distinct().toArrow()


class _ItemIndex:
    """Index of one block of items: their shingle sets and a MinHash table for each size partition."""

    def __init__(self, items: pa.Table, settings: Decontaminator):
        words = hash_words(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()
        self.sets = hash_shingles(words, settings.width).as_sets()
        self.percent = settings.percent

        sizes = self.sets.lengths
        widths = np.minimum(words.lengths, settings.width)
        windows = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        self.partitions = []
        for width, window in sorted(
            set(zip(widths[sizes > 0].tolist(), windows[sizes > 0].tolist()))
        ):
            item_indices = np.flatnonzero((widths == width) & (windows == window))
            min_size = sizes[item_indices].min()
            collision_prob = settings.percent / 100 * min_size / (min_size + window)
            num_permutations = (
                math.ceil(math.log(settings.miss_chance, 1 - collision_prob))
                if window > 1
                else 1
            )
            self.partitions.append(
                _SizePartition(self.sets, item_indices, width, window, num_permutations)
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked items for each text."""
        words = hash_words(texts)
        by_width = {
            width: hash_shingles(words, width)
            for width in {partition.width for partition in self.partitions}
        }
        leaks = []
        for partition in self.partitions:
            doc_shingles = by_width[partition.width]
            for row, items in partition.candidates(doc_shingles):
                item_sets = self.sets.take(items)
                sorted_doc = np.sort(doc_shingles[row])
                in_doc = (
                    sorted_doc.take(
                        np.searchsorted(sorted_doc, item_sets.values), mode="clip"
                    )
                    == item_sets.values
                )
                overlaps = item_sets.with_values(in_doc).sums(np.int64)
                candidates = np.column_stack(
                    [np.full(len(items), row), items, item_sets.lengths, overlaps]
                )
                leaks += candidates[
                    100 * overlaps >= self.percent * item_sets.lengths
                ].tolist()
        rows, items, sizes, overlaps = (
            np.array(sorted(leaks), np.int64).reshape(-1, 4).T
        )
        matches = struct_array(
            item_id=self.ids.take(items), item_shingles=sizes, shared_shingles=overlaps
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32), matches
        )


class _SizePartition:
    """Inverted index of similarly sized items, keyed by their MinHash value under each permutation."""

    def __init__(
        self,
        sets: Ragged,
        item_indices: np.ndarray,
        width: int,
        window: int,
        num_permutations: int,
    ):
        self.width, self.window = width, window
        self.multipliers = (
            mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)) | 1
        )
        _, minhashes = self._sketch(sets.take(item_indices))
        order = np.argsort(minhashes, axis=None)
        keys, counts = np.unique(minhashes, return_counts=True)
        self.index = KeyIndex(keys)
        self.postings = Ragged(
            item_indices[order % len(item_indices)].astype(np.int32),
            lengths_to_offsets(counts),
        )

    def candidates(self, doc_shingles: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index and candidate item indices for each document with a MinHash match."""
        rows, minhashes = self._sketch(doc_shingles)
        key_indices = self.index.find(minhashes.T.ravel())
        by_row = Ragged(
            key_indices,
            len(minhashes) * np.searchsorted(rows, np.arange(len(doc_shingles) + 1)),
        )
        hits = by_row.where(key_indices >= 0)
        for row in np.flatnonzero(hits.lengths).tolist():
            yield row, np.unique(self.postings.take(np.unique(hits[row])).values)

    def _sketch(self, rows: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Split rows into windows. Return each window's row index and a (permutations, windows) MinHash matrix."""
        window_counts = -(-rows.lengths // self.window)
        row_ids = np.repeat(np.arange(len(rows)), window_counts)
        starts = rows.offsets[row_ids] + self.window * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        # Pad each row's last window by repeating its last shingle, which does not affect the MinHash values.
        windows = rows.values[
            np.minimum(
                starts + np.arange(self.window)[:, None], rows.offsets[row_ids + 1] - 1
            )
        ]
        return row_ids, np.array(
            [(windows * multiplier).min(axis=0) for multiplier in self.multipliers]
        )
