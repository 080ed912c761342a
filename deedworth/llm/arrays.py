"""NumPy utilities for vectorized processing of text batches as flat arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that spreads nearby values over the high bits (Fibonacci hashing).
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
# Multipliers used by the SplitMix64 finaliser.
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB
_UINT64_MASK = 2**64 - 1
# Chunk length for very long texts in kernels that allocate many per-character arrays.
STRETCH = 2**18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def mix64_scalar(value: int) -> int:
    """Compute ``mix64`` for the low 64 bits of a Python integer."""
    value &= _UINT64_MASK
    value = (value ^ value >> 30) * _FIRST_MIXER & _UINT64_MASK
    value = (value ^ value >> 27) * _SECOND_MIXER & _UINT64_MASK
    return value ^ value >> 31


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash unsigned 64-bit keys to slot indices in a table of ``2 ** bits`` entries."""
    slots = keys * GOLDEN_GAMMA
    slots >>= 64 - bits
    return slots.view(np.int64)


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return the indices that would sort an array of unsigned 64-bit hashes."""
    return sort_hashes(keys)[1]


def sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort unsigned 64-bit hashes and return them with their original indices.

    Sorting values is several times faster than ``argsort``, so each index is packed into the low bits of its key. Only
    the few keys that differ solely in those bits can end up out of order, and only those runs are re-sorted.
    """
    index_mask = 2 ** len(keys).bit_length() - 1
    packed = keys & _UINT64_MASK - index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_keys = keys.take(order)
    prefixes = np.unique(
        sorted_keys[np.flatnonzero(sorted_keys[1:] < sorted_keys[:-1])]
        & _UINT64_MASK - index_mask
    )
    starts = np.searchsorted(packed, prefixes)
    unsorted_indices = concat_ranges(
        starts, np.searchsorted(packed, prefixes | index_mask, side="right") - starts
    )
    sorted_indices = unsorted_indices[
        np.argsort(sorted_keys[unsorted_indices], kind="stable")
    ]
    sorted_keys[unsorted_indices], order[unsorted_indices] = (
        sorted_keys[sorted_indices],
        order[sorted_indices],
    )
    return sorted_keys, order


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column. Null lists become empty rows."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def rejoin(cls, chunks: Sequence["Ragged"]) -> "Ragged":
        """Reassemble consecutive chunks of the same rows into one ragged array."""
        return cls(
            np.concatenate([chunk.values for chunk in chunks]),
            sum(chunk.offsets for chunk in chunks),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with new values and the same row offsets."""
        return Ragged(values, self.offsets)

    def where(self, keep: np.ndarray) -> "Ragged":
        """Filter values by the boolean mask ``keep``, preserving the number of rows."""
        indices = np.flatnonzero(keep)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def between(self, start: int, end: int) -> "Ragged":
        """Slice the flat values to ``[start, end)``, preserving the number of rows."""
        return Ragged(self.values[start:end], np.clip(self.offsets, start, end) - start)

    def cuts(self) -> list[int]:
        """Return the flat offsets that split long rows into chunks. Chunking restarts at the start of each row."""
        return [
            pos
            for start, end in pairwise(self.offsets.tolist())
            for pos in range(start + STRETCH, end, STRETCH)
        ]

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Return the sum of each row."""
        totals = np.zeros(len(self), dtype)
        totals[self.lengths > 0] = np.add.reduceat(
            self.values, self.firsts, dtype=dtype
        )
        return totals

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(sorted_rows.run_starts())

    def run_starts(self) -> np.ndarray:
        """Return a boolean mask marking the start of each run of equal values within a row."""
        is_run_start = np.ones(len(self.values), bool)
        is_run_start[1:] = self.values[1:] != self.values[:-1]
        is_run_start[self.firsts] = True
        return is_run_start


class KeyIndex:
    """A hash index for vectorized lookups in an array of distinct unsigned 64-bit keys.

    It uses linear probing and is several times faster than binary search for keys in random order.
    """

    def __init__(self, keys: np.ndarray, slots_per_key: int = 4):
        self._bits = max(len(keys) * slots_per_key, 2**12).bit_length()
        # Empty slots hold -1, so append a sentinel to keep that index valid even when there are no keys.
        self._keys = np.append(keys, np.uint64(0))
        self._places = np.full(2**self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = hash_to_slots(keys, self._bits)
        while len(pending):
            is_empty = self._places[slots] < 0
            self._places[slots[is_empty]] = pending[is_empty]
            is_collision = self._places[slots] != pending
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._places)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        slots = hash_to_slots(keys, self._bits)
        indices = self._places[slots].astype(np.int64)
        pending = np.flatnonzero((self._keys[indices] != keys) & (indices >= 0))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) % len(self._places)
            indices[pending] = candidates = self._places[slots]
            is_collision = (self._keys[candidates] != keys[pending]) & (candidates >= 0)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return indices
