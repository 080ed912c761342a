"""The priority queue of byte-pair encoding (BPE) merges, with seeded dropout.

The queue holds adjacent symbol pairs that can merge. The best-ranked candidate is popped first, with ties going to the
leftmost, and each merge adds up to two new candidates. With dropout (Provilkov et al., *BPE-Dropout*), a keyed hash of
a candidate's position and symbols decides whether it is skipped when popped, so the result is independent of batching
and partitioning.

No merge spans two characters that are never adjacent in a vocabulary piece. These boundaries split a text into short
runs, each with its own queue. All queues in a batch are processed in lockstep, one candidate per step.
"""

import heapq
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from deedworth.llm.arrays import GOLDEN_GAMMA, KeyIndex, mix64, mix64_scalar

# Sentinel for a symbol that has been merged into its left neighbour.
ABSORBED = -1

# Length buckets for runs. A longer run would stall its bucket, so it is processed separately with a heap.
_RUN_LENGTHS = (1, 4, 9, 16, 128)
_POSITION_BITS = 7
_NO_RANK = 2 ** (31 - _POSITION_BITS) - 1


class MergeTable:
    """Lookup table of all rules that merge two pieces into one. ``pieces`` maps piece text to ``(id, score)``."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]]):
        ids = {text: piece_id for text, (piece_id, _) in pieces.items()}
        ranks = {
            score: rank
            for rank, score in enumerate(
                sorted({row[1] for row in pieces.values()}, reverse=True)
            )
        }
        adjacent_pairs = {pair for text in ids for pair in pairwise(text)}
        rules = {
            ids[left] << 32 | ids[right]: (_NO_RANK, ABSORBED)
            for left, right in sorted(adjacent_pairs)
        }
        for text, (piece_id, score) in pieces.items():
            for split in range(1, len(text)):
                if text[:split] in ids and text[split:] in ids:
                    rules[ids[text[:split]] << 32 | ids[text[split:]]] = (
                        ranks[score],
                        piece_id,
                    )
        self.codes = np.array(list(rules), np.uint64)
        # The trailing sentinel handles index -1, which is returned for pairs without a rule.
        self.ranks, self.results = np.array(
            [*rules.values(), (_NO_RANK, ABSORBED)], np.int32
        ).T.copy()
        self._index = KeyIndex(self.codes, slots_per_key=32)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rule index for each symbol pair, or -1 if there is none."""
        return self._index.find((left << 32 | right).view(np.uint64))

    @cached_property
    def by_code(self) -> dict[int, tuple[int, int]]:
        """Mapping from each mergeable pair's code to its rank and merged id, for scalar lookups."""
        rules = zip(self.codes.tolist(), self.ranks.tolist(), self.results.tolist())
        return {
            code: (rank, result) for code, rank, result in rules if rank != _NO_RANK
        }


class MergeQueue:
    """Merges a batch's symbols in place. ``keys`` holds the dropout key for each position."""

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self.table = table
        self.symbols = symbols
        self.keys = keys
        self.threshold = round(dropout * 2**53)
        self.rules = np.append(table.find(symbols[:-1], symbols[1:]), -1)
        self.after = np.arange(1, len(symbols) + 1)
        self.before = np.arange(-1, len(symbols))

    def run(self, text_starts: np.ndarray) -> None:
        """Process all merge candidates. Merges never cross text boundaries."""
        self.rules[text_starts - 1] = -1
        ends = np.flatnonzero(self.rules[: len(self.symbols)] < 0) + 1
        lengths = np.diff(ends, prepend=0)
        for lower, upper in pairwise(_RUN_LENGTHS):
            bucket = np.flatnonzero((lengths > lower) & (lengths <= upper))
            if len(bucket):
                self._run_together(ends[bucket] - lengths[bucket], ends[bucket])
        is_long = lengths > _RUN_LENGTHS[-1]
        for end, length in zip(ends[is_long].tolist(), lengths[is_long].tolist()):
            run = slice(end - length, end)
            self.symbols[run] = self._run_alone(
                self.symbols[run].tolist(), self.keys[run].tolist()
            )

    def _is_kept(self, places: np.ndarray, rules: np.ndarray) -> np.ndarray:
        return (
            mix64(self.keys[places] + self.table.codes[rules] * GOLDEN_GAMMA) >> 11
            >= self.threshold
        )

    def _run_together(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Process many runs in lockstep. Column ``i`` is run ``i``'s queue; each entry packs a rank and a position."""
        rows = np.arange((ends - starts).max())[:, None]
        queues = self.table.ranks[
            self.rules[np.minimum(starts + rows, ends - 1)]
        ] << _POSITION_BITS | rows.astype("i4")
        empty = _NO_RANK << _POSITION_BITS

        def enqueue(runs: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            self.rules[left] = rules = self.table.find(
                self.symbols[left], self.symbols[right]
            )
            row = left - starts[runs]
            queues.ravel()[row * len(starts) + runs] = (
                self.table.ranks[rules] << _POSITION_BITS | row
            )

        while len(runs := np.flatnonzero((best := queues.min(axis=0)) < empty)):
            row = (best[runs] % 2**_POSITION_BITS).astype(np.int64)
            queues.ravel()[row * len(starts) + runs] = empty
            left = starts[runs] + row
            accepted = np.flatnonzero(self._is_kept(left, self.rules[left]))
            runs, left, row = runs[accepted], left[accepted], row[accepted]

            right = self.after[left]
            queues.ravel()[(row + right - left) * len(starts) + runs] = empty
            successors = self._merge(left, right)
            in_bounds = np.flatnonzero(successors < ends[runs])
            enqueue(runs[in_bounds], left[in_bounds], successors[in_bounds])
            in_bounds = np.flatnonzero(row)
            enqueue(runs[in_bounds], self.before[left[in_bounds]], left[in_bounds])

    def _run_alone(self, symbols: list[int], keys: list[int]) -> list[int]:
        """Process one run with a heap. Uses Python lists because scalar access is much faster than in NumPy."""
        merges = self.table.by_code
        count = len(symbols)
        heap = []
        next_pos = list(range(1, count + 1))
        prev_pos = list(range(-1, count))

        def enqueue(left: int, right: int) -> None:
            if (code := symbols[left] << 32 | symbols[right]) in merges:
                heapq.heappush(heap, (merges[code][0], left, right, code))

        for pos in range(count - 1):
            enqueue(pos, pos + 1)
        while heap:
            _, left, right, code = heapq.heappop(heap)
            is_stale = (symbols[left] << 32 | symbols[right]) != code
            if (
                is_stale
                or mix64_scalar(keys[left] + code * GOLDEN_GAMMA) >> 11 < self.threshold
            ):
                continue
            symbols[left], symbols[right] = merges[code][1], ABSORBED
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            if successor < count:
                enqueue(left, successor)
            if left:
                enqueue(prev_pos[left], left)
        return symbols

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge symbols with their right neighbours and return the positions of their new successors."""
        self.symbols[left] = self.table.results[self.rules[left]]
        self.symbols[right] = ABSORBED
        self.rules[left] = -1
        self.after[left] = successors = self.after[right]
        self.before[successors] = left
        return successors
