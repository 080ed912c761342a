"""The task-local stage of the Jaccard join: a trie of sorted sets, traversed by a batch of probe sets at once."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from deedworth.llm.arrays import Ragged


class BitSets:
    """Sets of small integers stored as bit vectors, for intersecting one sorted set with many of them."""

    def __init__(self, sets: Ragged, universe_size: int):
        self._bits = np.zeros((universe_size // 64 + 1, len(sets)), np.uint64)
        np.bitwise_or.at(
            self._bits, (sets.values // 64, sets.owners), _bit_mask(sets.values)
        )
        counts = np.bitwise_count(self._bits)
        self._in_later_words = (
            np.cumsum(counts[::-1], axis=0, dtype=np.int32)[::-1] - counts
        )

    def count_shared(self, elements: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of each set in ``rows`` with ``elements``, which must be sorted ascending."""
        if not len(elements):
            return np.zeros(len(rows), np.int64)
        words = elements // 64
        starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        masks = np.bitwise_or.reduceat(_bit_mask(elements), starts)
        return np.bitwise_count(
            self._bits[words[starts, None], rows] & masks[:, None]
        ).sum(axis=0, dtype=np.int64)

    def count_from(self, element: int, rows: np.ndarray) -> np.ndarray:
        """Count the elements greater than or equal to ``element`` in each set in ``rows``."""
        word, bit = divmod(element, 64)
        return self._in_later_words[word, rows] + np.bitwise_count(
            self._bits[word, rows] >> bit
        )


def _bit_mask(elements: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (elements % 64).astype(np.uint64)


class PrefixTree:
    """A path-compressed trie of sets whose elements are sorted ascending.

    The sets are sorted lexicographically, so each node is a contiguous range that branches at the minimum common prefix
    length of adjacent sets in that range. ``sizes`` holds the original set sizes, since the stored sets may omit
    elements that appear in no probe.
    """

    def __init__(self, sets: Ragged, sizes: np.ndarray):
        sort_keys = [
            path.tobytes() for path in sets.with_values(sets.values.astype(">u4"))
        ]
        self._rows = np.array(
            sorted(range(len(sets)), key=sort_keys.__getitem__), np.int64
        )
        self._paths = [sets[row] for row in self._rows]
        self._lengths, self._sizes = sets.lengths[self._rows], sizes[self._rows]
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], np.int64
        )

    def join(
        self, probes: BitSets, sizes: np.ndarray, min_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matched set's index and the probes with at least ``min_pct`` percent Jaccard similarity to it.

        A probe's overlap with an edge is computed once for the whole subtree. The probe is pruned once that overlap,
        plus the remainder of the probe or of the longest path, cannot meet the threshold for the smallest set.
        """
        stack = (
            [
                (
                    0,
                    len(self._paths),
                    0,
                    np.arange(len(sizes)),
                    np.zeros(len(sizes), np.int64),
                )
            ]
            if self._paths
            else []
        )
        while stack:
            low, high, start, candidates, overlap = stack.pop()
            path = self._paths[low]
            prefix_lengths = self._forks[low : high - 1]
            depth = prefix_lengths.min(initial=len(path))
            overlap = max_overlap = overlap + probes.count_shared(
                path[start:depth], candidates
            )
            if len(prefix_lengths):
                probe_remaining = probes.count_from(
                    int(path[depth - 1]) + 1 if depth else 0, candidates
                )
                max_overlap = overlap + np.minimum(
                    probe_remaining, self._lengths[low:high].max() - depth
                )
            can_match = (100 + min_pct) * max_overlap >= min_pct * (
                sizes[candidates] + self._sizes[low:high].min()
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
            if len(candidates) and len(prefix_lengths):
                splits = (low + 1 + np.flatnonzero(prefix_lengths == depth)).tolist()
                stack.extend(
                    (first, end, depth, candidates, overlap)
                    for first, end in pairwise([low, *splits, high])
                )
            elif len(candidates):
                yield int(self._rows[low]), candidates


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
