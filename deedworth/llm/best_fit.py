"""Best-fit-decreasing bin packing (as in Ding et al., *Fewer Truncations Improve Language Modeling*)."""

import numpy as np


class CapacityTree:
    """A segment tree that indexes open bins by remaining capacity.

    Leaves represent capacities rather than bins, and each node stores the maximum available capacity in its subtree.
    A search therefore takes O(log bin_size) time regardless of the number of bins.
    """

    def __init__(self, bin_size: int):
        self._first_leaf = 2 ** bin_size.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(bin_size + 1)]

    def add(self, bin_id: int, capacity: int) -> None:
        """Insert a bin with the given remaining capacity."""
        self._bins[capacity].append(bin_id)
        self._refresh(capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and remaining capacity, or None if no bin fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < size)
        capacity = node - self._first_leaf
        bin_id = self._bins[capacity].pop()
        self._refresh(capacity)
        return bin_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._greatest[node] = capacity if self._bins[capacity] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(sizes: np.ndarray, bin_size: int) -> np.ndarray:
    """Return each item's bin id. Sizes must be in ``[1, bin_size]``; equal-sized items are packed in input order."""
    bin_ids = np.empty(len(sizes), np.int64)
    num_bins = 0
    tree = CapacityTree(bin_size)
    order = np.argsort(-sizes, kind="stable")
    for item_index, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, capacity = tree.take_tightest(size) or (num_bins, bin_size)
        bin_ids[item_index], num_bins = bin_id, max(num_bins, bin_id + 1)
        if capacity > size:
            tree.add(bin_id, capacity - size)
    return bin_ids
