"""Deterministic weighted finite-state transducers. The weight of a path is the sum of the weights of its arcs."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

import numpy as np

from deedworth.llm.arrays import Ragged

# At or below this row count, a vectorised step is slower than processing each row individually.
_VECTORISE_ROW_THRESHOLD = 32


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arc(state, symbol)`` returns ``(next_state, output, weight)``. Every state is final."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], tuple[Hashable, Hashable, float]]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other``. States are paired and weights are summed."""

        def arc(state: tuple, symbol: Hashable) -> tuple[Hashable, Hashable, float]:
            left_state, intermediate, left_weight = self.arc(state[0], symbol)
            right_state, output, right_weight = other.arc(state[1], intermediate)
            return (left_state, right_state), output, left_weight + right_weight

        return Transducer((self.start, other.start), arc)

    def tabulate(self, alphabet: Sequence[Hashable]) -> "ArcTable":
        """Enumerate the reachable states and build their transition table over ``alphabet``."""
        states = [self.start]
        state_ids = {self.start: 0}
        targets = []
        weights = []
        for state in states:
            for symbol in alphabet:
                target, _, weight = self.arc(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                targets.append(state_ids[target])
                weights.append(weight)
        return ArcTable(
            np.reshape(targets, (len(states), -1)),
            np.reshape(weights, (len(states), -1)).astype(float),
        )


@dataclass(frozen=True)
class ArcTable:
    """Transition table of next states and weights, indexed by state and symbol. State 0 is the start state."""

    targets: np.ndarray
    weights: np.ndarray

    def path_weights(self, inputs: Ragged) -> np.ndarray:
        """Compute the path weight of each row of symbols, vectorising across rows until only the longest few remain."""
        totals = np.zeros(len(inputs))
        rows = np.flatnonzero(inputs.lengths)
        positions = inputs.offsets[rows]
        states = np.zeros(len(rows), np.int64)
        while len(rows) > _VECTORISE_ROW_THRESHOLD:
            symbols = inputs.values[positions]
            totals[rows] += self.weights[states, symbols]
            has_next = positions + 1 < inputs.offsets[rows + 1]
            rows = rows[has_next]
            positions = positions[has_next] + 1
            states = self.targets[states, symbols][has_next]
        for row, position, state in zip(
            rows.tolist(), positions.tolist(), states.tolist()
        ):
            totals[row] = self._read_on(
                state,
                totals.item(row),
                inputs.values[position : inputs.offsets[row + 1]],
            )
        return totals

    def _read_on(self, state: int, total: float, symbols: np.ndarray) -> float:
        for symbol in symbols.tolist():
            total += self.weights.item(state, symbol)
            state = self.targets.item(state, symbol)
        return total
