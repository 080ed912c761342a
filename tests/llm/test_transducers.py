"""Test transducer composition and batch evaluation using transition tables."""

import numpy as np

from deedworth.llm.abuse_grammar import Tag, clause_grammar
from deedworth.llm.arrays import Ragged, lengths_to_offsets
from deedworth.llm.transducers import Transducer


def test_composition_chains_outputs_and_sums_weights():
    parity = Transducer(0, lambda state, symbol: (state ^ symbol, state ^ symbol, 1.0))
    rising_edges = Transducer(
        0, lambda state, symbol: (symbol, symbol, 10.0 * (symbol > state))
    )
    inputs = Ragged(np.array([1, 0, 1, 1, 0]), np.array([0, 4, 4, 5]))
    assert parity.compose(rising_edges).tabulate([0, 1]).path_weights(
        inputs
    ).tolist() == [24, 0, 1]


def test_batched_path_weights_match_per_row_weights():
    rng = np.random.default_rng(0)
    grammar = clause_grammar()
    offsets = lengths_to_offsets(rng.integers(0, 60, 300))
    inputs = Ragged(rng.integers(0, len(Tag), offsets[-1]), offsets)
    per_row_weights = [
        grammar.path_weights(inputs.take(np.array([row])))[0]
        for row in range(len(inputs))
    ]
    assert grammar.path_weights(inputs).tolist() == per_row_weights
