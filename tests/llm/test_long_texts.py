"""Test that kernels process very long texts in chunks, saving memory without changing results."""

import tracemalloc
from collections.abc import Callable
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworth.llm import arrays
from deedworth.llm.language import LanguageFilters
from deedworth.llm.pieces import PieceTokenizer
from deedworth.llm.quality import QualityClassifier
from tests.llm.corpus import make_text, to_string_array

TEXTS = st.lists(
    st.none() | st.text("the an  é新\U0001f3e0\n", max_size=60), min_size=1, max_size=4
)


@pytest.fixture(scope="module", params=["quality", "language", "pieces"])
def kernel(request: pytest.FixtureRequest) -> Callable[[pa.Array], pa.Array]:
    """Return a per-batch kernel. The models are random, with integer log-odds so sums are exact in any order."""
    rng = np.random.default_rng(0)
    if request.param == "quality":
        return QualityClassifier(
            rng.integers(-3, 4, 2**18).astype(np.float32), 0.0
        )._probabilities
    if request.param == "language":
        return LanguageFilters(
            ("a", "b"), rng.integers(0, 4, (1, 2**10), np.uint8), np.zeros(2)
        )._identify
    tokenizer = PieceTokenizer()

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer._encode(
            texts, arrays.mix64(np.arange(len(texts), dtype=np.uint64)), 0.3
        )
        assert tokenizer._decode(token_ids).cast(pa.string()) == texts.fill_null("")
        return token_ids.to_arrow()

    return round_trip


@settings(deadline=None, max_examples=50)
@given(TEXTS, st.integers(1, 20))
def test_result_is_independent_of_chunk_size(kernel, texts, chunk_size):
    expected = kernel(to_string_array(texts))
    with patch.object(arrays, "STRETCH", chunk_size):
        assert kernel(to_string_array(texts)) == expected


def test_peak_memory_per_character_is_bounded_for_long_text(kernel):
    text = " ".join([make_text(0, 10_000)] * 40)
    tracemalloc.start()
    try:
        kernel(to_string_array([text]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 25 * len(text)
