"""Test sequence packing against a naive best-fit implementation and with exact write/read round trips."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworth.llm import queries
from deedworth.llm.best_fit import best_fit_decreasing
from deedworth.llm.packing import PackedCorpus, load_encoding
from tests import brute_force
from tests.compare import to_indexed_pandas, rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="module")
def encoding():
    return load_encoding()


def unpack_segments(sequences, pad_token_id: int) -> list[tuple]:
    """Return ``(doc_id, doc_offset, ids)`` for each segment, validating position IDs and row padding."""
    segments = []
    for row in sequences.toArrow().to_pylist():
        boundaries = row["cu_seqlens"]
        assert boundaries[0] == 0
        assert set(row["input_ids"][boundaries[-1] :]) <= {pad_token_id}
        for doc_id, offset, start, end in zip(
            row["doc_ids"],
            row["doc_offsets"],
            boundaries[:-1],
            boundaries[1:],
            strict=True,
        ):
            assert row["position_ids"][start:end] == list(range(end - start))
            segments.append((doc_id, offset, tuple(row["input_ids"][start:end])))
    return segments


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40), st.integers(16, 20))
def test_best_fit_decreasing_matches_linear_search(sizes, bin_size):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= bin_size), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes, int), bin_size), sizes)
    ) == sorted(loads)


def test_edge_case_rows_round_trip_across_shards(spark, tmp_path, encoding):
    output_dir = tmp_path / "with space"
    corpus = PackedCorpus.write(
        documents(spark, EDGE_CASE_ROWS).coalesce(1),
        str(output_dir),
        encoding,
        100,
        shard_tokens=1_000,
    )
    actual = unpack_segments(corpus.sequences(), encoding.eot_token)
    tokens = [
        (doc_id, [*encoding.encode_ordinary(text or ""), encoding.eot_token])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, offset, tuple(ids[offset : offset + 100]))
        for doc_id, ids in tokens
        for offset in range(0, len(ids), 100)
    ]
    assert Counter(actual) == Counter(expected)

    manifest = to_indexed_pandas(corpus.manifest())
    assert (len(manifest), manifest.documents.sum()) == (3, len(EDGE_CASE_ROWS))
    matrix = np.load(
        output_dir / "shards" / f"{manifest.shard[0]}.ids.npy", mmap_mode="r"
    )
    assert (matrix.shape, matrix.dtype) == ((manifest.sequences[0], 100), np.uint16)


def test_long_text_token_ids_match_unchunked_encoding(spark, tmp_path, encoding):
    # Synthetic inputs: minified JSON, tab-separated words, a script without spaces and one very long word.
    texts = [
        '{"address":"street","price":12345},' * 900,
        "property\tvalue\t" * 2_000,
        "これは、ゲーム。あ" * 3_000,
    ]
    texts.append("international" * 2_000)
    expected = [encoding.encode_ordinary(text) for text in texts]
    texts.append("a" + "\n" * 1_200_001 + "b")
    expected.append(
        [*map(encoding.encode_single_token, ["a", *["\n\n"] * 600_000, "\n", "b"])]
    )

    corpus = PackedCorpus.write(
        documents(spark, enumerate(texts)), str(tmp_path), encoding
    )
    actual = [[] for _ in texts]
    for doc_id, _, ids in sorted(
        unpack_segments(corpus.sequences(), encoding.eot_token)
    ):
        actual[doc_id].extend(ids)
    assert [
        ids == [*expected_ids, encoding.eot_token]
        for ids, expected_ids in zip(actual, expected)
    ] == [True] * len(texts)


def test_empty_input_produces_no_shards(spark, tmp_path, encoding):
    assert (
        rows(
            PackedCorpus.write(
                documents(spark, []), str(tmp_path), encoding
            ).sequences()
        )
        == []
    )


def test_packing_job_is_lossless_with_minimal_padding(spark, medium_dir, encoding):
    sequences = queries.packed_sequences(spark, medium_dir)
    tokens = {}
    for doc_id, _, ids in sorted(unpack_segments(sequences, encoding.eot_token)):
        tokens.setdefault(doc_id, []).extend(ids)
    texts = brute_force.read(medium_dir, "documents").set_index("doc_id").text
    assert {
        doc_id: encoding.decode(ids[:-1]) for doc_id, ids in tokens.items()
    } == texts.to_dict()
    assert sum(map(len, tokens.values())) > 0.99 * 2048 * sequences.count()
