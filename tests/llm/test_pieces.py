"""Test subword encoding against SentencePiece and a reference BPE implementation, and with exact round trips."""

import os
from unittest.mock import patch

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from deedworth.llm import merges, queries
from deedworth.llm.arrays import GOLDEN_GAMMA, mix64
from deedworth.llm.pieces import DEFAULT_MODEL, PieceTokenizer
from deedworth.sources.local import create_local_df
from tests import brute_force
from tests.compare import to_indexed_pandas, rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text

TOY_SCORES = {
    "a": 0,
    "b": 0,
    "c": 0,
    "ab": -1,
    "aa": -2,
    "ba": -2,
    "aab": -3,
    "aaaa": -0.5,
    "abab": -4,
    "bc": -5,
}
TOY_PIECES = list(TOY_SCORES)
TOY_TABLE = merges.MergeTable(
    {piece: (piece_id, TOY_SCORES[piece]) for piece_id, piece in enumerate(TOY_PIECES)}
)


@pytest.fixture(scope="module")
def tokenizer() -> PieceTokenizer:
    return PieceTokenizer()


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def reference_merge(text: str, keys: np.ndarray, dropout: float) -> list[str]:
    """Repeatedly merge the highest-scoring adjacent pair not excluded by hash-based dropout."""
    pieces = list(text)
    while True:
        candidates = []
        for index, (left, right) in enumerate(zip(pieces, pieces[1:])):
            pair_key = np.array(
                [TOY_PIECES.index(left) << 32 | TOY_PIECES.index(right)], np.uint64
            )
            if (
                left + right in TOY_SCORES
                and mix64(keys[len("".join(pieces[:index]))] + pair_key * GOLDEN_GAMMA)
                / 2**64
                >= dropout
            ):
                candidates.append((-TOY_SCORES[left + right], index))
        if not candidates:
            return pieces
        _, index = min(candidates)
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]


@settings(deadline=None)
@given(
    st.text("aabc", min_size=1, max_size=40),
    st.sampled_from([0, 0.3, 1]),
    st.sampled_from([(1,), (1, 4, 128)]),
)
def test_batched_and_sequential_merges_match_reference(text, dropout, run_lengths):
    symbols = np.array([TOY_PIECES.index(char) for char in text])
    keys = mix64(np.arange(len(text), dtype=np.uint64))
    with patch.object(merges, "_RUN_LENGTHS", run_lengths):
        merges.MergeQueue(TOY_TABLE, symbols, keys, dropout).run(np.array([0]))
    assert [
        TOY_PIECES[symbol] for symbol in symbols if symbol != merges.ABSORBED
    ] == reference_merge(text, keys, dropout)


def test_token_ids_match_sentencepiece_without_dropout(
    spark, small_dir, tokenizer, library
):
    texts = [text.replace("▁", "") for _, text in EDGE_CASE_ROWS if text is not None]
    texts += [
        *brute_force.read(small_dir, "documents").text,
        " " * 300,
        "  a   b  ",
        "=" * 40 + "\r\n",
    ]
    encoded = to_indexed_pandas(
        tokenizer.encode(documents(spark, enumerate(texts)), dropout=0), "doc_id"
    )
    assert list(map(list, encoded.token_ids)) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encode_decode_round_trip_is_lossless(spark, tokenizer, library, dropout):
    encoded = tokenizer.encode(documents(spark, EDGE_CASE_ROWS), dropout)
    actual = to_indexed_pandas(
        encoded.withColumn("decoded", tokenizer.decode("token_ids"))
    )
    assert actual.decoded.tolist() == [text for _, text in EDGE_CASE_ROWS]
    assert [
        None if ids is None else library.decode(ids.tolist())
        for ids in actual.token_ids
    ] == actual.text.tolist()
    assert actual.lossless.all()


def test_segmentation_depends_on_doc_id_and_seed_but_not_partitioning(spark, tokenizer):
    docs = documents(spark, [(doc_id, make_text(0, 200)) for doc_id in range(6)])
    baseline, repartitioned, reseeded = (
        to_indexed_pandas(
            tokenizer.encode(docs.repartition(num_partitions), seed=seed), "doc_id"
        )
        .token_ids.map(tuple)
        .tolist()
        for num_partitions, seed in ((1, 0), (4, 0), (1, 1))
    )
    assert baseline == repartitioned
    assert len({*baseline, *reseeded}) == 12


def test_handles_invalid_token_ids_and_empty_input(spark, tokenizer, library):
    # Synthetic, deliberately invalid token ID lists.
    invalid_rows = [
        ([1, *library.encode("hi"), None, -1, 10**6, 2],),
        ([library.piece_to_id("<0xFF>")],),
    ]
    assert rows(
        create_local_df(spark, invalid_rows, "ids array<int>").select(
            tokenizer.decode("ids")
        )
    ) == [("hi",), ("�",)]
    assert rows(tokenizer.encode(documents(spark, []))) == []


def test_piece_ids_job_encodes_every_document(spark, small_dir, library):
    encoded = to_indexed_pandas(queries.piece_ids(spark, small_dir), "doc_id")
    texts = brute_force.read(small_dir, "documents").sort_values("doc_id").text
    assert [library.decode(ids.tolist()) for ids in encoded.token_ids] == texts.tolist()
