"""Test the operators' shared batch kernels against pure Python implementations."""

import numpy as np
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from deedworth.llm.arrays import KeyIndex
from deedworth.llm.columns import map_text
from deedworth.llm.tables import sample_labelled_docs
from deedworth.llm.text import (
    character_ngrams,
    code_points,
    hash_shingles,
    pad_with_spaces,
    hash_words,
)
from deedworth.sources.local import create_local_df
from tests.compare import rows
from tests.llm.corpus import (
    documents,
    make_text,
    shingle_set,
    split_words,
    to_string_array,
)

TEXTS = st.lists(st.none() | st.text("abAB É\n\x00\x0b\x1c", max_size=60), max_size=6)


def assert_one_to_one(hashes: list, originals: list) -> None:
    assert (
        len(set(zip(hashes, originals, strict=True)))
        == len(set(hashes))
        == len(set(originals))
    )


@settings(deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    hashed = hash_words(to_string_array(["sliced off", *texts])[1:])
    assert hashed.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert_one_to_one(
        hashed.values.tolist(), [word for text in texts for word in split_words(text)]
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    actual = [
        set(row.tolist())
        for row in hash_shingles(hash_words(to_string_array(texts)), width).as_sets()
    ]
    expected = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=20), max_size=5))
def test_character_ngrams_do_not_cross_word_boundaries(texts):
    points = code_points(pad_with_spaces(to_string_array(texts)))
    for order, ngrams in zip(
        (3, 5), character_ngrams(points.with_values(points.values % 32), (3, 5))
    ):
        padded = [[f" {word} " for word in text.split()] for text in texts]
        expected = [
            [word[i : i + order] for word in row for i in range(len(word) - order + 1)]
            for row in padded
        ]
        assert ngrams.lengths.tolist() == list(map(len, expected))
        assert_one_to_one(
            ngrams.values.tolist(), [ngram for row in expected for ngram in row]
        )


def test_key_index_finds_exactly_the_indexed_keys():
    keys = np.random.default_rng(0).permutation(20_000).astype(np.uint64) ** 3
    assert KeyIndex(keys[:15_000], slots_per_key=1).find(keys).tolist() == [
        *range(15_000),
        *[-1] * 5_000,
    ]
    assert set(KeyIndex(keys[:0]).find(keys)) == {-1}


def test_map_text_decodes_invalid_utf8_as_replacement_characters(spark):
    # Synthetic, deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert rows(
        invalid_df.select(
            map_text(lambda texts: pc.utf8_upper(texts), "string", "text")
        )
    ) == [("A�B",)]


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    docs = documents(spark, [(doc_id, make_text(doc_id % 50)) for doc_id in range(100)])
    labels = create_local_df(
        spark, [(doc_id, 1) for doc_id in range(-500, 100)], "doc_id bigint, good int"
    )
    samples = [
        rows(
            sample_labelled_docs(
                docs.repartition(num_partitions), labels, "good", 40, 5_000
            )
        )
        for num_partitions in (1, 3)
    ]
    texts = [text for _, text, _ in samples[0]]
    assert samples[0] == samples[1]
    assert 4_500 < len("".join(texts)) <= 5_000
    assert len(set(texts) & {make_text(seed) for seed in range(50)}) == len(texts)
