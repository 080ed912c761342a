"""Test the properties of locally consistent parsing, and check fingerprints against exact phrase sets."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, lit, when

from deedworth.llm.__main__ import main
from deedworth.llm.fingerprints import Fingerprinter, parse_phrases
from deedworth.sources.outputs import Output
from tests import brute_force
from tests.compare import to_indexed_pandas, rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text, to_string_array


def levels(text: str) -> list[list[int]]:
    return [hashes.values.tolist() for hashes in parse_phrases(to_string_array([text]))]


def phrase_set(text: str) -> set[int]:
    return set().union(*levels(text)[1:])


@settings(deadline=None)
@given(st.lists(st.text("abc é", max_size=80), max_size=5))
def test_parse_is_independent_of_batch_and_halves_at_each_level(texts):
    batch_levels = list(parse_phrases(to_string_array(texts)))
    for row, text in enumerate(texts):
        assert [
            hashes[row].tolist() for hashes in batch_levels if len(hashes[row])
        ] == levels(text)
        sizes = [len(text.encode()), *map(len, levels(text))]
        assert all(
            next_size <= max(size // 2, 1) for size, next_size in zip(sizes, sizes[1:])
        )


@settings(deadline=None, max_examples=30)
@given(st.text("abdeki ", max_size=30), st.text("abdeki ", max_size=30))
def test_interior_phrase_hashes_are_independent_of_surrounding_text(prefix, suffix):
    passage = make_text(0, 1_000)
    for standalone, embedded in zip(levels(passage), levels(prefix + passage + suffix)):
        assert set(standalone[8:-8]) <= set(embedded)


def test_fingerprints_estimate_jaccard_similarity_of_phrase_sets(spark):
    text = make_text(0, 1_000)
    fingerprinter = Fingerprinter()
    others = [
        text,
        f"shifted {text}",
        text[:-1] + "!",
        text[:3_000] + make_text(1, 500),
        make_text(2, 1_000),
        "",
    ]
    docs = documents(spark, enumerate(others)).withColumn("first", lit(text))
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("first"), fingerprinter.fingerprint("text")
    )
    comparison = fingerprinter.compare("first", "text")
    actual = to_indexed_pandas(
        docs.select(similarity.alias("apart"), comparison.alias("all")).select(
            "apart", "all.*"
        )
    )
    expected = [
        len(phrase_set(text) & phrase_set(other))
        / len(phrase_set(text) | phrase_set(other))
        for other in others
    ]
    assert (
        actual.apart.tolist()
        == actual.likeness.str[0].tolist()
        == pytest.approx(expected, abs=0.12)
    )
    assert actual.fingerprints.str[1].is_unique


def test_edge_case_rows(spark):
    fingerprinter = Fingerprinter()
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "print", fingerprinter.fingerprint("text")
    )
    actual = to_indexed_pandas(
        docs.withColumn(
            "near",
            fingerprinter.likeness("print", when(isnotnull("text"), col("print"))),
        )
    )
    assert (
        actual["print"].factorize()[0].tolist()
        == actual.text.fillna("").factorize()[0].tolist()
    )
    assert (
        (actual.near == 1).tolist()
        == actual.near.notna().tolist()
        == actual.text.notna().tolist()
    )
    assert (
        rows(documents(spark, []).select(fingerprinter.compare("text", "text"))) == []
    )


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    main(["document_fingerprints", "--data", small_dir, "--output", str(tmp_path)])
    fingerprints = to_indexed_pandas(
        (Output(spark, str(tmp_path)) / "result").read(), "doc_id"
    ).fingerprint
    texts = brute_force.read(small_dir, "documents").sort_values("doc_id").text
    assert fingerprints.factorize()[0].tolist() == texts.factorize()[0].tolist()
