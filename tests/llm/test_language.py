"""Test language identification on held-out data and synthetic languages."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import coalesce, col, lit, substring, when

import corpus_pipeline
from deedworth.llm import queries
from deedworth.llm.language import LanguageFilters
from tests import brute_force
from tests.compare import to_indexed_pandas, rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text

# More languages than fit in a one-byte bitmask. Each has a unique consonant, which is also its label.
CONSONANTS = "bcdfghjklm"


def make_language_text(consonant: str, seed: int, count: int = 200) -> str:
    return make_text(seed, count, syllables=[consonant + vowel for vowel in "aeiou"])


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    """Fit filters small enough to have a significant false positive rate."""
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((100, make_language_text(consonant, 0)) for consonant in CONSONANTS),
            (100, None),
        ],
    )
    lang = when(col("doc_id") == 100, coalesce(substring("text", 1, 1), lit("b")))
    return LanguageFilters.fit(docs.withColumn("lang", lang), min_slots=2**11)


def test_held_out_accuracy(spark, medium_dir):
    predicted = to_indexed_pandas(
        queries.predicted_languages(spark, medium_dir), "doc_id"
    )
    held_out = (
        brute_force.read(medium_dir, "documents")
        .join(predicted, "doc_id")
        .query("held_out")
    )
    assert (held_out.lang == held_out.lang_pred).groupby(
        held_out.lang
    ).mean().min() > 0.95
    assert predicted.score.between(0, 1).all()


def test_identifies_ten_languages_case_insensitively(spark, filters):
    docs = documents(
        spark,
        enumerate(
            make_language_text(consonant, 1, 20).upper() for consonant in CONSONANTS
        ),
    )
    assert rows(filters.transform(docs).select("doc_id", "lang_pred")) == list(
        enumerate(CONSONANTS)
    )


def test_score_is_corrected_for_false_positives(spark, filters):
    unknown_docs = documents(
        spark,
        [
            (
                0,
                make_text(
                    0, 20_000, syllables=[chr(0x4E00 + offset) for offset in range(500)]
                ),
            )
        ],
    )
    uncorrected = replace(
        filters, false_positive_rates=0 * filters.false_positive_rates
    )
    assert (
        filters.transform(unknown_docs).first().score
        < uncorrected.transform(unknown_docs).first().score / 3
    )


def test_edge_case_rows_and_save_load_round_trip(spark, filters, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    path = str(tmp_path / "filters.json")
    filters.save(spark, path)
    predicted = to_indexed_pandas(filters.transform(docs))
    assert to_indexed_pandas(LanguageFilters.load(spark, path).transform(docs)).equals(
        predicted
    )
    has_no_letters = [
        text is None or not any(map(str.isalpha, text)) for _, text in EDGE_CASE_ROWS
    ]
    assert (predicted.lang_pred == "und").tolist() == has_no_letters
    assert predicted.score.between(0, 1).all()
    assert not predicted.score[has_no_letters].any()


def test_language_with_millions_of_rare_ngrams_is_not_filtered_out(spark):
    # Synthetic texts over a large alphabet without spaces, so nearly every n-gram is unique.
    alphabet = [chr(0x4E00 + offset) for offset in range(3_000)]
    texts = (
        "".join(random.Random(seed).choices(alphabet, k=7_000)) for seed in range(100)
    )
    docs = documents(spark, enumerate(texts)).withColumn("lang", lit("xx"))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 100
    assert LanguageFilters.fit(docs).false_positive_rates.max() < 0.05


def test_predicts_undetermined_without_training_data(spark):
    empty_filters = LanguageFilters.fit(documents(spark, []))
    assert rows(
        empty_filters.transform(documents(spark, [(1, "text")])).select(
            "lang_pred", "score"
        )
    ) == [("und", 0.0)]
    assert rows(empty_filters.transform(documents(spark, []))) == []
