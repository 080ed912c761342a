"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last returns
an unmodified subset of its input rows. Empty input produces empty output. Columns other than ``doc_id``, ``text`` and
``lang`` pass through regardless of name, and rows with a null id are evaluated on their text like any other row.
"""

from pyspark.sql import DataFrame, SparkSession

from deedworth.llm.decontamination import Decontaminator
from deedworth.llm.jaccard_join import JaccardJoin
from deedworth.llm.language import LanguageFilters
from deedworth.llm.pieces import PieceTokenizer
from deedworth.llm.quality import QualityClassifier
from deedworth.llm.tables import materialise
from deedworth.sources.tables import read_table

MIN_QUALITY = 0.5
# Minimum fraction of a text's character n-grams that must match the detected language.
MIN_LANGUAGE_SCORE = 0.2


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fitted on the labelled data in ``sf_dir``. Without labels, keep all rows."""
    classifier = QualityClassifier.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.where(classifier.probability("text") >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column.

    If no row has a language label, the filter is skipped and all rows are kept.
    """
    filters = LanguageFilters.fit(docs)
    return (
        docs.where(filters.identify("text")["score"] >= MIN_LANGUAGE_SCORE)
        if filters.languages
        else docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the smallest id in each group."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return Decontaminator().drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``token_ids``, ``n_tokens`` and ``lossless``. Null text yields null ids."""
    return PieceTokenizer().encode(docs).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
