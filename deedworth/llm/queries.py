"""Jobs that run each operator on a full table in a data directory, using default parameters.

The directory holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Jobs that train a model hold out one fold of the documents and flag
it as ``held_out``, so their output can also be used for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, sha2

from deedworth.llm.columns import in_fold
from deedworth.llm.decontamination import Decontaminator
from deedworth.llm.fingerprints import Fingerprinter
from deedworth.llm.jaccard_join import JaccardJoin
from deedworth.llm.language import LanguageFilters
from deedworth.llm.packing import PackedCorpus, load_encoding
from deedworth.llm.pieces import PieceTokenizer
from deedworth.llm.quality import QualityClassifier
from deedworth.llm.suffix_tree import SuffixTreeModel
from deedworth.llm.toxicity import ToxicityScorer
from deedworth.llm.warc import WarcArchive
from deedworth.sources.outputs import Output
from deedworth.sources.tables import read_table


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count in the near-duplicate graph."""
    return JaccardJoin().link(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, training on the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return classifier.transform(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed token matrices to ``packed``, and read every sequence back."""
    with (Output.at(spark, output_dir) / "packed").new_version() as folder:
        corpus = PackedCorpus.write(
            read_table(spark, data_dir, "documents"), folder, load_encoding()
        )
    return corpus.sequences()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    scorer = ToxicityScorer.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return scorer.transform(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``archive``, read them back via the index and return each record's metadata."""
    with (Output.at(spark, output_dir) / "archive").new_version() as folder:
        archive = WarcArchive.write(read_table(spark, data_dir, "pages"), folder)
    return archive.read(archive.index()).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    filters = LanguageFilters.fit(docs.where(~held_out))
    return filters.transform(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability under a suffix tree model trained on four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 1)
    model = SuffixTreeModel.fit(docs.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document so that it can be compared later without its text."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", Fingerprinter().fingerprint("text").alias("fingerprint")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its containment score."""
    return Decontaminator().find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with BPE-dropout, and check that the ids decode to the original text."""
    encoded = PieceTokenizer().encode(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")
