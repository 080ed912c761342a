"""Test that results are unchanged when tasks fail late in execution and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deedworth.llm.jaccard_join import JaccardJoin
from deedworth.llm.packing import PackedCorpus, load_encoding
from deedworth.llm.pieces import PieceTokenizer
from deedworth.llm.warc import WarcArchive
from deedworth.session import temporary_settings
from deedworth.sources.scratch import checkpoint
from tests.compare import rows
from tests.llm.corpus import documents, make_text


@pytest.fixture
def docs(spark):
    """Yield exact and near-duplicate documents that tasks read in small Arrow batches."""
    texts = [make_text(i % 10) + " more" * (i % 3) for i in range(60)]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        yield checkpoint(
            documents(spark, enumerate(texts)).select("doc_id", "text").repartition(2)
        )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after its last row."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def test_tokens_are_packed_exactly_once_on_retry(docs, tmp_path):
    def pack_and_collect(df: DataFrame, dir_name: str) -> list[tuple]:
        corpus = PackedCorpus.write(
            df, str(tmp_path / dir_name), load_encoding(), length=128, shard_tokens=1000
        )
        return rows(corpus.sequences().drop("shard"))

    assert pack_and_collect(fail_first_attempt(docs), "retried") == pack_and_collect(
        docs, "undisturbed"
    )


def test_pages_are_archived_exactly_once_on_retry(docs, tmp_path):
    pages = docs.selectExpr(
        "doc_id AS page_id",
        "concat('https://example.org/', doc_id) AS url",
        "text AS html",
    )
    archive = WarcArchive.write(
        fail_first_attempt(pages), str(tmp_path / "archive"), file_bytes=2000
    )
    assert rows(
        archive.read(archive.index()).select("page_id", col("payload").cast("string"))
    ) == rows(docs)


def test_links_are_counted_exactly_once_on_retry(docs):
    assert rows(JaccardJoin().link(fail_first_attempt(docs))) == rows(
        JaccardJoin().link(docs)
    )


def test_bpe_dropout_is_deterministic_on_retry(docs):
    tokenizer = PieceTokenizer()
    assert rows(tokenizer.encode(fail_first_attempt(docs))) == rows(
        tokenizer.encode(docs)
    )
