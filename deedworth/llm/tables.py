"""Intermediate tables and bounded training samples."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from deedworth.llm.columns import valid_text
from deedworth.session import temporary_settings
from deedworth.sources.local import create_local_df
from deedworth.sources.scratch import new_scratch_path, scratch_table


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared scratch storage so it survives executor loss, and let Spark clean up its shuffle files."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return scratch_table(df, name)


@contextmanager
def interim_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a ``materialise`` function for tables scoped to this block. Their temporary folder is deleted on exit."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(new_scratch_path(spark, "interim"))
    try:
        yield lambda df, name: materialise(df, f"{folder.getName()}/{name}")
    finally:
        recursive = True
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, recursive)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample whole texts labelled 0 or 1 for classifier training, returning ``(draw, text, label)``.

    At most ``max_rows`` rows and ``max_bytes`` of text are sampled by hash, so the result is independent of
    partitioning. Rows are deduplicated on text and label so that duplicates cannot dominate the fit. Rows with a null
    id, text or label are dropped.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .where(col("label").isin(0, 1))
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    texts = texts.select(
        xxhash64("text", "label").alias("draw"),
        valid_text("text").alias("text"),
        "label",
    )
    texts = materialise(texts.distinct(), "sample")

    selected_hashes, remaining_bytes = [], max_bytes
    for row_hash, num_bytes in (
        texts.select("draw", octet_length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    ):
        if num_bytes <= remaining_bytes:
            selected_hashes.append((row_hash,))
            remaining_bytes -= num_bytes
    return texts.join(
        broadcast(create_local_df(docs.sparkSession, selected_hashes, "draw bigint")),
        "draw",
        "semi",
    )
