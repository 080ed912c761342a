"""Read text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, monotonically_increasing_id

from deedworth.operators.lookup import Lookup
from deedworth.operators.ordering import add_prefix_sum
from deedworth.sources.scratch import checkpoint


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``(file_name, split_start, line_text)`` from a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a global ``line_id`` and a 0-based per-file ``line_no`` to the output of :func:`with_file_metadata`.

    Large files are read as parallel input splits, and line order is preserved within each split. The lines therefore
    need no sort: a prefix sum over the per-split line counts gives each split's starting line number.
    """
    split_key = concat_ws(":", "split_start", "file_name").alias("_split")
    checkpointed_df = checkpoint(
        lines.withColumn("_serial", monotonically_increasing_id())
    )
    split_cols = ["file_name", "split_start"]
    split_stats = checkpointed_df.groupBy(*split_cols).agg(
        F.min("_serial").alias("first"), count("*").alias("lines")
    )
    split_stats = add_prefix_sum(split_stats, split_cols, "lines", "before")
    split_offsets = split_stats.select(
        split_key,
        (col("before") - col("first")).alias("_shift"),
        F.min("before").over(Window.partitionBy("file_name")).alias("_file_start"),
    )
    joined_df = Lookup.build(split_offsets, "_split").attach(
        checkpointed_df.select("*", split_key), "_serial"
    )
    line_id = col("_serial") + col("_shift")
    line_number_cols = line_id.alias("line_id"), (line_id - col("_file_start")).alias(
        "line_no"
    )
    return joined_df.select(*lines.drop("split_start").columns, *line_number_cols)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text from a file, directory or glob as ``(file_name, line_text, line_id, line_no)``."""
    return with_line_numbers(with_file_metadata(spark.read.text(path)))
