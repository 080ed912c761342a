"""Read and write submission files: CSV predictions identified only by row position.

A submission is a directory of CSV files, each with its own header. Reading them in file name order yields the
predictions in input order. They are written in parallel, one file per range partition of the input.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    substring_index,
)

from deedworth.deeds import PRICE_HEADER
from deedworth.functions.csv_text import BYTE_ORDER_MARK, without_byte_order_mark
from deedworth.operators.ordering import add_group_row_number
from deedworth.sources.text_lines import with_line_numbers, with_file_metadata

FILE_ROW = "file_row"
SUBMISSION = "submission"


class SubmissionLayout(Enum):
    """Header fields for the two submission formats."""

    # One price per line. The byte order mark makes spreadsheets read the header as UTF-8.
    PLAIN = (BYTE_ORDER_MARK + PRICE_HEADER,)
    # A 0-based index and the price, under the header ',0'.
    INDEXED = ("", "0")


def submission_name(owner: Column) -> Column:
    """Build a readable, path-safe submission directory name, unique per owner even on case-insensitive file systems."""
    slug = substring(regexp_replace(owner, "[^A-Za-z0-9]+", "_"), 1, 40)
    return concat(slug, lit("-"), substring(sha2(owner, 256), 1, 32))


def write_submission(
    df: DataFrame,
    path: str,
    layout: SubmissionLayout,
    value_col: str,
    several: bool = False,
    in_ranges: bool = False,
) -> None:
    """Write ``value_col`` to a new directory, ordered by ``file_row``.

    With ``several``, the output is partitioned by the ``submission`` column. Set ``in_ranges`` to skip the shuffle when
    ``df`` is already range-partitioned in output order, as it is right after row numbering.
    """
    partition_cols = [SUBMISSION] if several else []
    data_cols = (
        [value_col] if layout is SubmissionLayout.PLAIN else [FILE_ROW, value_col]
    )
    sort = df.sortWithinPartitions if in_ranges else df.orderBy
    sorted_df = (
        sort(*partition_cols, FILE_ROW)
        .select(*partition_cols, *data_cols)
        .toDF(*partition_cols, *layout.value)
    )
    sorted_df.write.partitionBy(*partition_cols).csv(
        path, header=True, emptyValue="", encoding="UTF-8", lineSep="\n"
    )


def read_submission(
    spark: SparkSession,
    path: str,
    layout: SubmissionLayout,
    value_col: str,
    several: bool = False,
) -> DataFrame:
    """Read ``([submission,] file_row, <value_col>)``. ``file_row`` is the stored index, or else the row position."""
    header = ",".join(layout.value).removeprefix(BYTE_ORDER_MARK)
    lines = with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    lines = lines.where(without_byte_order_mark(col("line_text")) != header)
    partition_cols: Sequence[str] = ()
    if several:
        partition_cols = (SUBMISSION,)
        lines = lines.withColumn(
            SUBMISSION, regexp_extract("file_name", f"/{SUBMISSION}=([^/]+)/[^/]+$", 1)
        )
    if layout is SubmissionLayout.INDEXED:
        lines = lines.withColumn(
            FILE_ROW, substring_index("line_text", ",", 1).try_cast("bigint")
        )
    else:
        lines = with_line_numbers(lines).withColumnRenamed("line_id", FILE_ROW)
        lines = (
            add_group_row_number(lines, FILE_ROW, SUBMISSION, FILE_ROW)
            if several
            else lines
        )
    return lines.select(
        *partition_cols,
        FILE_ROW,
        substring_index("line_text", ",", -1).try_cast("double").alias(value_col),
    )
