"""Validate CSV lines and parse them into typed records.

The input is a DataFrame of lines: ``(line_id, dataset, file_name, line_no, line_text)``. Line 0 of each file is its
header, and multiline records are not supported. ``dataset`` identifies the file's expected layout.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    split,
    substring_index,
    when,
)

from deedworth.deeds import Field
from deedworth.functions.cells import to_integer, to_number
from deedworth.functions.csv_text import (
    ANY_FIELD,
    INTEGER_FIELD,
    matches_field_patterns,
    split_fields,
    without_byte_order_mark,
)
from deedworth.operators.lookup import Lookup
from deedworth.operators.tables import union_tables
from deedworth.sources.scratch import checkpoint
from deedworth.sources.text_lines import (
    with_line_numbers,
    read_lines,
    with_file_metadata,
)

Layouts = Mapping[str, Sequence[Field]]

ACCEPTED = "accepted"
EMPTY = "empty"
HEADER_LINE = "header_line"
REJECTION_REASONS = ("header", "shape", "integer")


def read_csv_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read lines from each dataset's file, directory or glob pattern. ``line_id`` is unique across datasets."""
    lines_by_dataset = {
        dataset: read_lines(spark, path).withColumn(
            "line_id", col("line_id") * len(paths) + index
        )
        for index, (dataset, path) in enumerate(paths.items())
    }
    return union_tables(lines_by_dataset)


def read_csv_folder(spark: SparkSession, data_dir: str, layouts: Layouts) -> DataFrame:
    """Read lines from every text file in ``data_dir``, regardless of file name."""
    return with_dataset(
        with_line_numbers(exclude_parquet_files(spark.read.text(data_dir))), layouts
    )


def exclude_parquet_files(text_df: DataFrame) -> DataFrame:
    """Prune Parquet files from a text scan without opening them, and add file metadata to the remaining lines."""
    return with_file_metadata(
        text_df.where(~col("_metadata.file_name").endswith(".parquet"))
    )


def with_dataset(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Add a ``dataset`` column based on the file name prefix (case-insensitive), falling back to the file's header.

    The value is null if neither matches a dataset, and :func:`validate_lines` then rejects the line.
    """
    base_name = lower(substring_index("file_name", "/", -1))
    prefix_matches = (
        when(base_name.startswith(dataset), dataset) for dataset in layouts
    )
    files_df = _filter_header_lines(lines_df).select(
        "file_name",
        coalesce(*prefix_matches, _infer_dataset_from_header(layouts)).alias("dataset"),
    )
    return Lookup.build(files_df, "file_name").attach(lines_df, spread_by="line_id")


def validate_lines(lines_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Validate each line against its dataset's layout and add a ``status`` column.

    The status is ``header_line``, ``empty``, ``accepted``, or the first applicable rejection reason:

    * ``header``: the file's header is missing or does not exactly match the dataset's layout;
    * ``shape``: the line has malformed quoting, or its field count differs from the header's;
    * ``integer``: an integer column contains a non-empty value that is not an integer.
    """
    text = col("line_text")
    status = when(col("line_no") <= 0, HEADER_LINE).when(text == "", EMPTY)
    for dataset, layout in layouts.items():
        field_patterns = [
            INTEGER_FIELD if field.data_type == "bigint" else ANY_FIELD
            for field in layout
        ]
        record_status = when(matches_field_patterns(text, field_patterns), ACCEPTED)
        record_status = record_status.when(
            matches_field_patterns(text, [ANY_FIELD] * len(layout)), "integer"
        ).otherwise("shape")
        status = status.when(
            (col("dataset") == dataset) & (col("_header") == dataset), record_status
        )
    headers = _filter_header_lines(lines_df).select(
        "file_name", _infer_dataset_from_header(layouts).alias("_header")
    )
    headers = Lookup.build(headers, "file_name")
    return (
        headers.attach(lines_df, spread_by="line_id")
        .withColumn("status", status.otherwise("header"))
        .drop("_header")
    )


def accepted_lines(validated_df: DataFrame, dataset: str) -> DataFrame:
    """Return the lines of ``dataset`` that passed validation."""
    return validated_df.where((col("dataset") == dataset) & (col("status") == ACCEPTED))


def parse_records(
    accepted_df: DataFrame, layout: Sequence[Field], keep: Sequence[str]
) -> DataFrame:
    """Parse accepted lines into typed columns, passing through the ``keep`` columns.

    Empty fields become null; all other values are cast without further cleaning.
    """
    typed_cols = (
        nullif(col("_fields")[index], lit(""))
        .try_cast(field.data_type)
        .alias(field.name)
        for index, field in enumerate(layout)
    )
    return accepted_df.withColumn("_fields", split_fields(col("line_text"))).select(
        *keep, *typed_cols
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return ``(line_id, file_name, line_no, reason, line_text)`` for the lines that failed validation."""
    rejected_df = validated_df.where(col("status").isin(*REJECTION_REASONS))
    return rejected_df.select(
        "line_id", "file_name", "line_no", col("status").alias("reason"), "line_text"
    )


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type of each field in files with arbitrary headers.

    Returns ``(file_name, field_no, header_name, records, empty_fields, inferred_type)``. A field is ``bigint`` if there
    is at least one record and all values are integers, ``double`` if all non-empty values are numeric, and ``string``
    otherwise. Lines with malformed quoting or the wrong number of fields are ignored.
    """
    headers_df = checkpoint(
        _filter_header_lines(lines_df).select(
            "file_name", split(_header_text(), ",").alias("names")
        )
    )
    field_count_lookup = Lookup.measure(
        headers_df.select("file_name", size("names").alias("width")), "file_name"
    )
    data_lines_df = lines_df.where((col("line_no") > 0) & (col("line_text") != ""))
    parsed_df = field_count_lookup.attach(
        data_lines_df, spread_by="line_id"
    ).withColumn("fields", split_fields(col("line_text")))
    valid_fields = when(size("fields") == col("width"), col("fields"))
    field_value = col("text")
    counts_df = (
        parsed_df.select(
            "file_name", posexplode(valid_fields).alias("field_no", "text")
        )
        .groupBy("file_name", "field_no")
        .agg(
            count("*").alias("records"),
            count_if(field_value == "").alias("empty_fields"),
            count(to_integer(field_value)).alias("integers"),
            count(to_number(field_value)).alias("numbers"),
        )
    )
    field_names_df = headers_df.select(
        "file_name", posexplode("names").alias("field_no", "header_name")
    )
    record_count = col("records")
    inferred_type = (
        when((record_count > 0) & (col("integers") == record_count), "bigint")
        .when(col("numbers") + col("empty_fields") == record_count, "double")
        .otherwise("string")
    )
    field_stats_df = field_names_df.join(
        counts_df, ["file_name", "field_no"], "left"
    ).fillna(0)
    return field_stats_df.select(
        *field_names_df.columns,
        "records",
        "empty_fields",
        inferred_type.alias("inferred_type")
    )


def _filter_header_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(col("line_no") == 0)


def _header_text() -> Column:
    return without_byte_order_mark(col("line_text"))


def _infer_dataset_from_header(layouts: Layouts) -> Column:
    expected_headers = {
        dataset: ",".join(field.header for field in layout)
        for dataset, layout in layouts.items()
    }
    return coalesce(
        *(
            when(_header_text() == header, dataset)
            for dataset, header in expected_headers.items()
        )
    )
