"""Load arbitrary CSV files, taking column names from their headers and inferring types from all values.

The input is a DataFrame of lines, as in :mod:`deedworth.sources.csv_records`. Columns are matched across files by exact
name, and a column missing from a file is treated as empty.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from deedworth.functions.cells import to_integer, to_number
from deedworth.functions.csv_text import split_fields, without_byte_order_mark
from deedworth.functions.literals import array_literal
from deedworth.operators.lookup import Lookup
from deedworth.operators.ordering import zip_with_index
from deedworth.sources.csv_records import ACCEPTED, EMPTY, HEADER_LINE
from deedworth.sources.scratch import checkpoint

INFERRED_TYPES = ("bigint", "double", "string")
_POSITION_COLUMNS = ("line_id", "record_no")


def validate_against_file_header(lines_df: DataFrame) -> DataFrame:
    """Add each line's validation ``status``, its file's column ``names`` and its parsed ``fields``.

    The status is ``header`` if the file's header is missing, empty, malformed or has duplicate names, and ``shape`` if
    the line has malformed quoting or the wrong number of fields. A repeated header is marked ``header_line``.
    """
    text = col("line_text")
    text_without_bom = without_byte_order_mark(col("line_text"))
    headers_df = lines_df.where("line_no = 0").select(
        "file_name",
        text_without_bom.alias("header"),
        split_fields(text_without_bom).alias("names"),
    )
    valid_headers_df = headers_df.where(
        (col("header") != "") & (size(array_distinct("names")) == size("names"))
    )
    joined_df = Lookup.build(valid_headers_df, "file_name").attach(
        lines_df, spread_by="line_id"
    )
    status = (
        when((col("line_no") <= 0) | (text_without_bom == col("header")), HEADER_LINE)
        .when(text == "", EMPTY)
        .when(isnull("names"), "header")
        .when(array_size("fields") == array_size("names"), ACCEPTED)
        .otherwise("shape")
    )
    return (
        joined_df.withColumn("fields", split_fields(text))
        .withColumn("status", status)
        .drop("header")
    )


@dataclass(frozen=True)
class InferredTable:
    """A dataset's records, numbered in input order, and its inferred column types in order of first appearance."""

    records: DataFrame
    types: Mapping[str, str]

    @classmethod
    def per_dataset(cls, validated_df: DataFrame) -> dict[str, "InferredTable"]:
        """Infer the schema and build a table for each dataset that has a valid header.

        A column is ``bigint`` if it holds an integer in every record, ``double`` if all its non-empty values are
        numeric, and ``string`` otherwise.
        """
        accepted_df = validated_df.where(col("status") == ACCEPTED)
        ordered_df = checkpoint(
            accepted_df.select("dataset", "line_id", "names", "fields").orderBy(
                "line_id"
            )
        )
        row_counts = dict(ordered_df.groupBy("dataset").count().collect())
        field_value = col("fields")
        type_counts = (
            ordered_df.select("dataset", inline(arrays_zip("names", "fields")))
            .groupBy("dataset", "names")
            .agg(
                count(to_integer(field_value)),
                count_if((field_value != "") & isnull(to_number(field_value))),
            )
        )
        type_counts = {
            (dataset, name): counts for dataset, name, *counts in type_counts.collect()
        }
        headers_df = validated_df.where("line_no = 0")
        columns_df = headers_df.select(
            "dataset", "line_id", posexplode("names").alias("place", "name")
        )
        columns_df = columns_df.groupBy("dataset", "name").agg(
            F.min(struct("line_id", "place")).alias("first")
        )

        schemas = {}
        for dataset, name, _ in sorted(
            columns_df.collect(), key=lambda row: row["first"]
        ):
            integer_count, non_numeric_count = type_counts.get((dataset, name), (0, 0))
            data_type = (
                "bigint"
                if integer_count == row_counts.get(dataset)
                else "string" if non_numeric_count else "double"
            )
            schemas.setdefault(dataset, {})[name] = data_type
        return {
            dataset: cls(
                zip_with_index(
                    ordered_df.where(col("dataset") == dataset), "record_no"
                ),
                schema,
            )
            for dataset, schema in schemas.items()
        }

    def typed(self) -> DataFrame:
        """Return ``line_id``, ``record_no`` and each column cast to its inferred type.

        Empty fields become null, and strings are not trimmed. Underscores are appended to any name that would collide
        with an earlier one in Spark, such as a name that differs only in case.
        """
        typed_cols = (
            col("texts")[index].cast(data_type)
            for index, data_type in enumerate(self.types.values())
        )
        typed_df = self.records.withColumn("texts", self._texts()).select(
            *_POSITION_COLUMNS, *typed_cols
        )
        return typed_df.toDF(
            *_deduplicate_column_names([*_POSITION_COLUMNS, *self.types])
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per record and column, storing each field in the value column for its ``inferred_type``."""
        long_df = self.records.select(
            *_POSITION_COLUMNS, posexplode(self._texts()).alias("place", "text")
        )
        header_name, inferred_type = (
            array_literal(values, "string")[col("place")]
            for values in (self.types, self.types.values())
        )
        value_cols = (
            when(inferred_type == data_type, col("text").try_cast(data_type)).alias(
                f"{data_type}_value"
            )
            for data_type in INFERRED_TYPES
        )
        return long_df.select(
            *_POSITION_COLUMNS,
            header_name.alias("header_name"),
            inferred_type.alias("inferred_type"),
            *value_cols,
        )

    def _texts(self) -> Column:
        """Return an array of a record's raw values in schema order, with null for empty or missing fields."""

        def get_field(name: Column) -> Column:
            return nullif(
                get("fields", (array_position("names", name) - 1).cast("int")), lit("")
            )

        return transform(array_literal(self.types, "string"), get_field)


def _deduplicate_column_names(names: Iterable[str]) -> list[str]:
    unique_names = {}
    for name in names:
        while not name or name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
