"""Replace missing-value markers with nulls, parse numeric strings and extract the label column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, nullifzero
from pyspark.sql.types import IntegralType, NumericType, StringType

from deedworth.functions.cells import (
    MISSING_VALUE_MARKERS,
    is_malformed,
    to_number,
    null_if_zero_or_nan,
    unmarked_text,
)
from deedworth.operators.tables import require_columns

LABEL = "label"


def build_cleaned_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    numeric_string_cols: Sequence[str],
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> dict[str, Column]:
    """Build an expression that maps missing values to null for each numeric or string column not in ``id_cols``."""
    cleaned_cols = {}
    for field in df.schema.fields:
        name = field.name
        if name in id_cols:
            continue
        if isinstance(field.dataType, IntegralType):
            cleaned_cols[name] = nullifzero(name)
        elif isinstance(field.dataType, NumericType):
            cleaned_cols[name] = null_if_zero_or_nan(col(name))
        elif isinstance(field.dataType, StringType):
            cleaned_cols[name] = (
                to_number if name in numeric_string_cols else unmarked_text
            )(col(name), markers)
    return cleaned_cols


def nullify_missing(
    df: DataFrame,
    id_cols: Sequence[str],
    numeric_string_cols: Sequence[str],
    markers: Sequence[str] = MISSING_VALUE_MARKERS,
) -> DataFrame:
    """Replace missing-value markers and zeros with null, except in ``id_cols``.

    Columns in ``numeric_string_cols`` are parsed as doubles, and malformed values become null.
    """
    return df.withColumns(
        build_cleaned_columns(df, id_cols, numeric_string_cols, markers)
    )


def malformed_cells(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``(key, column_name, cell_text)`` for each cell in ``columns`` that is neither missing nor a number."""
    return df.unpivot([key], list(columns), "column_name", "cell_text").where(
        is_malformed(col("cell_text"))
    )


def count_malformed(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count the malformed values in each numeric string column."""
    return (
        df.agg(*(count_if(is_malformed(col(name))).alias(name) for name in columns))
        .first()
        .asDict()
    )


def validate_numeric_strings(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any columns that contain malformed numeric strings."""
    errors = [
        f"{name} ({count} cells)"
        for name, count in count_malformed(df, columns).items()
        if count
    ]
    if errors:
        raise ValueError(f"Malformed number text in {', '.join(errors)}")


def extract_label(df: DataFrame, target: str) -> DataFrame:
    """Keep rows where ``target`` is a non-zero number (including negatives) and rename the column to ``label``."""
    require_columns(df, [target])
    return (
        df.where(col(target) != 0)
        .withColumn(LABEL, col(target).cast("double"))
        .drop(target)
    )
