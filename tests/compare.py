"""Helpers for comparing results and running DuckDB queries over a data directory."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_indexed_pandas(df: DataFrame, *key_cols: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, indexed and sorted by the given columns, which must form a unique key."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(key_cols), verify_integrity=True).sort_index()
        if key_cols
        else pdf
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-9, atol: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in float_cols:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        ), name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol, atol, err_msg=name
        )


def assert_close(
    actual: pd.Series | pd.DataFrame,
    expected: pd.Series | pd.DataFrame,
    rtol=1e-7,
    atol=1e-6,
) -> None:
    """Assert that axis labels match in any order and values are equal within a tolerance."""
    assert all(
        sorted(left) == sorted(right)
        for left, right in zip(actual.axes, expected.axes, strict=True)
    )
    np.testing.assert_allclose(
        actual.astype(float), expected.reindex_like(actual).astype(float), rtol, atol
    )
