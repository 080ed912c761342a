"""CSV ingestion jobs: load deed files into typed tables and report rejected lines."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedworth.deeds import COLUMNS, LAYOUTS
from deedworth.operators.ordering import zip_with_index
from deedworth.operators.tables import union_tables
from deedworth.plans.inputs import read_deed_lines
from deedworth.session import run_concurrently
from deedworth.sources.csv_inferred import (
    INFERRED_TYPES,
    InferredTable,
    validate_against_file_header,
)
from deedworth.sources.csv_records import (
    ACCEPTED,
    validate_lines,
    infer_field_types,
    read_csv_lines,
    rejected_lines,
    parse_records,
)
from deedworth.sources.local import create_local_df
from deedworth.sources.outputs import Output
from deedworth.sources.scratch import checkpoint

_CELL_TYPES = {
    "line_id": "bigint",
    "dataset": "string",
    "record_no": "bigint",
    "header_name": "string",
    "inferred_type": "string",
    **{f"{dtype}_value": dtype for dtype in INFERRED_TYPES},
}


def csv_load_deeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the deed files into one typed table per dataset, quarantining invalid lines.

    Writes ``deeds_train``, ``deeds_test`` and ``rejected_lines``. ``record_no`` is a deed's 0-based index within its
    dataset, in input order.
    """
    output = Output.at(spark, output_dir)
    validated = checkpoint(validate_lines(read_deed_lines(spark, data_dir), LAYOUTS))
    accepted = validated.where(col("status") == ACCEPTED).select(
        "line_id", "dataset", "line_text"
    )
    ordered, _ = run_concurrently(
        lambda: checkpoint(accepted.orderBy("line_id")),
        lambda: (output / "rejected_lines").write(rejected_lines(validated)),
    )

    def load_dataset(dataset: str) -> DataFrame:
        indexed = zip_with_index(ordered.where(col("dataset") == dataset), "record_no")
        return (output / f"deeds_{dataset}").write(
            parse_records(indexed, LAYOUTS[dataset], ["line_id", "record_no"])
        )

    tables = dict(
        zip(
            LAYOUTS,
            run_concurrently(*(partial(load_dataset, dataset) for dataset in LAYOUTS)),
            strict=True,
        )
    )
    return union_tables(tables).select("line_id", "dataset", "record_no", *COLUMNS)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected lines with their rejection reason and original text so they can be repaired."""
    return rejected_lines(validate_lines(read_deed_lines(spark, data_dir), LAYOUTS))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values to show which columns parse as numeric."""
    return infer_field_types(read_deed_lines(spark, data_dir))


def csv_load_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files with schemas inferred from their headers and values, and return one row per cell.

    Writes ``table_<dataset>`` and ``rejected_lines``, and reports each column as numeric or categorical.
    Files whose dataset cannot be determined from the file name or header are assigned to ``other``.
    """
    return _load_inferred(
        read_deed_lines(spark, data_dir).fillna({"dataset": "other"}),
        Output.at(spark, output_dir),
    )


def load_inferred_files(
    spark: SparkSession, paths: Mapping[str, str], output_dir: str | None = None
) -> DataFrame:
    """Like :func:`csv_load_inferred`, but read each dataset from the given file, directory or glob pattern."""
    return _load_inferred(read_csv_lines(spark, paths), Output.at(spark, output_dir))


def _load_inferred(lines: DataFrame, output: Output) -> DataFrame:
    validated = checkpoint(validate_against_file_header(lines))
    tables = InferredTable.per_dataset(validated)
    writes = (
        partial((output / f"table_{dataset}").write, table.typed())
        for dataset, table in tables.items()
    )
    run_concurrently(
        *writes, lambda: (output / "rejected_lines").write(rejected_lines(validated))
    )
    feature_types = {
        dataset: {
            name: "categorical" if dtype == "string" else "numeric"
            for name, dtype in table.types.items()
        }
        for dataset, table in tables.items()
    }
    output.report(columns=feature_types)
    if not tables:
        return create_local_df(
            output.spark, [], ", ".join(map(" ".join, _CELL_TYPES.items()))
        )
    return union_tables(
        {dataset: table.cells() for dataset, table in tables.items()}
    ).select(*_CELL_TYPES)
