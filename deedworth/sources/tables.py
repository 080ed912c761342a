"""Readers for the input tables, each stored as a ``<table>.parquet`` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from deedworth.deeds import LAYOUTS, ROW_ID
from deedworth.sources.files import exists


def deed_schema(dataset: str) -> str:
    """Return the DDL schema of the ``train`` or ``test`` deeds, excluding the row id."""
    return ", ".join(f"{field.name} {field.data_type}" for field in LAYOUTS[dataset])


STREAM_SCHEMAS = {
    "deeds_train": f"{ROW_ID} bigint, {deed_schema('train')}",
    "deeds_test": f"{ROW_ID} bigint, {deed_schema('test')}",
    "deed_csv_lines": "line_id bigint, dataset string, file_name string, line_no bigint, line_text string",
    "closing_prices": "notice_id bigint, row_id bigint, sale_price string, recorded_at timestamp_ntz",
    "valuations": "valuation_id bigint, valuer string, row_id bigint, estimate double, issued_at timestamp_ntz",
}


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in the data directory."""
    return exists(spark, f"{data_dir}/{table}.parquet")


def require_table(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise ``FileNotFoundError`` naming the table if it is missing from the data directory."""
    if not has_table(spark, data_dir, table):
        raise FileNotFoundError(
            f"This job needs the table {table}, but there is no {table}.parquet in {data_dir}"
        )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a batch DataFrame, inferring the schema from its files."""
    require_table(spark, data_dir, table)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a file stream reader. Without ``files_per_batch``, all available files go into one micro-batch."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None
) -> DataFrame:
    """Read a table as a Parquet file stream using its declared schema."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{table}.parquet}}"
    return (
        stream_reader(spark, files_per_batch)
        .schema(STREAM_SCHEMAS[table])
        .parquet(pattern)
    )
