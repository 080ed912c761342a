"""Streaming ingestion of deed CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from deedworth.deeds import LAYOUTS
from deedworth.sources import csv_records
from deedworth.sources.outputs import Output
from deedworth.sources.scratch import checkpoint
from deedworth.sources.tables import deed_schema, has_table, stream_reader, stream_table
from deedworth.sources.text_lines import with_line_numbers
from deedworth.streaming.batches import FILES_PER_BATCH, AppendTable, run_stream

_LEDGER_SCHEMA = "file_name string, total_lines bigint, empty_lines bigint, accepted_lines bigint, rejected_lines bigint"
_QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new deed files into typed tables and return the ledger of per-file line counts by status.

    Accepted records are appended to ``deeds_train`` and ``deeds_test``, and rejected lines to ``quarantine``. The
    source is ``deed_csv_lines`` if that table exists; all lines of a CSV file must then arrive in the same micro-batch.
    Otherwise, all text files in the data directory are read. Those arrive whole, so a backlog can span several batches.
    """
    output = Output.at(spark, output_dir)
    if has_table(spark, data_dir, "deed_csv_lines"):
        lines = stream_table(spark, data_dir, "deed_csv_lines", files_per_batch)
        run_stream(
            lines,
            output,
            lambda batch_df, batch_id: _ingest_batch(batch_df, batch_id, output),
        )
    else:
        text_df = csv_records.exclude_parquet_files(
            stream_reader(spark, files_per_batch or FILES_PER_BATCH).text(data_dir)
        )
        run_stream(
            text_df,
            output,
            lambda batch_df, batch_id: _ingest_batch(
                _to_csv_lines(batch_df), batch_id, output
            ),
        )
    return _ledger_table(output).read()


def read_ingested_deeds(output: Output, dataset: str) -> DataFrame:
    """Read the ingested ``train`` or ``test`` deeds with their source file names and line numbers."""
    return _deeds_table(output, dataset).read()


def read_quarantined_lines(output: Output) -> DataFrame:
    """Read the quarantined lines with their rejection reasons."""
    return _quarantine_table(output).read()


def _deeds_table(output: Output, dataset: str) -> AppendTable:
    return AppendTable(
        output / f"deeds_{dataset}",
        f"file_name string, line_no bigint, {deed_schema(dataset)}",
    )


def _quarantine_table(output: Output) -> AppendTable:
    return AppendTable(output / "quarantine", _QUARANTINE_SCHEMA)


def _ledger_table(output: Output) -> AppendTable:
    return AppendTable(output / "ledger", _LEDGER_SCHEMA)


def _to_csv_lines(text_df: DataFrame) -> DataFrame:
    return csv_records.with_dataset(with_line_numbers(text_df), LAYOUTS)


def _ingest_batch(lines: DataFrame, batch_id: int, output: Output) -> None:
    validated_df = checkpoint(csv_records.validate_lines(lines, LAYOUTS))
    for dataset, layout in LAYOUTS.items():
        records = csv_records.parse_records(
            csv_records.accepted_lines(validated_df, dataset),
            layout,
            ["file_name", "line_no"],
        )
        _deeds_table(output, dataset).append(records, batch_id)
    _quarantine_table(output).append(
        csv_records.rejected_lines(validated_df).drop("line_id"), batch_id
    )

    status = col("status")
    ledger = validated_df.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        count_if(status == csv_records.EMPTY).alias("empty_lines"),
        count_if(status == csv_records.ACCEPTED).alias("accepted_lines"),
        count_if(status.isin(*csv_records.REJECTION_REASONS)).alias("rejected_lines"),
    )
    # Write the ledger last, so any file it lists is fully committed to the other tables.
    _ledger_table(output).append(ledger, batch_id)
