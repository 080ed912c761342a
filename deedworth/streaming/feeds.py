"""Streaming jobs for the price notice and valuation feeds, which contain late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, sqrt, struct

from deedworth.deeds import PRICE, ROW_ID
from deedworth.functions.aggregates import weighted_mean
from deedworth.functions.cells import to_month, to_number, null_if_zero_or_nan
from deedworth.operators.clean import LABEL
from deedworth.operators.lookup import Lookup
from deedworth.operators.metrics import PREDICTION
from deedworth.plans.evaluation import join_with_prices, read_recorded_prices
from deedworth.plans.inputs import NOTICE_ORDER, filter_valid_valuations
from deedworth.sources.outputs import Output
from deedworth.sources.scratch import checkpoint, scratch_table
from deedworth.sources.tables import STREAM_SCHEMAS, stream_table
from deedworth.streaming.batches import (
    FILES_PER_BATCH,
    AppendTable,
    UpsertTable,
    deduplicate_stream,
    run_stream,
)

_LABEL_SCHEMA = f"{ROW_ID} bigint, recorded_at timestamp_ntz, notice_id bigint, {LABEL} double, notices bigint"
_ERROR_SCHEMA = "valuer string, issue_month string, pairs bigint, mean_error double, mae double, rmse double"


def stream_closing_price_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each row id's latest notice into ``labels``, with its price as the label and the total notice count.

    A correction without a valid price sets the label to null, and a late notice never overwrites a newer one.
    Notices with a null row id are quarantined in ``unmatched_notices``.
    """
    output = Output.at(spark, output_dir)
    labels_table = UpsertTable(output / "labels", _LABEL_SCHEMA, _merge_labels)

    def handle_batch(notices: DataFrame, batch_id: int) -> None:
        notices = checkpoint(notices)
        _unmatched_table(output).append(notices.where(isnull(ROW_ID)), batch_id)
        label = null_if_zero_or_nan(to_number(col(PRICE)))
        matched_df = notices.dropna(subset=ROW_ID).withColumns(
            {LABEL: label, "notices": lit(1)}
        )
        labels_table.upsert(_merge_labels(matched_df), batch_id)

    notice_stream = stream_table(spark, data_dir, "closing_prices", files_per_batch)
    run_stream(deduplicate_stream(notice_stream, "notice_id"), output, handle_batch)
    return labels_table.read().drop("recorded_at")


def read_unmatched_notices(output: Output) -> DataFrame:
    """Read the notices quarantined for having a null row id."""
    return _unmatched_table(output).read()


def _unmatched_table(output: Output) -> AppendTable:
    return AppendTable(output / "unmatched_notices", STREAM_SCHEMAS["closing_prices"])


def _merge_labels(rows: DataFrame) -> DataFrame:
    latest_notice = F.max(struct(*NOTICE_ORDER, LABEL)).alias("current")
    return (
        rows.groupBy(ROW_ID)
        .agg(latest_notice, F.sum("notices").alias("notices"))
        .select(ROW_ID, "current.*", "notices")
    )


def stream_valuation_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``valuation_errors``: error metrics against training deed prices, per valuer and issue month."""
    output = Output.at(spark, output_dir)
    errors_table = UpsertTable(
        output / "valuation_errors", _ERROR_SCHEMA, _merge_errors, snapshot_every=1
    )
    # Parse prices once and store them sorted by row id, so predicate pushdown limits each batch to its row id range.
    prices = scratch_table(
        read_recorded_prices(spark, data_dir).orderBy(ROW_ID), "prices"
    )

    def handle_batch(valuations: DataFrame, batch_id: int) -> None:
        error = col(PREDICTION) - col(LABEL)
        pair_metrics = {
            "pairs": lit(1),
            "mean_error": error,
            "mae": F.abs(error),
            "rmse": F.abs(error),
        }
        valuations = checkpoint(valuations)
        in_range = col(ROW_ID).between(
            *valuations.agg(F.min(ROW_ID), F.max(ROW_ID)).first()
        )
        pairs = join_with_prices(
            valuations, Lookup.measure(prices.where(in_range), ROW_ID)
        )
        pairs = pairs.withColumn("issue_month", to_month(col("issued_at")))
        errors_table.upsert(_merge_errors(pairs.withColumns(pair_metrics)), batch_id)

    valuation_stream = filter_valid_valuations(
        stream_table(spark, data_dir, "valuations", files_per_batch)
    )
    run_stream(
        deduplicate_stream(valuation_stream, "valuation_id"), output, handle_batch
    )
    return errors_table.read()


def _merge_errors(rows: DataFrame) -> DataFrame:
    pair_count = col("pairs")
    return rows.groupBy("valuer", "issue_month").agg(
        F.sum(pair_count).alias("pairs"),
        weighted_mean(col("mean_error"), pair_count).alias("mean_error"),
        weighted_mean(col("mae"), pair_count).alias("mae"),
        sqrt(weighted_mean(col("rmse") * col("rmse"), pair_count)).alias("rmse"),
    )
