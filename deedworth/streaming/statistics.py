"""Incrementally update the statistics used for cleaning and encoding as training deeds arrive.

The running totals are streaming aggregations held in Spark's checkpointed state, so no deed is read twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, try_divide

from deedworth.deeds import CATEGORICALS, COLUMNS
from deedworth.functions.cells import to_day, to_month
from deedworth.operators.encode import category_means
from deedworth.operators.impute import find_modes
from deedworth.operators.profile import count_cells
from deedworth.plans.inputs import typed
from deedworth.sources.outputs import Output
from deedworth.sources.scratch import checkpoint
from deedworth.sources.tables import stream_table
from deedworth.streaming.batches import (
    FILES_PER_BATCH,
    upsert_stream_aggregate,
    read_latest_snapshot,
    run_stream,
)

_ENCODED_FEATURES = ("gross_sqft", "total_units", "year_built")
_UNITS_COLUMN = "residential_units"
_AREA_FILL_SCHEMA = f"{_UNITS_COLUMN} bigint, is_mode boolean, deeds bigint, known_areas bigint, mean_gross_sqft double"


def stream_missing_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``missing_counts``: the null count per sale month and column."""
    deeds = typed(stream_table(spark, data_dir, "deeds_train", files_per_batch))
    deeds_with_month = deeds.withColumn(
        "sale_month", coalesce(to_month(to_day(col("sale_date"))), lit("unknown"))
    )
    counts = count_cells(
        deeds_with_month, {name: isnull(name) for name in COLUMNS}, by=["sale_month"]
    ).select(
        "sale_month",
        "column_name",
        col("rows").alias("deeds"),
        col("cells").alias("missing_rows"),
        try_divide("cells", "rows").alias("missing_share"),
    )
    return upsert_stream_aggregate(
        counts,
        Output.at(spark, output_dir),
        "missing_counts",
        ["sale_month", "column_name"],
    )


def stream_category_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``category_means``: the mean area, unit count and year built per category, including addresses."""
    deeds = typed(stream_table(spark, data_dir, "deeds_train", files_per_batch))
    column_renames = {
        "rows": "deeds",
        **{feature: f"mean_{feature}" for feature in _ENCODED_FEATURES},
    }
    means = category_means(deeds, CATEGORICALS, _ENCODED_FEATURES).withColumnsRenamed(
        column_renames
    )
    return upsert_stream_aggregate(
        means,
        Output.at(spark, output_dir),
        "category_means",
        ["column_name", "category"],
    )


def stream_area_fill_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``area_fill_means``: the mean floor area by residential unit count, used to impute missing areas.

    Null unit counts are imputed with the mode. Because the mode can change, those deeds are aggregated separately and
    merged into the current mode's group on each write.
    """
    output = Output.at(spark, output_dir)
    table = output / "area_fill_means"
    totals = (
        typed(stream_table(spark, data_dir, "deeds_train", files_per_batch))
        .groupBy(_UNITS_COLUMN)
        .agg(
            count("*").alias("deeds"),
            count("gross_sqft").alias("known_areas"),
            F.sum("gross_sqft").alias("area"),
        )
    )
    run_stream(
        totals,
        output,
        lambda batch_df, batch_id: table.write(_compute_fill_means(batch_df), batch_id),
        mode="complete",
    )
    return read_latest_snapshot(table, _AREA_FILL_SCHEMA)


def _compute_fill_means(totals: DataFrame) -> DataFrame:
    totals = checkpoint(totals)
    mode = lit(find_modes(totals, [_UNITS_COLUMN], weight="deeds")[_UNITS_COLUMN].value)
    grouped = (
        totals.withColumn(_UNITS_COLUMN, coalesce(_UNITS_COLUMN, mode))
        .dropna(subset=_UNITS_COLUMN)
        .groupBy(_UNITS_COLUMN)
    )
    return grouped.agg(
        (col(_UNITS_COLUMN) == mode).alias("is_mode"),
        F.sum("deeds").alias("deeds"),
        F.sum("known_areas").alias("known_areas"),
        try_divide(F.sum("area"), F.sum("known_areas")).alias("mean_gross_sqft"),
    )
