"""Column profiling: null counts, distinct counts, distributions and quantiles, either exact or sketch-based."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    shiftright,
    stack,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from deedworth.operators.ordering import add_running_total
from deedworth.operators.partitions import get_max_summary_tasks
from deedworth.operators.tables import (
    CELL_TYPES,
    unpivot_categorical,
    unpivot_cells,
    unpivot_numeric,
    union_tables,
    fill_missing_keys,
)
from deedworth.sources.local import create_local_df

# 2**14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# With this many counters, the error of an estimated count is well under 0.1% of the row count.
_FREQUENT_VALUES_TRACKED = 10_000


def count_cells(
    df: DataFrame, conditions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count all rows and the rows matching each named condition, as ``(*by, rows, column_name, cells)``.

    Rows are aggregated before unpivoting, so a streaming query keeps one state row per group.
    """
    count_exprs = (
        count_if(condition).alias(f"_count_{i}")
        for i, condition in enumerate(conditions.values())
    )
    stack_args = [
        arg for i, name in enumerate(conditions) for arg in (lit(name), f"_count_{i}")
    ]
    counts_df = df.groupBy(*by).agg(count("*").alias("rows"), *count_exprs)
    return counts_df.select(
        *by,
        "rows",
        stack(lit(len(conditions)), *stack_args).alias("column_name", "cells"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus min, max, mean and sample stddev if numeric."""
    numeric_value = coalesce(col("whole").cast("double"), "number")
    is_not_null = numeric_value.isNotNull() | isnotnull("text")
    # count_distinct skips rows with any null, so fill the unused value columns with placeholders.
    distinct_key = (
        when(is_not_null, coalesce("whole", lit(0))),
        coalesce("number", lit(0.0)),
        coalesce("text", lit("")),
    )
    profile_df = (
        unpivot_cells(df, columns)
        .groupBy("column_name")
        .agg(
            count("*").alias("table_rows"),
            count_if(~is_not_null).alias("missing_rows"),
            count_distinct(*distinct_key).alias("distinct_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            avg(numeric_value).alias("mean_value"),
            stddev_samp(numeric_value).alias("deviation"),
        )
    )
    return fill_missing_keys(
        profile_df,
        "column_name",
        columns,
        ["table_rows", "missing_rows", "distinct_values"],
    )


def compare_categories(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute ``<table>_rows`` and ``<table>_share`` for each table, per column and category (including null)."""
    unpivoted_df = unpivot_categorical(union_tables(tables), columns, keep=["dataset"])
    count_exprs = (
        count_if(col("dataset") == name).alias(f"{name}_rows") for name in tables
    )
    share_exprs = {
        f"{name}_share": try_divide(f"{name}_rows", lit(df.count()))
        for name, df in tables.items()
    }
    return (
        unpivoted_df.groupBy("column_name", "category")
        .agg(*count_exprs)
        .withColumns(share_exprs)
    )


def compare_distributions(
    tables: Mapping[str, DataFrame], columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute per-column histograms (``bin_start``, ``<table>_rows``) over equal-width bins spanning all tables.

    Empty bins are included; a column with no non-null values has no bins.
    """
    combined_df = union_tables(tables)
    bounds = combined_df.agg(
        *(array(F.min(name), F.max(name)).cast("array<double>") for name in columns)
    ).first()
    ranges = {
        name: (low, high - low)
        for name, (low, high) in zip(columns, bounds)
        if low is not None
    }

    def assign_bin(name: str, low: float, width: float) -> Column:
        bin_index = (
            least(floor(num_bins * (col(name) - low) / width), lit(num_bins - 1))
            if width
            else lit(0)
        )
        return when(isnotnull(name), bin_index).alias(name)

    binned_df = combined_df.select(
        "dataset",
        *(assign_bin(name, *value_range) for name, value_range in ranges.items()),
    )
    count_cols = [f"{name}_rows" for name in tables]
    counts_df = (
        unpivot_numeric(binned_df, list(ranges), keep=["dataset"])
        .groupBy("column_name", col("value").cast("int").alias("bin_no"))
        .agg(
            *(
                count_if(col("dataset") == name).alias(count_col)
                for name, count_col in zip(tables, count_cols)
            )
        )
    )
    bin_rows = [
        (name, i, low + i * width / num_bins)
        for name, (low, width) in ranges.items()
        for i in range(num_bins)
    ]
    all_bins_df = create_local_df(
        combined_df.sparkSession,
        bin_rows,
        "column_name string, bin_no int, bin_start double",
    )
    return all_bins_df.join(
        broadcast(counts_df), ["column_name", "bin_no"], "left"
    ).fillna(0, count_cols)


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``(*group_cols, rows, mean, median)`` for a column without nulls.

    The built-in ``median`` holds all of a group's values in one task. This computes value counts first, then locates
    the median from their running total.
    """
    counts_df = add_running_total(
        df.groupBy(*group_cols, value_col).agg(count("*").alias("rows")),
        group_cols,
        value_col,
        "rows",
    )
    preceding_rows = col("weight_before")
    total_rows = col("weight_total")

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(preceding_rows <= rank, col(value_col)))

    median = (
        get_value_at_rank(shiftright(total_rows - 1, 1))
        + get_value_at_rank(shiftright(total_rows, 1))
    ) / 2
    mean = F.sum(col(value_col) * col("rows")) / F.sum("rows")
    return counts_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"), mean.alias("mean"), median.alias("median")
    )


def quantile_bands(
    df: DataFrame, group_col: str, value_col: str, measure_col: str, num_bands: int = 10
) -> DataFrame:
    """Aggregate ``measure_col`` over exact quantile bands of ``value_col`` within each group.

    A row's band is ``num_bands`` times the fraction of non-null values strictly less than its own, rounded down, so
    ties share a band. Null values form band -1. The result has the columns ``group_col``, band, rows, min_value,
    max_value, mean_measure, min_measure and max_measure.
    """
    value_stats_df = df.groupBy(group_col, value_col).agg(
        count("*").alias("rows"),
        count(value_col).alias("known"),
        F.sum(measure_col).alias("total"),
        F.min(measure_col).alias("least"),
        F.max(measure_col).alias("greatest"),
    )
    band = when(isnull(value_col), -1).otherwise(
        expr(f"{num_bands:d} * weight_before div weight_total")
    )
    return (
        add_running_total(value_stats_df, [group_col], value_col, "known")
        .groupBy(group_col, band.cast("int").alias("band"))
        .agg(
            F.sum("rows").alias("rows"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            (F.sum("total") / F.sum("rows")).alias("mean_measure"),
            F.min("least").alias("min_measure"),
            F.max("greatest").alias("max_measure"),
        )
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts with one HyperLogLog sketch per column, without shuffling the raw values.

    Returns ``(column_name, known_rows, distinct_estimate)``.
    """
    unpivoted_df = unpivot_cells(_coalesce_for_sketch(df), columns).dropna(
        "all", subset=list(CELL_TYPES)
    )
    sketch = hll_sketch_agg(xxhash64(*CELL_TYPES), _DISTINCT_SKETCH_BITS)
    estimates_df = unpivoted_df.groupBy("column_name").agg(
        count("*").alias("known_rows"),
        hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )
    return fill_missing_keys(
        estimates_df, "column_name", columns, ["known_rows", "distinct_estimate"]
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate quantiles with one sketch per column. Each estimate is a value that occurs in the data.

    Returns ``(column_name, pct, known_rows, quantile_estimate)``.
    """
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    grouped = (
        unpivot_numeric(_coalesce_for_sketch(df), columns)
        .dropna()
        .groupBy("column_name")
    )
    estimates_df = grouped.agg(
        count("*").alias("known_rows"), quantiles.alias("quantiles")
    )
    exploded_df = fill_missing_keys(
        estimates_df, "column_name", columns, ["known_rows"]
    ).select("*", posexplode(lit(list(percents))).alias("place", "pct"))
    return exploded_df.select(
        "column_name",
        "pct",
        "known_rows",
        get("quantiles", "place").alias("quantile_estimate"),
    )


def estimate_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, known_rows, mode_estimate, count_estimate)`` from one frequent-items sketch per column.

    The sketch returns no item when no count exceeds its error bound. Every value's count is then within that bound
    of the mode's, so the minimum value is used as a fallback.
    """
    top_item = expr(f"get(approx_top_k(category, 1, {_FREQUENT_VALUES_TRACKED}), 0)")
    estimates_df = (
        unpivot_categorical(_coalesce_for_sketch(df), columns)
        .dropna()
        .groupBy("column_name")
        .agg(
            count("*").alias("known_rows"),
            coalesce(top_item["item"], F.min("category")).alias("mode_estimate"),
            coalesce(top_item["count"], lit(1)).alias("count_estimate"),
        )
    )
    return fill_missing_keys(
        estimates_df, "column_name", columns, ["known_rows", "count_estimate"]
    )


def _coalesce_for_sketch(df: DataFrame) -> DataFrame:
    return df.coalesce(get_max_summary_tasks(df.sparkSession))
