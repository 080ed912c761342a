"""Profiling jobs: missing values, column distributions, and differences between the training and test sets."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    row_number,
    split,
    try_divide,
)

from deedworth.deeds import (
    CATEGORICALS,
    COLUMNS,
    DESCRIPTORS,
    MEASURES,
    NUMERIC_COLUMNS,
    NUMERIC_STRING_COLUMNS,
    ROW_ID,
)
from deedworth.operators import profile
from deedworth.operators.clean import LABEL, build_cleaned_columns
from deedworth.operators.impute import find_modes
from deedworth.operators.tables import (
    split_columns_by_type,
    unpivot_categorical,
    unpivot_numeric,
    union_tables,
)
from deedworth.plans.inputs import (
    DEED_RECIPE,
    read_deeds_by_dataset,
    read_labelled_deeds,
    raw_deeds,
    read_typed_deeds,
    with_sale_day,
)
from deedworth.sources.local import create_local_df

HISTOGRAM_BINS = 15
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's role, imputation strategy, row count and non-null count for the training and test sets.

    ``role`` is ``target``, ``dropped``, ``numeric`` or ``categorical``; the last two reflect the column's type after
    numeric strings are parsed. ``fill`` is ``mode``, ``group_mean``, ``mean`` for the other numeric features, or null.
    """
    recipe = DEED_RECIPE

    def describe_columns(deeds: DataFrame, columns: list[str]) -> DataFrame:
        numeric_cols, categorical_cols = split_columns_by_type(
            deeds, exclude=[recipe.key, recipe.target, *recipe.dropped]
        )
        roles = (
            dict.fromkeys(numeric_cols, "numeric")
            | dict.fromkeys(categorical_cols, "categorical")
            | {recipe.target: "target"}
        )
        fill_strategies = dict.fromkeys(numeric_cols, "mean") | dict.fromkeys(
            recipe.mode_filled, "mode"
        )
        fill_strategies[recipe.group_filled] = "group_mean"
        role_rows = [
            (name, roles.get(name, "dropped"), fill_strategies.get(name))
            for name in columns
        ]
        counts_df = profile.count_cells(
            deeds, {name: isnotnull(name) for name in columns}
        )
        summary_df = create_local_df(
            spark, role_rows, "column_name string, role string, fill string"
        ).join(counts_df, "column_name")
        return summary_df.withColumnsRenamed(
            {"rows": "table_rows", "cells": "known_rows"}
        )

    return _describe_train_and_test(spark, data_dir, COLUMNS, describe_columns)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training columns by missing value count.

    The ``raw`` stage counts only nulls in the input; the ``marked`` stage also counts missing-value markers.
    """
    deeds = raw_deeds(spark, data_dir)
    cleaned_cols = build_cleaned_columns(deeds, [ROW_ID], NUMERIC_STRING_COLUMNS)
    null_conditions = {f"raw.{name}": isnull(name) for name in cleaned_cols}
    null_conditions |= {
        f"marked.{name}": column.isNull() for name, column in cleaned_cols.items()
    }
    stage_and_name = split("column_name", r"\.", 2)
    missing_counts_df = profile.count_cells(deeds, null_conditions).where(
        col("cells") > 0
    )
    report_df = missing_counts_df.select(
        stage_and_name[0].alias("stage"),
        stage_and_name[1].alias("column_name"),
        col("cells").alias("missing_rows"),
        try_divide("cells", "rows").alias("missing_share"),
    )
    rank_window = Window.partitionBy("stage").orderBy(
        desc("missing_rows"), "column_name"
    )
    return report_df.withColumn("place", row_number().over(rank_window))


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mode of every training column, including high-cardinality columns."""
    rows = []
    for name, (value, mode_rows, tied_values) in find_modes(
        read_typed_deeds(spark, data_dir), COLUMNS
    ).items():
        mode_number, mode_text = (
            (None, value) if isinstance(value, str | None) else (float(value), None)
        )
        rows.append((name, mode_number, mode_text, mode_rows, tied_values))
    schema = "column_name string, mode_number double, mode_text string, mode_rows bigint, tied_values bigint"
    return create_local_df(spark, rows, schema)


def compare_table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every training and test column: missing and distinct counts, range, mean and standard deviation."""
    return _describe_train_and_test(spark, data_dir, COLUMNS, profile.profile_columns)


def compare_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category frequencies between the training and test sets, including categories found in only one."""
    return profile.compare_categories(
        read_deeds_by_dataset(spark, data_dir), CATEGORICALS
    )


def compare_histograms(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compare numeric column distributions between the training and test sets using shared bin edges."""
    return profile.compare_distributions(
        read_deeds_by_dataset(spark, data_dir), MEASURES, bins
    )


def price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median price per category. Missing values are grouped into a null category."""
    long_df = unpivot_categorical(
        read_labelled_deeds(spark, data_dir), DESCRIPTORS, keep=[LABEL]
    )
    summary_df = profile.exact_medians(long_df, ["column_name", "category"], LABEL)
    return summary_df.withColumnsRenamed(
        {"rows": "deeds", "mean": "mean_price", "median": "median_price"}
    )


def price_by_numeric_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per exact decile of the numeric columns and the sale day. Missing values go in bin -1."""
    long_df = unpivot_numeric(
        with_sale_day(read_labelled_deeds(spark, data_dir)),
        [*MEASURES, "sale_day"],
        keep=[LABEL],
    )
    deciles_df = profile.quantile_bands(long_df, "column_name", "value", LABEL).drop(
        "min_measure", "max_measure"
    )
    renames = {
        "column_name": "feature",
        "band": "bin_no",
        "rows": "deeds",
        "mean_measure": "mean_price",
    }
    return deciles_df.withColumnsRenamed(renames)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to gauge how many features one-hot encoding would produce."""
    return _describe_train_and_test(spark, data_dir, COLUMNS, profile.estimate_distinct)


def approx_quantile_profile(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate the quantiles of every numeric column, to compare the training and test sets and detect outliers."""
    return _describe_train_and_test(
        spark,
        data_dir,
        NUMERIC_COLUMNS,
        partial(profile.estimate_quantiles, percents=percents),
    )


def approx_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the mode of each categorical column, for imputation or skew detection."""
    return _describe_train_and_test(
        spark, data_dir, CATEGORICALS, profile.estimate_modes
    )


def _describe_train_and_test(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    describe_fn: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    profiles = {
        dataset: describe_fn(deeds, [name for name in columns if name in deeds.columns])
        for dataset, deeds in read_deeds_by_dataset(spark, data_dir).items()
    }
    return union_tables(profiles)
