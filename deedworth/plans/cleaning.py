"""Cleaning jobs: missing-value markers, numeric string parsing, labels, price outliers and imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from deedworth.deeds import (
    LAYOUTS,
    MODE_IMPUTED_COLUMNS,
    NUMERIC_STRING_COLUMNS,
    NUMERIC_FEATURES,
    PRICE,
    PRICE_RANGE,
    ROW_ID,
)
from deedworth.functions.cells import clamp, is_malformed, to_number
from deedworth.operators.clean import (
    LABEL,
    count_malformed,
    malformed_cells,
    validate_numeric_strings,
    extract_label,
)
from deedworth.operators.impute import (
    GroupFill,
    fill_as_doubles,
    fill_values,
    fit_means,
    fit_modes,
)
from deedworth.operators.ordering import zip_with_index, add_row_number
from deedworth.operators.prepare import Cleaner
from deedworth.operators.tables import union_tables
from deedworth.plans.inputs import (
    DEED_RECIPE,
    read_deeds_by_dataset,
    raw_deeds,
    typed,
    read_typed_deeds,
)
from deedworth.sources.outputs import Output


def null_markers_and_cast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace missing-value markers in the training deeds with nulls, and cast areas and prices to numbers.

    Malformed numeric strings also become null, so the job reports their counts.
    """
    deeds = raw_deeds(spark, data_dir)
    Output.at(spark, output_dir).report(
        malformed_cells=count_malformed(deeds, NUMERIC_STRING_COLUMNS)
    )
    return typed(deeds)


def validate_number_text(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return every area or price value in the training and test sets that is neither missing nor a valid number.

    With ``strict``, any malformed value fails the job with an error that names its column.
    """
    malformed_by_dataset = {}
    for dataset in LAYOUTS:
        deeds = raw_deeds(spark, data_dir, dataset)
        columns = [name for name in NUMERIC_STRING_COLUMNS if name in deeds.columns]
        if strict:
            validate_numeric_strings(deeds, columns)
        malformed_by_dataset[dataset] = malformed_cells(deeds, ROW_ID, columns)
    return union_tables(malformed_by_dataset)


def labelled_rows_renumbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop deeds without a valid price, and return each remaining row's index before and after filtering."""
    indexed_df = add_row_number(
        raw_deeds(spark, data_dir).select(ROW_ID, PRICE), [ROW_ID], "old_index"
    )
    labelled_df = extract_label(
        indexed_df.withColumn(PRICE, to_number(col(PRICE))), PRICE
    )
    # Filtering preserves row order, so reindexing does not need a second sort.
    return zip_with_index(labelled_df, "new_index").select(
        ROW_ID, "old_index", "new_index", LABEL
    )


def price_range_filter(
    spark: SparkSession, data_dir: str, bounds: tuple[float, float] = PRICE_RANGE
) -> DataFrame:
    """Remove price outliers by keeping only deeds priced within ``bounds`` (inclusive)."""
    price = to_number(col(PRICE)).alias(PRICE)
    deeds = raw_deeds(spark, data_dir).select(
        ROW_ID, "neighborhood", "building_type", price
    )
    return deeds.where(col(PRICE).between(*bounds))


def price_clip(
    spark: SparkSession, data_dir: str, bounds: tuple[float, float] = PRICE_RANGE
) -> DataFrame:
    """Clip prices to ``bounds`` without dropping rows, and record whether each was below, above or within the range."""
    low, high = bounds
    price = col(PRICE)
    range_status = (
        when(price < low, "low")
        .when(price > high, "high")
        .when(price.isNotNull(), "inside")
    )
    return read_typed_deeds(spark, data_dir).select(
        ROW_ID,
        PRICE,
        clamp(price, low, high).alias("clipped_price"),
        range_status.alias("side"),
    )


def fill_with_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unit counts, postal code, building year and apartment number with each dataset's own modes."""
    null_count = sum(
        (isnull(name).cast("int") for name in MODE_IMPUTED_COLUMNS), lit(0)
    ).alias("filled_cells")
    imputed_by_dataset = {
        dataset: fill_values(
            deeds.select(ROW_ID, *MODE_IMPUTED_COLUMNS, null_count),
            fit_modes(deeds, MODE_IMPUTED_COLUMNS),
        )
        for dataset, deeds in read_deeds_by_dataset(spark, data_dir).items()
    }
    return union_tables(imputed_by_dataset)


def fill_area_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute floor and land areas with the mean per residential unit count, falling back to the mode.

    The source of each value is recorded in ``gross_source`` and ``land_source``.
    """
    group_column = DEED_RECIPE.fill_group
    deeds = read_typed_deeds(spark, data_dir)
    imputed_df = deeds = fill_values(deeds, fit_modes(deeds, [group_column]))
    columns = [ROW_ID, group_column]
    for area_column, source_column in (
        ("gross_sqft", "gross_source"),
        ("land_sqft", "land_source"),
    ):
        imputed_df = GroupFill.fit(deeds, area_column, group_column).transform(
            imputed_df, ROW_ID, source_column
        )
        columns += [area_column, source_column]
    return imputed_df.select(*columns)


def fill_with_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric feature with its unrounded mean."""
    features = read_typed_deeds(spark, data_dir).select(ROW_ID, *NUMERIC_FEATURES)
    return fill_as_doubles(features, fit_means(features, NUMERIC_FEATURES))


def clean_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast and impute the raw training deeds, keep the labelled rows, and report malformed value counts."""
    deeds = raw_deeds(spark, data_dir)
    malformed_conditions = {
        name: is_malformed(col(name)) for name in NUMERIC_STRING_COLUMNS
    }
    cleaner, malformed_counts = Cleaner.fit_and_count(
        deeds, DEED_RECIPE, malformed_conditions
    )
    Output.at(spark, output_dir).report(
        malformed_cells=malformed_counts, modes=cleaner.modes
    )
    return cleaner.labelled(deeds).select(ROW_ID, LABEL, *cleaner.features)
