"""Standalone jobs for mean encoding, one-hot encoding and feature scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedworth.deeds import CATEGORICALS, NUMERIC_FEATURES, ROW_ID
from deedworth.operators.encode import (
    SpreadComparison,
    fit_mean_encoding,
    sparse_indicators,
    build_vocabulary,
)
from deedworth.operators.lookup import CategoryLookup
from deedworth.operators.prepare import Cleaner
from deedworth.operators.scale import Scaler
from deedworth.operators.tables import union_tables
from deedworth.plans.inputs import (
    DEED_RECIPE,
    read_deeds_by_dataset,
    raw_deeds,
    read_typed_deeds,
)
from deedworth.sources.local import create_local_df
from deedworth.sources.outputs import Output


def group_mean_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean floor area by neighborhood, by address and by residential unit count to each deed."""
    output_columns = {
        "neighborhood": "neighborhood_mean",
        "address": "address_mean",
        "residential_units": "units_mean",
    }
    deeds = read_typed_deeds(spark, data_dir).select(
        ROW_ID, "gross_sqft", *(col(key).cast("string") for key in output_columns)
    )
    encoded_df = fit_mean_encoding(deeds, list(output_columns), "gross_sqft").attach(
        deeds, output_columns, spread_by=ROW_ID
    )
    return encoded_df.select(ROW_ID, "gross_sqft", *output_columns.values())


def group_mean_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature's standard deviation with that of its category means, per categorical column."""
    comparison = _compare_spreads(read_typed_deeds(spark, data_dir))
    overall_spreads = comparison.rows.spreads
    rows = [
        (
            column,
            feature,
            spread.known,
            overall_spreads[feature].deviation,
            spread.deviation,
            comparison.passes(column, feature),
        )
        for column, category_stats in comparison.categories.items()
        for feature, spread in category_stats.spreads.items()
    ]
    schema = """
        column_name string, feature string, categories bigint,
        feature_deviation double, means_deviation double, passes boolean
    """
    return create_local_df(spark, rows, schema)


def encoding_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoding chosen for each categorical column (mean or one-hot) and its source feature, if any."""
    deeds = raw_deeds(spark, data_dir)
    comparison = _compare_spreads(Cleaner.fit(deeds, DEED_RECIPE).labelled(deeds))
    sources = comparison.choose_sources()
    sources_without_skip = comparison.choose_sources(skip_after_match=False)
    rows = [
        (
            column,
            "mean" if column in sources else "one_hot",
            sources.get(column),
            sources_without_skip.get(column),
            category_stats.size,
        )
        for column, category_stats in comparison.categories.items()
    ]
    schema = "column_name string, encoding string, source_feature string, source_without_skip string, levels bigint"
    return create_local_df(spark, rows, schema)


def _compare_spreads(deeds: DataFrame) -> SpreadComparison:
    return SpreadComparison.measure(deeds, CATEGORICALS, NUMERIC_FEATURES)


def mean_encode_by_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each category in the training and test sets as its mean floor area in the training set.

    Writes the encodings to the ``area_codes`` lookup table. Missing or unseen categories have no encoded value.
    """
    datasets = read_deeds_by_dataset(spark, data_dir)
    area_lookup = _publish_lookup(
        fit_mean_encoding(datasets["train"], CATEGORICALS, "gross_sqft"),
        Output.at(spark, output_dir) / "area_codes",
    )
    deeds = union_tables(datasets).select("dataset", ROW_ID, *CATEGORICALS)
    return area_lookup.attach(
        deeds, {column: column for column in CATEGORICALS}, spread_by=ROW_ID
    )


def one_hot_sparse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode all categorical columns of both datasets in sparse form, including the high-cardinality address.

    Writes the ``vocabulary`` lookup table, which maps each category in the training set to its one-hot index.
    """
    datasets = read_deeds_by_dataset(spark, data_dir)
    vocabulary = _publish_lookup(
        build_vocabulary(datasets["train"], CATEGORICALS),
        Output.at(spark, output_dir) / "vocabulary",
    )
    deeds = union_tables(datasets).select("dataset", ROW_ID, *CATEGORICALS)
    return sparse_indicators(deeds, vocabulary, CATEGORICALS, ROW_ID, keep=["dataset"])


def _publish_lookup(lookup: CategoryLookup, output: Output) -> CategoryLookup:
    with output.new_version() as version_dir:
        lookup.save(version_dir)
    return CategoryLookup.load(output.spark, version_dir)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of both datasets using the training means and population standard deviations."""
    datasets = read_deeds_by_dataset(spark, data_dir)
    scaler = Scaler.fit(datasets["train"], NUMERIC_FEATURES)
    return scaler.transform(
        union_tables(datasets).select("dataset", ROW_ID, *NUMERIC_FEATURES)
    )
