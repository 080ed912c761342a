"""Preparation jobs that transform raw deeds into numeric features.

Features are returned in long format, with one row per deed and feature, omitting zero-valued indicators. Unlike wide
format, this supports any number of indicators, as well as feature names that differ only in case.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from deedworth.deeds import ROW_ID
from deedworth.operators.clean import LABEL
from deedworth.operators.encode import Encoder
from deedworth.operators.prepare import Preparation
from deedworth.operators.tables import full_outer_join
from deedworth.plans.inputs import DEED_RECIPE, fit_separate_preparations, raw_deeds
from deedworth.sources.outputs import Output


def prepare_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and encode the labelled training deeds, write the ``features`` table, and report row and feature counts."""
    deeds = raw_deeds(spark, data_dir)
    preparation = Preparation.fit(deeds, DEED_RECIPE)
    encoder = preparation.encoder
    output = Output.at(spark, output_dir)
    features_df = encoder.to_long(preparation.labelled(deeds), keep=[ROW_ID, LABEL])
    written_df = (output / "features").write(
        features_df.select(ROW_ID, "feature", "feature_value", LABEL)
    )
    output.report(rows=encoder.rows, features=encoder.width)
    return written_df


def prepare_test_own_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the test deeds with imputation and encoding fitted on the test set, and report row and feature counts.

    The resulting features may differ from the training features; :func:`feature_schema_check` lists the differences.
    """
    deeds = raw_deeds(spark, data_dir, "test")
    preparation = Preparation.fit_unlabelled(deeds, DEED_RECIPE)
    encoder = preparation.encoder
    Output.at(spark, output_dir).report(rows=encoder.rows, features=encoder.width)
    return encoder.to_long(preparation.transform(deeds), keep=[ROW_ID])


def prepare_test_train_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the test deeds with imputation and encoding fitted on the training set, so the features match exactly."""
    preparation = Preparation.fit(raw_deeds(spark, data_dir), DEED_RECIPE)
    encoder = preparation.encoder
    prepared_df = preparation.transform(raw_deeds(spark, data_dir, "test"))
    return encoder.to_long(
        encoder.without_unseen_levels(prepared_df, ROW_ID), keep=[ROW_ID]
    )


def feature_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether separately prepared training and test deeds have the same feature names and encodings."""
    train_prep, test_prep = fit_separate_preparations(
        raw_deeds(spark, data_dir), raw_deeds(spark, data_dir, "test")
    )
    return compare_features(train_prep.encoder, test_prep.encoder)


def compare_features(train_encoder: Encoder, test_encoder: Encoder) -> DataFrame:
    """Compare the feature schemas of two encoders.

    Returns ``(feature, train_kind, test_kind, status)``, where ``status`` is ``same``, ``differs``, ``train_only`` or
    ``test_only``.
    """
    joined_df = full_outer_join(
        train_encoder.kinds().withColumnRenamed("kind", "train_kind"),
        test_encoder.kinds().withColumnRenamed("kind", "test_kind"),
        "feature",
        sides=("train_only", "test_only"),
    )
    matched_status = when(col("train_kind") == col("test_kind"), "same").otherwise(
        "differs"
    )
    status = when(col("side") == "both", matched_status).otherwise(col("side"))
    return joined_df.select(
        "feature", "train_kind", "test_kind", status.alias("status")
    )
