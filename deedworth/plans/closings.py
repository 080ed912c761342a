"""Jobs that use the closing prices recorded for test deeds after prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from deedworth.deeds import NUMERIC_STRING_COLUMNS, PRICE, ROW_ID
from deedworth.functions.cells import MISSING_VALUE_MARKERS, to_number
from deedworth.operators.clean import LABEL, build_cleaned_columns, extract_label
from deedworth.operators.metrics import PREDICTION, METRICS, regression_metrics
from deedworth.operators.tables import (
    full_outer_join,
    get_latest_per_key,
    fill_missing_keys,
)
from deedworth.plans.inputs import (
    NOTICE_ORDER,
    read_current_notices,
    read_labelled_deeds,
    raw_deeds,
    read_raw_deeds,
    typed,
)
from deedworth.plans.linear_models import Baseline, PriceModel
from deedworth.session import run_concurrently
from deedworth.sources.files import read_json, write_json
from deedworth.sources.outputs import Output


def align_test_with_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the test deeds with their current price notices, keeping unmatched rows from both sides."""
    deeds = typed(read_raw_deeds(spark, data_dir, "test")).select(
        ROW_ID, "neighborhood", "gross_sqft"
    )
    joined_df = full_outer_join(
        deeds,
        _read_current_prices(spark, data_dir),
        ROW_ID,
        sides=("deed_only", "notice_only"),
    )
    return joined_df.select(
        ROW_ID, "side", "neighborhood", "gross_sqft", "notice_id", PRICE
    )


def errors_against_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline and ridge models on the test deeds that have a recorded closing price."""
    deeds = read_raw_deeds(spark, data_dir, "test")
    baseline, model = run_concurrently(
        lambda: Baseline.fit(read_labelled_deeds(spark, data_dir)),
        lambda: PriceModel.fit(raw_deeds(spark, data_dir)),
    )
    baseline_price = baseline.price(
        build_cleaned_columns(deeds, [ROW_ID], NUMERIC_STRING_COLUMNS)[baseline.feature]
    )
    labels = extract_label(_read_current_prices(spark, data_dir), PRICE)
    predictions = model.predict(
        deeds.withColumn("baseline", baseline_price), "ridge"
    ).join(labels, ROW_ID)

    model_names = ["baseline", "ridge"]
    metrics = regression_metrics(
        predictions.unpivot([LABEL], model_names, "model", PREDICTION), ["model"]
    )
    report = metrics.select("model", col("rows").alias("scored_rows"), *METRICS)
    return fill_missing_keys(report, "model", model_names, ["scored_rows"])


def _read_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    price = to_number(col(PRICE), MISSING_VALUE_MARKERS).alias(PRICE)
    return read_current_notices(spark, data_dir).select(ROW_ID, "notice_id", price)


def retrain_with_closings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add test deeds with known closing prices to the training set, refit the price model, and return its weights.

    The training set is persisted as ``base_deeds``, a snapshot of the training table that is rewritten only when the
    table changes, and ``closed_deeds``. On a rerun, notices are upserted: a newer notice replaces or withdraws a deed's
    price, while an older or duplicate notice has no effect. The fitted model is saved as ``model``.
    """
    output = Output.at(spark, output_dir)
    store = output / "closed_deeds"
    closed_deeds = read_raw_deeds(spark, data_dir, "test").join(
        read_current_notices(spark, data_dir), ROW_ID
    )
    if store.versions():
        closed_deeds = get_latest_per_key(
            closed_deeds.unionByName(store.read()), [ROW_ID], NOTICE_ORDER
        )
    base_deeds, closed_deeds = run_concurrently(
        lambda: _materialize_if_changed(
            raw_deeds(spark, data_dir), output / "base_deeds"
        ),
        lambda: store.write(closed_deeds),
    )

    # A deed whose current notice has no valid price stays stored as a tombstone, so a stale notice cannot set its price.
    added_deeds = closed_deeds.where(to_number(col(PRICE)) != 0)
    model = PriceModel.fit(
        base_deeds.unionByName(added_deeds, allowMissingColumns=True).select(
            *base_deeds.columns
        )
    )
    model.save(output / "model")
    counts = {
        "fit_rows": model.preparation.encoder.rows,
        "added_rows": added_deeds.count(),
    }
    return model.ridge.weights().withColumns(
        {name: lit(count).cast("bigint") for name, count in counts.items()}
    )


def _materialize_if_changed(df: DataFrame, store: Output) -> DataFrame:
    """Return the stored snapshot of ``df``, first writing a new version unless the schema and row checksum match."""
    spark = df.sparkSession
    checksum = df.agg(
        F.sum(xxhash64("*", *map(isnull, df.columns)).cast("decimal(38, 0)"))
    ).first()[0]
    fingerprint = {"schema": df.schema.toDDL(), "checksum": str(checksum)}
    if (
        not store.versions()
        or read_json(spark, f"{store.current()}/_content.json") != fingerprint
    ):
        with store.new_version() as version_dir:
            df.write.parquet(version_dir)
            write_json(spark, f"{version_dir}/_content.json", fingerprint)
    return store.read()
