"""Streaming price prediction and incremental model training."""

from pyspark.sql import DataFrame, SparkSession

from deedworth.deeds import NUMERIC_FEATURES, PRICE, ROW_ID
from deedworth.operators.clean import LABEL, extract_label
from deedworth.operators.linear import ridge
from deedworth.operators.metrics import PREDICTION
from deedworth.operators.moments import Moments, compute_moments
from deedworth.plans.inputs import raw_deeds, typed
from deedworth.plans.linear_models import PriceModel
from deedworth.sources.files import read_json, write_json
from deedworth.sources.local import create_local_df
from deedworth.sources.outputs import Output
from deedworth.sources.tables import stream_table
from deedworth.streaming.batches import (
    FILES_PER_BATCH,
    AppendTable,
    read_latest_snapshot,
    run_stream,
)

_UNSEEN_COLUMN = "unseen_categories"
_PREDICTION_SCHEMA = f"{ROW_ID} bigint, {PREDICTION} double, {_UNSEEN_COLUMN} int"
_WEIGHT_SCHEMA = "feature string, weight double, fit_rows bigint"
_MOMENTS_FILE = "_moments.json"


def stream_score_deeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each incoming test deed's predicted price and unseen category count to ``predictions``.

    The first run fits the price model on the training table and saves it as ``model``. Later runs reuse that model.
    """
    output = Output.at(spark, output_dir)
    if not (output / "model").versions():
        PriceModel.fit(raw_deeds(spark, data_dir)).save(output / "model")
    model = PriceModel.load(output / "model")
    predictions_table = AppendTable(output / "predictions", _PREDICTION_SCHEMA)

    def handle_batch(deeds: DataFrame, batch_id: int) -> None:
        scored_df = model.ridge.predict(
            model.preparation.transform_counting_unseen(deeds, _UNSEEN_COLUMN), ROW_ID
        )
        predictions_table.append(
            scored_df.select(ROW_ID, PREDICTION, _UNSEEN_COLUMN), batch_id
        )

    run_stream(
        stream_table(spark, data_dir, "deeds_test", files_per_batch),
        output,
        handle_batch,
    )
    return predictions_table.read()


def stream_ridge_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``weights``: a ridge regression fitted on all labelled deeds so far with no missing numeric features.

    Each batch adds its moments to those saved with the previous weights, so earlier deeds are never reread.
    """
    output = Output.at(spark, output_dir)
    weights_output = output / "weights"

    def handle_batch(deeds: DataFrame, batch_id: int) -> None:
        moments = compute_moments(deeds, deeds.columns)
        if batch_id:
            moments += Moments.from_dict(
                read_json(
                    spark, f"{weights_output.versions()[batch_id - 1]}/{_MOMENTS_FILE}"
                )
            )
        terms = ridge(moments, NUMERIC_FEATURES).terms() if moments.rows else []
        with weights_output.new_version(batch_id) as version_dir:
            create_local_df(
                spark, [(*term, moments.rows) for term in terms], _WEIGHT_SCHEMA
            ).write.parquet(version_dir)
            write_json(spark, f"{version_dir}/{_MOMENTS_FILE}", moments.to_dict())

    labelled_df = extract_label(
        typed(stream_table(spark, data_dir, "deeds_train", files_per_batch)), PRICE
    )
    run_stream(
        labelled_df.select(LABEL, *NUMERIC_FEATURES).dropna(), output, handle_batch
    )
    return read_latest_snapshot(weights_output, _WEIGHT_SCHEMA)
