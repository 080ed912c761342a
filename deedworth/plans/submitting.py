"""Submission jobs that write predicted deed prices to CSV files in input order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deedworth.deeds import LAYOUTS, ROW_ID
from deedworth.operators.forest import ForestSettings
from deedworth.operators.lookup import Lookup
from deedworth.operators.metrics import PREDICTION, summarise_metrics
from deedworth.operators.ordering import add_row_number
from deedworth.operators.partitions import ensure_min_partitions
from deedworth.operators.ridge import RidgeModel
from deedworth.operators.tables import get_latest_per_key, union_tables
from deedworth.plans.forests import (
    PRICE_FOREST,
    ReducedForest,
    fit_compared_models,
    score_on_holdout,
)
from deedworth.plans.inputs import (
    TrainingSet,
    read_deed_lines,
    deeds_from_lines,
    fit_separate_preparations,
    raw_deeds,
    filter_valid_valuations,
)
from deedworth.plans.preparing import compare_features
from deedworth.session import run_concurrently
from deedworth.sources.csv_records import validate_lines, read_csv_lines, rejected_lines
from deedworth.sources.outputs import Output
from deedworth.sources.scratch import checkpoint
from deedworth.sources.submissions import (
    FILE_ROW,
    SUBMISSION,
    SubmissionLayout,
    read_submission,
    submission_name,
    write_submission,
)
from deedworth.sources.tables import read_table

TRAIN_PATH = "train.csv"
TEST_PATH = "test.csv"


def ridge_submission_from_files(
    spark: SparkSession,
    train_path: str = TRAIN_PATH,
    test_path: str = TEST_PATH,
    output_dir: str | None = None,
) -> DataFrame:
    """Run :func:`submit_ridge` on training and test CSV files. Either path may also be a directory or glob pattern."""
    return submit_ridge(
        read_csv_lines(spark, {"train": train_path, "test": test_path}),
        Output.at(spark, output_dir),
    )


def ridge_submission_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ridge regression on the training files in ``data_dir`` and write a predicted price for each test record."""
    return submit_ridge(read_deed_lines(spark, data_dir), Output.at(spark, output_dir))


def submit_ridge(lines_df: DataFrame, output: Output) -> DataFrame:
    """Prepare the training and test sets with separately fitted statistics, fit ridge regression, and predict prices.

    Writes ``submission`` in the plain layout, ``rejected_lines`` and ``mismatched_features``, and reports dataset
    sizes and training metrics. Returns ``(line_id, file_row, prediction)`` as read back from the submission.
    """
    train_df, test_df = _load_accepted_deeds(lines_df, output)
    train_prep, test_prep = fit_separate_preparations(train_df, test_df)
    comparison_df = compare_features(train_prep.encoder, test_prep.encoder)
    mismatched_df = (output / "mismatched_features").write(
        comparison_df.where(col("status") != "same")
    )

    prepared_df = checkpoint(train_prep.labelled(train_df))
    model = RidgeModel.fit(prepared_df, train_prep.encoder)
    output.report(
        train_rows=train_prep.encoder.rows,
        train_features=train_prep.encoder.width,
        test_rows=test_prep.encoder.rows,
        test_features=test_prep.encoder.width,
        mismatched_features=mismatched_df.count(),
        **summarise_metrics(model.predict(prepared_df, ROW_ID)),
    )
    aligned_df = train_prep.encoder.match_by_name(
        test_prep.transform(test_df), test_prep.encoder
    )
    return _publish_submission(
        model.predict(aligned_df, ROW_ID), output, SubmissionLayout.PLAIN
    ).withColumnRenamed(ROW_ID, "line_id")


def forest_submission_from_files(
    spark: SparkSession,
    train_path: str = TRAIN_PATH,
    test_path: str = TEST_PATH,
    output_dir: str | None = None,
    settings: ForestSettings = PRICE_FOREST,
) -> DataFrame:
    """Run :func:`submit_forest` on training and test CSV files, using line ids as row ids."""
    output = Output.at(spark, output_dir)
    train_df, test_df = _load_accepted_deeds(
        read_csv_lines(spark, {"train": train_path, "test": test_path}), output
    )
    return submit_forest(train_df, test_df, output, settings)


def forest_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = PRICE_FOREST,
) -> DataFrame:
    """Fit a random forest on ten principal components of the training deeds and write indexed test predictions."""
    train_df = raw_deeds(spark, data_dir)
    test_df = raw_deeds(spark, data_dir, "test")
    return submit_forest(train_df, test_df, Output.at(spark, output_dir), settings)


def submit_forest(
    train_df: DataFrame, test_df: DataFrame, output: Output, settings: ForestSettings
) -> DataFrame:
    """Fit scaling, PCA and a random forest on 80% of the training deeds, then predict prices for the test deeds.

    Writes ``submission`` in the indexed layout, and reports the explained variance ratios and the RMSE on the 20%
    holdout set. Returns ``(row_id, file_row, prediction)`` as read back from the submission.
    """
    training_set = TrainingSet.of(train_df).pinned()
    forest = ReducedForest.fit(training_set, settings)
    model = forest.as_model(training_set.preparation)
    output.report(**forest.variance_figures(), holdout_rmse=model.holdout_rmse)
    return _publish_submission(model.predict(test_df), output, SubmissionLayout.INDEXED)


def best_model_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = PRICE_FOREST,
) -> DataFrame:
    """Select the best of four regressors on a holdout set, refit it on all labelled deeds, and predict test prices.

    Writes ``submission`` in the plain layout, and reports each model's holdout RMSE along with the selected model and
    its training metrics.
    """
    train_df = raw_deeds(spark, data_dir)
    test_df = raw_deeds(spark, data_dir, "test")
    output = Output.at(spark, output_dir)
    training_set = TrainingSet.of(train_df).pinned()
    scores = score_on_holdout(training_set, output, settings).collect()
    best = next(score for score in scores if score.is_best)
    predict = fit_compared_models(training_set, [best.model], settings)[best.model]
    training_metrics = summarise_metrics(
        predict(ensure_min_partitions(training_set.rows, ROW_ID), ROW_ID, PREDICTION)
    )
    output.report(
        holdout_rmse={score.model: score.rmse for score in scores},
        model=best.model,
        **training_metrics,
    )
    predictions_df = predict(
        training_set.preparation.transform(ensure_min_partitions(test_df, ROW_ID)),
        ROW_ID,
        PREDICTION,
    )
    best_model_cols = {"model": lit(best.model), "holdout_rmse": lit(best.rmse)}
    return _publish_submission(
        predictions_df, output, SubmissionLayout.PLAIN
    ).withColumns(best_model_cols)


def _load_accepted_deeds(
    lines_df: DataFrame, output: Output
) -> tuple[DataFrame, DataFrame]:
    """Return the valid training and test records, using line ids as row ids, and quarantine rejected lines."""
    validated_df = checkpoint(validate_lines(lines_df, LAYOUTS))
    quarantine = output / "rejected_lines"
    load_tasks = [
        partial(deeds_from_lines, validated_df, dataset)
        for dataset in ("train", "test")
    ]
    train_df, test_df, _ = run_concurrently(
        *load_tasks, lambda: quarantine.write(rejected_lines(validated_df))
    )
    for dataset, records_df in {"train": train_df, "test": test_df}.items():
        if records_df.isEmpty():
            raise ValueError(
                f"No {dataset} line has the expected header and fields; see {quarantine.current()}"
            )
    return train_df, test_df


def _publish_submission(
    predictions_df: DataFrame, output: Output, layout: SubmissionLayout
) -> DataFrame:
    """Write the predictions in row id order, then read them back and join them to their row ids."""
    # Sorting samples its input first, so checkpoint to avoid computing every prediction twice.
    numbered_df = add_row_number(
        checkpoint(predictions_df.select(ROW_ID, PREDICTION)), [ROW_ID], FILE_ROW
    )
    with (output / "submission").new_version() as version_dir:
        write_submission(numbered_df, version_dir, layout, PREDICTION, in_ranges=True)
    written_df = read_submission(output.spark, version_dir, layout, PREDICTION)
    return (
        numbered_df.drop(PREDICTION)
        .join(written_df, FILE_ROW)
        .select(ROW_ID, FILE_ROW, PREDICTION)
    )


def export_ordered_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valuer's latest estimates in row id order, in both layouts, and return the rows read back.

    ``submissions`` has one directory per layout, each with one subdirectory per valuer. A ``valuers`` table alongside
    them maps each subdirectory to its valuer. A rerun replaces all of them at once.
    """
    valuations_df = filter_valid_valuations(read_table(spark, data_dir, "valuations"))
    latest_df = get_latest_per_key(
        valuations_df, ["valuer", ROW_ID], ["issued_at", "valuation_id"]
    )
    ordered_df = add_row_number(
        latest_df.select("valuer", ROW_ID, "estimate"), ["valuer", ROW_ID], FILE_ROW
    )
    submission_col = submission_name(col("valuer"))
    valuers_df = ordered_df.groupBy("valuer").agg(
        F.min(FILE_ROW).alias("start"), submission_col.alias(SUBMISSION)
    )
    offset_lookup = Lookup.build(valuers_df, "valuer")
    numbered_df = offset_lookup.attach(ordered_df, spread_by=FILE_ROW).withColumn(
        FILE_ROW, col(FILE_ROW) - col("start")
    )
    valuer_lookup = Lookup(
        offset_lookup.table.drop("start"), SUBMISSION, offset_lookup.size_bytes
    )

    def write_and_read_back(
        base_dir: str, layout: SubmissionLayout
    ) -> tuple[str, DataFrame]:
        layout_name = layout.name.lower()
        write_submission(
            numbered_df,
            f"{base_dir}/{layout_name}",
            layout,
            "estimate",
            several=True,
            in_ranges=offset_lookup.is_broadcast,
        )
        return layout_name, read_submission(
            spark, f"{base_dir}/{layout_name}", layout, "estimate", several=True
        )

    with (Output.at(spark, output_dir) / "submissions").new_version() as version_dir:
        valuer_lookup.save(f"{version_dir}/valuers")
        dfs_by_layout = dict(
            run_concurrently(
                *(
                    partial(write_and_read_back, version_dir, layout)
                    for layout in SubmissionLayout
                )
            )
        )
    return valuer_lookup.attach(union_tables(dfs_by_layout, "layout"), FILE_ROW).select(
        "valuer", "layout", FILE_ROW, "estimate"
    )
