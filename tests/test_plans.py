"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from deedworth.deeds import NUMERIC_STRING_COLUMNS
from deedworth.operators.associate import uncertainty_coefficients
from deedworth.operators.clean import count_malformed
from deedworth.operators.prepare import Preparation
from deedworth.plans import associations, cleaning, evaluation, preparing, profiling
from deedworth.plans.inputs import DEED_RECIPE, raw_deeds
from deedworth.session import run_concurrently
from deedworth.sources.outputs import Output
from tests.compare import get_physical_plan


def scanned_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each Parquet scan in the plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (cleaning.price_clip, {"row_id", "sale_price"}),
        (evaluation.holdout_split, {"row_id", "sale_price"}),
        (
            associations.area_slope_by_neighborhood,
            {"neighborhood", "gross_sqft", "sale_price"},
        ),
    ],
)
def test_job_uses_single_scan_with_column_pruning(spark, small_dir, job, columns):
    assert scanned_columns(get_physical_plan(job(spark, small_dir))) == [columns]


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_train,
        evaluation.holdout_split,
        preparing.prepare_test_train_statistics,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    assert not re.search(
        r"\bExchange\b|Python|InArrow|NestedLoop|Cartesian",
        get_physical_plan(job(spark, small_dir)),
    )


def test_missing_report_stages_share_single_scan(spark, small_dir):
    assert (
        len(
            scanned_columns(
                get_physical_plan(profiling.missing_report(spark, small_dir))
            )
        )
        == 1
    )


def count_scans(step: Callable[[DataFrame], object], df: DataFrame) -> float:
    """Return how many times `step` scans `df`, measured as rows read divided by row count."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    step(df.mapInArrow(count_rows, df.schema))
    return rows_read.value / df.count()


def test_preprocessing_fit_scans_input_twice(spark, small_dir):
    assert (
        count_scans(
            lambda deeds: Preparation.fit(deeds, DEED_RECIPE),
            raw_deeds(spark, small_dir),
        )
        == 2
    )


def test_clean_train_computes_fill_values_and_malformed_counts_in_one_scan(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_clean_train(deeds: DataFrame) -> None:
        monkeypatch.setattr(cleaning, "raw_deeds", lambda *_: deeds)
        cleaning.clean_train(spark, awkward_dir, str(tmp_path))

    deeds = raw_deeds(spark, awkward_dir)
    assert count_scans(run_clean_train, deeds) == 1
    expected = count_malformed(deeds, NUMERIC_STRING_COLUMNS)
    assert any(expected.values())
    assert Output(spark, str(tmp_path)).read_report()["malformed_cells"] == expected


def test_run_concurrently_inherits_job_group_and_propagates_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "pricing")
    try:
        assert run_concurrently(
            lambda: sc.getLocalProperty("spark.jobGroup.id"), spark.range(3).count
        ) == ["pricing", 3]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark.range(3).count, lambda: 1 / 0)


def test_category_pair_count_parallelism_scales_with_input_size(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    task_counts = []
    for size in (1_000_000, 2_000_000):
        df = spark.range(0, size, 1, 2).selectExpr(
            *(f"id % {2**bits} AS c{bits}" for bits in range(7))
        )
        sc.setLocalProperty("spark.jobGroup.id", f"pairs-{size}")
        try:
            coefficients_df = uncertainty_coefficients(df, df.columns)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert coefficients_df.where("column_a = 'c2' AND column_b = 'c1'").first()[
            2:
        ] == (4, pytest.approx(0.5))
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(f"pairs-{size}"))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        task_counts.append(max(stage.numTasks for stage in stages if stage))
    assert task_counts[1] == 2 * task_counts[0]
