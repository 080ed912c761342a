"""Compare every job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from deedworth.plans import (
    associations,
    associations_sql,
    cleaning,
    cleaning_sql,
    closings,
    closings_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    explanations,
    explanations_sql,
    linear_models,
    linear_models_sql,
    loading,
    loading_sql,
    preparing,
    preparing_sql,
    profiling,
    profiling_sql,
    submitting,
    submitting_sql,
)
from deedworth.streaming import (
    feeds,
    feeds_sql,
    ingest,
    ingest_sql,
    statistics,
    statistics_sql,
)
from tests.compare import assert_same_table, run_sql

SQL_BY_JOB = {
    cleaning.null_markers_and_cast: cleaning_sql.TYPED_TRAINING_DEEDS,
    cleaning.validate_number_text: cleaning_sql.MALFORMED_NUMBER_CELLS,
    cleaning.labelled_rows_renumbered: cleaning_sql.REINDEXED_LABELS,
    cleaning.price_range_filter: cleaning_sql.PRICES_IN_RANGE,
    cleaning.price_clip: cleaning_sql.CLIPPED_PRICES,
    cleaning.fill_with_modes: cleaning_sql.MODE_FILLED_DEEDS,
    cleaning.fill_area_cascade: cleaning_sql.FILLED_AREAS,
    cleaning.fill_with_means: cleaning_sql.MEAN_FILLED_FEATURES,
    cleaning.clean_train: cleaning_sql.CLEAN_TRAINING_DEEDS,
    profiling.column_roles: profiling_sql.COLUMN_ROLES,
    profiling.missing_report: profiling_sql.MISSING_CELL_RANKING,
    profiling.column_modes: profiling_sql.COLUMN_MODES,
    profiling.compare_table_profiles: profiling_sql.TABLE_PROFILES,
    profiling.compare_category_shares: profiling_sql.CATEGORY_SHARES,
    profiling.compare_histograms: profiling_sql.COMMON_HISTOGRAMS,
    profiling.price_by_category: profiling_sql.PRICES_BY_CATEGORY,
    profiling.price_by_numeric_bin: profiling_sql.PRICES_BY_DECILE,
    associations.correlation_before_cleaning: associations_sql.PAIRWISE_CORRELATIONS,
    associations.select_by_correlation: associations_sql.PRICE_CORRELATION_RANKING,
    associations.category_associations: associations_sql.UNCERTAINTY_COEFFICIENTS,
    associations.category_price_strength: associations_sql.PRICE_CORRELATION_RATIOS,
    associations.area_slope_by_neighborhood: associations_sql.AREA_SLOPES,
    encoding.group_mean_per_row: encoding_sql.GROUP_MEAN_AREAS,
    encoding.group_mean_spread: encoding_sql.CATEGORY_MEAN_SPREADS,
    encoding.encoding_choice: encoding_sql.ENCODING_CHOICES,
    encoding.mean_encode_by_area: encoding_sql.AREA_ENCODED_DEEDS,
    encoding.one_hot_sparse: encoding_sql.SPARSE_INDICATORS,
    encoding.standardize_features: encoding_sql.STANDARDISED_FEATURES,
    preparing.prepare_train: preparing_sql.TRAINING_FEATURES,
    preparing.prepare_test_own_statistics: preparing_sql.TEST_FEATURES_BY_OWN_STATISTICS,
    preparing.prepare_test_train_statistics: preparing_sql.TEST_FEATURES_BY_TRAINING_STATISTICS,
    preparing.feature_schema_check: preparing_sql.FEATURE_COMPARISON,
    loading.csv_load_deeds: loading_sql.LOADED_DEEDS,
    loading.csv_rejected_lines: loading_sql.REJECTED_LINES,
    loading.csv_infer_types: loading_sql.INFERRED_FIELD_TYPES,
    closings.align_test_with_closings: closings_sql.DEEDS_JOINED_WITH_NOTICES,
    evaluation.valuer_error_metrics: evaluation_sql.VALUER_SCORES,
    linear_models.single_feature_baseline: linear_models_sql.BASELINE_PRICES,
    explanations.stored_forest_predict: explanations_sql.STORED_FOREST_PRICES,
    submitting.export_ordered_submissions: submitting_sql.VALUER_SUBMISSIONS,
    ingest.stream_csv_ingest: ingest_sql.FILE_LEDGER,
    statistics.stream_missing_counts: statistics_sql.MISSING_COUNTS_BY_MONTH,
    statistics.stream_area_fill_means: statistics_sql.AREA_FILL_MEANS,
    statistics.stream_category_means: statistics_sql.CATEGORY_MEANS,
    feeds.stream_closing_price_upsert: feeds_sql.CURRENT_LABELS,
    feeds.stream_valuation_errors: feeds_sql.MONTHLY_VALUATION_ERRORS,
}

JOBS_WITH_LOOKUPS = (
    cleaning.fill_area_cascade,
    encoding.group_mean_per_row,
    encoding.one_hot_sparse,
    preparing.prepare_test_train_statistics,
    loading.csv_rejected_lines,
    loading.csv_infer_types,
    evaluation.valuer_error_metrics,
    submitting.export_ordered_submissions,
    feeds.stream_valuation_errors,
)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(data_dir, SQL_BY_JOB[job])
    assert expected.num_rows
    assert_same_table(job(spark, data_dir).toArrow(), expected)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_when_lookups_are_too_large_to_broadcast(
    spark, awkward_dir, job
):
    assert_same_table(
        job(spark, awkward_dir).toArrow(), run_sql(awkward_dir, SQL_BY_JOB[job])
    )
