"""Registry of jobs by name. Each job takes a SparkSession and the data directory, and returns a DataFrame."""

from deedworth.plans import (
    associations,
    cleaning,
    closings,
    encoding,
    evaluation,
    explanations,
    forests,
    linear_models,
    loading,
    preparing,
    profiling,
    reduction,
    submitting,
)
from deedworth.streaming import feeds, ingest, pricing, statistics

_JOBS = (
    loading.csv_load_deeds,
    loading.csv_rejected_lines,
    loading.csv_infer_types,
    loading.csv_load_inferred,
    cleaning.clean_train,
    cleaning.validate_number_text,
    cleaning.null_markers_and_cast,
    cleaning.labelled_rows_renumbered,
    cleaning.price_range_filter,
    cleaning.price_clip,
    cleaning.fill_with_modes,
    cleaning.fill_area_cascade,
    cleaning.fill_with_means,
    profiling.column_modes,
    profiling.column_roles,
    profiling.missing_report,
    profiling.compare_table_profiles,
    profiling.compare_category_shares,
    profiling.compare_histograms,
    profiling.price_by_category,
    profiling.price_by_numeric_bin,
    profiling.approx_distinct_counts,
    profiling.approx_quantile_profile,
    profiling.approx_column_modes,
    associations.correlation_before_cleaning,
    associations.correlation_after_cleaning,
    associations.select_by_correlation,
    associations.category_associations,
    associations.category_price_strength,
    associations.area_slope_by_neighborhood,
    encoding.encoding_choice,
    encoding.group_mean_per_row,
    encoding.group_mean_spread,
    encoding.mean_encode_by_area,
    encoding.one_hot_sparse,
    encoding.standardize_features,
    preparing.prepare_train,
    preparing.prepare_test_own_statistics,
    preparing.prepare_test_train_statistics,
    preparing.feature_schema_check,
    reduction.pca_explained_variance,
    reduction.pca_loadings,
    reduction.pca_project,
    reduction.pca_feature_contribution,
    reduction.pca_wide_vectors,
    reduction.projection_map_2d,
    linear_models.ridge_training_report,
    linear_models.ridge_train_save_score,
    linear_models.ridge_coefficients,
    linear_models.preparation_price_drift,
    linear_models.least_squares_fit,
    linear_models.single_feature_baseline,
    linear_models.lasso_path,
    linear_models.ridge_wide_one_hot,
    evaluation.holdout_split,
    evaluation.ridge_penalty_sweep,
    evaluation.ridge_on_components,
    evaluation.feature_selection_curve,
    evaluation.outlier_rule_comparison,
    evaluation.valuer_error_metrics,
    evaluation.ridge_errors_by_neighborhood,
    evaluation.approx_holdout_split,
    forests.holdout_evaluation,
    forests.forest_fit,
    forests.forest_train_save_score,
    forests.compare_models,
    explanations.explain_holdout_forest,
    explanations.stored_forest_predict,
    explanations.stored_forest_attributions,
    explanations.attribution_summary,
    explanations.attribution_by_value_band,
    explanations.explain_test_predictions,
    closings.align_test_with_closings,
    closings.retrain_with_closings,
    closings.errors_against_closings,
    submitting.ridge_submission_from_csv,
    submitting.forest_submission,
    submitting.best_model_submission,
    submitting.export_ordered_submissions,
    ingest.stream_csv_ingest,
    statistics.stream_missing_counts,
    statistics.stream_area_fill_means,
    statistics.stream_category_means,
    feeds.stream_closing_price_upsert,
    feeds.stream_valuation_errors,
    pricing.stream_score_deeds,
    pricing.stream_ridge_refit,
)

JOBS = {job.__name__: job for job in _JOBS}
