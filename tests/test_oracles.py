"""Jobs compared with DuckDB SQL that states their result, on the small folders."""

import os

import pytest

from tabreg.plans import logs, logs_sql, reports, reports_sql, saved_runs, saved_runs_sql, splits, splits_sql, transforms, transforms_sql
from tests.oracle import assert_frames_match, duck

CASES = [
    (splits.validate_split, splits_sql.VALIDATE_SPLIT_SQL),
    (splits.undocumented_codes, splits_sql.UNDOCUMENTED_CODES_SQL),
    (transforms.log1p_features, transforms_sql.LOG1P_FEATURES_SQL),
    (transforms.fill_structural, transforms_sql.FILL_STRUCTURAL_SQL),
    (transforms.impute_median, transforms_sql.IMPUTE_MEDIAN_SQL),
    (transforms.standard_scale, transforms_sql.STANDARD_SCALE_SQL),
    (transforms.derived_features, transforms_sql.DERIVED_FEATURES_SQL),
    (logs.trial_leaderboard, logs_sql.TRIAL_LEADERBOARD_SQL),
    (logs.study_progress, logs_sql.STUDY_PROGRESS_SQL),
    (logs.trial_fold_spread, logs_sql.TRIAL_FOLD_SPREAD_SQL),
    (logs.validate_histories, logs_sql.VALIDATE_HISTORIES_SQL),
    (splits.holdout_split, splits_sql.HOLDOUT_SPLIT_SQL),
    (splits.exclude_rows, splits_sql.EXCLUDE_ROWS_SQL),
    (splits.assign_folds, splits_sql.ASSIGN_FOLDS_SQL),
    (splits.validate_table, splits_sql.VALIDATE_TABLE_SQL),
    (splits.outlier_candidates, splits_sql.OUTLIER_CANDIDATES_SQL),
    (splits.inconsistent_nulls, splits_sql.INCONSISTENT_NULLS_SQL),
    (saved_runs.prediction_errors, saved_runs_sql.PREDICTION_ERRORS_SQL),
    (saved_runs.regression_metrics, saved_runs_sql.REGRESSION_METRICS_SQL),
    (saved_runs.cv_summary, saved_runs_sql.CV_SUMMARY_SQL),
    (saved_runs.fold_error_summary, saved_runs_sql.FOLD_ERROR_SUMMARY_SQL),
    (saved_runs.largest_errors, saved_runs_sql.LARGEST_ERRORS_SQL),
    (saved_runs.worst_predictions, saved_runs_sql.WORST_PREDICTIONS_SQL),
    (saved_runs.regression_metrics_by_neighborhood, saved_runs_sql.REGRESSION_METRICS_BY_NEIGHBORHOOD_SQL),
    (saved_runs.align_predictions, saved_runs_sql.ALIGN_PREDICTIONS_SQL),
    (saved_runs.blend_predictions, saved_runs_sql.BLEND_PREDICTIONS_SQL),
    (saved_runs.residual_correlations, saved_runs_sql.RESIDUAL_CORRELATIONS_SQL),
    (saved_runs.search_blend_weights, saved_runs_sql.SEARCH_BLEND_WEIGHTS_SQL),
    (saved_runs.offline_blend, saved_runs_sql.OFFLINE_BLEND_SQL),
    (saved_runs.cross_fit_blend_weights, saved_runs_sql.CROSS_FIT_BLEND_WEIGHTS_SQL),
    (transforms.impute_mode, transforms_sql.IMPUTE_MODE_SQL),
    (transforms.quantile_transform, transforms_sql.QUANTILE_TRANSFORM_SQL),
    (transforms.ordinal_encode, transforms_sql.ORDINAL_ENCODE_SQL),
    (transforms.impute_variants, transforms_sql.IMPUTE_VARIANTS_SQL),
    (transforms.standardize_target, transforms_sql.STANDARDIZE_TARGET_SQL),
    (transforms.category_index, transforms_sql.CATEGORY_INDEX_SQL),
    (transforms.one_hot_drop_first, transforms_sql.ONE_HOT_DROP_FIRST_SQL),
    (reports.table_overview, reports_sql.TABLE_OVERVIEW_SQL),
    (reports.duplicate_counts, reports_sql.DUPLICATE_COUNTS_SQL),
    (reports.missing_summary, reports_sql.MISSING_SUMMARY_SQL),
    (reports.describe_target, reports_sql.DESCRIBE_TARGET_SQL),
    (reports.iqr_summary, reports_sql.IQR_SUMMARY_SQL),
    (reports.iqr_outliers, reports_sql.IQR_OUTLIERS_SQL),
    (reports.crosstab_margins, reports_sql.CROSSTAB_MARGINS_SQL),
    (reports.group_summary, reports_sql.GROUP_SUMMARY_SQL),
    (reports.target_correlations, reports_sql.TARGET_CORRELATIONS_SQL),
    (reports.eta_squared, reports_sql.ETA_SQUARED_SQL),
    (reports.skew_comparison, reports_sql.SKEW_COMPARISON_SQL),
    (reports.numeric_profile, reports_sql.NUMERIC_PROFILE_SQL),
    (reports.histogram, reports_sql.HISTOGRAM_SQL),
    (reports.box_stats, reports_sql.BOX_STATS_SQL),
    (reports.price_per_sqft_by_neighborhood, reports_sql.PRICE_PER_SQFT_SQL),
    (reports.near_constant, reports_sql.NEAR_CONSTANT_SQL),
    (reports.true_missing_summary, reports_sql.TRUE_MISSING_SUMMARY_SQL),
    (reports.value_counts, reports_sql.VALUE_COUNTS_SQL),
    (reports.listing_drift, reports_sql.LISTING_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf0001, job, sql):
    got = job(spark, sf0001).toPandas()
    want = duck(sf0001, sql)
    assert_frames_match(got, want, rtol=1e-9, atol=1e-9)


ODD = [c for c in CASES if c[0].__name__ in {
    "holdout_split", "exclude_rows", "assign_folds", "validate_split", "align_predictions", "blend_predictions",
    "offline_blend", "cross_fit_blend_weights", "near_constant", "duplicate_counts", "value_counts", "listing_drift",
    "trial_leaderboard", "validate_histories"}]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_job_matches_sql_on_repeats_and_nulls(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd folder")
    assert_frames_match(job(spark, odd).toPandas(), duck(odd, sql), rtol=1e-9, atol=1e-9)
