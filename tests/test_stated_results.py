"""Compare each query that can be expressed in SQL against its reference SQL."""

from __future__ import annotations

import pytest

from crashlens.plans import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    metrics,
    metrics_sql,
    models,
    models_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    stored_tables,
    stored_tables_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL_BY_QUERY = {
    ingest.ingest_yearly_tables: ingest_sql.COMBINED_CELLS,
    ingest.resume_ingest: ingest_sql.STORED_RECORD_COUNTS,
    ingest.paged_scan: ingest_sql.RECORDS_READ,
    ingest.page_flatten: ingest_sql.FLATTENED_PAGES,
    ingest.union_years: ingest_sql.TYPED_YEARS,
    ingest.page_audit: ingest_sql.PROGRESS_LOG,
    ingest.page_quarantine: ingest_sql.FAULTY_PAGES,
    ingest.download_completeness: ingest_sql.COMPLETENESS,
    ingest.schema_drift_report: ingest_sql.SCHEMA_DRIFT,
    ingest.codebook_export: ingest_sql.CODEBOOK_CELLS,
    ingest.csv_scan: ingest_sql.VALID_CSV_RECORDS,
    ingest.csv_rejects: ingest_sql.INVALID_CSV_RECORDS,
    ingest.csv_infer_types: ingest_sql.INFERRED_CSV_TYPES,
    stored_tables.yearly_sink: stored_tables_sql.YEARLY_RECONCILIATION,
    stored_tables.combined_sink: stored_tables_sql.ACCIDENTS_AFTER_CSV,
    stored_tables.load_new_year: stored_tables_sql.COUNTS_AFTER_NEW_YEAR,
    stored_tables.merge_accident_updates: stored_tables_sql.MERGED_ACCIDENTS,
    profiles.ingest_counts: profiles_sql.LOAD_COUNTS,
    profiles.missing_value_profile: profiles_sql.MISSING_VALUES,
    profiles.validate_codes: profiles_sql.UNKNOWN_CODES,
    profiles.unseen_category_audit: profiles_sql.CATEGORY_COVERAGE,
    profiles.severity_by_year: profiles_sql.SEVERITY_PER_YEAR,
    profiles.serious_rate_by_code: profiles_sql.SERIOUS_RATES,
    profiles.preconception_check: profiles_sql.RISK_FACTOR_CUBE,
    profiles.code_pair_interactions: profiles_sql.PAIRWISE_MUTUAL_INFORMATION,
    profiles.decode_strict: profiles_sql.NAMED_SEVERITIES,
    profiles.decode_default: profiles_sql.LABELLED_CODES,
    features.prepare_training_table: features_sql.TRAINING_TABLE,
    features.feature_subset: features_sql.BASELINE_FEATURE_TABLE,
    features.split_summary: features_sql.SPLIT_SIZES,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.median_impute: features_sql.IMPUTED_NUMERICS,
    features.standardize: features_sql.STANDARDIZED_NUMERICS,
    features.pool_rare: features_sql.POOLED_VOCABULARY,
    features.one_hot: features_sql.ONE_HOT_SLOTS,
    features.ordinal_encode: features_sql.ORDINAL_CODES,
    features.linear_features: features_sql.LINEAR_DESIGN,
    features.tree_features: features_sql.TREE_DESIGN,
    features.target_stats_scoring: features_sql.SCORING_RATES,
    models.majority_model: models_sql.MAJORITY_SCORES,
    models.batch_predict: models_sql.SAVED_MODEL_SCORES,
    models.saved_model_evaluation: models_sql.SAVED_MODEL_QUALITY,
    metrics.holdout_metrics: metrics_sql.HEADLINE_METRICS,
    metrics.class_report: metrics_sql.CLASS_REPORT,
    metrics.accuracy_trap_report: metrics_sql.ACCURACY_PARADOX,
    metrics.metrics_by_district: metrics_sql.DISTRICT_METRICS,
    metrics.roc_auc: metrics_sql.AREA_UNDER_CURVE,
    metrics.roc_curve: metrics_sql.CURVE_POINTS,
    metrics.best_threshold: metrics_sql.BEST_THRESHOLDS,
    reports.build_report_tables: reports_sql.CHART_POINTS,
    reports.run_manifest: reports_sql.MANIFESTS,
    reports.comparison_roundtrip: reports_sql.ORDERED_COMPARISONS,
    reports.leaderboard: reports_sql.LEADERBOARD,
    reports.best_model: reports_sql.BEST_MODELS,
    reports.metric_series: reports_sql.METRIC_BARS,
    reports.accuracy_vs_f1: reports_sql.ACCURACY_VS_F1,
    streams.stream_page_ingest: streams_sql.LATEST_PAGE_RECORDS,
    streams.stream_update_merge: streams_sql.CURRENT_ACCIDENTS,
    streams.stream_severity_counts: streams_sql.DAILY_SEVERITY_COUNTS,
    streams.stream_scoring: streams_sql.UPDATE_SCORES,
    streams.stream_daily_metrics: streams_sql.DAILY_METRICS,
}

# Queries whose plan depends on table size, each mapped to a size threshold that forces the
# large-table plan on the test data.
SIZE_DEPENDENT = {
    ingest.paged_scan: 0,
    ingest.page_audit: 0,
    ingest.page_quarantine: 0,
    ingest.csv_rejects: 0,
    streams.stream_page_ingest: 0,
    stored_tables.merge_accident_updates: 0,
    profiles.serious_rate_by_code: 0,
    features.pool_rare: 0,
    metrics.metrics_by_district: 0,
    metrics.roc_auc: 0,
    metrics.roc_curve: 0,
    metrics.best_threshold: 0,
    reports.comparison_roundtrip: 0,
    reports.leaderboard: 0,
    profiles.decode_default: 600_000,
    features.tree_features: 600_000,
    models.batch_predict: 600_000,
}


def _name(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY, ids=_name)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), EXPECTED_SQL_BY_QUERY[query], awkward_dir
    )


@pytest.mark.parametrize("query", SIZE_DEPENDENT, ids=_name)
def test_large_table_plan_matches_reference_sql(
    spark, awkward_dir, small_table_limit, query
):
    small_table_limit(SIZE_DEPENDENT[query])
    assert_matches_sql(
        query(spark, awkward_dir), EXPECTED_SQL_BY_QUERY[query], awkward_dir
    )
