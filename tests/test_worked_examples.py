"""Test queries on small synthetic tables against hand-calculated expected results."""

from __future__ import annotations

from datetime import timedelta
from math import e, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crashlens.functions.cleaning import MISSING
from crashlens.plans import (
    features,
    ingest,
    metrics,
    models,
    profiles,
    reports,
    stored_tables,
    streams,
)
from tests.awkward_tables import NOON, make_sequential_records, payload
from tests.support import assert_same_rows

ACCIDENT_COLUMNS = "row_id accident_id humrat_teuna sug_dereh yom_layla mahoz shnat_teuna x year_source"
TABLES = {
    "accidents": [
        f"{ACCIDENT_COLUMNS} location_note",
        (1, 10, 1, 10, 2, 1, 2020, 1.0, 2020, "a,\nb"),
        (2, 20, 3, 2, 1, 1, 2020, 2.0, 2021, ""),
        (3, 20, 3, 2, 1, None, 2021, 3.0, 2021, "NA"),
        (4, None, 9, 3, None, 1, 2021, 10.0, 2021, None),
        (5, 50, None, 2, 2, 1, None, nan, 2021, None),
    ],
    "new_accidents": [
        ACCIDENT_COLUMNS,
        (7, 70, 2, 2, 1, 1, 2025, None, 2025),
        (8, 80, None, 99, None, None, 2024, 4.0, 2025),
    ],
    "accident_updates": [
        "update_id revised_at received_at accident_id humrat_teuna x year_source",
        (100, NOON, NOON, 20, 2, 6.0, 2021),
        (100, NOON, NOON, 20, 2, 6.0, 2021),
        (101, NOON - timedelta(days=3), NOON, 20, 3, None, 2021),
        (102, None, NOON, 60, 3, None, 2021),
        (103, NOON, NOON, None, None, None, 2021),
    ],
    "code_labels": [
        "field_name code label_text",
        ("sug_dereh", 2, "town"),
        ("sug_dereh", 2, " padded"),
        ("sug_dereh", 3, None),
        ("SUG_DEREH", 10, "other case"),
    ],
    "linear_weights": [
        "model link feature category weight fill center spread",
        ("m", "logit", "intercept", None, -1, None, None, None),
        ("m", "logit", "sug_dereh", "10", 3, None, None, None),
        ("m", "logit", "x", None, 2, 5, 4, 2),
    ],
    "holdout_scores": [
        "run_id model row_id label prediction probability scored_at",
        *(
            (1, "majority_baseline", row, int(row == 1), 0, None, NOON)
            for row in range(1, 6)
        ),
        (1, "m", 1, 1, 1, 0.6, NOON),
        (1, "m", 1, 1, 1, 0.6, NOON),
        (1, "m", 2, 0, 1, 0.9, NOON),
        (1, "m", 3, 0, 1, 0.6, NOON),
        (1, "m", 4, 0, 0, 0.2, NOON),
        (1, "m", 5, 0, 0, 0.2, NOON),
        (1, "m", 6, None, 1, 0.7, NOON),
    ],
    "model_comparisons": [
        "run_id line_no model accuracy macro_f1 roc_auc f1_serious",
        (1, 1, "other one", 0.5, 0.7, nan, 0.0625),
        (1, 2, "majority_baseline", 0.8, 0.9, 0.5, 0),
        (1, 3, "m", nan, 0.7, 0.8, 0.4),
        (1, 4, "m", 0.6, nan, 0.8, 0.4),
    ],
    "model_specs": [
        "model story_position display_name colour",
        ("majority_baseline", 0, "0. Baseline", "#000"),
        ("m", 1, "1. A model with a very long name", "#111"),
    ],
    "resource_list": [
        "resource_id kind year_source",
        ("a", "accidents", 2024),
        ("b", "accidents", 2020),
    ],
    "api_pages": [
        "page_id resource_id page_offset fetched_at payload",
        (1, "a", 0, NOON, payload(make_sequential_records(90, 1), 4)),
        (2, "a", 0, NOON, payload(make_sequential_records(0, 2), 4)),
        (3, "a", 2, NOON, "<html>"),
        (4, "a", 3, NOON, payload(make_sequential_records(5, 2), "4")),
        (
            5,
            "b",
            0,
            NOON,
            payload([{"HUMRAT_TEUNA": " 3.0"}], None, ["HUMRAT_TEUNA", "Extra"]),
        ),
    ],
    "csv_lines": [
        "file_id line_no year_source line_text",
        (1, 0, 2020, "SHAA,X,SHAA"),
        (1, 1, 2020, '03,"NA",word'),
        (1, 2, 2020, "3.5,,1"),
    ],
}

X_STDDEV = 12.5**0.5
CONFUSION_MATRIX_COLUMNS = "tp fp fn tn"
NEW, OWN = "origin = 'new'", "model = 'm'"

# Maps each query to a (filter condition, selected columns) pair followed by the expected rows.
CASES = {
    profiles.ingest_counts: [
        ("true", "*"),
        ("2020", 1, 0, 0, 1),
        ("2021", 4, 1, 1, 2),
        ("total", 5, 1, 1, 3),
    ],
    profiles.missing_value_profile: [
        ("year_source = 2021 AND column_name IN ('x', 'y')", "*"),
        (2021, "x", 4, 1, 0.25, False),
        (2021, "y", 4, 4, 1, True),
    ],
    profiles.validate_codes: [
        ("field_name = 'sug_dereh'", "*"),
        ("sug_dereh", 10, 1, 2020, 2020),
    ],
    profiles.unseen_category_audit: [
        ("unseen_rows > 0", "*"),
        ("sug_dereh", 0, 1, 1, 1, "99"),
    ],
    profiles.severity_by_year: [
        ("true", "*"),
        (2020, 2, 1, 0, 1, 0, 0, 1, 0.5),
        (2021, 2, 0, 0, 1, 1, 0, 0, 0),
    ],
    profiles.serious_rate_by_code: [
        ("feature = 'mahoz'", "*"),
        ("mahoz", "1", 3, 1, 1 / 3, 4 / 3),
        ("mahoz", MISSING, 1, 0, 0, 0),
    ],
    profiles.preconception_check: [
        ("non_urban = 'no' AND risky_type = 'unknown'", "night n_rows n_serious lift"),
        ("all", 3, 1, 4 / 3),
        ("no", 2, 0, 0),
        ("yes", 1, 1, 4),
    ],
    profiles.decode_default: [
        ("row_id IN (1, 3, 4)", "sug_dereh mahoz"),
        ("10", "1"),
        (" padded", MISSING),
        ("3", "1"),
    ],
    profiles.code_pair_interactions: [
        ("n_groups = 1", "count(*) max(synergy)"),
        (300, 0.0),
    ],
    features.prepare_training_table: [
        ("row_id NOT IN (2, 3)", "row_id label sug_dereh yom_layla x y"),
        (1, 1, "10", "2", 1, None),
        (4, 0, "3", MISSING, 10, None),
    ],
    features.feature_subset: [
        ("row_id = 1", "*"),
        (1, 1, "10", MISSING, "2", MISSING, "1", 2020),
    ],
    features.split_summary: [("true", "*"), (3, 1, 1, 0, 0.25)],
    features.class_weights: [("row_id < 3", "*"), (1, 1, 2.0, 3), (2, 0, 2 / 3, 1)],
    features.median_impute: [(NEW, "row_id x y"), (7, 2.5, None), (8, 4.0, None)],
    features.standardize: [
        (NEW, "shnat_teuna x y"),
        (9.0, -1.5 / X_STDDEV, None),
        (7.0, 0.0, None),
    ],
    features.pool_rare: [
        ("feature = 'mahoz'", "category n_rows is_rare slot"),
        ("1", 3, True, 0),
        (MISSING, 1, True, 0),
    ],
    features.one_hot: [(NEW, "width slots"), (25, [*range(25)]), (25, [*range(1, 25)])],
    features.ordinal_encode: [
        (NEW, "row_id sug_dereh yom_layla"),
        (7, 1, 0),
        (8, -1, 2),
    ],
    features.linear_features: [
        ("slot NOT BETWEEN 1 AND 25", "*"),
        (7, 0, 1.0),
        (7, 26, -1.5 / X_STDDEV),
        (8, 26, 0.0),
    ],
    features.tree_features: [
        (NEW, "label size(features) features[0] features[26]"),
        (1, 27, 1, 2.5),
        (None, 27, -1, 4.0),
    ],
    features.target_stats_scoring: [
        ("true", "sug_dereh mahoz"),
        (1 / 6, 3 / 8),
        (0.5, 0.25),
    ],
    models.majority_model: [("true", "*"), (7, 1, 0, 0), (8, None, 0, 0)],
    models.batch_predict: [
        ("true", "margin score prediction"),
        (0, 0.5, 0),
        (-1, 1 / (1 + e), 0),
    ],
    models.saved_model_evaluation: [
        ("true", "*"),
        ("m", 2020, 0, 0, 1, 0, 0.0),
        ("m", 2021, 0, 1, 0, 2, 0.4),
    ],
    metrics.holdout_metrics: [
        (
            OWN,
            f"{CONFUSION_MATRIX_COLUMNS} accuracy balanced_accuracy macro_f1 f1_serious",
        ),
        (1, 2, 0, 2, 0.6, 0.75, 7 / 12, 0.5),
    ],
    metrics.class_report: [
        (OWN, "report_line precision_score recall_score f1_score support"),
        ("light", 1.0, 0.5, 2 / 3, 4),
        ("serious", 1 / 3, 1.0, 0.5, 1),
        ("accuracy", None, None, 0.6, 5),
        ("macro avg", 2 / 3, 0.75, 7 / 12, 5),
        ("weighted avg", 13 / 15, 0.6, 19 / 30, 5),
    ],
    metrics.accuracy_trap_report: [
        ("true", "*"),
        (1, "m", 0.6, 7 / 12, 0.8, 2, 1, False, True),
        (1, "majority_baseline", 0.8, 4 / 9, 0.8, 1, 2, True, False),
    ],
    metrics.metrics_by_district: [
        (
            f"{OWN} AND road_type = '2'",
            f"district {CONFUSION_MATRIX_COLUMNS} recall_serious macro_f1",
        ),
        ("1", 0, 1, 0, 1, None, 1 / 3),
        (MISSING, 0, 1, 0, 0, None, 0.0),
    ],
    metrics.roc_auc: [(OWN, "roc_auc"), (2.5 / 4,)],
    metrics.roc_curve: [
        ("true", "threshold tp fp tpr fpr"),
        (0.9, 0, 1, 0, 0.25),
        (0.6, 1, 2, 1, 0.5),
        (0.2, 1, 4, 1, 1.0),
    ],
    metrics.best_threshold: [("true", "*"), (1, "m", 0.6, 1, 2, 0, 2, 7 / 12)],
    reports.comparison_roundtrip: [
        ("true", "place line_no macro_f1"),
        (1, 2, 0.9),
        (2, 3, 0.7),
        (3, 4, None),
        (4, 1, 0.7),
    ],
    reports.leaderboard: [
        ("true", "place line_no macro_f1"),
        (1, 1, 0.7),
        (2, 3, 0.7),
        (3, 4, None),
    ],
    reports.best_model: [("true", "*"), (1, "other one", 0.7, 1, 2)],
    reports.metric_series: [
        ("line_no = 1", "metric display_name colour amount_text"),
        ("macro_f1", "other one", "#444", "0.700"),
        ("roc_auc", "other one", "#444", "0.500"),
        ("f1_serious", "other one", "#444", "0.062"),
    ],
    reports.accuracy_vs_f1: [
        ("line_no IN (1, 3)", "short_name colour accuracy"),
        ("one", "#444", 0.5),
        ("A model with a ver", "#111", None),
    ],
    reports.run_manifest: [
        ("true", "story n_train n_test pos_rate best_model"),
        (["other one", "majority_baseline", "m", "m"], 3, 1, 0.25, "other one"),
    ],
    stored_tables.yearly_sink: [
        ("true", "*"),
        (2020, 1, 1, 0, 1, 4),
        (2021, 4, 3, 0, 1, 2),
    ],
    stored_tables.combined_sink: [
        ("row_id != 4", "x location_note"),
        (1, "a,\nb"),
        (2, None),
        (3, "NA"),
        (None, None),
    ],
    stored_tables.load_new_year: [
        ("true", "*"),
        (2020, 1, 1, 1, 0),
        (2021, 4, 3, 0, 1),
        (2025, 2, 1, 1, 1),
    ],
    stored_tables.merge_accident_updates: [
        ("true", "row_id update_id accident_id humrat_teuna"),
        (1, None, 10, 1),
        (2, 100, 20, 2),
        (4, None, None, 9),
        (5, None, 50, None),
        (None, 102, 60, 3),
    ],
    ingest.paged_scan: [
        ("true", "*"),
        ("a", 0, 2, ["0", "1"]),
        ("a", 1, 2, ["1", "2"]),
        ("b", 0, 5, [" 3.0", None]),
    ],
    ingest.page_flatten: [
        ("record_index = 0", "page_id accident_id humrat_teuna"),
        (1, 90, 1),
        (2, 0, 1),
        (4, 5, 3),
        (5, None, 3),
    ],
    ingest.union_years: [
        ("true", "humrat_teuna year_source"),
        (1, 2024),
        (2, 2024),
        (3, 2020),
    ],
    ingest.resume_ingest: [("true", "*"), ("a", 2024, 2, 2), ("b", 2020, 1, 0)],
    ingest.page_audit: [
        ("true", "*"),
        ("a", 0, 2, 2, 2, 4, False, True),
        ("a", 3, 4, 2, 4, 4, True, False),
        ("b", 0, 5, 1, 1, None, None, True),
    ],
    ingest.page_quarantine: [
        ("true", "*"),
        (1, "a", 0, "superseded", True),
        (3, "a", 2, "not_json", False),
    ],
    ingest.download_completeness: [
        ("true", "*"),
        ("a", 1, 2, 4, "missing_page", 1, False),
        ("b", 1, 1, None, "no_total", 0, False),
    ],
    ingest.schema_drift_report: [
        ("true", "*"),
        ("b", "ACCIDENT_ID", 2020, "missing", 1, None),
        ("b", "HUMRAT_TEUNA", 2020, "moved", 2, 1),
        ("b", "Extra", 2020, "extra", None, 2),
    ],
    ingest.csv_scan: [("true", "line_no shaa x year_source"), (1, 3, None, 2020)],
    ingest.csv_rejects: [("true", "*"), (1, 2, "bad_number", "SHAA", "3.5,,1")],
    ingest.csv_infer_types: [
        ("true", "column_no inferred_type n_nulls"),
        (1, "double", 0),
        (2, "empty", 2),
        (3, "string", 0),
    ],
    streams.stream_page_ingest: [
        ("record_index = 0", "page_id accident_id severity"),
        (2, "0", "1"),
        (4, "5", "3"),
        (5, None, " 3.0"),
    ],
    streams.stream_update_merge: [
        ("true", "accident_id update_id n_updates label_changed"),
        (20, 100, 2, True),
        (60, 102, 1, False),
    ],
    streams.stream_severity_counts: [
        ("true", "day(utc_day) n_updates n_serious n_light n_unlabelled n_late"),
        (12, 1, 0, 1, 0, 1),
        (15, 2, 1, 0, 1, 0),
    ],
    streams.stream_scoring: [
        ("update_id IN (100, 103)", "accident_id score prediction"),
        (20, e / (1 + e), 1),
        (None, 0.5, 0),
    ],
    streams.stream_daily_metrics: [
        (OWN, f"{CONFUSION_MATRIX_COLUMNS} macro_f1"),
        (1, 2, 0, 2, 7 / 12),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tiny_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("example")
    for name, (columns, *rows) in TABLES.items():
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, example_dir, query):
    (condition, columns), *rows = CASES[query]
    expected = pa.table(
        {str(n): values for n, values in enumerate(zip(*rows, strict=True))}
    )
    actual = query(spark, example_dir).where(condition)
    assert_same_rows(actual.selectExpr(*columns.split()), expected)
