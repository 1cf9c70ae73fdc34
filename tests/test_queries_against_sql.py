"""Tests that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import os
from functools import partial

import pytest

from doorpulse.queries import (
    catalogue,
    deployed,
    deployed_sql,
    drift,
    drift_sql,
    exchange,
    exchange_sql,
    ingest,
    ingest_sql,
    jobs,
    jobs_sql,
    results,
    results_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    training,
    training_sql,
    waveforms,
    waveforms_sql,
)
from tests.comparing import assert_same_rows, index_by_key, run_sql

# Maps each query to its reference SQL and key columns.
QUERIES_WITH_SQL = {
    ingest.recording_folder_scan: (ingest_sql.RECORDING_FOLDER_SCAN, "path"),
    waveforms.recording_identity: (waveforms_sql.RECORDING_IDENTITY, "recording_id"),
    waveforms.door_reporting_coverage: (
        waveforms_sql.DOOR_REPORTING_COVERAGE,
        "station line car door",
    ),
    waveforms.clean_waveform_points: (
        waveforms_sql.CLEAN_WAVEFORM_POINTS,
        "recording_id seq",
    ),
    waveforms.waveform_features: (waveforms_sql.WAVEFORM_FEATURES, "recording_id"),
    waveforms.side_features: (waveforms_sql.SIDE_FEATURES, "recording_id side"),
    waveforms.waveform_quality_by_door: (
        waveforms_sql.WAVEFORM_QUALITY_BY_DOOR,
        "door_id",
    ),
    waveforms.phase_statistics: (waveforms_sql.PHASE_STATISTICS, "recording_id phase"),
    waveforms.phase_feature_table: (waveforms_sql.PHASE_FEATURE_TABLE, "recording_id"),
    waveforms.door_phase_profile: (
        waveforms_sql.DOOR_PHASE_PROFILE,
        "door_id operation phase",
    ),
    waveforms.waveform_deviations: (
        waveforms_sql.WAVEFORM_DEVIATIONS,
        "recording_id door_id",
    ),
    drift.baseline_profile: (drift_sql.BASELINE_PROFILE, "feature"),
    drift.baseline_drift: (drift_sql.BASELINE_DRIFT, "feature"),
    drift.door_wear_trends: (
        drift_sql.DOOR_WEAR_TRENDS,
        "station line car door operation feature",
    ),
    drift.door_drift_alerts: (
        drift_sql.DOOR_DRIFT_ALERTS,
        "station line car door feature",
    ),
    drift.weekly_lookback_drift: (drift_sql.WEEKLY_LOOKBACK_DRIFT, "as_of feature"),
    drift.baseline_write_once: (drift_sql.BASELINE_WRITE_ONCE, "feature"),
    training.model_groups: (training_sql.MODEL_GROUPS, "model_id"),
    training.training_lookback: (training_sql.TRAINING_LOOKBACK, "row_id"),
    training.fit_status: (training_sql.FIT_STATUS, "model_id algorithm"),
    training.training_marker: (training_sql.TRAINING_MARKER, ""),
    training.impute_and_clip: (training_sql.IMPUTE_AND_CLIP, "model_id row_id"),
    training.group_scalers: (training_sql.GROUP_SCALERS, "model_id feature"),
    training.scaled_training_vectors: (
        training_sql.SCALED_TRAINING_VECTORS,
        "model_id row_id",
    ),
    training.nearest_neighbours: (
        training_sql.NEAREST_NEIGHBOURS,
        "row_id neighbour_no",
    ),
    training.lof_fit: (training_sql.LOF_FIT, "model_id row_id"),
    training.lof_training_scores: (training_sql.LOF_TRAINING_SCORES, "model_id row_id"),
    training.configured_training: (training_sql.CONFIGURED_TRAINING, "model_id"),
    training.lof_novelty_scores: (training_sql.LOF_NOVELTY_SCORES, "row_id"),
    training.calibrated_novelty_labels: (
        training_sql.CALIBRATED_NOVELTY_LABELS,
        "row_id",
    ),
    training.weekly_retrain_backtest: (
        training_sql.WEEKLY_RETRAIN_BACKTEST,
        "as_of model_id",
    ),
    deployed.stored_forest_decisions: (
        deployed_sql.STORED_FOREST_DECISIONS,
        "row_id model_id",
    ),
    deployed.stored_lof_decisions: (
        deployed_sql.STORED_LOF_DECISIONS,
        "row_id model_id",
    ),
    deployed.stored_svm_decisions: (
        deployed_sql.STORED_SVM_DECISIONS,
        "row_id model_id",
    ),
    deployed.model_scores: (deployed_sql.MODEL_SCORES, "row_id model_level algorithm"),
    deployed.calibrated_ensemble_scores: (
        deployed_sql.CALIBRATED_ENSEMBLE_SCORES,
        "row_id",
    ),
    deployed.unmodelled_recordings: (deployed_sql.UNMODELLED_RECORDINGS, "row_id"),
    deployed.model_coverage: (deployed_sql.MODEL_COVERAGE, "car door operation"),
    deployed.model_comparison: (deployed_sql.MODEL_COMPARISON, "model_id algorithm"),
    deployed.comparison_by_algorithm: (
        deployed_sql.COMPARISON_BY_ALGORITHM,
        "algorithm model_level",
    ),
    deployed.model_store_checks: (
        deployed_sql.MODEL_STORE_CHECKS,
        "check_name subject",
    ),
    results.morning_notice_facts: (
        results_sql.MORNING_NOTIFICATION_METRICS,
        "predicted_at fact_no",
    ),
    results.alert_causes: (results_sql.ALERT_CAUSES, "result_no place"),
    results.door_alert_episodes: (
        results_sql.DOOR_ALERT_EPISODES,
        "car door operation episode_no",
    ),
    results.alert_rows: (results_sql.ALERT_ROWS, "result_no"),
    results.worst_doors: (results_sql.WORST_DOORS, "predicted_at place"),
    results.threshold_relabel: (
        results_sql.THRESHOLD_RELABEL,
        "predicted_at old_label new_label",
    ),
    results.level_agreement: (
        results_sql.LEVEL_AGREEMENT,
        "algorithm individual_label unified_label",
    ),
    results.failed_result_checks: (
        results_sql.FAILED_RESULT_CHECKS,
        "result_no check_name",
    ),
    results.result_checks: (results_sql.RESULT_CHECKS, "predicted_at"),
    results.filtered_result_page: (results_sql.FILTERED_RESULT_PAGE, "position"),
    results.filter_counts: (
        results_sql.FILTER_OPTION_COUNTS,
        "predicted_at action car label side",
    ),
    results.score_trend: (results_sql.SCORE_TREND, "predicted_at point_no"),
    results.door_score_trend: (
        results_sql.DOOR_SCORE_TREND,
        "car door operation point_no",
    ),
    results.result_model_details: (
        results_sql.RESULT_MODEL_DETAILS,
        "result_no entry_no",
    ),
    results.result_feature_details: (
        results_sql.RESULT_FEATURE_DETAILS,
        "result_no entry_no",
    ),
    storage.feature_snapshots: (storage_sql.FEATURE_SNAPSHOTS, "run_date"),
    storage.feature_csv_roundtrip: (storage_sql.FEATURE_CSV_ROUNDTRIP, "row_id"),
    storage.feature_table_upsert: (storage_sql.FEATURE_TABLE_UPSERT, "filename"),
    storage.results_json_roundtrip: (storage_sql.RESULTS_JSON_ROUNDTRIP, "result_no"),
    exchange.baseline_document_export: (
        exchange_sql.BASELINE_DOCUMENT_VALUES,
        "location",
    ),
    exchange.spreadsheet_report_export: (
        exchange_sql.SPREADSHEET_RECORDS,
        "file_name record_no",
    ),
    exchange.latest_outputs_job: (exchange_sql.LATEST_OUTPUTS, "output record_no"),
    jobs.score_recordings_job: (jobs_sql.SCORED_RECORDINGS, "row_id"),
    jobs.validate_outputs_job: (jobs_sql.VALIDATION_ROLLUP, "section"),
    jobs.feature_checks: (jobs_sql.FEATURE_CHECKS, "run_date"),
    jobs.morning_notice_job: (jobs_sql.MORNING_NOTICES, "predicted_at"),
    jobs.retrain_notice_job: (jobs_sql.RETRAIN_NOTICE, ""),
    jobs.dashboard_publish_job: (jobs_sql.DASHBOARD_LIST, "result_no"),
    streams.stream_score_features: (streams_sql.LATEST_PREDICTIONS, "filename"),
    streams.stream_waveform_features: (waveforms_sql.WAVEFORM_FEATURES, "recording_id"),
    streams.stream_daily_label_counts: (streams_sql.DAILY_LABEL_COUNTS, "recorded_on"),
    streams.stream_daily_drift: (streams_sql.DAILY_DRIFT, "recorded_on feature"),
    streams.stream_first_alerts: (streams_sql.FIRST_ALERTS, "result_id label"),
    streams.stream_door_status: (streams_sql.DOOR_STATUS, "car door operation"),
}

# Key columns of the queries that have no reference SQL.
QUERIES_WITHOUT_SQL = {
    ingest.csv_recording_headers: "path",
    ingest.csv_recording_points: "path line_no",
    ingest.workbook_recording_headers: "path",
    ingest.workbook_recording_points: "path row_no",
    ingest.ingest_rejects: "path",
    waveforms.approx_door_envelope: "door_id operation slot",
    drift.approx_baseline_profile: "feature",
    training.approx_unified_neighbours: "row_id neighbour_no",
    training.approx_unified_lof: "row_id",
    training.isolation_forest_fit: "model_id tree_no",
    training.isolation_forest_scores: "model_id row_id",
    training.one_class_svm_fit: "model_id",
    training.one_class_svm_scores: "model_id row_id",
    training.platform_door_models: "station line car door operation algorithm",
    training.model_store_refresh: "model_id algorithm",
    training.phase_feature_outliers: "recording_id",
    results.approx_score_thresholds: "car door operation model_name",
    results.dashboard_documents: "predicted_at document_no",
    exchange.baseline_document_import: "station line feature",
    exchange.comparison_document_notice: "station line",
    jobs.extract_features_job: "filename",
    jobs.waveform_archive_job: "filename seq",
    jobs.train_models_job: "model_id algorithm",
    jobs.weekly_retrain_run: "model_id algorithm",
    jobs.morning_check_run: "filename",
    jobs.retrain_and_score_run: "recording_id",
    streams.stream_score_files: "filename",
}

# Queries whose execution plan changes when a recording, group or model exceeds a size limit.
PARTITIONING_TEST_QUERIES = [
    ingest.recording_folder_scan,
    waveforms.clean_waveform_points,
    waveforms.waveform_features,
    waveforms.side_features,
    waveforms.door_phase_profile,
    waveforms.waveform_deviations,
    drift.baseline_profile,
    training.training_lookback,
    training.group_scalers,
    training.nearest_neighbours,
    training.lof_fit,
    training.lof_training_scores,
    training.calibrated_novelty_labels,
    deployed.model_scores,
    deployed.model_comparison,
    results.alert_rows,
    results.door_alert_episodes,
    results.filtered_result_page,
    jobs.dashboard_publish_job,
]


def check(spark, folder, query):
    sql, key_columns = QUERIES_WITH_SQL[query]
    expected = run_sql(folder, sql)
    assert expected
    assert_same_rows(query(spark, folder), expected, key_columns.split())


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, tables, side_by_side, query):
    side_by_side(partial(check, spark, tables))


@pytest.mark.parametrize("query", PARTITIONING_TEST_QUERIES)
def test_query_matches_sql_when_data_exceeds_task_limits(
    spark, tables, limit, side_by_side, query
):
    limit(block_rows=128, sort_values=30, segment_samples=64, broadcast_bytes=8192)
    side_by_side(partial(check, spark, tables))


@pytest.mark.parametrize("query", catalogue().values())
def test_query_handles_nulls_and_duplicates(spark, side_by_side, query):
    """On the edge-case tables, each query matches its reference SQL or, if it has none, returns uniquely keyed rows."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("there are no odd tables")

    def check_edge_cases(query):
        if query in QUERIES_WITHOUT_SQL:
            assert index_by_key(
                query(spark, folder), *QUERIES_WITHOUT_SQL[query].split()
            )
        else:
            assert_same_rows(
                query(spark, folder),
                run_sql(folder, QUERIES_WITH_SQL[query][0]),
                QUERIES_WITH_SQL[query][1].split(),
            )

    side_by_side(check_edge_cases)
