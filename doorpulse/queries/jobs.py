"""Queries that run the batch jobs and scheduled pipelines on the standard tables with fresh output directories."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import new_scratch_path
from doorpulse.functions.times import timestamp_ntz_literal
from doorpulse.operators import alerts
from doorpulse.operators.recordings import identity_columns
from doorpulse.operators.training import SCORE_STATISTICS
from doorpulse.plans import extract, notify, publish, runs, score, train, validate
from doorpulse.plans.archive import WaveformArchive
from doorpulse.schemas import (
    DOOR_KEYS,
    FEATURE_HISTORY,
    FEATURE_ROW_TYPES,
    LEVELS,
    READING_COLUMNS,
    RESULTS,
    SCORE_DISTRIBUTIONS,
)
from doorpulse.settings import Folders, Settings
from doorpulse.sources.baseline import BaselineStore
from doorpulse.sources.logger_folder import read_recording_files
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.tables import empty_table, read_table, table_path

# The Monday after the last delivery of logger files.
RUN_DATE = date(2026, 3, 16)

# Cutoff for the initial load: the end of the first week of file deliveries.
FIRST_LOAD_END = datetime(2026, 3, 9)

_MODEL_COLUMNS = (
    "model_level",
    "model_id",
    "algorithm",
    "n_samples",
    *SCORE_STATISTICS,
)


def _folders(spark: SparkSession, sf_dir: str) -> Folders:
    return replace(
        Folders.under(new_scratch_path(spark)),
        raw_dir=table_path(sf_dir, "logger_files"),
    )


def _empty_if_none(
    spark: SparkSession, rows: DataFrame | None, schema: str
) -> DataFrame:
    return empty_table(spark, schema) if rows is None else rows


def extract_features_job(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract features from the raw files and return one row per door movement."""
    folders = _folders(spark, sf_dir)
    features = extract.extract_features(
        spark, folders.raw_dir, folders.features_dir, folders.reports_dir, run_date
    )
    return _empty_if_none(spark, features, FEATURE_HISTORY).select(*FEATURE_ROW_TYPES)


def waveform_archive_job(
    spark: SparkSession, sf_dir: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Archive the raw files in two incremental loads and return every sample with its file metadata."""
    files = read_recording_files(spark, table_path(sf_dir, "logger_files"))
    archive = WaveformArchive(spark, new_scratch_path(spark))
    doors = read_table(spark, sf_dir, "platform_doors")
    archive.load(
        files.filter(F.col("modified_at") < timestamp_ntz_literal(first_load_end)),
        doors,
    )
    archive.load(files, doors)
    metadata = archive.recordings().select(
        "recording_id", "filename", *identity_columns(F.col("filename"))
    )
    samples = archive.points().join(metadata, "recording_id")
    return samples.select(
        "filename",
        "seq",
        "recording_id",
        "recorded_at",
        "operation",
        "door_id",
        *READING_COLUMNS,
    )


def train_models_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train all models on the feature history, save them and return one row of score statistics per model."""
    folders = _folders(spark, sf_dir)
    features_path = table_path(sf_dir, "feature_history")
    return train.train_models(
        spark, features_path, folders.models_dir, folders.reports_dir
    ).select(*_MODEL_COLUMNS)


def score_recordings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the feature history with the deployed models and return one nested result per row."""
    results = score.score_recordings(
        spark, table_path(sf_dir, "feature_history"), sf_dir, new_scratch_path(spark)
    )
    return results.select(
        F.col("result_no").alias("row_id"),
        *("result_id", "recorded_at", "car", "door", "operation", "action"),
        *("score", "label", "model_details", "features"),
    )


def validate_outputs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate features, models and results, and return the check counts and status of each section."""
    features_path = table_path(sf_dir, "feature_history")
    results_path = table_path(sf_dir, "result_history")
    return validate.validate_outputs(
        spark, features_path, sf_dir, results_path, new_scratch_path(spark)
    )


def feature_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run data quality checks on the whole feature table, then on each dated snapshot."""
    return validate.validate_snapshots(spark, table_path(sf_dir, "feature_history"))


def morning_notice_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the morning notification for each scoring run and return one headline per run."""
    return notify.notify(
        spark,
        "morning_check",
        table_path(sf_dir, "result_history"),
        new_scratch_path(spark),
    )


def retrain_notice_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the deployed models and write a notification with group counts and the recommended model."""
    reports_dir = new_scratch_path(spark)
    reports = ReportStore(spark, reports_dir)
    train.report_comparison(
        read_table(spark, sf_dir, "stored_score_dists"), reports, datetime.now()
    )
    return notify.notify(
        spark, "retrain_complete", reports.comparison_path, reports_dir
    )


def dashboard_publish_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the dashboard tables and return each run's numbered, paginated result list."""
    return publish.publish_dashboard(
        spark, table_path(sf_dir, "result_history"), new_scratch_path(spark)
    )


def weekly_retrain_run(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the weekly retraining pipeline on the raw files, seeded with the stored baseline."""
    folders = _folders(spark, sf_dir)
    BaselineStore(spark, folders.models_dir).save_if_absent(
        read_table(spark, sf_dir, "stored_baseline")
    )
    score_distributions = runs.weekly_retrain(spark, Settings(folders), run_date)
    return _empty_if_none(spark, score_distributions, SCORE_DISTRIBUTIONS).select(
        *_MODEL_COLUMNS
    )


def morning_check_run(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily scoring pipeline and return one row per raw file, with its position in the notification."""
    folders = replace(_folders(spark, sf_dir), models_dir=sf_dir)
    results = runs.morning_check(spark, Settings(folders), run_date)
    if results is not None:
        notification_alerts = ReportStore(
            spark, folders.reports_dir
        ).morning_notices.read("alerts")
        results = results.join(
            notification_alerts.select("result_no", "alert_no"), "result_no", "left"
        )
    schema = f"{RESULTS}, filename string, station string, line string, n_models int, alert_no bigint"
    return _empty_if_none(spark, results, schema).select(
        "filename",
        "result_id",
        "recorded_at",
        *DOOR_KEYS,
        "operation",
        "n_models",
        "score",
        "label",
        "alert_no",
    )


def retrain_and_score_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the feature history, save the models and score the sampled recordings with all six models."""
    results = score.retrain_and_score(
        table_path(sf_dir, "feature_history"),
        read_table(spark, sf_dir, "waveform_points"),
        read_table(spark, sf_dir, "recordings"),
        Settings(_folders(spark, sf_dir)),
    )
    lof_scores = (
        alerts.get_model_detail(f"{level}_lof")["score"].alias(f"{level}_lof")
        for level in LEVELS
    )
    recording_id = F.col("result_no").alias("recording_id")
    return results.select(
        recording_id,
        "car",
        "door",
        "operation",
        "n_models",
        *lof_scores,
        "score",
        "label",
    )
