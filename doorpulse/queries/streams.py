"""Queries that run a streaming job to completion over a standard table and return its sink table."""

from pyspark.sql import DataFrame, SparkSession

from doorpulse.cluster import new_scratch_path
from doorpulse.operators.scoring import Ensemble
from doorpulse.sources.models import ModelStore
from doorpulse.sources.tables import TABLE_SCHEMAS, read_table, table_path
from doorpulse.streaming import boards, verdicts, waveforms
from doorpulse.streaming.arrivals import StreamSink, stream_parquet


def _read_table_stream(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(sf_dir, name), TABLE_SCHEMAS[name])


def _create_temp_sink(spark: SparkSession) -> StreamSink:
    return StreamSink(new_scratch_path(spark))


def stream_score_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract features from incoming recording files and score them."""
    ensemble = Ensemble(ModelStore(spark, sf_dir).load())
    results = verdicts.score_files(
        spark, table_path(sf_dir, "logger_files"), ensemble, _create_temp_sink(spark)
    ).finish()
    return results.select(
        "filename",
        "result_id",
        "recorded_at",
        "car",
        "door",
        "operation",
        "score",
        "label",
    )


def stream_score_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming feature rows, keeping the latest prediction for each recording file."""
    ensemble = Ensemble(ModelStore(spark, sf_dir).load())
    return verdicts.score_features(
        _read_table_stream(spark, sf_dir, "feature_history"),
        ensemble,
        _create_temp_sink(spark),
    ).finish()


def stream_waveform_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group incoming samples by recording and update each recording's features."""
    return waveforms.current_features(
        _read_table_stream(spark, sf_dir, "waveform_points"), _create_temp_sink(spark)
    ).finish()


def stream_daily_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running label counts per recording date."""
    return boards.daily_label_counts(
        _read_table_stream(spark, sf_dir, "result_history"), _create_temp_sink(spark)
    ).finish()


def stream_daily_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor daily feature means for drift from the stored baseline."""
    baseline = read_table(spark, sf_dir, "stored_baseline")
    return boards.daily_drift(
        _read_table_stream(spark, sf_dir, "feature_history"),
        baseline,
        _create_temp_sink(spark),
    ).finish()


def stream_first_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate alerts across scoring runs, keeping the first for each recording and label."""
    return verdicts.first_alerts(
        _read_table_stream(spark, sf_dir, "result_history"), _create_temp_sink(spark)
    ).finish()


def stream_door_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a status table with the latest prediction and last danger timestamp per door and operation."""
    return boards.door_status(
        _read_table_stream(spark, sf_dir, "result_history"), _create_temp_sink(spark)
    ).finish()
