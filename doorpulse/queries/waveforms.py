"""Queries over recordings ingested as one row per waveform sample."""

from pyspark.sql import DataFrame, SparkSession

from doorpulse.operators import features, phases, recordings, samples
from doorpulse.settings import Settings
from doorpulse.sources.tables import read_table


def recording_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each recording's timestamp, door, operation and model IDs from its filename and header metadata."""
    return recordings.identify_recordings(read_table(spark, sf_dir, "recordings"))


def door_reporting_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each door has recordings for both operations, one or neither, and flag unregistered doors."""
    return recordings.compute_reporting_coverage(
        read_table(spark, sf_dir, "recordings"),
        read_table(spark, sf_dir, "platform_doors"),
    )


def clean_waveform_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid samples numbered in sequence order, with the combined current and its first difference."""
    segments = samples.pack_segments(read_table(spark, sf_dir, "waveform_points"))
    points = samples.unpack_segments(segments.rows(), steps=True).withColumnRenamed(
        "combined_step", "step"
    )
    return points.select(
        "recording_id",
        "seq",
        "point_no",
        *samples.READING_COLUMNS,
        "right_from_left",
        "combined",
        "step"
    )


def waveform_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 20 waveform features for each recording."""
    return features.waveform_features(
        samples.pack_segments(read_table(spark, sf_dir, "waveform_points"))
    )


def side_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute separate features for the left and right door leaves to identify the faulty motor."""
    return features.compute_side_features(
        samples.pack_segments(read_table(spark, sf_dir, "waveform_points"))
    )


def waveform_quality_by_door(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count data quality issues in each door's samples and recordings to identify failing loggers."""
    return samples.compute_quality_by_door(read_table(spark, sf_dir, "waveform_points"))


def phase_statistics(
    spark: SparkSession, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute motor current statistics per recording and phase."""
    return phases.compute_phase_statistics(
        read_table(spark, sf_dir, "waveform_points"), settings.phases
    )


def phase_feature_table(
    spark: SparkSession, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return per-phase features in wide format, with one row per recording."""
    return phases.compute_phase_features(
        read_table(spark, sf_dir, "waveform_points"), settings.phases
    )


def door_phase_profile(
    spark: SparkSession, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Aggregate motor current by door, operation and phase for comparison across doors."""
    return phases.compute_door_phase_profile(
        read_table(spark, sf_dir, "waveform_points"),
        read_table(spark, sf_dir, "recordings"),
        read_table(spark, sf_dir, "platform_doors"),
        settings.phases,
    )


def approx_door_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each door's typical motor current envelope as a baseline for reviewing flagged recordings."""
    return phases.compute_door_envelope(
        read_table(spark, sf_dir, "waveform_points"),
        read_table(spark, sf_dir, "recordings"),
    )


def waveform_deviations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each recording's deviation from its door's median waveform and locate the peak deviation."""
    points = read_table(spark, sf_dir, "waveform_points")
    recording_metadata = read_table(spark, sf_dir, "recordings")
    return phases.compute_curve_deviations(points, recording_metadata)
