"""Resolve each recording's door, timestamp and operation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.functions.identity import (
    base_name,
    model_id,
    parse_operation,
    or_unknown,
    parse_filename_timestamp,
)
from doorpulse.operators.spread.joins import broadcast_if_small
from doorpulse.schemas import DOOR_KEYS, LEVELS


def identity_columns(filename: Column) -> list[Column]:
    """Derive ``recorded_at``, the door keys and ``operation`` from the filename and preamble columns.

    If the filename has no timestamp, fall back to ``modified_at`` rather than the current time so reruns are deterministic.
    """
    return [
        F.coalesce(parse_filename_timestamp(filename), "modified_at").alias(
            "recorded_at"
        ),
        *(or_unknown(key).alias(key) for key in DOOR_KEYS),
        parse_operation(filename, F.col("operation_raw")).alias("operation"),
    ]


def identify_recordings(recordings: DataFrame) -> DataFrame:
    """Return each recording's timestamp, door keys, operation, and individual and unified model ids."""
    filename = base_name(F.col("filename"))
    has_filename_timestamp = (
        parse_filename_timestamp(filename).isNotNull().alias("time_from_name")
    )
    return recordings.select(
        "recording_id", has_filename_timestamp, *identity_columns(filename)
    ).select(
        "recording_id",
        "recorded_at",
        "time_from_name",
        *DOOR_KEYS,
        "operation",
        *(model_id(level).alias(f"{level}_model_id") for level in LEVELS),
    )


def with_identity(df: DataFrame, recordings: DataFrame, *columns: str) -> DataFrame:
    """Left join identity columns on ``recording_id``. String columns default to unknown for unmatched rows."""
    joined_df = df.join(
        identify_recordings(recordings).select("recording_id", *columns),
        "recording_id",
        "left",
    )
    return joined_df.withColumns(
        {name: or_unknown(name) for name in columns if name != "recorded_at"}
    )


def with_door_ids(recordings: DataFrame, doors: DataFrame) -> DataFrame:
    """Add the lowest configured ``door_id`` matching all door keys, or null. Missing keys are treated as unknown."""
    join_key = F.array(*map(or_unknown, DOOR_KEYS)).alias("_door")
    configured_doors = doors.groupBy(join_key).agg(F.min("door_id").alias("door_id"))
    n_doors, max_key_bytes = configured_doors.agg(
        F.count("*"), F.max(F.octet_length(F.array_join("_door", "")))
    ).first()
    door_lookup = broadcast_if_small(
        configured_doors, n_doors, 128 + (max_key_bytes or 0)
    )
    return (
        recordings.select("*", join_key)
        .join(door_lookup, "_door", "left")
        .drop("_door")
    )


def compute_reporting_coverage(recordings: DataFrame, doors: DataFrame) -> DataFrame:
    """Classify each door as unregistered, silent (no recordings), incomplete (missing open or close) or reporting."""
    recording_stats = (
        identify_recordings(recordings)
        .groupBy(*DOOR_KEYS)
        .agg(
            F.count("*").alias("n_recordings"),
            F.count_if(F.col("operation") == "open").alias("n_open"),
            F.count_if(F.col("operation") == "close").alias("n_close"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )
    status = (
        F.when(F.col("door_id").isNull(), "unregistered")
        .when(F.col("n_recordings") == 0, "silent")
        .when(F.least("n_open", "n_close") == 0, "incomplete")
        .otherwise("reporting")
    )
    joined_df = doors.join(recording_stats, list(DOOR_KEYS), "full").fillna(
        0, ["n_recordings", "n_open", "n_close"]
    )
    return joined_df.withColumn("status", status)
