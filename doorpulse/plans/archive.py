"""Incrementally compact samples from many small raw files into one table, so analyses need not reread the files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorpulse.cluster import ScratchTable
from doorpulse.operators.extraction import with_reject_reason
from doorpulse.operators.recordings import with_door_ids
from doorpulse.schemas import READING_COLUMNS, RECORDINGS, WAVEFORM_POINTS
from doorpulse.sources.logger_files import parse_files
from doorpulse.sources.logger_folder import read_recording_files
from doorpulse.sources.versions import VersionedFolder

_REJECTS_SCHEMA = "path string, reason string, size_bytes bigint"


class WaveformArchive:
    """An archive with ``recordings`` and ``waveform_points`` tables for valid files and ``rejects`` for the rest.

    Each load is published atomically, so an interrupted load can simply be rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)

    def load(self, files: DataFrame, doors: DataFrame) -> None:
        """Append new recording files. Files processed by an earlier load are not parsed again."""
        id_offset = 0
        if self._folder.exists():
            processed_paths = (
                self.rejects()
                .select("path")
                .union(self.recordings().select("filename"))
            )
            files = files.join(processed_paths, "path", "left_anti")
            id_offset = (
                self.recordings()
                .agg(F.zeroifnull(F.max("recording_id") + 1))
                .first()[0]
            )
        # IDs are unique but not consecutive. Materialise them once so they are consistent across both tables.
        parsed_df = with_reject_reason(parse_files(files)).drop("seq")
        staging = ScratchTable(
            parsed_df.withColumn(
                "recording_id", F.monotonically_increasing_id() + id_offset
            )
        )
        valid_df = staging.rows.filter("reason IS NULL").withColumnRenamed(
            "path", "filename"
        )
        samples = with_door_ids(valid_df, doors).select(
            "recording_id", "door_id", F.posexplode(F.arrays_zip(*READING_COLUMNS))
        )
        reading_exprs = (
            f"nanvl(col.{name}, NULL) AS {name}" for name in READING_COLUMNS
        )
        self._folder.add(
            {
                "recordings": valid_df.select(*StructType.fromDDL(RECORDINGS).names),
                "waveform_points": samples.selectExpr(
                    "recording_id", "bigint(pos) AS seq", "door_id", *reading_exprs
                ),
                "rejects": staging.rows.filter("reason IS NOT NULL").select(
                    "path", "reason", "size_bytes"
                ),
            }
        )
        staging.remove()

    def recordings(self) -> DataFrame:
        return self._folder.read("recordings", RECORDINGS)

    def points(self) -> DataFrame:
        """Return each file's data rows as parsed, indexed from 0. ``door_id`` is null for an unknown door."""
        return self._folder.read("waveform_points", WAVEFORM_POINTS)

    def rejects(self) -> DataFrame:
        return self._folder.read("rejects", _REJECTS_SCHEMA)


def archive_waveforms(
    spark: SparkSession, raw_dir: str, archive_dir: str, doors: DataFrame
) -> WaveformArchive:
    """Load new files into the archive from a raw folder or a Parquet table of its contents."""
    archive = WaveformArchive(spark, archive_dir)
    archive.load(read_recording_files(spark, raw_dir), doors)
    return archive
