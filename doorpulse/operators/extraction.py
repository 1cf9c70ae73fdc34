"""Extract feature rows from parsed logger files and record a reason for every rejected file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import materialise
from doorpulse.operators.features import waveform_features
from doorpulse.operators.recordings import identity_columns
from doorpulse.operators.samples import MIN_SAMPLES, Segments, mark_as_whole
from doorpulse.schemas import DOOR_KEYS, FEATURES, READING_COLUMNS


class Extraction:
    """Routes every parsed file to either ``features`` or ``rejects``.

    Files are parsed once for both outputs, and their samples are never shuffled.
    """

    def __init__(self, parsed: DataFrame):
        file_features = waveform_features(_to_segments(parsed), ["file"])
        self._files = materialise(file_features.select("file.*", *FEATURES))

    def features(self) -> DataFrame:
        """Return one feature row per valid file."""
        valid_files = self._files.filter("reason IS NULL")
        return valid_files.selectExpr(
            "recorded_at",
            *DOOR_KEYS,
            "operation",
            "path AS filename",
            *FEATURES,
            "0 AS label",
        )

    def rejects(self) -> DataFrame:
        """Return the rejected files, each with the first applicable reason."""
        return self._files.filter("reason IS NOT NULL").select(
            "path", "reason", "size_bytes"
        )

    def counts(self) -> DataFrame:
        """Return a single row with the total, extracted and skipped file counts."""
        return self._files.agg(
            F.count("*").alias("taken"),
            F.count_if(F.col("reason").isNull()).alias("extracted"),
            F.count("reason").alias("skipped"),
        )


def _with_valid_samples(parsed: DataFrame) -> DataFrame:
    """Add each file's reject ``reason`` and its ``valid`` samples (null if no samples need filtering out)."""
    has_invalid = "isnan(array_max(t)) OR isnan(array_max(current_left))"
    valid_samples = f"filter(arrays_zip({', '.join(READING_COLUMNS)}), row -> NOT (isnan(row.t) OR isnan(row.current_left)))"
    reason = F.coalesce(
        "fault", F.when(F.size(F.coalesce("valid.t", "t")) < MIN_SAMPLES, "few_points")
    )
    return parsed.selectExpr(
        "*", f"IF({has_invalid}, {valid_samples}, NULL) AS valid"
    ).withColumn("reason", reason)


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    """Add the reject ``reason`` column, which is null for files that yield features."""
    return _with_valid_samples(parsed).drop("valid")


def _to_segments(parsed: DataFrame) -> Segments:
    """Return each file's valid samples, keyed by a ``file`` struct holding its metadata and reject reason.

    A rejected file gets one placeholder sample, so that it passes through the same aggregation as valid files.
    """
    files = (
        _with_valid_samples(parsed)
        .withColumn("borrowed", F.isnan(F.array_min("current_right")))
        .withColumns(
            {name: F.coalesce(f"valid.{name}", name) for name in READING_COLUMNS}
        )
        .withColumn(
            "file",
            F.struct(*identity_columns(F.col("path")), "path", "size_bytes", "reason"),
        )
        .selectExpr(
            "file",
            "borrowed",
            *(
                f"IF(file.reason IS NULL, {name}, array(0D)) AS {name}"
                for name in READING_COLUMNS
            ),
        )
    )
    return Segments(mark_as_whole(files))
