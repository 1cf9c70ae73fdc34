"""Storage for all streamed samples, indexed for efficient lookup by recording."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorpulse.cluster import materialise
from doorpulse.operators.spread.joins import broadcast_if_small
from doorpulse.operators.spread.ranking import top_n_per_group
from doorpulse.schemas import READING_COLUMNS
from doorpulse.sources.versions import StagedVersion, VersionedFolder

SAMPLES_SCHEMA = ", ".join(
    [
        "recording_id bigint",
        "seq bigint",
        *(f"{name} double" for name in READING_COLUMNS),
    ]
)

# Late samples have outlying recording IDs, so a single min/max range would span many recordings not in the file.
_RANGES_PER_FILE = 32
_SORT_KEYS = ("recording_id", "seq")
_RANGES_SCHEMA = "file string, least bigint, greatest bigint"


class SampleStore:
    """Store for sample batches, which are compacted into progressively larger runs sorted by recording.

    Each run indexes the recording ID ranges of its files for data skipping: only files whose ranges contain a
    requested recording are read. That is at most one or two per run, and the run count is logarithmic in the batch count.
    """

    def __init__(self, spark: SparkSession, path: str, max_pending: int = 3):
        self._spark = spark
        self._path = path
        self._folder = VersionedFolder(spark, path)
        self._max_pending = max_pending

    def add(self, batch_df: DataFrame, tag: str) -> DataFrame:
        """Append a batch, at most once per tag, and return all stored samples for the recordings in it."""
        if not self._folder.holds(tag):
            self._compact()
            with self._folder.draft(adding=True, tag=tag) as staged:
                _write_with_range_index(staged, batch_df)
        new_samples_df = self._folder.read("points", SAMPLES_SCHEMA, tag)
        if len(self._folder.paths()) == 1:
            return new_samples_df
        ids_df = materialise(new_samples_df.select("recording_id").distinct())
        file_paths = [f"{self._path}/{file}" for file in self._files_with(ids_df)]
        samples_df = self._spark.read.schema(SAMPLES_SCHEMA).parquet(*file_paths)
        return samples_df.join(
            broadcast_if_small(ids_df, ids_df.count(), 32), "recording_id", "left_semi"
        )

    def _compact(self) -> None:
        while n_to_merge := self._folder.due_for_merging(self._max_pending):
            points_df = self._spark.read.schema(SAMPLES_SCHEMA).parquet(
                *self._folder.paths("points")[-n_to_merge:]
            )
            with self._folder.draft(merging=n_to_merge) as staged:
                _write_with_range_index(
                    staged,
                    points_df.repartitionByRange(*_SORT_KEYS).sortWithinPartitions(
                        *_SORT_KEYS
                    ),
                )

    def _files_with(self, ids_df: DataFrame) -> list[str]:
        ranges = self._folder.read("ranges", _RANGES_SCHEMA).toArrow()
        min_ids = ranges["least"].to_numpy()
        max_ids = ranges["greatest"].to_numpy()

        def find_matching_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = np.sort(batch["recording_id"].drop_null())
                has_match = np.searchsorted(ids, min_ids) < np.searchsorted(
                    ids, max_ids, side="right"
                )
                yield pa.record_batch({"range_no": np.flatnonzero(has_match)})

        matching_ranges = (
            ids_df.mapInArrow(find_matching_ranges, "range_no bigint")
            .distinct()
            .toArrow()
        )
        return ranges["file"].take(matching_ranges["range_no"]).unique().to_pylist()


def _write_with_range_index(staged: StagedVersion, points_df: DataFrame) -> None:
    staged.write({"points": points_df})
    ids_df = staged.read("points").select(
        F.substring_index("_metadata.file_path", "/", -3).alias("file"), "recording_id"
    )
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("recording_id")
    lagged_df = (
        ids_df.dropna()
        .repartition("file")
        .distinct()
        .withColumns(
            {
                "previous": F.lag("recording_id").over(ordered_window),
                "last": F.max("recording_id").over(file_window),
            }
        )
    )
    gap_order = [
        F.expr("double(recording_id) - previous").desc_nulls_first(),
        "recording_id",
    ]
    ranges_df = top_n_per_group(
        lagged_df, ["file"], gap_order, _RANGES_PER_FILE
    ).select(
        "file",
        "recording_id",
        F.coalesce(F.lead("previous").over(ordered_window), "last"),
    )
    staged.write({"ranges": ranges_df.toDF("file", "least", "greatest")})
