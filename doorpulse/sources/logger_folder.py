"""List and read the raw landing directory, where loggers write one file per door movement."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.functions.identity import base_name
from doorpulse.operators.spread.ranking import number_rows
from doorpulse.schemas import LOGGER_FILES
from doorpulse.sources.filesystem import HadoopPath, escape_glob

# Target input size per task, and the estimated cost of opening a file, expressed in bytes read.
_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 16 << 10


def is_archive(source: str) -> bool:
    """Return whether ``source`` is a Parquet archive of files, which is far cheaper to list and read at scale."""
    return source.rstrip("/").endswith(".parquet")


def file_format(path: Column) -> Column:
    return F.substring_index(path, ".", -1)


def filter_recording_files(files: DataFrame) -> DataFrame:
    """Keep top-level, non-hidden ``.csv`` and ``.xlsx`` files. Matching is case-sensitive and ignores content."""
    path = F.col("path")
    return files.filter(
        (path.endswith(".csv") | path.endswith(".xlsx"))
        & ~path.contains("/")
        & ~path.startswith(".")
    )


def read_recording_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the path, modification time, size and content of each recording file in a directory or Parquet archive."""
    if is_archive(source):
        return filter_recording_files(spark.read.schema(LOGGER_FILES).parquet(source))
    return with_content(list_folder(spark, source), source)


def list_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the path, modification time and size of the top-level recording files in a directory (not an archive).

    Spark's file sources are unsuitable here: they traverse all subdirectories, and skip empty files and names
    that start with ``_``.
    """
    raw_path = HadoopPath(spark, raw_dir)
    if not raw_path.exists():
        raise FileNotFoundError(f"no raw folder at {raw_dir}")
    listing = spark.createDataFrame(raw_path.files()).selectExpr(
        "name AS path",
        "CAST(timestamp_millis(modified_millis) AS timestamp_ntz) AS modified_at",
        "size AS size_bytes",
    )
    return filter_recording_files(listing)


def with_content(listing: DataFrame, raw_dir: str) -> DataFrame:
    """Add a ``content`` column of file bytes, null if unreadable. No file is opened if the column is pruned."""
    spark = listing.sparkSession
    dir_uri = HadoopPath(spark, raw_dir).uri()
    try:
        FileSystem.from_uri(dir_uri)
    except (OSError, pa.ArrowException):
        return _with_content_from_spark(listing, raw_dir)

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, path = FileSystem.from_uri(dir_uri)
        for names in batches:
            yield pa.array(
                [
                    _try_read_bytes(filesystem, f"{path}/{name}")
                    for name in names.to_pylist()
                ],
                pa.binary(),
            )

    total_cost_bytes = (
        listing.agg(F.sum(F.col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = spark.sparkContext.defaultParallelism + math.ceil(
        total_cost_bytes / _BYTES_PER_TASK
    )
    return listing.repartition(num_partitions).withColumn(
        "content", F.arrow_udf(read_contents, "binary")("path")
    )


def _try_read_bytes(filesystem: FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except (FileNotFoundError, PermissionError):
        return None


def _with_content_from_spark(listing: DataFrame, raw_dir: str) -> DataFrame:
    """Add ``content`` using Spark, for storage only Hadoop can access. Files prefixed with ``_`` are unreadable."""
    empty_content = F.when(F.col("size_bytes") == 0, F.lit(b""))
    if listing.filter(~F.col("path").startswith("_")).isEmpty():
        return listing.withColumn("content", empty_content)
    binary_files = listing.sparkSession.read.load(
        f"{escape_glob(raw_dir)}/*.{{csv,xlsx}}", "binaryFile"
    )
    contents = binary_files.select(
        base_name(F.col("path")).alias("path"),
        F.col("length").alias("size_bytes"),
        "content",
    )
    joined_df = listing.join(contents, ["path", "size_bytes"], "left")
    return joined_df.select(
        *listing.columns, F.coalesce("content", empty_content).alias("content")
    )


def assign_processing_order(files: DataFrame) -> DataFrame:
    """Assign each file a 1-based ``file_no`` in path order, without reading its content."""
    listing = files.select(
        "path",
        file_format(F.col("path")).alias("file_format"),
        "size_bytes",
        "modified_at",
    )
    numbered_df = number_rows(listing, [], ["path"], "file_no")
    return numbered_df.select(
        "path", "file_no", "file_format", "size_bytes", "modified_at"
    )
