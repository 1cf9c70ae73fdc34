"""Write WARC archives, make them seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable. ``normalise_archives`` decompresses such a stream
once, rewrites each record as a separate gzip member and writes a sidecar index of their offsets.
The result is still a standard ``.warc.gz``, but any task can now read any range or subset of its records.

Tasks stream files through Arrow file systems, holding one record in memory at a time, so directories must be
accessible by URI from every executor. Files get their final name only once complete, so tasks are safe to retry.

Every page produces one record, including duplicates. Null HTML becomes an empty payload and a null URL becomes
``about:blank``. A page with a null ID is always written as a response and is never referenced by a revisit.
"""

import gzip
import io
import json
import math
import string
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doorpulse.cluster import store
from doorpulse.llm.warc_format import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    Record,
    format_record,
    read_stream,
    parse_int64,
)
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.sources.filesystem import HadoopPath

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

_BUFFER_BYTES = 1 << 20
_MAX_TASKS = 1 << 17
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, url string, digest string"
_OUTCOMES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "problem": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "digest": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write pages to archives, each a single gzip stream, and return the ``path`` of each committed archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is the response
    and the others are revisit records. Output rolls over to a new archive after ``archive_bytes`` of uncompressed
    records. The directory may also contain orphaned files from failed task attempts.
    """
    output_uri = _create_output_dir(pages.sparkSession, output_dir)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in pa.table(batch).to_batches(256)
        )
        records = (
            format_record(date, **row) for chunk in chunks for row in chunk.to_pylist()
        )
        for first in records:
            path = f"{output_uri}/{uuid.uuid4().hex}{ARCHIVE_SUFFIX}"
            compressor = zlib.compressobj(1, wbits=31)
            size = 0
            with _publish(path) as out:
                for record in chain([first], records):
                    out.write(compressor.compress(record))
                    if (size := size + len(record)) >= archive_bytes:
                        break
                out.write(compressor.flush())
            yield pa.record_batch({"path": [path]})

    return store(
        _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string"
        )
    )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark duplicate payloads as revisits. Detection shuffles only digests, and only repeated ones are joined back."""
    payload = F.col("payload")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns({"payload_bytes": F.octet_length(payload), "digest": F.sha1(payload)})
    canonical_page = F.max(F.struct("page_id", "url")).alias("last")
    duplicates = store(
        hashed_pages.groupBy("digest")
        .agg(canonical_page, F.count("*").alias("rows"))
        .where("rows > 1")
    )
    n_digests, url_bytes = duplicates.agg(
        F.count("*"), F.zeroifnull(F.max(F.octet_length("last.url")))
    ).first()
    is_revisit = (F.col("payload_bytes") >= min_revisit_bytes) & (
        F.col("page_id") < F.col("last.page_id")
    )
    return skew_aware_join(
        hashed_pages, duplicates, ["digest"], "rows", "left", n_digests, 128 + url_bytes
    ).select(
        "page_id",
        "url",
        F.when(is_revisit, None).otherwise(payload).alias("payload"),
        "payload_bytes",
        "digest",
        F.when(is_revisit, F.col("last")).alias("original"),
    )


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``path`` of every archive in a directory."""
    files = spark.read.load(
        archive_dir, "binaryFile", pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def normalise_archives(
    archives: DataFrame, output_dir: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite each archive (a URI in ``path``) to a new directory, with one gzip member per record and an index.

    Returns the ``source``, the new ``archive``, its number of ``records`` and any error in ``problem``. For a corrupt
    archive, the records before the corruption are kept. Paths are deduplicated and null paths are ignored.
    """
    output_uri = _create_output_dir(archives.sparkSession, output_dir)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = [
                _normalise_archive(source, output_uri, compression_level)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(outcomes, _OUTCOMES_SCHEMA)

    sources = archives.select("path").dropna().distinct()
    n_tasks = min(max(archives.count(), 1), _MAX_TASKS)
    return store(
        sources.repartition(n_tasks).mapInArrow(
            normalise_partition, from_arrow_schema(_OUTCOMES_SCHEMA)
        )
    )


def _normalise_archive(source: str, output_dir: str, compression_level: int) -> dict:
    stem = unquote(source.rpartition("/")[2]).removesuffix(ARCHIVE_SUFFIX)
    name = quote(
        f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:12]}{ARCHIVE_SUFFIX}"
    )
    outcome = {"source": source, "archive": f"{output_dir}/{name}", "records": 0}
    offset = 0
    fs, path = _resolve_uri(source)
    # Publish the index last so that it never references a missing archive.
    with (
        _publish(outcome["archive"] + INDEX_SUFFIX) as index,
        _publish(outcome["archive"]) as archive,
        fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
    ):
        try:
            for record in read_stream(gzip.GzipFile(fileobj=compressed, mode="rb")):
                length = archive.write(
                    zlib.compress(record.to_bytes(), compression_level, wbits=31)
                )
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": length,
                    **_summarise_record(record),
                }
                index.write(json.dumps(entry, separators=(",", ":")).encode() + b"\n")
                outcome["records"], offset = outcome["records"] + 1, offset + length
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            outcome["problem"] = str(error)
    return outcome


def _summarise_record(record: Record) -> dict:
    fields = record.fields
    return {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "digest": record.digest(),
    }


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the record index for a directory of normalised archives.

    Returns ``archive``, ``offset``, ``length``, ``record_type``, ``url`` and ``digest`` for each record.
    """
    entries = spark.read.json(
        archive_dir, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return entries.withColumn(
        "archive",
        F.concat(F.lit(f"{HadoopPath(spark, archive_dir).uri()}/"), "archive"),
    )


def read_records(index: DataFrame, span_bytes: int = 4 << 20) -> DataFrame:
    """Read the records listed in ``index``, with one range read per span. Filter the index to read a subset.

    Returns ``page_id``, ``url``, ``record_type``, the referenced page in ``refers_to``, the declared ``digest``,
    ``payload`` and ``payload_bytes``. A revisit has a null payload but keeps the original payload's size and digest.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, members in zip(batch["archive"], batch["members"]):
                yield pa.RecordBatch.from_pylist(
                    list(_read_span(archive.as_py(), members.as_py())), _RECORDS_SCHEMA
                )

    spans = index.groupBy(
        "archive", F.expr(f"offset DIV {span_bytes}").alias("span")
    ).agg(F.sort_array(F.collect_set(F.struct("offset", "length"))).alias("members"))
    n_bytes = index.agg(F.sum("length")).first()[0] or 0
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(max(math.ceil(n_bytes / (16 * span_bytes)), parallelism), _MAX_TASKS)
    return spans.repartition(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _read_span(archive: str, members: list[dict]) -> Iterator[dict]:
    start = members[0]["offset"]
    end = members[-1]["offset"] + members[-1]["length"]
    fs, path = _resolve_uri(archive)
    with fs.open_input_file(path) as source:
        span = memoryview(source.read_at(end - start, start))
    for member in members:
        (record,) = read_stream(
            io.BytesIO(
                zlib.decompress(
                    span[member["offset"] - start :][: member["length"]], 31
                )
            )
        )
        payload, size = record.payload()
        yield _summarise_record(record) | {
            "page_id": parse_int64(record.fields.get(PAGE_ID)),
            "refers_to": parse_int64(record.fields.get(REFERS_TO_PAGE_ID)),
            "payload": payload,
            "payload_bytes": size,
        }


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and path. Spark leaves non-ASCII characters as is; Arrow needs them escaped."""
    return FileSystem.from_uri(quote(uri, string.punctuation))


def _create_output_dir(spark: SparkSession, output_dir: str) -> str:
    location = HadoopPath(spark, output_dir)
    if location.names():
        raise FileExistsError(f"{output_dir} is not empty")
    fs, path = _resolve_uri(location.uri())
    fs.create_dir(path)
    return location.uri()


@contextmanager
def _publish(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, and rename it to ``uri`` on success."""
    fs, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        yield out
    fs.move(temp_path, path)
