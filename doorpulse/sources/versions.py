"""Atomic, versioned writes on plain files.

Data is never overwritten in place. Each write goes to a new version folder and becomes visible only
once its commit marker exists, so an interrupted job leaves the previous content readable, and tables
written together are committed together::

    <path>/000001-full-3fa9c1d2/<table>/...
    <path>/000002-added-77b0e4aa-batch7/<table>/...
    <path>/_committed/000001-full-3fa9c1d2
    <path>/_latest.json

The ``_latest.json`` pointer lists the latest version and the files of each of its tables, so that a web
page or another job can find them from a fixed path without a directory listing.

Each path supports one writer at a time. Old versions are never deleted here; see ``superseded``.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from doorpulse.cluster import run_concurrently
from doorpulse.sources.filesystem import HadoopPath

# Tables keyed by name. A DataFrame is written as Parquet; a DataFrameWriter uses its configured format.
Tables = Mapping[str, DataFrame | DataFrameWriter]

POINTER_FILE = "_latest.json"

_VERSION_PATTERN = re.compile(
    r"(?P<number>[0-9]+)-(?P<kind>full|added|merged(?P<n_merged>[0-9]+))-[0-9a-f]{8}(?:-(?P<tag>.+))?"
)


def has_unversioned_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains data outside version folders, whether committed or left by a failed job."""
    return any(
        not (name.startswith("_") or _VERSION_PATTERN.fullmatch(name))
        for name in HadoopPath(spark, path).names()
    )


def read_latest(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    """Read a Parquet table from the latest version using only the pointer file. Empty if nothing is published."""
    pointer = HadoopPath(spark, f"{path}/{POINTER_FILE}").read_bytes()
    files = json.loads(pointer)["files"].get(table, []) if pointer else []
    return spark.read.schema(schema).parquet(*(f"{path}/{file}" for file in files))


class StagedVersion:
    """An uncommitted version that is not yet visible to readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._schemas = {}

    def write(self, tables: Tables) -> None:
        """Write the tables concurrently."""
        writes = []
        for name, table in tables.items():
            if isinstance(table, DataFrame):
                self._schemas[name], table = table.schema, table.write.format("parquet")
            writes.append(partial(table.save, f"{self._path}/{name}"))
        run_concurrently(self._spark, *writes)

    def read(self, table: str) -> DataFrame:
        """Read back a staged DataFrame so that further tables can be derived without recomputing it."""
        return self._spark.read.schema(self._schemas[table]).parquet(
            f"{self._path}/{table}"
        )


class VersionedFolder:
    """A folder whose current content is the latest full snapshot plus all subsequent appends.

    A merged version supersedes several preceding versions, compacting their rows into fewer files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._known: list[re.Match] = []

    def exists(self) -> bool:
        return bool(self._versions())

    def holds(self, tag: str) -> bool:
        return any(version["tag"] == tag for version in self._versions())

    @contextmanager
    def draft(
        self, adding: bool = False, tag: str | None = None, merging: int = 0
    ) -> Iterator[StagedVersion]:
        """Stage a new version and commit it if the block exits without an error.

        By default it replaces all content. ``adding`` appends instead; ``merging=n`` replaces the latest n versions.
        """
        committed = self._versions()
        version_number = int(committed[-1]["number"]) + 1 if committed else 1
        kind = f"merged{merging}" if merging else "added" if adding else "full"
        name = "-".join(
            filter(None, [f"{version_number:06d}", kind, uuid.uuid4().hex[:8], tag])
        )
        yield StagedVersion(self._spark, f"{self._path}/{name}")
        files_by_table: dict[str, list[str]] = {}
        for file in HadoopPath(self._spark, f"{self._path}/{name}").data_files():
            files_by_table.setdefault(file.partition("/")[0], []).append(
                f"{name}/{file}"
            )
        # Write the pointer before the commit marker. Otherwise a failure in between would leave it stale on retry.
        self._pointer().publish(
            json.dumps({"version": name, "files": files_by_table}).encode()
        )
        HadoopPath(self._spark, f"{self._path}/_committed/{name}").touch()
        self._known = [*committed, _VERSION_PATTERN.fullmatch(name)]

    def due_for_merging(self, max_pending: int) -> int:
        """Return how many of the latest versions to compact: 0 unless more than ``max_pending`` share a tier.

        A version's tier is the number of writes it covers. Tiered compaction keeps write amplification logarithmic.
        """
        write_counts = [count for _, count in self._current()[-max_pending - 1 :]]
        return (
            len(write_counts)
            if len(write_counts) > max_pending and len(set(write_counts)) == 1
            else 0
        )

    def replace(self, tables: Tables, tag: str | None = None) -> None:
        """Replace the current content. A tag is committed at most once, so tagged writes are idempotent."""
        self._publish(tables, False, tag)

    def add(self, tables: Tables, tag: str | None = None) -> None:
        """Append rows to the current content. A tag is committed at most once, so tagged writes are idempotent."""
        self._publish(tables, True, tag)

    def paths(self, table: str = "", tag: str | None = None) -> list[str]:
        """Return the folders containing a table's current content, or its content in the tagged version."""
        versions = (
            [v for v, _ in self._current()]
            if tag is None
            else [v for v in self._versions() if v["tag"] == tag]
        )
        return [
            f"{self._path}/{version.string}/{table}".rstrip("/") for version in versions
        ]

    def read(
        self, table: str, schema: str | None = None, tag: str | None = None
    ) -> DataFrame:
        """Read a Parquet table from the current content or the tagged version."""
        paths = self.paths(table, tag)
        if not paths:
            raise FileNotFoundError(f"nothing has been published at {self._path}")
        return (
            self._spark.read.schema(schema) if schema else self._spark.read
        ).parquet(*paths)

    def superseded(self) -> list[str]:
        """Return version folders that are no longer part of the current content, for a retention policy to handle."""
        current_names = {version.string for version, _ in self._current()}
        return [
            f"{self._path}/{version.string}"
            for version in self._versions()
            if version.string not in current_names
        ]

    def _publish(self, tables: Tables, adding: bool, tag: str | None) -> None:
        if tag is None or not self.holds(tag):
            with self.draft(adding, tag) as staged:
                staged.write(tables)

    def _pointer(self) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._path}/{POINTER_FILE}")

    def _versions(self) -> list[re.Match]:
        """Return the committed versions, cached until the pointer shows a commit by another writer."""
        expected_prefix = (
            json.dumps({"version": self._known[-1].string}).encode()[:-1]
            if self._known
            else None
        )
        if (
            not expected_prefix
            or self._pointer().read_bytes(len(expected_prefix)) != expected_prefix
        ):
            markers = map(
                _VERSION_PATTERN.fullmatch,
                HadoopPath(self._spark, f"{self._path}/_committed").names(),
            )
            self._known = sorted(
                filter(None, markers), key=lambda version: int(version["number"])
            )
        return self._known

    def _current(self) -> list[tuple[re.Match, int]]:
        """Return the versions that make up the current content, each with the number of writes it covers."""
        current: list[tuple[re.Match, int]] = []
        for version in self._versions():
            start = (
                0
                if version["kind"] == "full"
                else len(current) - int(version["n_merged"] or 0)
            )
            n_writes = (
                sum(count for _, count in current[start:]) if version["n_merged"] else 1
            )
            current[start:] = [(version, n_writes)]
        return current


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the change, not the table size.

    ``merge`` reduces rows with the same key to one, regardless of order. An upsert only appends its rows,
    which are merged with existing rows on read. More than ``max_pending`` upserts are compacted into one
    version, tier by tier, which keeps reads cheap without rewriting the whole table for a few changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_pending: int = 15,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._merge = merge
        self._max_pending = max_pending

    def upsert(self, changes_df: DataFrame, tag: str | None = None) -> None:
        """Upsert ``changes_df``, which must have unique keys. Pass a tag if the merge is not idempotent."""
        self._folder.add({"rows": changes_df}, tag)
        while n_to_merge := self._folder.due_for_merging(self._max_pending):
            pending_df = self._spark.read.schema(changes_df.schema).parquet(
                *self._folder.paths("rows")[-n_to_merge:]
            )
            with self._folder.draft(merging=n_to_merge) as staged:
                staged.write({"rows": self._merge(pending_df)})

    def read(self) -> DataFrame:
        df = self._folder.read("rows")
        return self._merge(df) if len(self._folder.paths()) > 1 else df
