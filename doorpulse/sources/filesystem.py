"""Path operations using the Hadoop FileSystem API, to support any storage that Spark can read.

Listings are fetched from the JVM one column at a time, because per-file calls would take minutes per million files.
"""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from itertools import count

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class HadoopPath:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        paths = (
            self._column(self._fs.listStatus(self._path), "getPath")
            if self.exists()
            else []
        )
        return sorted(path.rpartition("/")[2] for path in paths)

    def files(self) -> pa.Table:
        """List the ``name``, ``modified_millis`` and ``size`` of each file in this directory, non-recursively."""
        statuses = self._fs.listStatus(self._path)

        def get_typed_column(getter: str, data_type: pa.DataType) -> pa.Array:
            return pa.array(self._column(statuses, getter), pa.string()).cast(data_type)

        columns = {
            "name": pa.array(
                [path.rpartition("/")[2] for path in self._column(statuses, "getPath")],
                pa.string(),
            ),
            "modified_millis": get_typed_column("getModificationTime", pa.int64()),
            "size": get_typed_column("getLen", pa.int64()),
        }
        return pa.table(columns).filter(get_typed_column("isFile", pa.bool_()))

    def data_files(self) -> list[str]:
        """List files recursively as sorted relative paths, excluding hidden and marker files."""
        file_paths = []
        base_glob = escape_glob(self._path.toString())
        for depth in count(1):
            statuses = self._fs.globStatus(self._hadoop_path(base_glob + "/*" * depth))
            file_mask = [flag == "true" for flag in self._column(statuses, "isFile")]
            split_paths = (
                path.split("/")[-depth:] for path in self._column(statuses, "getPath")
            )
            file_paths += [
                "/".join(parts)
                for parts, is_file in zip(split_paths, file_mask)
                if is_file and parts[-1][0] not in "._"
            ]
            if all(file_mask):
                return sorted(file_paths)

    def read_bytes(self, limit: int = (1 << 31) - 9) -> bytes | None:
        """Read up to ``limit`` bytes from this file, or return None if there is no such file."""
        if not self.is_file():
            return None
        with closing(self._plain_fs().open(self._path)) as stream:
            return bytes(stream.readNBytes(limit))

    def publish(self, content: bytes, part_paths: Sequence[str] = ()) -> None:
        """Atomically create or replace this file with ``content`` followed by the contents of ``part_paths``."""
        fs = self._plain_fs()
        temp_path = self._hadoop_path(
            self._path.getParent(), f".{uuid.uuid4().hex}.partial"
        )
        with closing(fs.create(temp_path)) as target:
            target.write(content, 0, len(content))
            for part_path in part_paths:
                source_path = self._hadoop_path(part_path)
                with closing(
                    source_path.getFileSystem(fs.getConf()).open(source_path)
                ) as source:
                    self._java("org.apache.hadoop.io.IOUtils").copyBytes(
                        source, target, _COPY_BUFFER_BYTES
                    )
        # If FileSystem.rename rejects an existing target, as on HDFS, overwrite it atomically via FileContext.
        if not fs.rename(temp_path, self._path):
            rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self._java("java.lang.reflect.Array").newInstance(
                rename_option.OVERWRITE.getClass(), 1
            )
            options[0] = rename_option.OVERWRITE
            context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
                fs.getUri(), fs.getConf()
            )
            context.rename(temp_path, self._path, options)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._path)

    def remove(self) -> None:
        """Recursively delete a temporary directory created by this application."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register a temporary directory just created by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path)

    def _plain_fs(self) -> JavaObject:
        """Return the file system, bypassing local checksum files, which cannot be replaced atomically with the data."""
        return (
            self._fs.getRawFileSystem()
            if self._fs.getUri().getScheme() == "file"
            else self._fs
        )

    def _column(self, statuses: JavaObject, getter: str) -> list[str]:
        """Call ``getter`` on each ``FileStatus`` and return the results as strings."""
        collections_pkg = "org.apache.commons.collections4"
        handle_class = "java.lang.invoke.MethodHandle"
        method = self._java(
            "org.apache.hadoop.fs.FileStatus"
        )._java_lang_class.getMethod(getter, None)
        transformer = self._java(f"{handle_class}Proxies").asInterfaceInstance(
            self._java(f"{collections_pkg}.Transformer")._java_lang_class,
            self._java(f"{handle_class}s").publicLookup().unreflect(method),
        )
        status_iterator = self._java(f"{collections_pkg}.iterators.ArrayIterator")(
            statuses
        )
        values = self._java(f"{collections_pkg}.CollectionUtils").collect(
            status_iterator, transformer
        )
        joined = self._java("org.apache.commons.lang3.StringUtils").join(values, "\0")
        return joined.split("\0") if joined else []

    def _java(self, name: str) -> JavaObject:
        return getattr(self._jvm, name)
