"""Measure shuffle write size from the shuffle files written by a local Spark session."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from glob import glob
from threading import Event
from typing import Any

from pyspark.sql import SparkSession


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run ``action`` and return its result and the number of shuffle bytes written.

    Spark cleans up shuffle files during execution, so a background thread polls for them.
    """
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    file_sizes, stop_event = {}, Event()

    def list_shuffle_files() -> set[str]:
        return {
            path
            for local_dir in local_dirs
            for path in glob(f"{local_dir}/*/shuffle_*.data")
        }

    def record_new_file_sizes() -> None:
        for path in list_shuffle_files() - existing_files - file_sizes.keys():
            with suppress(FileNotFoundError):
                file_sizes[path] = os.path.getsize(path)

    def poll_shuffle_files() -> None:
        while not stop_event.wait(0.5):
            record_new_file_sizes()
        record_new_file_sizes()

    existing_files = list_shuffle_files()
    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_shuffle_files)
        try:
            result = action()
        finally:
            stop_event.set()
        poll_future.result()
    return result, sum(file_sizes.values())
