"""Predefined queries over a folder of Parquet tables, each with the signature ``(spark, sf_dir)``.

Queries that write output use a new folder under the session's ``spark.checkpoint.dir``. The ``*_sql``
modules define equivalent queries in DuckDB SQL, and the tests check that the results match.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorpulse.queries import (
    deployed,
    drift,
    exchange,
    ingest,
    jobs,
    results,
    storage,
    streams,
    training,
    waveforms,
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            waveforms,
            drift,
            training,
            deployed,
            results,
            storage,
            exchange,
            jobs,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
