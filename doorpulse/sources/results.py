"""Read and write scored results and run summaries as Parquet or JSON."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.functions.times import timestamp_ntz_literal, format_run_name
from doorpulse.operators.alerts import label_counts, summarise_runs
from doorpulse.schemas import RESULTS, RUN_SUMMARY
from doorpulse.sources.documents import read_result_documents
from doorpulse.sources.filesystem import HadoopPath
from doorpulse.sources.formats import json_writer, read_json
from doorpulse.sources.versions import VersionedFolder, has_unversioned_data

# Name of the table published by an export.
RESULT_DOCUMENTS = "documents"


def rebalance_by_run(df: DataFrame) -> DataFrame:
    """Add the ``run`` partition column and rebalance so that a large run is split across files and tasks."""
    return df.withColumn("run", format_run_name(F.col("predicted_at"))).hint(
        "rebalance", "run"
    )


class ResultStore:
    """Store for the latest results and their run summaries, which are replaced together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self._folder.exists()

    def save_run(
        self, results_df: DataFrame, predicted_at: datetime, tag: str | None = None
    ) -> None:
        """Save one run as Parquet. The summary is computed from the written files to avoid scoring twice."""
        if tag is not None and self._folder.holds(tag):
            return
        with self._folder.draft(tag=tag) as staged:
            staged.write({"results": results_df})
            summary_df = staged.read("results").agg(
                timestamp_ntz_literal(predicted_at).alias("predicted_at"),
                *label_counts(),
            )
            staged.write({"summary.json": json_writer(summary_df)})

    def save_runs(self, results_df: DataFrame) -> None:
        """Save any number of previously scored runs as Parquet."""
        self._folder.replace(
            {
                "results": results_df,
                "summary.json": json_writer(summarise_runs(results_df)),
            }
        )

    def save_as_json(self, results_df: DataFrame) -> None:
        """Save any number of runs as JSON Lines, partitioned by run, for consumers outside Spark."""
        writer = json_writer(rebalance_by_run(results_df)).partitionBy("run")
        self._folder.replace(
            {
                "results.json": writer,
                "summary.json": json_writer(summarise_runs(results_df)),
            }
        )

    def results(self, tag: str | None = None) -> DataFrame:
        def get_existing_paths(table: str) -> list[str]:
            return [
                path
                for path in self._folder.paths(table, tag)
                if HadoopPath(self._spark, path).exists()
            ]

        if document_paths := get_existing_paths(RESULT_DOCUMENTS):
            return read_result_documents(self._spark, *document_paths)
        json_paths = get_existing_paths("results.json")
        return (
            read_json(self._spark, json_paths, RESULTS)
            if json_paths
            else self._folder.read("results", tag=tag)
        )

    def path_of(self, tag: str) -> str:
        """Return the path of a tagged run's Parquet table, even if the run has been superseded."""
        return self._folder.paths("results", tag)[0]

    def summaries(self, tag: str | None = None) -> DataFrame:
        return read_json(
            self._spark, self._folder.paths("summary.json", tag), RUN_SUMMARY
        )


def try_read_results(spark: SparkSession, path: str) -> DataFrame | None:
    """Read results from a ``ResultStore``, ``.json`` documents or a Parquet table. Return None if there are none."""
    store = ResultStore(spark, path)
    if store.exists():
        return store.results()
    if not has_unversioned_data(spark, path):
        return None
    if path.endswith(".json"):
        return read_result_documents(spark, path)
    return spark.read.schema(RESULTS).parquet(path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read results like ``try_read_results``, but raise ``FileNotFoundError`` if there are none."""
    results_df = try_read_results(spark, path)
    if results_df is None:
        raise FileNotFoundError(f"no results at {path}")
    return results_df
