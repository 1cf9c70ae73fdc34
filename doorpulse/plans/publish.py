"""Publish datasets for the dashboard and other consumers outside Spark."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import run_concurrently
from doorpulse.functions.times import format_run_name
from doorpulse.operators import dashboard
from doorpulse.operators.alerts import summarise_runs
from doorpulse.sources.documents import document_writer, build_result_documents
from doorpulse.sources.features import FEATURE_CSV, read_features
from doorpulse.sources.formats import csv_writer
from doorpulse.sources.results import RESULT_DOCUMENTS, rebalance_by_run, read_results
from doorpulse.sources.versions import VersionedFolder


def publish_dashboard(
    spark: SparkSession, results_path: str, dashboard_dir: str
) -> DataFrame:
    """Write the paginated result list, trend, details and summary of every run, and return the list.

    The list, trend and details are partitioned by ``run``, so a page only has to load one run.
    The ``runs`` table holds each run's partition name, timestamp and counts, and flags the latest run.
    """
    results = read_results(spark, results_path)
    predicted_at = F.col("predicted_at")
    is_latest = predicted_at == results.agg(F.max("predicted_at")).scalar()
    runs = summarise_runs(results).withColumns(
        {"run": format_run_name(predicted_at), "is_latest": is_latest}
    )
    details = results.select(
        "predicted_at", "result_no", "result_id", "score", "model_details", "features"
    )
    supporting_tables = {
        "runs": runs,
        "trend": _make_run_partitioned_writer(dashboard.get_run_trend(results)),
        "details": _make_run_partitioned_writer(details),
    }

    folder = VersionedFolder(spark, dashboard_dir)
    with folder.draft() as draft:
        run_concurrently(
            spark,
            lambda: draft.write(
                {
                    "list": _make_run_partitioned_writer(
                        dashboard.paginate_results(results)
                    )
                }
            ),
            lambda: draft.write(supporting_tables),
        )
    return folder.read("list", dashboard.RESULT_LIST_SCHEMA).drop("run")


def export_results(spark: SparkSession, results_path: str, output_dir: str) -> None:
    """Publish the results as JSON documents, which web clients locate through the folder's version pointer."""
    writer = document_writer(build_result_documents(read_results(spark, results_path)))
    VersionedFolder(spark, output_dir).replace({RESULT_DOCUMENTS: writer})


def export_features(spark: SparkSession, features_path: str, output_dir: str) -> None:
    """Publish the feature table as CSV, replacing the previous contents of ``output_dir``."""
    VersionedFolder(spark, output_dir).replace(
        {FEATURE_CSV: csv_writer(read_features(spark, features_path))}
    )


def _make_run_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    return rebalance_by_run(df).write.format("parquet").partitionBy("run")
