"""Queries that import and export files for sites, spreadsheets and the dashboard."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import run_concurrently, new_scratch_path
from doorpulse.functions.times import timestamp_ntz_literal
from doorpulse.operators import checks, drift
from doorpulse.plans import sites, train
from doorpulse.queries.training import RETRAINING_TIME
from doorpulse.schemas import FEATURE_HISTORY, RESULTS
from doorpulse.settings import Folders
from doorpulse.sources import site_documents
from doorpulse.sources.features import FeatureSnapshots
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.results import ResultStore
from doorpulse.sources.spreadsheets import read_spreadsheet_records
from doorpulse.sources.tables import read_table
from doorpulse.sources.versions import read_latest


def baseline_document_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import each site's earliest saved baseline and measure the site's drift from it."""
    folders = Folders.under(new_scratch_path(spark))
    documents = read_table(spark, sf_dir, "site_documents")
    baselines = sites.import_baselines(
        documents, folders.models_dir, folders.reports_dir
    )
    return drift.site_drift(read_table(spark, sf_dir, "feature_history"), baselines)


def baseline_document_export(
    spark: SparkSession, sf_dir: str, created_at: datetime = RETRAINING_TIME
) -> DataFrame:
    """Export the feature history profile as a baseline document and read back all of its values."""
    path = f"{new_scratch_path(spark)}/{site_documents.BASELINE_PATH}"
    baseline = drift.profile(read_table(spark, sf_dir, "feature_history"))
    site_documents.write_baseline_document(baseline, path, created_at)
    return site_documents.read_baseline_values(spark, path)


def comparison_document_notice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each site's retraining notification from its latest comparison document."""
    return sites.site_retrain_notices(
        read_table(spark, sf_dir, "site_documents"), new_scratch_path(spark)
    )


def spreadsheet_report_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the drift and comparison reports as spreadsheet CSVs and read back their records."""
    reports = ReportStore(spark, new_scratch_path(spark))
    history = read_table(spark, sf_dir, "feature_history")
    baseline = read_table(spark, sf_dir, "stored_baseline")
    run_concurrently(
        spark,
        lambda: train.report_drift(history, baseline, reports),
        lambda: train.report_comparison(
            read_table(spark, sf_dir, "stored_score_dists"), reports, datetime.now()
        ),
    )
    drift_records = read_spreadsheet_records(
        spark, reports.drift_sheet, {"feature", "status"}
    )
    return drift_records.union(
        read_spreadsheet_records(
            spark, reports.comparison_sheet, {"type", "model_id", "algorithm"}
        )
    )


def latest_outputs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish features, results and validation for all runs, then read the latest of each from its stable path."""
    folders = Folders.under(new_scratch_path(spark))
    snapshots = FeatureSnapshots(spark, folders.features_dir)
    result_store = ResultStore(spark, folders.results_dir)
    reports = ReportStore(spark, folders.reports_dir)

    def publish_features() -> None:
        for batch in _split_earlier_and_latest(
            read_table(spark, sf_dir, "feature_history"), "run_date"
        ):
            snapshots.save(batch)

    def publish_results() -> None:
        for batch in _split_earlier_and_latest(
            read_table(spark, sf_dir, "result_history"), "predicted_at"
        ):
            result_store.save_runs(batch)
            reports.validation.replace({"verdicts": checks.get_result_statuses(batch)})

    run_concurrently(spark, publish_features, publish_results)
    features = read_latest(spark, snapshots.latest_path, "rows", FEATURE_HISTORY)
    results = read_latest(spark, folders.results_dir, "results", RESULTS)
    statuses = read_latest(
        spark, reports.validation_path, "verdicts", checks.RESULT_STATUS_SCHEMA
    )
    return (
        _to_output_records(
            features,
            "features",
            "run_date",
            "row_id",
            "filename",
            F.lit(None).cast("string"),
        )
        .union(
            _to_output_records(
                results, "results", "predicted_at", "result_no", "result_id", "label"
            )
        )
        .union(
            _to_output_records(
                statuses,
                "validation",
                "predicted_at",
                "result_no",
                "result_id",
                "status",
            )
        )
    )


def _split_earlier_and_latest(rows: DataFrame, run: str) -> list[DataFrame]:
    run_at = F.col(run).cast("timestamp_ntz")
    (bounds,) = (
        rows.agg(F.min(run_at).alias("first"), F.max(run_at).alias("last"))
        .toArrow()
        .to_pylist()
    )
    if bounds["last"] is None:
        return []
    earlier = rows.filter(run_at < timestamp_ntz_literal(bounds["last"]))
    latest = rows.filter(run_at == timestamp_ntz_literal(bounds["last"]))
    return [earlier, latest] if bounds["first"] < bounds["last"] else [latest]


def _to_output_records(
    rows: DataFrame, output: str, run: str, *record_columns: Column | str
) -> DataFrame:
    records = rows.select(
        F.lit(output), F.col(run).cast("timestamp_ntz"), *record_columns
    )
    return records.toDF("output", "run_at", "record_no", "subject", "status")
