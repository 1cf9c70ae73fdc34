"""Build the feature table from a folder of raw recordings."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import run_concurrently
from doorpulse.operators.extraction import Extraction
from doorpulse.sources.features import FeatureSnapshots
from doorpulse.sources.formats import json_writer
from doorpulse.sources.logger_files import parse_files
from doorpulse.sources.logger_folder import read_recording_files
from doorpulse.sources.reports import ReportStore

log = logging.getLogger(__name__)


def extract_features(
    spark: SparkSession,
    raw_dir: str,
    features_dir: str,
    reports_dir: str,
    run_date: date,
) -> DataFrame | None:
    """Write the run date's feature snapshot and the latest table, and report the rejected files.

    Returns the saved features, or None if no file yields any. In that case ``features_dir`` is left
    untouched, so a bad input batch cannot overwrite a valid table.
    """
    extraction = Extraction(parse_files(read_recording_files(spark, raw_dir)))
    snapshots = FeatureSnapshots(spark, features_dir)

    def save_snapshot() -> DataFrame | None:
        if extraction.features().isEmpty():
            log.error(
                "no file in %s yields features; the feature table is unchanged", raw_dir
            )
            return None
        snapshots.save(
            extraction.features().withColumn(
                "run_date", F.lit(run_date.isoformat()).cast("date")
            )
        )
        return snapshots.on(run_date)

    return run_concurrently(
        spark,
        save_snapshot,
        lambda: report_rejects(spark, extraction, reports_dir, run_date),
    )[0]


def report_rejects(
    spark: SparkSession, extraction: Extraction, reports_dir: str, run_date: date
) -> DataFrame:
    """Write and return the rejects report. Also write and log the input, extracted and skipped file counts."""
    report = ReportStore(spark, reports_dir).ingest(run_date)
    report.replace(
        {
            "rejects": extraction.rejects(),
            "counts.json": json_writer(extraction.counts()),
        }
    )
    log.info("%d files taken, %d extracted, %d skipped", *extraction.counts().first())
    return report.read("rejects")
