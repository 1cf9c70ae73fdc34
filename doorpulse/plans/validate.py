"""Validate features, models and results after a run, and save the report."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.functions.times import timestamp_ntz_literal
from doorpulse.operators import checks
from doorpulse.schemas import CHECK_ROLLUP
from doorpulse.sources.features import try_read_features, read_features
from doorpulse.sources.formats import json_writer, read_json
from doorpulse.sources.models import ModelStore
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.results import try_read_results

log = logging.getLogger(__name__)


def validate_outputs(
    spark: SparkSession,
    features_path: str,
    models_dir: str,
    results_path: str | None,
    reports_dir: str,
    checked_at: datetime | None = None,
) -> DataFrame:
    """Run all checks and write their results, failures and rollup to a report tagged with ``checked_at``.

    The report becomes the latest version, and earlier versions are retained. Result checks are skipped if there
    are no results. Failed checks never raise; the returned rollup holds each section's pass/fail status.
    """
    checked_at = checked_at or datetime.now()
    folder = ReportStore(spark, reports_dir).validation
    tag = f"{checked_at:%Y%m%dT%H%M%S.%f}"
    if not folder.holds(tag):
        with folder.draft(tag=tag) as draft:
            draft.write(
                {
                    "checks": _run_all_checks(
                        spark, features_path, models_dir, results_path
                    )
                }
            )
            failed_checks = draft.read("checks").filter(F.col("status") != checks.PASS)
            rollup = checks.rollup(draft.read("checks")).withColumn(
                "checked_at", timestamp_ntz_literal(checked_at)
            )
            draft.write(
                {
                    "failed.json": json_writer(failed_checks),
                    "rollup.json": json_writer(rollup),
                }
            )

    rollup = read_rollup(spark, reports_dir, tag)
    overall = rollup.filter(F.col("section") == "all").first()
    message = "%(passed)d of %(total)d checks passed; %(errors)d errors, %(warnings)d warnings"
    log.log(logging.INFO if overall["ok"] else logging.ERROR, message, overall.asDict())
    return rollup


def read_rollup(
    spark: SparkSession, reports_dir: str, tag: str | None = None
) -> DataFrame:
    """Read each section's counts and pass/fail status from the tagged validation report (default: the latest)."""
    return read_json(
        spark,
        ReportStore(spark, reports_dir).validation.paths("rollup.json", tag),
        CHECK_ROLLUP,
    )


def _run_all_checks(
    spark: SparkSession, features_path: str, models_dir: str, results_path: str | None
) -> DataFrame:
    checks_df = checks.check_features(spark, try_read_features(spark, features_path))
    checks_df = checks_df.unionByName(
        checks.check_models(ModelStore(spark, models_dir).load().models)
    )
    results = try_read_results(spark, results_path) if results_path else None
    return (
        checks_df
        if results is None
        else checks_df.unionByName(checks.check_results(results))
    )


def validate_snapshots(spark: SparkSession, features_path: str) -> DataFrame:
    """Validate each run date's feature snapshot. Raise if the table or any required column is missing."""
    features = read_features(spark, features_path)
    missing_cols = checks.find_missing_columns(
        features, (*checks.REQUIRED_COLUMNS, "run_date")
    )
    if missing_cols:
        raise ValueError(
            f"the feature table at {features_path} lacks {', '.join(missing_cols)}"
        )
    if features.isEmpty():
        log.error("the feature table at %s has no rows", features_path)
    return checks.check_snapshots(features)
