"""Retrain detectors on the feature table and write the baseline, drift report, comparison and completion marker."""

import json
import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import run_concurrently, materialise
from doorpulse.functions.times import timestamp_ntz_literal
from doorpulse.operators import comparison, drift
from doorpulse.operators.groups import get_fit_status, training_counts, with_row_ids
from doorpulse.operators.platforms import train_network, with_network_keys
from doorpulse.operators.training import Training, train, select_training_rows
from doorpulse.schemas import LEVELS, TRAINING_MARKER
from doorpulse.settings import Settings
from doorpulse.sources.baseline import BaselineStore, SiteBaselineStore
from doorpulse.sources.features import read_features
from doorpulse.sources.filesystem import HadoopPath
from doorpulse.sources.formats import csv_writer, json_writer, read_json
from doorpulse.sources.models import ModelStore
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.spreadsheets import write_spreadsheet

log = logging.getLogger(__name__)

MARKER_FILE = "last_training.json"


def train_models(
    spark: SparkSession,
    features_path: str,
    models_dir: str,
    reports_dir: str,
    settings: Settings = Settings(),
    trained_at: datetime | None = None,
) -> DataFrame:
    """Retrain and deploy models for every trainable group, and return their score distributions.

    Other groups keep their existing models. The marker is written last to signal that all outputs are complete.
    """
    trained_at = trained_at or datetime.now()
    features = read_features(spark, features_path)
    train_df = select_training_rows(features, settings, trained_at)
    reports = ReportStore(spark, reports_dir)

    def check_drift() -> None:
        report_drift(
            train_df,
            ensure_baseline(train_df, BaselineStore(spark, models_dir), trained_at),
            reports,
        )

    tasks = partial(train, features, settings, trained_at), partial(
        training_counts, train_df, settings.levels
    )
    training, counts, _ = run_concurrently(spark, *tasks, check_drift)
    retrained = training.model_set()
    run_concurrently(
        spark,
        lambda: ModelStore(spark, models_dir).merge(retrained),
        lambda: report_fits(
            training,
            get_fit_status(train_df, settings.levels, settings.algorithms),
            reports,
        ),
        lambda: report_comparison(retrained.distributions, reports, trained_at, counts),
    )
    write_marker(spark, models_dir, trained_at, counts)
    return retrained.distributions


def train_platforms(
    spark: SparkSession,
    features_path: str,
    models_dir: str,
    reports_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and deploy models for every physical door in a network, and return their distributions with door keys.

    Each site with an imported baseline has its drift reported against that baseline.
    """
    features = with_row_ids(
        select_training_rows(
            read_features(spark, features_path), settings, datetime.now()
        )
    )
    training = train_network(features, settings)
    retrained = training.model_set()
    reports = ReportStore(spark, reports_dir)
    baselines = SiteBaselineStore(spark, models_dir).read()
    run_concurrently(
        spark,
        lambda: ModelStore(spark, models_dir).merge(retrained),
        lambda: reports.platform_training.replace({"problems": training.problems()}),
    )
    if baselines is not None:
        reports.site_drift.replace({"drift": drift.site_drift(features, baselines)})
    return with_network_keys(retrained.distributions)


def ensure_baseline(
    features: DataFrame, store: BaselineStore, created_at: datetime
) -> DataFrame | None:
    """Return the saved baseline. If none exists, first create it by profiling ``features``, unless that is empty."""
    if not store.exists() and not features.isEmpty():
        store.save_if_absent(drift.profile(features), created_at)
    return store.read()


def report_drift(
    features: DataFrame, baseline: DataFrame | None, reports: ReportStore
) -> DataFrame | None:
    """Write and return the drift report, and log the drifted features. Return None if there is no baseline."""
    if baseline is None:
        log.warning("there is no baseline, so drift is not measured")
        return None
    report = materialise(drift.build_drift_report(features, baseline))
    drift_alerts, *_ = run_concurrently(
        report.sparkSession,
        drift.filter_drift_alerts(report).collect,
        lambda: reports.drift.replace({"drift.csv": csv_writer(report)}),
        lambda: write_spreadsheet(drift.drift_sheet(report), reports.drift_sheet),
    )
    for alert in drift_alerts:
        log.warning(
            "%s drift in %s: %s deviations",
            alert["status"],
            alert["feature"],
            alert["drift_sigma"],
        )
    return report


def report_fits(training: Training, status: DataFrame, reports: ReportStore) -> None:
    """Write the fit status and any fitting problems for every group and detector."""
    reports.training.replace(
        {"fits": status.join(training.problems(), ["model_id", "algorithm"], "left")}
    )


def report_comparison(
    distributions: DataFrame,
    reports: ReportStore,
    generated_at: datetime,
    counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write the comparison as JSON and a spreadsheet, with group counts and a recommendation, and return its rows.

    Training jobs pass their own ``counts`` to keep the report consistent with the completion marker.
    """
    count_cols = counts and [
        F.lit(counts[f"{level}_groups"]).cast("bigint").alias(f"{level}_groups")
        for level in LEVELS
    ]
    summary = comparison.build_comparison_summary(distributions, count_cols).withColumn(
        "generated_at", timestamp_ntz_literal(generated_at)
    )
    report = materialise(comparison.build_comparison_report(distributions))
    run_concurrently(
        report.sparkSession,
        lambda: reports.comparison.replace(
            {"models.json": json_writer(report), "summary.json": json_writer(summary)}
        ),
        lambda: write_spreadsheet(
            comparison.comparison_sheet(report), reports.comparison_sheet
        ),
    )
    return report


def write_marker(
    spark: SparkSession,
    models_dir: str,
    trained_at: datetime,
    counts: Mapping[str, int],
) -> None:
    """Overwrite the JSON marker with the timestamp and ``training_counts`` of a completed training run."""
    marker = {"trained_at": trained_at.isoformat(), **counts}
    HadoopPath(spark, f"{models_dir}/{MARKER_FILE}").publish(
        json.dumps(marker).encode()
    )


def read_marker(spark: SparkSession, models_dir: str) -> DataFrame:
    """Read the timestamp, row count and group counts of the last completed training run."""
    return read_json(spark, [f"{models_dir}/{MARKER_FILE}"], TRAINING_MARKER)
