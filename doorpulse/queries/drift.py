"""Queries that profile the feature history and measure drift from the baseline."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import new_scratch_path
from doorpulse.functions.times import WeeklySchedule
from doorpulse.operators import drift
from doorpulse.plans.train import ensure_baseline, report_drift
from doorpulse.settings import LOOKBACK_DAYS
from doorpulse.sources.baseline import BaselineStore
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.tables import read_table

# Weekly retraining runs within the date range of the feature history.
RETRAINING_SCHEDULE = WeeklySchedule(datetime(2025, 9, 8, 2), datetime(2026, 3, 2, 2))

FIRST_TRAINING_DATE = date(2025, 10, 1)


def _read_history_and_baseline(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "feature_history"), read_table(
        spark, sf_dir, "stored_baseline"
    )


def baseline_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact summary statistics for each feature over the full history."""
    return drift.profile(read_table(spark, sf_dir, "feature_history"))


def approx_baseline_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the features in a single pass using approximate quartiles."""
    return drift.approximate_profile(read_table(spark, sf_dir, "feature_history"))


def baseline_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the drift of each feature's mean from the stored baseline."""
    return report_drift(
        *_read_history_and_baseline(spark, sf_dir),
        ReportStore(spark, new_scratch_path(spark))
    )


def door_drift_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the physical doors whose features have drifted from the baseline."""
    return drift.find_drifting_doors(*_read_history_and_baseline(spark, sf_dir))


def door_wear_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return doors with a steady feature trend and the projected days until it reaches the abnormal threshold."""
    return drift.detect_wear_trends(*_read_history_and_baseline(spark, sf_dir))


def weekly_lookback_drift(
    spark: SparkSession, sf_dir: str, weeks: WeeklySchedule = RETRAINING_SCHEDULE
) -> DataFrame:
    """Compute the drift report as of each weekly retraining, using a 90-day lookback window."""
    return drift.compute_lookback_drift(
        *_read_history_and_baseline(spark, sf_dir), weeks, LOOKBACK_DAYS
    )


def baseline_write_once(
    spark: SparkSession, sf_dir: str, first_training: date = FIRST_TRAINING_DATE
) -> DataFrame:
    """Measure drift over the full history against the write-once baseline saved by the first training run."""
    history = read_table(spark, sf_dir, "feature_history")
    store = BaselineStore(spark, new_scratch_path(spark))
    store.save_if_absent(
        drift.profile(history.filter(F.col("run_date") < first_training.isoformat())),
        datetime.now(),
    )
    baseline = ensure_baseline(history, store, datetime.now())
    sums = (
        drift.compute_feature_sums(history, [])
        .drop("n_samples")
        .join(baseline.select("feature", "n_samples"), "feature")
    )
    return drift.measure_drift(sums, baseline).select(
        "feature",
        "n_samples",
        "baseline_mean",
        "baseline_std",
        "current_mean",
        "drift_sigma",
        "status",
    )
