"""Queries over past scoring runs, for the maintenance crew and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from doorpulse.cluster import new_scratch_path
from doorpulse.operators import alerts, checks, dashboard, episodes
from doorpulse.operators.dashboard import ResultFilter
from doorpulse.settings import Thresholds
from doorpulse.sources.documents import build_result_documents
from doorpulse.sources.tables import read_table
from doorpulse.sources.versions import VersionedFolder

# Stricter than the default thresholds, for what-if analysis.
STRICT_THRESHOLDS = Thresholds(warning=0.40, danger=0.65)

FIRST_CAR_CLOSING_FILTER = ResultFilter(action="閉動作", car="1")


def _read_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "result_history")


def alert_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's danger and warning results in morning notification order."""
    return alerts.list_alerts(_read_results(spark, sf_dir))


def alert_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three features that deviate most from the baseline for each alert."""
    return alerts.get_top_deviating_features(
        _read_results(spark, sf_dir), read_table(spark, sf_dir, "stored_baseline")
    )


def door_alert_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each door's episodes of consecutive alerts and when they cleared."""
    return episodes.find_alert_episodes(_read_results(spark, sf_dir))


def morning_notice_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each run's morning notification as title/value pairs for a chat card."""
    return alerts.build_notification_facts(
        alerts.build_notification_headlines(_read_results(spark, sf_dir))
    )


def worst_doors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three doors with the highest danger scores in each run."""
    return alerts.get_highest_risk_doors(_read_results(spark, sf_dir))


def threshold_relabel(
    spark: SparkSession, sf_dir: str, thresholds: Thresholds = STRICT_THRESHOLDS
) -> DataFrame:
    """Count label transitions for past results under the given thresholds, without rescoring."""
    return alerts.count_label_transitions(_read_results(spark, sf_dir), thresholds)


def level_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how often the individual and unified models agree for each algorithm."""
    return alerts.compute_level_agreement(_read_results(spark, sf_dir))


def approx_score_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate warning and danger thresholds per door and model from all past scores."""
    return alerts.suggest_thresholds(_read_results(spark, sf_dir))


def result_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each run for invalid scores, unknown labels and a high danger rate, and save the failing results."""
    results = _read_results(spark, sf_dir)
    VersionedFolder(spark, new_scratch_path(spark)).replace(
        {"failed_checks": checks.get_failed_result_checks(results)}
    )
    return checks.check_runs(results)


def failed_result_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invalid score and unknown label with the affected result."""
    return checks.get_failed_result_checks(_read_results(spark, sf_dir))


def dashboard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each run's counts and results as JSON documents small enough for a web page to load."""
    return build_result_documents(_read_results(spark, sf_dir))


def filtered_result_page(
    spark: SparkSession,
    sf_dir: str,
    wanted: ResultFilter = FIRST_CAR_CLOSING_FILTER,
    page: int = 2,
) -> DataFrame:
    """Return one page of the results that match the dashboard filters."""
    return dashboard.get_result_page(_read_results(spark, sf_dir), wanted, page)


def filter_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the results and pages for every combination of dashboard filters."""
    return dashboard.count_results_by_filter(_read_results(spark, sf_dir))


def score_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last 40 results of each run for the score chart."""
    return dashboard.get_run_trend(_read_results(spark, sf_dir))


def door_score_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last 40 movements per door and operation across runs."""
    return dashboard.get_door_trend(_read_results(spark, sf_dir))


def result_model_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each result's per-model scores for the model panel."""
    return dashboard.build_model_panel(_read_results(spark, sf_dir))


def result_feature_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each result's features and their deviation from the baseline for the detail panel."""
    return dashboard.build_feature_panel(
        _read_results(spark, sf_dir), read_table(spark, sf_dir, "stored_baseline")
    )
