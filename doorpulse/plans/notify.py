"""Write notification content to tables. Downstream consumers are responsible for delivery."""

import logging

from pyspark.sql import DataFrame, SparkSession

from doorpulse.cluster import run_concurrently, materialise
from doorpulse.operators import alerts
from doorpulse.operators.comparison import build_retrain_facts
from doorpulse.schemas import COMPARISON_SUMMARY
from doorpulse.sources.filesystem import HadoopPath
from doorpulse.sources.formats import read_json
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.results import try_read_results
from doorpulse.sources.site_documents import (
    COMPARISON_PATH,
    get_latest_comparisons,
    read_document,
)
from doorpulse.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def morning_notice(
    spark: SparkSession, results_path: str, reports_dir: str
) -> DataFrame | None:
    """Append a headline, facts and alert list for each run in the results that has no notification yet.

    Returns the headlines of all stored notifications, or None if there are no results.
    """
    results = try_read_results(spark, results_path)
    if results is None:
        log.error("no results at %s, so there is no morning notice", results_path)
        return None
    notifications = ReportStore(spark, reports_dir).morning_notices
    if notifications.exists():
        results = results.join(
            notifications.read("headlines").select("predicted_at"),
            "predicted_at",
            "left_anti",
        )
        if results.isEmpty():
            return notifications.read("headlines")

    with notifications.draft(adding=True) as draft:

        def write_headlines_and_facts() -> None:
            draft.write({"headlines": alerts.build_notification_headlines(results)})
            draft.write(
                {"facts": alerts.build_notification_facts(draft.read("headlines"))}
            )

        run_concurrently(
            spark,
            write_headlines_and_facts,
            lambda: draft.write({"alerts": alerts.list_alerts(results)}),
        )
    return notifications.read("headlines")


def retrain_notice(
    spark: SparkSession, report_path: str, reports_dir: str, tag: str | None = None
) -> DataFrame:
    """Write notification facts for a model comparison, or placeholders if it is missing, at most once per tag.

    ``report_path`` is the comparison folder or a single comparison document. Returns the comparison
    summary, which has no columns if the comparison is missing.
    """
    if HadoopPath(spark, report_path).is_file():
        summary = materialise(
            get_latest_comparisons(read_document(spark, report_path, COMPARISON_PATH))
        )
        if summary.first()["report_status"] != "read":
            log.error("the comparison at %s is unreadable", report_path)
    else:
        summary_paths = VersionedFolder(spark, report_path).paths("summary.json")
        summary = (
            read_json(spark, summary_paths, COMPARISON_SUMMARY)
            if summary_paths
            else spark.range(1).select()
        )
    ReportStore(spark, reports_dir).retrain_notice.replace(
        {"facts": build_retrain_facts(summary)}, tag
    )
    return summary


EVENTS = {"morning_check": morning_notice, "retrain_complete": retrain_notice}


def notify(
    spark: SparkSession, event: str, source_path: str, reports_dir: str
) -> DataFrame | None:
    """Write an event's notification from results (``morning_check``) or a comparison (``retrain_complete``)."""
    if event not in EVENTS:
        raise ValueError(f"unknown event {event!r}; choose from {sorted(EVENTS)}")
    return EVENTS[event](spark, source_path, reports_dir)
