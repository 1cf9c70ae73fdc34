"""Migrate data from standalone site deployments to preserve their history."""

from pyspark.sql import DataFrame

from doorpulse.cluster import run_concurrently, materialise
from doorpulse.operators.comparison import build_retrain_facts, with_placeholders
from doorpulse.schemas import SITE_KEYS
from doorpulse.sources.baseline import SiteBaselineStore
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.site_documents import (
    get_first_valid_baselines,
    validate_baselines,
    get_latest_comparisons,
)


def import_baselines(
    documents: DataFrame, models_dir: str, reports_dir: str
) -> DataFrame:
    """Store the first valid baseline for each site that has none, and report the invalid documents.

    Returns the stored baselines for all sites.
    """
    spark = documents.sparkSession
    validated_df = materialise(validate_baselines(documents))
    store = SiteBaselineStore(spark, models_dir)
    invalid_df = validated_df.filter("problem IS NOT NULL").drop("baseline")
    run_concurrently(
        spark,
        lambda: store.save_where_absent(get_first_valid_baselines(validated_df)),
        lambda: ReportStore(spark, reports_dir).baseline_import.replace(
            {"unusable": invalid_df}
        ),
    )
    return store.read()


def site_retrain_notices(documents: DataFrame, reports_dir: str) -> DataFrame:
    """Write each site's retraining notification from its latest comparison, and return the notification content."""
    notifications = ReportStore(
        documents.sparkSession, reports_dir
    ).site_retrain_notices
    with notifications.draft() as draft:
        draft.write({"sites": with_placeholders(get_latest_comparisons(documents))})
        draft.write(
            {
                "facts": build_retrain_facts(
                    draft.read("sites"), *SITE_KEYS, "report_status"
                )
            }
        )
    return draft.read("sites")
