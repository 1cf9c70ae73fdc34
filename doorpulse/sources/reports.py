"""Directory layout of the reports folder."""

from datetime import date

from pyspark.sql import SparkSession

from doorpulse.sources.versions import VersionedFolder


class ReportStore:
    """Report locations. Each report is a ``VersionedFolder`` that serves the latest version and retains older ones.

    The two CSV sheets are unversioned files that each training run overwrites.
    """

    def __init__(self, spark: SparkSession, reports_dir: str):
        self._spark = spark
        self._reports_dir = reports_dir
        self.comparison_path = f"{reports_dir}/model_comparison"
        self.comparison = VersionedFolder(spark, self.comparison_path)
        self.drift = self._folder("baseline_drift")
        self.comparison_sheet = f"{reports_dir}/model_comparison.csv"
        self.drift_sheet = f"{reports_dir}/baseline_drift.csv"
        self.site_drift = self._folder("site_drift")
        self.baseline_import = self._folder("baseline_import")
        self.training = self._folder("training")
        self.platform_training = self._folder("platform_training")
        self.validation_path = f"{reports_dir}/validation"
        self.validation = VersionedFolder(spark, self.validation_path)
        self.morning_notices = self._folder("notices/morning_check")
        self.retrain_notice = self._folder("notices/retrain_complete")
        self.site_retrain_notices = self._folder("notices/site_retrain_complete")

    def ingest(self, run_date: date) -> VersionedFolder:
        return self._folder(f"ingest/{run_date}")

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self._spark, f"{self._reports_dir}/{name}")
