"""Storage for the drift baseline: the feature profile from the first training run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorpulse.functions.times import timestamp_ntz_literal
from doorpulse.schemas import BASELINE, SITE_KEYS
from doorpulse.sources.versions import VersionedFolder

_BASELINE_VERSION_TAG = "first"


class BaselineStore:
    """Write-once baseline storage in the models directory. Incomplete writes are ignored."""

    def __init__(self, spark: SparkSession, models_dir: str):
        self._folder = VersionedFolder(spark, f"{models_dir}/baseline")

    def exists(self) -> bool:
        return self._folder.exists()

    def save_if_absent(
        self, profile: DataFrame, created_at: datetime | None = None
    ) -> None:
        """Save ``profile`` unless a baseline exists. ``created_at`` is required, as a column or as the argument."""
        if created_at is not None:
            profile = profile.withColumn(
                "created_at", timestamp_ntz_literal(created_at)
            )
        self._folder.replace(
            {"profile": profile.select(*StructType.fromDDL(BASELINE).names)},
            _BASELINE_VERSION_TAG,
        )

    def read(self) -> DataFrame | None:
        return self._folder.read("profile", BASELINE) if self.exists() else None


class SiteBaselineStore:
    """Storage for baselines imported from a network's sites, written once per site."""

    def __init__(self, spark: SparkSession, models_dir: str):
        self._folder = VersionedFolder(spark, f"{models_dir}/site_baselines")

    def save_where_absent(self, baselines: DataFrame) -> None:
        """Append baselines for sites that do not have one yet."""
        if (existing := self.read()) is not None:
            baselines = baselines.join(existing, list(SITE_KEYS), "left_anti")
        self._folder.add({"profiles": baselines})

    def read(self) -> DataFrame | None:
        schema = f"station string, line string, {BASELINE}"
        return self._folder.read("profiles", schema) if self._folder.exists() else None
