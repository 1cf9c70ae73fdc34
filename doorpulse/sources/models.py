"""The deployed models, stored as Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.operators.training import ModelSet
from doorpulse.schemas import MODEL_STORE, SCORE_DISTRIBUTIONS
from doorpulse.sources.filesystem import HadoopPath
from doorpulse.sources.tables import TABLE_SCHEMAS, empty_table, read_table, table_path
from doorpulse.sources.versions import VersionedFolder

# A model row can take a megabyte, so row groups are kept small enough to fit in memory.
_MODEL_FILE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
}


class ModelStore:
    """Store for scalers, detectors and score distributions, which are published together atomically.

    If no version has been published, the store falls back to unversioned ``model_store`` and
    ``stored_score_dists`` tables, so externally exported models can be deployed by copying them into the folder.
    An accompanying ``stored_decision_ranges`` table enables calibration of those models.
    """

    def __init__(self, spark: SparkSession, models_dir: str):
        self._spark = spark
        self._models_dir = models_dir
        self._folder = VersionedFolder(spark, f"{models_dir}/deployed")

    def load(self) -> ModelSet:
        """Load the current models. An empty store returns an empty model set instead of raising."""
        if not self._folder.exists():
            return ModelSet(
                self._plain_table("model_store"), self._plain_distributions()
            )
        (version_path,) = self._folder.paths()
        return ModelSet(
            self._spark.read.schema(MODEL_STORE).parquet(f"{version_path}/models"),
            self._spark.read.schema(SCORE_DISTRIBUTIONS).parquet(
                f"{version_path}/distributions"
            ),
        )

    def save(self, model_set: ModelSet) -> None:
        """Replace the entire contents of the store."""
        writer = model_set.models.write.format("parquet").options(**_MODEL_FILE_OPTIONS)
        self._folder.replace(
            {"models": writer, "distributions": model_set.distributions}
        )

    def merge(self, retrained: ModelSet) -> None:
        """Upsert the retrained groups, leaving all other groups unchanged."""
        is_empty = not (self._folder.exists() or self._has_plain("model_store"))
        self.save(retrained if is_empty else self.load().updated_with(retrained))

    def _plain_distributions(self) -> DataFrame:
        distributions_df = self._plain_table("stored_score_dists")
        join_keys = ["model_id", "algorithm"]
        bounds = {
            f"decision_{stat}": F.coalesce(f"decision_{stat}", f"{stat}_decision")
            for stat in ("min", "max")
        }
        joined_df = distributions_df.join(
            self._plain_table("stored_decision_ranges"), join_keys, "left"
        )
        return joined_df.withColumns(bounds).select(*distributions_df.columns)

    def _has_plain(self, name: str) -> bool:
        return HadoopPath(self._spark, table_path(self._models_dir, name)).exists()

    def _plain_table(self, name: str) -> DataFrame:
        if self._has_plain(name):
            return read_table(self._spark, self._models_dir, name)
        return empty_table(self._spark, TABLE_SCHEMAS[name])
