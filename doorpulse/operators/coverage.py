"""Find the doors and recordings that the deployed models cover only partially or not at all."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.functions.identity import model_id
from doorpulse.operators.deciders import artifact_bytes
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.schemas import ALGORITHMS, LEVELS, MODEL_KEYS


def count_usable_detectors(models: DataFrame) -> DataFrame:
    """Count the non-empty detectors per ``model_id`` as ``n_usable``, which is 0 if the model has no scaler."""
    n_usable_sql = " + ".join(
        f"int(bool_or({artifact_bytes(name)} > 0))" for name in ALGORITHMS
    )
    return models.groupBy("model_id").agg(
        F.expr(f"IF(bool_or(scaler IS NOT NULL), {n_usable_sql}, 0) AS n_usable")
    )


def compute_model_coverage(features: DataFrame, models: DataFrame) -> DataFrame:
    """Count the models that score each door and operation. Recordings with no model would be labelled normal."""
    detector_counts = count_usable_detectors(models)
    doors = features.groupBy(*MODEL_KEYS).agg(F.count("*").alias("n_recordings"))
    for level in LEVELS:
        joined = doors.withColumn("model_id", model_id(level)).join(
            detector_counts, "model_id", "left"
        )
        doors = joined.select(
            *doors.columns, F.coalesce("n_usable", F.lit(0)).alias(f"{level}_models")
        )
    total_models = F.col("individual_models") + F.col("unified_models")
    coverage = (
        F.when(total_models == len(LEVELS) * len(ALGORITHMS), "full")
        .when(total_models == 0, "none")
        .when(F.col("individual_models") == 0, "unified_only")
        .otherwise("partial")
    )
    return doors.withColumn("coverage", coverage)


def without_door_model(features: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the recordings that have no individual model according to ``compute_model_coverage``."""
    uncovered = coverage.filter(F.col("individual_models") == 0)
    return skew_aware_join(features, uncovered, MODEL_KEYS, "n_recordings").select(
        *features.columns
    )
