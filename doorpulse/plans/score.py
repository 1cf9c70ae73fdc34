"""Score recordings with the deployed models and publish the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import run_concurrently, materialise, ensure_min_partitions
from doorpulse.functions.times import timestamp_ntz_literal
from doorpulse.operators.features import waveform_features
from doorpulse.operators.groups import with_row_ids
from doorpulse.operators.recordings import with_identity
from doorpulse.operators.samples import pack_segments
from doorpulse.operators.scoring import Ensemble
from doorpulse.plans.train import train_models
from doorpulse.settings import Settings
from doorpulse.sources.features import read_features
from doorpulse.sources.models import ModelStore
from doorpulse.sources.results import ResultStore

# Passed through from the feature table when present, to trace each result to its source file and platform.
TRACE_COLUMNS = ("filename", "station", "line")


def score_recordings(
    spark: SparkSession,
    features_path: str,
    models_dir: str,
    results_dir: str,
    settings: Settings = Settings(),
    predicted_at: datetime | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Score a feature table, replace the latest results and run summary, and return the results."""
    features = with_row_ids(read_features(spark, features_path))
    return publish_predictions(
        ensure_min_partitions(features),
        models_dir,
        results_dir,
        settings,
        predicted_at,
        tag,
    )


def publish_predictions(
    features: DataFrame,
    models_dir: str,
    results_dir: str,
    settings: Settings = Settings(),
    predicted_at: datetime | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Score and publish a feature DataFrame as in ``score_recordings``. ``row_id`` is renamed to ``result_no``."""
    spark = features.sparkSession
    predicted_at = predicted_at or datetime.now()
    input_df = features.withColumnRenamed("row_id", "result_no").withColumn(
        "predicted_at", timestamp_ntz_literal(predicted_at)
    )
    passthrough_cols = [
        "result_no",
        "predicted_at",
        *(name for name in TRACE_COLUMNS if name in features.columns),
    ]
    results = Ensemble(ModelStore(spark, models_dir).load(), settings).judge(
        input_df, passthrough_cols
    )
    store = ResultStore(spark, results_dir)
    store.save_run(
        results.withColumn("side", F.lit(None).cast("string")), predicted_at, tag
    )
    return store.results(tag)


def retrain_and_score(
    features_path: str, points: DataFrame, recordings: DataFrame, settings: Settings
) -> DataFrame:
    """Train on historical features, then score new recordings with the models reloaded from the store."""
    spark = points.sparkSession
    folders = settings.folders

    def compute_features() -> DataFrame:
        features = waveform_features(pack_segments(points, batchwise=True))
        enriched_df = with_identity(
            features, recordings, "recorded_at", "car", "door", "operation"
        )
        return materialise(enriched_df.withColumnRenamed("recording_id", "row_id"))

    features, _ = run_concurrently(
        spark,
        compute_features,
        lambda: train_models(
            spark, features_path, folders.models_dir, folders.reports_dir, settings
        ),
    )
    return publish_predictions(
        ensure_min_partitions(features),
        folders.models_dir,
        folders.results_dir,
        settings,
    )
