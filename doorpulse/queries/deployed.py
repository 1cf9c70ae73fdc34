"""Queries that apply, compare and validate the deployed models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorpulse.cluster import materialise, new_scratch_path, ensure_min_partitions
from doorpulse.operators import checks, comparison, coverage, scoring
from doorpulse.operators.deciders import DetectorScorer, build_feature_array
from doorpulse.operators.groups import explode_model_groups
from doorpulse.plans.train import report_comparison
from doorpulse.schemas import DOOR_KEYS
from doorpulse.settings import Settings
from doorpulse.sources.models import ModelStore
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.tables import read_table
from doorpulse.sources.versions import VersionedFolder


def _decisions(
    spark: SparkSession, sf_dir: str, algorithm: str, *numbers: str
) -> DataFrame:
    features = explode_model_groups(
        ensure_min_partitions(read_table(spark, sf_dir, "feature_history"))
    )
    scorer = DetectorScorer(read_table(spark, sf_dir, "model_store"), [algorithm])
    scored_df = scorer.decide(
        features.select(
            "row_id", "model_id", build_feature_array(features).alias("values")
        )
    )
    return scored_df.dropna(subset=algorithm).select(
        "row_id", "model_id", *(f"{algorithm}.{name}" for name in numbers)
    )


def stored_forest_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each deployed isolation forest's decision values for the recordings in its group."""
    return _decisions(spark, sf_dir, "isolation_forest", "mean_path", "decision")


def stored_lof_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each deployed local outlier factor model's decision values for the recordings in its group."""
    return _decisions(spark, sf_dir, "lof", "mean_reach", "outlier_factor", "decision")


def stored_svm_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each deployed one-class SVM's decision values for the recordings in its group."""
    return _decisions(spark, sf_dir, "one_class_svm", "decision")


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the decision value, score and label from each of the six models for every recording."""
    ensemble = scoring.Ensemble(ModelStore(spark, sf_dir).load())
    return ensemble.model_scores(
        ensure_min_partitions(read_table(spark, sf_dir, "feature_history")), ["row_id"]
    )


def calibrated_ensemble_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every recording with each model calibrated to its own training range, so only anomalies score high."""
    ensemble = scoring.Ensemble(
        ModelStore(spark, sf_dir).load(), Settings(calibrated=True)
    )
    results = ensemble.judge(
        ensure_min_partitions(read_table(spark, sf_dir, "feature_history")), ["row_id"]
    )
    return results.select("row_id", "n_models", "score", "label", "model_details")


def model_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the models covering each door and operation. Recordings without a door model are stored for review."""
    features = read_table(spark, sf_dir, "feature_history")
    coverage_df = materialise(
        coverage.compute_model_coverage(
            features, read_table(spark, sf_dir, "model_store")
        )
    )
    uncovered_df = coverage.without_door_model(features, coverage_df)
    VersionedFolder(spark, new_scratch_path(spark)).replace(
        {"without_door_model": uncovered_df}
    )
    return coverage_df


def unmodelled_recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recordings with no per-door model, where pooled models alone could miss a fault."""
    features = read_table(spark, sf_dir, "feature_history")
    coverage_df = coverage.compute_model_coverage(
        features, read_table(spark, sf_dir, "model_store")
    )
    recordings = features.select(
        "row_id", "filename", "recorded_at", *DOOR_KEYS, "operation"
    )
    return coverage.without_door_model(recordings, coverage_df)


def model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the report comparing per-door and pooled models."""
    distributions = read_table(spark, sf_dir, "stored_score_dists")
    return report_comparison(
        distributions, ReportStore(spark, new_scratch_path(spark)), datetime.now()
    )


def comparison_by_algorithm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the score statistics of per-door and pooled models for each algorithm."""
    return comparison.summarise_by_algorithm(
        read_table(spark, sf_dir, "stored_score_dists")
    )


def model_store_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that the store has models at both levels and no empty artifacts."""
    return checks.inspect_models(read_table(spark, sf_dir, "model_store"))
