"""Queries for grouping, preprocessing and model training on the feature history."""

import logging
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.cluster import run_concurrently, new_scratch_path
from doorpulse.functions.times import WeeklySchedule
from doorpulse.operators import groups, novelty, phases, platforms
from doorpulse.operators.detectors import neighbours, svm
from doorpulse.operators.scaling import Scaling
from doorpulse.operators.training import SCORE_STATISTICS, Training, train
from doorpulse.plans.train import read_marker, train_platforms, write_marker
from doorpulse.schemas import LEVELS
from doorpulse.settings import LOOKBACK_DAYS, Folders, Settings, load_settings
from doorpulse.sources.models import ModelStore
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.tables import read_table, table_path
from doorpulse.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# The first weekly retraining after the end of the feature history.
RETRAINING_TIME = datetime(2026, 3, 2, 2)

# Recordings on or after this date are held out from training.
HOLDOUT_START = datetime(2026, 2, 1)
BACKTEST_WEEKS = WeeklySchedule(datetime(2025, 12, 1, 2), datetime(2026, 2, 23, 2))

RECENT_LOF_SETTINGS = str(Path(__file__).with_name("recent_lof.toml"))


def _read_feature_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "feature_history")


def _build_scaling(
    spark: SparkSession, sf_dir: str, levels: tuple[str, ...] = LEVELS
) -> Scaling:
    return Scaling(
        groups.explode_model_groups(_read_feature_history(spark, sf_dir), levels)
    )


def _train_single_algorithm(
    spark: SparkSession, sf_dir: str, algorithm: str
) -> Training:
    return train(
        _read_feature_history(spark, sf_dir), Settings(algorithms=(algorithm,))
    )


def _save_to_model_store(spark: SparkSession, training: Training) -> ModelStore:
    store = ModelStore(spark, new_scratch_path(spark))
    store.save(training.model_set())
    return store


def model_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-door and unified model groups with their row counts and training eligibility."""
    return groups.model_groups(_read_feature_history(spark, sf_dir))


def training_lookback(
    spark: SparkSession,
    sf_dir: str,
    as_of: datetime = RETRAINING_TIME,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return rows in the lookback window before ``as_of``, flagging those eligible to train a per-door model."""
    return groups.with_door_eligibility(
        groups.filter_lookback_window(_read_feature_history(spark, sf_dir), as_of, days)
    )


def fit_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether a model can be fitted for each group and detector, without running training."""
    return groups.get_fit_status(_read_feature_history(spark, sf_dir))


def training_marker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back a training marker with the full history's row count and per-level group counts."""
    models_dir = new_scratch_path(spark)
    write_marker(
        spark,
        models_dir,
        datetime.now(),
        groups.training_counts(_read_feature_history(spark, sf_dir)),
    )
    return read_marker(spark, models_dir).drop("trained_at")


def impute_and_clip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing values with the group median and clip to three standard deviations from the group mean."""
    return _build_scaling(spark, sf_dir).clipped()


def group_scalers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the imputation value, clip bounds, centre and scale for each group and feature."""
    folder = VersionedFolder(spark, new_scratch_path(spark))
    folder.replace(
        {
            "scalers": _build_scaling(spark, sf_dir)
            .statistics()
            .sortWithinPartitions("model_id")
        }
    )
    return folder.read("scalers")


def scaled_training_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standardised feature vectors used to train all detectors."""
    return _build_scaling(spark, sf_dir).training_set().vectors()


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each recording's 20 nearest neighbours within the same door and operation."""
    return neighbours.build_neighbour_table(
        _build_scaling(spark, sf_dir, ("individual",)).training_set()
    )


def approx_unified_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find approximate nearest neighbours across all doors in near-linear time; a few may be missed."""
    return neighbours.build_neighbour_table(
        _build_scaling(spark, sf_dir, ("unified",)).training_set(), approximate=True
    )


def lof_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a local outlier factor (LOF) model per group, returning one row per training row."""
    training = _train_single_algorithm(spark, sf_dir, "lof")
    _save_to_model_store(spark, training)
    return training.fits["lof"].decisions.drop("decision")


def lof_training_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the training rows with their group's LOF model and save the score distributions."""
    training = _train_single_algorithm(spark, sf_dir, "lof")
    VersionedFolder(spark, new_scratch_path(spark)).replace(
        {"distributions": training.distributions}
    )
    return training.scores("lof").select("model_id", "row_id", "decision", "score")


def approx_unified_lof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute LOF for the unified groups using approximate neighbours; saved models are marked as approximate."""
    settings = Settings(levels=("unified",), algorithms=("lof",), approximate_lof=True)
    training = train(_read_feature_history(spark, sf_dir), settings)
    _save_to_model_store(spark, training)
    outlier_flags = training.outliers("lof", "outlier_factor")
    return outlier_flags.select(
        "model_id", "row_id", "n_samples", "outlier_factor", "is_outlier"
    )


def isolation_forest_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save an isolation forest per group, returning one row per tree."""
    training = _train_single_algorithm(spark, sf_dir, "isolation_forest")
    _save_to_model_store(spark, training)
    forests = training.fits["isolation_forest"].artifacts
    trees = forests.select(
        "model_id",
        "artifact.sample_size",
        F.posexplode("artifact.trees").alias("tree_no", "tree"),
    )
    return trees.select("model_id", "tree_no", "sample_size", "tree.*")


def isolation_forest_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each training row with its group's isolation forest."""
    scores = _train_single_algorithm(spark, sf_dir, "isolation_forest").scores(
        "isolation_forest"
    )
    return scores.select("model_id", "row_id", "anomaly", "decision", "score")


def one_class_svm_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a one-class SVM per group, along with a report of convergence failures."""
    training = _train_single_algorithm(spark, sf_dir, "one_class_svm")
    folder = VersionedFolder(spark, new_scratch_path(spark))
    folder.replace({"models": training.models(), "problems": training.problems()})
    return svm.summarise_fit(training.fits["one_class_svm"])


def one_class_svm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training row's signed distance from its group's SVM decision boundary, logging failed fits."""
    training = _train_single_algorithm(spark, sf_dir, "one_class_svm")
    n_failed, example_error = (
        training.problems().agg(F.count("*"), F.min("problem")).first()
    )
    if n_failed:
        log.error(
            "%d groups have no scores because their fits failed, as with %s",
            n_failed,
            example_error,
        )
    return training.scores("one_class_svm").select(
        "model_id", "row_id", "decision", "score"
    )


def configured_training(
    spark: SparkSession, sf_dir: str, settings_path: str = RECENT_LOF_SETTINGS
) -> DataFrame:
    """Train using a settings file; the default fits per-door LOF models on recent rows and 16 features."""
    model_set = _save_to_model_store(
        spark,
        train(
            _read_feature_history(spark, sf_dir),
            load_settings(settings_path),
            RETRAINING_TIME,
        ),
    ).load()
    shifts = model_set.models.groupBy("model_id").agg(F.max("lof.shift").alias("shift"))
    return model_set.distributions.join(shifts, "model_id").select(
        "model_id", "algorithm", "feature_cols", "shift", "n_samples", *SCORE_STATISTICS
    )


def platform_door_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save three models for each physical door in the network, and record failed fits."""
    folders = Folders.under(new_scratch_path(spark))
    model_stats = train_platforms(
        spark,
        table_path(sf_dir, "feature_history"),
        folders.models_dir,
        folders.reports_dir,
    )
    return model_stats.select(
        *platforms.NETWORK_KEYS, "algorithm", "n_samples", *SCORE_STATISTICS
    )


def model_store_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain per-door models on recent rows and upsert them into a copy of the deployed store.

    The result shows whether each model was kept, replaced or added.
    """
    deployed = ModelStore(spark, sf_dir).load()
    settings = Settings(levels=("individual",), train_days=LOOKBACK_DAYS)
    folders = Folders.under(new_scratch_path(spark))
    store = ModelStore(spark, folders.models_dir)
    training, _ = run_concurrently(
        spark,
        lambda: train(_read_feature_history(spark, sf_dir), settings, RETRAINING_TIME),
        lambda: store.save(deployed),
    )
    retrained = training.model_set()
    store.merge(retrained)
    ReportStore(spark, folders.reports_dir).training.replace(
        {"problems": training.problems()}
    )

    join_keys = ["model_id", "algorithm"]
    outcome = (
        F.when(F.col("is_new").isNull(), "kept")
        .when(F.col("was_there"), "replaced")
        .otherwise("added")
    )
    return (
        store.load()
        .distributions.join(
            deployed.distributions.select(*join_keys, F.lit(True).alias("was_there")),
            join_keys,
            "left",
        )
        .join(
            retrained.distributions.select(*join_keys, F.lit(True).alias("is_new")),
            join_keys,
            "left",
        )
        .select(*join_keys, outcome.alias("outcome"), "n_samples", *SCORE_STATISTICS)
    )


def phase_feature_outliers(
    spark: SparkSession, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect outlier recordings from per-phase features, using one isolation forest per operation."""
    points = read_table(spark, sf_dir, "waveform_points")
    recordings = read_table(spark, sf_dir, "recordings")
    return phases.detect_phase_outliers(points, recordings, settings.phases)


def lof_novelty_scores(
    spark: SparkSession, sf_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Train per-door LOF models on recordings before ``cutoff`` and score the holdout recordings."""
    return novelty.compute_novelty_scores(_read_feature_history(spark, sf_dir), cutoff)


def calibrated_novelty_labels(
    spark: SparkSession, sf_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Label holdout recordings using one-sided, per-model calibration so that strong inliers do not score high."""
    return novelty.compute_calibrated_labels(
        _read_feature_history(spark, sf_dir), cutoff
    )


def weekly_retrain_backtest(
    spark: SparkSession, sf_dir: str, weeks: WeeklySchedule = BACKTEST_WEEKS
) -> DataFrame:
    """Count the alerts each per-door model would have raised in the week after each retraining."""
    return novelty.backtest(_read_feature_history(spark, sf_dir), weeks, LOOKBACK_DAYS)
