"""The two scheduled pipelines over raw files: weekly retraining and morning scoring.

A run is identified by its date. It writes a completion marker for each stage, and a restart resumes at
the first stage without one. Every stage is either atomic or idempotent, and all timestamps derive from
the run date, so a resumed run produces the same outputs as an uninterrupted one.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.functions.times import timestamp_ntz_literal
from doorpulse.plans.extract import extract_features
from doorpulse.plans.notify import morning_notice, retrain_notice
from doorpulse.plans.score import score_recordings
from doorpulse.plans.train import train_models
from doorpulse.plans.validate import validate_outputs
from doorpulse.settings import Folders, Settings
from doorpulse.sources.features import FeatureSnapshots
from doorpulse.sources.filesystem import HadoopPath
from doorpulse.sources.models import ModelStore
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.results import ResultStore

log = logging.getLogger(__name__)

# Scheduled start times, in local time.
RETRAINING_AT = time(2, 0)
MORNING_CHECK_AT = time(5, 30)


class _PipelineRun:
    def __init__(
        self, spark: SparkSession, folders: Folders, kind: str, run_date: date
    ):
        self.name = f"{kind}-{run_date}"
        self._spark = spark
        self._folders = folders
        self._run_date = run_date

    def stage(self, name: str, job: Callable, *args: object) -> None:
        """Call ``job(spark, *args)`` unless a previous attempt completed this stage."""
        if not self._is_done(name):
            job(self._spark, *args)
            self._note(name).touch()

    def extract(self) -> str | None:
        """Extract the run date's features and return their path. If there are none, the stage stays pending."""
        folders = self._folders
        if not self._is_done("extract"):
            features = extract_features(
                self._spark,
                folders.raw_dir,
                folders.features_dir,
                folders.reports_dir,
                self._run_date,
            )
            if features is None:
                return None
            self._note("extract").touch()
        return FeatureSnapshots(self._spark, folders.features_dir).path_on(
            self._run_date
        )

    def _is_done(self, stage: str) -> bool:
        done = self._note(stage).exists()
        log.info(
            "%s: %s %s",
            self.name,
            "skipping finished stage" if done else "starting stage",
            stage,
        )
        return done

    def _note(self, stage: str) -> HadoopPath:
        return HadoopPath(
            self._spark, f"{self._folders.reports_dir}/runs/{self.name}/{stage}.done"
        )


def weekly_retrain(
    spark: SparkSession, settings: Settings, run_date: date
) -> DataFrame | None:
    """Extract, train, validate and notify. Return the run's score distributions, or None if there are no features."""
    folders = settings.folders
    started_at = datetime.combine(run_date, RETRAINING_AT)
    run = _PipelineRun(spark, folders, "weekly_retrain", run_date)
    features_path = run.extract()
    if features_path is None:
        return None
    run.stage(
        "train",
        train_models,
        features_path,
        folders.models_dir,
        folders.reports_dir,
        settings,
        started_at,
    )
    run.stage(
        "validate",
        validate_outputs,
        features_path,
        folders.models_dir,
        None,
        folders.reports_dir,
        started_at,
    )
    comparison_path = ReportStore(spark, folders.reports_dir).comparison_path
    run.stage("notify", retrain_notice, comparison_path, folders.reports_dir, run.name)
    model_set = ModelStore(spark, folders.models_dir).load()
    return model_set.distributions.filter(
        F.col("trained_at") == timestamp_ntz_literal(started_at)
    )


def morning_check(
    spark: SparkSession, settings: Settings, run_date: date
) -> DataFrame | None:
    """Extract, score, validate and notify. Return the run's results, or None if there are no features."""
    folders = settings.folders
    started_at = datetime.combine(run_date, MORNING_CHECK_AT)
    models_dir = folders.models_dir
    reports_dir = folders.reports_dir
    run = _PipelineRun(spark, folders, "morning_check", run_date)
    features_path = run.extract()
    if features_path is None:
        return None
    store = ResultStore(spark, folders.results_dir)
    run.stage(
        "score",
        score_recordings,
        features_path,
        models_dir,
        folders.results_dir,
        settings,
        started_at,
        run.name,
    )
    run.stage(
        "validate",
        validate_outputs,
        features_path,
        models_dir,
        store.path_of(run.name),
        reports_dir,
        started_at,
    )
    run.stage("notify", morning_notice, store.path_of(run.name), reports_dir)
    return store.results(run.name)
