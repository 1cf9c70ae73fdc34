"""Test the batch jobs and scheduled runs end to end, using synthetic recordings on disk."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

from doorpulse import cli
from doorpulse.operators.training import SCORE_STATISTICS
from doorpulse.plans import runs
from doorpulse.plans.extract import extract_features
from doorpulse.plans.notify import notify
from doorpulse.plans.train import read_marker, train_models
from doorpulse.plans.validate import read_rollup, validate_outputs
from doorpulse.queries import jobs, training, training_sql, waveforms, waveforms_sql
from doorpulse.settings import Folders, Phase, Settings, Thresholds, load_settings
from doorpulse.sources.features import FeatureSnapshots, read_features
from doorpulse.sources.models import ModelStore
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.results import ResultStore, read_results
from doorpulse.sources.versions import VersionedFolder
from tests import made_up
from tests.comparing import assert_same_rows, index_by_key, collect_rows, run_sql

MONDAY = date(2026, 3, 9)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def settings(tmp_path):
    folders = Folders.under(str(tmp_path))
    made_up.write_recordings(Path(folders.raw_dir), range(30))
    (Path(folders.raw_dir) / "empty.csv").touch()
    return Settings(folders)


def crash_once_after(monkeypatch, *stages):
    """Patch each stage to crash once, after its work but before it is marked complete. Return the call log."""
    calls = []

    def inject_crash(stage, job):
        def wrapper(*args):
            result = job(*args)
            calls.append(stage)
            if calls.count(stage) == 1:
                raise SimulatedCrash
            return result

        return wrapper

    for stage in stages:
        monkeypatch.setattr(runs, stage, inject_crash(stage, getattr(runs, stage)))
    return calls


def test_weekly_retrain_resumes_after_crash_in_each_stage(
    spark, settings, tmp_path, monkeypatch
):
    reference_folders = replace(
        Folders.under(f"{tmp_path}/unbroken"), raw_dir=settings.folders.raw_dir
    )
    expected = runs.weekly_retrain(spark, Settings(reference_folders), MONDAY)

    stages = ("extract_features", "train_models", "validate_outputs", "retrain_notice")
    calls = crash_once_after(monkeypatch, *stages)
    for _ in stages:
        with pytest.raises(SimulatedCrash):
            runs.weekly_retrain(spark, settings, MONDAY)
    for _ in range(2):
        assert_same_rows(
            runs.weekly_retrain(spark, settings, MONDAY),
            expected,
            ["model_id", "algorithm"],
            tolerance=0,
        )

    folders = settings.folders
    reports = ReportStore(spark, settings.folders.reports_dir)
    assert sorted(calls) == sorted(stages * 2) and expected.count() == 12
    assert [
        row["n_rows"]
        for row in collect_rows(
            FeatureSnapshots(spark, folders.features_dir).inventory()
        )
    ] == [30]
    assert collect_rows(reports.ingest(MONDAY).read("rejects")) == [
        {"path": "empty.csv", "reason": "no_header", "size_bytes": 0}
    ]
    assert collect_rows(read_marker(spark, folders.models_dir)) == [
        {
            "trained_at": datetime(2026, 3, 9, 2),
            "n_samples": 30,
            "individual_groups": 2,
            "unified_groups": 2,
        }
    ]
    assert ModelStore(spark, folders.models_dir).load().models.count() == 16
    assert (
        read_rollup(spark, folders.reports_dir).where("NOT ok").isEmpty()
        and not reports.validation.superseded()
    )
    assert (
        reports.retrain_notice.read("facts").count() == 3
        and not reports.retrain_notice.superseded()
    )


def test_morning_check_resumes_and_writes_one_notice_per_day(
    spark, settings, monkeypatch
):
    settings = replace(settings, calibrated=True, algorithms=("lof",))
    runs.weekly_retrain(spark, settings, MONDAY)
    anomalous_files = made_up.write_recordings(
        Path(settings.folders.raw_dir), [41, 42], strain=1.5
    )

    stages = (
        "extract_features",
        "score_recordings",
        "validate_outputs",
        "morning_notice",
    )
    crash_once_after(monkeypatch, *stages)
    for _ in stages:
        with pytest.raises(SimulatedCrash):
            runs.morning_check(spark, settings, MONDAY)
    runs.morning_check(spark, settings, date(2026, 3, 10))
    predictions = index_by_key(runs.morning_check(spark, settings, MONDAY), "filename")

    assert len(predictions) == 32 and {
        row["predicted_at"] for row in predictions.values()
    } == {datetime(2026, 3, 9, 5, 30)}
    assert {
        name for name, row in predictions.items() if row["label"] == "danger"
    } == set(anomalous_files)
    notices = ReportStore(spark, settings.folders.reports_dir).morning_notices
    assert [
        (row["total"], row["danger"]) for row in collect_rows(notices.read("headlines"))
    ] == [(32, 2)] * 2
    assert (
        notices.read("alerts").where("label = 'danger' AND alert_no <= 2").count() == 4
    )
    (latest,) = collect_rows(
        ResultStore(spark, settings.folders.results_dir).summaries()
    )
    assert (latest["predicted_at"].day, latest["has_anomaly"]) == (10, True)


def test_extract_skips_feature_write_when_all_files_are_rejected(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "short.csv").write_bytes(
        made_up.make_csv_bytes([made_up.HEADER, [0, 1, 1]])
    )

    assert (
        extract_features(
            spark,
            f"{tmp_path}/raw",
            f"{tmp_path}/features",
            f"{tmp_path}/reports",
            MONDAY,
        )
        is None
    )
    assert not (tmp_path / "features").exists()
    assert (
        ReportStore(spark, f"{tmp_path}/reports")
        .ingest(MONDAY)
        .read("rejects")
        .first()["reason"]
        == "few_points"
    )


def test_missing_inputs_are_reported_without_raising(spark, tmp_path):
    missing_path = f"{tmp_path}/nowhere"
    reports = ReportStore(spark, str(tmp_path))
    for _ in range(2):
        rollup = index_by_key(
            validate_outputs(
                spark, missing_path, missing_path, missing_path, str(tmp_path)
            ),
            "section",
        )
    assert {
        name: (row["total"], row["errors"], row["ok"]) for name, row in rollup.items()
    } == {
        "features": (1, 1, False),
        "models": (3, 1, False),
        "all": (4, 2, False),
    }
    assert len(reports.validation.superseded()) == 1

    assert (
        notify(spark, "morning_check", missing_path, str(tmp_path)) is None
        and not reports.morning_notices.exists()
    )
    notify(spark, "retrain_complete", missing_path, str(tmp_path))
    assert [
        fact["value"] for fact in collect_rows(reports.retrain_notice.read("facts"))
    ] == ["-", "-", "情報なし"]


@pytest.mark.parametrize(("levels", "groups"), [(("unified",), (0, 1)), ((), (0, 0))])
def test_training_fits_only_enabled_levels(spark, tmp_path, levels, groups):
    made_up.features(spark, made_up.make_feature_rows(20)).write.parquet(
        f"{tmp_path}/features"
    )
    train_models(
        spark,
        f"{tmp_path}/features",
        f"{tmp_path}/models",
        f"{tmp_path}/reports",
        Settings(levels=levels),
    )

    (marker,) = collect_rows(read_marker(spark, f"{tmp_path}/models"))
    assert (marker["individual_groups"], marker["unified_groups"]) == groups
    (drift_path,) = ReportStore(spark, f"{tmp_path}/reports").drift.paths("drift.csv")
    assert [
        row["drift_sigma"]
        for row in collect_rows(spark.read.csv(drift_path, header=True))
    ] == ["0.0"] * 20


def test_cli_commands_run_end_to_end(spark, settings, tmp_path, capsys):
    config = tmp_path / "site.toml"
    config.write_text(
        "[data]\n"
        + "".join(
            f'{name} = "{path}"\n' for name, path in vars(settings.folders).items()
        )
    )
    dashboard_dir = f"{tmp_path}/dashboard"
    stream_dir = f"{tmp_path}/live"

    def run_cli(*args):
        return cli.main([*args, "--config", str(config)])

    assert (
        run_cli("validate") == 0
        and run_cli("validate", "--strict") == 1
        and run_cli("notify", "--event", "morning_check") == 1
    )
    for command in (
        "extract",
        "train",
        "score",
        "validate --strict",
        "notify --event morning_check",
    ):
        assert run_cli(*command.split()) == 0
    assert (
        run_cli("notify", "--event", "retrain_complete")
        == run_cli("publish", "--dashboard", dashboard_dir)
        == 0
    )
    assert (
        run_cli("stream", "score-files", settings.folders.raw_dir, stream_dir)
        == run_cli("versions", dashboard_dir)
        == 0
    )

    (latest,) = collect_rows(
        VersionedFolder(spark, dashboard_dir).read("runs").where("is_latest")
    )
    published_dir = capsys.readouterr().out.strip()
    assert (
        spark.read.parquet(f"{published_dir}/list/run={latest['run']}").count()
        == latest["total"]
        == 30
    )
    columns = ["filename", "score", "model_details"]
    batch_results = (
        ResultStore(spark, settings.folders.results_dir).results().select(columns)
    )
    assert_same_rows(
        VersionedFolder(spark, stream_dir).read("results").select(columns),
        batch_results,
        ["filename"],
    )


def test_cli_trains_all_platforms_then_scores_one_and_exports(spark, tmp_path):
    rows = made_up.make_feature_rows(12, station="北") + made_up.make_feature_rows(
        12, 100, station="南", door="2"
    )
    made_up.features(spark, rows).write.parquet(f"{tmp_path}/feature_history.parquet")
    feature_args = ["--features", f"{tmp_path}/feature_history.parquet"]
    model_args = ["--models", f"{tmp_path}/models"]
    result_args = ["--results", f"{tmp_path}/results"]

    for command in (
        [
            "train",
            "--per-platform",
            *feature_args,
            *model_args,
            "--reports",
            f"{tmp_path}/reports",
        ],
        ["score", "--platform", "南", "1", *feature_args, *model_args, *result_args],
        ["export", "results", f"{tmp_path}/out.json", *result_args],
        ["export", "features", f"{tmp_path}/out.csv", *feature_args],
        ["query", "model_groups", str(tmp_path), "--output", f"{tmp_path}/groups"],
    ):
        assert cli.main(command) == 0

    exported = collect_rows(read_results(spark, f"{tmp_path}/out.json"))
    assert len(exported) == 24 and {
        (row["door"], row["score"] > 0) for row in exported
    } == {("1", False), ("2", True)}
    assert_same_rows(
        read_features(spark, f"{tmp_path}/out.csv"), rows, ["row_id"], tolerance=0
    )
    assert spark.read.parquet(f"{tmp_path}/groups").count() == 3


def test_settings_are_loaded_and_validated(tmp_path):
    example_path = Path(__file__).parents[1] / "config" / "settings.toml"
    assert load_settings(str(example_path)) == load_settings(None) == Settings()
    for invalid_kwargs in (
        {"contamination": 0},
        {"algorithms": ("kmeans",)},
        {"phases": (Phase("a", 0, 2), Phase("b", 1, 3))},
    ):
        with pytest.raises(ValueError):
            Settings(**invalid_kwargs)

    pytest.importorskip("yaml")
    path = tmp_path / "site.yaml"
    path.write_text(
        "schedule: {}\ndata: {train_days: 30}\nanomaly_detection: {unified_model: false}\nthresholds: {warning: 0.4}"
    )
    assert load_settings(str(path)) == Settings(
        levels=("individual",), train_days=30, thresholds=Thresholds(0.4, 0.8)
    )


def test_training_job_fits_exactly_the_planned_models(spark, tables):
    trained = jobs.train_models_job(spark, tables)

    planned = run_sql(
        tables,
        f"SELECT model_level, model_id, algorithm, n_samples FROM ({training_sql.FIT_STATUS}) WHERE status = 'ok'",
    )
    assert_same_rows(
        trained.drop(*SCORE_STATISTICS), planned, ["model_id", "algorithm"]
    )
    expected_lof = run_sql(tables, training_sql.LOF_SCORE_DISTRIBUTIONS)
    assert_same_rows(
        trained.where("algorithm = 'lof'").drop("model_level", "algorithm"),
        expected_lof,
        ["model_id"],
    )
    assert trained.where(
        "NOT (0 <= score_p95 AND score_p95 <= score_p99 AND score_p99 <= 1)"
    ).isEmpty()


def test_model_store_refresh_preserves_models_not_retrained(spark, tables):
    merged = index_by_key(
        training.model_store_refresh(spark, tables), "model_id", "algorithm"
    )
    stored = index_by_key(
        run_sql(tables, "SELECT * FROM stored_score_dists"), "model_id", "algorithm"
    )
    lookback_groups = index_by_key(
        run_sql(
            tables,
            f"SELECT DISTINCT model_id, group_rows FROM ({training_sql.TRAINING_LOOKBACK})",
        ),
        "model_id",
    )

    assert {
        key for key, row in merged.items() if row["outcome"] != "added"
    } == stored.keys()
    assert {row["outcome"] for row in merged.values()} == {"kept", "replaced", "added"}
    for key, row in merged.items():
        if row["outcome"] == "kept":
            assert all(
                row[name] == stored[key][name]
                for name in ("n_samples", *SCORE_STATISTICS)
            )
        else:
            assert (
                row["n_samples"] == lookback_groups[row["model_id"]]["group_rows"] >= 10
            )


def test_sampled_recordings_are_scored_by_models_trained_on_history(spark, tables):
    actual = jobs.retrain_and_score_run(spark, tables)

    expected = run_sql(tables, training_sql.SAMPLED_LOF_SCORES)
    assert_same_rows(
        actual.drop("n_models", "score", "label"), expected, ["recording_id"]
    )
    assert (
        actual.where("n_models = 6").count()
        == sum(row["individual_lof"] is not None for row in expected)
        > 0
    )
    assert actual.where("n_models = 0 AND (score != 0 OR label != 'normal')").isEmpty()


def test_phase_outliers_are_top_one_percent_per_operation(spark, tables):
    actual = training.phase_feature_outliers(spark, tables).toPandas()

    operations = index_by_key(
        waveforms.recording_identity(spark, tables), "recording_id"
    )
    ids_with_features = {
        row["recording_id"]
        for row in run_sql(tables, waveforms_sql.PHASE_FEATURE_TABLE)
    }
    open_ids = {
        recording_id
        for recording_id in ids_with_features & operations.keys()
        if operations[recording_id]["operation"] == "open"
    }
    assert set(actual["recording_id"][actual["operation"] == "open"]) == open_ids
    for _, group in actual.groupby("operation"):
        assert (group["n_samples"] == len(group)).all()
        assert (
            group["is_outlier"]
            == (group["anomaly"] > np.quantile(group["anomaly"], 0.99))
        ).all()
