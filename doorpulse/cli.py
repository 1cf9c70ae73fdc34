"""Command-line interface: ``python -m doorpulse <command>``. Omitted paths default to those in the settings."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import SparkSession

from doorpulse import schemas
from doorpulse.cluster import build_session
from doorpulse.operators.scoring import Ensemble
from doorpulse.plans import (
    archive,
    extract,
    notify,
    publish,
    runs,
    score,
    sites,
    train,
    validate,
)
from doorpulse.queries import catalogue
from doorpulse.settings import Folders, Settings, load_settings
from doorpulse.sources import site_documents
from doorpulse.sources.baseline import BaselineStore
from doorpulse.sources.models import ModelStore
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.tables import empty_table
from doorpulse.sources.versions import VersionedFolder
from doorpulse.streaming import boards, verdicts, waveforms
from doorpulse.streaming.arrivals import StreamSink, StreamingTable, stream_parquet

log = logging.getLogger(__name__)

_PATH_OPTIONS = {
    "input": (
        "raw_dir",
        "folder of .csv and .xlsx recordings, or a .parquet archive of one",
    ),
    "features": (
        "features_dir",
        "feature snapshots; for reading, also a .parquet or .csv table",
    ),
    "models": ("models_dir", "folder of the deployed models and the baseline"),
    "results": (
        "results_dir",
        "result store; for reading, also a .parquet table or a .json document",
    ),
    "reports": ("reports_dir", "folder of reports and notices"),
}

_STREAM_SCHEMAS = {
    "score-files": schemas.LOGGER_FILES,
    "score-features": schemas.FEATURE_HISTORY,
    "daily-drift": schemas.FEATURE_HISTORY,
    "waveform-features": schemas.WAVEFORM_POINTS,
    "daily-counts": schemas.RESULTS,
    "first-alerts": schemas.RESULTS,
    "door-status": schemas.RESULTS,
}


def _extract(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Extract the feature table from raw recordings."""
    folders = settings.folders
    features = extract.extract_features(
        spark, folders.raw_dir, folders.features_dir, folders.reports_dir, args.date
    )
    return features is not None


def _archive(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Append samples from new raw recordings to an archive of two Parquet tables."""
    reader = spark.read.schema(schemas.PLATFORM_DOORS)
    doors_df = (
        reader.parquet(args.doors)
        if args.doors
        else empty_table(spark, schemas.PLATFORM_DOORS)
    )
    archive.archive_waveforms(spark, settings.folders.raw_dir, args.archive, doors_df)
    return True


def _train(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Retrain the models and write the drift and model comparison reports."""
    folders = settings.folders
    job = train.train_platforms if args.per_platform else train.train_models
    job(spark, folders.features_dir, folders.models_dir, folders.reports_dir, settings)
    return True


def _score(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Score every feature row with the deployed models."""
    folders = settings.folders
    score.score_recordings(
        spark, folders.features_dir, folders.models_dir, folders.results_dir, settings
    )
    return True


def _validate(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> bool:
    """Validate features, models and results, and save the report."""
    folders = settings.folders
    rollup_df = validate.validate_outputs(
        spark,
        folders.features_dir,
        folders.models_dir,
        folders.results_dir,
        folders.reports_dir,
    )
    return not args.strict or rollup_df.filter("NOT ok").isEmpty()


def _notify(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Write the notification content for a morning check or a retraining run."""
    folders = settings.folders
    comparison_path = (
        args.report or ReportStore(spark, folders.reports_dir).comparison_path
    )
    source_path = (
        folders.results_dir if args.event == "morning_check" else comparison_path
    )
    return (
        notify.notify(spark, args.event, source_path, folders.reports_dir) is not None
    )


def _publish(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Publish the dashboard tables."""
    publish.publish_dashboard(spark, settings.folders.results_dir, args.dashboard)
    return True


def _export(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Export the latest features as CSV, or the latest results or the baseline as JSON documents."""
    if args.table == "baseline":
        baseline_df = BaselineStore(spark, settings.folders.models_dir).read()
        return baseline_df is not None and site_documents.write_baseline_document(
            baseline_df, args.target
        )
    if args.table == "features":
        publish.export_features(spark, settings.folders.features_dir, args.target)
    else:
        publish.export_results(spark, settings.folders.results_dir, args.target)
    return True


def _import_baseline(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> bool:
    """Import baselines from a JSON document or a table of site documents, without overwriting existing ones."""
    folders = settings.folders
    if args.document.endswith(".parquet"):
        documents_df = spark.read.schema(schemas.SITE_DOCUMENTS).parquet(args.document)
        return not sites.import_baselines(
            documents_df, folders.models_dir, folders.reports_dir
        ).isEmpty()
    baseline_df = site_documents.read_baseline_document(spark, args.document)
    if baseline_df.isEmpty():
        log.error("%s is unreadable or describes no feature", args.document)
        return False
    if settings.platform:
        document_df = site_documents.read_document(
            spark, args.document, site_documents.BASELINE_PATH, settings.platform
        )
        sites.import_baselines(document_df, folders.models_dir, folders.reports_dir)
        return True
    store = BaselineStore(spark, folders.models_dir)
    if store.exists():
        log.error("%s already has a baseline, and it is kept", folders.models_dir)
        return False
    store.save_if_absent(baseline_df)
    return True


def _query(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Run a predefined query on a folder of Parquet tables."""
    result_df = catalogue()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return True


def _weekly(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Extract, train, validate and notify. Rerunning with the same date resumes the run."""
    return runs.weekly_retrain(spark, settings, args.date) is not None


def _morning(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Extract, score, validate and notify. Rerunning with the same date resumes the run."""
    return runs.morning_check(spark, settings, args.date) is not None


def _stream(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> bool:
    """Run a streaming job on the data that has arrived since its last run."""
    _start_stream(spark, settings, args).query.awaitTermination()
    return True


def _start_stream(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> StreamingTable:
    sink = StreamSink(args.destination, args.every)
    models_dir = settings.folders.models_dir
    if args.job == "score-files":
        ensemble = Ensemble(ModelStore(spark, models_dir).load(), settings)
        return verdicts.score_files(
            spark, args.source, ensemble, sink, args.files_per_batch
        )

    stream_df = stream_parquet(
        spark, args.source, _STREAM_SCHEMAS[args.job], args.files_per_batch
    )
    if args.job == "score-features":
        return verdicts.score_features(
            stream_df, Ensemble(ModelStore(spark, models_dir).load(), settings), sink
        )
    if args.job == "daily-drift":
        baseline_df = BaselineStore(spark, models_dir).read()
        if baseline_df is None:
            raise FileNotFoundError(
                f"no baseline in {models_dir}; the first training saves one"
            )
        return boards.daily_drift(stream_df, baseline_df, sink)
    start_job = {
        "waveform-features": waveforms.current_features,
        "daily-counts": boards.daily_label_counts,
        "first-alerts": verdicts.first_alerts,
        "door-status": boards.door_status,
    }[args.job]
    return start_job(stream_df, sink)


def _versions(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> bool:
    """Print the paths of an output's current or superseded versions."""
    folder = VersionedFolder(spark, args.path)
    for path in folder.superseded() if args.superseded else folder.paths():
        print(path)
    return folder.exists()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument("--config", help="settings file, .toml or .yaml")
        for option in path_options:
            field_name, description = _PATH_OPTIONS[option]
            sub.add_argument(
                f"--{option}", dest=field_name, metavar="PATH", help=description
            )
        return sub

    dated_commands = [
        add_command("extract", _extract, "input", "features", "reports"),
        add_command("weekly", _weekly, "input", "features", "models", "reports"),
        add_command("morning", _morning, *_PATH_OPTIONS),
    ]
    for sub in dated_commands:
        sub.add_argument(
            "--date",
            type=date.fromisoformat,
            default=date.today(),
            help="run date (default: today)",
        )

    sub = add_command("archive", _archive, "input")
    sub.add_argument("archive", help="folder of the archive")
    sub.add_argument(
        "--doors",
        metavar="PATH",
        help="Parquet table of the configured doors, to give samples a door_id",
    )

    sub = add_command("train", _train, "features", "models", "reports")
    sub.add_argument(
        "--per-platform",
        action="store_true",
        help="train door models for each station and line",
    )

    sub = add_command("score", _score, "features", "models", "results")
    sub.add_argument(
        "--platform",
        nargs=2,
        metavar=("STATION", "LINE"),
        help="use this platform's own models",
    )

    sub = add_command("validate", _validate, "features", "models", "results", "reports")
    sub.add_argument(
        "--strict",
        action="store_true",
        help="exit with status 1 if a section is not in order",
    )

    sub = add_command("notify", _notify, "results", "reports")
    sub.add_argument("--event", required=True, choices=notify.EVENTS)
    sub.add_argument(
        "--report",
        metavar="PATH",
        help="comparison folder or JSON file (default: among the reports)",
    )

    add_command("publish", _publish, "results").add_argument(
        "--dashboard", required=True, metavar="PATH"
    )

    sub = add_command("export", _export, "features", "models", "results")
    sub.add_argument("table", choices=["features", "results", "baseline"])
    sub.add_argument(
        "target",
        help="folder to publish in; for the baseline a file, which is kept if it exists",
    )

    sub = add_command("import-baseline", _import_baseline, "models", "reports")
    sub.add_argument(
        "document", help="a baseline document, or a .parquet table of site documents"
    )
    sub.add_argument(
        "--platform",
        nargs=2,
        metavar=("STATION", "LINE"),
        help="the site that it belongs to",
    )

    sub = add_command("query", _query)
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in catalogue().items()
    )
    sub.add_argument(
        "name", choices=catalogue(), metavar="name", help="one of the queries below"
    )
    sub.add_argument("tables", help="folder with the input tables")
    sub.add_argument(
        "--output",
        metavar="PATH",
        help="new folder for the result (default: show its first rows)",
    )

    sub = add_command("stream", _stream, "models")
    sub.add_argument("job", choices=_STREAM_SCHEMAS)
    sub.add_argument("source", help="folder to watch")
    sub.add_argument("destination", help="folder for the job's tables and progress")
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running and look this often, e.g. "1 minute"',
    )
    sub.add_argument("--files-per-batch", type=int)

    sub = add_command("versions", _versions)
    sub.add_argument("path")
    sub.add_argument("--superseded", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if there was nothing to process."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("doorpulse").setLevel(logging.INFO)
    settings = load_settings(args.config)
    path_overrides = {
        f.name: path for f in fields(Folders) if (path := getattr(args, f.name, None))
    }
    settings = replace(settings, folders=replace(settings.folders, **path_overrides))
    if getattr(args, "platform", None):
        settings = replace(settings, platform=tuple(args.platform))
    return 0 if args.run(build_session(), settings, args) else 1
