"""Test site document import and export, spreadsheet reports and the waveform archive."""

import csv
import json
import math
from collections import defaultdict
from datetime import datetime

from doorpulse import cli
from doorpulse.plans import sites
from doorpulse.plans.archive import archive_waveforms
from doorpulse.plans.notify import notify
from doorpulse.queries import exchange, ingest, jobs
from doorpulse.schemas import (
    DOOR_KEYS,
    FEATURES,
    PLATFORM_DOORS,
    READING_COLUMNS,
    SITE_DOCUMENTS,
)
from doorpulse.sources.baseline import BaselineStore
from doorpulse.sources.reports import ReportStore
from doorpulse.sources.site_documents import (
    BASELINE_PATH,
    COMPARISON_PATH,
    STATISTIC_COLUMNS,
    read_baseline_document,
)
from doorpulse.sources.spreadsheets import read_spreadsheet_records, write_spreadsheet
from doorpulse.sources.tables import read_table
from tests import made_up
from tests.comparing import assert_same_rows, index_by_key, collect_rows, run_sql
from tests.test_sources import EDGE_CASE_STRINGS


def parse_json_object(content):
    try:
        document = json.loads(content.decode())
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def number(value):
    return float(value) if value is not None and math.isfinite(value) else None


def parse_timestamp(text):
    return text and datetime.fromisoformat(text)


def test_drift_uses_first_valid_baseline_per_site(spark, tables):
    history = run_sql(tables, "SELECT * FROM feature_history")
    expected = []
    imported_sites = set()
    for document_row in run_sql(
        tables,
        f"SELECT * FROM site_documents WHERE path = '{BASELINE_PATH}' ORDER BY document_id",
    ):
        site, document = (
            document_row["station"],
            document_row["line"],
        ), parse_json_object(document_row["content"])
        if site in imported_sites or not (document and document.get("stats")):
            continue
        imported_sites.add(site)
        site_history = [row for row in history if (row["station"], row["line"]) == site]
        for feature, stats in document["stats"].items():
            row = {
                column: number((stats or {}).get(name))
                for name, column in STATISTIC_COLUMNS.items()
            }
            values = [
                value
                for record in site_history
                if feature in FEATURES
                and (value := number(record[feature])) is not None
            ]
            current_mean = sum(values) / len(values) if values else None
            sigma = None
            if feature in FEATURES and (
                row["std"] == 0 or None not in (current_mean, row["mean"], row["std"])
            ):
                sigma = row["std"] and abs(current_mean - row["mean"]) / row["std"]
            status = ["normal", "warning", "abnormal"][
                ((sigma or 0) > 2) + ((sigma or 0) > 3)
            ]
            row |= {
                "n_samples": document.get("n_samples"),
                "created_at": parse_timestamp(document.get("created_at")),
            }
            row |= {
                "current_mean": current_mean,
                "drift_sigma": sigma,
                "status": status if feature in FEATURES else None,
            }
            expected.append(
                {"station": site[0], "line": site[1], "feature": feature, **row}
            )
    assert_same_rows(
        exchange.baseline_document_import(spark, tables),
        expected,
        ["station", "line", "feature"],
    )


def test_notice_uses_latest_comparison_per_site(spark, tables):
    latest_by_site = {}
    for document_row in run_sql(
        tables, "SELECT * FROM site_documents ORDER BY document_id"
    ):
        site = document_row["station"], document_row["line"]
        latest_by_site[site] = (
            document_row
            if document_row["path"] == COMPARISON_PATH
            else latest_by_site.get(site)
        )
    expected = []
    for (station, line), document_row in latest_by_site.items():
        report = document_row and parse_json_object(document_row["content"])
        non_null_fields = {
            name: value for name, value in (report or {}).items() if value is not None
        }
        expected.append(
            {
                "station": station,
                "line": line,
                "document_id": document_row and document_row["document_id"],
                "report_status": (
                    "absent"
                    if not document_row
                    else "unreadable" if report is None else "read"
                ),
                "generated_at": parse_timestamp(non_null_fields.get("generated_at")),
                "individual_groups": str(
                    non_null_fields.get("individual_model_count", "-")
                ),
                "unified_groups": str(non_null_fields.get("unified_model_count", "-")),
                "recommendation": non_null_fields.get("recommendation", "情報なし"),
            }
        )
    assert len({row["report_status"] for row in expected}) == 3
    assert_same_rows(
        exchange.comparison_document_notice(spark, tables),
        expected,
        ["station", "line"],
    )


def test_imported_baseline_is_write_once_and_used_by_later_training(spark, tmp_path):
    def make_documents(mean):
        valid_json = json.dumps(
            {"stats": {"duration": {"mean": mean, "std": 0.5}}}
        ).encode()
        # The first three are deliberately corrupted or empty.
        contents = enumerate(
            [valid_json + valid_json, valid_json[:-1], b'{"stats": {}}', valid_json]
        )
        site = {"station": "試験", "line": "1", "path": BASELINE_PATH}
        return made_up.table(
            spark,
            [{"document_id": i, "content": content, **site} for i, content in contents],
            SITE_DOCUMENTS,
        )

    models_dir = f"{tmp_path}/models"
    reports = ReportStore(spark, str(tmp_path))
    for mean in (9.45, 0.0):
        assert [
            row["mean"]
            for row in collect_rows(
                sites.import_baselines(make_documents(mean), models_dir, str(tmp_path))
            )
        ] == [9.45]
    unusable = index_by_key(
        reports.baseline_import.read("unusable"), "document_id", "problem"
    )
    assert unusable.keys() == {(0, "unreadable"), (1, "unreadable"), (2, "no_stats")}

    made_up.features(spark, made_up.make_feature_rows(3)).write.parquet(
        f"{tmp_path}/features"
    )
    folder_args = [
        "--features",
        f"{tmp_path}/features",
        "--models",
        models_dir,
        "--reports",
        str(tmp_path),
    ]
    cli.main(["train", "--per-platform", *folder_args])
    assert math.isclose(reports.site_drift.read("drift").first()["drift_sigma"], 3)


def test_baseline_export_is_write_once_and_round_trips(spark, tables, tmp_path):
    baseline = read_table(spark, tables, "stored_baseline")
    file = tmp_path / "baseline.json"
    BaselineStore(spark, str(tmp_path)).save_if_absent(baseline)
    file.write_text('{"created_at": "half written, made up for the test')

    assert [
        cli.main(["export", "baseline", str(file), "--models", str(tmp_path)])
        for _ in range(2)
    ] == [0, 1]
    (tmp_path / "notes.txt").write_text("not a baseline")
    assert (
        cli.main(
            ["export", "baseline", f"{tmp_path}/notes.txt", "--models", str(tmp_path)]
        )
        == 1
    )
    assert list(json.loads(file.read_bytes())) == [
        "created_at",
        "n_samples",
        "feature_cols",
        "stats",
    ]
    assert_same_rows(
        read_baseline_document(spark, str(file)), baseline, ["feature"], tolerance=0
    )


def test_retrain_notice_reads_comparison_json_file(spark, tmp_path, caplog):
    file, facts = tmp_path / "comparison.json", []
    for text in ('{"unified_model_count": 0, "recommendation": " a\\nb"}', "[{}]"):
        file.write_text(text)
        notify(spark, "retrain_complete", str(file), str(tmp_path))
        facts.append(
            [
                fact["value"]
                for fact in collect_rows(
                    ReportStore(spark, str(tmp_path)).retrain_notice.read("facts")
                )
            ]
        )
    assert (
        facts == [["-", "0", " a\nb"], ["-", "-", "情報なし"]]
        and caplog.text.count("unreadable") == 1
    )


def test_spreadsheet_is_single_ordered_file_and_round_trips(spark, tmp_path):
    rows = [
        {"place": i, "text": text, "number": i / 7 if i else None}
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = made_up.table(spark, rows, "place int, text string, number double")
    file = tmp_path / "report.csv"
    for output_df in (
        df.limit(1),
        df.repartitionByRange(3, "place").sortWithinPartitions("place"),
    ):
        write_spreadsheet(output_df.drop("place"), str(file))

    with file.open(encoding="utf-8-sig", newline="") as csv_file:
        assert [
            record["text"] for record in csv.DictReader(csv_file)
        ] == EDGE_CASE_STRINGS and list(tmp_path.iterdir()) == [file]
    records = collect_rows(
        read_spreadsheet_records(spark, str(file), {"text"}).orderBy("record_no")
    )
    assert [(record["texts"], record["numbers"]) for record in records] == [
        ([r["text"]], [r["number"]]) for r in rows
    ]


def test_archive_contains_all_rows_of_extracted_files(spark, tables):
    samples_by_path = defaultdict(list)
    for query, order_column in (
        (ingest.csv_recording_points, "line_no"),
        (ingest.workbook_recording_points, "row_no"),
    ):
        for row in collect_rows(query(spark, tables).orderBy(order_column)):
            samples_by_path[row["path"]].append(
                {name: row[name] for name in READING_COLUMNS}
            )
    doors = index_by_key(
        run_sql(
            tables,
            "SELECT * REPLACE (min(door_id) AS door_id) FROM platform_doors GROUP BY ALL",
        ),
        *DOOR_KEYS,
    )
    expected = []
    for feature_row in collect_rows(jobs.extract_features_job(spark, tables)):
        metadata = {
            name: feature_row[name] for name in ("filename", "recorded_at", "operation")
        }
        metadata["door_id"] = doors.get(
            tuple(feature_row[key] for key in DOOR_KEYS), {}
        ).get("door_id")
        expected += [
            {**metadata, "seq": seq, **sample}
            for seq, sample in enumerate(samples_by_path[feature_row["filename"]])
        ]

    archived = jobs.waveform_archive_job(spark, tables)
    assert_same_rows(archived.drop("recording_id"), expected, ["filename", "seq"])
    files = archived.select("filename", "recording_id").distinct()
    assert len(index_by_key(files, "filename")) == len(
        index_by_key(files, "recording_id")
    )


def test_incremental_archive_load_adds_only_new_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    doors = made_up.table(spark, [], PLATFORM_DOORS)
    initial_files = made_up.write_recordings(raw_dir, range(3))
    (raw_dir / "empty.csv").touch()
    before = index_by_key(
        archive_waveforms(
            spark, str(raw_dir), f"{tmp_path}/archive", doors
        ).recordings(),
        "recording_id",
    )
    (raw_dir / initial_files[1]).write_bytes(
        b"made up for the test: changed after it was archived"
    )
    made_up.write_recordings(raw_dir, range(3, 5))
    assert cli.main(["archive", f"{tmp_path}/archive", "--input", str(raw_dir)]) == 0

    archive = archive_waveforms(spark, str(raw_dir), f"{tmp_path}/archive", doors)
    after = index_by_key(archive.recordings(), "recording_id")
    assert (
        len(after) == 5
        and all(after[key] == row for key, row in before.items())
        and archive.points().count() == 200
    )
    assert collect_rows(archive.rejects()) == [
        {"path": "empty.csv", "reason": "no_header", "size_bytes": 0}
    ]
