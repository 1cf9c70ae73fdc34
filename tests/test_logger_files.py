"""Tests for parsing raw recordings. All files are synthetic, and some are deliberately malformed."""

import csv
import re
from datetime import datetime

import pytest

from doorpulse.operators.extraction import Extraction
from doorpulse.queries import ingest, jobs
from doorpulse.schemas import FEATURES
from doorpulse.sources.logger_files import parse_files, points, extract_preambles
from doorpulse.sources.logger_folder import (
    assign_processing_order,
    read_recording_files,
)
from tests import brute_force, plain_files
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    is_close,
    collect_rows,
    run_sql,
)
from tests.made_up import (
    ARRIVAL_TIME,
    HEADER,
    PREAMBLE,
    make_csv_bytes,
    logger_files,
    generate_waveform,
    make_workbook_bytes,
)


def parse(spark, files):
    return parse_files(logger_files(spark, files))


def numbers(parsed):
    return sorted(tuple(row.values())[1:] for row in collect_rows(points(parsed)))


def test_all_formats_produce_the_same_features(spark):
    rows = [*PREAMBLE, HEADER, *generate_waveform()]
    files = {
        "20260308023000_開動作.csv": make_csv_bytes(rows),
        "lf.csv": make_csv_bytes(rows, "utf-8", "\n"),
        "cr.csv": make_csv_bytes(["# 時間,秒", *rows], "utf-8-sig", "\r"),
        "book.xlsx": make_workbook_bytes(rows),
    }
    extracted = index_by_key(Extraction(parse(spark, files)).features(), "filename")

    expected = {
        **brute_force.compute_signal_features(generate_waveform()),
        "station": "試験",
        "line": "1",
        "car": "2",
        "door": "3",
        "label": 0,
    }
    assert extracted.keys() == files.keys()
    for row in extracted.values():
        assert is_close({name: row[name] for name in expected}, expected)
    from_filename = extracted["20260308023000_開動作.csv"]
    from_fallback = extracted["book.xlsx"]
    assert (from_filename["recorded_at"], from_filename["operation"]) == (
        datetime(2026, 3, 8, 2, 30),
        "open",
    )
    assert (from_fallback["recorded_at"], from_fallback["operation"]) == (
        ARRIVAL_TIME,
        "点検",
    )


def test_csv_preamble(spark):
    lines = [
        " # 時間,秒",
        "駅名だけ",
        "番線別駅名,旧,x",
        '駅名,"髙原,東"',
        "　設置号車番号　,　01 ,",
        "ドア番号,",
    ]
    lines += ["", "計測時間,11", "番線,9", "時間,左,右"]
    assert collect_rows(
        extract_preambles(
            parse(
                spark,
                {"a.csv": make_csv_bytes(lines), "none.csv": make_csv_bytes(PREAMBLE)},
            )
        )
    ) == [
        {
            **{
                "path": "a.csv",
                "encoding": "cp932",
                "header_no": 8,
                "station": '"髙原',
                "line": None,
            },
            **{"car": "01", "door": "", "datetime_raw": None, "operation_raw": None},
        }
    ]


def test_csv_cells(spark):
    lines = [
        "時間,左,右",
        " 0.5, +1E+2 ,-.5,9",
        "",
        "#,1,2,3,4,5",
        '"1","2,5",""',
        "NaN,１２.５,8.1A",
        "1e999,0x10,1f",
        "3.",
        "END",
    ]
    assert numbers(parse(spark, {"a.csv": make_csv_bytes(lines)})) == [
        (2, 0.5, 100.0, -0.5),
        (5, 1.0, None, None),
        (6, None, None, None),
        (7, None, None, None),
        (8, 3.0, None, None),
        (9, None, None, None),
    ]


def test_workbook_cells_and_footer(spark):
    shared_strings = [
        '<r><t>駅</t></r><r><t>名</t></r><rPh sb="0" eb="2"><t>エキメイ</t></rPh>',
        "<t> 試験 </t><rPh><t>シケン</t></rPh>",
    ]
    rows = [
        [("s", "<v>0</v>"), ("s", "<v>1</v>")],
        ["号車番号", 3.0],
        ["ドア番号", 1],
        ["番線"],
        HEADER,
        [0.05, None, " 7.5 ", "ignored"],
        [],
        [""],
        [("e", "<v>#N/A</v>"), ("b", "<v>1</v>"), ("str", "<f>A1</f><v>2</v>")],
        ["ドア番号", "０２"],
    ]
    parsed = parse(spark, {"a.xlsx": make_workbook_bytes(rows, shared_strings)})

    (preamble,) = collect_rows(extract_preambles(parsed))
    assert [
        preamble[name] for name in ("header_no", "station", "line", "car", "door")
    ] == [5, " 試験 ", "", "3", "０２"]
    assert numbers(parsed) == [
        (6, 0.05, None, 7.5),
        (9, None, None, 2.0),
        (10, None, None, None),
    ]


def test_invalid_files_are_rejected_with_first_failure_reason(spark):
    samples = generate_waveform(length=10)
    two_column_rows = [row[:2] for row in samples]
    files = {
        "unreadable.csv": b"7,6 \x81 \x85",
        "unreadable.xlsx": make_workbook_bytes([HEADER, *samples])[:200],
        "no_header.csv": b"",
        "no_header.xlsx": make_workbook_bytes([]),
        "no_data.csv": make_csv_bytes([HEADER, "# 1,2,3", " "]),
        "no_data.xlsx": make_workbook_bytes([HEADER, [""]]),
        "ragged.csv": make_csv_bytes([HEADER, two_column_rows[0], *samples]),
        "few_columns.csv": make_csv_bytes([HEADER, *two_column_rows]),
        "few_columns.xlsx": make_workbook_bytes([HEADER[:2], *two_column_rows]),
        "few_points.csv": make_csv_bytes([HEADER, *samples[:9], [1, "ERR", 1]]),
        "few_points.xlsx": make_workbook_bytes([HEADER, *samples[:9]]),
        "ten points.csv": make_csv_bytes([HEADER, *samples]),
        "one channel.xlsx": make_workbook_bytes([HEADER, *two_column_rows]),
    }
    parsed = parse(spark, files)
    extraction = Extraction(parsed)

    rejects = collect_rows(extraction.rejects())
    assert all(row["path"].split(".")[0] == row["reason"] for row in rejects)
    assert index_by_key(extraction.features(), "filename").keys() == {
        "ten points.csv",
        "one channel.xlsx",
    }
    assert tuple(extraction.counts().first()) == (13, 2, 11) and len(rejects) == 11
    assert points(parsed).where("path = 'ragged.csv'").isEmpty()


def test_right_channel_value_on_invalid_line_disables_left_channel_fallback(spark):
    single_channel_rows = [
        HEADER,
        *([t, left, ""] for t, left, _ in generate_waveform()),
    ]
    files = {
        "borrowed.csv": make_csv_bytes(single_channel_rows),
        "gaps.csv": make_csv_bytes([*single_channel_rows, ["", "", 5]]),
    }
    extracted = index_by_key(Extraction(parse(spark, files)).features(), "filename")

    assert (
        extracted["borrowed.csv"]["mean_current_right"]
        == extracted["borrowed.csv"]["mean_current_left"]
    )
    assert (
        extracted["gaps.csv"]["mean_current"] is None
        and extracted["gaps.csv"]["data_points"] == 40
    )


@pytest.mark.parametrize("folder_name", ["raw", "生 データ"])
def test_folder_scan_lists_all_recordings_non_recursively(spark, tmp_path, folder_name):
    folder = tmp_path / folder_name
    (folder / "year=2025").mkdir(parents=True)
    content = make_csv_bytes([HEADER, *generate_waveform()])
    expected_names = [
        "100% a (2).csv",
        "_no time.csv",
        "empty.csv",
        "~$lock.xlsx",
        "開動作.csv",
    ]
    for name in [
        *expected_names,
        ".hidden.csv",
        "upper.CSV",
        "a.csv.tmp",
        "year=2025/old.csv",
    ]:
        (folder / name).write_bytes(b"" if name == "empty.csv" else content)

    files = read_recording_files(spark, str(folder))
    assert {
        row["file_no"]: row["path"]
        for row in collect_rows(assign_processing_order(files))
    } == dict(enumerate(expected_names, 1))
    rejects = {
        row["path"]: row["reason"]
        for row in collect_rows(Extraction(parse_files(files)).rejects())
    }
    assert rejects == {"empty.csv": "no_header", "~$lock.xlsx": "unreadable"}


def test_archive_csv_points_match_stdlib_csv_reader(spark, tables):
    headers = index_by_key(ingest.csv_recording_headers(spark, tables), "path")
    expected = {}
    for file in run_sql(tables, "SELECT path, content FROM logger_files"):
        if header := headers.get(file["path"]):
            lines = [
                line.strip()
                for line in re.split(
                    "\r\n|\r|\n", file["content"].decode(header["encoding"])
                )
            ]
            data_lines = list(enumerate(lines, 1))[header["header_line"] :]
            rows = {
                line_no: next(csv.reader([line]))
                for line_no, line in data_lines
                if line and line[0] != "#"
            }
            if rows and max(map(len, rows.values())) == len(rows[min(rows)]):
                for line_no, cells in rows.items():
                    padded = [*cells, "", ""][:3]
                    expected[file["path"], line_no] = [
                        (
                            float(cell)
                            if re.fullmatch(r" *[-+]?[0-9.]+(E[-+][0-9]+)?", cell)
                            else None
                        )
                        for cell in padded
                    ]

    actual = index_by_key(ingest.csv_recording_points(spark, tables), "path", "line_no")
    assert (
        expected
        and {key: list(row.values())[2:] for key, row in actual.items()} == expected
    )


def test_every_archive_file_is_extracted_or_rejected(spark, tables):
    scanned = index_by_key(ingest.recording_folder_scan(spark, tables), "path")
    rejected = index_by_key(ingest.ingest_rejects(spark, tables), "path")
    extracted = index_by_key(jobs.extract_features_job(spark, tables), "filename")
    assert sorted([*rejected, *extracted]) == sorted(scanned)

    workbook_points = (
        ingest.workbook_recording_points(spark, tables).toPandas().sort_values("row_no")
    )
    headers = index_by_key(ingest.workbook_recording_headers(spark, tables), "path")
    complete_recordings = {
        path: rows
        for path, rows in workbook_points.groupby("path")
        if rows.notna().all(axis=None) and path in extracted
    }
    assert complete_recordings
    for path, rows in complete_recordings.items():
        expected = brute_force.compute_signal_features(
            rows[["t", "current_left", "current_right"]].to_numpy()
        )
        assert is_close({name: extracted[path][name] for name in expected}, expected)
        assert headers[path]["header_row"] < rows["row_no"].min()


def test_archive_ingestion_matches_reference_parser(spark, tables):
    scanned = index_by_key(ingest.recording_folder_scan(spark, tables), "path")
    contents = run_sql(tables, "SELECT path, content FROM logger_files")
    files = {
        file["path"]: plain_files.read(**file)
        for file in contents
        if file["path"] in scanned
    }

    headers = ingest.csv_recording_headers(spark, tables).drop("encoding")
    headers = headers.union(ingest.workbook_recording_headers(spark, tables))
    expected = [
        {"path": path, "header_line": f.header_no, **f.preamble}
        for path, f in files.items()
        if f.header_no
    ]
    assert_same_rows(headers, expected, ["path"])

    all_points = ingest.csv_recording_points(spark, tables).union(
        ingest.workbook_recording_points(spark, tables)
    )
    actual = {
        key: list(row.values())[2:]
        for key, row in index_by_key(all_points, "path", "line_no").items()
    }
    assert actual == {
        (path, line_no): point
        for path, f in files.items()
        for line_no, point in f.points.items()
    }

    expected = [
        {"path": path, "reason": f.reason} for path, f in files.items() if f.reason
    ]
    assert_same_rows(
        ingest.ingest_rejects(spark, tables).drop("size_bytes"), expected, ["path"]
    )

    valid_recordings = {
        path: list(f.points.values()) for path, f in files.items() if not f.reason
    }
    expected = [
        {"filename": path, **brute_force.compute_recording_features(rows)}
        for path, rows in valid_recordings.items()
    ]
    assert_same_rows(
        jobs.extract_features_job(spark, tables).select("filename", *FEATURES),
        expected,
        ["filename"],
    )
