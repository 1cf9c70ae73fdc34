"""Builders for synthetic test data: logger files, samples and feature rows."""

import io
import zipfile
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorpulse.schemas import FEATURE_HISTORY, FEATURES, LOGGER_FILES, RESULTS

ARRIVAL_TIME = datetime(2026, 3, 9, 12)
PREAMBLE = [
    ["駅名", "試験"],
    ["番線", 1],
    ["号車番号", 2],
    ["ドア番号", 3],
    ["動作種別", "点検"],
]
HEADER = ["時間(s)", "左", "右"]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dict rows, filling missing fields with null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def generate_waveform(
    seed: int = 0, length: int = 40, strain: float = 1.0
) -> list[list[float]]:
    """Generate a single noisy pulse as rows of time, left current and right current."""
    rng = np.random.default_rng(seed)
    pulse = 6 + 200 * strain * np.sin(np.linspace(0, np.pi, length)) ** 4
    left = pulse + rng.normal(size=length)
    right = pulse + rng.normal(size=length)
    return np.round([np.arange(length) / 20, left, right], 2).T.tolist()


def make_csv_bytes(
    rows: Sequence[Sequence | str], encoding: str = "cp932", line_end: str = "\r\n"
) -> bytes:
    lines = (row if isinstance(row, str) else ",".join(map(str, row)) for row in rows)
    return "".join(line + line_end for line in lines).encode(encoding)


def make_workbook_bytes(
    rows: Sequence[Sequence], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an XLSX workbook with the rows in its first sheet, which is stored as sheet2.xml.

    Each cell is a number, a string, None for a missing cell, or a (cell type, XML content) tuple.
    """

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            value = ("inlineStr", f"<is><t>{escape(value)}</t></is>")
        cell_type, content = (
            value if isinstance(value, tuple) else ("n", f"<v>{value}</v>")
        )
        return f'<c r="{address}" t="{cell_type}">{content}</c>'

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        body = ""
        for row_no, row in enumerate(sheet_rows, 1):
            cells = (
                render_cell(f"{column}{row_no}", value)
                for column, value in zip("ABCDEF", row)
                if value is not None
            )
            body += f'<row r="{row_no}">{"".join(cells)}</row>' if row else ""
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{i}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'

    sheets_xml = '<sheets><sheet name="a" sheetId="2" r:id="r1"/><sheet name="b" sheetId="1" r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "s.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet([["駅名", "別のシート"], HEADER]),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/s.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def logger_files(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    rows = [
        {
            "path": path,
            "modified_at": ARRIVAL_TIME,
            "size_bytes": len(data),
            "content": data,
        }
        for path, data in files.items()
    ]
    return table(spark, rows, LOGGER_FILES)


def write_recordings(
    output_dir: Path, seeds: Sequence[int], strain: float = 1.0
) -> list[str]:
    """Write one recording per seed (door opening if even, closing if odd) and return the filenames."""
    output_dir.mkdir(parents=True, exist_ok=True)
    filenames = []
    for seed in seeds:
        recorded_at = datetime(2026, 3, 2) + timedelta(minutes=seed)
        rows = [*PREAMBLE, HEADER, *generate_waveform(seed, strain=strain)]
        filenames.append(
            f"{recorded_at:%Y%m%d%H%M%S}_試験 駅_{'閉動作' if seed % 2 else '開動作'}.{'csv' if seed % 5 else 'xlsx'}"
        )
        (output_dir / filenames[-1]).write_bytes(
            make_csv_bytes(rows) if seed % 5 else make_workbook_bytes(rows)
        )
    return filenames


def make_feature_rows(
    count: int, first_id: int = 0, seed: int = 0, **overrides: object
) -> list[dict]:
    """Generate feature rows for one door from four latent factors, approximating real data."""
    rng = np.random.default_rng(seed)
    loadings = np.random.default_rng(99).normal(size=(4, len(FEATURES)))
    values = (
        50
        + rng.normal(size=(count, 4)) @ loadings
        + 0.2 * rng.normal(size=(count, len(FEATURES)))
    )
    return [
        {
            "row_id": row_id,
            "run_date": date(2026, 1, 2),
            "recorded_at": datetime(2026, 1, 1) + timedelta(minutes=row_id),
            **{
                "station": "試験",
                "line": "1",
                "car": "1",
                "door": "1",
                "operation": "open",
                "filename": f"{row_id}.csv",
            },
            **dict(zip(FEATURES, row.tolist())),
            **{"duration": 10.95, "data_points": 220, "label": 0},
            **overrides,
        }
        for row_id, row in enumerate(values, first_id)
    ]


def make_edge_case_history() -> list[dict]:
    """Build a large door group with missing values and duplicates, plus tiny, constant and null-feature groups."""
    rows = make_feature_rows(500)
    for row, invalid_value in zip(rows[:9], [None, float("nan"), float("inf")] * 3):
        row["energy"] = invalid_value
    rows += [{**rows[20], "row_id": row_id} for row_id in range(500, 750)]
    rows += make_feature_rows(40, 1000, seed=1, door="2")
    rows += make_feature_rows(9, 1100, seed=2, door="3")
    rows += make_feature_rows(12, 1200, seed=3, door="4", skewness=None)
    rows += [
        {**rows[30], "row_id": row_id, "door": "5", "operation": "still"}
        for row_id in range(1300, 1311)
    ]
    return (
        rows
        + make_feature_rows(1, 1400, operation="試運転/低速")
        + make_feature_rows(2, 1500, seed=4, operation="")
    )


def features(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return table(spark, rows, FEATURE_HISTORY)


def results(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a results DataFrame numbered in input order. Rows default to the same door and run."""
    defaults = {
        "predicted_at": ARRIVAL_TIME,
        "result_id": "r",
        "car": "1",
        "door": "1",
        "operation": "open",
        "action": "開動作",
    }
    return table(
        spark,
        [
            {"result_no": result_no, **defaults, **row}
            for result_no, row in enumerate(rows, 1)
        ],
        RESULTS,
    )
