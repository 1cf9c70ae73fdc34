"""A slow, simple reference parser for a single logger file, used to validate the distributed parser."""

import csv
import io
import math
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from doorpulse.sources.logger_files import HEADER_KEYWORD, PREAMBLE_KEYWORDS


@dataclass
class PlainFile:
    """A parsed logger file. ``points`` maps each line or row number below the header to its time and two currents."""

    reason: str | None = None
    header_no: int | None = None
    preamble: dict = field(default_factory=lambda: dict.fromkeys(PREAMBLE_KEYWORDS))
    points: dict = field(default_factory=dict)

    def note(self, row_no: int, key: str, value: str) -> None:
        if name := next(
            (name for name, keyword in PREAMBLE_KEYWORDS.items() if keyword in key),
            None,
        ):
            self.preamble[name] = value
        elif HEADER_KEYWORD in key and self.header_no is None:
            self.header_no = row_no

    def finish(self, rows: dict[int, list[str]], n_columns: int) -> "PlainFile":
        self.points = {
            row_no: [_parse_number(cell) for cell in [*cells, "", ""][:3]]
            for row_no, cells in rows.items()
        }
        rejection_checks = {
            "no_header": self.header_no is None,
            "no_data": not rows,
            "ragged": any(len(cells) > n_columns for cells in rows.values()),
            "few_columns": n_columns < 3,
            "few_points": sum(None not in point[:2] for point in self.points.values())
            < 10,
        }
        self.reason = next(
            (name for name, failed in rejection_checks.items() if failed), None
        )
        if self.reason == "ragged":
            self.points = {}
        return self


def read(path: str, content: bytes) -> PlainFile:
    try:
        return _read_csv(content) if path.endswith(".csv") else _read_workbook(content)
    except (UnicodeDecodeError, zipfile.BadZipFile, zlib.error, KeyError, ExpatError):
        return PlainFile("unreadable")


def _parse_number(text: str) -> float | None:
    is_decimal = re.fullmatch(
        r" *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *", text
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def _read_csv(content: bytes) -> PlainFile:
    try:
        text = content.decode("cp932")
    except UnicodeDecodeError:
        text = content.decode("utf-8-sig")
    parsed, rows = PlainFile(), {}
    for line_no, line in enumerate(map(str.strip, re.split("\r\n|\r|\n", text)), 1):
        if not line or line.startswith("#"):
            continue
        if parsed.header_no:
            rows[line_no] = next(csv.reader([line]))
        elif "," in line:
            parsed.note(line_no, line.split(",")[0], line.split(",")[1].strip())
    return parsed.finish(rows, len(rows[min(rows)]) if rows else 0)


def _read_workbook(content: bytes) -> PlainFile:
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(package.read(f"xl/{part}")).getElementsByTagName(tag)

    def extract_text(element: minidom.Element, tag: str) -> str:
        matches = [
            descendant
            for descendant in element.getElementsByTagName(tag)
            if descendant.parentNode.tagName != "rPh"
        ]
        return "".join(node.data for match in matches for node in match.childNodes)

    relationships = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    target = relationships[
        find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    has_shared_strings = "xl/sharedStrings.xml" in package.namelist()
    shared_strings = (
        [extract_text(item, "t") for item in find_elements("sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )

    sheet = {}
    for cell in find_elements(target.removeprefix("/xl/"), "c"):
        text = (
            shared_strings[int(extract_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else extract_text(cell, "v")
        )
        if text := text or extract_text(cell, "t"):
            address = cell.getAttribute("r")
            cells = sheet.setdefault(int(address[1:]), [])
            is_number = cell.getAttribute("t") in ("", "n")
            cells += [""] * (ord(address[0]) - ord("A") - len(cells)) + [
                text.removesuffix(".0") if is_number else text
            ]
    parsed = PlainFile()
    for row_no, cells in sheet.items():
        parsed.note(row_no, *[*cells, ""][:2])
    rows = {
        row_no: cells
        for row_no, cells in sheet.items()
        if parsed.header_no and row_no > parsed.header_no
    }
    return parsed.finish(rows, max(map(len, sheet.values()), default=0))
