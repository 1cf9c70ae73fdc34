"""Read the first sheet of an ``.xlsx`` workbook (ECMA-376) with the standard library."""

import io
import posixpath
import zipfile
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Time, left current and right current; later columns only count towards a row's width.
MAX_READ_COLUMNS = 3


def read_first_sheet(content: bytes) -> list[tuple[int, list[str], int]]:
    """Return the first sheet's non-empty rows as (row number, text of the leading cells, last non-empty column)."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_part = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, workbook_part)
        sheet_entry = ElementTree.fromstring(package.read(workbook_part)).find(
            "{*}sheets/{*}sheet"
        )
        relationship_id = next(
            value for name, value in sheet_entry.attrib.items() if name.endswith("}id")
        )
        sheet = ElementTree.fromstring(package.read(parts[relationship_id]))
        string_items = (
            ElementTree.fromstring(package.read(parts["sharedStrings"]))
            if "sharedStrings" in parts
            else []
        )

    namespace = sheet.tag[: sheet.tag.find("}") + 1]
    shared_strings = [_extract_rich_text(item, namespace) for item in string_items]
    value_tag = f"{namespace}v"
    column_numbers = {"A": 1, "B": 2, "C": 3}
    rows, row_no = [], 0
    for row in sheet.iter(f"{namespace}row"):
        row_no = int(row.get("r", row_no + 1))
        cells = [""] * MAX_READ_COLUMNS
        column = 0
        width = 0
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            column = (
                column_numbers.get(letters)
                or _parse_column_number(letters)
                or column + 1
            )
            text = cell.findtext(value_tag)
            cell_type = cell.get("t", "n")
            if cell_type != "n":
                text = _extract_cell_text(
                    cell, cell_type, text, shared_strings, namespace
                )
            elif text and (number := float(text)).is_integer():
                text = str(int(number))
            if text:
                width = column if column > width else width
                if column <= MAX_READ_COLUMNS:
                    cells[column - 1] = text
        if width:
            rows.append((row_no, cells, width))
    return sorted(rows)


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both ID and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.get("Target"))
        ).lstrip("/")
        targets[relationship.get("Id")] = targets[
            relationship.get("Type").rpartition("/")[2]
        ] = target
    return targets


def _parse_column_number(letters: str) -> int:
    """Convert column letters such as ``AB`` to a 1-based index. Return 0 for an empty string."""
    column = 0
    for letter in letters:
        column = column * 26 + ord(letter) - ord("A") + 1
    return column


def _extract_rich_text(item: Element, namespace: str) -> str:
    """Concatenate plain text and rich text runs, skipping the phonetic guides found in Japanese workbooks."""
    elements = [item, *item.findall(f"{namespace}r")]
    return "".join(element.findtext(f"{namespace}t", "") for element in elements)


def _extract_cell_text(
    cell: Element,
    cell_type: str,
    value: str | None,
    shared_strings: list[str],
    namespace: str,
) -> str | None:
    """Return the text of a non-numeric cell."""
    if cell_type == "inlineStr":
        return "".join(
            _extract_rich_text(item, namespace)
            for item in cell.findall(f"{namespace}is")
        )
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "b":
        return str(value == "1")
    return value
