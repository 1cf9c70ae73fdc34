"""Decode batches of logger files into rows of cells on the executors.

Spark can neither decode cp932 nor unzip a workbook, so this step has to run in Python. Lines, fields and
numbers are then parsed by Arrow kernels over the whole batch. The rows are interpreted downstream in Spark.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorpulse.operators.spread.arrow import to_list_array, to_struct_array
from doorpulse.schemas import READING_COLUMNS
from doorpulse.sources.workbook import read_first_sheet

# ``rows`` holds the row number, the first three cells as numbers and the column count of every non-empty row;
# its arrays are null for an unreadable file. ``labels`` holds the first two cells of each row whose first cell
# could be a Japanese key.
DECODED_FILES_SCHEMA = """
    path string, modified_at timestamp_ntz, size_bytes bigint, encoding string,
    rows struct<
        seq: array<bigint>, t: array<double>, current_left: array<double>, current_right: array<double>,
        width: array<int>>,
    labels array<struct<seq: bigint, key: string, value: string>>"""

# Logger file encodings mapped to their Python codecs, in the order they are tried.
CODECS = {"cp932": "cp932", "utf-8": "utf-8-sig"}

_ASCII_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_QUOTED_FIELD = re.compile(r'(?<![^,])(?:"[^"]*")+')
_FILES_PER_BATCH = 256


def cut_files(
    batches: Iterator[pa.RecordBatch], with_numbers: bool = True
) -> Iterator[pa.RecordBatch]:
    """Decode ``LOGGER_FILES`` batches into ``DECODED_FILES_SCHEMA`` batches.

    If ``with_numbers`` is False, the reading arrays are null.
    """
    for batch in batches:
        is_workbook = pc.ends_with(batch["path"], ".xlsx")
        for parser, mask in (
            (_parse_workbook_batch, is_workbook),
            (_parse_csv_batch, pc.invert(is_workbook)),
        ):
            files = batch.filter(mask)
            for start in range(0, len(files), _FILES_PER_BATCH):
                chunk = files.slice(start, _FILES_PER_BATCH)
                metadata = {
                    name: chunk[name] for name in ("path", "modified_at", "size_bytes")
                }
                yield pa.record_batch(
                    metadata | parser(chunk["content"].to_pylist(), with_numbers)
                )


def _parse_csv_batch(
    contents: list[bytes | None], with_numbers: bool
) -> dict[str, pa.Array]:
    encodings, texts = zip(*map(_decode, contents))
    lines_by_file = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
    file_idx = lines_by_file.value_parent_indices().to_numpy()
    seq = np.arange(1, len(file_idx) + 1) - lines_by_file.offsets.to_numpy()[file_idx]
    lines = pc.utf8_trim_whitespace(lines_by_file.flatten())
    has_content = _to_numpy_mask(pc.not_equal(lines, "")) & ~_to_numpy_mask(
        pc.starts_with(lines, "#")
    )
    lines = lines.filter(has_content)
    file_idx = file_idx[has_content]
    seq = seq[has_content]

    # Preamble lines are split on every comma; quoting is only respected in data lines.
    is_label = ~_to_numpy_mask(pc.string_is_ascii(lines)) & _to_numpy_mask(
        pc.match_substring(lines, ",")
    )
    pairs = pc.split_pattern(
        lines.filter(is_label).cast(pa.string()), ",", max_splits=2
    )
    labels = to_struct_array(
        seq=seq[is_label],
        key=_get_cell(pairs, 0),
        value=pc.utf8_trim_whitespace(_get_cell(pairs, 1)),
    )
    cells = pc.split_pattern(_unquote(lines), ",")
    unreadable = [text is None for text in texts]
    return {
        "encoding": pa.array(encodings, pa.string()),
        "rows": _build_numeric_rows(
            seq, cells, cells.value_lengths(), file_idx, unreadable, with_numbers
        ),
        "labels": _group_by_file(labels, file_idx[is_label], unreadable),
    }


def _decode(content: bytes | None) -> tuple[str | None, str | None]:
    """Return the detected encoding and the decoded text, with line endings normalised to LF."""
    for encoding, codec in CODECS.items() if content is not None else ():
        try:
            return encoding, content.decode(codec).replace("\r\n", "\n").replace(
                "\r", "\n"
            )
        except UnicodeDecodeError:
            continue
    return None, None


def _unquote(lines: pa.Array) -> pa.Array:
    """Strip the quotes around fields. Embedded commas become semicolons, so those fields stay non-numeric."""
    has_quotes = pc.match_substring(lines, '"')
    texts = lines.filter(has_quotes).to_pylist()
    unquoted = [
        _QUOTED_FIELD.sub(lambda match: match[0][1:-1].replace(",", ";"), text)
        for text in texts
    ]
    return (
        pc.replace_with_mask(lines, has_quotes, pa.array(unquoted, lines.type))
        if unquoted
        else lines
    )


def _parse_workbook_batch(
    contents: list[bytes | None], with_numbers: bool
) -> dict[str, pa.Array]:
    sheets = [_try_read_workbook(content) for content in contents]
    row_type = pa.struct(
        {"seq": pa.int64(), "cells": pa.list_(pa.string()), "width": pa.int32()}
    )
    seq, cells, width = pa.array(
        [row for sheet in sheets for row in sheet or ()], row_type
    ).flatten()
    file_idx = np.repeat(np.arange(len(sheets)), [len(sheet or ()) for sheet in sheets])
    is_label = ~_to_numpy_mask(pc.string_is_ascii(_get_cell(cells, 0)))
    labels = to_struct_array(
        seq=seq, key=_get_cell(cells, 0), value=_get_cell(cells, 1)
    ).filter(is_label)
    unreadable = [sheet is None for sheet in sheets]
    return {
        "encoding": pa.nulls(len(sheets), pa.string()),
        "rows": _build_numeric_rows(
            seq, cells, width, file_idx, unreadable, with_numbers
        ),
        "labels": _group_by_file(labels, file_idx[is_label], unreadable),
    }


def _try_read_workbook(content: bytes | None) -> list | None:
    try:
        return read_first_sheet(content)
    except Exception:
        # Corrupt archives and XML raise many different exceptions, and one bad file must not fail the job.
        return None


def _build_numeric_rows(
    seq: np.ndarray | pa.Array,
    cells: pa.ListArray,
    width: pa.Array,
    file_idx: np.ndarray,
    unreadable: list[bool],
    with_numbers: bool,
) -> pa.StructArray:
    readings = dict.fromkeys(
        READING_COLUMNS, pa.nulls(len(unreadable), pa.list_(pa.float64()))
    )
    if with_numbers:
        readings = {
            name: _group_by_file(
                _parse_numbers(_get_cell(cells, i)), file_idx, unreadable
            )
            for i, name in enumerate(READING_COLUMNS)
        }
    return to_struct_array(
        seq=_group_by_file(seq, file_idx, unreadable),
        **readings,
        width=_group_by_file(width, file_idx, unreadable)
    )


def _get_cell(cells: pa.ListArray, index: int) -> pa.Array:
    """Return each row's cell at ``index``, or null if the row is too short."""
    offsets = cells.offsets.to_numpy()
    return cells.values.take(
        pa.array(offsets[:-1] + index, mask=np.diff(offsets) <= index)
    )


def _parse_numbers(texts: pa.Array) -> pa.Array:
    """Parse finite ASCII decimals with optional sign, exponent and surrounding spaces; anything else becomes NaN."""
    texts = pc.ascii_trim(texts, " ")
    numbers = pc.if_else(
        pc.match_substring_regex(texts, _ASCII_DECIMAL), texts, None
    ).cast(pa.float64())
    return pc.if_else(pc.is_finite(numbers), numbers, None).fill_null(np.nan)


def _to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _group_by_file(
    values: np.ndarray | pa.Array, file_idx: np.ndarray, unreadable: list[bool]
) -> pa.ListArray:
    return to_list_array(
        values, np.bincount(file_idx, minlength=len(unreadable)), is_null=unreadable
    )
