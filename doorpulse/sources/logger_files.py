"""Parse logger files: ``key,value`` rows, a header, then rows of time, left and right current.

Each file remains a single DataFrame row with array columns, so parsing requires no shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame

from doorpulse.cluster import ensure_min_partitions
from doorpulse.schemas import READING_COLUMNS
from doorpulse.sources.decoding import DECODED_FILES_SCHEMA, cut_files

# The substring a preamble key must contain to populate each field. Checked in order; the first match wins.
PREAMBLE_KEYWORDS = {
    "station": "駅名",
    "line": "番線",
    "car": "号車番号",
    "door": "ドア番号",
    "datetime_raw": "動作日時",
    "operation_raw": "動作種別",
}
HEADER_KEYWORD = "時間"

_POINT_COLUMNS = ("seq", *READING_COLUMNS)

# The column count comes from the first data row of a CSV file, or the widest row of a worksheet.
_COLUMN_COUNT_EXPR = "IF(is_csv, get(width, 0), array_max(rows.width))"
_PARSE_ERROR_EXPR = f"""CASE
    WHEN rows.seq IS NULL THEN 'unreadable'
    WHEN header_no IS NULL THEN 'no_header'
    WHEN size(seq) = 0 THEN 'no_data'
    WHEN array_max(width) > {_COLUMN_COUNT_EXPR} THEN 'ragged'
    WHEN {_COLUMN_COUNT_EXPR} < {len(READING_COLUMNS)} THEN 'few_columns' END"""


def parse_files(files: DataFrame, with_numbers: bool = True) -> DataFrame:
    """Parse logger files into one row per file, including malformed and unreadable files.

    Each row has ``path``, ``modified_at``, ``size_bytes``, ``encoding`` (CSV only), the header's row number
    ``header_no``, the preamble fields, and the first parse error, if any, in ``fault``. Data rows are returned as
    the arrays ``seq``, ``t``, ``current_left`` and ``current_right``, with NaN for unparseable cells.
    If only the preambles are needed, pass ``with_numbers=False``; the reading arrays are then null.
    """
    keywords = {**PREAMBLE_KEYWORDS, "header": HEADER_KEYWORD}
    when_clauses = " ".join(
        f"WHEN contains(label.key, '{keyword}') THEN '{name}'"
        for name, keyword in keywords.items()
    )
    labels_expr = f"transform(labels, label -> struct(label.seq, label.value, CASE {when_clauses} END AS field))"
    data_rows_template = "slice(rows.{0}, int(array_position(rows.seq, header_no)) + 1, size(rows.seq)) AS {0}"
    # A CSV preamble ends at the header, but a workbook may also have these fields in a footer below the data.
    field_predicate = "label.field = '{0}' AND (label.seq < header_no OR NOT is_csv)"
    last_value_template = (
        f"try_element_at(filter(labels, label -> {field_predicate}), -1).value AS {{0}}"
    )
    return (
        ensure_min_partitions(files)
        .mapInArrow(partial(cut_files, with_numbers=with_numbers), DECODED_FILES_SCHEMA)
        .selectExpr(
            "* EXCEPT (labels)",
            f"{labels_expr} AS labels",
            "encoding IS NOT NULL AS is_csv",
        )
        .selectExpr(
            "*",
            "get(filter(labels, label -> label.field = 'header'), 0).seq AS header_no",
        )
        .selectExpr("*", *map(data_rows_template.format, (*_POINT_COLUMNS, "width")))
        .selectExpr(
            *("path", "modified_at", "size_bytes", "encoding", "header_no"),
            *map(last_value_template.format, PREAMBLE_KEYWORDS),
            *_POINT_COLUMNS,
            f"{_PARSE_ERROR_EXPR} AS fault",
        )
    )


def extract_preambles(parsed_df: DataFrame) -> DataFrame:
    """Return the preamble fields of each file that has a header."""
    return parsed_df.filter("header_no IS NOT NULL").select(
        "path", "encoding", "header_no", *PREAMBLE_KEYWORDS
    )


def points(parsed_df: DataFrame) -> DataFrame:
    """Explode files into one row per sample, with null for unparseable values. Skip ragged files as unreliable."""
    samples = parsed_df.selectExpr(
        "path",
        f"inline(IF(fault <=> 'ragged', NULL, arrays_zip({', '.join(_POINT_COLUMNS)})))",
    )
    return samples.selectExpr(
        "path", "seq", *(f"nanvl({name}, NULL) AS {name}" for name in READING_COLUMNS)
    )
