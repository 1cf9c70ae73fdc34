"""DuckDB SQL for the queries over raw files. The parsing queries have no SQL equivalent."""

RECORDING_FOLDER_SCAN = """
SELECT path, row_number() OVER (ORDER BY path) AS file_no,
    CASE WHEN path LIKE '%.csv' THEN 'csv' ELSE 'xlsx' END AS file_format, size_bytes, modified_at
FROM logger_files
WHERE (path LIKE '%.csv' OR path LIKE '%.xlsx') AND path NOT LIKE '%/%' AND path NOT LIKE '.%'
"""
