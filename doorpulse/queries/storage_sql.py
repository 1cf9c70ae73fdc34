"""DuckDB SQL for the storage round-trip queries."""

FEATURE_SNAPSHOTS = """
SELECT run_date, count(*) AS n_rows, count(DISTINCT filename) AS n_files, min(recorded_at) AS first_recorded_at,
    max(recorded_at) AS last_recorded_at, run_date = max(run_date) OVER () AS is_latest
FROM feature_history GROUP BY run_date
"""

FEATURE_CSV_ROUNDTRIP = "SELECT * EXCLUDE (run_date) FROM feature_history"

FEATURE_TABLE_UPSERT = """
SELECT *, min(run_date) OVER (PARTITION BY filename) AS first_run_date
FROM feature_history QUALIFY row_number() OVER (PARTITION BY filename ORDER BY run_date DESC, row_id DESC) = 1
"""

RESULTS_JSON_ROUNDTRIP = "SELECT * FROM result_history"
