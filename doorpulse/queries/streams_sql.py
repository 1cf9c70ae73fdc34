"""DuckDB SQL for the streaming jobs' sink tables after all input has been processed."""

from doorpulse.queries.common_sql import LABEL_COUNTS
from doorpulse.queries.drift_sql import UNPIVOTED_HISTORY, with_drift
from doorpulse.queries.jobs_sql import SCORED_RECORDINGS
from doorpulse.queries.storage_sql import FEATURE_TABLE_UPSERT

LATEST_PREDICTIONS = f"""
SELECT filename, row_id, run_date, result_id, score, scored.label
FROM ({FEATURE_TABLE_UPSERT}) JOIN ({SCORED_RECORDINGS}) AS scored USING (row_id)
"""

DAILY_LABEL_COUNTS = f"""
SELECT recorded_at::DATE AS recorded_on, {LABEL_COUNTS}, danger / total AS danger_rate
FROM result_history WHERE recorded_at IS NOT NULL GROUP BY recorded_on
"""

_DAILY_MEANS = f"""
SELECT recorded_at::DATE AS recorded_on, feature, count(value) AS n_present, avg(value) AS current_mean
FROM {UNPIVOTED_HISTORY} GROUP BY ALL"""

DAILY_DRIFT = f"SELECT * EXCLUDE (baseline_mean) FROM {with_drift(_DAILY_MEANS)}"

FIRST_ALERTS = """
SELECT result_id, label, result_no, predicted_at, car, door, action, score,
    count(*) OVER (PARTITION BY result_id, label) AS n_reports
FROM result_history WHERE label IN ('danger', 'warning')
QUALIFY row_number() OVER (PARTITION BY result_id, label ORDER BY predicted_at, result_no) = 1
"""

DOOR_STATUS = """
SELECT car, door, operation, result_no, recorded_at, score, label, count(*) OVER own AS n_results,
    count(*) FILTER (label = 'danger') OVER own AS n_danger,
    max(recorded_at) FILTER (label = 'danger') OVER own AS last_danger_at
FROM result_history WHERE recorded_at IS NOT NULL WINDOW own AS (PARTITION BY car, door, operation)
QUALIFY row_number() OVER (own ORDER BY recorded_at DESC, predicted_at DESC, result_no DESC) = 1
"""
