"""DuckDB SQL for the expected contents of the exported files."""

from doorpulse.queries.common_sql import finite_or_null
from doorpulse.queries.deployed_sql import MODEL_COMPARISON
from doorpulse.queries.drift_sql import BASELINE_DRIFT, BASELINE_PROFILE
from doorpulse.queries.results_sql import IS_INVALID_LABEL, IS_INVALID_SCORE
from doorpulse.schemas import FEATURES

BASELINE_DOCUMENT_VALUES = f"""
SELECT '/created_at' AS location, '2026-03-02T02:00:00' AS text_value, NULL::DOUBLE AS number_value
UNION ALL SELECT '/n_samples', NULL, count(*) FROM feature_history
UNION ALL SELECT '/feature_cols/' || unnest(range({len(FEATURES)})), unnest({list(FEATURES)}), NULL
UNION ALL SELECT '/stats/' || feature || '/' || unnest(['mean', 'std', 'p25', 'p50', 'p75', 'min', 'max']), NULL,
    unnest([mean, std, p25, p50, p75, min_value, max_value])
FROM ({BASELINE_PROFILE})
"""

SPREADSHEET_RECORDS = f"""
SELECT 'baseline_drift.csv' AS file_name,
    row_number() OVER (ORDER BY list_position({list(FEATURES)}, feature)) AS record_no, 'EFBBBF' AS first_bytes,
    ['feature', 'baseline_mean', 'current_mean', 'drift_sigma', 'status'] AS header,
    [feature, CASE status WHEN 'normal' THEN '正常' WHEN 'warning' THEN '警告' ELSE '異常' END] AS texts,
    list_transform([baseline_mean, current_mean, drift_sigma], lambda number: {finite_or_null("number")}) AS numbers
FROM ({BASELINE_DRIFT})
UNION ALL
SELECT 'model_comparison.csv', row_no, 'EFBBBF',
    ['type', 'model_id', 'algorithm', 'score_mean', 'score_std', 'threshold_warning', 'threshold_danger'],
    [CASE model_level WHEN 'individual' THEN '個別モデル' ELSE '統合モデル' END, model_id, algorithm],
    list_transform([score_mean, score_std, threshold_warning, threshold_danger], lambda number: {finite_or_null("number")})
FROM ({MODEL_COMPARISON})
"""

LATEST_OUTPUTS = f"""
WITH newest AS (SELECT * FROM result_history QUALIFY predicted_at = max(predicted_at) OVER ())
SELECT 'features' AS output, run_date::TIMESTAMP AS run_at, row_id AS record_no, filename AS subject,
    NULL::VARCHAR AS status
FROM feature_history WHERE run_date = (SELECT max(run_date) FROM feature_history)
UNION ALL SELECT 'results', predicted_at, result_no, result_id, label FROM newest
UNION ALL SELECT 'validation', predicted_at, result_no, result_id,
    CASE WHEN ({IS_INVALID_SCORE}) OR ({IS_INVALID_LABEL}) THEN 'ERROR' ELSE 'PASS' END
FROM newest
"""
