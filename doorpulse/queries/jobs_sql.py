"""DuckDB SQL for the expected output of the batch jobs."""

from doorpulse.queries.common_sql import LABEL_COUNTS, label_of, round_half_up
from doorpulse.queries.deployed_sql import (
    MODEL_COMPARISON,
    MODEL_SCORES,
    MODEL_STORE_CHECKS,
)
from doorpulse.queries.drift_sql import UNPIVOTED_HISTORY
from doorpulse.queries.results_sql import (
    IS_INVALID_LABEL,
    IS_INVALID_SCORE,
    BAR_PERCENT,
    LABEL_OR_UNKNOWN,
    DISPLAY_SCORE,
)

SCORED_RECORDINGS = f"""
WITH ensembles AS (
    SELECT row_id, greatest(count(score), 1) AS n, coalesce(sum(round(score * 10000)), 0)::BIGINT AS units,
        list({{name: model_level || '_' || algorithm, score: score, label: label, source: model_level}}
            ORDER BY model_level, algorithm) AS model_details
    FROM ({MODEL_SCORES}) GROUP BY row_id),
listed AS (
    SELECT row_id, list({{name: feature, value: {round_half_up("value", 4)}}} ORDER BY position) AS features
    FROM {UNPIVOTED_HISTORY} WHERE value IS NOT NULL GROUP BY row_id)
SELECT row_id, concat_ws('_', strftime(recorded_at, '%Y-%m-%d %H:%M:%S'), car, door, operation) AS result_id,
    recorded_at, car, door, operation,
    CASE operation WHEN 'open' THEN '開動作' WHEN 'close' THEN '閉動作' ELSE operation END AS action,
    ((2 * units + n) // (2 * n)) / 10000 AS score, {label_of("units", "6000 * n", "8000 * n")} AS label,
    model_details, features
FROM feature_history JOIN ensembles USING (row_id) JOIN listed USING (row_id)
"""

_MISSING_SHARE = "(count(*) - count(value)) / (21 * count(DISTINCT row_id))"
_BOTH_OPERATIONS = "list_has_all(list(DISTINCT operation), ['open', 'close'])"

FEATURE_CHECKS = f"""
SELECT run_date, count(DISTINCT row_id) AS n_rows, {_MISSING_SHARE} AS missing_share,
    CASE WHEN missing_share <= 0.1 THEN 'PASS' ELSE 'WARN' END AS missing_status,
    list_sort(list(DISTINCT operation)) AS operations,
    CASE WHEN {_BOTH_OPERATIONS} THEN 'PASS' ELSE 'WARN' END AS operations_status,
    missing_status = 'PASS' AND operations_status = 'PASS' AS ok
FROM {UNPIVOTED_HISTORY} GROUP BY run_date
"""

VALIDATION_ROLLUP = f"""
WITH checks (section, passed, failing, decisive) AS (
    SELECT 'features', unnest([true, count(*) > 0, true]), 'ERROR', true FROM feature_history
    UNION ALL SELECT 'features', unnest([{_MISSING_SHARE} <= 0.1, {_BOTH_OPERATIONS}]), 'WARN', true
        FROM {UNPIVOTED_HISTORY}
    UNION ALL SELECT 'models', status = 'PASS', status, check_name NOT LIKE 'has%' FROM ({MODEL_STORE_CHECKS})
    UNION ALL SELECT 'results', unnest([true, count(*) > 0]), 'ERROR', true FROM result_history
    UNION ALL SELECT 'results', NOT unnest([{IS_INVALID_SCORE}, {IS_INVALID_LABEL}]), 'ERROR', true FROM result_history
    UNION ALL SELECT 'results', 2 * count(*) FILTER (label = 'danger') <= count(*), 'WARN', false FROM result_history)
SELECT coalesce(section, 'all') AS section, count(*) AS total, count(*) FILTER (checks.passed) AS passed,
    count(*) FILTER (NOT checks.passed AND failing = 'ERROR') AS errors,
    count(*) FILTER (NOT checks.passed AND failing = 'WARN') AS warnings, bool_and(checks.passed OR NOT decisive) AS ok
FROM checks GROUP BY ROLLUP (checks.section)
"""

MORNING_NOTICES = f"""
SELECT predicted_at, {LABEL_COUNTS}, CASE WHEN has_anomaly THEN '【異常予兆あり】' ELSE '【正常】' END AS subject_prefix,
    coalesce(list({{car: car, door: door, score: {DISPLAY_SCORE}}} ORDER BY result_no) FILTER (label = 'danger'), [])[:3]
        AS first_dangers
FROM result_history GROUP BY predicted_at
"""

RETRAIN_NOTICE = f"""
WITH counts AS (
    SELECT count(DISTINCT model_id) FILTER (model_level = 'individual') AS individual_groups,
        count(DISTINCT model_id) FILTER (model_level = 'unified') AS unified_groups
    FROM stored_score_dists)
SELECT counts.*, model_level, model_id, algorithm, score_std,
    coalesce(printf('推奨: %s / %s （score_std=%.4f が最小で最も安定）',
        CASE model_level WHEN 'individual' THEN '個別モデル' ELSE '統合モデル' END, algorithm, {round_half_up("score_std", 4)}),
        'データ不足のため推奨不可') AS recommendation
FROM counts LEFT JOIN ({MODEL_COMPARISON}) ON recommended
"""

DASHBOARD_LIST = f"""
SELECT result_no, predicted_at, row_number() OVER (PARTITION BY predicted_at ORDER BY result_no) AS position,
    ceil(position / 20)::BIGINT AS page, ceil(count(*) OVER (PARTITION BY predicted_at) / 20)::BIGINT AS pages,
    coalesce(strftime(recorded_at, '%Y-%m-%d %H:%M:%S'), '-') AS shown_time, car, door, side, action,
    {DISPLAY_SCORE} AS shown_score, {BAR_PERCENT} AS bar_percent, {LABEL_OR_UNKNOWN} AS badge
FROM result_history
"""
