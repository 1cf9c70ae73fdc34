"""DuckDB SQL for queries over historical scoring results."""

from doorpulse.queries.common_sql import (
    LABEL_COUNTS,
    label_of,
    finite_or_null,
    round_half_up,
)
from doorpulse.schemas import FEATURES

SCORE_OR_ZERO = f"coalesce({finite_or_null('score')}, 0)"
DISPLAY_SCORE = round_half_up(SCORE_OR_ZERO, 3)
BAR_PERCENT = (
    f"round(least({SCORE_OR_ZERO}, 1)::VARCHAR::DECIMAL(30, 22) * 100)::DOUBLE"
)
LABEL_OR_UNKNOWN = (
    "CASE WHEN label IN ('normal', 'warning', 'danger') THEN label ELSE 'unknown' END"
)
IS_INVALID_SCORE = "NOT coalesce(score BETWEEN 0 AND 1, false)"
IS_INVALID_LABEL = f"{LABEL_OR_UNKNOWN} = 'unknown'"

ALERT_ROWS = f"""
SELECT result_no, predicted_at, row_number() OVER (PARTITION BY predicted_at ORDER BY label, result_no) AS alert_no,
    label, recorded_at, car, door, coalesce(side, '') AS side, action, {DISPLAY_SCORE} AS score
FROM result_history WHERE label IN ('danger', 'warning')
"""

WORST_DOORS = """
WITH doors AS (
    SELECT predicted_at, car, door, max(score) AS top_score, count(*) AS n_danger,
        first(result_no ORDER BY score DESC, result_no) AS result_no
    FROM result_history WHERE label = 'danger' AND isfinite(score) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY predicted_at ORDER BY top_score DESC, result_no)::INT AS place
FROM doors QUALIFY place <= 3
"""

THRESHOLD_RELABEL = f"""
SELECT predicted_at, {LABEL_OR_UNKNOWN} AS old_label, {label_of(finite_or_null("score"), "0.40", "0.65")} AS new_label,
    count(*) AS n_results, count(DISTINCT (car, door)) AS n_doors
FROM result_history GROUP BY ALL
"""

LEVEL_AGREEMENT = f"""
WITH pairs AS (
    SELECT algorithm, list_filter(model_details, lambda entry: entry.name = 'individual_' || algorithm)[1] AS own,
        list_filter(model_details, lambda entry: entry.name = 'unified_' || algorithm)[1] AS pooled
    FROM (SELECT model_details, unnest(['isolation_forest', 'lof', 'one_class_svm']) AS algorithm FROM result_history))
SELECT algorithm, coalesce(own.label, 'unknown') AS individual_label,
    coalesce(pooled.label, 'unknown') AS unified_label,
    count(*) AS n_results, avg({finite_or_null("own.score")} - {finite_or_null("pooled.score")}) AS mean_gap
FROM pairs GROUP BY ALL
"""

RESULT_CHECKS = f"""
SELECT predicted_at, count(*) AS n_results, count(*) FILTER ({IS_INVALID_SCORE}) AS bad_scores,
    count(*) FILTER ({IS_INVALID_LABEL}) AS bad_labels, min(result_no) FILTER ({IS_INVALID_SCORE} OR {IS_INVALID_LABEL}) AS first_bad_no,
    count(*) FILTER (label = 'danger') / count(*) AS danger_rate,
    CASE WHEN danger_rate <= 0.5 THEN 'PASS' ELSE 'WARN' END AS danger_status, bad_scores + bad_labels = 0 AS ok
FROM result_history GROUP BY predicted_at
"""

FILTERED_RESULT_PAGE = """
SELECT row_number() OVER (ORDER BY result_no) AS position, result_no, recorded_at, car, door, side, action, score,
    label,
    count(*) OVER () AS n_matches, ceil(n_matches / 20)::BIGINT AS pages
FROM result_history WHERE action = '閉動作' AND car = '1' QUALIFY position BETWEEN 21 AND 40
"""

FILTER_OPTION_COUNTS = """
SELECT predicted_at, coalesce(a, '') AS action, coalesce(c, '') AS car, coalesce(l, '') AS label,
    coalesce(s, '') AS side,
    count(*) AS n_results, ceil(count(*) / 20)::BIGINT AS pages
FROM (SELECT predicted_at, action AS a, car AS c, label AS l, side AS s FROM result_history)
GROUP BY predicted_at, CUBE (a, c, l, s)
HAVING (grouping(a) = 1 OR a <> '') AND (grouping(c) = 1 OR c <> '')
    AND (grouping(l) = 1 OR l <> '') AND (grouping(s) = 1 OR s <> '')
"""

_CHART_POINT = f"""
    result_no, recorded_at, {SCORE_OR_ZERO} AS score,
    CASE WHEN label IN ('danger', 'warning') THEN label ELSE 'normal' END AS label"""

SCORE_TREND = f"""
SELECT predicted_at, row_number() OVER (PARTITION BY predicted_at ORDER BY result_no)::INT AS point_no, {_CHART_POINT}
FROM (SELECT * FROM result_history QUALIFY row_number() OVER (PARTITION BY predicted_at ORDER BY result_no DESC) <= 40)
"""

DOOR_SCORE_TREND = f"""
WITH newest AS (
    SELECT * FROM result_history
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY predicted_at DESC, result_no DESC) = 1),
charted AS (
    SELECT * FROM newest WHERE recorded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car, door, operation ORDER BY recorded_at DESC, result_no DESC) <= 40)
SELECT car, door, operation,
    row_number() OVER (PARTITION BY car, door, operation ORDER BY recorded_at, result_no)::INT AS point_no,
        {_CHART_POINT}
FROM charted
"""

RESULT_MODEL_DETAILS = f"""
WITH entries AS (
    SELECT result_no, generate_subscripts(model_details, 1)::INT AS entry_no, unnest(model_details, recursive := true)
    FROM result_history)
SELECT result_no, entry_no, source,
    CASE WHEN starts_with(name, source || '_') THEN name[len(source) + 2:] ELSE name END AS algorithm,
    {round_half_up(finite_or_null("score"), 3)} AS shown_score, {BAR_PERCENT} AS bar_percent,
    coalesce(nullif(label, ''), 'unknown') AS label
FROM entries
"""

RESULT_FEATURE_DETAILS = f"""
WITH entries AS (
    SELECT result_no, generate_subscripts(features, 1)::INT AS entry_no, unnest(features, recursive := true)
    FROM result_history)
SELECT result_no, entry_no, name AS feature, {round_half_up(finite_or_null("value"), 3)} AS shown_value,
    CASE WHEN isfinite(value) AND isfinite(mean) AND isfinite(std)
        THEN CASE WHEN std = 0 THEN 0 ELSE (value - mean) / std END END AS baseline_sigma
FROM entries LEFT JOIN stored_baseline ON name = stored_baseline.feature
"""

ALERT_CAUSES = f"""
WITH distances AS (
    SELECT result_no, predicted_at, car, door, label, feature, entry.value AS value,
        ({finite_or_null("entry.value")} - {finite_or_null("mean")}) / nullif({finite_or_null("std")}, 0) AS baseline_sigma
    FROM (SELECT *, unnest(features) AS entry FROM result_history WHERE label IN ('danger', 'warning'))
    JOIN stored_baseline ON entry.name = feature AND feature IN {FEATURES})
SELECT *, row_number() OVER (PARTITION BY result_no ORDER BY abs(baseline_sigma) DESC, feature, value)::INT AS place
FROM distances WHERE baseline_sigma IS NOT NULL QUALIFY place <= 3
"""

MORNING_NOTIFICATION_METRICS = f"""
WITH counts AS (SELECT predicted_at, {LABEL_COUNTS} FROM result_history GROUP BY predicted_at),
facts AS (
    SELECT predicted_at, unnest([1, 2, 3, 4]) AS fact_no, unnest(['総判定数', '正常', '要注意', '異常予兆']) AS title,
        unnest([total, normal, warning, danger])::VARCHAR AS value
    FROM counts
    UNION ALL
    SELECT predicted_at, 4 + row_number() OVER (PARTITION BY predicted_at ORDER BY result_no)::INT AS fact_no,
        car || '号車' || door || '番ドア', printf('スコア: %.3f', {DISPLAY_SCORE})
    FROM result_history WHERE label = 'danger' QUALIFY fact_no <= 7)
SELECT facts.*, CASE WHEN has_anomaly THEN '異常の予兆が検出されました' ELSE '異常なし（正常範囲内）' END AS status_text
FROM facts JOIN counts USING (predicted_at)
"""

FAILED_RESULT_CHECKS = f"""
SELECT predicted_at, result_no, result_id, 'score_in_range' AS check_name,
    coalesce(replace(replace(score::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity'), 'null') AS value
FROM result_history WHERE {IS_INVALID_SCORE}
UNION ALL
SELECT predicted_at, result_no, result_id, 'label_known', coalesce(label, 'null') FROM result_history WHERE {IS_INVALID_LABEL}
"""

DOOR_ALERT_EPISODES = f"""
WITH newest AS (
    SELECT *, coalesce(label IN ('warning', 'danger'), false) AS is_alert FROM result_history
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY predicted_at DESC, result_no DESC) = 1),
ordered AS (
    SELECT *, count(*) FILTER (NOT is_alert) OVER (PARTITION BY car, door, operation ORDER BY recorded_at, result_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS others_before
    FROM newest WHERE recorded_at IS NOT NULL)
SELECT car, door, operation,
    row_number() OVER (PARTITION BY car, door, operation ORDER BY others_before) AS episode_no,
    min(recorded_at) FILTER (is_alert) AS started_at, max(recorded_at) FILTER (is_alert) AS ended_at,
    count(*) FILTER (is_alert) AS n_alerts, count(*) FILTER (label = 'danger') AS n_danger,
    max({finite_or_null("score")}) FILTER (is_alert) AS top_score, max(recorded_at) FILTER (NOT is_alert) AS cleared_at
FROM ordered GROUP BY car, door, operation, others_before HAVING bool_or(is_alert)
"""
