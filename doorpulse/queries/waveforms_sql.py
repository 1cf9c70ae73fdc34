"""DuckDB SQL for the waveform queries."""

from doorpulse.queries.common_sql import (
    INDIVIDUAL_MODEL_ID,
    UNIFIED_MODEL_ID,
    finite_or_null,
)

RECORDING_IDENTITY = f"""
WITH named AS (SELECT *, string_split(filename, '/')[-1] AS name, split_part(name, '_', 1) AS digits FROM recordings),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]{{14}}')
        THEN try_strptime(digits, '%Y%m%d%H%M%S') END AS named_at
    FROM named),
described AS (
    SELECT recording_id, coalesce(named_at, modified_at) AS recorded_at, named_at IS NOT NULL AS time_from_name,
        coalesce(station, 'unknown') AS station, coalesce(line, 'unknown') AS line,
        coalesce(car, 'unknown') AS car, coalesce(door, 'unknown') AS door,
        CASE WHEN contains(name, '開動作') THEN 'open' WHEN contains(name, '閉動作') THEN 'close'
            ELSE coalesce(operation_raw, 'unknown') END AS operation
    FROM timed)
SELECT *, {INDIVIDUAL_MODEL_ID} AS individual_model_id, {UNIFIED_MODEL_ID} AS unified_model_id FROM described
"""

DOOR_REPORTING_COVERAGE = f"""
SELECT station, line, car, door, door_id, count(recording_id) AS n_recordings,
    count(*) FILTER (operation = 'open') AS n_open, count(*) FILTER (operation = 'close') AS n_close,
    max(recorded_at) AS last_recorded_at,
    CASE WHEN door_id IS NULL THEN 'unregistered' WHEN n_recordings = 0 THEN 'silent'
        WHEN n_open = 0 OR n_close = 0 THEN 'incomplete' ELSE 'reporting' END AS status
FROM platform_doors FULL JOIN ({RECORDING_IDENTITY}) USING (station, line, car, door)
GROUP BY station, line, car, door, door_id
"""

_SAMPLES = f"""(
    SELECT recording_id, seq, door_id, {finite_or_null("t")} AS t, {finite_or_null("current_left")} AS current_left,
        {finite_or_null("current_right")} AS current_right, count(*) AS copies
    FROM waveform_points GROUP BY ALL)"""

_CLEAN_POINTS = f"""(
    WITH flagged AS (SELECT *, count(current_right) OVER (PARTITION BY recording_id) = 0 AS right_from_left
        FROM {_SAMPLES}),
    valid AS (
        SELECT * REPLACE (CASE WHEN right_from_left THEN current_left ELSE current_right END AS current_right)
        FROM flagged WHERE t IS NOT NULL AND current_left IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY recording_id) >= 10)
    SELECT *, row_number() OVER by_seq AS point_no, (current_left + current_right) / 2 AS combined,
        combined - lag(combined) OVER by_seq AS step,
        CASE WHEN t < 0 OR t >= 11 THEN 'outside' WHEN t < 0.78 THEN 'idle' WHEN t < 1 THEN 'startup'
            WHEN t < 2.75 THEN 'steady' WHEN t < 3.3 THEN 'decel' WHEN t < 4.15 THEN 'bounce'
            WHEN t < 4.35 THEN 'lock' ELSE 'after' END AS phase
    FROM valid WINDOW by_seq AS (PARTITION BY recording_id ORDER BY seq))"""

CLEAN_WAVEFORM_POINTS = f"""
SELECT recording_id, seq, point_no, t, current_left, current_right, right_from_left, combined, step
FROM {_CLEAN_POINTS}
"""


def _null_if_incomplete_sql(**feature_exprs: str) -> str:
    return ", ".join(
        f"CASE WHEN count(x) = count(*) THEN {expr} END AS {name}"
        for name, expr in feature_exprs.items()
    )


_SIGNAL_FEATURES = _null_if_incomplete_sql(
    mean_current="avg(x)",
    std_current="stddev_pop(x)",
    max_current="max(x)",
    min_current="min(x)",
    p50_current="quantile_cont(x, 0.5)",
    rms_current="sqrt(avg(x * x))",
    energy="sum(x * x)",
    mean_diff="avg(abs(step))",
    max_diff="max(abs(step))",
)

_ADDITIONAL_FEATURES = _null_if_incomplete_sql(
    range_current="max(x) - min(x)",
    p25_current="quantile_cont(x, 0.25)",
    p75_current="quantile_cont(x, 0.75)",
    mean_current_right="avg(current_right)",
    max_current_right="max(current_right)",
)

WAVEFORM_FEATURES = f"""
SELECT recording_id, {_SIGNAL_FEATURES}, {_ADDITIONAL_FEATURES},
    arg_max(t, seq) - arg_min(t, seq) AS duration, count(*) AS data_points,
    CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(centred) END AS skewness,
    CASE WHEN count(x) < 4 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE kurtosis(centred) END AS kurtosis,
    avg(current_left) AS mean_current_left, max(current_left) AS max_current_left
FROM (SELECT *, combined AS x, x - avg(x) OVER (PARTITION BY recording_id) AS centred FROM {_CLEAN_POINTS})
GROUP BY recording_id
"""

SIDE_FEATURES = f"""
WITH sides AS (SELECT *, unnest(['left', 'right']) AS side, unnest([current_left, current_right]) AS x
    FROM {_CLEAN_POINTS})
SELECT recording_id, side, side = 'right' AND bool_or(right_from_left) AS borrowed, count(*) AS data_points,
    {_SIGNAL_FEATURES}
FROM (SELECT * REPLACE (x - lag(x) OVER (PARTITION BY recording_id, side ORDER BY seq) AS step) FROM sides)
GROUP BY recording_id, side
"""

WAVEFORM_QUALITY_BY_DOOR = f"""
WITH per_recording AS (
    SELECT door_id, count(*) AS n, sum(copies - 1) AS surplus, count(t + current_left) AS n_valid,
        CASE WHEN n_valid < 10 THEN 'too_short' WHEN count(current_right) = 0 THEN 'one_channel'
            WHEN count(t + current_left + current_right) < n_valid THEN 'right_gaps' ELSE 'complete' END AS kind
    FROM {_SAMPLES} GROUP BY door_id, recording_id)
SELECT door_id, sum(n)::BIGINT AS n_samples, sum(surplus)::BIGINT AS repeated_rows,
    sum(n - n_valid)::BIGINT AS invalid_samples, count(*) AS n_recordings,
    count(*) FILTER (kind = 'too_short') AS too_short, count(*) FILTER (kind = 'one_channel') AS one_channel,
    count(*) FILTER (kind = 'right_gaps') AS right_gaps, count(*) FILTER (kind = 'complete') AS complete
FROM per_recording GROUP BY door_id
"""

PHASE_STATISTICS = f"""
SELECT recording_id, phase, count(*) AS n_samples, min(seq) AS first_seq, max(seq) AS last_seq,
    avg(combined) AS mean_current, max(combined) AS max_current, stddev_pop(combined) AS std_current
FROM {_CLEAN_POINTS} GROUP BY recording_id, phase
"""

_PHASE_COLUMNS = ", ".join(
    f"{aggregate}(combined) FILTER (phase = '{phase}') AS {phase}_{name}"
    for phase in ("idle", "startup", "steady", "decel", "bounce", "lock", "after")
    for name, aggregate in (("mean", "avg"), ("max", "max"), ("std", "stddev_pop"))
)

PHASE_FEATURE_TABLE = f"""
SELECT recording_id, {_PHASE_COLUMNS}, decel_max / nullif(decel_mean, 0) AS decel_spike_ratio
FROM {_CLEAN_POINTS} GROUP BY recording_id
"""

DOOR_POINTS = f"""
SELECT points.*, coalesce(operation, 'unknown') AS operation
FROM {_CLEAN_POINTS} AS points LEFT JOIN ({RECORDING_IDENTITY}) USING (recording_id)
"""

DOOR_PHASE_PROFILE = f"""
SELECT door_id, operation, phase, station, count(DISTINCT recording_id) AS n_recordings, count(*) AS n_samples,
    avg(current_left) AS mean_left, avg(current_right) AS mean_right,
    quantile_cont(combined, 0.5) AS p50_current, quantile_cont(combined, 0.95) AS p95_current
FROM ({DOOR_POINTS}) LEFT JOIN platform_doors USING (door_id) GROUP BY ALL
"""

WAVEFORM_DEVIATIONS = f"""
WITH gaps AS (
    SELECT *, combined - quantile_cont(combined, 0.5) OVER (PARTITION BY door_id, operation, floor(20 * t + 0.5)) AS gap
    FROM ({DOOR_POINTS}) WHERE combined IS NOT NULL AND t >= 0 AND t < 11),
peaks AS (SELECT *, abs(gap) >= max(abs(gap)) OVER (PARTITION BY recording_id, door_id) - 1e-9 AS is_peak FROM gaps)
SELECT recording_id, door_id, operation, count(*) AS n_samples, avg(gap) AS mean_gap, sqrt(avg(gap * gap)) AS rms_gap,
    min(seq) FILTER (is_peak) AS peak_seq, arg_min(t, seq) FILTER (is_peak) AS peak_t,
    arg_min(gap, seq) FILTER (is_peak) AS peak_gap
FROM peaks GROUP BY recording_id, door_id, operation
"""
