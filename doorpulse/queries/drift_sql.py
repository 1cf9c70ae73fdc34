"""DuckDB SQL for the profile and drift queries."""

from doorpulse.queries.common_sql import unpivot_features, finite_or_null, round_half_up

UNPIVOTED_HISTORY = unpivot_features("feature_history")


def with_drift(means_sql: str, baseline_table: str = "stored_baseline") -> str:
    """Add ``baseline_mean``, ``drift_sigma`` and ``status`` to a query with ``feature`` and ``current_mean``."""
    return f"""(
        SELECT means.*, {finite_or_null("mean")} AS baseline_mean,
            CASE WHEN std = 0 THEN 0 ELSE abs(current_mean - baseline_mean) / {finite_or_null("std")} END AS drift_sigma,
            CASE WHEN drift_sigma > 3 THEN 'abnormal' WHEN drift_sigma > 2 THEN 'warning' ELSE 'normal' END AS status
        FROM ({means_sql}) AS means JOIN {baseline_table} USING (feature))"""


BASELINE_PROFILE = f"""
SELECT feature, count(*) AS n_samples, count(value) AS n_present, avg(value) AS mean, stddev_samp(value) AS std,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    min(value) AS min_value, max(value) AS max_value
FROM {UNPIVOTED_HISTORY} GROUP BY feature
"""

_OVERALL_MEANS = f"SELECT feature, avg(value) AS current_mean FROM {UNPIVOTED_HISTORY} GROUP BY feature"

BASELINE_DRIFT = f"""
SELECT feature, {round_half_up("baseline_mean", 4)} AS baseline_mean, {round_half_up("current_mean", 4)} AS current_mean,
    {round_half_up("drift_sigma", 4)} AS drift_sigma, status
FROM {with_drift(_OVERALL_MEANS)}
"""

_DOOR_MEANS = f"""
SELECT station, line, car, door, feature, count(value) AS n_present, avg(value) AS current_mean
FROM {UNPIVOTED_HISTORY} GROUP BY ALL"""

DOOR_DRIFT_ALERTS = f"SELECT * EXCLUDE (baseline_mean) FROM {with_drift(_DOOR_MEANS)} WHERE drift_sigma > 2"

_WEEKLY_MEANS = f"""
SELECT as_of, feature, count(*) AS n_samples, avg(value) AS current_mean
FROM generate_series(TIMESTAMP '2025-09-08 02:00', TIMESTAMP '2026-03-02 02:00', INTERVAL 7 DAY) AS weeks (as_of)
JOIN {UNPIVOTED_HISTORY} ON recorded_at >= as_of - INTERVAL 90 DAY AND recorded_at < as_of AND run_date <= as_of::DATE
GROUP BY ALL"""

WEEKLY_LOOKBACK_DRIFT = (
    f"SELECT * EXCLUDE (baseline_mean) FROM {with_drift(_WEEKLY_MEANS)}"
)

BASELINE_WRITE_ONCE = f"""
WITH first_profile AS (
    SELECT feature, count(*) AS n_samples, avg(value) AS mean,
        CASE WHEN count(value) > 1 AND min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS std
    FROM {UNPIVOTED_HISTORY} WHERE run_date < DATE '2025-10-01' GROUP BY feature)
SELECT feature, n_samples, baseline_mean, std AS baseline_std, current_mean, drift_sigma, status
FROM {with_drift(_OVERALL_MEANS, "first_profile")} JOIN first_profile USING (feature)
"""

DOOR_WEAR_TRENDS = f"""
WITH distances AS (
    SELECT station, line, car, door, operation, feature, floor(epoch(recorded_at)) / 86400 AS day,
        (value - {finite_or_null("mean")}) / nullif({finite_or_null("std")}, 0) AS sigma
    FROM {UNPIVOTED_HISTORY} JOIN stored_baseline USING (feature))
SELECT station, line, car, door, operation, feature, count(*) AS n_present,
    covar_pop(sigma, day) / var_pop(day) AS sigma_per_day,
    avg(sigma) + sigma_per_day * (max(day) - avg(day)) AS current_sigma,
    if(abs(current_sigma) > 3, 0, (3 * sign(sigma_per_day) - current_sigma) / sigma_per_day) AS days_to_abnormal
FROM distances WHERE sigma IS NOT NULL GROUP BY station, line, car, door, operation, feature
HAVING n_present >= 10 AND min(sigma) < max(sigma) AND min(day) < max(day)
    AND abs(corr(sigma, day)) * sqrt(n_present - 2) > 4 * sqrt(greatest(1 - corr(sigma, day) ** 2, 0))
"""
