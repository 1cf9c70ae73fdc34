"""DuckDB SQL for the training queries, using brute-force nearest neighbour search within each group."""

from doorpulse.queries.common_sql import (
    INDIVIDUAL_MODEL_ID,
    UNIFIED_MODEL_ID,
    unpivot_features,
    label_of,
    round_half_up,
)
from doorpulse.queries.waveforms_sql import RECORDING_IDENTITY, WAVEFORM_FEATURES
from doorpulse.schemas import FEATURES

GROUPED_HISTORY = f"""(
    SELECT *, unnest(['individual', 'unified']) AS model_level, unnest([{INDIVIDUAL_MODEL_ID}, {UNIFIED_MODEL_ID}]) AS model_id
    FROM feature_history)"""

_LAST_90_DAYS = """
    recorded_at >= TIMESTAMP '2026-03-02 02:00' - INTERVAL 90 DAY AND recorded_at < TIMESTAMP '2026-03-02 02:00'"""


def _individual_rows_sql(condition: str = "true") -> str:
    return f"(SELECT * FROM {GROUPED_HISTORY} WHERE model_level = 'individual' AND {condition})"


def _preprocessing_ctes(
    source_sql: str, feature_cols: tuple[str, ...] = FEATURES
) -> str:
    """Build the imputation, clipping and scaling CTEs, including ``clipped``, ``scalers`` and ``vectors``."""
    return f"""
    cells AS (
        SELECT *, count(*) OVER alike AS n_samples, quantile_cont(value, 0.5) OVER alike AS median,
            coalesce(value, median) AS filled
        FROM {unpivot_features(source_sql, feature_cols)} WINDOW alike AS (PARTITION BY model_id, feature)
        QUALIFY model_level = 'unified' OR n_samples >= 10),
    clipped AS (
        SELECT *, CASE WHEN min(filled) OVER alike < max(filled) OVER alike
            THEN stddev_samp(filled) OVER alike END AS std,
            avg(filled) OVER alike - 3 * std AS clip_low, avg(filled) OVER alike + 3 * std AS clip_high,
            CASE WHEN filled < clip_low THEN clip_low WHEN filled > clip_high THEN clip_high ELSE filled END AS held
        FROM cells WINDOW alike AS (PARTITION BY model_id, feature)),
    scalers AS MATERIALIZED (
        SELECT model_id, feature, count(*) AS n_samples, count(*) - count(value) AS n_missing, min(median) AS median,
            min(clip_low) AS clip_low, min(clip_high) AS clip_high, avg(held) AS center,
            CASE WHEN stddev_pop(held) < 1e-9 THEN 1 ELSE stddev_pop(held) END AS scale
        FROM clipped GROUP BY model_id, feature),
    vectors AS MATERIALIZED (
        SELECT model_level, model_id, row_id, list((held - center) / scale ORDER BY position) AS vector
        FROM clipped JOIN scalers USING (model_id, feature)
        WHERE model_id NOT IN (SELECT model_id FROM scalers WHERE median IS NULL) GROUP BY ALL)"""


def _nearest_neighbours_sql(query_table: str, condition: str = "true") -> str:
    return f"""(
        SELECT model_id, query.row_id, stored.row_id AS neighbour_id,
            list_distance(query.vector, stored.vector) AS distance,
            row_number() OVER (PARTITION BY model_id, query.row_id ORDER BY distance, neighbour_id)::INT AS neighbour_no
        FROM {query_table} AS query JOIN vectors AS stored USING (model_id)
        JOIN (SELECT model_id, least(20, count(*) - 1) AS k FROM vectors GROUP BY ALL) USING (model_id)
        WHERE {condition} QUALIFY neighbour_no <= k)"""


_NEIGHBOURS_EXCLUDING_SELF = _nearest_neighbours_sql(
    "vectors", "query.row_id <> stored.row_id"
)


def _novelty_factors_sql(query_table: str) -> str:
    return f"""(
        SELECT model_id, edges.row_id, arg_min(neighbour_id, neighbour_no) AS nearest_row_id,
            avg(density) * (avg(greatest(distance, k_distance)) + 1e-10) AS factor, -factor - min(shift) AS decision
        FROM {_nearest_neighbours_sql(query_table)} AS edges
        JOIN (SELECT * RENAME (row_id AS neighbour_id) FROM fitted) USING (model_id, neighbour_id)
        GROUP BY model_id, edges.row_id)"""


_LOF_CTES = f"""
    others AS MATERIALIZED {_NEIGHBOURS_EXCLUDING_SELF},
    radii AS (SELECT model_id, row_id AS neighbour_id, max(distance) AS k_distance
        FROM others GROUP BY model_id, row_id),
    densities AS MATERIALIZED (
        SELECT model_id, row_id, count(*)::INT AS k, max(distance) AS k_distance,
            1 / (1e-10 + avg(greatest(distance, radii.k_distance))) AS density
        FROM others JOIN radii USING (model_id, neighbour_id) GROUP BY model_id, row_id),
    around AS (
        SELECT model_id, row_id, avg(density) AS mean_density
        FROM others JOIN (SELECT model_id, row_id AS neighbour_id, density FROM densities)
            USING (model_id, neighbour_id)
        GROUP BY model_id, row_id),
    fitted AS MATERIALIZED (
        SELECT densities.*, mean_density / density AS outlier_factor,
            quantile_cont(-outlier_factor, {{contamination}}) OVER (PARTITION BY model_id) AS shift
        FROM densities JOIN around USING (model_id, row_id)),
    scored AS (
        SELECT *, min(decision) OVER model AS least, max(decision) OVER model - least AS span,
            CASE WHEN span < 1e-9 THEN 0 ELSE 1 - (decision - least) / span END AS score
        FROM {_novelty_factors_sql("vectors")} WINDOW model AS (PARTITION BY model_id)),
    distributions AS (
        SELECT model_id, count(*) AS n_samples, avg(score) AS score_mean, stddev_pop(score) AS score_std,
            quantile_cont(score, 0.95) AS score_p95, quantile_cont(score, 0.99) AS score_p99,
            min(least) AS least, min(span) AS span
        FROM scored GROUP BY model_id)"""


def _lof(
    source_sql: str,
    feature_cols: tuple[str, ...] = FEATURES,
    contamination: float = 0.01,
) -> str:
    """Build the preprocessing and LOF CTEs, ending with ``fitted``, ``scored`` and ``distributions``."""
    return f"{_preprocessing_ctes(source_sql, feature_cols)}, {_LOF_CTES.format(contamination=contamination)}"


def _novelty_decisions_cte(source_sql: str) -> str:
    """Build the ``judged`` CTE, which adds each row's LOF decision value (null if its group has no model)."""
    return f"""
    unseen AS (
        SELECT model_id, row_id, list((coalesce(value, 0) - center) / scale ORDER BY position) AS vector
        FROM {unpivot_features(source_sql)} JOIN scalers USING (model_id, feature) SEMI JOIN vectors
            USING (model_id) GROUP BY ALL),
    judged AS (SELECT * FROM {source_sql} LEFT JOIN {_novelty_factors_sql("unseen")} USING (model_id, row_id))"""


MODEL_GROUPS = f"""
SELECT model_level, model_id, count(*) AS n_samples, min(recorded_at) AS first_recorded_at,
    max(recorded_at) AS last_recorded_at, model_level = 'unified' OR count(*) >= 10 AS eligible
FROM {GROUPED_HISTORY} GROUP BY model_level, model_id
"""

TRAINING_LOOKBACK = f"""
SELECT row_id, recorded_at, model_id, count(*) OVER (PARTITION BY model_id) AS group_rows, group_rows >= 10 AS eligible
FROM {_individual_rows_sql(_LAST_90_DAYS)}
"""

FIT_STATUS = f"""
WITH per_feature AS (
    SELECT model_level, model_id, position, feature, count(*) AS n_samples, count(value) AS n_present
    FROM {unpivot_features(GROUPED_HISTORY)} GROUP BY ALL),
per_group AS (
    SELECT model_level, model_id, n_samples,
        coalesce(list(feature ORDER BY position) FILTER (n_present = 0), []) AS missing_features
    FROM per_feature GROUP BY ALL)
SELECT *, CASE WHEN model_level = 'individual' AND n_samples < 10 THEN 'skipped'
    WHEN len(missing_features) > 0 THEN 'missing_feature'
    WHEN algorithm = 'lof' AND n_samples = 1 THEN 'too_few_rows' ELSE 'ok' END AS status
FROM (SELECT *, unnest(['isolation_forest', 'lof', 'one_class_svm']) AS algorithm FROM per_group)
"""

_CLIPPED_COLUMNS = ", ".join(
    f"max(held) FILTER (feature = '{name}') AS {name}" for name in FEATURES
)

IMPUTE_AND_CLIP = f"WITH {_preprocessing_ctes(GROUPED_HISTORY)} SELECT model_id, row_id, {_CLIPPED_COLUMNS} FROM clipped GROUP BY ALL"

GROUP_SCALERS = f"WITH {_preprocessing_ctes(GROUPED_HISTORY)} SELECT * FROM scalers"

SCALED_TRAINING_VECTORS = (
    f"WITH {_preprocessing_ctes(GROUPED_HISTORY)} SELECT * FROM vectors"
)

NEAREST_NEIGHBOURS = f"WITH {_preprocessing_ctes(_individual_rows_sql())} SELECT * FROM {_NEIGHBOURS_EXCLUDING_SELF}"

LOF_FIT = f"WITH {_lof(GROUPED_HISTORY)} SELECT * FROM fitted"

LOF_TRAINING_SCORES = (
    f"WITH {_lof(GROUPED_HISTORY)} SELECT model_id, row_id, decision, score FROM scored"
)

LOF_SCORE_DISTRIBUTIONS = (
    f"WITH {_lof(GROUPED_HISTORY)} SELECT * EXCLUDE (least, span) FROM distributions"
)

_SAMPLED_ROWS = f"""(
    SELECT *, unnest(['individual', 'unified']) AS model_level, unnest([{INDIVIDUAL_MODEL_ID}, {UNIFIED_MODEL_ID}]) AS model_id
    FROM (
        SELECT features.*, recording_id AS row_id, coalesce(car, 'unknown') AS car, coalesce(door, 'unknown') AS door,
            coalesce(operation, 'unknown') AS operation
        FROM ({WAVEFORM_FEATURES}) AS features LEFT JOIN ({RECORDING_IDENTITY}) USING (recording_id)))"""

_TWO_SIDED_SCORE = """
    CASE WHEN score_std = 0 THEN 0 ELSE 1 / (1 + exp(-0.5 * (abs(decision - score_mean) / score_std - 2))) END"""

SAMPLED_LOF_SCORES = f"""
WITH {_lof(GROUPED_HISTORY)}, {_novelty_decisions_cte(_SAMPLED_ROWS)}
SELECT recording_id, car, door, operation, max(score) FILTER (model_level = 'individual') AS individual_lof,
    max(score) FILTER (model_level = 'unified') AS unified_lof
FROM (SELECT *, {round_half_up(_TWO_SIDED_SCORE, 4)} AS score FROM judged LEFT JOIN distributions USING (model_id))
GROUP BY ALL
"""

_COMBINED_FEATURES = tuple(
    name for name in FEATURES if not name.endswith(("_left", "_right"))
)

CONFIGURED_TRAINING = f"""
WITH {_lof(_individual_rows_sql(_LAST_90_DAYS), _COMBINED_FEATURES, 0.02)}
SELECT * EXCLUDE (least, span), 'lof' AS algorithm, {list(_COMBINED_FEATURES)} AS feature_cols
FROM distributions JOIN (SELECT DISTINCT model_id, shift FROM fitted) USING (model_id)
"""

_HOLDOUT_CTES = f"""
    {_lof(_individual_rows_sql("recorded_at < TIMESTAMP '2026-02-01'"))},
    {_novelty_decisions_cte(_individual_rows_sql("recorded_at >= TIMESTAMP '2026-02-01'"))}"""

LOF_NOVELTY_SCORES = f"""
WITH {_HOLDOUT_CTES} SELECT row_id, model_id, nearest_row_id, factor AS outlier_factor, decision FROM judged
"""

CALIBRATED_NOVELTY_LABELS = f"""
WITH {_HOLDOUT_CTES}
SELECT row_id, model_id, CASE WHEN span >= 1e-9 THEN 1 - (decision - least) / span END AS normalised,
    CASE WHEN normalised IS NOT NULL
        THEN 1 / (1 + exp(-0.5 * (greatest(0, (normalised - score_mean) / score_std) - 2))) END AS score,
    {label_of("score")} AS label, {label_of("normalised", "score_p95 - 1e-9", "score_p99 - 1e-9")} AS model_label
FROM judged LEFT JOIN distributions USING (model_id)
"""


def _weekly_window_sql(start_offset_days: int, end_offset_days: int) -> str:
    return f"""(
        SELECT * REPLACE (as_of || model_id AS model_id), model_id AS door_model
        FROM generate_series(TIMESTAMP '2025-12-01 02:00', TIMESTAMP '2026-02-23 02:00', INTERVAL 7 DAY)
            AS weeks (as_of)
        JOIN {_individual_rows_sql()} ON recorded_at >= as_of + to_days({start_offset_days})
            AND recorded_at < as_of + to_days({end_offset_days}))"""


WEEKLY_RETRAIN_BACKTEST = f"""
WITH {_lof(_weekly_window_sql(-90, 0))}, {_novelty_decisions_cte(_weekly_window_sql(0, 7))}
SELECT as_of, door_model AS model_id, coalesce(min(n_train), 0) AS n_train, count(*) AS n_scored,
    sum((decision < -1e-9)::INT)::BIGINT AS n_outliers, quantile_cont(factor, 0.5) AS median_factor
FROM judged LEFT JOIN (SELECT model_id, count(*) AS n_train FROM {_weekly_window_sql(-90, 0)} GROUP BY ALL) USING (model_id)
GROUP BY as_of, door_model
"""

TRAINING_MARKER = f"""
SELECT (SELECT count(*) FROM feature_history) AS n_samples,
    count(*) FILTER (eligible AND model_level = 'individual') AS individual_groups,
    count(*) FILTER (eligible AND model_level = 'unified') AS unified_groups
FROM ({MODEL_GROUPS})
"""
