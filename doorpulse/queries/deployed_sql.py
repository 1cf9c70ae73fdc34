"""DuckDB SQL for the queries that apply, compare and validate the deployed models."""

from doorpulse.queries.common_sql import (
    INDIVIDUAL_MODEL_ID,
    UNIFIED_MODEL_ID,
    unpivot_features,
    label_of,
    finite_or_null,
    round_half_up,
)
from doorpulse.queries.training_sql import GROUPED_HISTORY

_SCALED_VECTORS = f"""(
    SELECT model_id, row_id,
        list((coalesce(value, 0) - scaler.center[position]) / scaler.scale[position] ORDER BY position) AS query
    FROM {unpivot_features(GROUPED_HISTORY)} JOIN (SELECT model_id, scaler FROM model_store) USING (model_id)
    WHERE scaler IS NOT NULL GROUP BY ALL)"""


def _average_path_length(size: str) -> str:
    return f"""CASE WHEN {size} <= 2 THEN {size} - 1
        ELSE 2 * (ln({size} - 1) + 0.5772156649015329) - 2 * ({size} - 1) / {size} END"""


STORED_FOREST_DECISIONS = f"""
WITH RECURSIVE vectors AS MATERIALIZED {_SCALED_VECTORS},
trees AS (
    SELECT model_id, unnest(isolation_forest.trees) AS tree, unnest(range(len(isolation_forest.trees))) AS tree_no
    FROM model_store),
nodes AS MATERIALIZED (
    SELECT model_id, tree_no, unnest(range(len(tree.feature))) AS node, unnest(tree.feature) AS feature,
        unnest(tree.threshold) AS threshold, unnest(tree.low) AS low, unnest(tree.high) AS high,
            unnest(tree.size) AS size
    FROM trees),
walks AS (
    SELECT model_id, row_id, tree_no, node, 0 AS moves FROM vectors JOIN nodes USING (model_id) WHERE node = 0
    UNION ALL
    SELECT model_id, row_id, tree_no, CASE WHEN query[feature + 1] <= threshold THEN low ELSE high END, moves + 1
    FROM walks JOIN nodes USING (model_id, tree_no, node) JOIN vectors USING (model_id, row_id) WHERE feature >= 0),
paths AS (
    SELECT model_id, row_id, avg(moves + {_average_path_length("size")}) AS mean_path
    FROM walks JOIN nodes USING (model_id, tree_no, node) WHERE feature < 0 GROUP BY ALL)
SELECT row_id, model_id, mean_path,
    -CASE WHEN sample_size = 1 THEN 0.5 ELSE pow(2, -mean_path / {_average_path_length("sample_size")}) END - shift
        AS decision
FROM paths JOIN (SELECT model_id, isolation_forest.sample_size, isolation_forest.shift FROM model_store)
    USING (model_id)
"""

STORED_LOF_DECISIONS = f"""
WITH refs AS (SELECT model_id, lof.k, lof.shift, unnest(lof.refs) AS ref, unnest(range(len(lof.refs))) AS ref_no
    FROM model_store),
nearest AS (
    SELECT model_id, row_id, shift, ref.k_distance, ref.density, list_distance(query, ref.vector) AS distance
    FROM {_SCALED_VECTORS} JOIN refs USING (model_id)
    QUALIFY row_number() OVER (PARTITION BY model_id, row_id ORDER BY distance, ref_no) <= k)
SELECT row_id, model_id, avg(greatest(distance, k_distance)) AS mean_reach,
    avg(density) * (mean_reach + 1e-10) AS outlier_factor, -outlier_factor - min(shift) AS decision
FROM nearest GROUP BY row_id, model_id
"""

STORED_SVM_DECISIONS = f"""
WITH support AS (SELECT model_id, one_class_svm.gamma, one_class_svm.rho, unnest(one_class_svm.support) AS entry
    FROM model_store)
SELECT row_id, model_id, sum(entry.alpha * exp(-gamma * pow(list_distance(query, entry.vector), 2))) - min(rho)
    AS decision
FROM {_SCALED_VECTORS} JOIN support USING (model_id) GROUP BY row_id, model_id
"""

MODEL_SCORES = f"""
WITH decisions AS (
    SELECT row_id, model_id, 'isolation_forest' AS algorithm, decision FROM ({STORED_FOREST_DECISIONS})
    UNION ALL SELECT row_id, model_id, 'lof', decision FROM ({STORED_LOF_DECISIONS})
    UNION ALL SELECT row_id, model_id, 'one_class_svm', decision FROM ({STORED_SVM_DECISIONS})),
wanted AS (
    SELECT row_id, model_level, model_id, unnest(['isolation_forest', 'lof', 'one_class_svm']) AS algorithm
    FROM {GROUPED_HISTORY}),
mapped AS (
    SELECT wanted.*, decision,
        abs(decision - coalesce({finite_or_null("score_mean")}, 0)) / coalesce({finite_or_null("score_std")}, 1) AS z,
        CASE WHEN decision IS NULL THEN NULL WHEN n_samples IS NULL THEN least(1, greatest(0, 0.5 - 0.5 * decision))
            WHEN score_std = 0 THEN 0 ELSE 1 / (1 + exp(-0.5 * (z - 2))) END AS exact_score
    FROM wanted LEFT JOIN decisions USING (row_id, model_id, algorithm)
    LEFT JOIN stored_score_dists USING (model_id, algorithm))
SELECT row_id, model_level, algorithm, decision, {round_half_up("exact_score", 4)} AS score,
    {label_of("exact_score")} AS label
FROM mapped
"""

CALIBRATED_ENSEMBLE_SCORES = f"""
WITH scaled AS (
    SELECT row_id, scores.model_level, algorithm, score_std,
        CASE WHEN {finite_or_null("max_decision")} - {finite_or_null("min_decision")} >= 1e-9 AND isfinite(score_std)
            THEN 1 - (decision - min_decision) / (max_decision - min_decision) - {finite_or_null("score_mean")} END AS excess,
        CASE WHEN excess IS NULL THEN NULL WHEN score_std <= 0 THEN 0
            ELSE 1 / (1 + exp(-0.5 * (greatest(excess / score_std, 0) - 2))) END AS exact_score
    FROM ({MODEL_SCORES}) AS scores
    JOIN (SELECT row_id, model_level, model_id FROM {GROUPED_HISTORY}) USING (row_id, model_level)
    LEFT JOIN stored_score_dists USING (model_id, algorithm)
    LEFT JOIN stored_decision_ranges USING (model_id, algorithm)),
ensembles AS (
    SELECT row_id, count(score)::INT AS n_models, greatest(n_models, 1) AS n,
        coalesce(sum(round(score * 10000)), 0)::BIGINT AS units,
        list({{name: model_level || '_' || algorithm, score: score, label: label, source: model_level}}
            ORDER BY model_level, algorithm) AS model_details
    FROM (SELECT *, {round_half_up("exact_score", 4)} AS score, {label_of("exact_score")} AS label FROM scaled)
    GROUP BY row_id)
SELECT row_id, n_models, ((2 * units + n) // (2 * n)) / 10000 AS score,
    {label_of("units", "6000 * n", "8000 * n")} AS label, model_details
FROM ensembles
"""

MODEL_COVERAGE = f"""
WITH usable AS (
    SELECT model_id, len(list_filter([len(isolation_forest.trees), len(lof.refs), len(one_class_svm.support)],
        lambda size: size > 0))::INT AS n_usable
    FROM model_store WHERE scaler IS NOT NULL)
SELECT doors.*, coalesce(own.n_usable, 0) AS individual_models, coalesce(pooled.n_usable, 0) AS unified_models,
    CASE WHEN individual_models + unified_models = 6 THEN 'full' WHEN individual_models + unified_models = 0 THEN 'none'
        WHEN individual_models = 0 THEN 'unified_only' ELSE 'partial' END AS coverage
FROM (SELECT car, door, operation, count(*) AS n_recordings FROM feature_history GROUP BY ALL) AS doors
LEFT JOIN usable AS own ON own.model_id = {INDIVIDUAL_MODEL_ID} LEFT JOIN usable AS pooled ON pooled.model_id = {UNIFIED_MODEL_ID}
"""

MODEL_COMPARISON = f"""
SELECT row_number() OVER (ORDER BY model_level, model_id, algorithm) AS row_no,
    model_level, model_id, algorithm, score_mean, score_std,
    CASE WHEN model_level = 'individual' THEN score_p95 END AS threshold_warning,
    CASE WHEN model_level = 'individual' THEN score_p99 END AS threshold_danger,
    {finite_or_null("score_std")} IS NOT NULL
        AND row_number() OVER (ORDER BY {finite_or_null("score_std")} NULLS LAST, model_level, model_id, algorithm) = 1
            AS recommended
FROM stored_score_dists
"""

COMPARISON_BY_ALGORITHM = f"""
SELECT algorithm, model_level, count(*) AS n_models, sum(n_samples)::BIGINT AS n_samples,
    avg({finite_or_null("score_mean")}) AS mean_score, avg(std) AS mean_std, min(std) AS min_std, max(std) AS max_std,
    first(model_id ORDER BY std, model_id) FILTER (std IS NOT NULL) AS steadiest_model_id
FROM (SELECT *, {finite_or_null("score_std")} AS std FROM stored_score_dists) GROUP BY algorithm, model_level
"""

MODEL_STORE_CHECKS = """
WITH columns AS (
    SELECT model_id, model_level, unnest(['scaler', 'isolation_forest', 'lof', 'one_class_svm']) AS name,
        unnest([len(scaler.center), len(isolation_forest.trees), len(lof.refs), len(one_class_svm.support)]) AS size
    FROM model_store),
artifacts AS (SELECT * FROM columns WHERE size IS NOT NULL),
observed AS (
    SELECT 'not_empty' AS check_name, model_id || '/' || name AS subject, size AS observed, 'ERROR' AS failing
        FROM artifacts
    UNION ALL SELECT 'any_model', 'store', count(*), 'ERROR' FROM artifacts
    UNION ALL SELECT 'has_individual', 'store', count(*), 'WARN' FROM artifacts WHERE model_level = 'individual'
    UNION ALL SELECT 'has_unified', 'store', count(*), 'WARN' FROM artifacts WHERE model_level = 'unified')
SELECT check_name, subject, observed, CASE WHEN observed > 0 THEN 'PASS' ELSE failing END AS status FROM observed
"""

UNMODELLED_RECORDINGS = f"""
SELECT row_id, filename, recorded_at, station, line, car, door, operation
FROM feature_history JOIN ({MODEL_COVERAGE}) USING (car, door, operation) WHERE individual_models = 0
"""
