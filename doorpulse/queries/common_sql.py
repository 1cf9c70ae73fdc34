"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from doorpulse.schemas import FEATURES

INDIVIDUAL_MODEL_ID = "('car' || car || '_door' || door || '_' || operation)"
UNIFIED_MODEL_ID = "('unified_' || operation)"


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def round_half_up(expr: str, decimals: int) -> str:
    """Return SQL that rounds half away from zero, based on the value's shortest decimal representation."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 22), {decimals})::VARCHAR::DOUBLE"


def label_of(score: str, warning: str = "0.60", danger: str = "0.80") -> str:
    return f"""CASE WHEN {score} IS NULL THEN 'unknown' WHEN {score} >= {danger} THEN 'danger'
        WHEN {score} >= {warning} THEN 'warning' ELSE 'normal' END"""


def unpivot_features(table: str, feature_names: tuple[str, ...] = FEATURES) -> str:
    """Return SQL that unpivots features into rows of 1-based ``position``, name and ``value`` (null if not finite)."""
    values = ", ".join(finite_or_null(f"{name}::DOUBLE") for name in feature_names)
    return f"""(
        SELECT * EXCLUDE ({", ".join(FEATURES)}), unnest(range(1, {len(feature_names) + 1})) AS position,
            unnest({list(feature_names)}) AS feature, unnest([{values}]) AS value
        FROM {table})"""


LABEL_COUNTS = """
    count(*) AS total,
    count(*) FILTER (coalesce(label, '') NOT IN ('warning', 'danger')) AS normal,
    count(*) FILTER (label = 'warning') AS warning,
    count(*) FILTER (label = 'danger') AS danger,
    count(*) FILTER (label = 'danger') > 0 AS has_anomaly"""
