"""Column names and schemas for every table the library reads."""

from pyspark.sql import DataFrame

# Waveform features, in feature vector order.
FEATURES = (
    "mean_current",
    "std_current",
    "max_current",
    "min_current",
    "range_current",
    "p25_current",
    "p50_current",
    "p75_current",
    "duration",
    "data_points",
    "mean_diff",
    "max_diff",
    "energy",
    "rms_current",
    "skewness",
    "kurtosis",
    "mean_current_left",
    "mean_current_right",
    "max_current_left",
    "max_current_right",
)

READING_COLUMNS = ("t", "current_left", "current_right")
SITE_KEYS = ("station", "line")
DOOR_KEYS = (*SITE_KEYS, "car", "door")
MODEL_KEYS = ("car", "door", "operation")
LEVELS = ("individual", "unified")
ALGORITHMS = ("isolation_forest", "lof", "one_class_svm")
LABELS = ("normal", "warning", "danger")

# Features extracted from one recording. ``label`` is a placeholder for manual labelling.
FEATURE_ROW_TYPES = {
    "recorded_at": "timestamp_ntz",
    **dict.fromkeys((*DOOR_KEYS, "operation", "filename"), "string"),
    **{name: "bigint" if name == "data_points" else "double" for name in FEATURES},
    "label": "int",
}
FEATURE_HISTORY_TYPES = {"row_id": "bigint", "run_date": "date", **FEATURE_ROW_TYPES}


def get_available_features(df: DataFrame) -> list[str]:
    """Return the feature columns present in ``df``, in feature vector order."""
    columns = set(df.columns)
    return [name for name in FEATURES if name in columns]


def to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


FEATURE_HISTORY = to_ddl(FEATURE_HISTORY_TYPES)

LOGGER_FILES = (
    "path string, modified_at timestamp_ntz, size_bytes bigint, content binary"
)

RECORDINGS = """
    recording_id bigint, filename string, modified_at timestamp_ntz, station string, line string,
    car string, door string, datetime_raw string, operation_raw string"""

WAVEFORM_POINTS = """
    recording_id bigint, seq bigint, door_id bigint, t double, current_left double, current_right double"""

PLATFORM_DOORS = "door_id bigint, station string, line string, car string, door string"

RESULTS = """
    result_no bigint, predicted_at timestamp_ntz, result_id string, recorded_at timestamp_ntz,
    car string, door string, side string, operation string, action string, score double, label string,
    model_details array<struct<name: string, score: double, label: string, source: string>>,
    features array<struct<name: string, value: double>>"""

RUN_SUMMARY = """
    predicted_at timestamp_ntz, total bigint, normal bigint, warning bigint, danger bigint, has_anomaly boolean"""

COMPARISON_SUMMARY = """
    individual_groups bigint, unified_groups bigint, model_level string, model_id string, algorithm string,
    score_std double, recommendation string"""

CHECK_ROLLUP = "section string, total bigint, passed bigint, errors bigint, warnings bigint, ok boolean"

TRAINING_MARKER = "trained_at timestamp_ntz, n_samples bigint, individual_groups bigint, unified_groups bigint"

BASELINE = """
    feature string, mean double, std double, p25 double, p50 double, p75 double,
    min_value double, max_value double, n_samples bigint, created_at timestamp_ntz"""

SCORE_DISTRIBUTIONS = """
    model_id string, algorithm string, model_level string, n_samples bigint, feature_cols array<string>,
    score_mean double, score_std double, score_p95 double, score_p99 double, trained_at timestamp_ntz,
    decision_min double, decision_max double"""

DECISION_RANGES = (
    "model_id string, algorithm string, min_decision double, max_decision double"
)

SITE_DOCUMENTS = (
    "document_id bigint, station string, line string, path string, content binary"
)

ARTIFACT_TYPES = {
    "scaler": "struct<center: array<double>, scale: array<double>>",
    "isolation_forest": """struct<sample_size: int, shift: double, trees: array<struct<
        feature: array<int>, threshold: array<double>, low: array<int>, high: array<int>, size: array<int>>>>""",
    "lof": """struct<k: int, shift: double, approximate: boolean, refs: array<struct<
        vector: array<double>, k_distance: double, density: double, row_id: bigint>>>""",
    "one_class_svm": """struct<gamma: double, rho: double, support: array<struct<
        vector: array<double>, alpha: double>>>""",
}

# The array field holding each artifact's payload. An artifact is unusable if this array is empty.
ARTIFACT_CONTENT = {
    "scaler": "center",
    "isolation_forest": "trees",
    "lof": "refs",
    "one_class_svm": "support",
}

# A model's artifacts may be stored in one row or in separate rows. A detector too large for one row is
# split across rows keyed by ``part``. ``feature_cols`` is stored on the scaler's row; null means all features.
MODEL_STORE_TYPES = {
    "model_id": "string",
    "model_level": "string",
    **ARTIFACT_TYPES,
    "feature_cols": "array<string>",
    "part": "int",
}
MODEL_STORE = to_ddl(MODEL_STORE_TYPES)
