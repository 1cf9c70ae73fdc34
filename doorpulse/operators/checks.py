"""Data quality checks on features, models and results. Failures are returned as rows, never raised.

Each check row has a ``section``, a ``check_name``, the ``subject`` that was checked, a ``status`` of PASS, WARN
or ERROR, and a ``detail`` that is populated even when the check passes.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorpulse.functions.numeric import alias_columns, finite_or_null_array
from doorpulse.schemas import ARTIFACT_CONTENT, LABELS, LEVELS, get_available_features

PASS, WARN, ERROR = "PASS", "WARN", "ERROR"

REQUIRED_COLUMNS = ("car", "door", "operation", "recorded_at")
REQUIRED_OPERATIONS = ("open", "close")
MAX_MISSING_RATE = 0.10
MAX_DANGER_RATE = 0.50

# These checks are reported but do not affect whether a section passes.
ADVISORY_CHECKS = ("has_individual", "has_unified", "danger_rate")

RESULT_STATUS_SCHEMA = (
    "predicted_at timestamp_ntz, result_no bigint, result_id string, status string"
)


def _status(passed: Column, severity: str) -> Column:
    return F.when(passed, PASS).otherwise(severity)


def _build_check(
    name: str,
    passed: Column,
    severity: str,
    detail: Column,
    subject: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        (F.lit("table") if subject is None else subject).alias("subject"),
        _status(passed, severity).alias("status"),
        F.coalesce(detail.cast("string"), F.lit("null")).alias("detail"),
    )


def _explode_checks(df: DataFrame, section: str, *checks: Column) -> DataFrame:
    checks_df = df.select(F.array(*checks).alias("checks"))
    return checks_df.select(F.lit(section).alias("section"), F.inline_outer("checks"))


def _table_checks() -> list[Column]:
    return [
        _build_check("exists", F.lit(True), ERROR, F.lit("found")),
        _build_check("has_rows", F.count("*") > 0, ERROR, F.count("*")),
    ]


def _missing_rate(features: DataFrame) -> Column:
    numeric_cols = get_available_features(features) + [
        name for name in features.columns if name == "label"
    ]
    n_values = F.count("*") * len(numeric_cols)
    return F.try_divide(
        n_values - F.sum(F.size(F.array_compact(finite_or_null_array(numeric_cols)))),
        n_values,
    )


def _has_both_operations(features: DataFrame) -> Column:
    operation = F.col("operation") if "operation" in features.columns else F.lit(None)
    return reduce(
        and_, (F.count_if(operation == name) > 0 for name in REQUIRED_OPERATIONS)
    )


def find_missing_columns(
    features: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> list[str]:
    return [name for name in required if name not in features.columns]


def check_features(spark: SparkSession, features: DataFrame | None) -> DataFrame:
    """Validate a feature table. A missing table fails the ``exists`` check and skips the rest."""
    if features is None:
        return _explode_checks(
            spark.range(1),
            "features",
            _build_check("exists", F.lit(False), ERROR, F.lit("not found")),
        )
    missing_cols = find_missing_columns(features)
    missing_rate = _missing_rate(features)
    has_both = _has_both_operations(features)
    return _explode_checks(
        features,
        "features",
        *_table_checks(),
        _build_check(
            "has_columns",
            F.lit(not missing_cols),
            ERROR,
            F.lit(f"lacking: {', '.join(missing_cols) or 'none'}"),
        ),
        _build_check(
            "missing_share", missing_rate <= MAX_MISSING_RATE, WARN, missing_rate
        ),
        _build_check("both_operations", has_both, WARN, has_both),
    )


def check_snapshots(features: DataFrame) -> DataFrame:
    """Check a feature table's missing-value rate and required operations for each ``run_date``."""
    missing_rate = _missing_rate(features)
    return features.groupBy("run_date").agg(
        F.count("*").alias("n_rows"),
        missing_rate.alias("missing_share"),
        _status(missing_rate <= MAX_MISSING_RATE, WARN).alias("missing_status"),
        F.sort_array(F.collect_set("operation")).alias("operations"),
        _status(_has_both_operations(features), WARN).alias("operations_status"),
        ((missing_rate <= MAX_MISSING_RATE) & _has_both_operations(features)).alias(
            "ok"
        ),
    )


def inspect_models(models: DataFrame) -> DataFrame:
    """Check that each artifact is non-empty and both model levels have artifacts, reporting the ``observed`` count."""
    sizes = (
        F.when(
            F.col(name).isNotNull(),
            F.struct(
                F.lit(name).alias("name"), F.size(f"{name}.{content}").alias("size")
            ),
        )
        for name, content in ARTIFACT_CONTENT.items()
    )
    artifacts = (
        models.select(
            "model_id", "model_level", F.inline(F.array_compact(F.array(*sizes)))
        )
        .groupBy("model_level", F.concat_ws("/", "model_id", "name").alias("subject"))
        .agg(F.sum(F.greatest("size", F.lit(0))).alias("observed"))
    )
    counts = {"any_model": F.count("*")} | {
        f"has_{level}": F.count_if(F.col("model_level") == level) for level in LEVELS
    }
    totals = artifacts.agg(F.lit("store").alias("subject"), *alias_columns(counts))
    observations = artifacts.select(
        F.lit("not_empty").alias("check_name"), "subject", "observed"
    ).unionByName(totals.unpivot("subject", list(counts), "check_name", "observed"))
    status = (
        F.when(F.col("observed") > 0, PASS)
        .when(F.col("check_name").isin(*ADVISORY_CHECKS), WARN)
        .otherwise(ERROR)
    )
    return observations.withColumn("status", status)


def check_models(models: DataFrame) -> DataFrame:
    detail = F.col("observed").cast("string").alias("detail")
    return inspect_models(models).select(
        F.lit("models").alias("section"), "check_name", "subject", "status", detail
    )


def _is_score_in_range() -> Column:
    return F.coalesce(F.col("score").between(0, 1), F.lit(False))


def _is_label_valid() -> Column:
    return F.coalesce(F.col("label").isin(*LABELS), F.lit(False))


def _danger_rate() -> Column:
    return F.count_if(F.col("label") == "danger") / F.greatest(F.count("*"), F.lit(1))


def _row_checks() -> list[Column]:
    return [
        _build_check(
            "score_in_range",
            _is_score_in_range(),
            ERROR,
            F.col("score"),
            F.col("result_id"),
        ),
        _build_check(
            "label_known", _is_label_valid(), ERROR, F.col("label"), F.col("result_id")
        ),
    ]


def check_results(results: DataFrame) -> DataFrame:
    """Run the table-level checks and the row-level score and label checks on the results."""
    rate_check = _build_check(
        "danger_rate", _danger_rate() <= MAX_DANGER_RATE, WARN, _danger_rate()
    )
    table_checks = _explode_checks(results, "results", *_table_checks(), rate_check)
    return table_checks.unionByName(_explode_checks(results, "results", *_row_checks()))


def get_result_statuses(results: DataFrame) -> DataFrame:
    """Return one ``RESULT_STATUS_SCHEMA`` row per result, with status ERROR if its score or label is invalid."""
    status = F.when(_is_score_in_range() & _is_label_valid(), PASS).otherwise(ERROR)
    return results.select(
        "predicted_at", "result_no", "result_id", status.alias("status")
    )


def check_runs(results: DataFrame) -> DataFrame:
    """Aggregate the result checks for each scoring run."""
    is_invalid = ~(_is_score_in_range() & _is_label_valid())
    return results.groupBy("predicted_at").agg(
        F.count("*").alias("n_results"),
        F.count_if(~_is_score_in_range()).alias("bad_scores"),
        F.count_if(~_is_label_valid()).alias("bad_labels"),
        F.min(F.when(is_invalid, F.col("result_no"))).alias("first_bad_no"),
        _danger_rate().alias("danger_rate"),
        _status(_danger_rate() <= MAX_DANGER_RATE, WARN).alias("danger_status"),
        (~F.bool_or(is_invalid)).alias("ok"),
    )


def get_failed_result_checks(results: DataFrame) -> DataFrame:
    """Return each failed row-level check with the offending value."""
    checked = results.select(
        "predicted_at", "result_no", "result_id", F.inline(F.array(*_row_checks()))
    )
    failed = checked.filter(F.col("status") != PASS)
    return failed.select(
        "predicted_at",
        "result_no",
        "result_id",
        "check_name",
        F.col("detail").alias("value"),
    )


def rollup(checks: DataFrame) -> DataFrame:
    """Return status counts and a pass/fail flag for each section, plus a grand total row labelled ``all``."""
    status = F.col("status")
    totals = checks.rollup("section").agg(
        F.count("*").alias("total"),
        F.count_if(status == PASS).alias("passed"),
        F.count_if(status == ERROR).alias("errors"),
        F.count_if(status == WARN).alias("warnings"),
        F.bool_and((status == PASS) | F.col("check_name").isin(*ADVISORY_CHECKS)).alias(
            "ok"
        ),
    )
    return totals.fillna("all", ["section"])
