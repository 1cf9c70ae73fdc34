"""Feature profiling and detection of drift in feature means against a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.functions.numeric import (
    alias_columns,
    finite_or_null,
    finite_or_null_sql,
)
from doorpulse.functions.times import WeeklySchedule
from doorpulse.operators.spread.quantiles import exact_quantiles
from doorpulse.schemas import DOOR_KEYS, FEATURES, SITE_KEYS, get_available_features

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Drift thresholds for the warning and abnormal statuses, in baseline standard deviations.
WARNING_SIGMA = 2.0
ABNORMAL_SIGMA = 3.0

# Status display labels for the spreadsheet report.
STATUS_NAMES = {"normal": "正常", "warning": "警告", "abnormal": "異常"}

# Minimum number of recordings and slope t-statistic for a trend to be reported.
MIN_TREND_ROWS = 10
MIN_TREND_T_STATISTIC = 4.0

_PROFILE_COLUMNS = ("n_present", "mean", "std", *QUARTILES, "min_value", "max_value")


def profile(features: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation, exact quartiles, min and max of each feature's finite values."""
    n_samples = features.count()
    feature_names = _names(features).withColumn(
        "n_samples", F.lit(n_samples).cast("bigint")
    )
    summary = exact_quantiles(
        _unpivot_features(features),
        ["position"],
        "value",
        QUARTILES,
        _summary_aggregates(),
        n_samples,
        sizes=feature_names,
    )
    return _include_all_features(feature_names, summary).select(
        "feature", "n_samples", *_PROFILE_COLUMNS
    )


def approximate_profile(features: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute a single-pass ``profile``, approximating quartiles to a relative rank error of at most ``rank_error``."""
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    aggregates = _summary_aggregates() | {
        name: approx_quartiles[index] for index, name in enumerate(QUARTILES)
    }
    summary = (
        _unpivot_features(features).groupBy("position").agg(*alias_columns(aggregates))
    )
    return _include_all_features(_names(features), summary).select(
        "feature", *_PROFILE_COLUMNS
    )


def _unpivot_features(features: DataFrame) -> DataFrame:
    feature_array = F.array(*get_available_features(features)).cast("array<double>")
    return features.select(
        F.posexplode(feature_array).alias("position", "value")
    ).withColumn("value", finite_or_null("value"))


def _names(features: DataFrame) -> DataFrame:
    return features.sparkSession.tvf.posexplode(
        F.lit(get_available_features(features))
    ).toDF("position", "feature")


def _include_all_features(feature_names: DataFrame, summary: DataFrame) -> DataFrame:
    """Ensure every feature has a summary row, even when the input table is empty."""
    return feature_names.join(summary, "position", "left").fillna(0, ["n_present"])


def _summary_aggregates() -> dict[str, Column]:
    return {
        "n_present": F.count("value"),
        "mean": F.avg("value"),
        "std": F.stddev_samp("value"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }


def compute_feature_sums(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count and the count and sum of finite values per group and feature.

    These are returned as ``n_samples``, ``n_present`` and ``total``. The table is aggregated in wide
    format, so only the aggregates are unpivoted. Also supports streaming DataFrames.
    """
    value_exprs = {
        name: finite_or_null_sql(f"double({name})")
        for name in get_available_features(features)
    }
    struct_args = ", ".join(
        f"'{name}', count({expr}), sum({expr})" for name, expr in value_exprs.items()
    )
    wide = features.groupBy(*keys).agg(
        F.count("*").alias("n_samples"), F.expr(f"struct({struct_args}) AS cells")
    )
    return wide.selectExpr(
        *keys,
        "n_samples",
        f"stack({len(value_exprs)}, cells.*) AS (feature, n_present, total)",
    )


def get_baseline_stats(baseline: DataFrame) -> DataFrame:
    """Return ``baseline_mean`` and ``baseline_std`` per ``feature``: at most 20 rows, as each feature appears once."""
    return baseline.filter(f"feature IN {FEATURES}").select(
        "feature",
        finite_or_null("mean").alias("baseline_mean"),
        finite_or_null("std").alias("baseline_std"),
    )


def with_baseline(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``baseline_mean`` and ``baseline_std``, dropping rows whose ``feature`` is not in the baseline."""
    return df.join(F.broadcast(get_baseline_stats(baseline)), "feature")


def with_z_scores(values: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``sigma``, the z-score of ``value`` against its ``feature`` baseline, dropping rows where it is undefined."""
    z_score = F.try_divide(
        finite_or_null("value") - F.col("baseline_mean"), "baseline_std"
    )
    return (
        with_baseline(values, baseline)
        .withColumn("sigma", z_score)
        .filter("sigma IS NOT NULL")
    )


def measure_drift(sums: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add both means, ``drift_sigma`` and ``status`` to ``compute_feature_sums`` rows for features in the baseline."""
    return _with_drift(with_baseline(sums, baseline))


def _with_drift(sums: DataFrame) -> DataFrame:
    mean_shift = F.abs(F.col("current_mean") - F.col("baseline_mean"))
    sigma = F.col("drift_sigma")
    status = (
        F.when(sigma > ABNORMAL_SIGMA, "abnormal")
        .when(sigma > WARNING_SIGMA, "warning")
        .otherwise("normal")
    )
    return (
        sums.withColumn("current_mean", F.try_divide("total", "n_present"))
        .withColumn(
            "drift_sigma",
            F.when(F.col("baseline_std") == 0, 0.0).otherwise(
                mean_shift / F.col("baseline_std")
            ),
        )
        .withColumn("status", status)
    )


def build_drift_report(features: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute drift over the whole table. The status is assigned before the metrics are rounded to 4 decimals."""
    metrics = (
        F.round(name, 4).alias(name)
        for name in ("baseline_mean", "current_mean", "drift_sigma")
    )
    return measure_drift(compute_feature_sums(features, []), baseline).select(
        "feature", *metrics, "status"
    )


def drift_sheet(report: DataFrame) -> DataFrame:
    """Sort the report (at most one row per feature) in feature order and map statuses to their display labels."""
    metrics = (
        finite_or_null(name).alias(name)
        for name in ("baseline_mean", "current_mean", "drift_sigma")
    )
    status = F.map_from_arrays(
        F.lit(list(STATUS_NAMES)), F.lit(list(STATUS_NAMES.values()))
    )[F.col("status")]
    ordered = report.coalesce(1).sortWithinPartitions(
        F.expr(f"array_position(array{FEATURES}, feature)")
    )
    return ordered.select("feature", *metrics, status.alias("status"))


def site_drift(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add per-site drift columns to each site's baseline. They are null for features that are no longer computed."""
    join_keys = [*SITE_KEYS, "feature"]
    baseline_stats = baselines.withColumns(
        {"baseline_mean": finite_or_null("mean"), "baseline_std": finite_or_null("std")}
    )
    drift = _with_drift(
        baseline_stats.join(
            compute_feature_sums(features, SITE_KEYS).drop("n_samples"),
            join_keys,
            "left",
        )
    )
    drift_columns = ("current_mean", "drift_sigma", "status")
    drift_exprs = (
        f"IF(feature IN {FEATURES}, {name}, NULL) AS {name}" for name in drift_columns
    )
    return drift.selectExpr(*baselines.columns, *drift_exprs)


def filter_drift_alerts(drift: DataFrame) -> DataFrame:
    return drift.filter(F.col("status") != "normal")


def find_drifting_doors(features: DataFrame, baseline: DataFrame) -> DataFrame:
    """Find drifting features per physical door, which a fleet-wide mean would hide."""
    drift = filter_drift_alerts(
        measure_drift(compute_feature_sums(features, DOOR_KEYS), baseline)
    )
    return drift.select(
        *DOOR_KEYS, "feature", "n_present", "current_mean", "drift_sigma", "status"
    )


def compute_lookback_drift(
    features: DataFrame,
    baseline: DataFrame,
    schedule: WeeklySchedule,
    lookback_days: int,
) -> DataFrame:
    """Compute drift as of each scheduled run over the preceding ``lookback_days``, using only rows extracted by then.

    Rows visible to the same range of runs are pre-aggregated, so overlapping windows never duplicate input rows.
    """
    recorded_at = F.col("recorded_at")
    with_run_range = features.withColumns(
        {
            "earliest": F.greatest(
                schedule.latest_run(recorded_at) + 1,
                schedule.earliest_run_from(F.col("run_date")),
            ),
            "latest": schedule.latest_run(recorded_at, days_later=lookback_days),
        }
    )
    window_sums = (
        compute_feature_sums(with_run_range, ["earliest", "latest"])
        .withColumn(
            "week", F.explode(schedule.runs_between(F.col("earliest"), F.col("latest")))
        )
        .groupBy(schedule.time_of(F.col("week")).alias("as_of"), "feature")
        .agg(*(F.sum(name).alias(name) for name in ("n_samples", "n_present", "total")))
    )
    drift = measure_drift(window_sums, baseline)
    return drift.select(
        "as_of", "feature", "n_samples", "current_mean", "drift_sigma", "status"
    )


def detect_wear_trends(features: DataFrame, baseline: DataFrame) -> DataFrame:
    """Find significant linear feature trends per physical door and estimate the days until each becomes abnormal.

    Drift is detected only after a large shift in the mean, whereas a regression over time detects wear early.
    ``current_sigma`` is the fitted value at the door's latest recording, in baseline standard deviations.
    A feature that is already abnormal has 0 days left, regardless of trend direction.
    """
    keys = [*DOOR_KEYS, "operation"]
    stack_args = ", ".join(
        f"'{name}', double({name})" for name in get_available_features(features)
    )
    day_expr = "timestampdiff(SECOND, TIMESTAMP_NTZ '2000-01-01 00:00:00', recorded_at) / 86400D AS day"
    unpivoted = features.selectExpr("*", day_expr).selectExpr(
        *keys,
        "day",
        f"stack({len(get_available_features(features))}, {stack_args}) AS (feature, value)",
    )
    regressions = (
        with_z_scores(unpivoted, baseline)
        .groupBy(*keys, "feature")
        .agg(
            F.expr("regr_count(sigma, day) AS n_present"),
            F.expr("regr_slope(sigma, day) AS sigma_per_day"),
            F.expr(
                "avg(sigma) + regr_slope(sigma, day) * (max(day) - avg(day)) AS current_sigma"
            ),
            F.expr("regr_r2(sigma, day) AS explained"),
        )
    )
    is_significant = (
        f"explained * (n_present - 2) > {MIN_TREND_T_STATISTIC**2} * (1 - explained)"
    )
    days_to_threshold = (
        f"(sign(sigma_per_day) * {ABNORMAL_SIGMA} - current_sigma) / sigma_per_day"
    )
    days_left = f"IF(abs(current_sigma) > {ABNORMAL_SIGMA}, 0D, {days_to_threshold})"
    trends = regressions.filter(
        f"n_present >= {MIN_TREND_ROWS} AND sigma_per_day != 0 AND {is_significant}"
    )
    return trends.selectExpr("* EXCEPT (explained)", f"{days_left} AS days_to_abnormal")
