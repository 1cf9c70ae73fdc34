"""Assign feature rows to model training groups.

Each recording belongs to two groups: one keyed by car, door and operation (the individual level), and
one keyed by operation across all doors (the unified level).
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from doorpulse.functions.identity import get_model_level, model_id
from doorpulse.functions.numeric import finite_or_null_sql
from doorpulse.functions.times import in_lookback_window
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.operators.spread.ranking import number_rows
from doorpulse.schemas import ALGORITHMS, LEVELS, get_available_features

MIN_DOOR_ROWS = 10


def is_eligible() -> Column:
    """Return whether a group can be trained: ``model_id`` is unified or ``n_samples`` is at least ``MIN_DOOR_ROWS``."""
    return (get_model_level(F.col("model_id")) == "unified") | (
        F.col("n_samples") >= MIN_DOOR_ROWS
    )


def explode_model_groups(
    features: DataFrame, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Explode each row into one row per level, with the corresponding ``model_id``."""
    return features.withColumn(
        "model_id", F.explode(F.array(*map(model_id, levels)).cast("array<string>"))
    )


def _group_by_model(features: DataFrame, levels: Sequence[str] = LEVELS) -> GroupedData:
    return explode_model_groups(features, levels).groupBy(
        get_model_level(F.col("model_id")).alias("model_level"), "model_id"
    )


def with_row_ids(features: DataFrame) -> DataFrame:
    """Add a ``row_id`` in filename order if the column is missing. It is used to break ties and sort results."""
    if "row_id" in features.columns:
        return features
    sort_columns = sorted(features.columns, key=lambda name: name != "filename")
    return number_rows(features, [], sort_columns, "row_id").drop("group_rows")


def filter_lookback_window(
    features: DataFrame, as_of: datetime, days: int | None
) -> DataFrame:
    """Return rows recorded within ``days`` days before ``as_of``, or all rows if ``days`` is None."""
    return (
        features
        if days is None
        else features.filter(in_lookback_window(F.col("recorded_at"), as_of, days))
    )


def model_groups(features: DataFrame) -> DataFrame:
    """Return each group's row count, time range and training eligibility."""
    return (
        _group_by_model(features)
        .agg(
            F.count("*").alias("n_samples"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
        .withColumn("eligible", is_eligible())
    )


def training_counts(
    features: DataFrame, levels: Sequence[str] = LEVELS
) -> dict[str, int]:
    """Count the total training rows and the eligible groups per level, whether or not their fits succeed."""
    group_sizes = _group_by_model(features, sorted({*levels, "unified"})).agg(
        F.count("*").alias("n_samples")
    )
    level = F.col("model_level")
    n_samples = F.zeroifnull(
        F.sum(F.when(level == "unified", F.col("n_samples")))
    ).alias("n_samples")
    is_trained = is_eligible() & level.isin(*levels)
    group_counts = (
        F.count_if(is_trained & (level == name)).alias(f"{name}_groups")
        for name in LEVELS
    )
    return group_sizes.agg(n_samples, *group_counts).first().asDict()


def with_door_eligibility(features: DataFrame) -> DataFrame:
    """Return each row's door group size and whether that group is large enough to train a door model."""
    rows = features.select(
        "row_id", "recorded_at", model_id("individual").alias("model_id")
    )
    group_sizes = rows.groupBy("model_id").agg(F.count("*").alias("group_rows"))
    joined_df = skew_aware_join(rows, group_sizes, ["model_id"], "group_rows")
    return joined_df.select(
        *rows.columns,
        "group_rows",
        (F.col("group_rows") >= MIN_DOOR_ROWS).alias("eligible"),
    )


def get_fit_status(
    features: DataFrame,
    levels: Sequence[str] = LEVELS,
    algorithms: Sequence[str] = ALGORITHMS,
) -> DataFrame:
    """Return a status per group and algorithm: ``ok``, or the reason a model cannot be trained."""
    missing_sql = ", ".join(
        f"IF(count({finite_or_null_sql(name)}) = 0, '{name}', NULL)"
        for name in get_available_features(features)
    )
    groups = _group_by_model(features, levels).agg(
        F.count("*").alias("n_samples"),
        F.expr(f"array_compact(array({missing_sql})) AS missing_features"),
    )
    status = (
        F.when(~is_eligible(), "skipped")
        .when(F.size("missing_features") > 0, "missing_feature")
        .when((F.col("algorithm") == "lof") & (F.col("n_samples") < 2), "too_few_rows")
        .otherwise("ok")
    )
    algorithm_column = F.explode(F.lit(list(algorithms))).alias("algorithm")
    planned_fits = groups.select(
        "model_level", "model_id", algorithm_column, "n_samples", "missing_features"
    )
    return planned_fits.withColumn("status", status)
