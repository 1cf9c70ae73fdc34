"""Aggregate current by movement phase or time slot, per recording or per door."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import materialise
from doorpulse.functions.numeric import alias_columns
from doorpulse.functions.verdicts import EPSILON
from doorpulse.operators.groups import explode_model_groups
from doorpulse.operators.recordings import with_identity
from doorpulse.operators.samples import pack_segments, unpack_segments
from doorpulse.operators.scaling import Scaling
from doorpulse.operators.spread.joins import skew_aware_join
from doorpulse.operators.spread.quantiles import exact_quantiles
from doorpulse.operators.training import Training
from doorpulse.settings import Phase, Settings

# Loggers sample 20 times a second for 11 seconds.
SLOTS_PER_SECOND = 20
MOVEMENT_SECONDS = 11

_SLOT_KEYS = ("door_id", "operation", "slot")


def phase_of(t: Column, phases: Sequence[Phase]) -> Column:
    """Return the name of the phase containing ``t``, or ``outside``. There are too few intervals to need a join."""
    matches = (
        F.when((t >= phase.start) & (t < phase.end), phase.name) for phase in phases
    )
    return F.coalesce(*matches, F.lit("outside"))


def compute_phase_statistics(points: DataFrame, phases: Sequence[Phase]) -> DataFrame:
    """Compute statistics for each recording and phase with at least one valid sample."""
    return (
        unpack_segments(pack_segments(points).rows())
        .groupBy("recording_id", phase_of(F.col("t"), phases).alias("phase"))
        .agg(
            F.count("*").alias("n_samples"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.avg("combined").alias("mean_current"),
            F.max("combined").alias("max_current"),
            F.stddev_pop("combined").alias("std_current"),
        )
    )


def compute_phase_features(points: DataFrame, phases: Sequence[Phase]) -> DataFrame:
    """Pivot each phase's mean, maximum and standard deviation into one row per recording.

    If there is a ``decel`` phase, add ``decel_spike_ratio``, the peak-to-mean current ratio during braking.
    """
    pivot_columns = [
        F.max(
            F.when(F.col("phase") == phase.name, F.col(f"{statistic}_current"))
        ).alias(f"{phase.name}_{statistic}")
        for phase in phases
        for statistic in ("mean", "max", "std")
    ]
    pivoted_df = (
        compute_phase_statistics(points, phases)
        .groupBy("recording_id")
        .agg(*pivot_columns)
    )
    if "decel_mean" not in pivoted_df.columns:
        return pivoted_df
    return pivoted_df.withColumn(
        "decel_spike_ratio", F.try_divide("decel_max", "decel_mean")
    )


def detect_phase_outliers(
    points: DataFrame, recordings: DataFrame, phases: Sequence[Phase]
) -> DataFrame:
    """Rank recordings by their phase features with one isolation forest per operation, and flag the top 1%."""
    features = compute_phase_features(points, phases)
    train_df = with_identity(features, recordings, "operation").withColumnRenamed(
        "recording_id", "row_id"
    )
    scaling = Scaling(
        materialise(explode_model_groups(train_df, ["unified"])), features.columns[1:]
    )
    training = Training(
        scaling.training_set(), Settings(algorithms=("isolation_forest",))
    )
    return training.outliers("isolation_forest", "anomaly").select(
        F.col("row_id").alias("recording_id"),
        F.regexp_replace("model_id", r"\Aunified_", "").alias("operation"),
        *("n_samples", "anomaly", "is_outlier"),
    )


def compute_door_phase_profile(
    points: DataFrame, recordings: DataFrame, doors: DataFrame, phases: Sequence[Phase]
) -> DataFrame:
    """Compute channel means and the exact median and 95th percentile current per door, operation and phase."""
    keys = ["door_id", "operation", "phase"]
    segments = materialise(_build_door_segments(points, recordings).drop("seq"))
    samples = unpack_segments(segments).withColumn(
        "phase", phase_of(F.col("t"), phases)
    )
    phase_stats = materialise(
        samples.groupBy(*keys).agg(
            F.count_distinct("recording_id").alias("n_recordings"),
            F.count("*").alias("n_samples"),
            F.avg("current_left").alias("mean_left"),
            F.avg("current_right").alias("mean_right"),
        )
    )
    probabilities = {"p50_current": 0.5, "p95_current": 0.95}
    return (
        phase_stats.join(
            exact_quantiles(
                samples, keys, "combined", probabilities, sizes=phase_stats
            ),
            keys,
        )
        .join(doors.select("door_id", "station"), "door_id", "left")
        .select(
            *keys,
            "station",
            "n_recordings",
            "n_samples",
            "mean_left",
            "mean_right",
            *probabilities,
        )
    )


def compute_door_envelope(
    points: DataFrame, recordings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate current percentiles per door, operation and time slot, accurate to within ``rank_error``."""
    probabilities = {"p05_current": 0.05, "p50_current": 0.5, "p95_current": 0.95}
    bands = (
        _assign_time_slots(_build_door_segments(points, recordings).drop("seq"))
        .groupBy(*_SLOT_KEYS)
        .agg(
            F.count("*").alias("n_samples"),
            F.avg("combined").alias("mean_current"),
            F.percentile_approx(
                "combined", list(probabilities.values()), round(1 / rank_error)
            ).alias("band"),
        )
    )
    return bands.withColumns(
        {name: F.col("band")[index] for index, name in enumerate(probabilities)}
    ).drop("band")


def compute_curve_deviations(points: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute each recording's mean, RMS and peak deviation from its door's baseline, the exact median per slot.

    The peak is the first sample whose absolute deviation equals the maximum within floating-point tolerance.
    """
    samples = _assign_time_slots(materialise(_build_door_segments(points, recordings)))
    baseline = exact_quantiles(
        samples, _SLOT_KEYS, "combined", {"usual": 0.5}, {"slot_samples": F.count("*")}
    )
    deviation = F.col("combined") - F.col("usual")
    keys = ["recording_id", "door_id", "operation"]
    joined_df = skew_aware_join(
        samples, baseline, _SLOT_KEYS, "slot_samples", row_bytes=96
    )
    deviations = joined_df.select(*keys, "seq", "t", deviation.alias("gap"))
    aggregates = {
        "n_samples": F.count("*"),
        "mean_gap": F.avg("gap"),
        "rms_gap": F.sqrt(F.avg(F.col("gap") ** 2)),
        "greatest_gap": F.max(F.abs("gap")),
    }
    summaries = deviations.groupBy(*keys).agg(*alias_columns(aggregates))
    return (
        skew_aware_join(deviations, summaries, keys, "n_samples", row_bytes=96)
        .filter(F.abs("gap") >= F.col("greatest_gap") - EPSILON)
        .groupBy(*keys, "n_samples", "mean_gap", "rms_gap")
        .agg(
            *(
                F.min_by(name, "seq").alias(f"peak_{name}")
                for name in ("seq", "t", "gap")
            )
        )
    )


def _assign_time_slots(segments: DataFrame) -> DataFrame:
    """Keep samples in the movement window with a non-null combined current, and assign each its nearest ``slot``."""
    t = F.col("t")
    movement_samples = unpack_segments(segments).filter(
        F.col("combined").isNotNull() & (t >= 0) & (t < MOVEMENT_SECONDS)
    )
    return movement_samples.withColumn(
        "slot", F.floor(SLOTS_PER_SECOND * t + 0.5).cast("int")
    )


def _build_door_segments(points: DataFrame, recordings: DataFrame) -> DataFrame:
    """Pack segments and add ``operation``. Joining before unpacking avoids a lookup for every sample."""
    return with_identity(
        pack_segments(points, carried=["door_id"]).rows(), recordings, "operation"
    )
