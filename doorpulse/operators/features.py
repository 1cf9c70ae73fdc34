"""Extract amplitude, distribution, first-difference and energy features from recordings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.functions.numeric import sorted_quantile
from doorpulse.operators.samples import SIGNALS, Segments, unpack_segments
from doorpulse.operators.spread.quantiles import exact_quantiles
from doorpulse.schemas import FEATURES

QUARTILES = {"p25_current": 0.25, "p50_current": 0.5, "p75_current": 0.75}

# Features that remain valid when some samples are missing the right-channel current.
GAP_TOLERANT_FEATURES = (
    "duration",
    "data_points",
    "skewness",
    "kurtosis",
    "mean_current_left",
    "max_current_left",
)

SIDES = ("left", "right")
SIDE_FEATURES = (
    "mean_current",
    "std_current",
    "max_current",
    "min_current",
    "p50_current",
    "rms_current",
    "energy",
    "mean_diff",
    "max_diff",
)


def waveform_features(
    segments: Segments, keys: Sequence[str] = ("recording_id",)
) -> DataFrame:
    """Return one row per recording with its keys and combined-current features."""
    n = "double(count(combined))"
    range_sql = "(max(combined) - min(combined))"
    # Spark computes population skewness and kurtosis, so apply the sample bias correction.
    skewness = f"skewness(combined) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    kurtosis = (
        f"(({n} + 1) * kurtosis(combined) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))"
    )
    aggregates = _signal_aggregates("combined") | {
        "data_points": "count(*)",
        "range_current": range_sql,
        "duration": "max_by(t, point_no) - min_by(t, point_no)",
        "skewness": f"CASE WHEN {n} < 3 THEN NULL WHEN {range_sql} > 0 THEN {skewness} ELSE 0 END",
        "kurtosis": f"CASE WHEN {n} < 4 THEN NULL WHEN {range_sql} > 0 THEN {kurtosis} ELSE 0 END",
        "mean_current_left": "avg(current_left)",
        "mean_current_right": "avg(current_right)",
        "max_current_left": "max(current_left)",
        "max_current_right": "max(current_right)",
    }
    summaries = _aggregate_recordings(
        segments, keys, aggregates, {"combined": QUARTILES}
    )
    return summaries.selectExpr(
        *keys,
        *(
            name if name in GAP_TOLERANT_FEATURES else _null_if_gaps(name)
            for name in FEATURES
        ),
    )


def compute_side_features(segments: Segments) -> DataFrame:
    """Compute features for the left and right door leaves separately, returning two rows per recording."""
    aggregates = {
        f"{side}_{name}": expr
        for side in SIDES
        for name, expr in _signal_aggregates(f"current_{side}").items()
    }
    aggregates |= {
        "data_points": "count(*)",
        "left_borrowed": "false",
        "right_borrowed": "bool_or(right_from_left)",
    }
    medians = {f"current_{side}": {f"{side}_p50_current": 0.5} for side in SIDES}

    def build_side_struct(side: str) -> Column:
        fields = ", ".join(
            f"{side}_{name} AS {name}"
            for name in ("borrowed", "gapless", *SIDE_FEATURES)
        )
        return F.expr(f"struct({fields}) AS {side}")

    return (
        _aggregate_recordings(segments, ["recording_id"], aggregates, medians)
        .unpivot(
            ["recording_id", "data_points"],
            [build_side_struct(side) for side in SIDES],
            "side",
            "leaf",
        )
        .select("*", "leaf.*")
        .selectExpr(
            "recording_id",
            "side",
            "borrowed",
            "data_points",
            *map(_null_if_gaps, SIDE_FEATURES),
        )
    )


def _signal_aggregates(signal: str) -> dict[str, str]:
    return {
        "gapless": f"count({signal}) = count(*)",
        "mean_current": f"avg({signal})",
        "std_current": f"stddev_pop({signal})",
        "max_current": f"max({signal})",
        "min_current": f"min({signal})",
        "rms_current": f"sqrt(sum({signal} * {signal}) / count(*))",
        "energy": f"sum({signal} * {signal})",
        "mean_diff": f"avg(abs({signal}_step))",
        "max_diff": f"max(abs({signal}_step))",
    }


def _null_if_gaps(name: str) -> str:
    return f"IF(gapless, {name}, NULL) AS {name}"


def _aggregate_recordings(
    segments: Segments,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    quantiles: Mapping[str, Mapping[str, float]],
) -> DataFrame:
    """Compute the given SQL aggregates and named signal quantiles for each recording.

    An unsplit recording is aggregated within one task, so its quantiles only require sorting its array.
    A split recording uses partial aggregates and is never collected into one task. Quantiles are not
    meaningful for a signal with missing values.
    """
    whole_df = segments.whole
    agg_columns = [F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()]
    for signal, probabilities in quantiles.items():
        whole_df = whole_df.withColumn(
            "ordered", F.expr(f"sort_array({SIGNALS[signal]})")
        )
        whole_df = whole_df.withColumns(
            {name: sorted_quantile("ordered", q) for name, q in probabilities.items()}
        )
    quantile_columns = (
        F.expr(f"max({name}) AS {name}")
        for probabilities in quantiles.values()
        for name in probabilities
    )
    summaries = (
        unpack_segments(whole_df.drop("seq", "ordered"), steps=True)
        .groupBy(*keys)
        .agg(*agg_columns, *quantile_columns)
    )
    if segments.split is None:
        return summaries

    split_df = (
        unpack_segments(segments.split, steps=True).groupBy(*keys).agg(*agg_columns)
    )
    sizes = segments.split.groupBy(*keys).agg(F.sum(F.size("seq")).alias("n_samples"))
    for signal, probabilities in quantiles.items():
        split_df = split_df.join(
            exact_quantiles(
                unpack_segments(segments.split),
                keys,
                signal,
                probabilities,
                sizes=sizes,
            ),
            list(keys),
        )
    return summaries.unionByName(split_df)
