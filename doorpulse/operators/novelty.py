"""Evaluate door-level local outlier factor (LOF) models on held-out recordings."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import materialise, ensure_min_partitions
from doorpulse.functions.times import WeeklySchedule, timestamp_ntz_literal
from doorpulse.functions.verdicts import (
    EPSILON,
    calibrated_score,
    score_to_label,
    normalise_decision,
    score_distribution,
)
from doorpulse.operators.blocks import GroupStats, max_rows_per_task
from doorpulse.operators.deciders import DetectorScorer, build_feature_array, load_model
from doorpulse.operators.detectors import lof
from doorpulse.operators.detectors.failures import FailureTracker
from doorpulse.operators.groups import explode_model_groups, is_eligible
from doorpulse.operators.scaling import Scaling, assemble_raw_vectors, standardise_group
from doorpulse.operators.spread.lookup import Evaluator, ModelLookup
from doorpulse.operators.spread.quantiles import exact_quantiles
from doorpulse.operators.spread.tasks import make_table_writer
from doorpulse.operators.training import (
    DECISION_SUMMARY_COLUMNS,
    SCORE_STATISTICS,
    Training,
    score_statistics,
    summarise_decisions,
)
from doorpulse.schemas import MODEL_STORE_TYPES, get_available_features
from doorpulse.settings import Settings, Thresholds

_LOF_SETTINGS = Settings(algorithms=("lof",))
_PREDICTION_COLUMNS = (
    "model_id",
    "lof.nearest_row_id",
    "lof.outlier_factor",
    "lof.decision",
)
_DECISION_RANGE_COLUMNS = ("decision_min", "decision_max")


def _fit_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    passthrough_columns: list[str],
    with_scale: bool,
) -> DataFrame:
    """Fit on ``train_df`` and score ``test_df``. ``with_scale`` adds each model's training score statistics."""
    training = Training(Scaling(train_df).training_set(), _LOF_SETTINGS)
    scorer = DetectorScorer(materialise(training.models()), ["lof"])
    queries = test_df.select(
        *passthrough_columns, "model_id", build_feature_array(test_df).alias("values")
    )
    predictions = scorer.decide(ensure_min_partitions(queries)).select(
        *passthrough_columns, *_PREDICTION_COLUMNS
    )
    if not with_scale:
        return predictions
    score_stats = training.distributions.select(
        "model_id", "n_samples", *_DECISION_RANGE_COLUMNS, *SCORE_STATISTICS
    )
    return training.rows.census.join(predictions, score_stats, "left").drop("n_samples")


def _score_with_transient_models(
    train_df: DataFrame,
    test_df: DataFrame,
    group_sizes: DataFrame,
    passthrough_columns: list[str],
    with_scale: bool = False,
) -> DataFrame:
    """Return the same rows as ``_fit_and_score`` using transient models. ``group_sizes`` holds their ``n_samples``.

    A model is larger than its training data. When a group fits in one task, that task scales the rows, fits
    the model, summarises its training decisions and scores the test rows, so the model is never shuffled.
    """
    feature_names = list(get_available_features(train_df))
    to_model_table = make_table_writer(
        ", ".join(
            f"{c} {MODEL_STORE_TYPES[c]}" for c in ("feature_cols", "scaler", "lof")
        )
    )

    def fit(rows: pa.Table) -> Evaluator:
        if (group := standardise_group(rows)) is None:
            return lambda queries: {}
        fit_result = lof.fit_whole(group, _LOF_SETTINGS.contamination)
        model = to_model_table(
            [
                {
                    "feature_cols": feature_names,
                    "scaler": group["features"],
                    "lof": fit_result["artifact"],
                }
            ]
        )
        predict = load_model(model, {"lof": lof.load})
        summary = (
            summarise_decisions(fit_result["decisions"]["decision"])
            if with_scale
            else {}
        )
        return lambda queries: predict(queries) | {
            name: np.full(len(queries), x) for name, x in summary.items()
        }

    group_stats = GroupStats(
        *group_sizes.agg(F.count("*"), F.sum("n_samples"), F.max("n_samples"))
        .fillna(0)
        .first()
    )
    max_rows = max_rows_per_task(train_df, group_stats.n_rows)
    train_df, test_df = (
        group_stats.join(df, group_sizes, "left") for df in (train_df, test_df)
    )
    fits_in_task = F.zeroifnull("n_samples") <= max_rows
    lookup = ModelLookup(
        assemble_raw_vectors(
            train_df.filter(fits_in_task & is_eligible()), feature_names
        ),
        "model_id",
        share_rows=max_rows,
    )
    queries = test_df.filter(fits_in_task).select(
        *passthrough_columns, "model_id", build_feature_array(test_df).alias("values")
    )
    guarded_fit = FailureTracker(test_df.sparkSession).guard_lookup(fit)
    output_fields = [f"lof struct<{lof.DECISION_FIELDS}>"]
    stats_columns = []
    if with_scale:
        output_fields += [f"{name} double" for name in DECISION_SUMMARY_COLUMNS]
        stats_columns = [*_DECISION_RANGE_COLUMNS, *score_statistics()]
    predictions = lookup.apply(
        queries, guarded_fit, ", ".join(output_fields), ["values"]
    ).select(*passthrough_columns, *_PREDICTION_COLUMNS, *stats_columns)
    if group_stats.largest <= max_rows:
        return predictions
    large_group_predictions = _fit_and_score(
        train_df.filter(~fits_in_task),
        test_df.filter(~fits_in_task),
        passthrough_columns,
        with_scale,
    )
    return predictions.unionByName(large_group_predictions)


def _count_group_rows(df: DataFrame) -> DataFrame:
    return materialise(df.groupBy("model_id").agg(F.count("*").alias("n_samples")))


def _score_time_split(
    features: DataFrame, cutoff: datetime, with_scale: bool = False
) -> DataFrame:
    keyed_df = explode_model_groups(features, ["individual"])
    is_before_cutoff = F.col("recorded_at") < timestamp_ntz_literal(cutoff)
    train_df = keyed_df.filter(is_before_cutoff)
    test_df = keyed_df.filter(~is_before_cutoff)
    return _score_with_transient_models(
        train_df, test_df, _count_group_rows(train_df), ["row_id"], with_scale
    )


def compute_novelty_scores(features: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on rows before ``cutoff`` and score rows at or after it. Rows without a model get null scores."""
    return _score_time_split(features, cutoff)


def compute_calibrated_labels(
    features: DataFrame, cutoff: datetime, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Calibrate and label the ``compute_novelty_scores`` results using each model's training score distribution.

    ``label`` uses the shared thresholds; ``model_label`` uses the model's 95th and 99th percentiles.
    """
    predictions = _score_time_split(features, cutoff, with_scale=True)
    calibrated_df = predictions.withColumn(
        "distribution", score_distribution()
    ).withColumns(
        {
            "normalised": normalise_decision("decision"),
            "score": calibrated_score("decision", "distribution"),
        }
    )
    return calibrated_df.select(
        *("row_id", "model_id", "normalised", "score"),
        score_to_label("score", thresholds.warning, thresholds.danger).alias("label"),
        score_to_label(
            "normalised", f"score_p95 - {EPSILON}", f"score_p99 - {EPSILON}"
        ).alias("model_label"),
    )


def backtest(
    features: DataFrame, schedule: WeeklySchedule, train_days: int
) -> DataFrame:
    """Backtest weekly retraining, counting the rows each door's model would have flagged the following week.

    The week is included in the model id, so all weeks are trained and scored in the same passes.
    """
    keyed_df = explode_model_groups(features, ["individual"])
    scoring_week = schedule.latest_run(F.col("recorded_at"))
    last_training_week = schedule.latest_run(
        F.col("recorded_at"), days_later=train_days
    )

    def explode_weeks(first_week: Column, last_week: Column) -> DataFrame:
        weekly_df = keyed_df.withColumn(
            "week", F.explode(schedule.runs_between(first_week, last_week))
        )
        return weekly_df.withColumns(
            {
                "door_model": F.col("model_id"),
                "model_id": F.concat_ws("/", "week", "model_id"),
            }
        )

    train_df = explode_weeks(scoring_week + 1, last_training_week)
    test_df = explode_weeks(scoring_week, scoring_week)
    group_sizes = _count_group_rows(train_df)
    predictions = materialise(
        _score_with_transient_models(
            train_df, test_df, group_sizes, ["week", "door_model"]
        )
    )
    aggregates = {
        "n_scored": F.count("*"),
        "n_outliers": F.sum((F.col("decision") < -EPSILON).cast("int")),
    }
    keys = ["model_id", "week", "door_model"]
    weekly_stats = exact_quantiles(
        predictions, keys, "outlier_factor", {"median_factor": 0.5}, aggregates
    )
    return weekly_stats.join(group_sizes, "model_id", "left").select(
        schedule.time_of(F.col("week")).alias("as_of"),
        F.col("door_model").alias("model_id"),
        F.coalesce("n_samples", F.lit(0)).alias("n_train"),
        "n_scored",
        "n_outliers",
        "median_factor",
    )
