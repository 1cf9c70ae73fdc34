"""Tests for the weekly retraining backtest, where each row is used to train many models."""

from datetime import datetime, timedelta

from doorpulse.functions.times import WeeklySchedule
from doorpulse.operators.novelty import backtest
from doorpulse.schemas import FEATURES
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.traffic import measure_shuffle_bytes

WEEKS = WeeklySchedule(datetime(2026, 1, 5, 2), datetime(2026, 3, 23, 2))


def make_history_df(spark, n_doors, interval_hours):
    rows = made_up.make_feature_rows(n_doors * 2100 // interval_hours)
    for i, row in enumerate(rows):
        recorded_at = datetime(2026, 1, 1) + timedelta(
            hours=i // n_doors * interval_hours
        )
        row.update(door=str(i % n_doors), recorded_at=recorded_at)
    return made_up.features(spark, rows)


def test_shuffles_training_rows_once_without_shuffling_models(spark, limit):
    limit(block_rows=400, broadcast_bytes=100_000)
    weekly_results, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_rows(backtest(make_history_df(spark, 2, 2), WEEKS, 90))
    )

    assert len(weekly_results) == 24 and all(
        row["median_factor"] for row in weekly_results
    )
    assert shuffle_bytes < 1.6 * sum(
        row["n_train"] for row in weekly_results
    ) * 8 * len(FEATURES)


def test_results_are_unchanged_when_training_data_exceeds_task_limit(spark, limit):
    features = make_history_df(spark, 1, 6)
    expected = collect_rows(backtest(features, WEEKS, 90))

    limit(block_rows=200, task_rows=200)
    assert_same_rows(backtest(features, WEEKS, 90), expected, ["as_of", "model_id"])
