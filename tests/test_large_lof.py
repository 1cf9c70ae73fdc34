"""Tests for local outlier factor (LOF) models on groups that span multiple blocks."""

from datetime import datetime

from doorpulse.operators.novelty import (
    compute_calibrated_labels,
    compute_novelty_scores,
)
from doorpulse.schemas import FEATURES
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.traffic import measure_shuffle_bytes

CUTOFF = datetime(2026, 2, 1)


def doors(spark, group_sizes):
    rows = []
    for door, size in enumerate(group_sizes):
        rows += made_up.make_feature_rows(
            size, len(rows), door=str(door), recorded_at=datetime(2026, 1, 5)
        )
        rows += made_up.make_feature_rows(
            10, len(rows), door=str(door), recorded_at=CUTOFF
        )
    return made_up.features(spark, rows)


def test_small_multi_block_groups_are_fitted_and_scored_in_one_task_each(spark, limit):
    features = doors(spark, [900] * 10)
    expected = collect_rows(compute_novelty_scores(features, CUTOFF))

    limit(block_rows=600, broadcast_bytes=100_000)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_rows(compute_novelty_scores(features, CUTOFF))
    )
    assert_same_rows(actual, expected, ["row_id"])
    assert shuffle_bytes < 7 * (9000 * 8 * len(FEATURES))


def test_novelty_scores_handle_mixed_group_sizes(spark, limit):
    features = doors(spark, [5, 50, 150, 1500])
    expected = collect_rows(compute_novelty_scores(features, CUTOFF))

    limit(block_rows=100, task_rows=300, broadcast_bytes=100_000)
    assert_same_rows(compute_novelty_scores(features, CUTOFF), expected, ["row_id"])


def test_calibration_shuffles_training_rows_once_and_does_not_shuffle_models(
    spark, limit
):
    features = doors(spark, [900] * 10)
    expected = collect_rows(compute_calibrated_labels(features, CUTOFF))

    limit(block_rows=600, broadcast_bytes=100_000)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_rows(compute_calibrated_labels(features, CUTOFF))
    )
    assert_same_rows(actual, expected, ["row_id"])
    assert shuffle_bytes < 1.5 * (9000 * 8 * len(FEATURES))


def test_calibration_is_unchanged_when_group_exceeds_task_limit(spark, limit):
    features = doors(spark, [5, 50, 500])
    expected = collect_rows(compute_calibrated_labels(features, CUTOFF))

    limit(block_rows=300, task_rows=300)
    assert_same_rows(compute_calibrated_labels(features, CUTOFF), expected, ["row_id"])
