"""Tests for waveform cleaning and feature extraction on synthetic samples."""

from datetime import datetime

import pytest

from doorpulse.operators.features import compute_side_features, waveform_features
from doorpulse.operators.phases import (
    compute_door_envelope,
    compute_phase_features,
    detect_phase_outliers,
    compute_phase_statistics,
)
from doorpulse.operators.recordings import identify_recordings
from doorpulse.operators.samples import (
    pack_segments,
    compute_quality_by_door,
    unpack_segments,
)
from doorpulse.schemas import RECORDINGS, WAVEFORM_POINTS
from doorpulse.settings import STANDARD_PHASES, Phase
from tests import brute_force
from tests.comparing import index_by_key, is_close, collect_rows
from tests.made_up import ARRIVAL_TIME, generate_waveform, table

NAN, INFINITY = float("nan"), float("inf")


def points(spark, recordings, first_seq=0, seq_step=1, copies=1):
    rows = [
        dict(
            zip(("t", "current_left", "current_right"), sample),
            recording_id=recording_id,
            seq=first_seq + i * seq_step,
            door_id=1,
        )
        for recording_id, samples in enumerate(recordings)
        for i, sample in enumerate(samples)
    ]
    return table(spark, rows[::-1] * copies, WAVEFORM_POINTS)


def steady(values):
    return [[float(t), float(value), float(value)] for t, value in enumerate(values)]


@pytest.fixture(params=["whole", "in segments of four"])
def any_length(request, limit):
    if request.param != "whole":
        limit(segment_samples=4, sort_values=8)


@pytest.mark.usefixtures("any_length")
def test_waveform_features_handle_edge_cases(spark):
    descending_time = [[5.0 - t, left, right] for t, left, right in generate_waveform()]
    single_channel = [[t, left, NAN] for t, left, _ in generate_waveform()]
    recordings = [
        steady([1, 2, 3, 10, 4, 4, 7, 8, 1, 30, 2, 5]),
        steady([-0.1] * 10),
        [
            *descending_time[:8],
            *[[None, 1.0, 1.0], [1.0, INFINITY, 1.0]] * 4,
            *descending_time[8:],
        ],
        single_channel,
        [*single_channel, [None, None, 5.0]],
        [*generate_waveform()[:3], *single_channel[3:]],
        [*steady(range(9)), [NAN, 1.0, 1.0]],
    ]
    features_by_id = index_by_key(
        waveform_features(pack_segments(points(spark, recordings, copies=3))),
        "recording_id",
    )

    def assert_features(recording_id, **expected):
        assert is_close(
            {name: features_by_id[recording_id][name] for name in expected}, expected
        )

    assert_features(
        0,
        skewness=2.7386598517997,
        kurtosis=8.2929051027410,
        std_current=7.6098437712099,
        p25_current=2.0,
    )
    assert [
        features_by_id[1][name]
        for name in ("std_current", "skewness", "kurtosis", "max_diff")
    ] == [0.0] * 4
    assert_features(2, **brute_force.compute_signal_features(descending_time))
    assert_features(
        3,
        **brute_force.compute_signal_features(
            [[t, left, left] for t, left, _ in single_channel]
        )
    )
    assert_features(
        4,
        mean_current=None,
        skewness=None,
        max_current_right=None,
        data_points=40,
        duration=1.95,
    )
    assert_features(
        5,
        p50_current=None,
        kurtosis=None,
        skewness=brute_force.compute_signal_features(generate_waveform()[:3])[
            "skewness"
        ],
    )
    assert 6 not in features_by_id


@pytest.mark.usefixtures("any_length")
def test_supports_negative_and_sparse_sequence_numbers(spark):
    sparse_df = points(
        spark, [generate_waveform()], first_seq=-(10**12), seq_step=10**11, copies=2
    )

    (features,) = collect_rows(
        waveform_features(pack_segments(sparse_df)).drop("recording_id")
    )
    assert is_close(features, brute_force.compute_signal_features(generate_waveform()))
    assert [
        row["point_no"]
        for row in collect_rows(
            unpack_segments(pack_segments(sparse_df).rows()).orderBy("seq")
        )
    ] == list(range(1, 41))
    (quality,) = collect_rows(compute_quality_by_door(sparse_df))
    assert (quality["n_samples"], quality["repeated_rows"], quality["complete"]) == (
        40,
        40,
        1,
    )


@pytest.mark.usefixtures("any_length")
def test_computes_features_per_side(spark):
    recordings = [
        [[t, left, None] for t, left, _ in generate_waveform()],
        [*generate_waveform(), [9.0, 1.0, None]],
    ]
    side_features = index_by_key(
        compute_side_features(pack_segments(points(spark, recordings))),
        "recording_id",
        "side",
    )

    assert is_close(
        side_features[0, "right"],
        {**side_features[0, "left"], "side": "right", "borrowed": True},
    )
    assert (
        side_features[1, "left"]["min_current"] == 1.0
        and not side_features[1, "left"]["borrowed"]
    )
    assert (
        side_features[1, "right"]["min_current"] is None
        and side_features[1, "right"]["data_points"] == 41
    )


def test_phase_start_is_inclusive_and_end_is_exclusive(spark):
    times = [-0.01, 0.0, 0.77, 0.78, 1.0, 2.75, 2.8, 3.3, 10.99, 11.0]
    samples_df = points(spark, [[[t, 0.0, 0.0] for t in times]])

    counts = {
        row["phase"]: row["n_samples"]
        for row in collect_rows(compute_phase_statistics(samples_df, STANDARD_PHASES))
    }
    assert counts == {
        "outside": 2,
        "idle": 2,
        "startup": 1,
        "steady": 1,
        "decel": 2,
        "bounce": 1,
        "after": 1,
    }
    (features,) = collect_rows(compute_phase_features(samples_df, STANDARD_PHASES))
    assert (
        features["lock_mean"],
        features["decel_mean"],
        features["decel_spike_ratio"],
    ) == (None, 0.0, None)
    assert compute_phase_features(samples_df, [Phase("early", 0, 1)]).columns == [
        "recording_id",
        "early_mean",
        "early_max",
        "early_std",
    ]


def test_flags_recording_with_fault_in_one_phase_as_outlier(spark):
    recordings = [generate_waveform(seed) for seed in range(60)]
    recordings[7] = [
        [t, left + 40 * (t >= 1.5), right] for t, left, right in recordings[7]
    ]
    recordings[8] = [
        [t, left, None if t < 1 else right] for t, left, right in recordings[8]
    ]
    phases = [Phase("rise", 0, 1), Phase("decel", 1, 2)]

    results_by_id = index_by_key(
        detect_phase_outliers(
            points(spark, recordings), table(spark, [], RECORDINGS), phases
        ),
        "recording_id",
    )
    assert {(row["operation"], row["n_samples"]) for row in results_by_id.values()} == {
        ("unknown", 60)
    }
    assert [
        recording_id for recording_id, row in results_by_id.items() if row["is_outlier"]
    ] == [7]


def test_envelope_assigns_samples_to_nearest_time_slot(spark):
    regular_samples = [
        [0.04, float(current), float(current)] for current in range(1, 101)
    ]
    edge_cases = [
        [-0.01, 1.0, 1.0],
        [11.0, 1.0, 1.0],
        [0.05, 500.0, NAN],
        [10.99, 7.0, 9.0],
    ]

    bands = index_by_key(
        compute_door_envelope(
            points(spark, [regular_samples + edge_cases], copies=2),
            table(spark, [], RECORDINGS),
        ),
        "slot",
    )
    stat_columns = (
        "n_samples",
        "mean_current",
        "p05_current",
        "p50_current",
        "p95_current",
    )
    assert {
        slot: [band[name] for name in stat_columns] for slot, band in bands.items()
    } == {
        1: [100, 50.5, 5.0, 50.0, 95.0],
        220: [1, 8.0, 8.0, 8.0, 8.0],
    }


def test_parses_recording_metadata_from_edge_case_filenames(spark):
    expected = {
        "開動作/20240229235959_閉動作.csv": (
            datetime(2024, 2, 29, 23, 59, 59),
            "close",
        ),
        "20260308023000_閉動作後開動作.csv": (datetime(2026, 3, 8, 2, 30), "open"),
        "20260230120000_a.csv": (ARRIVAL_TIME, "unknown"),
        "20260301240000_a.csv": (ARRIVAL_TIME, "unknown"),
        "20260301120060_a.csv": (ARRIVAL_TIME, "unknown"),
        "00000101000000_a.csv": (ARRIVAL_TIME, "unknown"),
        "２０２６０３０１１２００００_a.csv": (ARRIVAL_TIME, "unknown"),
        "20260301120000\n_a.csv": (ARRIVAL_TIME, "unknown"),
        "20260301120000.csv": (ARRIVAL_TIME, "unknown"),
    }
    rows = [
        {
            "recording_id": i,
            "filename": filename,
            "modified_at": ARRIVAL_TIME,
            "car": "",
        }
        for i, filename in enumerate(expected)
    ]
    actual = collect_rows(
        identify_recordings(table(spark, rows, RECORDINGS)).orderBy("recording_id")
    )

    assert [(row["recorded_at"], row["operation"]) for row in actual] == list(
        expected.values()
    )
    assert actual[0]["individual_model_id"] == "car_doorunknown_close"
