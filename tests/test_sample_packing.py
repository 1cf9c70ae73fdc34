"""Tests for pre-aggregating samples into arrays per batch, before Spark has to sort them."""

import random

from doorpulse.operators import samples
from doorpulse.schemas import WAVEFORM_POINTS
from tests.comparing import index_by_key
from tests.made_up import table


def test_collect_per_batch_emits_one_row_per_recording_and_skips_nulls(spark):
    points = spark.range(3000, numPartitions=1).selectExpr(
        "id % 3 AS key", "id > 0 AS borrowed", "nullif(id, 4) AS seq"
    )

    packed = index_by_key(samples._collect_per_batch(points, ["key"], ["seq"]), "key")
    assert [packed[key]["borrowed"] for key in range(3)] == [False, True, True]
    assert [packed[key]["seq"] for key in range(3)] == [
        [i for i in range(key, 3000, 3) if i != 4] for key in range(3)
    ]


def test_pack_segments_handles_recordings_spanning_multiple_batches(spark):
    rows = [
        {
            "recording_id": i % 3,
            "seq": i,
            "t": None if i % 7 == 0 else i / 10,
            "current_left": float(i),
        }
        for i in random.Random(0).sample(range(25_000), 25_000)
    ]
    points = table(spark, rows, WAVEFORM_POINTS).coalesce(1)
    packed = index_by_key(
        samples.pack_segments(points, batchwise=True).rows(), "recording_id"
    )
    for recording_id in range(3):
        expected = [i for i in range(recording_id, 25_000, 3) if i % 7]
        assert (
            packed[recording_id]["seq"]
            == packed[recording_id]["current_left"]
            == expected
            and packed[recording_id]["borrowed"]
        )
