"""Tests that final streaming output matches batch output regardless of arrival order, batch sizes and restarts."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doorpulse.operators.scoring import Ensemble
from doorpulse.queries import jobs, streams, streams_sql, waveforms_sql
from doorpulse.sources.filesystem import HadoopPath
from doorpulse.sources.models import ModelStore
from doorpulse.sources.samples import SAMPLES_SCHEMA, SampleStore
from doorpulse.sources.tables import TABLE_SCHEMAS, read_table, table_path
from doorpulse.sources.versions import VersionedFolder
from doorpulse.streaming import boards, verdicts, waveforms
from doorpulse.streaming.arrivals import StreamSink, stream_parquet
from tests import made_up
from tests.comparing import assert_same_rows, index_by_key, run_sql

# Maps each job to its source table, the SQL for its expected final output, and the output's key columns.
JOBS = {
    boards.daily_label_counts: (
        "result_history",
        streams_sql.DAILY_LABEL_COUNTS,
        "recorded_on",
    ),
    boards.door_status: (
        "result_history",
        streams_sql.DOOR_STATUS,
        "car door operation",
    ),
    boards.daily_drift: (
        "feature_history",
        streams_sql.DAILY_DRIFT,
        "recorded_on feature",
    ),
    verdicts.first_alerts: (
        "result_history",
        streams_sql.FIRST_ALERTS,
        "result_id label",
    ),
    verdicts.score_features: (
        "feature_history",
        streams_sql.LATEST_PREDICTIONS,
        "filename",
    ),
    waveforms.current_features: (
        "waveform_points",
        waveforms_sql.WAVEFORM_FEATURES,
        "recording_id",
    ),
}


def crash_after_publishing(start_stream):
    """Run a stream that fails after publishing a micro-batch, before Spark commits it to the checkpoint."""
    original_touch = HadoopPath.touch

    def publish_and_fail(path):
        original_touch(path)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(HadoopPath, "touch", publish_and_fail)
        start_stream().finish()


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, tiny_tables, tmp_path, job
):
    table_name, expected_sql, key_cols = JOBS[job]
    source_table = pq.read_table(table_path(tiny_tables, table_name))
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 3
    )
    static_inputs = []
    if job is boards.daily_drift:
        static_inputs = [read_table(spark, tiny_tables, "stored_baseline")]
    if job is verdicts.score_features:
        static_inputs = [Ensemble(ModelStore(spark, tiny_tables).load())]

    def start_stream():
        stream_df = stream_parquet(
            spark, f"{tmp_path}/in", TABLE_SCHEMAS[table_name], files_per_batch=1
        )
        return job(stream_df, *static_inputs, StreamSink(f"{tmp_path}/out"))

    (tmp_path / "in").mkdir()
    pq.write_table(
        source_table.take(batch_indices[0]), tmp_path / "in" / "first.parquet"
    )
    start_stream().finish()
    pq.write_table(
        source_table.take(batch_indices[1]), tmp_path / "in" / "second.parquet"
    )
    crash_after_publishing(start_stream)
    pq.write_table(source_table.slice(0, 0), tmp_path / "in" / "empty.parquet")
    duplicate_indices = batch_indices[0][:50] if table_name == "waveform_points" else []
    pq.write_table(
        source_table.take([*batch_indices[2], *duplicate_indices]),
        tmp_path / "in" / "late.parquet",
    )
    os.utime(tmp_path / "in" / "late.parquet", (1e9, 1e9))

    assert_same_rows(
        start_stream().finish(), run_sql(tiny_tables, expected_sql), key_cols.split()
    )


def test_file_stream_processes_each_file_exactly_once(spark, tiny_tables, tmp_path):
    raw_dir = tmp_path / "raw"
    ensemble = Ensemble(ModelStore(spark, tiny_tables).load())

    def start_stream():
        return verdicts.score_files(
            spark, str(raw_dir), ensemble, StreamSink(f"{tmp_path}/out")
        )

    filenames = made_up.write_recordings(raw_dir, range(4))
    made_up.write_recordings(raw_dir / "archive", range(10, 12))
    (raw_dir / "empty.csv").touch()
    (raw_dir / "_untimed.csv").write_bytes((raw_dir / filenames[1]).read_bytes())
    start_stream().finish()
    filenames += made_up.write_recordings(raw_dir, range(4, 7))
    (raw_dir / "broken.xlsx").write_bytes(b"made up for the test; not a workbook")
    crash_after_publishing(start_stream)

    assert index_by_key(start_stream().finish(), "filename").keys() == {
        *filenames,
        "_untimed.csv",
    }
    output_folder = VersionedFolder(spark, f"{tmp_path}/out")
    assert output_folder.read("features").count() == 8
    assert index_by_key(output_folder.read("rejects"), "path").keys() == {
        "empty.csv",
        "broken.xlsx",
    }


def test_running_stream_detects_empty_and_underscore_prefixed_files(
    spark, tiny_tables, tmp_path
):
    raw_dir = tmp_path / "raw"
    output_folder = VersionedFolder(spark, f"{tmp_path}/out")
    raw_dir.mkdir()
    ensemble = Ensemble(ModelStore(spark, tiny_tables).load())
    stream = verdicts.score_files(
        spark, str(raw_dir), ensemble, StreamSink(f"{tmp_path}/out", "200 milliseconds")
    )

    def add_file_and_wait(name, content):
        """Atomically move a file into the input directory and wait for two more triggers to complete."""
        (tmp_path / name).write_bytes(content)
        (tmp_path / name).rename(raw_dir / name)
        n_triggers = len(stream.query.recentProgress)
        deadline = time.monotonic() + 120
        while len(stream.query.recentProgress) < n_triggers + 2:
            assert (
                not stream.query.awaitTermination(0.2) and time.monotonic() < deadline
            )

    try:
        recording = made_up.make_csv_bytes(
            [made_up.HEADER, *made_up.generate_waveform()]
        )
        for name, content in {
            "first.csv": recording,
            "empty.csv": b"",
            "_x.csv": recording,
        }.items():
            add_file_and_wait(name, content)
    finally:
        stream.query.stop()
    assert index_by_key(stream.read(), "filename").keys() == {"first.csv", "_x.csv"}
    assert index_by_key(output_folder.read("rejects"), "path").keys() == {"empty.csv"}


def test_files_scanned_for_late_samples_do_not_grow_with_batch_count(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path))
    file_counts = []
    for batch_id in range(34):
        new_rows = [
            {"recording_id": batch_id, "seq": 0},
            {"recording_id": batch_id // 2, "seq": batch_id + 1},
        ]
        samples_df = store.add(
            made_up.table(spark, new_rows, SAMPLES_SCHEMA).coalesce(1),
            f"batch{batch_id}",
        )
        file_counts.append(len(samples_df.inputFiles()))

    assert index_by_key(samples_df, "recording_id", "seq").keys() == {
        (33, 0),
        (16, 0),
        (16, 33),
        (16, 34),
    }
    assert max(file_counts[17:]) <= max(file_counts[:17]) + 1 <= 8


def test_file_stream_predictions_match_morning_run(spark, tables):
    actual_df = streams.stream_score_files(spark, tables)
    assert_same_rows(
        actual_df,
        jobs.morning_check_run(spark, tables).select(*actual_df.columns),
        ["filename"],
    )
