"""Tests for table storage: lossless round trips and read consistency after failed writes."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from doorpulse import cli
from doorpulse.operators.drift import profile
from doorpulse.operators.training import train
from doorpulse.queries.results import dashboard_documents
from doorpulse.settings import Settings
from doorpulse.sources.baseline import BaselineStore
from doorpulse.sources.documents import document_writer, build_result_documents
from doorpulse.sources.features import (
    FeatureSnapshots,
    FeatureTable,
    try_read_features,
    read_feature_csv,
    read_features,
)
from doorpulse.sources.filesystem import HadoopPath
from doorpulse.sources.formats import csv_writer
from doorpulse.sources.logger_folder import read_recording_files
from doorpulse.sources.models import ModelStore
from doorpulse.sources.results import ResultStore, try_read_results
from doorpulse.sources.versions import (
    POINTER_FILE,
    KeyedTable,
    VersionedFolder,
    read_latest,
)
from tests import made_up
from tests.comparing import assert_same_rows, index_by_key, collect_rows, run_sql

# Synthetic strings that exercise quoting, trimming and null marker handling.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "01",
    " 1 ",
    "１",
    'a,"b"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\\N",
    "null",
    "\\",
    '""',
    "#x",
    "\ufeffa",
    "髙﨑",
]
EDGE_CASE_NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.1 + 0.2,
    5e-324,
    -1.7976931348623157e308,
    1e22,
]

# This timestamp falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 123456)

WRITE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def inject_failure(df):
    return df.filter(F.raise_error("stopped for the test").isNull())


def test_feature_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        {
            **row,
            "station": text,
            "filename": text,
            "energy": number,
            "recorded_at": DST_GAP_TIMESTAMP,
        }
        for row, text, number in zip(
            made_up.make_feature_rows(99),
            [*EDGE_CASE_STRINGS, None],
            EDGE_CASE_NUMBERS * 3,
        )
    ]
    csv_writer(made_up.features(spark, rows)).save(f"{tmp_path}/features.csv")
    assert_same_rows(
        read_feature_csv(spark, f"{tmp_path}/features.csv"),
        rows,
        ["row_id"],
        tolerance=0,
    )


def test_spreadsheet_csv_columns_are_resolved_by_header(spark, tmp_path):
    text = "timestamp,note,car,energy,data_points\r\n"
    text += "2026-03-08 02:30:00,x,01,,220\r\n2026-03-09 00:00:00,y,,1.5,220\r\n"
    (tmp_path / "export.csv").write_bytes(text.encode("utf-8-sig"))
    assert collect_rows(read_features(spark, f"{tmp_path}/export.csv")) == [
        {
            "recorded_at": datetime(2026, 3, 8, 2, 30),
            "car": "01",
            "data_points": 220,
            "energy": None,
        },
        {
            "recorded_at": datetime(2026, 3, 9),
            "car": "unknown",
            "data_points": 220,
            "energy": 1.5,
        },
    ]


def test_merges_schemas_across_parquet_files(spark, tmp_path):
    pq.write_table(pa.table({"row_id": [1]}), tmp_path / "a.parquet")
    pq.write_table(
        pa.table({"energy": [2.5], "car": [3], "row_id": [2]}), tmp_path / "b.parquet"
    )
    expected = [
        {"row_id": 1, "car": "unknown", "energy": None},
        {"row_id": 2, "car": "3", "energy": 2.5},
    ]
    assert_same_rows(read_features(spark, str(tmp_path)), expected, ["row_id"])


def test_csv_header_mismatch_raises_error_with_filename(spark, tmp_path):
    folder = tmp_path / "features.csv"
    folder.mkdir()
    (folder / "a.csv").write_bytes("car,door\n1,2\n3,4\n".encode("utf-8-sig"))
    (folder / "b.csv").write_text("car,door\n5,6\n")
    assert index_by_key(read_features(spark, str(folder)), "car", "door").keys() == {
        ("1", "2"),
        ("3", "4"),
        ("5", "6"),
    }
    (folder / "c.csv").write_text("door,car\n8,7\n")
    with pytest.raises(WRITE_EXCEPTIONS, match=r"[abc]\.csv"):
        read_features(spark, str(folder)).collect()


def test_reads_and_writes_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.elsewhere.link./site", tmp_path.as_uri()
    )
    filenames = made_up.write_recordings(tmp_path / "raw", range(2))
    made_up.write_recordings(tmp_path / "raw" / "year=2025", range(5, 7))
    (tmp_path / "raw" / "empty.csv").touch()
    files = index_by_key(
        read_recording_files(spark, "viewfs://elsewhere/site/raw"), "path"
    )
    assert {name: row["content"] for name, row in files.items()} == {
        name: (tmp_path / "raw" / name).read_bytes()
        for name in [*filenames, "empty.csv"]
    }
    for content in (b"first", b"second"):
        HadoopPath(spark, "viewfs://elsewhere/site/note").publish(content)
    assert (tmp_path / "note").read_bytes() == b"second"


def test_pointer_lists_files_of_latest_committed_version(spark, tmp_path):
    path = f"{tmp_path}/a b"
    folder = VersionedFolder(spark, path)
    other_reader = VersionedFolder(spark, path)
    assert read_latest(spark, path, "rows", "id bigint").isEmpty()
    for n_rows in (9, 4):
        folder.replace(
            {
                "rows": spark.range(n_rows),
                "parts": spark.range(2)
                .selectExpr("id", "id AS p")
                .write.partitionBy("p"),
            }
        )
        assert other_reader.read("rows").count() == n_rows
    with pytest.raises(WRITE_EXCEPTIONS):
        folder.replace({"rows": inject_failure(spark.range(7))})

    assert read_latest(spark, path, "rows", "id bigint").count() == 4
    files = json.loads((tmp_path / "a b" / POINTER_FILE).read_text())["files"]["parts"]
    assert [
        pq.ParquetFile(f"{path}/{file}").read()["id"].to_pylist() for file in files
    ] == [[0], [1]]


def test_result_json_round_trip_is_lossless(spark, tmp_path):
    feature_lists = [
        None,
        [],
        [None],
        [{"name": None, "value": float("nan")}, {"name": "", "value": None}],
    ]
    rows = [
        {
            "car": text,
            "score": number,
            "features": features,
            "recorded_at": DST_GAP_TIMESTAMP,
            "label": "danger",
        }
        for text, number, features in zip(
            EDGE_CASE_STRINGS, EDGE_CASE_NUMBERS * 2, feature_lists * 4
        )
    ]
    results_df = made_up.results(spark, [*rows, {"predicted_at": DST_GAP_TIMESTAMP}])
    store = ResultStore(spark, str(tmp_path))
    store.save_as_json(results_df)

    assert_same_rows(
        try_read_results(spark, str(tmp_path)), results_df, ["result_no"], tolerance=0
    )
    summaries = index_by_key(store.summaries(), "predicted_at")
    assert (
        summaries[made_up.ARRIVAL_TIME]["danger"],
        summaries[DST_GAP_TIMESTAMP]["normal"],
    ) == (16, 1)


def test_reads_result_documents_in_map_and_array_layouts(spark, tmp_path):
    detail = {"score": 0.25, "label": "normal", "source": "unified"}
    array_layout = {
        "model_details": [{"name": "unified_lof", **detail}],
        "features": [{"name": "energy", "value": 0.1 + 0.2}],
    }
    map_layout = {
        "model_details": {"unified_lof": detail},
        "features": {"energy": 0.1 + 0.2},
    }
    entries = [
        {"id": "a", "datetime": "2026-03-08 02:30:00", "score": 0.5, **map_layout},
        {
            "result_id": "a",
            "recorded_at": "2026-03-08T02:30:00",
            "score": 0.5,
            **array_layout,
        },
    ]
    path = tmp_path / "results.json"
    path.write_text(
        json.dumps(
            {
                "predicted_at": DST_GAP_TIMESTAMP.isoformat(),
                "total": 2,
                "results": entries,
            },
            indent=2,
        )
    )

    expected_fields = {
        "result_id": "a",
        "recorded_at": datetime(2026, 3, 8, 2, 30),
        "predicted_at": DST_GAP_TIMESTAMP,
        "score": 0.5,
        **array_layout,
    }
    actual_df = try_read_results(spark, str(path)).select("result_no", *expected_fields)
    assert collect_rows(actual_df) == [
        {"result_no": 1, **expected_fields},
        {"result_no": 2, **expected_fields},
    ]


def test_exported_documents_are_strict_json_and_round_trip(spark, tmp_path):
    details = [
        {"name": "unified_lof", "score": 0.25, "label": "normal", "source": "unified"}
    ]
    base_row = {
        "recorded_at": datetime(2026, 3, 8, 2, 30),
        "score": 0.9,
        "label": "danger",
        "model_details": details,
    }
    rows = [
        {**base_row, "car": text, "features": [{"name": text, "value": 0.1 + 0.2}]}
        for text in EDGE_CASE_STRINGS
    ]
    invalid_features = [
        {"name": "a", "value": float("inf")},
        {"name": "a", "value": 1.0},
        {"name": None, "value": 2.0},
        None,
    ]
    results_df = made_up.results(
        spark,
        [
            *rows,
            {
                "predicted_at": DST_GAP_TIMESTAMP,
                "score": float("nan"),
                "features": invalid_features,
            },
        ],
    )
    document_writer(
        build_result_documents(results_df.repartition(3), per_document=6)
    ).save(f"{tmp_path}/results.json")

    files = sorted(tmp_path.glob("results.json/run=*/document_no=*/part-*"))
    single_page, *pages = (
        json.loads(file.read_bytes(), parse_constant=pytest.fail) for file in files
    )
    assert [
        (page["document_no"], page["n_documents"], page["danger"]) for page in pages
    ] == [(n, 3, 16) for n in (1, 2, 3)]
    assert [
        entry["car"] for page in pages for entry in page["results"]
    ] == EDGE_CASE_STRINGS
    assert (
        single_page["results"][0]["score"],
        single_page["results"][0]["features"],
    ) == (None, {"a": None})
    actual_df = try_read_results(spark, f"{tmp_path}/results.json")
    assert_same_rows(
        actual_df.filter("label = 'danger'"),
        results_df.filter("label = 'danger'"),
        ["result_no"],
        tolerance=0,
    )


def test_each_result_appears_in_exactly_one_document(spark, tables):
    documents = [
        json.loads(row["document"])
        for row in collect_rows(dashboard_documents(spark, tables))
    ]
    expected = index_by_key(
        run_sql(tables, "SELECT result_no, result_id FROM result_history"), "result_no"
    )

    entries = index_by_key(
        [entry for document in documents for entry in document["results"]], "result_no"
    )
    assert {no: entry["id"] for no, entry in entries.items()} == {
        no: row["result_id"] for no, row in expected.items()
    }
    assert sum(
        document["total"] for document in documents if document["document_no"] == 1
    ) == len(expected)


def test_baseline_is_imported_from_json_only_once(spark, tmp_path):
    base_stats = {
        "mean": 0.1 + 0.2,
        "std": float("nan"),
        "p25": 1.0,
        "p50": 2.0,
        "p75": 3.0,
    }
    stats = {"energy": {**base_stats, "min": 0, "max": 9.5}}
    (tmp_path / "first.json").write_text(
        json.dumps(
            {
                "created_at": DST_GAP_TIMESTAMP.isoformat(),
                "n_samples": 7,
                "stats": stats,
            }
        )
    )
    (tmp_path / "other.json").write_text("{}")

    def run_import(name):
        return cli.main(
            [
                "import-baseline",
                f"{tmp_path}/{name}.json",
                "--models",
                f"{tmp_path}/models",
            ]
        )

    assert [run_import("other"), run_import("first"), run_import("first")] == [1, 0, 1]
    expected = {
        "feature": "energy",
        **base_stats,
        "std": None,
        "min_value": 0.0,
        "max_value": 9.5,
        "n_samples": 7,
    }
    baseline_df = BaselineStore(spark, f"{tmp_path}/models").read()
    assert_same_rows(
        baseline_df,
        [{**expected, "created_at": DST_GAP_TIMESTAMP}],
        ["feature"],
        tolerance=0,
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(WRITE_EXCEPTIONS):
        folder.replace({"a": inject_failure(spark.range(9))})
    assert not folder.exists() and try_read_results(spark, str(tmp_path)) is None

    folder.replace({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(WRITE_EXCEPTIONS):
        folder.replace({"a": spark.range(9), "b": inject_failure(spark.range(9))})
    for _ in range(2):
        folder.add({"a": spark.range(2)}, tag="only-once")
    assert folder.read("a").count() == 3

    old_paths = folder.paths()
    folder.replace({"a": spark.range(5)})
    assert (
        folder.read("a").count(),
        folder.read("a", tag="only-once").count(),
        folder.superseded(),
    ) == (5, 2, old_paths)


def test_keyed_table_compaction_preserves_data(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        max_pending=2,
    )
    for batch_id in (1, 2, 3, 3, 4):
        table.upsert(
            spark.range(batch_id).withColumn("n", F.lit(1).cast("bigint")),
            f"batch{batch_id}",
        )

    assert {row["id"]: row["n"] for row in collect_rows(table.read())} == {
        0: 4,
        1: 3,
        2: 2,
        3: 1,
    }
    assert len(VersionedFolder(spark, str(tmp_path)).paths()) == 2


def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path):
    first_date = date(2026, 3, 1)
    second_date = date(2026, 3, 2)
    snapshots = FeatureSnapshots(spark, str(tmp_path))
    assert try_read_features(spark, str(tmp_path)) is None

    snapshots.save(
        made_up.features(
            spark,
            made_up.make_feature_rows(3, run_date=first_date)
            + made_up.make_feature_rows(4, run_date=second_date),
        )
    )
    snapshots.save(
        made_up.features(spark, made_up.make_feature_rows(1, run_date=first_date))
    )
    with pytest.raises(WRITE_EXCEPTIONS):
        snapshots.save(
            inject_failure(
                made_up.features(
                    spark, made_up.make_feature_rows(9, run_date=second_date)
                )
            )
        )

    actual = {
        row["run_date"]: (row["n_rows"], row["is_latest"])
        for row in collect_rows(snapshots.inventory())
    }
    assert actual == {first_date: (1, False), second_date: (4, True)}
    assert (
        snapshots.on(first_date).count(),
        read_features(spark, str(tmp_path)).count(),
    ) == (1, 4)


def test_feature_merge_is_order_independent_and_idempotent(spark, tmp_path):
    old_rows = made_up.make_feature_rows(3, run_date=date(2026, 1, 1))
    new_rows = [
        {**old_rows[0], "row_id": row_id, "run_date": date(2026, 2, 1), "energy": None}
        for row_id in (8, 7)
    ]
    expected = [
        {**row, "first_run_date": date(2026, 1, 1)}
        for row in (new_rows[0], *old_rows[1:])
    ]
    for name, batches in {
        "forwards": [old_rows, new_rows],
        "backwards": [new_rows, old_rows, new_rows, old_rows],
    }.items():
        table = FeatureTable(spark, f"{tmp_path}/{name}")
        for batch in batches:
            table.merge(made_up.features(spark, batch))
        assert_same_rows(table.read(), expected, ["filename"])


def test_only_first_committed_baseline_is_kept(spark, tmp_path):
    store = BaselineStore(spark, str(tmp_path))
    with pytest.raises(WRITE_EXCEPTIONS):
        store.save_if_absent(
            inject_failure(
                profile(made_up.features(spark, made_up.make_feature_rows(2)))
            ),
            DST_GAP_TIMESTAMP,
        )
    assert store.read() is None

    for n_rows in (5, 9):
        store.save_if_absent(
            profile(made_up.features(spark, made_up.make_feature_rows(n_rows))),
            DST_GAP_TIMESTAMP,
        )
    duration = index_by_key(store.read(), "feature")["duration"]
    assert (duration["n_samples"], duration["std"], duration["created_at"]) == (
        5,
        0.0,
        DST_GAP_TIMESTAMP,
    )


def test_model_merge_fully_replaces_retrained_groups_and_preserves_others(
    spark, tmp_path
):
    rows = made_up.make_feature_rows(12) + made_up.make_feature_rows(12, 100, door="2")
    store = ModelStore(spark, str(tmp_path))
    assert store.load().models.isEmpty()
    store.merge(
        train(
            made_up.features(spark, rows), Settings(levels=("individual",))
        ).model_set()
    )

    lof_only = Settings(levels=("individual",), algorithms=("lof",))
    retrained = train(
        made_up.features(spark, made_up.make_feature_rows(15, door="2")), lof_only
    ).model_set()
    for _ in range(2):
        store.merge(retrained)
        sizes = {
            key: row["n_samples"]
            for key, row in index_by_key(
                store.load().distributions, "model_id", "algorithm"
            ).items()
        }
        assert (
            len(sizes) == 4
            and sizes["car1_door1_open", "lof"] == 12
            and sizes["car1_door2_open", "lof"] == 15
        )
        counts = (
            store.load()
            .models.agg(F.count("scaler"), F.count("lof"), F.count("isolation_forest"))
            .first()
        )
        assert tuple(counts) == (2, 2, 1)
