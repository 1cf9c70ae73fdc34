"""Test that all queries handle empty tables and that their physical plans scale."""

import re

import pyarrow.parquet as pq
import pytest

from doorpulse.queries import (
    catalogue,
    deployed,
    drift,
    exchange,
    ingest,
    jobs,
    results,
    training,
    waveforms,
)
from doorpulse.sources.tables import TABLE_SCHEMAS, table_path

QUERIES = list(catalogue().values())

# Expected row counts for queries that return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    drift.baseline_profile: 20,
    drift.approx_baseline_profile: 20,
    drift.baseline_write_once: 20,
    deployed.model_store_checks: 3,
    jobs.validate_outputs_job: 4,
    jobs.retrain_notice_job: 1,
    training.training_marker: 1,
    exchange.baseline_document_export: 162,
}


@pytest.fixture(scope="module")
def empty_tables(tiny_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(tiny_tables, name)).empty_table(),
            table_path(folder, name),
        )
    return folder


@pytest.fixture
def plan_of(spark, tables, capsys):
    def explain(query):
        query(spark, tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_keyed_shuffles(plan):
    return len(re.findall(r"Arguments: (hash|range)partitioning", plan))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables(spark, empty_tables, side_by_side, query):
    def check_row_count(query):
        assert len(query(spark, empty_tables).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            query, 0
        )

    side_by_side(check_row_count)


@pytest.mark.parametrize(
    "query",
    [
        waveforms.waveform_features,
        waveforms.side_features,
        waveforms.phase_feature_table,
    ],
)
def test_feature_queries_use_one_shuffle_and_no_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert count_keyed_shuffles(plan) == 1 and not re.search(
        "Arrow|Python|door_id", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.csv_recording_points,
        deployed.stored_forest_decisions,
        deployed.model_scores,
    ],
)
def test_parsing_and_scoring_need_no_keyed_shuffle(plan_of, query):
    assert count_keyed_shuffles(plan_of(query)) == 0


def test_filters_and_projections_are_pushed_down(plan_of):
    plan = plan_of(results.filtered_result_page)
    assert (
        "EqualTo(car,1)" in plan
        and "model_details" not in plan
        and "TakeOrderedAndProject" in plan
    )
    assert "content" not in plan_of(ingest.recording_folder_scan)


def test_score_trend_applies_window_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 40, Partial", plan_of(results.score_trend))


def test_both_model_levels_share_one_python_operator(plan_of):
    assert (
        len(
            re.findall(
                r"^\(\d+\) (ArrowEvalPython|MapInArrow)",
                plan_of(deployed.model_scores),
                re.M,
            )
        )
        == 1
    )


def test_alert_causes_are_ranked_without_keyed_shuffle(plan_of):
    assert count_keyed_shuffles(plan_of(results.alert_causes)) == 0
