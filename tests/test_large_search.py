"""Tests that neighbour search on large groups is correct and avoids replicating each row to many tasks."""

import numpy as np
import pytest

from doorpulse.operators.blocks import (
    MEMBERS_SCHEMA,
    GroupStats,
    LargeGroups,
    explode_blocks,
)
from doorpulse.operators.detectors import neighbours
from doorpulse.operators.detectors.failures import FailureTracker
from doorpulse.operators.spread.tasks import map_rows
from tests import brute_force, made_up
from tests.comparing import index_by_key
from tests.test_search import REFERENCE_VECTOR_CASES
from tests.traffic import measure_shuffle_bytes


@pytest.mark.parametrize("approximate", [False, True])
def test_rows_are_not_replicated_to_every_small_candidate_cell(
    spark, limit, approximate
):
    limit(block_rows=100)
    vectors = np.random.default_rng(0).normal(size=(12_000, 5)) @ np.random.default_rng(
        1
    ).normal(size=(5, 20))
    members = [
        {"row_id": i, "vector": vector} for i, vector in enumerate(vectors.tolist())
    ]
    rows = [{"model_id": "m", "members": members[start::20]} for start in range(20)]
    groups = LargeGroups(
        made_up.table(spark, rows, f"model_id string, {MEMBERS_SCHEMA}"),
        GroupStats(1, 12_000, 12_000),
    )

    (graph, _), shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: neighbours.build_distributed_graph(
            groups, approximate, FailureTracker(spark)
        ),
    )
    actual = index_by_key(explode_blocks(graph.blocks), "row_id")
    expected = np.argsort(brute_force.distances(vectors[:200], vectors), axis=1)[
        :, 1:21
    ]
    recall = np.mean(
        [np.isin(actual[i]["neighbour_id"], expected[i]) for i in range(200)]
    )
    assert len(actual) == len(vectors) and recall >= (0.95 if approximate else 1)
    assert vectors.nbytes < shuffle_bytes < 16 * vectors.nbytes


def test_graph_fetch_does_not_shuffle_neighbour_ids(spark, limit):
    limit(block_rows=400)
    rng, n = np.random.default_rng(0), 4000
    vectors = rng.normal(size=(n, 12)).tolist()
    ids = rng.integers(1 << 62, size=n).tolist()
    members = [
        {"row_id": row_id, "vector": vector} for row_id, vector in zip(ids, vectors)
    ]
    rows = [{"model_id": "m", "members": members[start::10]} for start in range(10)]
    groups = LargeGroups(
        made_up.table(spark, rows, f"model_id string, {MEMBERS_SCHEMA}"),
        GroupStats(1, n, n),
    )
    graph, vector_blocks = neighbours.build_distributed_graph(
        groups, True, FailureTracker(spark)
    )
    value_blocks = vector_blocks.selectExpr(
        "block",
        "transform(members, m -> struct(m.row_id, m.vector[0] AS x)) AS members",
    )
    get_neighbour_values = neighbours.of_neighbours

    def attach_neighbour_values(block):
        yield {
            **block,
            "members": {
                "row_id": block["members"]["row_id"],
                "x": get_neighbour_values(block)["x"],
            },
        }

    output_schema = (
        "model_id string, members array<struct<row_id: bigint, x: array<double>>>"
    )
    fetched = explode_blocks(
        map_rows(graph.fetch(value_blocks, "x"), attach_neighbour_values, output_schema)
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: index_by_key(fetched, "row_id")
    )
    x_by_row_id = {row_id: vector[0] for row_id, vector in zip(ids, vectors)}
    for row_id, row in index_by_key(explode_blocks(graph.blocks), "row_id").items():
        assert list(actual[row_id]["x"]) == [
            x_by_row_id[neighbour_id] for neighbour_id in row["neighbour_id"]
        ]
    assert len(actual) == n and shuffle_bytes < 24 * n * neighbours.N_NEIGHBOURS


@pytest.mark.parametrize("name", REFERENCE_VECTOR_CASES)
@pytest.mark.parametrize("radius", [np.inf, 1.0])
def test_cell_searcher_matches_brute_force(name, radius):
    reference_vectors = REFERENCE_VECTOR_CASES[name]
    queries = np.vstack(
        [
            reference_vectors[:600],
            3 * reference_vectors[:20],
            1e6 * reference_vectors[:5],
        ]
    )
    distances = brute_force.distances(queries, reference_vectors)
    expected = [
        [i for i in np.argsort(row, kind="stable")[:9] if row[i] <= radius]
        for row in distances
    ]

    actual = neighbours.CellSearcher(reference_vectors, 9, 40).search(
        queries, np.full(len(queries), radius)
    )
    assert [
        part.tolist()
        for part in np.split(actual.positions, np.cumsum(actual.counts)[:-1])
    ] == expected
