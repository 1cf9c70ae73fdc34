import numpy as np
import pytest

from doorpulse.llm import queries, queries_sql
from doorpulse.llm.neighbours import (
    Tile,
    compute_distance_bounds,
    find_nearest_neighbours,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import made_up
from tests.made_up import table


def embeddings(spark, rows):
    records = [
        {"vec_id": vec_id, "embedding": vector, "distance": "extra", "rank": "extra"}
        for vec_id, vector in rows
    ]
    return table(
        spark,
        records,
        "vec_id long, embedding array<float>, distance string, rank string",
    ).repartition(3)


@pytest.mark.parametrize("width", [1, 64, 1500])
def test_distance_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, width)) * 10.0 ** rng.integers(-20, 20, (60, 1))
    tile = Tile.of(np.arange(60), vectors)
    lower, upper = compute_distance_bounds(tile, tile)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    norms = np.linalg.norm(vectors, axis=1)
    assert (
        tile.codes.dtype == np.int8
        and (lower <= distances).all()
        and (distances <= upper).all()
    )
    assert (upper - lower <= 0.03 * np.add.outer(norms, norms)).all()


@pytest.mark.parametrize("limits, tile_rows", [({}, 512), ({"block_rows": 20}, 7)])
def test_perfect_recall_with_duplicates_ties_and_outliers(
    spark, limit, limits, tile_rows
):
    limit(**limits)
    rng = np.random.default_rng(1)
    vector_groups = [
        rng.normal(size=(300, 8)),
        np.ones((200, 8)),
        1 + rng.normal(0, 1e-4, (100, 8)),
        rng.integers(1, 3, (100, 8)),
    ]
    vectors = (
        rng.permutation(np.vstack([*vector_groups, np.full((1, 8), 1e30)]))
        .astype(np.float32)
        .astype(float)
    )
    df = embeddings(spark, enumerate(vectors.tolist()))

    expected = []
    for query_id in range(0, len(vectors), 7):
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1)).tolist()
        neighbours = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )[:10]
        expected += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "distance": distance}
            for rank, (distance, vec_id) in enumerate(neighbours, 1)
        ]
    assert_same_rows(
        find_nearest_neighbours(df.filter("vec_id % 7 = 0"), df, tile_rows=tile_rows),
        expected,
        ["query_id", "rank"],
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = embeddings(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)])
    actual = sorted(
        tuple(row.values()) for row in collect_rows(find_nearest_neighbours(df, df))
    )
    assert actual == [(0, 1, 1, 3.0), (0, 2, 1, 3.0), (1, 1, 0, 3.0)]
    assert (
        find_nearest_neighbours(df.limit(0), df).isEmpty()
        and find_nearest_neighbours(df, df.limit(0)).isEmpty()
    )


def test_query_matches_reference_sql(spark, tables):
    expected = made_up.run_sql(tables, queries_sql.EMBEDDING_NEIGHBOURS)
    assert_same_rows(
        queries.embedding_neighbours(spark, tables), expected, ["query_id", "rank"]
    )
