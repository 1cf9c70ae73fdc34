"""Test every corpus query on the edge-case ("odd") tables, which have nulls in most columns and duplicate texts."""

import os

import pytest

from doorpulse.llm import queries, queries_sql
from tests.comparing import assert_same_rows, index_by_key
from tests.llm import made_up

# Query -> (reference SQL, key columns of the result).
QUERIES_WITH_SQL = {
    queries.language_model_scores: (queries_sql.LANGUAGE_MODEL_SCORES, ["doc_id"]),
    queries.embedding_neighbours: (
        queries_sql.EMBEDDING_NEIGHBOURS,
        ["query_id", "rank"],
    ),
    queries.url_verdicts: (queries_sql.URL_VERDICTS, ["page_id"]),
    queries.archived_pages: (queries_sql.ARCHIVED_PAGES, ["page_id"]),
}
# Query -> (source table, ID column, predicate that exactly one result row per ID must satisfy).
QUERIES_WITHOUT_SQL = {
    queries.toxicity_scores: (
        "documents",
        "doc_id",
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5)",
    ),
    queries.quality_scores: (
        "documents",
        "doc_id",
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.3)",
    ),
    queries.benchmark_contamination: (
        "documents",
        "doc_id",
        "contaminated = (item_id IS NOT NULL)",
    ),
    queries.sequence_packing: (
        "documents",
        "doc_id",
        "start + length = doc_tokens AND offset + length <= 2048",
    ),
    queries.near_duplicate_groups: (
        "documents",
        "doc_id",
        "component_id <= doc_id AND length(fingerprint) = 16",
    ),
    queries.page_main_texts: ("pages", "page_id", "n_chars = length(text)"),
}


@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_handles_all_edge_case_rows(spark, side_by_side, query):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("there are no odd tables")

    def check_query(query):
        if query in QUERIES_WITH_SQL:
            sql, key = QUERIES_WITH_SQL[query]
            assert_same_rows(
                query(spark, data_dir), made_up.run_sql(data_dir, sql), key
            )
        else:
            table, key, condition = QUERIES_WITHOUT_SQL[query]
            input_rows = index_by_key(
                made_up.run_sql(data_dir, f"SELECT {key} FROM {table}"), key
            )
            assert (
                index_by_key(query(spark, data_dir).filter(condition), key).keys()
                == input_rows.keys()
            )

    side_by_side(check_query)
