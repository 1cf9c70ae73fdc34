import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from doorpulse.cluster import store
from doorpulse.llm.tables import read_table
from tests.comparing import collect_rows
from tests.llm import made_up

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_pipeline_filters_bad_documents_and_packs_most_clean_ones(spark, tables):
    docs = made_up.run_sql(
        tables,
        """SELECT doc_id, toxic, quality, doc_id > min(doc_id) OVER (PARTITION BY text) AS is_copy,
            EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) AS quotes
        FROM documents d LEFT JOIN labels USING (doc_id)""",
    )
    packed_ids = {
        row["doc_id"]
        for row in collect_rows(corpus_pipeline.run(spark, tables).select("doc_id"))
    }

    def retention_rate(predicate):
        ids = [doc["doc_id"] for doc in docs if predicate(doc)]
        return len(packed_ids.intersection(ids)) / len(ids)

    assert (
        retention_rate(lambda doc: doc["is_copy"])
        == retention_rate(lambda doc: doc["quotes"])
        == 0
    )
    assert (
        retention_rate(lambda doc: doc["toxic"]) < 0.1
        and retention_rate(lambda doc: doc["quality"] == 0) < 0.05
    )
    assert (
        retention_rate(
            lambda doc: doc["quality"]
            and not (doc["toxic"] or doc["is_copy"] or doc["quotes"])
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "name, n_kept",
    [("toxicity", 7), ("quality", 5), ("near_dedup", 4), ("decontamination", 7)],
)
def test_filter_handles_edge_case_rows_and_preserves_schema(
    spark, tiny_tables, name, n_kept
):
    clean_sql = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND toxic = 0"
    uncontaminated_condition = (
        "NOT EXISTS (FROM benchmark b WHERE contains(documents.text, b.text))"
    )
    texts = sorted(
        {
            row["text"]
            for row in made_up.run_sql(
                tiny_tables, f"{clean_sql} AND {uncontaminated_condition}"
            )
        },
        key=len,
    )
    words = " ".join(texts).split(" ")
    typical_text = texts[len(texts) // 2]
    long_text = " ".join(random.Random(0).choices(words, k=100_000))
    docs = made_up.documents(
        spark,
        [None, "", typical_text, typical_text, typical_text, typical_text, long_text],
        [-1, -2, -3, -3, -4, None, -5],
    )

    filtered_df = store(FILTERS[name](spark, docs, tiny_tables))
    assert (
        filtered_df.dtypes == docs.dtypes
        and filtered_df.count() == n_kept
        and filtered_df.exceptAll(docs).isEmpty()
    )


def test_all_stages_handle_empty_input(spark, tiny_tables):
    docs = read_table(spark, tiny_tables, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, tiny_tables))
    assert docs.isEmpty() and "sequence_id" in docs.columns


def test_failed_run_resumes_after_last_completed_stage(
    spark, tiny_tables, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_pipeline(spark, tiny_tables, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    outputs = {
        name: collect_rows(df)
        for name, df in corpus_pipeline.run_pipeline(
            spark, tiny_tables, str(tmp_path)
        ).items()
    }

    ids = [{row["doc_id"] for row in outputs[name]} for name, _ in stages]
    assert ids[0] > ids[1] > ids[2] >= ids[3] == ids[4] != set()
    assert sum(row["length"] for row in outputs["sequences"]) == sum(
        row["length"] for row in outputs["packing"]
    )
