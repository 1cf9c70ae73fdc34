import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorpulse.llm import queries
from doorpulse.llm.tables import get_training_labels
from doorpulse.llm.toxicity import (
    _calibrate,
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.comparing import index_by_key, collect_rows
from tests.llm import made_up


def generate_toxic_text(rng, count):
    return " ".join(
        rng.choice(made_up.INSULTS) if i % 25 == 3 else w
        for i, w in enumerate(made_up.generate_words(rng, count))
    )


def train_toxicity_model(spark, toxic, clean, **options):
    labels = {
        doc_id: int(doc_id < len(toxic)) for doc_id in range(len(toxic) + len(clean))
    }
    return fit_toxicity(
        made_up.documents(spark, toxic + clean),
        made_up.labels(spark, labels),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    duplicate_text = f"{generate_toxic_text(rng, 60)} xylophone and zeppelin"
    toxic = [generate_toxic_text(rng, 150) for _ in range(40)] + [duplicate_text] * 60
    return train_toxicity_model(
        spark,
        toxic,
        [made_up.generate_prose(rng, 150) for _ in range(300)] + [None, ""],
    )


def reference_segments(scores, start, end):
    """Find the highest-scoring segment in a range (shortest on ties), then recurse on both sides."""
    spans = [
        (i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
        if sum(scores[i:j]) > 0
    ]
    if not spans:
        return []
    i, j = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    return [
        *reference_segments(scores, start, i),
        (i, j),
        *reference_segments(scores, j, end),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=16))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    hits = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in hits], [prefix_sums[i + 1] for i in hits]
    )
    assert [
        (hits[segment.first], hits[segment.last] + 1) for segment in segments
    ] == reference_segments(scores, 0, len(scores))


def test_max_segment_score_of_clean_text_follows_extreme_value_distribution():
    scores = np.array([1.0, 1.7, 2.6])
    toxic_probs = np.array([0.03, 0.02, 0.02])
    background_score, rate = _calibrate(scores, toxic_probs)
    clean_probs = toxic_probs * np.exp(-scores)
    token_scores = np.random.default_rng(0).choice(
        [*scores, background_score],
        (2000, 4000),
        p=[*clean_probs, 1 - sum(clean_probs)],
    )
    prefix_sums = np.cumsum(token_scores, axis=1)
    max_scores = (prefix_sums - np.minimum.accumulate(prefix_sums, axis=1)).max(axis=1)
    for score in (6, 7, 8):
        assert (max_scores >= score).mean() == pytest.approx(
            1 - np.exp(-rate * 4000 * np.exp(-score)), rel=0.3
        )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(1)
    first = "Blockhead, you lackwit of a dunderpate"
    second = "nincompoop, blockhead and lackwit"
    text = f"é {made_up.generate_prose(rng, 3000)} {first}. {made_up.generate_prose(rng, 200_000)} {second}"
    (row,) = collect_rows(score_toxicity(made_up.documents(spark, [text]), model))
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        first,
        second,
    ]
    assert row["score"] > 0.5 and row["p_value"] < min(
        passage["p_value"] for passage in row["passages"]
    )


def test_model_generalises_from_stems_and_ignores_training_duplicates(spark, model):
    texts = ["such blockheads and lackwits", "a xylophone and zeppelin and a xylophone"]
    rows = index_by_key(
        score_toxicity(made_up.documents(spark, texts), model), "doc_id"
    )
    assert rows[0]["score"] > 0.5 and rows[1]["p_value"] == 1


def test_clean_word_sharing_prefix_with_toxic_term_is_not_flagged(spark):
    rng = random.Random(0)
    shared_prefix_texts = [
        f"{made_up.generate_prose(rng, 150)} blockade" for _ in range(12)
    ]
    model = train_toxicity_model(
        spark,
        [generate_toxic_text(rng, 150) for _ in range(80)],
        [made_up.generate_prose(rng, 150) for _ in range(900)] + shared_prefix_texts,
    )
    filtered_df = drop_toxic(
        made_up.documents(spark, ["blockade " * 9, "blockhead " * 9]), model
    )
    assert index_by_key(filtered_df, "doc_id").keys() == {0}


def test_duplicate_clean_texts_do_not_lower_toxic_term_log_odds(spark):
    # Synthetic texts. Duplicates make up a third of all rows.
    rng = random.Random(0)
    toxic = [generate_toxic_text(rng, 150) for _ in range(40)]
    clean = [made_up.generate_prose(rng, 150) for _ in range(300)]
    clean_with_insult = (
        f"{made_up.generate_prose(rng, 20)} lackwit {made_up.generate_prose(rng, 20)}"
    )
    baseline_model, duplicates_model = (
        train_toxicity_model(spark, toxic, clean + [clean_with_insult] * n_copies)
        for n_copies in (1, 170)
    )
    filtered_df = drop_toxic(
        made_up.documents(
            spark, [clean_with_insult, "lackwit, you lackwit of a lackwit"]
        ),
        duplicates_model,
    )
    assert index_by_key(filtered_df, "doc_id").keys() == {0}
    assert (
        duplicates_model.terms.tolist() == baseline_model.terms.tolist()
        and duplicates_model.log_odds == pytest.approx(baseline_model.log_odds)
    )


def test_term_with_moderate_odds_contributes_to_score(spark):
    # Synthetic texts. "oaf" is ten times more likely in the toxic class.
    rng = random.Random(0)
    texts_with_term = [
        f"{made_up.generate_prose(rng, 75)} oaf {made_up.generate_prose(rng, 75)}"
        for _ in range(70)
    ]
    model = train_toxicity_model(
        spark,
        texts_with_term[:40],
        texts_with_term[40:] + [made_up.generate_prose(rng, 150) for _ in range(270)],
    )
    filtered_df = drop_toxic(
        made_up.documents(
            spark, [texts_with_term[-1], "oaf, you oaf of an oaf, such an oaf"]
        ),
        model,
    )
    assert index_by_key(filtered_df, "doc_id").keys() == {0}


def test_handles_nulls_duplicates_and_empty_input(spark, model):
    toxic = "blockhead lackwit blockhead"
    docs = made_up.documents(
        spark,
        [None, "", "fine", "fine", toxic, toxic, "fine"],
        [1, 2, 3, 3, 3, None, None],
    )
    scores = sorted(row["score"] for row in collect_rows(score_toxicity(docs, model)))
    assert (
        len(set(scores[:5])) == 1
        and 0 < scores[0] < 0.001
        and 0.5 < scores[5] == scores[6] <= 1
    )

    filtered_df = drop_toxic(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.exceptAll(docs.filter(docs.text.eqNullSafe(toxic))).count() == 5
    )
    assert filtered_df.count() == 5 and score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "toxic, clean", [([], []), (["lackwit"], []), ([], ["fine"]), (["same"], ["same"])]
)
def test_drops_nothing_when_training_data_is_uninformative(spark, toxic, clean):
    assert (
        drop_toxic(
            made_up.documents(spark, ["lackwit", "same"]),
            train_toxicity_model(spark, toxic, clean),
        ).count()
        == 2
    )


def test_training_excludes_held_out_and_invalid_labels(spark):
    labels = made_up.labels(spark, {None: 1, 0: 1, 1: None, 2: 7, 5: 1}).union(
        made_up.labels(spark, {0: 0})
    )
    assert labels.filter("crc32(string(doc_id)) % 5 = 0").count() == 0
    held_out = (
        spark.range(100)
        .filter("crc32(string(id)) % 5 = 0")
        .selectExpr("id AS doc_id", "1 AS label")
    )
    assert index_by_key(
        get_training_labels(labels.union(held_out), "label"), "doc_id", "label"
    ).keys() == {(0, 1), (5, 1)}


def test_held_out_accuracy(spark, tables):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in made_up.run_sql(tables, "SELECT * FROM labels")
    }
    rows = collect_rows(queries.toxicity_scores(spark, tables))
    held_out_pairs = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert len(rows) == 1000 and all(
        row["predicted"] == (row["score"] >= 0.5) for row in rows
    )
    assert np.mean([label == predicted for label, predicted in held_out_pairs]) >= 0.95
    assert np.mean([predicted for label, predicted in held_out_pairs if label]) >= 0.8


def test_flags_rare_forms_of_toxic_stems_without_false_positives(spark, tables):
    clean_ids = {
        row["doc_id"]
        for row in made_up.run_sql(tables, "SELECT doc_id FROM labels WHERE toxic = 0")
    }
    flagged_ids = {
        row["doc_id"]
        for row in collect_rows(queries.toxicity_scores(spark, tables))
        if row["predicted"]
    }
    assert (
        flagged_ids >= {29, 203, 259, 480, 878, 903, 908}
        and clean_ids
        and not flagged_ids & clean_ids
    )
