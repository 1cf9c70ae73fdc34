import random

import numpy as np
import pytest

from doorpulse.llm import queries
from doorpulse.llm.quality import (
    PASS_SCORE,
    SIGNALS,
    drop_low_quality,
    fit_ranker,
    build_preference_pairs,
    score_quality,
    compute_text_signals,
)
from tests.comparing import index_by_key, collect_rows
from tests.llm import made_up
from tests.made_up import table

PAIRS_SCHEMA = "winner_id long, loser_id long"


def generate_low_quality_text(rng, kind):
    words = made_up.generate_words(rng, 120)
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:8] for _ in range(15)),
    ][kind]


@pytest.fixture(scope="module")
def corpus():
    """Return 30 low-quality texts followed by 170 high-quality texts."""
    rng = random.Random(0)
    return [generate_low_quality_text(rng, i % 3) for i in range(30)] + [
        made_up.generate_prose(rng, rng.randint(8, 400)) for _ in range(170)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels in which low-quality texts are heavily overrepresented relative to the corpus."""
    return made_up.labels(spark, {doc_id: int(doc_id >= 30) for doc_id in range(6, 70)})


@pytest.fixture(scope="module")
def ranker(spark, corpus, labels):
    return fit_ranker(made_up.documents(spark, corpus), build_preference_pairs(labels))


def test_signals_are_computed_independently_per_text():
    texts = ["Go go GO, 12 $#\nsame line\n\nsame line", "line", ""]
    signals = compute_text_signals(texts)
    np.testing.assert_array_equal(
        signals, np.vstack([compute_text_signals([text]) for text in texts])
    )
    first_row = dict(zip(SIGNALS, signals[0]))
    assert (
        first_row["capital_share"] == 3 / (len(texts[0]) + 101)
        and first_row["repeated_line_share"] == 1 / 5
    )
    assert (first_row["stutter_share"], first_row["repeated_word_share"]) == (
        2 / 29,
        4 / 29,
    )


def test_pairs_prefer_high_quality_label_and_respect_limits(labels):
    pairs = collect_rows(build_preference_pairs(labels, rivals=3))
    assert len(pairs) == 3 * 64 and all(
        pair["winner_id"] >= 30 > pair["loser_id"] for pair in pairs
    )
    assert build_preference_pairs(labels, max_labelled=20, rivals=2).count() == 40


def test_ranker_recovers_latent_strengths_from_noisy_preferences(spark, corpus):
    rng = np.random.default_rng(0)
    true_strengths = 30 * compute_text_signals(corpus)[:, SIGNALS.index("log_words")]
    left_ids, right_ids = rng.integers(len(corpus), size=(2, 20_000))
    left_wins = rng.random(len(left_ids)) < 1 / (
        1 + np.exp(true_strengths[right_ids] - true_strengths[left_ids])
    )
    comparisons = zip(
        np.where(left_wins, left_ids, right_ids).tolist(),
        np.where(left_wins, right_ids, left_ids).tolist(),
    )
    pairs = [
        {"winner_id": winner, "loser_id": loser}
        for winner, loser in [*comparisons, (None, 1), (1, 9999)]
    ]
    fitted_strengths = (
        compute_text_signals(corpus)
        @ fit_ranker(
            made_up.documents(spark, corpus), table(spark, pairs, PAIRS_SCHEMA)
        ).weights
    )
    assert np.std(fitted_strengths - true_strengths) < 0.1 * np.std(true_strengths)


def test_requested_fraction_scores_below_pass_threshold(spark, corpus, ranker):
    rows = sorted(
        collect_rows(score_quality(made_up.documents(spark, corpus), ranker, 0.4)),
        key=lambda row: row["strength"],
    )
    assert [row["score"] for row in rows] == sorted(row["score"] for row in rows)
    assert sum(row["score"] < PASS_SCORE for row in rows) == pytest.approx(80, abs=1)


def test_estimated_drop_fraction_reflects_corpus_not_label_distribution(
    spark, corpus, ranker, labels
):
    docs = made_up.documents(spark, corpus)
    filtered_df = drop_low_quality(docs, ranker, labels)
    assert filtered_df.columns == docs.columns and index_by_key(
        filtered_df, "doc_id"
    ).keys() == set(range(30, 200))
    assert drop_low_quality(docs.filter("doc_id >= 30"), ranker, labels).count() == 170


def test_handles_edge_case_rows(spark, corpus, ranker):
    long_text = made_up.generate_prose(random.Random(1), 100_000)
    docs = made_up.documents(
        spark, [None, " ?", *[corpus[50]] * 4, long_text], [0, 1, 2, 2, None, 3, 4]
    )
    rows = collect_rows(score_quality(docs, ranker, 0.5))
    assert len(rows) == 7 and [
        row["score"] for row in rows if row["strength"] is None
    ] == [0, 0]
    assert len({row["score"] for row in rows if row["doc_id"] in (2, None, 3)}) == 1
    assert drop_low_quality(docs, ranker, 0.0).count() == 5
    assert score_quality(docs.limit(0), ranker, 0.5).isEmpty()


@pytest.mark.parametrize("values", [{}, {0: 0, 1: 0}, {40: 1, 41: None}])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, corpus, values):
    docs = made_up.documents(spark, corpus)
    labels = made_up.labels(spark, values)
    assert drop_low_quality(
        docs, fit_ranker(docs, build_preference_pairs(labels)), labels
    ).count() == len(corpus)


def test_held_out_accuracy(spark, tables):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in made_up.run_sql(tables, "SELECT * FROM labels")
    }
    rows = collect_rows(queries.quality_scores(spark, tables))
    assert len(rows) == 1000 and all(
        row["predicted"] == (row["score"] >= 0.3) for row in rows
    )
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean(
            [true_labels[row["doc_id"]] == row["predicted"] for row in held_out_rows]
        )
        >= 0.97
    )
