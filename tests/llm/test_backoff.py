import math
import random
import re
from collections import Counter

import pytest

from doorpulse.llm import queries, queries_sql
from doorpulse.llm.backoff import compute_backoff_scores
from tests.comparing import assert_same_rows, index_by_key, collect_rows
from tests.llm import made_up


def split(text):
    return tuple(re.findall("[a-z]+", (text or "").lower()))


def count_ngrams(texts, order):
    ngram_ends = [
        (words, end) for words in map(split, texts) for end in range(1, len(words) + 1)
    ]
    return Counter(
        words[end - n : end]
        for words, end in ngram_ends
        for n in range(min(order, end) + 1)
    )


def reference_score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = split(text)
    return sum(
        math.log10(score_ngram(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def generate_texts(seed):
    rng = random.Random(seed)
    texts = [made_up.generate_prose(rng, rng.randint(1, 150)) for _ in range(40)]
    return [*texts, texts[0], "of the " * 400, None, "", "?"]


def test_score_matches_hand_computed_value(spark):
    (row,) = collect_rows(
        compute_backoff_scores(
            made_up.documents(spark, ["a b d a x"]),
            made_up.documents(spark, ["a b c", "b d"]),
        )
    )
    expected = math.log10(1 / 5 * 1 * (0.4 * 1 / 2) * (0.16 * 1 / 5) * (0.064 * 1 / 6))
    assert (row["n_words"], row["n_unknown"], row["n_backoffs"]) == (5, 1, 6)
    assert (row["log10_score"], row["perplexity"]) == pytest.approx(
        (expected, 10 ** (-expected / 5))
    )


@pytest.mark.parametrize("order, block_words", [(1, 1 << 20), (3, 200), (5, 1)])
def test_scores_use_leave_one_out_counts(spark, order, block_words):
    texts = generate_texts(0)
    rows = index_by_key(
        compute_backoff_scores(
            made_up.documents(spark, texts), order=order, block_words=block_words
        ),
        "doc_id",
    )
    counts = count_ngrams(texts, order)
    expected = [
        reference_score(text, counts - count_ngrams([text], order), order)
        for text in texts
    ]
    assert [
        rows[doc_id]["log10_score"] for doc_id in range(len(texts))
    ] == pytest.approx(expected)


def test_scores_use_counts_from_reference_corpus(spark):
    texts = generate_texts(1)
    corpus = [*generate_texts(2), made_up.generate_prose(random.Random(3), 100_000)]
    rows = index_by_key(
        compute_backoff_scores(
            made_up.documents(spark, texts),
            made_up.documents(spark, corpus),
            block_words=500,
        ),
        "doc_id",
    )
    counts = count_ngrams(corpus, 3)
    assert [rows[i]["log10_score"] for i in range(len(texts))] == pytest.approx(
        [reference_score(t, counts, 3) for t in texts]
    )


def test_handles_edge_case_rows(spark):
    docs = made_up.documents(spark, ["a b", "a b", "a b", None], [1, 1, None, 2])
    rows = sorted(
        (
            (row["doc_id"], row["perplexity"])
            for row in collect_rows(compute_backoff_scores(docs))
        ),
        key=str,
    )
    assert rows == [(1, pytest.approx(2**0.5))] * 2 + [
        (2, None),
        (None, pytest.approx(2**0.5)),
    ]
    assert (
        sum(
            row["n_unknown"]
            for row in collect_rows(compute_backoff_scores(docs, docs.limit(0)))
        )
        == 6
    )
    assert (
        compute_backoff_scores(docs.filter("text IS NULL")).count() == 1
        and compute_backoff_scores(docs.limit(0)).isEmpty()
    )


def test_query_matches_reference_sql(spark, tables):
    expected = made_up.run_sql(tables, queries_sql.LANGUAGE_MODEL_SCORES)
    assert_same_rows(queries.language_model_scores(spark, tables), expected, ["doc_id"])
