"""Find toxic passages as maximum-scoring segments of token log-odds.

Each token is scored by its log-odds in toxic versus clean text, smoothed by a Dirichlet prior (Monroe, Colaresi and
Quinn, 2008). One linear scan finds all maximal segments of a text (Ruzzo and Tompa, 1999). In clean text the top
segment score follows an extreme-value distribution, which gives each passage a p-value adjusted for text length,
and each document a joint p-value for its top passages (Karlin and Altschul, 1990 and 1993).

Scoring is a single pass with no shuffle. Each row is scored on its text alone, even if its id is null or duplicated.
A text without words gets no passages and the minimum score, as does every text if either class had no training data.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorpulse.cluster import store
from doorpulse.llm.tables import sample_labels
from doorpulse.llm.text import Words, map_texts, mix64, iter_text_slices

# Words too rare to score individually back off to stems, which are their prefixes of these lengths.
STEM_LENGTHS = (6, 4)

_TERM_COLUMNS = ("word", *(f"stem_{length}" for length in STEM_LENGTHS))
_EVIDENCE_COLUMNS = (*_TERM_COLUMNS, "context", "label", "debut")
_COUNTING_BYTES = 1 << 21
_RESULT_SCHEMA = "score double, p_value double, passages array<struct<start long, end long, log_odds double, p_value double>>"
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "p_value": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


class Segment(NamedTuple):
    """A span that starts and ends on a positive score, with the cumulative scores before and after it."""

    first: int
    last: int
    low: float
    high: float
    lower_neighbour: int


def find_maximal_segments(
    totals_before: Sequence[float], totals_after: Sequence[float]
) -> list[Segment]:
    """Return all maximal-scoring segments, given the running total before and after each positive score.

    Each segment links to the nearest earlier one with a lower starting total, which keeps the scan linear.
    """
    segments: list[Segment] = []
    for last, (low, high) in enumerate(zip(totals_before, totals_after)):
        first, prev_idx = last, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].low >= low:
                prev_idx = segments[prev_idx].lower_neighbour
            if prev_idx < 0 or segments[prev_idx].high >= high:
                break
            to_merge = segments[prev_idx]
            del segments[prev_idx:]
            first = to_merge.first
            low = to_merge.low
            prev_idx = to_merge.lower_neighbour
        segments.append(Segment(first, last, low, high, prev_idx))
    return segments


def _log_tail(excess: float) -> float:
    """Return the log probability that a standard Gumbel variable exceeds ``excess``."""
    return -excess if excess > 30 else math.log(-math.expm1(-math.exp(-excess)))


def _log_joint_tail(excesses: Sequence[float]) -> float:
    """Return the joint log p-value of the top segments, penalised by a factor of two per additional segment."""
    ranked = sorted(excesses, reverse=True)
    min_log_p, total = _log_tail(ranked[0]), ranked[0]
    for count, excess in enumerate(ranked[1:], 2):
        if excess <= 1:
            break
        total += excess
        min_log_p = min(
            min_log_p,
            (count - 1) * math.log(2 * total)
            - total
            - math.lgamma(count + 1)
            - math.lgamma(count),
        )
    return min_log_p


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds with their extreme-value calibration.

    terms, log_odds: hashes of the significant words and stems, and their scores. The longest match is used.
    background: the pooled log-odds assigned to all other tokens.
    rate: clean text of n tokens has on average ``rate * n * exp(-s)`` segments that score s or more.
    significance: the p-value threshold for reporting a passage. A document with this p-value scores 0.5.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    background: float
    rate: float
    significance: float

    def judge(self, text: Column) -> Column:
        """Score a text column, returning a struct of ``score``, ``p_value`` and the significant ``passages``.

        Passage offsets are in code points, zero-based and end-exclusive.
        """
        return map_texts(text, self._judge_texts, _RESULT_SCHEMA)

    def _token_scores(self, words: Words) -> np.ndarray:
        vocabulary = pa.array(self.terms)
        term_idx = pc.coalesce(
            *(
                pc.index_in(hashes, vocabulary)
                for hashes in _term_hashes(words, slice(None))
            )
        )
        return np.append(self.log_odds, self.background)[
            term_idx.fill_null(-1).to_numpy()
        ]

    def _judge_texts(self, texts: list[str]) -> pa.Array:
        words = Words(texts)
        scores = self._token_scores(words)
        results = [self._verdict(1.0, [])] * len(texts)
        for text_idx in np.unique(words.text[scores > 0]):
            span = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
            offset = words.text_starts[text_idx]
            results[text_idx] = self._judge_tokens(
                scores[span], words.starts[span] - offset, words.ends[span] - offset
            )
        return pa.array(results, _RESULT_TYPE)

    def _judge_tokens(
        self, scores: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple:
        totals = np.concatenate([[0], np.cumsum(scores)])
        positive_idx = np.flatnonzero(scores > 0)
        segments = find_maximal_segments(
            totals[positive_idx].tolist(), totals[positive_idx + 1].tolist()
        )
        excesses = [
            segment.high - segment.low - math.log(self.rate * len(scores))
            for segment in segments
        ]
        passages = [
            (
                starts[positive_idx[segment.first]],
                ends[positive_idx[segment.last]],
                segment.high - segment.low,
                p_value,
            )
            for segment, excess in zip(segments, excesses)
            if (p_value := math.exp(_log_tail(excess))) <= self.significance
        ]
        return self._verdict(math.exp(_log_joint_tail(excesses)), passages)

    def _verdict(self, p_value: float, passages: list[tuple]) -> tuple:
        return self.significance / (self.significance + p_value), p_value, passages


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    significance: float = 1e-4,
    prior_tokens: float = 1000.0,
    prior_floor: float = 0.1,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The prior distributes ``prior_tokens`` pseudocounts over the words by frequency and adds ``prior_floor`` to each.
    A word or stem gets its own score, regardless of magnitude or sign, if it is significant under a likelihood-ratio
    test corrected for the number of words tested. Only those terms are collected to the driver.
    """
    sample = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sample_labels(labels, max_labelled)), "doc_id"
    )
    stem_aggs = [F.max(name).alias(name) for name in _TERM_COLUMNS[1:]]
    label = F.col("label")
    word_counts = store(
        sample.select("text", "label")
        .mapInArrow(
            _extract_word_contexts,
            ", ".join(f"{name} long" for name in _EVIDENCE_COLUMNS),
        )
        .groupBy("word", "context", "label")
        .agg(*stem_aggs, F.max("debut").alias("debut"))
        .groupBy("word")
        .agg(
            *stem_aggs,
            F.sum(label).alias("toxic"),
            F.sum(1 - label).alias("clean"),
            F.sum("debut").alias("debuts"),
        )
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    n_toxic, n_clean, n_words, n_tested = word_counts.agg(
        F.sum(toxic), F.sum(clean), F.count("*"), F.count_if(toxic > 0)
    ).first()
    untrained_model = ToxicityModel(
        np.empty(0, np.uint64), np.empty(0), -1.0, 1.0, significance
    )
    if not (n_toxic and n_clean):
        return untrained_model

    prior_total = prior_tokens + prior_floor * n_words

    def log_odds(toxic: Column, clean: Column) -> Column:
        prior = prior_floor + prior_tokens * (toxic + clean) / (n_toxic + n_clean)
        return F.log((toxic + prior) / (n_toxic + prior_total)) - F.log(
            (clean + prior) / (n_clean + prior_total)
        )

    log_likelihood_ratio = sum(
        F.when(
            count > 0,
            count * F.log(count / (toxic + clean) * (n_toxic + n_clean) / total),
        ).otherwise(0)
        for count, total in ((toxic, n_toxic), (clean, n_clean))
    )
    # Correct for burstiness: a word repeated within clean texts is weighted by its document frequency. Otherwise a
    # language overrepresented by chance in the toxic examples would have its most common words scored as toxic.
    burstiness = F.coalesce(F.try_divide(clean, F.col("debuts")), F.lit(1))
    is_significant = log_likelihood_ratio / burstiness > math.log(n_tested)

    # If a stem has only one significant word form, count that form as a single occurrence. Otherwise one insult
    # would inflate the score of the other words with that stem.
    residual_toxic = F.col("own")
    n_forms = F.col("forms")
    weights = {"toxic_weight": toxic, "clean_weight": clean}
    score = F.when(n_forms == 1, log_odds(*map(F.col, weights))).otherwise(
        log_odds(toxic, clean)
    )
    overrides = {
        "own": 0,
        "forms": 1,
        **{name: count / (toxic + clean) for name, count in weights.items()},
    }
    adjusted_cols = {
        name: F.when(is_significant, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    term_counts = word_counts.withColumns({"own": toxic, "forms": F.lit(0), **weights})
    lexicon_parts = []
    for level, term in enumerate(_TERM_COLUMNS, 1):
        lexicon_parts.append(
            term_counts.filter(is_significant).select(
                term, score, residual_toxic / (n_toxic + prior_total)
            )
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("toxic", "clean", "debuts", *adjusted_cols)
        )
        term_counts = (
            term_counts.withColumns(adjusted_cols)
            .groupBy(*_TERM_COLUMNS[level:])
            .agg(*sums)
        )
    lexicon = reduce(DataFrame.union, lexicon_parts).toArrow().sort_by("word")
    terms, scores, toxic_probs = (column.to_numpy() for column in lexicon.columns)
    if not toxic_probs[scores > 0].any():
        return untrained_model
    return ToxicityModel(
        terms.view(np.uint64), scores, *_calibrate(scores, toxic_probs), significance
    )


def _calibrate(scores: np.ndarray, toxic_probs: np.ndarray) -> tuple[float, float]:
    """Return the background score and the rate of the extreme-value distribution.

    For log-odds the distribution's scale is 1. If the running total only decreases in small steps, the rate has a
    closed form: the squared drift in clean text divided by the drift in toxic text. With larger decreases, this is
    an upper bound.
    """
    clean_probs = toxic_probs * np.exp(-scores)
    toxic_background_prob = 1 - toxic_probs.sum()
    clean_background_prob = 1 - clean_probs.sum()
    background = math.log(toxic_background_prob / clean_background_prob)
    clean_drift = clean_probs @ scores + clean_background_prob * background
    toxic_drift = toxic_probs @ scores + toxic_background_prob * background
    return background, float(clean_drift**2 / toxic_drift)


def _term_hashes(words: Words, word_idx: np.ndarray | slice) -> list[np.ndarray]:
    """Return the ``_TERM_COLUMNS`` hashes of the selected words.

    The stem length is added to each stem hash to avoid collisions with an identical word or longer stem.
    """
    starts = words.starts[word_idx]
    ends = words.ends[word_idx]
    stems = (
        words.hash_spans(starts, np.minimum(ends, starts + length)) + length
        for length in STEM_LENGTHS
    )
    return [words.hashes[word_idx], *stems]


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's words, deduplicated by label and context (the previous and next word).

    Counting distinct contexts prevents a heavily duplicated text from making its rare words look toxic, or its
    insults look clean. ``debut`` is 1 if the context is the word's first occurrence in some clean text. To reduce
    shuffle size, stems are populated on only one row per word in each slice.
    """
    for batch in batches:
        for label in (0, 1):
            for _, texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["label"], label)), _COUNTING_BYTES
            ):
                words = Words(texts)
                contexts, first_idx, inverse = np.unique(
                    _context_hashes(words), return_index=True, return_inverse=True
                )
                is_first_use = np.zeros(len(first_idx), np.int64)
                is_first_use[
                    inverse[
                        np.unique(
                            words.hashes + words.text.astype(np.uint64),
                            return_index=True,
                        )[1]
                    ]
                ] = (
                    1 - label
                )
                word, *stems, context = (
                    hashes.view(np.int64)
                    for hashes in (*_term_hashes(words, first_idx), contexts)
                )
                is_duplicate = np.ones(len(word), bool)
                is_duplicate[np.unique(word, return_index=True)[1]] = False
                stems = [pa.array(stem, mask=is_duplicate) for stem in stems]
                yield pa.record_batch(
                    [
                        word,
                        *stems,
                        context,
                        np.full_like(is_first_use, label),
                        is_first_use,
                    ],
                    list(_EVIDENCE_COLUMNS),
                )


def _context_hashes(words: Words) -> np.ndarray:
    same_text = words.text[1:] == words.text[:-1]
    contexts = mix64(words.hashes)
    contexts[1:] += words.hashes[:-1] * same_text
    contexts = mix64(contexts)
    contexts[:-1] += words.hashes[1:] * same_text
    return contexts


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1, toxic at 0.5 or above), ``p_value`` and ``passages`` for each row."""
    return docs.select("doc_id", model.judge(F.col("text")).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows with a toxicity score below 0.5."""
    return docs.filter(model.judge(F.col("text"))["score"] < 0.5)
