"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's *strength* is a weighted sum of its text signals. One document is preferred to another with
probability sigmoid(difference of strengths), so the weights minimise the logistic loss on the signal differences
of preference pairs. Strengths have no natural zero, so the threshold is a quantile over the whole corpus.

Every row is scored on its text alone, including rows with a null or duplicate id, and equal strengths always fall
on the same side of the threshold. A text without words has a null strength, scores 0 and is rejected. Unless both
label classes are present there is no ranking, and no other rows are rejected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorpulse.cluster import store
from doorpulse.llm.tables import sample_labels
from doorpulse.llm.text import CharClass, Words, ngram_hashes, map_texts
from doorpulse.operators.spread.arrow import to_matrix, matrix_to_list_array

# Each signal ranges from 0 to approximately 1.
SIGNALS = (
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "line_break_share",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "log_words",
)
# Score of a document whose strength equals the threshold.
PASS_SCORE = 0.3

# Quantiles are computed from a histogram of all strengths at this resolution, regardless of corpus size.
_GRID_STEPS = 1 << 16
_TEXT_SHIFT = 44


def compute_text_signals(texts: list[str]) -> np.ndarray:
    """Return one row of ``SIGNALS`` per text. Ratios are smoothed to avoid extreme values for short texts."""
    words, n_texts = Words(texts), len(texts)
    n_words = np.diff(words.bounds)
    text_lengths = np.diff(words.text_starts)
    word_lengths = words.ends - words.starts

    def char_ratio(char_class: CharClass) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(words.kinds == char_class.value), words.text_starts
            )
        ) / (text_lengths + 100)

    def word_ratio(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=n_texts) / (n_words + 20)

    trigram_starts, trigrams = ngram_hashes(words.hashes, words.text, 3)
    line_ends = np.flatnonzero(words.kinds == CharClass.NEWLINE.value)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    line_starts, line_ends = (
        line_starts[line_ends > line_starts],
        line_ends[line_ends > line_starts],
    )
    line_text_idx = np.searchsorted(words.text_starts, line_starts, side="right") - 1
    n_repeated_lines = np.bincount(
        _duplicate_text_indices(
            line_text_idx, words.hash_spans(line_starts, line_ends)
        ),
        minlength=n_texts,
    )
    return np.column_stack(
        [
            *map(
                char_ratio,
                (
                    CharClass.UPPER,
                    CharClass.DIGIT,
                    CharClass.PUNCTUATION,
                    CharClass.SYMBOL,
                    CharClass.NEWLINE,
                ),
            ),
            word_ratio(words.text[word_lengths <= 3]),
            word_ratio(words.text[word_lengths > 20]),
            word_ratio(
                words.text[1:][
                    (words.hashes[1:] == words.hashes[:-1])
                    & (words.text[1:] == words.text[:-1])
                ]
            ),
            word_ratio(_duplicate_text_indices(words.text, words.hashes)),
            word_ratio(_duplicate_text_indices(words.text[trigram_starts], trigrams)),
            n_repeated_lines / (np.bincount(line_text_idx, minlength=n_texts) + 2),
            np.log1p(n_words) / 20,
        ]
    )


def _duplicate_text_indices(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the text index of every item that duplicates an earlier item in the same text."""
    keys = np.sort(
        text_idx.astype(np.uint64) << _TEXT_SHIFT | hashes >> (64 - _TEXT_SHIFT)
    )
    return (keys[1:][keys[1:] == keys[:-1]] >> _TEXT_SHIFT).astype(np.int64)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimise_logistic_loss(
    features: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps, treating every row as a positive example."""

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -features @ weights)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        residuals = _sigmoid(-features @ weights)
        gradient = ridge * weights - features.T @ (sample_weights * residuals)
        step = np.linalg.solve(
            (features.T * (sample_weights * residuals * (1 - residuals))) @ features
            + ridge * np.eye(len(weights)),
            gradient,
        )
        current_loss = loss(weights)
        if gradient @ step <= 1e-9 * (1 + current_loss):
            return weights
        while loss(weights - step) > current_loss - gradient @ step / 4:
            step /= 2
        weights = weights - step


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per entry in ``SIGNALS``."""

    weights: np.ndarray

    def strength(self, text: Column) -> Column:
        """Return the text's strength (higher is better), or null if it has no words."""
        return map_texts(text, self._strengths, "double")

    def _strengths(self, texts: list[str]) -> pa.Array:
        signals = compute_text_signals(texts)
        return pa.array(
            (signals * self.weights).sum(axis=1),
            mask=signals[:, SIGNALS.index("log_words")] == 0,
        )


def build_preference_pairs(
    labels: DataFrame, max_labelled: int = 25_000, rivals: int = 4
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from a sample of at most ``max_labelled`` labels.

    Each document is paired with ``rivals`` documents drawn from the opposite class.
    """
    label = F.col("label")
    global_window = Window.orderBy(label, "doc_id")
    n_negative, n_positive = (
        F.count_if(label == value).over(
            global_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        for value in (0, 1)
    )
    indexed_labels = sample_labels(labels, max_labelled).select(
        "doc_id",
        label,
        (F.row_number().over(global_window) - 1).alias("seat"),
        F.when(label == 1, 0).otherwise(n_negative).alias("first_rival"),
        F.when(label == 1, n_negative).otherwise(n_positive).alias("n_rivals"),
    )
    sampled_indices = [
        F.col("first_rival") + F.pmod(F.xxhash64("doc_id", F.lit(seed)), "n_rivals")
        for seed in range(rivals)
    ]
    pairs = indexed_labels.filter("n_rivals > 0").select(
        "doc_id", label, F.explode(F.array(*sampled_indices)).alias("seat")
    )
    return pairs.join(
        F.broadcast(indexed_labels.select("seat", F.col("doc_id").alias("rival_id"))),
        "seat",
    ).select(
        F.when(label == 1, F.col("doc_id"))
        .otherwise(F.col("rival_id"))
        .alias("winner_id"),
        F.when(label == 1, F.col("rival_id"))
        .otherwise(F.col("doc_id"))
        .alias("loser_id"),
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    ridge: float = 1.0,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` preference pairs, ignoring pairs that reference an unknown document."""
    id_cols = ["winner_id", "loser_id"]
    pairs = store(
        preferences.select(*id_cols)
        .dropna()
        .orderBy(F.xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    referenced_ids = pairs.select(F.explode(F.array(*id_cols)).alias("doc_id"))
    signals = map_texts(
        F.col("text"),
        lambda texts: matrix_to_list_array(compute_text_signals(texts)),
        "array<double>",
    )
    doc_signals = (
        docs.join(F.broadcast(referenced_ids), "doc_id", "left_semi")
        .select("doc_id", signals.alias("signals"))
        .groupBy("doc_id")
        .agg(F.min("signals").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = doc_signals["doc_id"].to_numpy()
    training_pairs = np.column_stack(
        [column.to_numpy() for column in pairs.toArrow().columns]
    )
    training_pairs = np.searchsorted(
        doc_ids, training_pairs[np.isin(training_pairs, doc_ids).all(axis=1)]
    )
    if not len(training_pairs):
        return Ranker(np.zeros(len(SIGNALS)))
    features = to_matrix(doc_signals["signals"])
    scale = features.std(axis=0) + 0.01
    differences = (
        features[training_pairs[:, 0]] - features[training_pairs[:, 1]]
    ) / scale
    return Ranker(
        _minimise_logistic_loss(differences, np.ones(len(training_pairs)), ridge)
        / scale
    )


def _quantile_threshold(
    strengths: DataFrame, ranker: Ranker, reject: float | DataFrame
) -> float:
    """Return the strength threshold at the ``reject`` quantile, midway between adjacent non-empty histogram bins."""
    bin_width = max(np.abs(ranker.weights).sum(), 1.0) / _GRID_STEPS
    if isinstance(reject, DataFrame):
        labels = reject.groupBy("doc_id").agg(F.max("label").alias("label"))
        strengths = strengths.join(labels, "doc_id", "left")
    else:
        strengths = strengths.withColumn("label", F.lit(None).cast("int"))
    histogram = (
        strengths.groupBy(
            (F.floor(F.col("strength") / bin_width) * bin_width + bin_width / 2).alias(
                "level"
            )
        )
        .agg(
            F.count("*"),
            F.count_if(F.col("label") == 0),
            F.count_if(F.col("label") == 1),
        )
        .toArrow()
        .drop_null()
        .sort_by("level")
    )
    if not len(histogram):
        return 0.0
    bin_centres, counts, n_negative, n_positive = (
        column.to_numpy() for column in histogram.columns
    )
    reject_fraction = (
        _estimate_low_quality_fraction(bin_centres, counts, n_negative, n_positive)
        if isinstance(reject, DataFrame)
        else reject
    )
    thresholds = np.concatenate(
        [
            [bin_centres[0] - 1],
            (bin_centres[1:] + bin_centres[:-1]) / 2,
            [bin_centres[-1] + 1],
        ]
    )
    return float(
        thresholds[
            np.abs(np.cumsum([0, *counts]) - reject_fraction * counts.sum()).argmin()
        ]
    )


def _estimate_low_quality_fraction(
    bin_centres: np.ndarray,
    counts: np.ndarray,
    n_negative: np.ndarray,
    n_positive: np.ndarray,
) -> float:
    """Estimate the fraction of low-quality documents from a logistic regression of label on strength.

    Using the raw fraction of negative labels would reject good documents whenever the corpus is cleaner than its
    labelled subset.
    """
    if not (n_negative.any() and n_positive.any()) or len(bin_centres) == 1:
        return 0.0
    midpoint = (
        np.average(bin_centres, weights=n_negative)
        + np.average(bin_centres, weights=n_positive)
    ) / 2
    design = np.column_stack([bin_centres - midpoint, np.ones(len(bin_centres))])
    coefficients = _minimise_logistic_loss(
        np.vstack([design, -design]),
        np.concatenate([n_positive, n_negative]),
        ridge=1e-3,
    )
    return np.average(_sigmoid(-design @ coefficients), weights=counts)


def _strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    return docs.select("doc_id", ranker.strength(F.col("text")).alias("strength"))


def score_quality(
    docs: DataFrame, ranker: Ranker, reject: float | DataFrame
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength`` and a ``score`` in [0, 1] that equals ``PASS_SCORE`` at the threshold.

    ``reject`` is the fraction of documents below the threshold, or labels (``doc_id``, ``label``) to estimate it from.
    """
    strengths = store(_strengths(docs, ranker))
    logit = (
        F.col("strength")
        - _quantile_threshold(strengths, ranker, reject)
        + math.log(PASS_SCORE / (1 - PASS_SCORE))
    )
    return strengths.withColumn(
        "score", F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))
    )


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, reject: float | DataFrame
) -> DataFrame:
    """Keep the rows at or above the quality threshold.

    Texts are scanned twice, to compute the threshold and to apply it, but are never shuffled.
    """
    return docs.filter(
        ranker.strength(F.col("text"))
        >= _quantile_threshold(_strengths(docs, ranker), ranker, reject)
    )
