"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Items and documents are converted to templates and split into windows, which are joined on their hash. Matches at a
similar offset form one *occurrence*. An occurrence is a leak if it covers enough of the item and fills the slots
consistently: where the item repeats a value, the document repeats its substitute.

Texts are scanned once and never shuffled. A size-bounded Bloom filter of the item windows prefilters candidates within
each task, so only a small fraction of the corpus reaches the join, regardless of benchmark size.

Rows are identified by id and text together, so rows with a null or duplicate id are evaluated on their own text, and
exact duplicates get the same result. A text with no words is clean. Items with a null id or fewer than
``min_item_words`` words never match; items that share an id are searched independently.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from doorpulse.cluster import Limits, store
from doorpulse.llm.templates import WINDOWS_TYPE, windows
from doorpulse.llm.text import Words, map_texts
from doorpulse.operators.spread.arrow import to_struct_array
from doorpulse.operators.spread.joins import broadcast_if_small
from doorpulse.operators.spread.loads import KeyLoads

_BITS_PER_WINDOW = 256
_WINDOW_BYTES = 320
_LEAK_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "matched_words": pa.int32(),
        "coverage": pa.float64(),
        "changed_slots": pa.int32(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection.

    window: symbols per window, extended when most are placeholders. A shorter item forms a single window.
    min_item_words: minimum item length. Shorter items are too common to indicate a leak.
    min_words, min_coverage: an occurrence must match this many of the item's words, or this fraction of them.
    min_consistency: minimum fraction of the item's repeated values whose substitutes also repeat.
    """

    window: int = 6
    min_item_words: int = 4
    min_words: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.6


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark_df`` item (``item_id``, ``text``) in a document.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``start`` and ``end`` (in code points), ``matched_words``,
    ``coverage`` (the fraction of the item matched) and ``changed_slots`` (0 for a verbatim copy).
    """
    return _scan_for_leaks(docs_df, benchmark_df, rule)[1]


def build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and details of the highest-coverage leak for each input row."""
    scanned_df, leaks_df = _scan_for_leaks(docs_df, benchmark_df, rule)
    detail_cols = ["item_id", "start", "end", "coverage", "changed_slots"]
    best_leak = F.min_by(
        F.struct(*detail_cols), F.struct(-F.col("coverage"), *detail_cols)
    )
    summary_df = leaks_df.groupBy(
        F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")
    ).agg(F.count_distinct("item_id").alias("n_items"), best_leak.alias("best"))
    is_same_doc = F.col("doc_id").eqNullSafe(F.col("leak_id")) & (
        F.col("text_hash") == F.col("leak_hash")
    )
    return scanned_df.join(summary_df, is_same_doc, "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the documents that contain no leaks."""
    leaks_df = store(
        find_leaks(docs_df, benchmark_df, rule).select("doc_id", "text_hash").distinct()
    )
    is_same_doc = docs_df["doc_id"].eqNullSafe(leaks_df["doc_id"]) & (
        F.xxhash64(docs_df["text"]) == leaks_df["text_hash"]
    )
    return docs_df.join(
        broadcast_if_small(leaks_df, leaks_df.count(), 64), is_same_doc, "left_anti"
    )


def _scan_for_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: the ``doc_id`` and ``text_hash`` of every input row, and the detected leaks."""
    index_df = store(_build_item_windows(benchmark_df, rule))
    n_windows, window_lengths, max_span = index_df.agg(
        F.count("*"),
        F.collect_set("length"),
        F.expr("coalesce(max(item.last - item.first + 1), 0)"),
    ).first()
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index_df, n_windows)
    )

    def may_match(keys: np.ndarray, spans: np.ndarray) -> np.ndarray:
        return (spans <= max_span) & _might_contain(bloom_filter.value, keys)

    def extract_candidate_windows(texts: list[str]) -> pa.Array:
        return windows(Words(texts), sorted(window_lengths) or [rule.window], may_match)

    candidates = map_texts(F.col("text"), extract_candidate_windows, WINDOWS_TYPE)
    scanned_df = store(
        docs_df.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), candidates.alias("windows")
        )
    )
    exploded_df = scanned_df.select(
        "doc_id", "text_hash", F.explode("windows").alias("doc")
    )
    probes_df = exploded_df.withColumn("key", F.col("doc.key"))

    def verify_matches(matches: pa.Array, item_words: pa.Array) -> pa.Array:
        leaks = [
            list(_detect_item_leaks(pair.as_py(), size.as_py(), rule))
            for pair, size in zip(matches, item_words)
        ]
        return pa.array(leaks, pa.list_(_LEAK_TYPE))

    verify_udf = F.arrow_udf(verify_matches, from_arrow_type(pa.list_(_LEAK_TYPE)))
    leaks_df = (
        _join_windows(probes_df, index_df, n_windows)
        .groupBy("doc_id", "text_hash", "item_id", "item_hash", "item_words")
        .agg(F.collect_set(F.struct("doc", "item")).alias("matches"))
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            F.inline(verify_udf("matches", "item_words")),
        )
    )
    return scanned_df.drop("windows"), leaks_df


def _build_item_windows(benchmark_df: DataFrame, rule: LeakRule) -> DataFrame:
    def extract_windows(texts: list[str]) -> pa.Array:
        items = [Words([text]) for text in texts]
        word_counts = np.array([len(item.hashes) for item in items], np.int32)
        window_lengths = word_counts.clip(
            min(rule.min_item_words, rule.window), rule.window
        )
        item_windows = pa.concat_arrays(
            [
                windows(item, [int(length)])
                for item, length in zip(items, window_lengths)
            ]
        )
        return to_struct_array(
            item_words=word_counts, length=window_lengths, windows=item_windows
        )

    windows_struct = map_texts(
        F.col("text"),
        extract_windows,
        f"item_words int, length int, windows {WINDOWS_TYPE}",
    )
    return (
        benchmark_df.where(F.col("item_id").isNotNull())
        .select(
            "item_id",
            F.xxhash64("text").alias("item_hash"),
            F.inline(F.array(windows_struct)),
        )
        .where(F.col("item_words") >= rule.min_item_words)
        .select(
            "item_id",
            "item_hash",
            "item_words",
            "length",
            F.explode("windows").alias("item"),
        )
        .withColumn("key", F.col("item.key"))
    )


def _join_windows(probes: DataFrame, index_df: DataFrame, n_windows: int) -> DataFrame:
    """Join document and item windows on their hash. Salt hot keys if the benchmark is too large to broadcast."""
    limits = Limits.of(index_df)
    if n_windows * _WINDOW_BYTES <= limits.broadcast_bytes:
        return probes.join(F.broadcast(index_df), "key")
    key_loads = KeyLoads(probes, "key", F.lit(1))
    n_salts = F.ceil(F.coalesce("load", F.lit(1)) / limits.block_rows)
    salted_df = key_loads.attach(probes).withColumn(
        "share", F.pmod(F.xxhash64("doc_id", "doc.first"), n_salts)
    )
    replicated_df = key_loads.attach(index_df).withColumn(
        "share", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.drop("load").join(replicated_df.drop("load"), ["key", "share"])


def _build_bloom_filter(index_df: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, three bits per key. At the broadcast limit it gets denser, not larger."""
    target_words = min(
        n_windows * _BITS_PER_WINDOW // 64, Limits.of(index_df).broadcast_bytes // 16
    )
    n_words = 1 << target_words.bit_length()
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    nonzero_words = (
        index_df.groupBy(F.col("key").bitwiseAND(n_words - 1))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom_filter[keys.view(np.int64) & (len(bloom_filter) - 1)]
    return (
        words >> (keys >> 46 & 63)
        & words >> (keys >> 52 & 63)
        & words >> (keys >> 58)
        & 1
    ).astype(bool)


def _detect_item_leaks(
    matches: list[dict], item_words: int, rule: LeakRule
) -> Iterator[tuple]:
    for occurrence in _group_matches_by_offset(matches, min(rule.window, item_words)):
        n_matched = len(_matched_word_positions(occurrence))
        has_enough_overlap = (
            n_matched >= rule.min_words or n_matched / item_words >= rule.min_coverage
        )
        slot_values = set(_extract_slot_values(occurrence, item_words))
        if (
            has_enough_overlap
            and _substitution_consistency(slot_values) >= rule.min_consistency
        ):
            yield (
                min(match["doc"]["start"] for match in occurrence),
                max(match["doc"]["end"] for match in occurrence),
                n_matched,
                n_matched / item_words,
                sum(slot.value != slot.substitute for slot in slot_values),
            )


def _matched_word_positions(matches: Iterable[dict]) -> set[int]:
    return {
        position
        for match in matches
        for position in range(match["item"]["first"], match["item"]["last"] + 1)
    }


class _SlotValue(NamedTuple):
    """An item slot's original ``value`` and the document's ``substitute``, which is None if ambiguous."""

    word: int
    value: int
    substitute: int | None


def _extract_slot_values(
    occurrence: list[dict], item_words: int
) -> Iterator[_SlotValue]:
    """Yield the item value and document substitute for each matched slot.

    A name or number at either end of the item can merge with an adjacent one in the document, making it ambiguous.
    """
    verbatim_positions = _matched_word_positions(
        match for match in occurrence if not match["item"]["slots"]
    )
    for match in occurrence:
        for item_slot, doc_slot in zip(match["item"]["slots"], match["doc"]["slots"]):
            is_at_boundary = (
                item_slot["first"] == 0 or item_slot["last"] == item_words - 1
            )
            is_wider = (
                doc_slot["last"] - doc_slot["first"]
                > item_slot["last"] - item_slot["first"]
            )
            substitute = None if is_at_boundary and is_wider else doc_slot["value"]
            is_verbatim = {item_slot["first"], item_slot["last"]} <= verbatim_positions
            yield _SlotValue(
                item_slot["first"],
                item_slot["value"],
                item_slot["value"] if is_verbatim else substitute,
            )


def _group_matches_by_offset(matches: list[dict], tolerance: int) -> list[list[dict]]:
    """Group matches by document-to-item offset, allowing fewer than ``tolerance`` inserted or deleted words."""

    def get_offset(match: dict) -> int:
        return match["doc"]["first"] - match["item"]["first"]

    groups: list[list[dict]] = []
    for match in sorted(matches, key=get_offset):
        if not groups or get_offset(match) - get_offset(groups[-1][-1]) >= tolerance:
            groups.append([])
        groups[-1].append(match)
    return groups


def _substitution_consistency(slot_values: set[_SlotValue]) -> float:
    """Return the fraction of repeats that use their value's most common substitute, or 1 if no value repeats."""
    substitutes: dict[int, Counter] = defaultdict(Counter)
    for _, value, substitute in slot_values:
        if substitute is not None:
            substitutes[value][substitute] += 1
    n_repeats = sum(counts.total() - 1 for counts in substitutes.values())
    return (
        sum(max(counts.values()) - 1 for counts in substitutes.values()) / n_repeats
        if n_repeats
        else 1.0
    )
