"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document.
Texts are never shuffled to find the groups.

Texts without words have a fingerprint of zero and are matched like any other. Rows with a null id get a
fingerprint, but are excluded from grouping and never dropped. Rows with a duplicate id are all reported, and
deduplication keeps at most one of them.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doorpulse.cluster import store
from doorpulse.llm.components import connected_components
from doorpulse.llm.pigeonhole import BITS, find_hamming_edges
from doorpulse.llm.text import map_texts
from doorpulse.operators.spread.joins import broadcast_if_small, skew_aware_join

SEED = 42

_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, including duplicates.
    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as one shingle.
    """

    def fingerprint_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_compute_simhash(text, shingle_words) for text in texts), "<i8"
            )
        )

    return map_texts(text, fingerprint_batch, "long")


def _compute_simhash(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Two fingerprints share an edge if they differ in at most ``max_distance`` bits.
    """
    doc_id = F.col("doc_id")
    fingerprints_df = store(
        docs.select(
            doc_id.cast("long"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    by_fingerprint = fingerprints_df.filter(doc_id.isNotNull()).groupBy("fingerprint")
    distinct_fingerprints = store(
        by_fingerprint.agg(F.min(doc_id).alias("node"), F.count("*").alias("rows"))
    )
    duplicate_groups = (
        distinct_fingerprints.join(
            connected_components(
                find_hamming_edges(distinct_fingerprints, max_distance)
            ),
            "node",
            "left",
        )
        .filter("rows > 1 OR component IS NOT NULL")
        .select("fingerprint", "rows", F.coalesce("component", "node").alias("least"))
    )
    return skew_aware_join(
        fingerprints_df, duplicate_groups, ["fingerprint"], "rows", "left", row_bytes=48
    ).select(
        doc_id,
        "fingerprint",
        F.when(doc_id.isNotNull(), F.coalesce("least", doc_id)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each near-duplicate group."""
    canonical_fingerprint = F.when(
        F.col("doc_id") == F.col("component_id"), F.col("fingerprint")
    )
    duplicates = store(
        group_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.min(canonical_fingerprint).alias("leading"))
        .filter("rows > 1 OR leading IS NULL")
    )
    n_duplicates, n_canonical = duplicates.agg(F.count("*"), F.count("leading")).first()
    same_id = docs["doc_id"] == duplicates["doc_id"]
    unique_docs = docs.join(
        broadcast_if_small(duplicates, n_duplicates, 32), same_id, "left_anti"
    )
    if not n_canonical:
        return unique_docs
    canonical_keys = broadcast_if_small(
        duplicates.filter("leading IS NOT NULL"), n_canonical, 48
    )
    same_fingerprint = fingerprint(docs["text"], shingle_words) == duplicates["leading"]
    canonical_docs = (
        docs.join(canonical_keys, same_id).filter(same_fingerprint).select(docs["*"])
    )
    return unique_docs.unionByName(canonical_docs.dropDuplicates(["doc_id"]))
