"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007), using joins against count tables.

A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by ``discount`` for
each context word dropped. An out-of-vocabulary word backs off once more, to a frequency of 1 / (total words + 1).

1. Documents are exploded into hashed n-grams, in blocks of about a million words. Counts are pre-aggregated per
   block, so frequent n-grams do not skew the shuffle.
2. The n-grams are hash-partitioned into fixed-size shards. Each shard is aggregated into its partition of the count
   table, which is then joined to the n-grams.
3. The joined counts are shuffled back to their blocks, where the word scores are summed per document.

One row per n-gram would shuffle about 12 times the corpus size, so the n-grams of each block and shard are packed
into a single row, and the counts are returned in the same order without their keys. Nothing is broadcast or pruned.
Within a shard, n-grams are keyed by 40 bits of their hash, so about one in two million has a hash collision.

Every row is scored, even if its id is null or duplicated. A text without words scores 0 and has null perplexity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorpulse.llm.text import (
    Words,
    to_binary_array,
    ngram_hashes,
    ranges,
    iter_text_slices,
)
from doorpulse.operators.spread.arrow import (
    to_list_array,
    to_single_list_array,
    to_struct_array,
)

BLOCK_WORDS = 1 << 20

_KEY_BYTES = 5
_KEY_BITS = 8 * _KEY_BYTES
# Target for text bytes times n-gram order per shard; yields about half a million count table rows.
_SHARD_BYTES = 6 << 20
_MIN_SHARDS = 64
_MAX_SHARDS = 1 << (64 - _KEY_BITS)
# Counts are encoded as one byte each. This sentinel means the count is the next entry in the overflow list.
_OVERFLOW_COUNT = 255

_COUNTS_TYPE = "struct<small binary, large array<long>>"
_BLOCKS_SCHEMA = "block long, doc_ids array<long>, lengths array<long>, vocabulary binary, codes binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_backoffs long, log10_score double"
)


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs``, ``log10_score`` and ``perplexity`` for each row.

    Counts come from ``corpus``. If it is omitted, each document is scored with leave-one-out counts from ``docs``,
    since including its own counts would make every n-gram known.
    """
    leave_one_out = corpus is None
    texts_df = (
        docs.select("text")
        if leave_one_out
        else docs.select("text").union(corpus.select("text"))
    )
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = min(max(n_bytes * order // _SHARD_BYTES, _MIN_SHARDS), _MAX_SHARDS)

    # This exchange is reused for both n-gram extraction and the final cogroup with the counts.
    blocks_df = _encode_blocks(docs, block_words).repartition("block")
    ngrams_df = _explode_by_shard(blocks_df, order, n_shards, counted=leave_one_out)
    if not leave_one_out:
        corpus_ngrams_df = _explode_by_shard(
            _encode_blocks(corpus, block_words), order, n_shards, counted=True
        )
        ngrams_df = ngrams_df.unionByName(
            corpus_ngrams_df.withColumn("block", F.lit(None).cast("long"))
        )
    joined_df = ngrams_df.groupBy("shard").applyInArrow(
        _join_to_counts, f"block long, shard long, counts {_COUNTS_TYPE}"
    )

    def score_block(block: pa.Table, shard_counts: pa.Table) -> pa.Table:
        counts = _unpack_counts(shard_counts.sort_by("shard")["counts"])
        return _score_documents(
            block, counts, order, n_shards, discount, leave_out=leave_one_out
        )

    scores_df = (
        blocks_df.groupBy("block")
        .cogroup(joined_df.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scores_df.withColumn(
        "perplexity", F.pow(F.lit(10.0), F.try_divide(-F.col("log10_score"), "n_words"))
    )


def _encode_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Dictionary-encode document words into blocks. Sorting keeps the blocks deterministic across task retries."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        chunks = []
        size = 0
        for batch in batches:
            for row_slice, texts in iter_text_slices(
                batch["text"], max(block_words // 4, 1)
            ):
                words = Words(texts)
                chunks.append(
                    (
                        batch["doc_id"][row_slice].to_pylist(),
                        np.diff(words.bounds),
                        words.hashes,
                    )
                )
                size += len(words.hashes) + len(texts)
                if size >= block_words:
                    yield _pack_block(block_id, *zip(*chunks))
                    block_id, chunks, size = block_id + 1, [], 0
        if chunks:
            yield _pack_block(block_id, *zip(*chunks))

    input_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return input_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_partition, _BLOCKS_SCHEMA
    )


def _pack_block(
    block_id: int, doc_ids: tuple, lengths: tuple, hashes: tuple
) -> pa.RecordBatch:
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    # Frequent words get small codes, so the high bytes, stored in separate planes, compress very well.
    byte_planes = (
        np.argsort(by_frequency).astype("<u4")[codes].view(np.uint8).reshape(-1, 4).T
    )
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": to_single_list_array(
                pa.array([doc_id for chunk in doc_ids for doc_id in chunk], pa.int64())
            ),
            "lengths": to_single_list_array(np.concatenate(lengths)),
            "vocabulary": [encoded.dictionary.to_numpy()[by_frequency].tobytes()],
            "codes": [pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)],
        }
    )


def _compute_ngram_keys(
    block: pa.Table | pa.RecordBatch, order: int, n_shards: int
) -> tuple[np.ndarray, list[tuple]]:
    """Return a block's document lengths and, for n from 0 to ``order``, the end position and key of every n-gram.

    A key's high bits hold its shard id. The empty n-gram occurs at every word, so its count is the total word count.
    """
    lengths = block["lengths"][0].values.to_numpy()
    n_words = int(lengths.sum())
    byte_planes = np.frombuffer(
        pa.decompress(block["codes"][0].as_buffer(), 4 * n_words, "zstd"), np.uint8
    )
    codes = byte_planes.reshape(4, n_words).T.copy().view("<u4").ravel()
    hashes = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)[codes]
    doc_idx = np.repeat(np.arange(len(lengths)), lengths)
    ngrams = [(np.arange(n_words), np.zeros(n_words, np.uint64))]
    for length in range(1, order + 1):
        starts, keys = ngram_hashes(hashes, doc_idx, length)
        shards = (keys >> _KEY_BITS) * np.uint64(n_shards) >> (64 - _KEY_BITS)
        ngrams.append(
            (starts + length - 1, shards << _KEY_BITS | keys & ((1 << _KEY_BITS) - 1))
        )
    return lengths, ngrams


def _count_keys(ngrams: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([keys for _, keys in ngrams]), return_counts=True)


def _explode_by_shard(
    blocks_df: DataFrame, order: int, n_shards: int, counted: bool
) -> DataFrame:
    """Return one row per block and shard, with its distinct n-grams and their partial counts (0 unless ``counted``)."""

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            keys, counts = _count_keys(_compute_ngram_keys(block, order, n_shards)[1])
            shards, sizes = np.unique(keys >> _KEY_BITS, return_counts=True)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(shards)),
                    "shard": shards.view(np.int64),
                    "keys": to_binary_array(
                        keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES],
                        sizes * _KEY_BYTES,
                    ),
                    "counts": _pack_counts(counts * counted, sizes),
                }
            )

    return blocks_df.mapInArrow(
        explode_partition, f"block long, shard long, keys binary, counts {_COUNTS_TYPE}"
    )


def _join_to_counts(shard: pa.Table) -> pa.Table:
    """Aggregate one shard of the count table and return the n-gram totals for each block being scored."""
    packed = _concat_bytes(shard["keys"].combine_chunks()).reshape(-1, _KEY_BYTES)
    keys = np.pad(packed, ((0, 0), (0, 8 - _KEY_BYTES))).view("<u8").ravel()
    _, key_idx = np.unique(keys, return_inverse=True)
    count_table = np.bincount(key_idx, _unpack_counts(shard["counts"])).astype(np.int64)
    counts = _pack_counts(
        count_table[key_idx], pc.binary_length(shard["keys"]).to_numpy() // _KEY_BYTES
    )
    return pa.table(
        {"block": shard["block"], "shard": shard["shard"], "counts": counts}
    ).drop_null()


def _score_documents(
    block: pa.Table,
    counts: np.ndarray,
    order: int,
    n_shards: int,
    discount: float,
    leave_out: bool,
) -> pa.Table:
    lengths, ngrams = _compute_ngram_keys(block, order, n_shards)
    lookup_keys = _count_keys(ngrams)[0]
    if len(lookup_keys) != len(counts):
        raise RuntimeError("the documents changed while they were being scored")
    doc_idx = np.repeat(np.arange(len(lengths)), lengths)

    def pop_next_order_counts() -> np.ndarray:
        ends, keys = ngrams.pop(0)
        unique_keys, key_idx = np.unique(keys, return_inverse=True)
        ngram_counts = np.zeros(len(doc_idx))
        ngram_counts[ends] = counts[np.searchsorted(lookup_keys, unique_keys)][key_idx]
        if leave_out:
            _, pair_idx, doc_counts = np.unique(
                doc_idx[ends] * len(unique_keys) + key_idx,
                return_inverse=True,
                return_counts=True,
            )
            ngram_counts[ends] -= doc_counts[pair_idx]
        return ngram_counts

    context_counts = pop_next_order_counts()
    frequency = 1 / (context_counts + 1)
    match_length = np.zeros(len(doc_idx), np.int8)
    for length in range(1, order + 1):
        ngram_counts = pop_next_order_counts()
        is_known = (ngram_counts > 0) & (context_counts > 0)
        np.divide(ngram_counts, context_counts, out=frequency, where=is_known)
        match_length[is_known], context_counts = length, np.roll(ngram_counts, 1)
    backoffs = np.minimum(ranges(np.ones_like(lengths), lengths), order) - match_length

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, len(lengths)).astype(float)

    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths,
            "n_unknown": sum_by_document(match_length == 0).astype(np.int64),
            "n_backoffs": sum_by_document(backoffs).astype(np.int64),
            "log10_score": sum_by_document(
                np.log10(frequency) + backoffs * math.log10(discount)
            ),
        }
    )


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
    overflow_idx = np.flatnonzero(counts >= _OVERFLOW_COUNT)
    return to_struct_array(
        small=to_binary_array(
            np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8), sizes
        ),
        large=to_list_array(
            counts[overflow_idx],
            np.diff(np.searchsorted(overflow_idx, np.cumsum(sizes)), prepend=0),
        ),
    )


def _unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    if not len(column):
        return np.empty(0, np.int64)
    small, large = column.combine_chunks().flatten()
    counts = _concat_bytes(small).astype(np.int64)
    counts[counts == _OVERFLOW_COUNT] = large.flatten().to_numpy()
    return counts


def _concat_bytes(strings: pa.Array) -> np.ndarray:
    return np.frombuffer(
        pc.binary_join(to_single_list_array(strings), pa.scalar(b"", strings.type))[
            0
        ].as_buffer(),
        np.uint8,
    )
